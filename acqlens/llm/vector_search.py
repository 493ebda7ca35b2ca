"""Exact search for the highest inner products, with candidates ruled out by their distances to pivots.

Every vector's distances to a few pivot vectors are computed once.  For a query
q and a candidate x, the largest difference of their distances to a pivot is a
lower bound of the distance between q and x, and since
2 qx = |q|^2 + |x|^2 - |q - x|^2, an upper bound of their product.  Candidates
are looked at in the order of these bounds until the next bound is below the
k-th product found, so the result is exact.

Queries and candidates are dealt into blocks, and each pair of blocks is one
group of a Spark job; only the best few of each pair go on.

Defined results: vectors that are null or hold a null, NaN or infinity take no
part; missing components of shorter vectors count as 0.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acqlens.llm.storage import stored

PIVOTS = 32
#: Vectors in a block of queries and in one of candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192
#: Candidates looked at before the bound is checked again.
STEP = 512


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component; null if the vector can't be used."""
    x = F.transform(vector, lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(usable, F.transform(x, lambda v: F.floor(scale * v).cast("long")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    x, p = vectors.astype(np.float64), pivots.astype(np.float64)
    return np.sqrt(np.maximum((x**2).sum(1)[:, None] + (p**2).sum(1)[None, :] - 2 * x @ p.T, 0))


def best_products(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, far: np.ndarray, k: int
) -> list[tuple[int, int, int]]:
    """(query id, id, product) of each query's k best; near and far are the queries' and the candidates' pivot distances."""
    order = np.argsort(ids, kind="stable")  # equal products then come by id
    vectors, ids, far = vectors[order], ids[order], far[order]
    squares = (vectors.astype(np.float64) ** 2).sum(1)
    exact = 2.0**52 > max(float(squares.max()), float((queries.astype(np.float64) ** 2).sum(1).max()))
    real, out = vectors.astype(np.float64), []
    for q, own, d in zip(queries, query_ids.tolist(), near, strict=True):
        apart = np.abs(far - d).max(axis=1)
        bound = (squares + float((q.astype(np.float64) ** 2).sum()) - apart**2) / 2
        bound += 1 + np.abs(bound) * 1e-9  # rounding must not rule out a candidate
        bound[ids == own] = -np.inf
        seen = np.argsort(-bound, kind="stable")[: len(ids) - int((ids == own).sum())]
        best: list[tuple[int, int]] = []
        for at in range(0, len(seen), STEP):
            if len(best) == k and bound[seen[at]] < -best[-1][0]:
                break
            part = seen[at : at + STEP]
            products = (real[part] @ q.astype(np.float64)).astype(np.int64) if exact else vectors[part] @ q
            best = sorted([*best, *zip((-products).tolist(), ids[part].tolist(), strict=True)])[:k]
        out += [(own, i, -p) for p, i in best]
    return out


def top_products(vectors: DataFrame, is_query: Column, id: str = "vec_id", vector: str = "vector", k: int = 5) -> DataFrame:
    """(query_id, rank, id, score): the k other vectors of highest product with each query, ties to the smaller id."""
    usable = vectors.select(F.col(id).alias("id"), F.col(vector).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    usable = stored(usable.where("id is not null and v is not null"))
    facts = usable.agg(
        F.count("*").alias("n"), F.sum(F.col("asks").cast("long")).alias("q"), F.max(F.size("v")).alias("width")
    ).first()
    width = max(facts["width"] or 1, 1)
    pivots = usable.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toPandas()
    pivots = _matrix(pivots["v"], width)
    rows, columns = -(-(facts["q"] or 0) // QUERY_BLOCK) or 1, -(-facts["n"] // CANDIDATE_BLOCK) or 1

    def measure(batches):
        for b in batches:
            yield b.assign(far=list(_distances(_matrix(b["v"], width), pivots)))

    measured = stored(usable.mapInPandas(measure, "id long, v array<long>, asks boolean, far array<double>"))
    # Both sides number the blocks by the same type: equal numbers of different types go to different partitions.
    own, every = (F.pmod(F.xxhash64(*by), F.lit(n)).cast("int") for by, n in ((["id"], columns), (["id", F.lit(1)], rows)))
    others = measured.select("id", "v", "far", own.alias("c"), F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("r"))
    asking = measured.where("asks").select(
        "id", "v", "far", every.alias("r"), F.explode(F.sequence(F.lit(0), F.lit(columns - 1))).alias("c")
    )

    def search(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        names = ["query_id", "id", "score"]
        if queries.empty or found.empty:
            return pd.DataFrame({c: np.zeros(0, np.int64) for c in names})
        best = best_products(
            _matrix(queries["v"], width), queries["id"].to_numpy(), _matrix(found["v"], width), found["id"].to_numpy(),
            np.stack(queries["far"]), np.stack(found["far"]), k,
        )
        return pd.DataFrame(best, columns=names).astype(np.int64)

    pairs = asking.groupBy("r", "c").cogroup(others.groupBy("r", "c"))
    best = pairs.applyInPandas(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")
