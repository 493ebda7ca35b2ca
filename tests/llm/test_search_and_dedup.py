"""Exact duplicates, ranked documents and hard negatives against plain versions, odd rows included."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from acqlens.llm import exact_dedup, lexical_search, queries

SPACE = re.compile(r"[\x20\x09-\x0D]")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def written(spark, tmp_path, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def made_up_texts():
    draw = random.Random(3)
    words = ["The", "cat", "é", "naïve", "A1", "b-b", "日本", "x y", "RNA", "cat", "dog", "İ", "Éa", "_", "fin."]
    some = [" ".join(draw.choices(words, k=draw.randrange(1, 40))) for _ in range(60)]
    spaced = [t.replace(" ", draw.choice(["", "\n", " \t"])) for t in some[:20]]
    return [None, "", " \n\t\x0b", *some, *spaced, *["The same  text"] * 40, "The same text", "?!", "cat " * 5000]


def test_exact_duplicates(spark, tmp_path):
    texts = made_up_texts()
    folder = written(spark, tmp_path, documents=([*enumerate(texts), ], "doc_id long, text string"))
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[SPACE.sub("", t or "")].append((-len(t or ""), i))
    want = {}
    for content, rows in groups.items():
        keep = min(rows)[1]
        want |= {i: (keep, len(rows), i == keep, hashlib.sha256(content.encode()).hexdigest()) for _, i in rows}
    got = queries.exact_duplicates(spark, folder)
    rows = got.collect()
    assert len(rows) == len(texts) and {r[0]: tuple(r)[1:] for r in rows} == want

    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"digest": F.lit("x"), "keep_id": F.lit(1)})
    # A digest that many texts share must not join them.
    weak = exact_dedup.exact_duplicates(docs, digest=lambda content: F.length(content) % 3).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in weak} == {i: w[:3] for i, w in want.items()}
    left = exact_dedup.without_duplicates(docs)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {w[0] for w in want.values()}
    assert exact_dedup.exact_duplicates(docs.limit(0)).count() == 0


def ranked(texts, items, k=50):
    def terms(t):
        return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in TERM.findall(t or "")]

    counts = [Counter(terms(t)) for t in texts]
    n, total = sum(bool(c) for c in counts), sum(c.total() for c in counts)
    holders = Counter(w for c in counts for w in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in enumerate(counts):
            m = 50 + 50 * c.total() * n // total if total else 0
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m))
                for w in set(terms(text)) if c[w]
            )
            scores += [(-score, i)] if score > 0 else []
        out |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])}
    return out


def test_ranked_documents(spark, tmp_path, monkeypatch):
    texts = made_up_texts()
    items = [(0, None), (1, ""), (2, "unheard"), (3, texts[40]), (4, texts[41]), (5, "THE CAT cat é?"), (6, "cat é rna the"), (7, "日本 the cat é")]
    folder = written(
        spark, tmp_path, documents=([*enumerate(texts)], "doc_id long, text string"), benchmark=(items, "item_id long, text string")
    )
    want = ranked(texts, items)
    got = queries.benchmark_matches(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", 3)
    monkeypatch.setattr(lexical_search, "SUMS", 50)
    docs, asked = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    assert {tuple(r) for r in lexical_search.ranked_documents(docs, asked, k=50).collect()} == want
    assert lexical_search.ranked_documents(docs.limit(0), asked).count() == 0
    assert lexical_search.ranked_documents(docs, asked.limit(0)).count() == 0


def test_shared_sums_equal_plain_sums():
    draw = np.random.default_rng(1)
    pairs = np.unique(np.stack([draw.integers(0, 40, 900), np.minimum(draw.geometric(0.05, 900), 60)], 1), axis=0)
    shared = lexical_search.share_sums(pairs[:, 0], pairs[:, 1], 61)
    values = draw.integers(0, 1000, (61, 5))
    want = np.zeros((40, 5), np.int64)
    np.add.at(want, pairs[:, 0], values[pairs[:, 1]])
    assert (shared.totals(values, 40) == want).all()
    assert shared.nodes > 61 and len(shared.node) + shared.nodes - 61 < len(pairs)  # fewer additions than one by one


def test_mined_negatives(spark, tmp_path):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(1200, 6)).round(1).astype(np.float32)
    vectors[300:420] = vectors[100]  # ties
    labels = draw.integers(0, 4, 1200).tolist()
    rows = [(i, v, n) for i, (v, n) in enumerate(zip(vectors.tolist(), labels, strict=True))]
    rows[400] = (400, rows[400][1], None)
    rows[500] = (500, None, 1)
    rows[600] = (600, [float("nan")] * 6, 1)
    rows[701] = (701, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1)
    rows[200] = (200, rows[200][1], 9)  # the only row of its label
    folder = written(spark, tmp_path, embeddings=(rows, "vec_id long, embedding array<float>, label int"))
    usable = {i: (n + 1) % 10 if i % 7 == 0 else n for i, _, n in rows if i not in (400, 500, 600, 701)}
    whole = np.floor(256 * vectors.astype(np.float64)).astype(np.int64)
    want = set()
    for a in range(0, 1200, 100):
        if a not in usable:
            continue
        order = sorted((-int(whole[a] @ whole[i]), i) for i in usable if i != a)
        for p, positive in [x for x in order if usable[x[1]] == usable[a]][:5]:
            window = [(s, i) for s, i in order if usable[i] != usable[a] and 30 * -p <= 100 * -s <= 90 * -p][:10]
            want |= {(a, positive, r + 1, i, -p, -s) for r, (s, i) in enumerate(window)}
    got = queries.mined_negatives(spark, folder).collect()
    assert len(got) == len(want) > 300 and {tuple(r) for r in got} == want


def test_no_vectors_no_negatives(spark, tmp_path):
    assert queries.mined_negatives(spark, written(spark, tmp_path, embeddings=([], "vec_id long, embedding array<float>, label int"))).count() == 0
