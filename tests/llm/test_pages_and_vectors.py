"""URL verdicts and nearest vectors against plain versions, odd rows included."""

import itertools
import random
import re

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from acqlens.llm import queries, url_filter, vector_search


def test_url_verdicts(spark):
    draw = random.Random(2)
    hosts = ["Example.net", "a.example.net", "example.com", "xexample.com", "b.org", "org", "net", "c.fr", ""]
    paths = ["", "/", "/en/", "/en/x", "/en", "/de/a?q=/fr/", "/fr/b#c", "?u=http://d.net/", "/De/"]
    urls = [None, "", "example.net/en/", *[f"https://{h}{p}" for h in hosts for p in paths]]
    draw.shuffle(urls)
    block, allow = ["net/", "example.com/de/", "=c.fr/en/x"], ["example.net/en/", "org/fr/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, *urls])], "page_id long, url string, rule string")
    lists = [spark.createDataFrame([(k,) for k in keys], "key string") for keys in (block, allow)]
    got = url_filter.judged(pages, *lists).collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r["url"] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [
            k for k in block + allow if k[0] != "=" and path.startswith(k[k.index("/") :])
            and ("." + host).endswith("." + k[: k.index("/")])
        ]
        rule = max(fits, key=len, default=None)
        blocked = rule in block if rule else "=" + host + path in block
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == (host, path, rule, "block" if blocked else "allow")
    assert url_filter.judged(pages.limit(0), *lists).count() == 0


def test_cascade_ends_where_keys_share_their_upper_half():
    keys = np.array([(k << 32) + low for k in range(1, 4000) for low in (1, 2)], np.uint64)
    levels = [*itertools.islice(url_filter.filter_levels(keys[::2], keys[1::2]), 20)]
    assert 1 < len(levels) < 20, "the same keys pass every level"


@pytest.mark.parametrize("ranges", [1, 7])
def test_cascades_are_exact_over_their_keys(spark, ranges):
    draw = np.random.default_rng(5)
    keys = np.unique(draw.integers(-(1 << 63), (1 << 63) - 1, 3000))
    lists = {"block": keys[::3], "allow": keys[::50], "absent": np.array([5])}
    universe = spark.createDataFrame([(int(k),) for k in keys], "key long")
    listed = spark.createDataFrame([(name, int(k)) for name, some in lists.items() for k in [*some, *some]], "list string, key long")
    filters = url_filter.build_filters(universe, listed, ranges).toArrow()
    for name, some in lists.items():
        cascade = url_filter.Cascade(filters.filter(pc.equal(filters["list"], name)), ranges)
        assert keys[cascade.listed(keys.view(np.uint64))].tolist() == [k for k in some if k in keys]


def test_filters_beyond_a_tasks_share_are_used_in_turn(spark, monkeypatch):
    # Made-up addresses; columns named like the job's own ones pass through.
    pages = spark.createDataFrame([(i, f"http://h{i}.example.org/a", i) for i in range(300)], "page_id long, url string, keys long")
    block = pages.where("page_id % 3 = 0").select(url_filter.host_key(url_filter.host_of(F.col("url"))).alias("key"))
    allow = spark.createDataFrame([("h3.example.org/",)], "key string")
    monkeypatch.setattr(url_filter, "RANGE", 100)
    monkeypatch.setattr(url_filter, "HELD_BYTES", 200)
    got = url_filter.judged(pages, block, allow).collect()
    assert {(r["page_id"], r["keys"], r["verdict"] == "block") for r in got} == {(i, i, i % 3 == 0 and i != 3) for i in range(300)}


def test_spam_hosts_are_blocked_and_pages_of_one_address_kept(spark, tmp_path):
    # Made-up addresses.
    want = {
        "http://m.casino-win.example.com/en/1": "block",
        "http://Cheap-Pills.example.org": "block",
        "http://free-bets.example.org/en/2?page=2": "block",
        "http://free-bets.example.org/fr/2?page=2": "allow",
        "http://news.example.com/en/3?page=1": "allow",
        "http://news.example.com/en/3?page=2": "allow",
        "http://alphabets.example.com/casino/": "allow",
        "http://news.example.net/fr/4": "block",
        "http://news.example.net/en/4": "allow",
        "http://casino.example.net/en/5": "allow",
        "http://casino.example.net/fr/5": "block",
    }
    spark.createDataFrame([*enumerate(want)], "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    rows = queries.url_verdicts(spark, str(tmp_path)).collect()
    assert {r["page_id"]: r["verdict"] for r in rows} == dict(enumerate(want.values()))
    assert {r["rule"] for r in rows} == {None, "net/", "example.net/en/", "org/fr/"}


def test_top_products(spark):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(400, 8)).round(1)
    vectors[200:260] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1050, [1.0, None] + [0.0] * 6), (1100, [float("nan")] * 8), (1150, [float("inf")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = table.select("vec_id", vector_search.whole_numbers(F.col("embedding")).alias("vector"))
    got = vector_search.top_products(whole, F.col("vec_id") % 50 == 0).collect()
    numbers = np.floor(256 * vectors.astype(np.float32).astype(np.float64)).astype(np.int64)
    want = set()
    for q in range(0, 400, 50):
        best = sorted((-int(numbers[q] @ numbers[i]), i) for i in range(400) if i != q)[:5]
        want |= {(q, k + 1, i, -p) for k, (p, i) in enumerate(best)}
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert vector_search.top_products(whole.limit(0), F.lit(True)).count() == 0


def test_blocks_meet_where_partitions_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 20)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 50)
    numbers = np.random.default_rng(6).integers(-99, 99, (300, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(numbers)], "vec_id long, vector array<long>")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        got = vector_search.top_products(table, F.col("vec_id") % 5 == 0).collect()
    finally:
        spark.conf.unset(merging)
    want = []
    for q in range(0, 300, 5):
        best = sorted((-int(numbers[q] @ numbers[i]), i) for i in range(300) if i != q)[:5]
        want += [(q, k + 1, i, -p) for k, (p, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == want
