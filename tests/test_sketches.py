"""Surrogate keys and approximate aggregates against exact answers."""

from collections import Counter

from pyspark.sql import functions as F
from surgewatch.plans import sketch_jobs as S
from tests.sql_check import duck


def test_surrogate_keys_unique_and_complete(spark, odd):
    keys = S.surrogate_keys(spark, odd).collect()
    exp = duck(odd, S.SURROGATE_KEYS_TEXTS_SQL)
    assert sorted((r.kind, r.text) for r in keys) == sorted((r["kind"], r["text"]) for r in exp)
    assert max(Counter((r.kind, r.key) for r in keys).values()) == 1


def test_heavy_queries(spark, sf001):
    got = {r.query: r.share_est for r in S.approx_heavy_queries(spark, sf001).collect()}
    exact = duck(
        sf001,
        "SELECT query, count(*)::DOUBLE / (SELECT count(*) FROM search_log WHERE query IS NOT NULL) AS s "
        "FROM search_log WHERE query IS NOT NULL GROUP BY query",
    )
    assert got
    for r in exact:
        if r["s"] >= 0.01:
            assert abs(got[r["query"]] - r["s"]) <= 0.001
        if r["s"] < 0.009:
            assert r["query"] not in got


def test_request_quantiles(spark, sf001):
    got = {r.probability: r.value for r in S.approx_request_quantiles(spark, sf001).collect()}
    ns = sorted(
        r["n"]
        for r in duck(sf001, "SELECT count(*) FILTER (WHERE source = 'current') AS n FROM search_log WHERE \"user\".id IS NOT NULL GROUP BY \"user\".id")
    )
    m = len(ns)
    assert set(got) == {0.5, 0.9, 0.99, 0.999}
    for p, v in got.items():
        lo = sum(1 for x in ns if x < v)
        hi = sum(1 for x in ns if x <= v)
        target = p * m
        assert lo - 0.01 * m <= target <= hi + 0.01 * m


def test_applied_keys_match_key_table(spark, odd):
    import tempfile

    d = tempfile.mkdtemp(prefix="surgewatch-keys-")
    keys = {(r.kind, r.text): r.key for r in S.surrogate_keys(spark, odd, out_dir=d).collect()}
    raw = spark.read.parquet(f"{odd}/search_log.parquet").select("request_id", F.col("user.id").alias("uid"), "ip")
    keyed = {r.request_id: (r.uid, r.ip) for r in spark.read.parquet(f"{d}/requests").collect()}
    for r in raw.collect():
        if r.request_id in keyed:
            uid, ip = keyed[r.request_id]
            assert uid == keys[("user", r.uid)]
            assert ip == (None if r.ip is None else keys[("ip", r.ip)])
