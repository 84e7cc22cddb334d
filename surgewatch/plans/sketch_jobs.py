"""Screening jobs: surrogate keys and approximate aggregates over the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.operators.clicks import click_events
from surgewatch.operators.keys import apply_keys, assign_keys, log_texts
from surgewatch.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from surgewatch.params import DetectionParams
from surgewatch.plans.checkpoints import work_dir
from surgewatch.sources.search_log import valid_requests
from surgewatch.sources.tables import read_table

DEFAULTS = DetectionParams()


def surrogate_keys(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """64-bit keys for user, query, URL, IP and agent texts of the log.

    Writes the key table and the log's click facts and requests with the
    same keys applied, so every keyed stage joins with every other.
    """
    out_dir = out_dir or work_dir(spark, "surrogate-keys")
    log = read_table(spark, tables_dir, "search_log")
    keys = assign_keys(log_texts(log))
    keys.write.mode("errorifexists").parquet(f"{out_dir}/keys")
    keys = spark.read.parquet(f"{out_dir}/keys")
    valid = valid_requests(log)
    apply_keys(click_events(valid), keys, {"uid": "user", "query": "query", "url": "url"}).write.mode(
        "errorifexists"
    ).parquet(f"{out_dir}/click_events")
    apply_keys(
        valid.select("request_id", "source", "time", "uid", "query", "ip", "ua", "rss", "limit", "js_events"),
        keys,
        {"uid": "user", "query": "query", "ip": "ip", "ua": "ua"},
    ).write.mode("errorifexists").parquet(f"{out_dir}/requests")
    return keys


SURROGATE_KEYS_TEXTS_SQL = """
SELECT DISTINCT kind, text FROM (
  SELECT 'user' AS kind, "user".id AS text FROM search_log
  UNION ALL SELECT 'query', query FROM search_log
  UNION ALL SELECT 'url', r.url FROM (SELECT unnest(result) AS r FROM search_log)
  UNION ALL SELECT 'ip', ip FROM search_log
  UNION ALL SELECT 'ua', ua FROM search_log
) WHERE text IS NOT NULL"""


def approx_heavy_queries(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Queries holding at least `min_share` of all requests, in one pass."""
    return heavy_hitters(read_table(spark, tables_dir, "search_log"), "query", min_share)


def approx_pair_users(spark: SparkSession, tables_dir: str, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Approximate distinct current users per (query, url), to screen pairs
    before exact counting; small counts are exact."""
    events = click_events(valid_requests(read_table(spark, tables_dir, "search_log")))
    cur = events.filter(F.col("time") >= F.lit(params.cutoff))
    return approx_distinct(cur, ["query", "url"], "uid").select(
        "query", "url", F.col("n_est").alias("n_users_est")
    )


QUANTILE_PROBABILITIES = (0.5, 0.9, 0.99, 0.999)


def approx_request_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of current-folder requests per account (every
    non-null account of the log, those without current requests at 0)."""
    log = read_table(spark, tables_dir, "search_log").filter(F.col("user.id").isNotNull())
    per_user = log.groupBy(F.col("user.id").alias("uid")).agg(F.count_if(F.col("source") == "current").alias("n"))
    return approx_quantiles(per_user, "n", QUANTILE_PROBABILITIES)
