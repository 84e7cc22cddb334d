"""Per-request traits and per-user request statistics.

* no_js: js_events parses to the integer 0 (scrapers run no scripts)
* has_rss: the feed flag is present, whatever its text ('false' included)
* odd_limit: the page size is present and not exactly the default text '10'
  (so '10.0' counts as non-default)
* ua: the agent, with a missing agent read as ''
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.functions.columns import half_up_rate


def with_request_flags(requests: DataFrame, default_limit: str = "10") -> DataFrame:
    """Adds no_js, has_rss, odd_limit and replaces ua by its defaulted form."""
    return (
        requests.withColumn("no_js", F.coalesce(F.col("js_events").try_cast("long") == 0, F.lit(False)))
        .withColumn("has_rss", F.col("rss").isNotNull())
        .withColumn("odd_limit", F.col("limit").isNotNull() & (F.col("limit") != F.lit(default_limit)))
        .withColumn("ua", F.coalesce(F.col("ua"), F.lit("")))
    )


def request_flags(requests: DataFrame, default_limit: str = "10") -> DataFrame:
    """One row per distinct request_id: request_id, uid, no_js, has_rss, odd_limit, ua.

    Repeated rows of a request are copies, so one of them stands for it.
    """
    return (
        with_request_flags(requests, default_limit)
        .select("request_id", "uid", "no_js", "has_rss", "odd_limit", "ua")
        .dropDuplicates(["request_id"])
    )


def user_stats(flagged: DataFrame) -> DataFrame:
    """Per user: request count, the three rates (3 decimals, halves up),
    sorted distinct queries, agents and IPs, creation time of the latest
    request (larger value on a tie) and account age at the latest request.

    Input: requests with flags (see `with_request_flags`) and time, query, ip,
    created. Output: uid, reqs, no_js_rate, rss_rate, limit_rate, queries,
    uas, ips, created, tspan.
    """
    agg = flagged.groupBy("uid").agg(
        F.count(F.lit(1)).alias("reqs"),
        F.count_if("no_js").alias("_no_js"),
        F.count_if("has_rss").alias("_rss"),
        F.count_if("odd_limit").alias("_limit"),
        F.array_sort(F.collect_set("query")).alias("queries"),
        F.array_sort(F.collect_set("ua")).alias("uas"),
        F.array_sort(F.collect_set("ip")).alias("ips"),
        F.max_by("created", F.struct("time", "created")).alias("created"),
        F.max("time").alias("_latest"),
    )
    return agg.select(
        "uid",
        F.col("reqs").cast("long").alias("reqs"),
        half_up_rate(F.col("_no_js"), F.col("reqs")).alias("no_js_rate"),
        half_up_rate(F.col("_rss"), F.col("reqs")).alias("rss_rate"),
        half_up_rate(F.col("_limit"), F.col("reqs")).alias("limit_rate"),
        "queries",
        "uas",
        "ips",
        F.col("created").cast("long").alias("created"),
        F.round(F.greatest(F.lit(0.0), F.col("_latest")) - F.col("created"), 2).alias("tspan"),
    )
