"""Click facts and the per (query, URL) click histogram.

A valid request gives one fact per clicked result, weighted by its number of
click elements. A request where no result was clicked (an empty result list
included) gives one *no-click* fact: url null, weight 1. The no-click bucket is
an ordinary URL for every later stage. A result with an empty click list adds
weight 0, which suppresses the no-click fact without adding a click.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _fact_array(result: Column) -> Column:
    clicked = F.filter(result, lambda r: r["clicks"].isNotNull())
    no_click = F.array(
        F.struct(F.lit(None).alias("url"), F.lit(1).cast("long").alias("weight"))
    )
    per_result = F.transform(
        clicked,
        lambda r: F.struct(r["url"].alias("url"), F.size(r["clicks"]).cast("long").alias("weight")),
    )
    return F.when(F.size(clicked) == 0, no_click).otherwise(per_result)


def click_events(requests: DataFrame) -> DataFrame:
    """One row per (request row, clicked result) with positive weight.

    Input: valid requests (see `sources.search_log.valid_requests`).
    Output: request_id, query, uid, time, url, weight. Repeated request rows
    stay repeated; zero-weight results are dropped.
    """
    return (
        requests.select(
            "request_id", "query", "uid", "time", F.inline(_fact_array(F.col("result")))
        ).filter(F.col("weight") > 0)
    )


def click_facts(requests: DataFrame, cutoff: float) -> DataFrame:
    """Weighted click facts per (request_id, url), tagged history or current.

    Weights sum over the results of a request and over its repeated rows.
    Columns: request_id, url, query, uid, time, weight, is_current.
    """
    return (
        click_events(requests)
        .groupBy("request_id", "url", "query", "uid", "time")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("is_current", F.col("time") >= F.lit(cutoff))
        .select("request_id", "url", "query", "uid", "time", "weight", "is_current")
    )


def click_histogram(events: DataFrame, cutoff: float, by=("query", "url")) -> DataFrame:
    """History clicks, current clicks and exact distinct current users per key.

    Sums aggregate partially before the shuffle; the distinct count is planned
    by Spark as a two-level aggregation that first spreads on (key, uid), so a
    hot query does not land in one task.
    Columns: *by, hist_clicks, cur_clicks, n_users.
    """
    current = F.col("time") >= F.lit(cutoff)
    return events.groupBy(*by).agg(
        F.sum(F.when(~current, F.col("weight")).otherwise(F.lit(0))).cast("long").alias("hist_clicks"),
        F.sum(F.when(current, F.col("weight")).otherwise(F.lit(0))).cast("long").alias("cur_clicks"),
        F.count_distinct(F.when(current, F.col("uid"))).alias("n_users"),
    )


def with_earlier_clicks(histogram: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """The histogram with clicks of earlier logs (query, url, clicks) added to
    its history clicks. Pairs that only those logs have get rows of their own."""
    if earlier is None:
        return histogram
    zero = F.lit(0).cast("long")
    old = earlier.select("query", "url", F.col("clicks").cast("long").alias("hist_clicks"), zero.alias("cur_clicks"), zero.alias("n_users"))
    sums = [F.sum(c).cast("long").alias(c) for c in ("hist_clicks", "cur_clicks", "n_users")]
    return histogram.unionByName(old).groupBy("query", "url").agg(*sums)


def split_by_account(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Clicks per (query, url): all_clicks, and clean_clicks without those of
    the given accounts (uid, each once)."""
    marked = events.join(accounts.select("uid", F.lit(True).alias("_out")), "uid", "left")
    return marked.groupBy("query", "url").agg(
        F.sum("weight").cast("long").alias("all_clicks"),
        F.sum(F.when(F.col("_out"), 0).otherwise(F.col("weight"))).cast("long").alias("clean_clicks"),
    )
