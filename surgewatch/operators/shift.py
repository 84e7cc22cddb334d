"""Distribution shift per query and the suspicious-pair rule.

For one query, URL i has h_i history and c_i current clicks; H and C are their
sums, N the number of URLs seen in either period and Z those with h_i = 0.
Queries with C = 0 are not scored.

    p_i = c_i / C
    q_i = 1/N if Z = N, epsilon if h_i = 0, else h_i / (H (1 + Z epsilon))
    kld = sum_i p_i max(ln(p_i / q_i), 0) + ln(C / (1 + H))

This is deliberately not textbook KL divergence: negative terms are clipped,
q need not sum to 1 and the volume term can make the score negative.

All per-query quantities are computed with a grouped aggregate and joined back
rather than with a window, so a query with very many URLs is aggregated
partially on every executor instead of being gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def click_distributions(histogram: DataFrame, epsilon: float, by: Sequence[str] = ("query",)) -> DataFrame:
    """Each URL's current share p and smoothed history share q within its query.

    Input: histogram with *by, url, hist_clicks, cur_clicks (plus any other
    columns, which are kept). Output adds p, q and the query totals
    cur_total (C), hist_total (H), n_urls (N), n_unseen (Z).
    """
    by = list(by)
    totals = (
        histogram.groupBy(*by)
        .agg(
            F.sum("cur_clicks").alias("cur_total"),
            F.sum("hist_clicks").alias("hist_total"),
            F.count(F.lit(1)).alias("n_urls"),
            F.count_if(F.col("hist_clicks") == 0).alias("n_unseen"),
        )
        .filter(F.col("cur_total") > 0)
    )
    eps = F.lit(float(epsilon))
    q = (
        F.when(F.col("n_unseen") == F.col("n_urls"), F.lit(1.0) / F.col("n_urls"))
        .when(F.col("hist_clicks") == 0, eps)
        .otherwise(F.col("hist_clicks") / (F.col("hist_total") * (F.lit(1.0) + F.col("n_unseen") * eps)))
    )
    return (
        histogram.join(totals, on=by, how="inner")
        .withColumn("p", F.col("cur_clicks") / F.col("cur_total"))
        .withColumn("q", q)
    )


def query_divergence(distributions: DataFrame, by: Sequence[str] = ("query",)) -> DataFrame:
    """Clipped divergence plus log volume ratio per query.

    Output: *by, kld, cur_total, hist_total, n_urls. Terms with p = 0 add 0
    (Spark's ln(0) is null, so the p > q guard also protects against it).
    """
    by = list(by)
    term = F.when(F.col("p") > F.col("q"), F.col("p") * F.log(F.col("p") / F.col("q"))).otherwise(F.lit(0.0))
    return (
        distributions.groupBy(*by, "cur_total", "hist_total", "n_urls")
        .agg(F.sum(term).alias("_terms"))
        .select(
            *by,
            (F.col("_terms") + F.log(F.col("cur_total") / (F.lit(1) + F.col("hist_total")))).alias("kld"),
            "cur_total",
            "hist_total",
            "n_urls",
        )
    )


def scored_pairs(distributions: DataFrame, divergence: DataFrame, by: Sequence[str] = ("query",)) -> DataFrame:
    """Every scored pair with its query's kld and the pair's changes.

    Both inputs are partitioned on the query key, so the join adds no shuffle.
    Output: *by, url, kld, n_users, rel_change (p - q), abs_change (c - h),
    cur_clicks, hist_clicks, p, q.
    """
    by = list(by)
    return distributions.join(divergence.select(*by, "kld"), on=by, how="inner").select(
        *by,
        "url",
        "kld",
        "n_users",
        (F.col("p") - F.col("q")).alias("rel_change"),
        (F.col("cur_clicks") - F.col("hist_clicks")).alias("abs_change"),
        "cur_clicks",
        "hist_clicks",
        "p",
        "q",
    )


def pair_rule(min_kld: float, min_users: int):
    """The strict pair filter: shifted query, enough users, grown share or count."""
    return (
        (F.col("kld") > F.lit(float(min_kld)))
        & (F.col("n_users") > F.lit(int(min_users)))
        & ((F.col("p") > F.col("q")) | (F.col("cur_clicks") > F.col("hist_clicks")))
    )


def suspicious_pairs(
    distributions: DataFrame,
    divergence: DataFrame,
    min_kld: float,
    min_users: int,
    by: Sequence[str] = ("query",),
) -> DataFrame:
    """Pairs of a shifted query with enough users that grew in share or count.

    Output: *by, url, kld, n_users, rel_change, abs_change, cur_clicks.
    """
    by = list(by)
    return (
        scored_pairs(distributions, divergence, by)
        .filter(pair_rule(min_kld, min_users))
        .select(*by, "url", "kld", "n_users", "rel_change", "abs_change", "cur_clicks")
    )


def pair_members(events: DataFrame, pairs: DataFrame, cutoff: float) -> DataFrame:
    """The distinct current users of each pair: (query, url, uid).

    A null-safe semi-join keeps only current facts of surviving pairs; the set
    of users is never collected per pair.
    """
    current = events.filter(F.col("time") >= F.lit(cutoff)).select("query", "url", "uid")
    keys = pairs.select("query", "url")
    cond = current["query"].eqNullSafe(keys["query"]) & current["url"].eqNullSafe(keys["url"])
    return current.join(keys, cond, "left_semi").distinct()


def query_targets(pairs: DataFrame) -> DataFrame:
    """Per query with pairs, its suspicious URLs sorted ascending, null first.

    The URL is wrapped in a struct because collect_list drops bare nulls.
    Output: query, urls, n_urls.
    """
    return (
        pairs.groupBy("query")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("url").alias("url")))).alias("_u"))
        .select(
            "query",
            F.transform("_u", lambda s: s["url"]).alias("urls"),
            F.size("_u").cast("long").alias("n_urls"),
        )
    )


def top_divergent_queries(divergence: DataFrame, events: DataFrame, cutoff: float, n: int = 100) -> DataFrame:
    """The n queries with the highest kld (ties by query text, byte order).

    A global top-n is planned as a per-partition top-n followed by one small
    merge (TakeOrderedAndProject), never a full sort.
    Output: rank, query, kld, n_users (distinct current users of the query).
    """
    top = divergence.orderBy(F.col("kld").desc(), F.col("query").asc()).limit(n)
    users = (
        events.filter(F.col("time") >= F.lit(cutoff))
        .join(top.select("query"), "query", "left_semi")
        .groupBy("query")
        .agg(F.count_distinct("uid").alias("n_users"))
    )
    ranked = top.join(users, "query", "left").select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
        "query",
        "kld",
        F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
    )
    return ranked


def _rank_window():
    from pyspark.sql import Window

    # At most n rows reach this window, so one partition is fine.
    return Window.orderBy(F.col("kld").desc(), F.col("query").asc())
