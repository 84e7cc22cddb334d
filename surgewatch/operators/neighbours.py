"""Accounts that search for nearly the same queries as flagged ones.

Two accounts are alike if the queries both have make up at least `min_percent`
of the queries that either has. Equal sets are compared once, however many
accounts have them. Of each set, only its rarest queries look for partners: sets
that are alike always share one of the first n - ceil(n * min_percent / 100) + 1
of their n queries, in any order that all sets follow. So a query that half of
all accounts have brings no pairs together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgewatch.plans.checkpoints import cut_lineage


def query_sets(queries: DataFrame, min_queries: int) -> DataFrame:
    """uid and its distinct queries, rarest first, of accounts with at least
    `min_queries`. `queries` has the columns uid and query."""
    queries = cut_lineage(queries.select("uid", "query").distinct())
    spread = queries.groupBy("query").agg(F.count(F.lit(1)).alias("n"))
    ranked = queries.join(spread, "query").groupBy("uid").agg(F.sort_array(F.collect_list(F.struct("n", "query"))).alias("ranked"))
    return ranked.filter(F.size("ranked") >= min_queries).select("uid", F.transform("ranked", lambda r: r["query"]).alias("queries"))


def _rarest(min_percent: int) -> Column:
    n = F.size("queries")
    return F.slice("queries", F.lit(1), n - F.floor((n * min_percent + 99) / 100).cast("int") + 1)


def accounts_like_flagged(queries: DataFrame, flagged: DataFrame, min_percent: int = 80, min_queries: int = 3) -> DataFrame:
    """Accounts that are not flagged but alike to a flagged one.

    Output: uid, n_queries, n_alike (flagged accounts alike to it), similarity
    (the highest) and closest_uid (who has it; ties by smaller uid). Accounts
    with fewer than `min_queries` queries take no part.
    """
    marks = flagged.select("uid", F.lit(True).alias("bot")).distinct()
    accounts = cut_lineage(query_sets(queries, min_queries).join(marks, "uid", "left"))
    bot = F.col("bot").isNotNull()
    sets = accounts.groupBy("queries").agg(
        F.min("uid").alias("id"), F.count_if(bot).alias("n_bots"), F.count_if(~bot).alias("n_others"), F.min(F.when(bot, F.col("uid"))).alias("bot_uid")
    )
    sets = cut_lineage(sets)
    asking, known = sets.filter("n_others > 0"), sets.filter("n_bots > 0")
    keys = lambda side, name: side.select(F.col("id").alias(name), F.size("queries").alias(f"n_{name}"), F.explode(_rarest(min_percent)).alias("query"))
    fits = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * min_percent
    pairs = keys(asking, "a").join(keys(known, "b"), "query").filter(fits).select("a", "b").distinct()
    own = asking.select(F.col("id").alias("a"), F.col("queries").alias("own"))
    theirs = known.select(F.col("id").alias("b"), F.col("queries").alias("theirs"), "n_bots", "bot_uid")
    common = F.size(F.array_intersect("own", "theirs"))
    met = pairs.join(own, "a").join(theirs, "b").withColumn("common", common)
    met = met.withColumn("union", F.size("own") + F.size("theirs") - F.col("common")).filter(F.col("common") * 100 >= F.col("union") * min_percent)
    best = met.groupBy(F.col("a").alias("id")).agg(
        F.sum("n_bots").alias("n_alike"), F.min(F.struct((-F.col("common") / F.col("union")).alias("less"), "bot_uid")).alias("best")
    )
    alike = best.join(asking.select("id", "queries"), "id").drop("id")
    return accounts.filter(~bot).join(alike, "queries").select(
        "uid", F.size("queries").cast("long").alias("n_queries"), "n_alike", (-F.col("best.less")).alias("similarity"), F.col("best.bot_uid").alias("closest_uid")
    )
