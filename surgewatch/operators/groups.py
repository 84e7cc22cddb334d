"""Groups: the users behind each suspicious pair and their query x user matrices.

A group is identified by its pair (query, url); url may be null (the no-click
bucket) or, for packed matrices, a 64-bit key where 0 means no click. Matrix
cells are long rows (query, url, uid, row_query, submits): a group's cells hold
every member's whole current query vector, so a user in several groups brings
the same vector to each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.functions.columns import group_join_condition, join_on

GROUP = ["query", "url"]


def suspicious_users(members: DataFrame) -> DataFrame:
    """The distinct suspicious users: (uid)."""
    return members.select("uid").distinct()


def user_targets(members: DataFrame) -> DataFrame:
    """Per user, the suspicious pairs they belong to, sorted by query then url
    (null url first). Output: uid, n_targets, targets array<struct<query,url>>.
    """
    return (
        members.groupBy("uid")
        .agg(F.sort_array(F.collect_set(F.struct("query", "url"))).alias("targets"))
        .select("uid", F.size("targets").cast("long").alias("n_targets"), "targets")
    )


def suspect_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Current-folder requests made by suspicious users (a left semi-join).

    The suspect list grows with the data, so the join strategy is left to
    adaptive execution: it broadcasts only when the measured size allows.
    """
    return requests.filter(F.col("source") == "current").join(users.select("uid"), "uid", "left_semi")


def user_query_counts(suspect: DataFrame, cutoff: float) -> DataFrame:
    """Submits per (uid, query) at or after the cutoff: requests, not clicks."""
    return (
        suspect.filter(F.col("time") >= F.lit(cutoff))
        .groupBy("uid", "query")
        .agg(F.count(F.lit(1)).alias("submits"))
    )


def query_dictionary(suspect: DataFrame, cutoff: float) -> DataFrame:
    """Distinct query texts of the counted requests: (query)."""
    return suspect.filter(F.col("time") >= F.lit(cutoff)).select("query").distinct()


def user_profiles(targets: DataFrame, user_queries: DataFrame) -> DataFrame:
    """One profile per user present in both inputs (inner join on uid).

    Output: uid, targets, queries array<struct<query, submits>> sorted by
    query, n_queries, total_submits.
    """
    queries = user_queries.groupBy("uid").agg(
        F.sort_array(F.collect_list(F.struct("query", "submits"))).alias("queries"),
        F.count(F.lit(1)).alias("n_queries"),
        F.sum("submits").alias("total_submits"),
    )
    return targets.select("uid", "targets").join(queries, "uid", "inner")


def group_cells(members: DataFrame, user_queries: DataFrame) -> DataFrame:
    """Every member's whole query vector, per group.

    Output: query, url (the group), uid, row_query, submits. Members without
    submits add nothing. Skewed users (many groups, many queries) are split by
    adaptive skew-join handling.
    """
    uq = user_queries.select("uid", F.col("query").alias("row_query"), "submits")
    return members.select("query", "url", "uid").join(uq, "uid", "inner").select(
        "query", "url", "uid", "row_query", "submits"
    )


def group_focusness(cells: DataFrame) -> DataFrame:
    """Share of a group's submits made by single-query users, and its shape.

    Per-user totals are computed once per (group, user) and then summed per
    group, so the heavy aggregation runs partially on every executor.
    Output: query, url, n_users, n_queries, nnz, total_submits, focusness.
    """
    per_user = cells.groupBy("query", "url", "uid").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("submits").alias("user_submits")
    )
    shape = per_user.groupBy("query", "url").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.sum("n_cells").alias("nnz"),
        F.sum("user_submits").alias("total_submits"),
        F.sum(F.when(F.col("n_cells") == 1, F.col("user_submits")).otherwise(F.lit(0))).alias("_single"),
    )
    n_queries = (
        cells.select("query", "url", "row_query")
        .distinct()
        .groupBy("query", "url")
        .agg(F.count(F.lit(1)).alias("n_queries"))
    )
    joined = shape.join(n_queries, group_join_condition(shape, n_queries), "inner")
    return joined.select(
        shape["query"],
        shape["url"],
        F.col("n_users").cast("long").alias("n_users"),
        F.col("n_queries").cast("long").alias("n_queries"),
        F.col("nnz").cast("long").alias("nnz"),
        F.col("total_submits").cast("long").alias("total_submits"),
        (F.col("_single") / F.col("total_submits")).alias("focusness"),
    )


def classify_groups(groups: DataFrame, min_focusness: float, min_dim: int | None = None) -> DataFrame:
    """Route each group: 'focused' when focusness is strictly above the
    threshold; with `min_dim`, the rest is 'skipped' when it has fewer than
    min_dim users or queries and 'candidate' otherwise; without it, the rest is
    'remaining'. Adds column kind.
    """
    focused = F.col("focusness") > F.lit(float(min_focusness))
    if min_dim is None:
        kind = F.when(focused, F.lit("focused")).otherwise(F.lit("remaining"))
    else:
        small = (F.col("n_users") < F.lit(min_dim)) | (F.col("n_queries") < F.lit(min_dim))
        kind = F.when(focused, F.lit("focused")).when(small, F.lit("skipped")).otherwise(F.lit("candidate"))
    return groups.withColumn("kind", kind)


def index_cells(cells: DataFrame, hot_group: int = 200_000) -> DataFrame:
    """Dense zero-based row (query) and column (user) numbers within each group.

    Numbers follow key order, so they are deterministic. They are ranks of
    the distinct labels joined back, so ranking sees one row per label, not
    per cell; a group with more than `hot_group` distinct labels is ranked
    with a range sort across tasks rather than in one window partition.
    Adds row, col.
    """
    from surgewatch.operators.spectral import rank_within

    def numbered(label: str, out: str) -> DataFrame:
        labels = cells.select("query", "url", label).distinct()
        sizes = labels.groupBy("query", "url").agg(F.count(F.lit(1)).alias("_n"))
        labels = join_on(labels, sizes, ["query", "url"])
        ranked = rank_within(labels.filter(F.col("_n") <= hot_group), ["query", "url"], label, "_r", hot=False)
        if sizes.filter(F.col("_n") > hot_group).limit(1).count() > 0:
            large = rank_within(labels.filter(F.col("_n") > hot_group), ["query", "url"], label, "_r", hot=True)
            ranked = ranked.unionByName(large)
        return ranked.select("query", "url", label, (F.col("_r") - 1).cast("int").alias(out))

    with_rows = join_on(cells, numbered("row_query", "row"), ["query", "url", "row_query"])
    return join_on(with_rows, numbered("uid", "col"), ["query", "url", "uid"]).select(
        "query", "url", "uid", "row_query", "submits", "row", "col"
    )


def pack_matrices(indexed: DataFrame) -> DataFrame:
    """One packed row per group: uids and qhashes ascending, cells ordered by
    (row, col) with their submits. For export only; nothing downstream needs
    a whole group in one row.
    Output: query, url, uids, qhashes, rows, cols, data.
    """
    packed = indexed.groupBy("query", "url").agg(
        F.sort_array(F.collect_list(F.struct("row", "col", "submits"))).alias("_cells"),
        F.array_sort(F.collect_set("uid")).alias("uids"),
        F.array_sort(F.collect_set("row_query")).alias("qhashes"),
    )
    return packed.select(
        "query",
        "url",
        "uids",
        "qhashes",
        F.transform("_cells", lambda c: c["row"]).alias("rows"),
        F.transform("_cells", lambda c: c["col"]).alias("cols"),
        F.transform("_cells", lambda c: c["submits"]).alias("data"),
    )
