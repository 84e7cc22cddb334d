"""Jobs over packed group matrices, the query dictionary and user summaries.

This is the spectral and evaluation half of detection: validate the packed
rows, decompose candidate groups, pick bot users and top queries, and
describe flagged groups by shared infrastructure and request traits.
The `*_SQL` constants state results in DuckDB SQL where SQL can say them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.functions.columns import join_on
from surgewatch.operators import campaigns, report
from surgewatch.operators.groups import classify_groups as classify_op
from surgewatch.operators.groups import group_focusness as focusness_op
from surgewatch.operators.groups import index_cells, pack_matrices as pack_op
from surgewatch.operators.spectral import (
    DEFAULT_MAX_TASK_CELLS,
    component_summary,
    correlated_groups as correlated_op,
    leading_loadings,
    select_bot_users as select_op,
    top_bot_queries as top_queries_op,
    user_residuals as residuals_op,
)
from surgewatch.params import DEFAULT_CUTOFF, DetectionParams
from surgewatch.plans.checkpoints import cut_lineage, work_dir
from surgewatch.sources.group_matrices import (
    MATRIX_COLUMNS,
    group_members,
    unpack_matrices as unpack_op,
    valid_matrices,
    validate_group_matrices as validate_op,
)
from surgewatch.sources.tables import read_table

DEFAULTS = DetectionParams()
GROUP = ["query", "url"]

# -- SQL building blocks --------------------------------------------------------

MATRIX_CTE = """
g AS (
  SELECT query, url, count(*) AS copies, any_value(uids) AS uids, any_value(cols) AS cols,
         any_value(rows) AS rows, any_value(data) AS data, any_value(qhashes) AS qhashes
  FROM group_matrices GROUP BY query, url
),
v AS (
  SELECT *, CASE
    WHEN len(rows) <> len(cols) OR len(rows) <> len(data) THEN 'length'
    WHEN len(list_filter(rows, lambda r: r < 0 OR r >= len(qhashes))) > 0
      OR len(list_filter(cols, lambda c: c < 0 OR c >= len(uids))) > 0 THEN 'index'
    WHEN len(list_distinct(list_zip(rows, cols))) <> len(rows) THEN 'cell'
    WHEN len(list_filter(data, lambda d: d < 1)) > 0 THEN 'value'
    ELSE 'ok' END AS status
  FROM g
),
ok AS (SELECT query, url, uids, cols, rows, data, qhashes FROM v WHERE status = 'ok'),
cells AS (
  SELECT query, url, uids[c + 1] AS uid, qhashes[r + 1] AS row_query, CAST(d AS BIGINT) AS submits
  FROM (SELECT query, url, uids, qhashes, unnest(rows) AS r, unnest(cols) AS c, unnest(data) AS d FROM ok)
),
pu AS (SELECT query, url, uid, count(*) AS nc, sum(submits) AS s FROM cells GROUP BY query, url, uid),
shape AS (
  SELECT pu.query, pu.url, count(*) AS n_users,
         (SELECT count(DISTINCT row_query) FROM cells c WHERE c.query = pu.query AND c.url = pu.url) AS n_queries,
         CAST(sum(nc) AS BIGINT) AS nnz, CAST(sum(s) AS BIGINT) AS total_submits,
         CAST(coalesce(sum(s) FILTER (WHERE nc = 1), 0) AS DOUBLE) / sum(s) AS focusness
  FROM pu GROUP BY pu.query, pu.url
),
mem AS (SELECT query, url, unnest(list_distinct(uids)) AS uid FROM ok),
dict AS (SELECT query_key, any_value(query) AS text, count(*) AS lines FROM query_dictionary GROUP BY query_key)"""


def _sql(body: str) -> str:
    return "WITH " + MATRIX_CTE + body


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid packed rows, materialised in the checkpoint folder because most
    jobs read them several times: for cells, for members and for sizes."""
    return cut_lineage(valid_matrices(read_table(spark, tables_dir, "group_matrices")))


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cut_lineage(unpack_op(_valid(spark, tables_dir)))


# -- validation and unpacking -------------------------------------------------------


def validate_group_matrices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status of every distinct packed row; rejected rows go to a quarantine."""
    checked = validate_op(read_table(spark, tables_dir, "group_matrices"))
    out_dir = out_dir or work_dir(spark, "matrix-quarantine")
    checked.filter(F.col("status") != "ok").write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return checked.select("query", "url", "status", F.col("copies").cast("long"))


VALIDATE_GROUP_MATRICES_SQL = _sql("\nSELECT query, url, status, copies FROM v")


def unpack_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero cells of every valid group with user and query keys."""
    return _cells(spark, tables_dir)


UNPACK_MATRICES_SQL = _sql("\nSELECT query, url, uid, row_query, submits, 1 AS value FROM cells")


def pack_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells packed again, with dense zero-based row and column numbers."""
    return pack_op(index_cells(_cells(spark, tables_dir)))


PACK_MATRICES_SQL = _sql("""
, ix AS (
  SELECT c.*, CAST(dense_rank() OVER (PARTITION BY query, url ORDER BY row_query) - 1 AS INTEGER) AS r,
         CAST(dense_rank() OVER (PARTITION BY query, url ORDER BY uid) - 1 AS INTEGER) AS c2
  FROM cells c
)
SELECT query, url, list_sort(list_distinct(list(uid))) AS uids, list_sort(list_distinct(list(row_query))) AS qhashes,
       list(r ORDER BY r, c2) AS rows, list(c2 ORDER BY r, c2) AS cols, list(submits ORDER BY r, c2) AS data
FROM ix GROUP BY query, url""")


# -- focusness and routing -----------------------------------------------------------


def group_focusness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of submits by single-query users, and the matrix shape."""
    return focusness_op(_cells(spark, tables_dir))


GROUP_FOCUSNESS_SQL = _sql("\nSELECT query, url, n_users, n_queries, nnz, total_submits, focusness FROM shape")


def classify_groups(spark: SparkSession, tables_dir: str, params: DetectionParams = DEFAULTS) -> DataFrame:
    """focused / skipped / candidate routing of every valid group."""
    g = classify_op(focusness_op(_cells(spark, tables_dir)), params.min_focusness, params.min_dim)
    return g.select("query", "url", "kind", "focusness")


def classify_groups_sql(p: DetectionParams = DEFAULTS) -> str:
    return _sql(f"""
SELECT query, url, CASE WHEN focusness > {p.min_focusness} THEN 'focused'
                        WHEN n_users < {p.min_dim} OR n_queries < {p.min_dim} THEN 'skipped'
                        ELSE 'candidate' END AS kind, focusness
FROM shape""")


CLASSIFY_GROUPS_SQL = classify_groups_sql()


# -- spectral stage ------------------------------------------------------------------------


def spectral_stage(cells: DataFrame, params: DetectionParams = DEFAULTS, max_task_cells: int = DEFAULT_MAX_TASK_CELLS) -> dict:
    """All spectral outputs for the groups of `cells` (query, url, uid,
    row_query, submits): groups, candidates' cells, loadings, components,
    correlated, residuals, bots, top queries."""
    # Each intermediate is checkpointed: later steps read it several times,
    # and short plans keep both recovery and planning cheap.
    groups = cut_lineage(classify_op(focusness_op(cells), params.min_focusness, params.min_dim))
    cand = groups.filter(F.col("kind") == "candidate").select(*GROUP)
    cand_cells = cut_lineage(join_on(cells, cand, GROUP, "left_semi"))
    loadings = cut_lineage(leading_loadings(cand_cells, max_task_cells))
    components = cut_lineage(component_summary(cand_cells, loadings))
    correlated = correlated_op(components, params.min_variance)
    residuals = residuals_op(cand_cells, loadings)
    bots = cut_lineage(select_op(residuals, correlated))
    top = top_queries_op(cand_cells, bots, correlated, params.top_queries)
    return dict(
        groups=groups, cand_cells=cand_cells, loadings=loadings, components=components,
        correlated=correlated, residuals=residuals, bots=bots, top_queries=top,
    )


def leading_component(spark: SparkSession, tables_dir: str, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Top singular value, energy and variance of every candidate group."""
    s = spectral_stage(_cells(spark, tables_dir), params)
    return s["components"].select(*GROUP, "sigma", "energy", "variance", "nnz")


def correlated_groups(spark: SparkSession, tables_dir: str, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Candidates whose leading component explains over min_variance, with k."""
    s = spectral_stage(_cells(spark, tables_dir), params)
    return s["correlated"].select(*GROUP, "variance", "n_users", "k")


def user_residuals(spark: SparkSession, tables_dir: str, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Each candidate-group user's squared distance from the leading direction."""
    return spectral_stage(_cells(spark, tables_dir), params)["residuals"]


def select_bot_users(spark: SparkSession, tables_dir: str, params: DetectionParams = DEFAULTS) -> DataFrame:
    """In each correlated group, the k users nearest the leading component."""
    return spectral_stage(_cells(spark, tables_dir), params)["bots"]


def top_bot_queries(spark: SparkSession, tables_dir: str, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Per correlated group, its top queries by the bot users' submits."""
    return spectral_stage(_cells(spark, tables_dir), params)["top_queries"]


def bot_group_records(s: dict) -> DataFrame:
    """One record per correlated group: focusness, variance, k, bot uids
    ascending, top queries in rank order and their group submits."""
    bots = s["bots"].groupBy(*GROUP).agg(F.array_sort(F.collect_list("uid")).alias("bot_uids"))
    top = s["top_queries"].groupBy(*GROUP).agg(F.sort_array(F.collect_list(F.struct("rank", "row_query", "group_submits"))).alias("_t"))
    top = top.select(
        *GROUP,
        F.transform("_t", lambda t: t["row_query"]).alias("top_queries"),
        F.transform("_t", lambda t: t["group_submits"]).alias("group_submits"),
    )
    base = join_on(s["correlated"].select(*GROUP, "variance", "k"), s["groups"].select(*GROUP, "focusness"), GROUP)
    out = join_on(join_on(base, bots, GROUP, "left"), top, GROUP, "left")
    return out.select(*GROUP, "focusness", "variance", "k", "bot_uids", "top_queries", "group_submits")


def spectral_group_scan(spark: SparkSession, tables_dir: str, params: DetectionParams = DEFAULTS, out_dir: str | None = None) -> DataFrame:
    """The spectral stage over packed matrices. Quarantines malformed rows,
    writes every decomposed group's variance and the correlated bot groups."""
    out_dir = out_dir or work_dir(spark, "spectral")
    checked = cut_lineage(validate_op(read_table(spark, tables_dir, "group_matrices")))
    checked.filter(F.col("status") != "ok").write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    valid = checked.filter(F.col("status") == "ok").select(*MATRIX_COLUMNS)
    s = spectral_stage(cut_lineage(unpack_op(valid)), params)
    s["components"].select(*GROUP, "variance").write.mode("errorifexists").parquet(f"{out_dir}/group_variance")
    bot_group_records(s).write.mode("errorifexists").parquet(f"{out_dir}/bot_groups")
    return spark.read.parquet(f"{out_dir}/bot_groups")


def export_leading_vectors(spark: SparkSession, tables_dir: str, params: DetectionParams = DEFAULTS, out_dir: str | None = None) -> DataFrame:
    """Each correlated group's leading left vector over the query keys of its
    matrix, with the query's submits, the group's variance and k; written as
    Parquet. A listed query without cells is a zero row: u 0, submits 0."""
    valid = _valid(spark, tables_dir)
    s = spectral_stage(cut_lineage(unpack_op(valid)), params)
    corr = s["correlated"].select(*GROUP, "variance", "k")
    rows = join_on(valid.select(*GROUP, F.explode(F.array_distinct("qhashes")).alias("row_query")), corr, GROUP)
    subs = join_on(s["cand_cells"], corr.select(*GROUP), GROUP, "left_semi").groupBy(*GROUP, "row_query").agg(
        F.sum("submits").cast("long").alias("submits")
    )
    vec = join_on(join_on(rows, s["loadings"].select(*GROUP, "row_query", "u"), GROUP + ["row_query"], "left"), subs, GROUP + ["row_query"], "left")
    out_dir = out_dir or work_dir(spark, "leading-vectors")
    vec.select(
        *GROUP,
        "row_query",
        F.coalesce("u", F.lit(0.0)).alias("u"),
        F.coalesce("submits", F.lit(0)).cast("long").alias("submits"),
        "variance",
        "k",
    ).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


# -- dictionary and decoding --------------------------------------------------------------


def dedupe_query_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One text per query key with the number of lines it had."""
    return report.dedupe_dictionary(read_table(spark, tables_dir, "query_dictionary")).select(
        "query_key", "query", F.col("lines").cast("long")
    )


DEDUPE_QUERY_DICTIONARY_SQL = "SELECT query_key, any_value(query) AS query, count(*) AS lines FROM query_dictionary GROUP BY query_key"


def decode_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every group's query keys turned back into text (null when unknown)."""
    keys = _valid(spark, tables_dir).select(*GROUP, F.explode(F.array_distinct("qhashes")).alias("row_query"))
    return report.decode_keys(keys, read_table(spark, tables_dir, "query_dictionary"), "row_query", "text")


DECODE_QUERIES_SQL = _sql("""
SELECT k.query, k.url, k.row_query, d.text FROM (SELECT DISTINCT query, url, unnest(qhashes) AS row_query FROM ok) k
LEFT JOIN dict d ON d.query_key = k.row_query""")


# -- member statistics and evaluation ------------------------------------------------------


def _members_and_stats(spark: SparkSession, tables_dir: str):
    members = group_members(_valid(spark, tables_dir))
    stats = read_table(spark, tables_dir, "user_summaries")
    return members, stats


def member_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group member's request statistics; null when the user has none."""
    members, stats = _members_and_stats(spark, tables_dir)
    s = stats.select(
        "uid", "js", "rss", "limit", "reqs", "created", "tspan",
        F.size("ip").alias("n_ips"), F.size("ua").alias("n_uas"),
    )
    return report.member_stats(members, s).select(
        *GROUP, "uid", "js", "rss", "limit", "reqs", "created", "tspan", "n_ips", "n_uas"
    )


MEMBER_STATS_SQL = _sql("""
SELECT m.query, m.url, m.uid, s.js, s.rss, s."limit", s.reqs, s.created, s.tspan,
       CAST(len(s.ip) AS INTEGER) AS n_ips, CAST(len(s.ua) AS INTEGER) AS n_uas
FROM mem m LEFT JOIN user_summaries s USING (uid)""")


def top_shared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, the share of members holding its most common IP and agent."""
    members, stats = _members_and_stats(spark, tables_dir)
    return report.top_shared(members, stats, ("ip", "ua")).select(*GROUP, "n_members", "top_ip_pct", "top_ua_pct")


_SHARED_CTE = """
, ipn AS (SELECT query, url, k, count(*) AS n FROM (
    SELECT m.query, m.url, m.uid, unnest(list_distinct(s.ip)) AS k FROM {members} m JOIN user_summaries s USING (uid))
  GROUP BY ALL),
uan AS (SELECT query, url, k, count(*) AS n FROM (
    SELECT m.query, m.url, m.uid, unnest(list_distinct(s.ua)) AS k FROM {members} m JOIN user_summaries s USING (uid))
  GROUP BY ALL),
ipt AS (SELECT query, url, max(n) AS n FROM ipn GROUP BY ALL),
uat AS (SELECT query, url, max(n) AS n FROM uan GROUP BY ALL),
avgs AS (SELECT m.query, m.url, count(*) AS n_with_stats, 100 * avg(s.js) AS js_avg, 100 * avg(s.rss) AS rss_avg,
                100 * avg(s."limit") AS limit_avg
         FROM {members} m JOIN user_summaries s USING (uid) GROUP BY ALL)"""

TOP_SHARED_SQL = _sql(_SHARED_CTE.format(members="mem") + """
SELECT m.query, m.url, count(DISTINCT m.uid) AS n_members,
       100.0 * coalesce(any_value(ipt.n), 0) / count(DISTINCT m.uid) AS top_ip_pct,
       100.0 * coalesce(any_value(uat.n), 0) / count(DISTINCT m.uid) AS top_ua_pct
FROM mem m LEFT JOIN ipt USING (query, url) LEFT JOIN uat USING (query, url) GROUP BY m.query, m.url""")


def feature_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, 100 x the mean no-script, feed and page-size rates."""
    members, stats = _members_and_stats(spark, tables_dir)
    return report.feature_averages(members, stats, ("js", "rss", "limit")).select(
        *GROUP, "n_with_stats", "js_avg", "rss_avg", "limit_avg"
    )


FEATURE_AVERAGES_SQL = _sql(_SHARED_CTE.format(members="mem") + """
SELECT ok.query, ok.url, coalesce(a.n_with_stats, 0) AS n_with_stats, a.js_avg, a.rss_avg, a.limit_avg
FROM ok LEFT JOIN avgs a USING (query, url)""")


def focused_group_report(spark: SparkSession, tables_dir: str, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Per focused group: query text, size, focusness, most shared IP and
    agent, and average request traits of its members."""
    valid = _valid(spark, tables_dir)
    foc = focusness_op(unpack_op(valid)).filter(F.col("focusness") > F.lit(params.min_focusness))
    groups = join_on(
        valid.select(*GROUP, F.size("uids").cast("long").alias("n_users"), F.size("qhashes").cast("long").alias("n_queries")),
        foc.select(*GROUP, "focusness"),
        GROUP,
    )
    members = join_on(group_members(valid), groups.select(*GROUP), GROUP, "left_semi")
    stats = read_table(spark, tables_dir, "user_summaries")
    return _describe(spark, tables_dir, groups, members, stats).select(
        *GROUP, "query_text", "n_users", "n_queries", "focusness", "top_ip_pct", "top_ua_pct",
        "js_avg", "rss_avg", "limit_avg",
    )


def _describe(spark, tables_dir, groups, members, stats) -> DataFrame:
    shared = report.top_shared(members, stats).select(*GROUP, "top_ip_pct", "top_ua_pct")
    avgs = report.feature_averages(members, stats, ("js", "rss", "limit")).select(*GROUP, "js_avg", "rss_avg", "limit_avg")
    out = join_on(join_on(groups, shared, GROUP, "left"), avgs, GROUP, "left")
    return report.decode_keys(out, read_table(spark, tables_dir, "query_dictionary"), "query", "query_text")


def focused_group_report_sql(p: DetectionParams = DEFAULTS) -> str:
    return _sql(f"""
, fg AS (SELECT ok.query, ok.url, len(ok.uids) AS n_users, len(ok.qhashes) AS n_queries, shape.focusness
         FROM ok JOIN shape USING (query, url) WHERE shape.focusness > {p.min_focusness}),
fm AS (SELECT m.* FROM mem m JOIN fg USING (query, url))""" + _SHARED_CTE.format(members="fm") + """
SELECT fg.query, fg.url, d.text AS query_text, fg.n_users, fg.n_queries, fg.focusness,
       100.0 * coalesce(ipt.n, 0) / fg.n_users AS top_ip_pct, 100.0 * coalesce(uat.n, 0) / fg.n_users AS top_ua_pct,
       a.js_avg, a.rss_avg, a.limit_avg
FROM fg LEFT JOIN ipt USING (query, url) LEFT JOIN uat USING (query, url) LEFT JOIN avgs a USING (query, url)
LEFT JOIN dict d ON d.query_key = fg.query""")


FOCUSED_GROUP_REPORT_SQL = focused_group_report_sql()


def correlated_group_report(spark: SparkSession, tables_dir: str, params: DetectionParams = DEFAULTS) -> DataFrame:
    """Per correlated group: query text, bot count, focusness, top query
    texts, shared IP and agent, and average traits of the selected bots."""
    s = spectral_stage(_cells(spark, tables_dir), params)
    records = cut_lineage(bot_group_records(s))
    groups = records.select(*GROUP, "focusness", "variance", "top_queries", F.size("bot_uids").cast("long").alias("n_bots"))
    members = s["bots"].select(*GROUP, "uid")
    stats = read_table(spark, tables_dir, "user_summaries")
    out = cut_lineage(_describe(spark, tables_dir, groups, members, stats))
    out = report.decode_key_lists(out, read_table(spark, tables_dir, "query_dictionary"), "top_queries", "top_query_texts")
    return out.select(
        *GROUP, "query_text", "n_bots", "focusness", "variance", "top_query_texts", "top_ip_pct", "top_ua_pct",
        "js_avg", "rss_avg", "limit_avg",
    )


# -- account age, shared infrastructure, campaigns -------------------------------------------

NEW_ACCOUNT_SINCE = DEFAULT_CUTOFF - 30 * 86400


def group_account_age(spark: SparkSession, tables_dir: str, since: int = NEW_ACCOUNT_SINCE) -> DataFrame:
    """Per group: dated members, the newest account and the share created
    within 30 days before the cutoff."""
    members, stats = _members_and_stats(spark, tables_dir)
    dated = members.join(stats.select("uid", "created").filter(F.col("created").isNotNull()), "uid", "inner")
    agg = dated.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n_dated"),
        F.max("created").alias("newest"),
        (F.count_if(F.col("created") >= F.lit(since)) / F.count(F.lit(1))).alias("share_new"),
    )
    valid = _valid(spark, tables_dir).select(*GROUP)
    out = join_on(valid, agg, GROUP, "left")
    return out.select(*GROUP, F.coalesce("n_dated", F.lit(0)).cast("long").alias("n_dated"), "newest", "share_new")


def group_account_age_sql(since: int = NEW_ACCOUNT_SINCE) -> str:
    return _sql(f"""
, dated AS (SELECT m.query, m.url, s.created FROM mem m JOIN user_summaries s USING (uid) WHERE s.created IS NOT NULL)
SELECT ok.query, ok.url, count(d.created) AS n_dated, max(d.created) AS newest,
       CASE WHEN count(d.created) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE d.created >= {since}) AS DOUBLE) / count(d.created) END AS share_new
FROM ok LEFT JOIN dated d USING (query, url) GROUP BY ok.query, ok.url""")


GROUP_ACCOUNT_AGE_SQL = group_account_age_sql()


def shared_ip_hubs(spark: SparkSession, tables_dir: str, min_users: int = 20) -> DataFrame:
    """IP keys held by at least `min_users` group members, with the number of
    groups those members belong to."""
    members, stats = _members_and_stats(spark, tables_dir)
    user_ips = stats.select("uid", F.explode(F.array_distinct("ip")).alias("ip")).join(
        members.select("uid").distinct(), "uid", "left_semi"
    )
    per_ip = user_ips.groupBy("ip").agg(F.count(F.lit(1)).alias("n_users")).filter(F.col("n_users") >= min_users)
    hub_users = user_ips.join(per_ip.select("ip"), "ip", "left_semi")
    n_groups = hub_users.join(members, "uid").select("ip", *GROUP).distinct().groupBy("ip").agg(
        F.count(F.lit(1)).alias("n_groups")
    )
    return per_ip.join(n_groups, "ip", "left").select(
        "ip", F.col("n_users").cast("long"), F.coalesce("n_groups", F.lit(0)).cast("long").alias("n_groups")
    )


SHARED_IP_HUBS_SQL = _sql("""
, ui AS (SELECT DISTINCT s.uid, unnest(list_distinct(s.ip)) AS ip FROM user_summaries s WHERE s.uid IN (SELECT uid FROM mem)),
hubs AS (SELECT ip, count(*) AS n_users FROM ui GROUP BY ip HAVING count(*) >= 20)
SELECT h.ip, h.n_users, (SELECT count(DISTINCT (m.query, m.url)) FROM ui JOIN mem m USING (uid) WHERE ui.ip = h.ip) AS n_groups
FROM hubs h""")


def group_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of groups sharing members, with shared count and Jaccard."""
    return campaigns.group_overlap(group_members(_valid(spark, tables_dir)))


GROUP_OVERLAP_SQL = _sql("""
, sz AS (SELECT query, url, count(*) AS n FROM mem GROUP BY ALL),
sh AS (SELECT a.query AS query_a, a.url AS url_a, b.query AS query_b, b.url AS url_b, count(*) AS shared
       FROM mem a JOIN mem b ON a.uid = b.uid AND (a.query, a.url) < (b.query, b.url) GROUP BY ALL)
SELECT sh.*, CAST(shared AS DOUBLE) / (sa.n + sb.n - shared) AS jaccard FROM sh
JOIN sz sa ON sa.query = sh.query_a AND sa.url = sh.url_a JOIN sz sb ON sb.query = sh.query_b AND sb.url = sh.url_b""")


def campaign_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group labelled with its campaign: the connected component of
    groups linked by shared members."""
    valid = _valid(spark, tables_dir)
    return campaigns.campaign_components(valid.select(*GROUP), group_members(valid))


def similar_groups_sketch(spark: SparkSession, tables_dir: str, min_jaccard: float = 0.5) -> DataFrame:
    """Pairs of groups with similar member sets via MinHash LSH."""
    return campaigns.similar_groups(group_members(_valid(spark, tables_dir)), min_jaccard)


def write_group_reports(spark: SparkSession, tables_dir: str, params: DetectionParams = DEFAULTS, out_dir: str | None = None) -> DataFrame:
    """One text block per flagged group (focused and correlated), written as
    text files, one folder per kind."""
    out_dir = out_dir or work_dir(spark, "group-reports")
    focused = report.report_blocks(focused_group_report(spark, tables_dir, params), "focused")
    correlated = report.report_blocks(correlated_group_report(spark, tables_dir, params), "correlated")
    blocks = focused.unionByName(correlated)
    blocks.write.mode("errorifexists").parquet(f"{out_dir}/blocks")
    blocks = spark.read.parquet(f"{out_dir}/blocks")
    for kind in ("focused", "correlated"):
        blocks.filter(F.col("kind") == kind).orderBy("query", "url").select("block").write.mode("errorifexists").text(
            f"{out_dir}/{kind}"
        )
    return blocks
