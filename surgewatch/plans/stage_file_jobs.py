"""Flag and describe groups from the text files that an earlier run left.

Three kinds of files, one record per line:

    groups      a JSON object with query, url (0: no click), foc (the group's
                focusness) and the packed matrix: uids, cols, rows, data, qhashes
    dictionary  query key, tab, text
    statistics  account key, tab, a JSON object with the account's rates
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgewatch.functions.columns import join_on
from surgewatch.operators.report import decode_keys, feature_averages
from surgewatch.params import DetectionParams
from surgewatch.plans.checkpoints import cut_lineage
from surgewatch.plans.matrix_jobs import bot_group_records, spectral_stage
from surgewatch.plans.store import StageStore
from surgewatch.sources.group_matrices import MATRIX_COLUMNS, group_members, matrix_reject_reason, unpack_matrices
from surgewatch.sources.stage_text import read_lines

GROUP = ["query", "url"]
KEYS, NUMBERS = T.ArrayType(T.LongType()), T.ArrayType(T.IntegerType())
GROUP_LINE = (
    T.StructType().add("query", T.LongType()).add("url", T.LongType()).add("foc", T.DoubleType())
    .add("uids", KEYS).add("cols", NUMBERS).add("rows", NUMBERS).add("data", KEYS).add("qhashes", KEYS)
)
DICTIONARY_LINE = T.StructType().add("query_key", T.LongType()).add("query", T.StringType())
TRAITS = ("js", "rss", "limit")
STATISTICS_LINE = T.StructType([T.StructField("uid", T.LongType()), *(T.StructField(t, T.DoubleType()) for t in TRAITS)])


def parse_group_lines(lines: DataFrame) -> DataFrame:
    """Text lines (value) with their fields and a reason: null for a usable
    group, `parse` if the line lacks a field, else the matrix fault."""
    parsed = lines.select("value", F.from_json("value", GROUP_LINE, {"mode": "PERMISSIVE"}).alias("g")).select("value", "g.*")
    whole = F.lit(True)
    for field in GROUP_LINE.names:
        whole &= F.col(field).isNotNull()
    return parsed.withColumn("reason", F.when(~whole, F.lit("parse")).otherwise(matrix_reject_reason()))


def evaluate_files(spark: SparkSession, groups: str, dictionary: str, statistics: str, out_dir: str, params: DetectionParams = DetectionParams()) -> DataFrame:
    """One row per flagged group of the files: query, url, kind, score,
    n_flagged, query_text and the average traits of its flagged accounts.

    Groups whose stated focusness is above min_focusness are focused, with all
    their accounts; others are decomposed. `out_dir` gets the rejected lines
    (`quarantine`), the variance of each decomposed group (`group_variance`) and
    the correlated groups with their bots and top queries (`bot_groups`)."""
    store = StageStore(spark, out_dir)
    lines = cut_lineage(parse_group_lines(spark.read.text(groups)))
    store.stage("quarantine", lambda: lines.filter("reason is not null").select("value", "reason"))
    # Repeated lines of a group are copies.
    valid = lines.filter("reason is null").groupBy(*GROUP).agg(*[F.first(c).alias(c) for c in GROUP_LINE.names if c not in GROUP])
    valid = cut_lineage(valid)
    focused = F.col("foc") > params.min_focusness
    s = spectral_stage(cut_lineage(unpack_matrices(valid.filter(~focused).select(*MATRIX_COLUMNS))), params)
    store.stage("group_variance", lambda: s["components"].select(*GROUP, "variance"))
    store.stage("bot_groups", lambda: bot_group_records(s))
    kinds = valid.filter(focused).select(*GROUP, F.lit("focused").alias("kind"), F.col("foc").alias("score"))
    kinds = kinds.unionByName(s["correlated"].select(*GROUP, F.lit("correlated").alias("kind"), F.col("variance").alias("score")))
    flagged = cut_lineage(group_members(valid.filter(focused)).unionByName(s["bots"].select(*GROUP, "uid")))
    sizes = flagged.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_flagged"))
    stats = read_lines(spark, statistics, "keyed_json", STATISTICS_LINE, "uid").dropDuplicates(["uid"])
    out = join_on(join_on(kinds, sizes, GROUP), feature_averages(flagged, stats, TRAITS), GROUP, "left")
    texts = read_lines(spark, dictionary, "keyed_text", DICTIONARY_LINE, "query_key")
    out = decode_keys(out, texts, "query", "query_text")
    return store.stage("report", lambda: out.select(*GROUP, "kind", "score", "n_flagged", "query_text", *[f"{t}_avg" for t in TRAITS]))
