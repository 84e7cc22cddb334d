"""The structured search log and the validity rules every job applies to it.

One row is one search request:

    request_id bigint, source string ('history' or 'current' folder),
    time string (epoch seconds as text), query string,
    user struct<id string, created bigint>,
    result array<struct<url string, clicks array<string>>>,
    ip string, ua string, rss string, limit string, js_events string

A request is *valid* when its time is a finite number after trimming blanks,
query, user.id and result are present, and every clicked result (non-null
clicks) carries a url. Invalid rows are skipped by the detection jobs and
reported by `malformed_requests` with the first failed check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgewatch.functions.columns import numeric_time

RESULT_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("url", T.StringType()),
            T.StructField("clicks", T.ArrayType(T.StringType())),
        ]
    )
)

SEARCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField(
            "user",
            T.StructType(
                [T.StructField("id", T.StringType()), T.StructField("created", T.LongType())]
            ),
        ),
        T.StructField("result", RESULT_TYPE),
        T.StructField("ip", T.StringType()),
        T.StructField("ua", T.StringType()),
        T.StructField("rss", T.StringType()),
        T.StructField("limit", T.StringType()),
        T.StructField("js_events", T.StringType()),
    ]
)

# Reasons, in the order the checks are applied.
REJECT_REASONS = ("time", "query", "user", "result", "url")


def read_search_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan the structured log from Parquet (both folders as one bag)."""
    return spark.read.parquet(path)


def _clicked_without_url(result: Column) -> Column:
    return F.exists(result, lambda r: r["clicks"].isNotNull() & r["url"].isNull())


def reject_reason(log: DataFrame) -> Column:
    """The first failed validity check of a row, or null for a valid row."""
    return (
        F.when(numeric_time("time").isNull(), F.lit("time"))
        .when(F.col("query").isNull(), F.lit("query"))
        .when(F.col("user.id").isNull(), F.lit("user"))
        .when(F.col("result").isNull(), F.lit("result"))
        .when(_clicked_without_url(F.col("result")), F.lit("url"))
    )


def valid_requests(log: DataFrame) -> DataFrame:
    """Valid rows with typed fields.

    Columns: request_id, source, time (double), query, uid, created, result,
    ip, ua, rss, limit, js_events (text as logged). Repeated rows are kept:
    every job counts them each time.
    """
    return (
        log.withColumn("_reason", reject_reason(log))
        .filter(F.col("_reason").isNull())
        .select(
            "request_id",
            "source",
            numeric_time("time").alias("time"),
            "query",
            F.col("user.id").alias("uid"),
            F.col("user.created").alias("created"),
            "result",
            "ip",
            "ua",
            "rss",
            F.col("limit"),
            "js_events",
        )
    )


def malformed_requests(log: DataFrame) -> DataFrame:
    """One row per distinct request_id whose rows fail a check.

    Columns: request_id, reason (first failed check), copies (log rows with
    that request_id). Repeated rows of a request are copies, so they share the
    reason.
    """
    return (
        log.select("request_id", reject_reason(log).alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("request_id")
        .agg(F.min("reason").alias("reason"), F.count(F.lit(1)).alias("copies"))
    )
