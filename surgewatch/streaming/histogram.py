"""The per (query, URL) click histogram, kept up to date as requests stream in.

Periods follow each request's time, not its arrival or folder, and no row is
dropped for lateness, so there is no watermark: the state keeps every key.

* click sums: a streaming aggregation per (query, url) in update mode;
* distinct current users: streaming deduplication of (query, url, uid)
  followed by a count per (query, url), so the users of a hot pair are spread
  over the state store instead of being held as one set.

Each stream upserts its changed rows into a change-log table. The surge
alert check runs in the click-sum stream's batches over the queries that
batch touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgewatch.functions.columns import join_on
from surgewatch.operators.clicks import click_events
from surgewatch.operators.shift import click_distributions, query_divergence, suspicious_pairs
from surgewatch.params import DetectionParams
from surgewatch.sources.search_log import SEARCH_LOG_SCHEMA, valid_requests
from surgewatch.streaming.tables import ChangelogTable, table_stream

GROUP = ["query", "url"]
USERS_SCHEMA = T.StructType(
    [T.StructField("query", T.StringType()), T.StructField("url", T.StringType()), T.StructField("n_users", T.LongType())]
)
ALERT_SCHEMA = "query string, url string, kld double, n_users long, cur_clicks long, batch long, raised_at timestamp"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def histogram_tables(spark: SparkSession, state_dir: str):
    return (
        ChangelogTable(spark, f"{state_dir}/sums", GROUP),
        ChangelogTable(spark, f"{state_dir}/users", GROUP),
    )


def histogram_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The histogram as of the last processed batch:
    query, url, hist_clicks, cur_clicks, n_users."""
    sums, users = histogram_tables(spark, state_dir)
    s = sums.current()
    u = users.current(USERS_SCHEMA)
    out = join_on(s, u, GROUP, "left")
    return out.select(*GROUP, "hist_clicks", "cur_clicks", F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"))


def surge_alerts_for(spark: SparkSession, state_dir: str, touched: DataFrame, params: DetectionParams) -> DataFrame:
    """Pairs of the touched queries that pass the surge rule on the current
    histogram: query, url, kld, n_users, cur_clicks."""
    hist = histogram_state(spark, state_dir).join(touched.select("query").distinct(), "query", "left_semi")
    dist = click_distributions(hist, params.epsilon)
    return suspicious_pairs(dist, query_divergence(dist), params.min_kld, params.min_users).select(
        *GROUP, "kld", "n_users", "cur_clicks"
    )


def start_click_histogram(
    spark: SparkSession,
    folder: str,
    state_dir: str,
    params: DetectionParams = DetectionParams(),
    available_now: bool = True,
    alerts: bool = False,
    files_per_batch: int | None = None,
    users_first: bool = False,
):
    """Start both histogram streams over `search_log*.parquet` in `folder`.
    Returns the two streaming queries (users first). With `users_first` (for
    a run over available input) the user counts are complete before the
    click sums and alerts are computed."""
    events = click_events(valid_requests(table_stream(spark, folder, "search_log", SEARCH_LOG_SCHEMA, files_per_batch)))
    current = F.col("time") >= F.lit(params.cutoff)
    sums_table, users_table = histogram_tables(spark, state_dir)
    alert_table = ChangelogTable(spark, f"{state_dir}/alerts", GROUP)

    users = (
        events.filter(current)
        .select(*GROUP, "uid")
        .dropDuplicates(GROUP + ["uid"])
        .groupBy(*GROUP)
        .agg(F.count(F.lit(1)).alias("n_users"))
    )
    users_q = _trigger(
        users.writeStream.outputMode("update")
        .foreachBatch(users_table.upsert)
        .option("checkpointLocation", f"{state_dir}/checkpoint_users"),
        available_now,
    ).start()
    if users_first:
        users_q.awaitTermination()

    sums = events.groupBy(*GROUP).agg(
        F.sum(F.when(~current, F.col("weight")).otherwise(F.lit(0))).cast("long").alias("hist_clicks"),
        F.sum(F.when(current, F.col("weight")).otherwise(F.lit(0))).cast("long").alias("cur_clicks"),
    )

    def upsert_and_alert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        sums_table.upsert(batch, batch_id)
        if alerts:
            found = surge_alerts_for(spark, state_dir, batch, params)
            if alert_table.exists():
                found = join_on(found, alert_table.current(before=batch_id).select(*GROUP), GROUP, "left_anti")
            found = found.withColumn("raised_at", F.current_timestamp())
            alert_table.upsert(found, batch_id)
        batch.unpersist()

    sums_q = _trigger(
        sums.writeStream.outputMode("update")
        .foreachBatch(upsert_and_alert)
        .option("checkpointLocation", f"{state_dir}/checkpoint_sums"),
        available_now,
    ).start()
    return users_q, sums_q


def raised_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    alert_table = ChangelogTable(spark, f"{state_dir}/alerts", GROUP)
    if not alert_table.exists():
        return spark.createDataFrame([], ALERT_SCHEMA)
    df = spark.read.parquet(alert_table.path)
    return df.select(*GROUP, "kld", "n_users", "cur_clicks", F.col("batch").cast("long"), "raised_at")
