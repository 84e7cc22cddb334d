"""Continuous loading of raw request lines, exactly once across restarts.

The file source records in its checkpoint which files it has read, and each
micro-batch writes its valid requests, quarantined lines and line index to
folders named after the batch id (replaced when a batch is replayed), so no
line is lost or loaded twice however often the stream stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from surgewatch.sources.log_lines import as_search_log, line_fields, parse_lines
from surgewatch.streaming.tables import table_stream

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def start_line_loader(
    spark: SparkSession, folder: str, state_dir: str, available_now: bool = True, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start loading `log_lines*.parquet` files of `folder` into `state_dir`:
    requests/ (search-log schema), quarantine/ and lines/ (per-line fields)."""
    lines = table_stream(spark, folder, "log_lines", LOG_LINES_SCHEMA, files_per_batch)

    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        as_search_log(parsed).write.mode("overwrite").parquet(f"{state_dir}/requests/batch={batch_id}")
        rejected = parsed.filter(F.col("status") != "ok").join(batch.select("line_id", "file", "line"), "line_id")
        rejected.select("line_id", "source", "file", "line", F.col("status").alias("reason")).write.mode(
            "overwrite"
        ).parquet(f"{state_dir}/quarantine/batch={batch_id}")
        line_fields(parsed).write.mode("overwrite").parquet(f"{state_dir}/lines/batch={batch_id}")
        parsed.unpersist()

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def loaded_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every line loaded so far with its status and parsed fields."""
    return spark.read.parquet(f"{state_dir}/lines").drop("batch")
