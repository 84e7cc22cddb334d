"""Runs that are repeated, changed or broken off keep right results."""

import json
import os

import pytest
from pyspark.sql import functions as F
from surgewatch.params import DetectionParams
from surgewatch.plans.detection import run_detection
from surgewatch.plans.store import StageStore
from surgewatch.sources.group_matrices import validate_group_matrices


def test_changed_parameters_or_input_start_afresh(spark, odd, scratch):
    log = spark.read.parquet(f"{odd}/search_log.parquet")
    pairs = lambda log, n: run_detection(spark, log, f"{scratch}/run", DetectionParams(min_users=n), until="pairs")["pairs"].count()
    few = pairs(log, 3)
    assert few > 0 and pairs(log, 100_000) == 0 and pairs(log, 3) == few
    log.limit(50).write.parquet(f"{scratch}/other")
    assert pairs(spark.read.parquet(f"{scratch}/other"), 3) == 0
    assert len([f for f in os.listdir(scratch) if ".backup-" in f]) == 3


def test_failed_write_leaves_nothing(spark, scratch):
    store = StageStore(spark, f"{scratch}/run")
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") == 99, F.raise_error(F.lit("broken off"))).otherwise(F.lit("x")).alias("v"))
    with pytest.raises(Exception, match="broken off"):
        store.write("stage", broken)
    assert not store.done("stage") and os.listdir(f"{scratch}/run/_incomplete") == []
    assert store.write("stage", spark.range(3).toDF("v")).count() == 3


def test_large_matrix_and_each_reject_reason(spark):
    n = 300_000
    cells = F.expr(f"transform(sequence(0, {n - 1}), i -> cast(i % 1000 as int))"), F.expr(f"transform(sequence(0, {n - 1}), i -> cast(i div 1000 as int))")
    large = spark.range(1).select(
        F.lit(1).cast("long").alias("query"), F.lit(1).cast("long").alias("url"), F.expr("sequence(0L, 999L)").alias("uids"), cells[0].alias("cols"),
        cells[1].alias("rows"), F.expr(f"array_repeat(1L, {n})").alias("data"), F.expr("sequence(0L, 299L)").alias("qhashes"),
    )
    small = [
        (2, 0, [1, 2], [0, 1], [0, 0], [1], [5]), (3, 0, [1, 2], [0, 2], [0, 0], [1, 1], [5]), (4, 0, [1, 2], [0, 0], [0, 0], [1, 1], [5]),
        (5, 0, [1, 2], [0, 1], [0, 0], [1, 0], [5]), (6, 0, [1, 2], [0, 1], [1, 0], [1, 1], [5, 6]),
    ]
    found = validate_group_matrices(large.unionByName(spark.createDataFrame(small, large.schema))).select("query", "status").collect()
    assert dict(map(tuple, found)) == {1: "ok", 2: "length", 3: "index", 4: "cell", 5: "value", 6: "ok"}
