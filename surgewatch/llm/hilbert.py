"""Shards cut along a Hilbert curve through several metadata columns.

Rows that are close in every chosen column are close on the curve, so each
shard covers a small box of values and readers can skip files by the minimum
and maximum of any of the columns, not only of the first sort column.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surgewatch.llm.ordering import with_positions
from surgewatch.llm.tables import DOC, packed, read_columns, unpacked

SHARDS = 40
AXES = ("source", "lang", "size")
BITS = 8  # 256 steps along each column
ROW_OVERHEAD = 16


def curve_index(axes: list[np.ndarray], bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points with integer coordinates below
    2**bits (Skilling's transform, applied to whole columns)."""
    x = [a.astype(np.int64) for a in axes]
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(len(x)):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(flip, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    index = np.zeros_like(x[0])
    for bit in reversed(range(bits)):
        for a in x:
            index = (index << 1) | (((a ^ turn) >> bit) & 1)
    return index


def axis_bounds(docs: DataFrame, axes: tuple[str, ...], bits: int) -> list[tuple[list, list[int]]]:
    """For every axis, the values where a new step begins and those steps.

    A value's step, from 0 to 2**bits - 1, is the share of rows with a smaller
    value, so steps hold equally many rows unless one value has more. At most
    2**bits bounds an axis come to the driver."""
    kinds = {f.name.lower(): f.dataType for f in docs.schema}

    def value(i: int, axis: str):
        number = isinstance(kinds[axis.lower()], T.NumericType)
        return F.struct(
            F.lit(i).alias("axis"),
            (F.col(axis) if number else F.lit(None)).cast("double").alias("number"),
            (F.lit(None) if number else F.col(axis)).cast("string").alias("word"),
        )

    rows = max(1, docs.count())
    values = docs.select(F.explode(F.array(*[value(i, a) for i, a in enumerate(axes)])).alias("v"))
    placed = with_positions(values.groupBy("v").agg(F.count(F.lit(1)).alias("n")), [F.col("v")], "n")
    step = F.expr(f"((size_before - v.axis * {rows}L) * {1 << bits}) div {rows}L")
    bounds = placed.groupBy("v.axis", step.alias("step")).agg(F.min("v").alias("v")).orderBy("axis", "step").collect()
    found: list[tuple[list, list[int]]] = [([], []) for _ in axes]
    for b in bounds:
        low = b.v.number if isinstance(kinds[axes[b.axis].lower()], T.NumericType) else b.v.word
        found[b.axis][0].append(comparable(low))
        found[b.axis][1].append(b.step)
    return found


def comparable(value):
    """Orders as Spark does: nulls first, text by its UTF-8 bytes."""
    if value is None:
        return (0, 0)
    return (1, value.encode() if isinstance(value, str) else value)


def hilbert_shards(
    docs: DataFrame, axes: tuple[str, ...] = AXES, shards: int = SHARDS, bits: int = BITS, tie: str = "doc_id"
) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (the row's place in its shard).

    Rows are ordered by their place on the curve, then by `tie`, and cut into
    runs whose lengths differ by at most one row. Nulls count as the smallest
    value of a column; repeated rows are separate rows; with fewer rows than
    shards some shards stay empty. `docs` must hold the axes."""
    bounds = axis_bounds(docs, axes, bits)

    def on_curve(rows: pa.Array) -> pa.Array:
        points = []
        for (lows, steps), column in zip(bounds, rows.flatten(), strict=True):
            coded = column.dictionary_encode()
            known = [steps[bisect_right(lows, comparable(v)) - 1] for v in [*coded.dictionary.to_pylist(), None]]
            points.append(np.array(known)[coded.indices.fill_null(len(known) - 1).to_numpy(zero_copy_only=False)])
        return pa.array(curve_index(points, bits))

    curve = F.arrow_udf(on_curve, "long")
    placed = packed(docs).withColumn("curve", curve(F.struct(*[F.col(DOC)[a].alias(f"axis{i}") for i, a in enumerate(axes)])))
    ordered = with_positions(placed, [F.col("curve"), F.col(DOC)[tie]])
    rows = max(1, ordered.count())
    ordered = ordered.withColumn("shard", F.expr(f"(position * {shards}L) div {rows}L"))
    first = F.expr(f"(shard * {rows}L + {shards - 1}L) div {shards}L")
    return unpacked(ordered, shard=F.col("shard").cast("int"), slot=F.col("position") - first)


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder per shard, its files in curve order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 40 shards of equally many rows.

    Shards follow a Hilbert curve through source, language and size (UTF-8
    bytes of the text plus 16). A null text has no bytes."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text", "lang", "source")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id", "lang", "source", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return hilbert_shards(sized).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
