"""Packed group matrices: one row per suspicious (query, url) group.

    query bigint, url bigint (0 = no-click bucket), uids array<bigint>,
    cols array<int>, rows array<int>, data array<bigint>, qhashes array<bigint>

Cell i sits at row rows[i] (query qhashes[rows[i]]) and column cols[i] (user
uids[cols[i]]) with data[i] submits. Rows with the same (query, url) are exact
copies, so one of them stands for the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATRIX_COLUMNS = ["query", "url", "uids", "cols", "rows", "data", "qhashes"]


def matrix_reject_reason() -> Column:
    """First failed check of a packed row, or null when the row is usable.

    length: rows, cols and data differ in length
    index:  a row index outside qhashes or a column index outside uids
    cell:   a (row, col) cell listed twice
    value:  a data value below 1
    """
    n = F.size("rows")
    bad_len = (n != F.size("cols")) | (n != F.size("data"))
    bad_row = F.exists("rows", lambda r: (r < 0) | (r >= F.size("qhashes")))
    bad_col = F.exists("cols", lambda c: (c < 0) | (c >= F.size("uids")))
    # One number a cell: distinct numbers are found by hashing, distinct structs
    # only by comparing every pair.
    cell = F.zip_with("rows", "cols", lambda r, c: r.cast("long") * F.size("uids") + c)
    dup_cell = F.size(F.array_distinct(cell)) != n
    bad_value = F.exists("data", lambda d: d < 1)
    return (
        F.when(bad_len, F.lit("length"))
        .when(bad_row | bad_col, F.lit("index"))
        .when(dup_cell, F.lit("cell"))
        .when(bad_value, F.lit("value"))
    )


def validate_group_matrices(matrices: DataFrame) -> DataFrame:
    """One row per distinct group row with its status and number of copies.

    Output: query, url, status ('ok' or the reason), copies, plus the packed
    arrays of the row. Copies share (query, url), so grouping on the key
    collapses them without comparing arrays.
    """
    arrays = [c for c in MATRIX_COLUMNS if c not in ("query", "url")]
    collapsed = matrices.groupBy("query", "url").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in arrays]
    )
    return collapsed.withColumn("status", F.coalesce(matrix_reject_reason(), F.lit("ok")))


def valid_matrices(matrices: DataFrame) -> DataFrame:
    """The usable group rows, each group once."""
    return validate_group_matrices(matrices).filter(F.col("status") == "ok").select(*MATRIX_COLUMNS)


def unpack_matrices(matrices: DataFrame) -> DataFrame:
    """Packed rows to long cells.

    Input: valid packed rows. Output: query, url, uid, row_query, submits,
    value (the 0/1 matrix entry, always 1 for a listed cell).
    """
    cells = matrices.select(
        "query", "url", "uids", "qhashes", F.inline(F.arrays_zip("rows", "cols", "data"))
    )
    return cells.select(
        "query",
        "url",
        F.element_at("uids", F.col("cols") + 1).alias("uid"),
        F.element_at("qhashes", F.col("rows") + 1).alias("row_query"),
        F.col("data").cast("long").alias("submits"),
        F.lit(1).alias("value"),
    )


def group_members(matrices: DataFrame) -> DataFrame:
    """(query, url, uid) for every uid listed by a valid group, cells or not."""
    return matrices.select("query", "url", F.explode(F.array_distinct("uids")).alias("uid"))
