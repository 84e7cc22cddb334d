"""Reading the corpus tables and keeping intermediate ones.

Operators accept documents with any extra columns. They carry an input row as
one struct, so that no extra column can clash with a column of the operator;
where a result column has the name of an input column, the result wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.plans.checkpoints import work_dir

DOC = "doc"


def read_columns(spark: SparkSession, tables_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet").select(*columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor, and read only
    the columns they need."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(df: DataFrame) -> DataFrame:
    """The whole row as the single struct column `doc`."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(DOC))


def unpacked(df: DataFrame, **new: Column) -> DataFrame:
    """The fields of `doc` followed by the new columns."""
    taken = {c.lower() for c in new}
    old = [F.col(DOC)[f].alias(f) for f in df.schema[DOC].dataType.names if f.lower() not in taken]
    return df.select(*old, *[c.alias(name) for name, c in new.items()])
