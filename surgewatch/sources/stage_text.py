"""Stage outputs as text lines, so any stage can feed a later run.

Three layouts:

    json        one JSON object per line
    keyed_json  a key, a tab, then a JSON object of the other columns
    keyed_text  a key, a tab, then plain text

A null URL (the no-click bucket) is written as 0, the key the search engine
logs use for it, and read back as null; a URL whose text is 0 gets a backslash in
front. Keys and plain texts have their line breaks, tabs and backslashes written
as \\n, \\r, \\t and \\\\, so a record is always one line. JSON is written with null
fields kept, so every column round-trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_JSON_OPTS = {"ignoreNullFields": "false"}


#: Characters that end a line or a key, and how they are written.
ESCAPES = {"\n": "\\n", "\r": "\\r", "\t": "\\t"}


def one_line(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for sign, written in ESCAPES.items():
        text = F.replace(text, F.lit(sign), F.lit(written))
    return text


def as_it_was(line: Column) -> Column:
    """The inverse of `one_line`: between doubled backslashes, single ones mark
    the other characters."""

    def plain(part: Column) -> Column:
        for sign, written in ESCAPES.items():
            part = F.replace(part, F.lit(written), F.lit(sign))
        return part

    return F.array_join(F.transform(F.split(line, r"\\\\"), plain), "\\")


def _url_written(url: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        url = F.when(url.rlike(r"^\\*0$"), F.concat(F.lit("\\"), url)).otherwise(url)
    return F.coalesce(url, F.lit(0).cast(dtype))


def _url_read(url: Column, dtype: T.DataType) -> Column:
    read = F.when(url != F.lit(0).cast(dtype), url)
    if isinstance(dtype, T.StringType):
        return F.when(url.rlike(r"^\\+0$"), F.substring(url, F.lit(2), F.length(url))).otherwise(read)
    return read


def _struct_mapper(names, url_type, encode: bool):
    change = _url_written if encode else _url_read

    def mapper(s):
        return F.struct(*[(change(s[n], url_type) if n == "url" else s[n]).alias(n) for n in names])

    return mapper


def encode_urls(df: DataFrame) -> DataFrame:
    """Null url -> 0 at the top level and inside arrays of structs."""
    out = df
    for f in df.schema.fields:
        if f.name == "url":
            out = out.withColumn("url", _url_written(F.col("url"), f.dataType))
        elif isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
            names = f.dataType.elementType.names
            if "url" in names:
                ut = f.dataType.elementType["url"].dataType
                out = out.withColumn(f.name, F.transform(f.name, _struct_mapper(names, ut, encode=True)))
    return out


def decode_urls(df: DataFrame) -> DataFrame:
    """0 url -> null, the inverse of `encode_urls`."""
    out = df
    for f in df.schema.fields:
        if f.name == "url":
            out = out.withColumn("url", _url_read(F.col("url"), f.dataType))
        elif isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
            names = f.dataType.elementType.names
            if "url" in names:
                ut = f.dataType.elementType["url"].dataType
                out = out.withColumn(f.name, F.transform(f.name, _struct_mapper(names, ut, encode=False)))
    return out


def to_lines(df: DataFrame, layout: str, key: str | None = None) -> DataFrame:
    """The text lines (column `value`) of `df` in `layout`."""
    enc = encode_urls(df)
    if layout == "json":
        return enc.select(F.to_json(F.struct(*enc.columns), _JSON_OPTS).alias("value"))
    rest = [c for c in enc.columns if c != key]
    if layout == "keyed_json":
        body = F.to_json(F.struct(*rest), _JSON_OPTS)
    elif layout == "keyed_text":
        (text,) = rest
        body = one_line(F.col(text).cast("string"))
    else:
        raise ValueError(f"unknown layout {layout}")
    return enc.select(F.concat_ws("\t", one_line(F.col(key).cast("string")), body).alias("value"))


def from_lines(lines: DataFrame, layout: str, schema: T.StructType, key: str | None = None) -> DataFrame:
    """Parse lines written by `to_lines` back into `schema`."""
    if layout == "json":
        parsed = lines.select(F.from_json("value", schema, _JSON_OPTS).alias("r")).select("r.*")
        return decode_urls(parsed)
    parts = F.split(F.col("value"), "\t", 2)
    key_type = schema[key].dataType
    rest = [f for f in schema.fields if f.name != key]
    if layout == "keyed_json":
        body = F.from_json(parts.getItem(1), T.StructType(rest), _JSON_OPTS)
        parsed = lines.select(as_it_was(parts.getItem(0)).cast(key_type).alias(key), body.alias("r")).select(key, "r.*")
    else:
        (text,) = rest
        parsed = lines.select(
            as_it_was(parts.getItem(0)).cast(key_type).alias(key), as_it_was(parts.getItem(1)).cast(text.dataType).alias(text.name)
        )
    return decode_urls(parsed.select(*schema.names))


def write_lines(df: DataFrame, path: str, layout: str, key: str | None = None) -> None:
    to_lines(df, layout, key).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str, layout: str, schema: T.StructType, key: str | None = None) -> DataFrame:
    return from_lines(spark.read.text(path), layout, schema, key)
