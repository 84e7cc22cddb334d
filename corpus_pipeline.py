"""From raw documents to sharded training data, in five stages.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on;
`run` applies all of them to the table `documents`, writing each result before
the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.decontaminate import WINDOW, find_benchmark, without_hits
from surgewatch.llm.hilbert import ROW_OVERHEAD, hilbert_shards
from surgewatch.llm.mixing import mix_sources, word_count
from surgewatch.llm.near_dups import near_duplicates
from surgewatch.llm.quality import fit_votes, score_quality
from surgewatch.llm.tables import DOC, packed, read_columns, stored, unpacked


def apart(docs: DataFrame) -> DataFrame:
    """`text`, and the rest of the row as `doc`, out of the way of new columns."""
    return packed(docs).select(F.col(DOC)["text"].alias("text"), F.col(DOC).dropFields("text").alias(DOC))


def together(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of `apart` with the columns of `docs` again."""
    return unpacked(rows, text=F.col("text")).select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.5.

    Without labels, or with an empty table, nothing is dropped. Null texts are
    scored as empty ones, repeated rows alike."""
    labels = read_columns(spark, tables_dir, "labels", "doc_id", "quality")
    return together(score_quality(apart(docs), fit_votes(docs, labels)).filter("score >= 0.5"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of nearly equal documents, keep the one with the smallest doc_id.

    Texts without words and rows without doc_id stay. Rows with the same doc_id
    stay or go together."""
    dropped = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a run of 10 or more benchmark words, and cut shorter
    ones out: a short benchmark item may be a common phrase. Null texts stay."""
    found = find_benchmark(apart(docs), read_columns(spark, tables_dir, "benchmark", "item_id", "text"))
    found = stored(found, "benchmark-words")  # else the search runs again for the cut
    leaks = F.exists("hits", lambda h: h["last"] - h["first"] + 1 >= WINDOW)
    return together(without_hits(found.filter(~leaks)), docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights.

    A document appears as often as the mix reads its words, rounded. `turn` is
    the place in the mix at which that reading begins. Texts without words have
    no part in it; each repeated row counts on its own."""
    rows = stored(packed(docs).withColumn("row", F.monotonically_increasing_id()), "numbered")
    mixed = mix_sources(rows.select("row", "doc.doc_id", "doc.source", word_count("doc.text").alias("size")))
    begun = F.filter("reads", lambda r: (r["first_word"] == 0) & (r["pass"] < F.round(F.col("taken") / F.col("size"))))
    starts = mixed.select("row", F.transform(begun, lambda r: r["turn"]).alias("turns")).filter("size(turns) > 0")
    # Both sides grow with the documents, so neither is ever broadcast.
    copies = rows.join(starts.hint("merge"), "row").select(DOC, F.explode("turns").alias("turn"))
    return unpacked(copies, turn=F.col("turn"))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add shard and slot along a Hilbert curve through source, language and
    size, the bytes of the text. Null texts have none, repeated rows get slots
    of their own."""
    size = F.octet_length(F.coalesce("text", F.lit(""))) + ROW_OVERHEAD
    return hilbert_shards(docs.withColumn("size", size.cast("long")))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
