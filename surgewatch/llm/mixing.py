"""Mixing sources to target weights with a low-discrepancy schedule.

A schedule of equal slots is shared among the sources by target. The order of
the slots in time follows the van der Corput sequence, so that any stretch of
the schedule holds the sources near their weights. Each slot reads one block of
equally many words from its source's documents in shuffled order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surgewatch.llm.ordering import with_positions
from surgewatch.llm.tables import DOC, packed, read_columns, stored, unpacked

WEIGHTS = (3, 1, 2)  # of the sources in order, repeating
SHARE = 1.5  # words of the mix for each word of the corpus
MOST_PASSES = 2
BLOCK_WORDS = 256
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(docs: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST_PASSES) -> DataFrame:
    """One row per source: source_no (in code point order, null last),
    source_size, target and source_start (words of earlier sources).

    Targets split `share` of all words by weight. A source gives at most `most`
    times its words; what it can't give goes to the others by weight. The level
    at which the sources fill up is found in one pass over them, ordered by the
    level at which each is full."""
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    s = sources.select(
        "source",
        "source_size",
        (F.row_number().over(in_order) - 1).alias("source_no"),
        F.coalesce(F.sum("source_size").over(before), F.lit(0)).alias("source_start"),
    )
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    s = s.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full_before = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * F.lit(share) - full_before) / open_weight
    s = s.withColumn("level", level)
    filled = F.max(F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("level"))).over(everything)
    s = s.withColumn("filled", filled)
    target = F.when(F.col("filled").isNull(), F.col("most")).otherwise(F.least("most", F.col("filled") * F.col("weight")))
    return s.select("source", "source_no", "source_size", "source_start", target.alias("target"))


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add to each source what places its slots in the mix: `wanted` words,
    `blocks` of its text, its `first_slot` and the `bits` of a slot number.

    Slots are numbered source by source. A source's blocks are read in passes,
    the last slot only as far as the target."""
    wanted = F.round("target").cast("long")
    s = targets.withColumn("wanted", F.when(F.col("source_size") > 0, wanted).otherwise(0))
    s = s.withColumn("blocks", F.expr(f"(source_size + {block_words - 1}) div {block_words}"))
    rest = F.when(F.col("source_size") > 0, F.col("wanted") % F.col("source_size")).otherwise(0)
    slots = F.coalesce(F.expr("wanted div nullif(source_size, 0)"), F.lit(0)) * F.col("blocks") + F.ceil(rest / F.lit(block_words))
    s = s.withColumn("slots", slots.cast("long"))
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.coalesce(F.sum("slots").over(before), F.lit(0)).alias("first_slot")
    return s.select("*", first, F.length(F.bin(F.sum("slots").over(every))).alias("bits")).drop("slots")


def readings(block_words: int) -> Column:
    """What the mix reads of a document (start, size) of a scheduled source, in
    order of its words, pass by pass.

    A slot's turn is its number with the bits reversed: the time at which the
    van der Corput sequence comes to that point."""
    start, size, source_size, wanted = (F.col(c) for c in ("start", "size", "source_size", "wanted"))

    def reading(turn: Column, block: Column) -> Column:
        low = F.greatest(start - block * block_words, F.lit(0))
        read_to = F.least(start + size - block * block_words, F.lit(block_words), wanted - turn * source_size - block * block_words)
        slot = F.col("first_slot") + turn * F.col("blocks") + block
        return F.struct(
            F.conv(F.reverse(F.lpad(F.bin(slot), F.col("bits"), F.lit("0"))), 2, 10).cast("long").alias("turn"),
            turn.alias("pass"),
            block.alias("block"),
            low.cast("long").alias("place"),
            (block * block_words + low - start).cast("long").alias("first_word"),
            (read_to - low).cast("long").alias("n_words"),
        )

    passes = F.expr("sequence(0L, (wanted - 1) div source_size)")
    blocks = F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")
    every = F.flatten(F.transform(passes, lambda turn: F.transform(blocks, lambda block: reading(turn, block))))
    none = F.array().cast("array<struct<turn: bigint, pass: bigint, block: bigint, place: bigint, first_word: bigint, n_words: bigint>>")
    return F.when((size > 0) & (wanted > 0), F.filter(every, lambda r: r["n_words"] > 0)).otherwise(none)


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix_sources(docs: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 7, **rule) -> DataFrame:
    """Add source_size, target, taken and `reads`. `docs` has doc_id, source and
    size (in words).

    `taken` says how many of a document's words the mix reads, repeats counted,
    and `reads` which ones and when: array of structs of turn, pass, block,
    place (in the block), first_word and n_words. The mix itself is all these
    stretches in the order of turn and place.

    A document without words is never taken; repeated rows are separate
    documents. The shuffle depends on doc_id and `seed` alone, so reruns
    agree."""
    size = F.coalesce(F.col(DOC)["size"], F.lit(0)).cast("long")
    sized = stored(packed(docs).select(DOC, size.alias("size"), F.col(DOC)["source"].alias("source")), "sizes")
    own = stored(schedule(source_targets(sized, **rule), block_words).withColumnRenamed("source", "s"), "targets")
    placed = sized.join(own, F.col("source").eqNullSafe(F.col("s"))).drop("s", "source")
    order = [F.col("source_no"), F.xxhash64(F.col(DOC)["doc_id"], F.lit(seed)), F.col(DOC)["doc_id"]]
    placed = with_positions(placed, order, "size").withColumn("start", F.col("size_before") - F.col("source_start"))
    mixed = placed.withColumn("reads", readings(block_words))
    taken = F.aggregate("reads", F.lit(0).cast("long"), lambda total, r: total + r["n_words"])
    return unpacked(mixed, source_size=F.col("source_size"), target=F.col("target"), taken=taken, reads=F.col("reads"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents: sources weigh 3, 1, 2 in turn and share 150% of all
    words, none giving more than twice its own."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "source", "text")
    mixed = mix_sources(docs.select("doc_id", "source", word_count().alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "reads")
