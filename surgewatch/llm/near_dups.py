"""Groups of nearly equal documents by a chosen-path set similarity join.

A document is the set of its 5-word shingles; two are linked if their sets have
a Jaccard similarity of 0.75 or more. Independent trees branch the documents by
randomly selected minwise tokens: similar documents mostly take the same
branches, others part soon. Documents that meet in a node are compared on their
full sets.

Only components are wanted, so what is linked already needs no comparing. In
each node all members are first compared with a few, picked at random, which
joins a crowd of copies with as many comparisons as it has members. Those that
remain apart in a node are compared with everything outside their own component,
however large the node is: tasks take them part by part and the node block by
block and return only what is alike, so a crowd of texts just below the least
similarity makes no table of pairs. Branching on instead would lose links, as
each further level parts some similar documents in every tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.components import components, with_further_links
from surgewatch.llm.runs import MIX, WordHashes, distinct, run_hashes, slices
from surgewatch.llm.tables import read_columns, stored

SHINGLE = 5
PERCENT = 75  # least similarity
COMPARED = 256  # minwise tokens that nodes branch on and of which two bits are compared
TREES = 13  # with two levels, leaves one link at the least similarity in a million unmet
PICKS = 4  # members of a node that all others are first compared with
LEVELS = 2  # branchings before documents are compared
SMALL = 2000  # members apart from a node's main component that one task compares; more are cut into parts
BLOCK = 500  # members of a node that a task compares with them; SMALL if those are cut into parts
SAMPLE = 1024  # smallest shingle hashes by which a task compares; most texts have fewer
#: Least estimate from such a sample: a pair at the least similarity falls below it three times in 100,000.
LEAST_SAMPLED = PERCENT / 100 - 4 * (PERCENT * (100 - PERCENT) / 1e4 / SAMPLE) ** 0.5
#: Of 256 tokens known by 2 bits, a pair at the least similarity differs in 48 on average, in over 71 once in ten thousand.
MAX_DIFFERENT = 71
SKETCH = [f"bits{i}" for i in range(2 * COMPARED // 64)]
MAX_BROADCAST = 4_000_000  # ids, 8 bytes each

_factors = np.random.default_rng(20).integers(1 << 30, 1 << 32, COMPARED, np.uint32) | np.uint32(1)


def shingle_set(text: bytes | None, known: WordHashes) -> np.ndarray:
    """Hashes of the distinct 5-word shingles, A-Z in lower case; of a shorter
    text, the hash of all its words."""
    words = text.lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    return distinct(run_hashes(known.of(words), min(SHINGLE, len(words))) + np.uint64(min(SHINGLE, len(words))))


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """For each random order of all shingles, the first one of the set."""
    low, short = np.full(COMPARED, ~np.uint32(0)), (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 256):
        low = np.minimum(low, (short[None, at : at + 256] * _factors[:, None]).min(1))
    low = (low ^ (low >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return low ^ (low >> np.uint32(13))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def branch(nodes: np.ndarray, rows: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Children of each (node, row): the node picks one coordinate, and a second
    one in a third of all nodes, so that it has 1 / 0.75 on average; the row
    goes to the child of its own token there."""
    children, owners = [], []
    for turn in range(2):
        pick = mixed(nodes + np.uint64(turn) + MIX)
        used = np.ones(len(nodes), bool) if turn == 0 else (pick >> np.uint64(20)) % np.uint64(PERCENT) < 100 - PERCENT
        own = tokens[rows[used], (pick[used] % np.uint64(COMPARED)).astype(np.int64)]
        children.append(mixed(pick[used] * MIX + own))
        owners.append(rows[used])
    return np.concatenate(children), np.concatenate(owners)


SUMMARY = f"struct<n_shingles: bigint, same: binary, nodes: array<bigint>, {', '.join(f'{b}: bigint' for b in SKETCH)}>"


def summaries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Of each text: the size of its set, a digest of the set, two bits of each
    minwise token, and the nodes it reaches in every tree."""
    known = WordHashes()
    for texts in slices(batches):
        sizes, same, tokens = [], [], np.zeros((len(texts), COMPARED), np.uint32)
        for i, text in enumerate(texts.cast(pa.binary())):
            shingles = shingle_set(text.as_py(), known)
            sizes.append(len(shingles))
            same.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            tokens[i] = minwise_tokens(shingles)
        nodes, rows = np.tile(mixed(np.arange(TREES, dtype=np.uint64)), len(texts)), np.repeat(np.arange(len(texts)), TREES)
        for _ in range(LEVELS):
            nodes, rows = branch(nodes, rows, tokens)
        order = np.argsort(rows, kind="stable")
        bounds = np.searchsorted(rows[order], np.arange(len(texts) + 1)).astype(np.int32)
        bits = [np.packbits((tokens >> b & 1).astype(np.uint8), axis=1).view(np.int64) for b in range(2)]
        columns = [
            pa.array(sizes, pa.int64()), pa.array(same, pa.binary()),
            pa.ListArray.from_arrays(bounds, nodes[order].view(np.int64)), *(pa.array(c) for b in bits for c in b.T),
        ]
        yield pa.StructArray.from_arrays(columns, ["n_shingles", "same", "nodes", *SKETCH])


def may_link(a: str, b: str) -> Column:
    """Cheap test that hardly any linked pair fails: set sizes and token bits."""
    differs = [F.col(f"{a}.{bits}").bitwiseXOR(F.col(f"{b}.{bits}")) for bits in SKETCH]
    half = len(SKETCH) // 2
    different = sum((F.bit_count(x.bitwiseOR(y)) for x, y in zip(differs[:half], differs[half:], strict=True)), F.lit(0))
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (F.least(n, m) * 100 >= F.greatest(n, m) * PERCENT) & (different <= MAX_DIFFERENT)


def pair(a: str, b: str) -> list[Column]:
    return [F.least(f"{a}.id", f"{b}.id").alias("a"), F.greatest(f"{a}.id", f"{b}.id").alias("b")]


def texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents with the given, different ids (doc_id)."""
    ids = stored(ids, "compared-ids")
    if ids.count() <= MAX_BROADCAST:  # else both sides are shuffled
        ids = F.broadcast(ids)
    return docs.join(ids, "doc_id", "left_semi")


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordHashes()
        for texts in slices(batches):
            yield pa.array([shingle_set(t.as_py(), known).view(np.int64) for t in texts.cast(pa.binary())], pa.list_(pa.int64()))

    full = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), docs)
    full = stored(full.select("doc_id", F.arrow_udf(sets, "array<bigint>")("text").alias("own")), "shingle-sets")
    both = pairs.join(full.toDF("a", "set_a"), "a").join(full.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return stored(both.filter(common * 100 >= (F.size("set_a") + F.size("set_b") - common) * PERCENT).select("a", "b"), "confirmed")


def samples(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The smallest shingle hashes of each text, 32 bits of each, ascending."""
    known = WordHashes()
    for texts in slices(batches):
        sets = (shingle_set(t.as_py(), known) for t in texts.cast(pa.binary()))
        yield pa.array([(s[: SAMPLE + 1] >> np.uint64(32)).astype(np.uint32).tobytes() for s in sets], pa.binary())


def alike(queries: list[np.ndarray], sets: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each sample of `queries`, which ones of `sets` are similar enough.

    Sets are compared whole, or up to the last hash that both samples reach."""
    whole = ~np.uint32(0)
    tops = np.array([s[SAMPLE - 1] if len(s) > SAMPLE else whole for s in sets])
    sets = [s[:SAMPLE] for s in sets]
    sizes = np.array([len(s) for s in sets])
    starts, every = np.cumsum(sizes) - sizes, np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    ranked, owners = every[order], np.repeat(np.arange(len(sets)), sizes)[order]
    for query in queries:
        top, query = query[SAMPLE - 1] if len(query) > SAMPLE else whole, query[:SAMPLE]
        low = np.searchsorted(ranked, query)
        n = np.searchsorted(ranked, query, "right") - low
        common = np.bincount(owners[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(sets))
        reached = np.minimum(tops, top)
        theirs = sizes if top == whole else np.add.reduceat(every <= top, starts, dtype=np.int64)
        union = np.searchsorted(query, reached, "right") + theirs - common
        yield np.where(reached == whole, common * 100 >= union * PERCENT, common >= union * LEAST_SAMPLED)


def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that are alike, from rows sorted by node and block."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for _, block in groupby(rows, itemgetter(0, 1)):
        block = [(i, label, apart, home, np.frombuffer(sample, np.uint32)) for _, _, i, label, apart, home, sample in block]
        asking, held = [r for r in block if r[2]], [r for r in block if r[3]]
        if not asking or not held:
            continue
        ids, labels = np.array([r[0] for r in held]), np.array([r[1] for r in held])
        for (i, label, *_), found in zip(asking, alike([r[4] for r in asking], [r[4] for r in held]), strict=True):
            others = ids[found & (labels != label)]
            if len(others):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(others, i)), pa.array(np.maximum(others, i))], ["a", "b"])


def alike_in_nodes(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) that are alike but in different components, of members
    (node, id, label, main, size, apart) of nodes with `apart` rows outside the
    main component.

    The members of a node are dealt into blocks, those apart also into parts.
    Every part meets every block in a cell of its own, so a task holds at most
    about two parts of samples at a time."""
    texts = texts_of(members.select(F.col("id").alias("doc_id")).distinct(), docs)
    sampled = texts.select(F.col("doc_id").alias("id"), F.arrow_udf(samples, "binary")("text").alias("sample")).distinct()
    parts = F.ceil(F.col("apart") / SMALL)
    blocks = F.ceil(F.col("size") / F.when(F.col("apart") <= SMALL, BLOCK).otherwise(SMALL))
    members = members.select("node", "id", "label", (F.col("label") != F.col("main")).alias("asks"), parts.alias("parts"), blocks.alias("blocks"))
    members = members.withColumn("own", F.pmod(F.xxhash64("id"), "blocks")).withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), "parts"))
    met = F.expr("transform(sequence(0L, parts - 1), p -> p * blocks + own)")
    asking = F.expr("sequence(part * blocks, part * blocks + blocks - 1)")
    placed = members.withColumn("block", F.explode(F.when(F.col("asks"), F.array_union(met, asking)).otherwise(met)))
    placed = placed.withColumn("home", F.expr("block % blocks = own")).withColumn("apart", F.expr("asks and block div blocks = part"))
    rows = placed.join(stored(sampled, "samples"), "id").select("node", "block", "id", "label", "apart", "home", "sample")
    rows = rows.repartition("node", "block").sortWithinPartitions("node", "block")
    return rows.mapInArrow(compare_blocks, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links) and kept (whether that is the document itself).

    A text without words has an empty set and no links. Rows of equal doc_id
    count as one document. Very long texts are compared whole."""
    docs = docs.select("doc_id", "text")
    known = stored(docs.select("doc_id", F.arrow_udf(summaries, SUMMARY)("text").alias("s")).select("doc_id", "s.*"), "summaries")
    first = known.filter("n_shingles > 0 and doc_id is not null").groupBy("same")
    first = first.agg(F.min_by(F.struct("doc_id", F.col("n_shingles").alias("n"), "nodes", *SKETCH), "doc_id").alias("d"))
    first = stored(first.select("same", "d.*"), "different-sets")
    sketches = first.select(F.col("doc_id").alias("id"), F.struct(F.col("doc_id").alias("id"), "n", *SKETCH).alias("doc"))
    rows = first.select(F.col("doc_id").alias("id"), F.explode("nodes").alias("node"))
    # A few random members of each node against all others of it.
    picks = F.array_distinct(F.array(*[F.min_by("id", F.xxhash64("node", "id", F.lit(i))) for i in range(PICKS)]))
    nodes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size"), picks.alias("picks"))
    met = stored(rows.join(nodes.filter("size > 1"), "node").join(sketches, "id"), "meetings")
    pairs = met.select("doc", F.explode("picks").alias("one_id")).filter("doc.id != one_id").join(sketches.toDF("one_id", "one"), "one_id")
    compared = stored(pairs.filter(may_link("doc", "one")).select(*pair("doc", "one")).distinct(), "pairs")
    links = confirmed(compared, docs)
    # What is still apart, in nodes that hold more than that pair.
    labels = components(links)
    labelled = met.filter("size > 2").select("node", F.col("id").alias("vertex")).join(labels, "vertex", "left")
    labelled = labelled.select("node", F.col("vertex").alias("id"), F.coalesce("label", "vertex").alias("label"))
    parts = labelled.groupBy("node", "label").agg(F.count(F.lit(1)).alias("n"))
    apart = parts.groupBy("node").agg(F.max_by("label", F.struct("n", "label")).alias("main"), (F.sum("n") - F.max("n")).alias("apart"), F.sum("n").alias("size"))
    labelled = stored(labelled.join(apart.filter("apart > 0"), "node"), "apart")
    pairs = stored(alike_in_nodes(labelled, docs).join(compared, ["a", "b"], "left_anti"), "pairs")
    if not pairs.isEmpty():
        labels = with_further_links(labels, confirmed(pairs, docs))
    owner = first.select("same", F.col("doc_id").alias("vertex")).join(labels, "vertex", "left")
    owner = owner.select("same", F.coalesce("label", "vertex").alias("component_id"))
    out = known.select("doc_id", "n_shingles", "same").join(owner, "same", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of nearly equal documents that each document belongs to."""
    return near_duplicates(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
