"""Passages of 50 words and more that repeat across documents.

First, recurring passages are confirmed: documents that share an anchor, the
smallest hash among neighbouring phrases, have their windows of 50 words
counted. Each recurring window belongs to the first document that has it, and
neighbouring ones form a passage. The passages are then dealt into shards; each
shard compiles an Aho-Corasick automaton of phrases from its passages and
streams the documents that can hold one, so that every occurrence is located.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.runs import WordHashes, distinct, run_hashes, slices, sliding_min
from surgewatch.llm.tables import read_columns, stored

WINDOW = 50
PHRASE = 8  # words of an anchor and of a phrase in an automaton
APART = WINDOW - PHRASE + 1  # a phrase every so many words lies whole in any window
SHARD_WORDS = 1_000_000  # words of passages in one automaton
TASK_WORDS = 4_000_000  # words of documents that one task streams

SUMMARY = "struct<n_words: bigint, digest: string, anchors: array<bigint>>"


def anchors_of(hashes: np.ndarray) -> np.ndarray:
    """For each window, the smallest hash of its phrases."""
    return sliding_min(run_hashes(hashes, PHRASE), APART) if len(hashes) >= WINDOW else hashes[:0]


def digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def words_of(text: bytes | None) -> list[bytes]:
    return text.split() if text else []


def signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def summaries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Words of each text, the digest of them all and its distinct anchors."""
    known = WordHashes()
    for texts in slices(batches):
        rows = []
        for text in texts.cast(pa.binary()):
            words = words_of(text.as_py())
            rows.append((len(words), digest(words), signed(distinct(anchors_of(known.of(words))))))
        n, digests, anchors = zip(*rows, strict=True) if rows else ([], [], [])
        columns = [pa.array(n, pa.int64()), pa.array(digests, pa.string()), pa.array(anchors, pa.list_(pa.int64()))]
        yield pa.StructArray.from_arrays(columns, ["n_words", "digest", "anchors"])


def shared_windows(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Hashes of the distinct windows of each text whose anchor is listed."""
    known = WordHashes()
    for texts, anchors in slices(batches):
        out = []
        for text, listed in zip(texts.cast(pa.binary()), anchors, strict=True):
            hashes = known.of(words_of(text.as_py()))
            used = np.isin(signed(anchors_of(hashes)), listed.values.to_numpy(), kind="sort")
            out.append(signed(distinct(run_hashes(hashes, WINDOW)[used])))
        yield pa.array(out, pa.list_(pa.int64()))


def runs_of(marked: np.ndarray) -> list[tuple[int, int]]:
    """Start and end (exclusive) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


PASSAGES = "array<struct<words: string, anchors: array<bigint>>>"


def passages_of(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Longest runs of words of each text covered by neighbouring listed
    windows, with the anchors of those windows."""
    known = WordHashes()
    kind = pa.list_(pa.struct([("words", pa.string()), ("anchors", pa.list_(pa.int64()))]))
    for texts, windows in slices(batches):
        out = []
        for text, listed in zip(texts.cast(pa.binary()), windows, strict=True):
            words = words_of(text.as_py())
            hashes = known.of(words)
            owned = np.isin(signed(run_hashes(hashes, WINDOW)), listed.values.to_numpy(), kind="sort")
            anchors = signed(anchors_of(hashes))
            out.append([
                {"words": b" ".join(words[a : b + WINDOW - 1]).decode(), "anchors": distinct(anchors[a:b])} for a, b in runs_of(owned)
            ])
        yield pa.array(out, kind)


LOCATED = "doc_id long, runs array<struct<first: long, last: long>>"
RUNS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def locate(passages: pa.Table, docs: pa.Table) -> pa.Table:
    """Words of each document that lie in a window of a passage whose owner has
    a smaller doc_id.

    The automaton finds the phrases of the passages in one pass over a text;
    windows around a phrase are then looked up among those of the passages."""
    known = WordHashes()
    automaton = ahocorasick.Automaton()
    bodies = []
    for text in passages["words"].to_pylist():
        words = text.split(" ")
        bodies.append(run_hashes(known.of([w.encode() for w in words]), WINDOW))
        for at in range(0, len(words) - PHRASE + 1, APART):
            automaton.add_word(f" {' '.join(words[at : at + PHRASE])} ", True)
    automaton.make_automaton()
    windows, owners = np.concatenate(bodies), np.repeat(passages["owner"].to_numpy(), [len(b) for b in bodies])
    order = np.argsort(windows)
    windows, owners = windows[order], owners[order]
    ids, runs = [], []
    for doc_id, text in zip(docs["doc_id"].to_pylist(), docs["text"].cast(pa.binary()).to_pylist(), strict=True):
        words = [w.decode() for w in words_of(text)]
        own = run_hashes(known.of([w.encode() for w in words]), WINDOW)
        stops = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        ends = np.fromiter((end for end, _ in automaton.iter(" ".join(["", *words, ""]))), np.int64)
        phrases = np.searchsorted(stops, ends) - PHRASE + 1
        starts = np.flatnonzero(spread(phrases - APART + 1, APART, len(own)))
        place = np.minimum(np.searchsorted(windows, own[starts]), len(windows) - 1)
        starts = starts[(windows[place] == own[starts]) & (owners[place] < doc_id)]
        ids.append(doc_id)
        runs.append([{"first": a, "last": b - 1} for a, b in runs_of(spread(starts, WINDOW, len(words)))])
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "runs": pa.array(runs, RUNS)})


def spread(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of `size` positions lie in a run of `length` from one of `starts`."""
    change = np.bincount(np.clip(starts, 0, size), minlength=size + 1) - np.bincount(np.clip(starts + length, 0, size), minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def kept_words(words: list[bytes], runs: list[dict]) -> list[bytes]:
    keep = np.ones(len(words), bool)
    for run in runs:
        keep[run["first"] : run["last"] + 1] = False
    return [w for w, k in zip(words, keep.tolist(), strict=True) if k]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by one
    space) and text (the kept words; null for a document that loses none).

    A document loses each word covered by 50 consecutive words that also stand
    in a document of smaller doc_id. Null and short texts lose none; of rows
    with equal doc_id none counts as the smaller."""
    docs = docs.select("doc_id", "text")
    known = docs.select("doc_id", F.arrow_udf(summaries, SUMMARY)("text").alias("s")).select("doc_id", "s.*")
    known = stored(known, "word-summaries")
    # Equal texts: all but the first lose everything, so only the first is searched.
    firsts = known.filter(F.col("n_words") >= WINDOW).groupBy("digest").agg(F.min("doc_id").alias("first"))
    known = known.join(firsts, "digest", "left").withColumn("copy", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)))
    anchors = known.filter("first = doc_id").select("doc_id", "n_words", F.explode("anchors").alias("anchor"))
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high")
    anchors = stored(anchors.join(shared.select("anchor"), "anchor"), "shared-anchors")
    listed = anchors.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    texts = stored(docs.join(listed, "doc_id"), "sharing-texts")

    windows = texts.select("doc_id", F.explode(F.arrow_udf(shared_windows, "array<bigint>")("text", "anchors")).alias("window"))
    recurring = windows.groupBy("window").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("high")).filter("doc_id < high")
    owned = recurring.groupBy("doc_id").agg(F.collect_list("window").alias("windows"))
    passages = texts.join(owned, "doc_id").select(
        F.col("doc_id").alias("owner"), F.explode(F.arrow_udf(passages_of, PASSAGES)("text", "windows")).alias("passage")
    )
    passages = stored(passages.select("owner", "passage.*"), "passages")

    total = passages.agg(F.sum(F.size("anchors"))).first()[0] or 0
    shards = 1 + total * APART // 2 // SHARD_WORDS  # an anchor stands for half as many words as it is chosen from
    passages = passages.withColumn("shard", F.pmod(F.xxhash64("owner"), F.lit(shards)))
    holders = passages.select("shard", "owner", F.explode("anchors").alias("anchor")).groupBy("shard", "anchor").agg(F.min("owner").alias("owner"))
    routes = anchors.join(holders, "anchor").filter("doc_id > owner").select("shard", "doc_id", "n_words").distinct()
    routes = stored(routes, "routes")
    tasks = routes.groupBy("shard").agg((F.floor(F.sum("n_words") / TASK_WORDS) + 1).alias("tasks"))
    dealt = passages.join(tasks, "shard").select("shard", "owner", "words", F.explode(F.expr("sequence(0L, tasks - 1)")).alias("task"))
    streamed = routes.join(tasks, "shard").withColumn("task", F.pmod(F.xxhash64("doc_id"), "tasks")).join(texts.select("doc_id", "text"), "doc_id")
    streamed = streamed.select("shard", "task", "doc_id", "text")
    located = dealt.groupBy("shard", "task").cogroup(streamed.groupBy("shard", "task")).applyInArrow(locate, LOCATED)
    runs = located.filter(F.size("runs") > 0).groupBy("doc_id").agg(F.flatten(F.collect_list("runs")).alias("runs"))

    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in slices(batches):
            rest = [kept_words(words_of(t.as_py()), r) for t, r in zip(texts.cast(pa.binary()), found.to_pylist(), strict=True)]
            columns = [pa.array([len(w) for w in rest], pa.int64()), pa.array([digest(w) for w in rest]), pa.array([b" ".join(w).decode() for w in rest])]
            yield pa.StructArray.from_arrays(columns, ["n_kept", "kept_sha256", "text"])

    rest = F.arrow_udf(cut, "struct<n_kept: bigint, kept_sha256: string, text: string>")("text", "runs")
    rest = stored(texts.join(runs, "doc_id").select("doc_id", rest.alias("rest")), "kept-words").select("doc_id", "rest.*")
    none = F.lit(hashlib.sha256(b"").hexdigest())
    out = known.join(rest, "doc_id", "left")
    return out.select(
        "doc_id",
        "n_words",
        F.when(F.col("copy"), F.col("n_words")).otherwise(F.coalesce(F.col("n_words") - F.col("n_kept"), F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), none).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"),
        F.when(F.col("copy"), F.lit("")).otherwise(F.col("text")).alias("text"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to passages of earlier documents."""
    found = repeated_passages(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")
