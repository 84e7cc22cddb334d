"""Benchmark decontamination: find benchmark passages in training documents.

Words are runs of digits, letters and any character beyond ASCII, compared with
A-Z in lower case. Every run of 10 words of a benchmark item is a window; an
item of fewer words is one window. A document word inside any occurrence of a
window is hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.runs import WordHashes, run_hashes, slices
from surgewatch.llm.tables import DOC, packed, read_columns, stored, unpacked

WINDOW = 10
MAX_INDEX_BYTES = 16 << 20  # benchmark text in one broadcast index, which takes up to 110 MB
FOUND = "struct<n_words: bigint, hits: array<struct<first: bigint, last: bigint>>, items: array<string>>"

RUN = pa.struct([("first", pa.int64()), ("last", pa.int64())])
RESULT = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(RUN)), ("items", pa.list_(pa.string()))])

# Works on UTF-8 bytes, where every byte beyond ASCII belongs to a word.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


class WindowIndex:
    """Benchmark windows in sorted arrays, to look up by hash.

    Every hit is compared with the words of its item. An index takes up to
    seven times the size of its text."""

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        known, texts, size = WordHashes(), [], 0
        entries = defaultdict(list)  # by window length: hashes, places in the text, items
        for item, (_, text) in enumerate(items):
            words = words_of(text)
            if not words:
                continue
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            length = min(window, len(words))
            hashes, first = np.unique(run_hashes(known.of(words), length), return_index=True)
            starts = size + np.concatenate([[0], ends[:-1]])[first]
            entries[length].append((hashes, starts.astype(np.uint32), np.full(len(first), item, np.uint32)))
            texts.append(b" ".join(words) + b" ")
            size += len(texts[-1])
        self.names = [name for name, _ in items]
        self.text = b"".join(texts)
        self.windows = {}
        for length, parts in sorted(entries.items()):
            hashes, starts, owners = map(np.concatenate, zip(*parts, strict=True))
            order = np.argsort(hashes, kind="stable")
            # Most other windows are ruled out by a few bits of their hash.
            seen = np.zeros(8 << len(hashes).bit_length(), bool)
            seen[hashes & np.uint64(len(seen) - 1)] = True
            self.windows[length] = seen, hashes[order], starts[order], owners[order]

    def items_with(self, words: list[bytes], code: np.uint64) -> set[str]:
        """Items that hold the window `words`, whose hash is `code`."""
        _, hashes, starts, owners = self.windows[len(words)]
        own = b" ".join(words) + b" "
        same = slice(np.searchsorted(hashes, code), np.searchsorted(hashes, code, "right"))
        return {self.names[i] for at, i in zip(starts[same].tolist(), owners[same].tolist(), strict=True) if self.text.startswith(own, at)}

    def find(self, text: bytes | None, known: WordHashes) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Number of words, hit runs of words (first, last) and items found."""
        words = words_of(text)
        codes = known.of(words)
        starts, items = [], set()
        for length, (seen, hashes, _, _) in self.windows.items():
            if length > len(words):
                break
            runs = run_hashes(codes, length)
            at = np.flatnonzero(seen[runs & np.uint64(len(seen) - 1)])
            at = at[hashes[np.minimum(np.searchsorted(hashes, runs[at]), len(hashes) - 1)] == runs[at]]
            met: dict[tuple[bytes, ...], set[str]] = {}  # a long text may repeat a window
            for i in at.tolist():
                own = tuple(words[i : i + length])
                if own not in met:
                    met[own] = self.items_with(words[i : i + length], runs[i])
                    items |= met[own]
                if met[own]:
                    starts.append((i, i + length - 1))
        return len(words), merged(starts), sorted(items)


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of positions with touching and overlapping ones joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def searcher(index: Broadcast) -> Callable[..., Column]:
    """Column function of (text, earlier result) that adds what `index` finds."""

    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = WordHashes()
        for texts, earlier in slices(batches):
            rows = []
            for text, was in zip(texts.cast(pa.binary()), earlier.to_pylist(), strict=True):
                n, hits, names = index.value.find(text.as_py(), known)
                if was:
                    hits = merged(hits + [(h["first"], h["last"]) for h in was["hits"]])
                    names = sorted({*names, *was["items"]})
                rows.append({"n_words": n, "hits": [{"first": a, "last": b} for a, b in hits], "items": names})
            yield pa.array(rows, RESULT)

    return F.arrow_udf(search, FOUND)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_bytes: int = MAX_INDEX_BYTES) -> DataFrame:
    """Add n_words, hits (runs of hit words: first, last) and items (the ids of
    items with an occurring window, as text in order).

    The benchmark is broadcast. One that exceeds `max_bytes` of text is split
    by item, and the documents are scanned once for each part. A null or empty
    text has no words; an item without words is never found; a null item id
    counts as empty text."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.col("text").cast("binary").alias("text"))
    items = items.filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    parts = -(-size // max_bytes) or 1
    found = packed(docs).withColumn("old", F.lit(None).cast(FOUND))
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        index = docs.sparkSession.sparkContext.broadcast(WindowIndex([(r.item, bytes(r.text)) for r in own], window))
        found = found.withColumn("old", searcher(index)(F.col(DOC)["text"], "old"))
        if part < parts - 1:
            found = stored(found, "benchmark-hits")
    return unpacked(found, n_words=F.col("old.n_words"), hits=F.col("old.hits"), items=F.col("old.items"))


def without_hits(found: DataFrame) -> DataFrame:
    """The same documents with every hit word cut out of the text, along with
    what stands between hit words. Texts without hits stay as they are."""

    def cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
        out = []
        for text, runs in zip(texts.to_pylist(), hits.to_pylist(), strict=True):
            if text and runs:
                raw, at, kept = text.encode(), 0, []
                flat = raw.translate(WORD_BYTES)
                bounds, end = [], 0
                for word in flat.split():
                    start = flat.index(word, end)
                    end = start + len(word)
                    bounds.append((start, end))
                for run in runs:
                    kept.append(raw[at : bounds[run["first"]][0]])
                    at = bounds[run["last"]][1]
                text = b"".join([*kept, raw[at:]]).decode()
            out.append(text)
        return pa.array(out, pa.string())

    return found.withColumn("text", F.arrow_udf(cut, "string")("text", "hits"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, how many
    items those come from and the SHA-256 of their ids."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    found = find_benchmark(docs, read_columns(spark, tables_dir, "benchmark", "item_id", "text"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, h: total + h["last"] - h["first"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
