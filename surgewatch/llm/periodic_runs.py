"""Stretches of a text that repeat the same few words over and over.

A run is a stretch of words with period q: words q apart are equal. Suffixes of
the text are united into classes by falling length of their common beginning
(LCP), each class holding its positions in order. Two positions that become
neighbours in a class, and lie no further apart than they agree, start a run
whose period is their distance.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.runs import run_hashes, slices
from surgewatch.llm.tables import DOC, packed, unpacked

LEAST_WORDS = 6  # words of the shortest run
LEAST_TIMES = 4  # a run holds its period at least so many times
MAX_NUMBERED = 500_000  # different words that a worker keeps numbered


class WordNumbers(dict):
    """Numbers different words from 1 in the order in which they turn up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > MAX_NUMBERED:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def recurring(words: np.ndarray, length: int) -> np.ndarray:
    """Positions at which `length` words start that also stand elsewhere."""
    if len(words) < length:
        return np.zeros(0, np.int64)
    hashes = run_hashes(words, length)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    found = np.zeros(len(hashes), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return np.flatnonzero(found)


def neighbours_by_lcp(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes that follow each other in sorted order, and how many words they
    share from the start.

    Ranks of stretches of 1, 2, 4, ... words order the suffixes; the same ranks
    then give the common beginnings from the longest stretch down."""
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1] + 1]
    while ranks[-1].max() < n:
        half = 1 << (len(ranks) - 1)
        later = np.concatenate([ranks[-1][half:], np.zeros(min(half, n), np.int64)])
        ranks.append(np.unique(ranks[-1] * (n + 1) + later, return_inverse=True)[1] + 1)
    order = np.argsort(ranks[-1])
    a, b = order[:-1], order[1:]
    lcp = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(a, b) + lcp < n
        x, y = np.minimum(a + lcp, n - 1), np.minimum(b + lcp, n - 1)
        lcp += np.where(inside & (ranks[level][x] == ranks[level][y]), 1 << level, 0)
    return a, b, lcp


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
    """Runs of a sequence of word numbers as (start, length, period), in order.

    A run has its smallest period and can't be extended by a word on either
    side. Its first two periods agree in all but one period of its length, so
    only stretches that recur with at least that many words are looked at."""
    least = min(max(least_words, least_times * q) - q for q in range(1, least_words + 1))
    starts = recurring(words, least)
    if not len(starts):
        return []
    # The recurring stretches side by side, each followed by a word of its own.
    covered = np.unique((starts[:, None] + np.arange(least)).ravel())
    ends = np.flatnonzero(np.diff(covered, append=covered[-1] + 2) > 1) + 1
    places = np.insert(covered, ends, -1)
    text = words[places]
    text[places < 0] = -1 - np.arange(len(ends))

    a, b, lcp = neighbours_by_lcp(text)
    used = np.flatnonzero(lcp >= least)
    used = used[np.argsort(-lcp[used], kind="stable")]
    owner: dict[int, int] = {}
    sets: dict[int, list[int]] = {}

    def root(x: int) -> int:
        while (up := owner.setdefault(x, x)) != x:
            owner[x] = x = owner[up]
        return x

    runs = []
    for x, y, agree in zip(places[a[used]].tolist(), places[b[used]].tolist(), lcp[used].tolist(), strict=True):
        x, y = root(x), root(y)
        large, small = sets.pop(x, None) or [x], sets.pop(y, None) or [y]
        if len(large) < len(small):
            x, y, large, small = y, x, small, large
        owner[y], sets[x] = x, large
        for place in small:
            insort(large, place)
        pairs = set()
        for place in small:
            i = bisect_left(large, place)
            pairs.update(zip(large[max(i - 1, 0) : i + 1], large[max(i - 1, 0) + 1 : i + 2], strict=False))
        for first, second in pairs:
            period = second - first
            if agree + period >= max(least_words, least_times * period) and (first == 0 or words[first - 1] != words[second - 1]):
                runs.append((first, agree + period, period))
    # Neighbours within the smaller set were neighbours before, at a longer agreement.
    longest: dict[tuple[int, int], int] = {}
    for start, length, period in runs:
        longest[start, period] = max(length, longest.get((start, period), 0))
    return sorted((start, length, period) for (start, period), length in longest.items())


def repeats_in(runs: list[tuple[int, int, int]], n_words: int) -> np.ndarray:
    """Which words lie in a run after its first period."""
    change = np.zeros(n_words + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change)[:n_words] > 0


FOUND = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> DataFrame:
    """Add n_words, `runs` (array of start, length and period in words, by start,
    then period) and `collapsed`: the words of `text` joined by one space, each
    run cut to its first period.

    Each text is handled whole and on its own. A null or empty text has no
    words, no runs and an empty collapsed text."""

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        numbers = WordNumbers()
        for texts in slices(batches):
            counts, found, collapsed = [], [], []
            for text in texts.cast(pa.binary()):
                words = (text.as_py() or b"").split()
                runs = find_runs(numbers.of(words), least_words, least_times)
                counts.append(len(words))
                found.append([{"start": s, "length": n, "period": q} for s, n, q in runs])
                if runs:
                    words = [w for w, again in zip(words, repeats_in(runs, len(words)).tolist(), strict=True) if not again]
                collapsed.append(b" ".join(words))
            columns = [pa.array(counts, pa.int64()), pa.array(found, RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())]
            yield pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])

    found = packed(docs).withColumn("found", F.arrow_udf(search, FOUND)(F.col(DOC)["text"]))
    return unpacked(found, n_words=F.col("found.n_words"), runs=F.col("found.runs"), collapsed=F.col("found.collapsed"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its longest one, and digests of all
    runs and of the collapsed text."""
    found = collapse_runs(docs.select("doc_id", "text"))
    top = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("n"), r["start"], r["period"]))), 1)
    top = F.when(F.size("runs") > 0, top)
    found = found.withColumn("top", top)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        (-F.col("top.n")).alias("length"),
        F.col("top.period").alias("period"),
        F.expr("-top.n * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
