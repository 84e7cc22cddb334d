"""Document fingerprints from closed syncmers.

A closed syncmer is a run of K characters whose smallest inner run of S
characters, by hash, is its first or its last. Whether a run is one depends on
its own characters alone, so an edit moves no anchor outside the runs it
touches, and equal passages have equal anchors wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.runs import MIX, distinct, run_hashes, sliding_min, slices
from surgewatch.llm.tables import DOC, packed, unpacked

K = 12
S = 6
ANCHORS = 128  # anchors in a fingerprint


def syncmers(text: str, k: int = K, s: int = S) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the last character and hashes of the closed syncmers.

    The text counts as led in by k - 1 blanks, so that the shortest text has a
    run to choose from."""
    if not text:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    codes = np.frombuffer(("\0" * (k - 1) + text).encode("utf-32-le", "surrogatepass"), np.uint32)
    inner = run_hashes(codes, s)
    lowest = sliding_min(inner, k - s + 1)
    at = np.flatnonzero((inner[: len(lowest)] == lowest) | (inner[k - s :] == lowest))
    h = inner[at] * np.uint64(0x165667B19E3779F9) ^ inner[at + k - s]
    h = (h ^ (h >> np.uint64(33))) * MIX
    return at, h ^ (h >> np.uint64(32))


def fingerprint(text: str, anchors: int = ANCHORS) -> np.ndarray:
    """The `anchors` smallest distinct anchor hashes of the whole text, in order.

    An empty text has none; any other text has at least the hash of its end,
    should no run of a very short text be an anchor."""
    found = syncmers(text)[1]
    if text and not len(found):
        return run_hashes(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)[-1:], 1)
    if len(found) > 4 * anchors:  # sort only hashes that can be among the smallest
        low = distinct(found[found <= np.uint64((1 << 64) // len(found) * 3 * anchors)])
        if len(low) >= anchors:
            return low[:anchors]
    return distinct(found)[:anchors]


def likeness(a: np.ndarray, b: np.ndarray, anchors: int = ANCHORS) -> float:
    """Share of anchors that two texts have in common, from 0 to 1: twice the
    common ones over those of both, estimated on the smallest of the union.
    Two empty texts are alike."""
    both = np.sort(np.concatenate([a, b]))
    twice = both[1:] == both[:-1]
    if not len(both):
        return 1.0
    union = np.concatenate([[True], ~twice])
    smallest = np.cumsum(union) <= anchors
    common = np.count_nonzero(twice & smallest[1:]) / np.count_nonzero(union & smallest)
    return float(2 * common / (1 + common))


def matches(a: str, b: str) -> list[tuple[int, int]]:
    """Positions in `a` and `b` of the anchors both have exactly once."""
    (at_a, hash_a), (at_b, hash_b) = syncmers(a), syncmers(b)
    once = [h[i][c == 1] for h in (hash_a, hash_b) for u, i, c in [np.unique(h, return_index=True, return_counts=True)]]
    common = np.intersect1d(*once)
    of = lambda at, h: dict(zip(h.tolist(), at.tolist(), strict=True))
    a_at, b_at = of(at_a, hash_a), of(at_b, hash_b)
    return sorted((a_at[h], b_at[h]) for h in common.tolist())


def as_text(anchors: np.ndarray) -> str:
    return anchors.astype(">u8").tobytes().hex()


def add_fingerprints(docs: DataFrame) -> DataFrame:
    """Add `fingerprint`, 16 hex digits an anchor. A null text counts as empty."""

    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices(batches):
            yield pa.array([as_text(fingerprint(t.as_py() or "")) for t in texts], pa.string())

    return docs.withColumn("fingerprint", F.arrow_udf(of, "string")("text"))


def compare_fingerprints(docs: DataFrame, text: str, *others: str) -> DataFrame:
    """Add `fingerprints`, those of the column `text` and of the other text
    columns, and `likeness` of each other text to the first, from 0 to 1."""

    def compare(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in slices(batches):
            columns = columns if others else (columns,)
            rows = []
            for texts in zip(*columns, strict=True):
                first, *rest = (fingerprint(t.as_py() or "") for t in texts)
                rows.append({"fingerprints": [as_text(f) for f in (first, *rest)], "likeness": [likeness(first, f) for f in rest]})
            yield pa.array(rows, pa.struct([("fingerprints", pa.list_(pa.string())), ("likeness", pa.list_(pa.float64()))]))

    found = F.arrow_udf(compare, "struct<fingerprints: array<string>, likeness: array<double>>")
    rows = packed(docs)
    rows = rows.withColumn("found", found(*[F.col(DOC)[c] for c in (text, *others)]))
    return unpacked(rows, fingerprints=F.col("found.fingerprints"), likeness=F.col("found.likeness"))
