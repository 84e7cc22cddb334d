"""Quality scores by nearest-neighbour voting in a latent semantic space.

Terms are the words of a text, the rarer in the corpus the heavier, and how it is
written: which kinds of characters follow each other, how long its words are and
how often they repeat. A truncated singular value decomposition of labelled texts
gives the latent space; every document is then compared with all labelled ones by
cosine, and the nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.runs import WordHashes, slices
from surgewatch.llm.tables import read_columns

MAX_LABELLED = 6000  # labelled documents in the model
DIMENSIONS = 48
NEIGHBOURS = 25
BLOCK = 512  # documents compared at once

#: Character kinds: every ASCII sign is its own kind, letters and digits share theirs.
KIND = np.zeros(256, np.int64)
for _b in range(256):
    _c = chr(_b)
    KIND[_b] = 0 if _b >= 0x80 or "a" <= _c <= "z" else 1 if "A" <= _c <= "Z" else 2 if "0" <= _c <= "9" else 3 if _b < 0x20 else _b - 0x20 + 4
_, KIND = np.unique(KIND, return_inverse=True)
KINDS = int(KIND.max()) + 1
LENGTHS = 24  # longer words count as this long
REPEATS = 6  # seen 1, 2, 3-4, 5-8, 9-16, more times
STYLE = KINDS * KINDS + LENGTHS + REPEATS + 3  # terms for how a text is written
WORDS = 4096  # terms for words, which share them by hash
TERMS = STYLE + WORDS


def word_terms(text: bytes | None, known: WordHashes) -> np.ndarray:
    """The term of each word, with A-Z in lower case."""
    return (known.of(text.lower().split() if text else []) % np.uint64(WORDS)).astype(np.int64)


def term_shares(text: bytes | None, known: WordHashes) -> np.ndarray:
    """Square roots of the shares of each term in the text, in four parts: pairs
    of characters, lengths of words, repetition of words, and the words."""
    out = np.zeros(TERMS, np.float32)
    if not text or not (words := text.split()):
        return out
    kinds = KIND[np.frombuffer(text, np.uint8)]
    pairs = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
    out[: KINDS * KINDS] = pairs / max(1, len(kinds) - 1)
    n = len(words)
    lengths = np.minimum(np.fromiter(map(len, words), np.int64, n), LENGTHS) - 1
    out[KINDS * KINDS : KINDS * KINDS + LENGTHS] = np.bincount(lengths, minlength=LENGTHS) / n
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, n)
    times = np.minimum(np.ceil(np.log2(np.bincount(ids))).astype(np.int64), REPEATS - 1)
    again = [np.count_nonzero(ids[d:] == ids[:-d]) / n for d in (1, 2)]
    out[KINDS * KINDS + LENGTHS : STYLE] = [*np.bincount(times[ids], minlength=REPEATS) / n, *again, len(number) / n]
    out[STYLE:] = np.bincount(word_terms(text, known), minlength=WORDS) / n
    return np.sqrt(out)


#: A term of a text with its share.
PRESENT = np.dtype([("term", np.int32), ("share", np.float32)])


def present_terms(text: bytes | None, known: WordHashes) -> bytes:
    """The terms that a text has, as an array of PRESENT."""
    shares = term_shares(text, known)
    found = np.zeros(np.count_nonzero(shares), PRESENT)
    found["term"] = np.flatnonzero(shares)
    found["share"] = shares[found["term"]]
    return found.tobytes()


def word_weights(docs: DataFrame) -> np.ndarray:
    """Weight of each word term: the logarithm of how few of all documents have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = WordHashes(), np.zeros(WORDS + 1, np.int64)
        for batch in batches:
            total[WORDS] += len(batch)
            for text in batch.column(0).cast(pa.binary()):
                total[:WORDS] += np.bincount(word_terms(text.as_py(), known), minlength=WORDS) > 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(WORDS + 1)), pa.array(total)], ["term", "n"])

    counts = np.zeros(WORDS + 1)
    for row in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row.term] = row.n
    return np.log((counts[WORDS] + 1) / (counts[:WORDS] + 1)).astype(np.float32)


def leading_axes(rows: np.ndarray, count: int) -> np.ndarray:
    """Leading right singular vectors, as columns, by subspace iteration."""
    basis = np.random.default_rng(7).standard_normal((rows.shape[1], count + 16)).astype(np.float32)
    for _ in range(12):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    return basis @ np.linalg.svd(rows @ basis, full_matrices=False)[2][:count].T


@dataclass
class LatentVotes:
    """Labelled documents in the latent space; small enough to broadcast."""

    mean: np.ndarray
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled documents x dimensions, of length 1
    labels: np.ndarray

    @classmethod
    def fit(cls, terms: list[bytes], labels: np.ndarray, weights: np.ndarray) -> LatentVotes:
        """Learn from terms as `present_terms` gives them and the weights of word
        terms. Terms that no labelled text has carry no weight and take no memory."""
        found = [np.frombuffer(t, PRESENT) for t in terms]
        used = np.unique(np.concatenate([f["term"] for f in found]))
        centred = np.zeros((len(found), len(used)), np.float32)
        for row, f in zip(centred, found, strict=True):
            row[np.searchsorted(used, f["term"])] = f["share"]
        mean = centred.mean(0)
        centred -= mean
        spread, words = centred.std(0), used >= STYLE
        scale = 1 / (spread + 0.01)
        scale[words] = weights[used[words] - STYLE]
        size = np.linalg.norm((spread * scale)[words])
        if size > 0:  # words vary as much as all other terms do
            scale[words] *= np.linalg.norm((spread * scale)[~words]) / size
        centred *= scale
        axes = leading_axes(centred, DIMENSIONS)
        vectors = unit(centred @ axes)
        axes *= scale[:, None]
        whole = np.zeros(TERMS, np.float32), np.zeros((TERMS, axes.shape[1]), np.float32)
        whole[0][used], whole[1][used] = mean, axes
        return cls(*whole, vectors, labels.astype(np.float32))

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the votes of each row's nearest neighbours."""
        out = []
        k = min(NEIGHBOURS, len(self.labels))
        for at in range(0, len(terms), BLOCK):
            near = unit((terms[at : at + BLOCK] - self.mean) @ self.axes) @ self.vectors.T
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, best, 1), 1e-3) ** 4
            out.append((weight * self.labels[best]).sum(1) / weight.sum(1))
        return np.concatenate(out) if out else np.zeros(0)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit_votes(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> LatentVotes | None:
    """Learn from `labels` (doc_id, quality), at most `max_labelled` of them
    chosen by a hash of doc_id. None without usable labels."""
    known = labels.filter("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)

    def shares(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordHashes()
        for texts in batches:
            yield pa.array([present_terms(t.as_py(), known) for t in texts.cast(pa.binary())], pa.binary())

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.select("doc_id", "label", F.arrow_udf(shares, "binary")("text").alias("terms")).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: r.doc_id)
    return LatentVotes.fit([bytes(r.terms) for r in rows], np.array([r.label for r in rows]), word_weights(docs))


def score_quality(docs: DataFrame, model: LatentVotes | None) -> DataFrame:
    """Add `score`, from 0 to 1, of the whole text; 0.5 without a model. A null
    text scores as an empty one."""
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = WordHashes()
        for texts in slices(batches):
            terms = np.stack([term_shares(t.as_py(), known) for t in texts.cast(pa.binary())])
            yield pa.array(shared.value.scores(terms).astype(np.float64))

    return docs.withColumn("score", F.arrow_udf(score, "double")("text"))


def held_out(parts: int, part: int):
    """Documents kept from training: crc32 of doc_id as text, modulo `parts`."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    labels = read_columns(spark, tables_dir, "labels", "doc_id", "quality").filter(~held_out(3, 1))
    scored = score_quality(docs, fit_votes(docs, labels))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
