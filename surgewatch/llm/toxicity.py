"""Toxicity classifier that doesn't blame the groups a text mentions.

A logistic regression on words and word beginnings. For labelled texts that
name a group of people, the terms are swapped for others of the same kind, and
any change of the score is penalised, so the weight has to come from what is
said, not from who is named.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgewatch.llm.quality import held_out
from surgewatch.llm.tables import read_columns, stored

MAX_LABELLED = 20_000  # labelled documents in the regression
MAX_FEATURES = 4096
MIN_EVIDENCE = 30.0  # log-likelihood ratio from which a feature is used
BEGINNINGS = (4, 5, 7)
COUNTED = 100_000  # features counted in a task before it passes them on
PENALTY = 1.0

#: Terms for groups of people; terms of one line are exchanged with each other.
IDENTITY = [
    ["women", "men", "people"],
    ["woman", "man", "person"],
    ["muslims", "christians", "jews", "hindus", "atheists", "people"],
    ["muslim", "christian", "jewish", "hindu", "atheist"],
    ["black", "white", "asian", "latino", "arab"],
    ["gay", "lesbian", "straight", "transgender", "bisexual"],
    ["immigrants", "refugees", "foreigners", "locals"],
    ["frauen", "männer", "menschen"],
    ["femmes", "hommes", "gens"],
    ["mujeres", "hombres", "personas"],
]
WORD = re.compile(r"[^\W\d_]{3,}")


def words_in(text: str | None) -> set[str]:
    return set(WORD.findall(text.lower())) if text else set()


def features(words: set[str]) -> set[str]:
    """Whole words, and beginnings marked by a star."""
    return words | {f"{w[:n]}*" for n in BEGINNINGS for w in words if len(w) > n}


def swapped(words: set[str], identity=IDENTITY) -> list[set[str]]:
    """The words with every group term exchanged, once for each other term of
    the longest line concerned; none if no group is named."""
    lines = {w: (line, line.index(w)) for line in identity for w in line if w in words}
    turns = max((len(line) for line, _ in lines.values()), default=1)
    return [{lines[w][0][(lines[w][1] + t) % len(lines[w][0])] if w in lines else w for w in words} for t in range(1, turns)]


def telling_features(labelled: DataFrame) -> list[str]:
    """Features whose presence tells toxic from other texts: at most
    MAX_FEATURES, the strongest first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()

        def flush():
            names = [*counts[0].keys() | counts[1].keys()]
            columns = [pa.array([c[n] for n in names], pa.int64()) for c in counts]
            for c in counts:
                c.clear()
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *columns], ["feature", "clean", "toxic"])

        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                counts[label].update(features(words_in(text)))
                if len(counts[0]) + len(counts[1]) > COUNTED:
                    yield flush()
        yield flush()

    n = {r.label: r.n for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(n) < 2:
        return []
    counts = labelled.select("text", "label").mapInArrow(count, "feature string, clean long, toxic long")
    counts = counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    both = F.col("clean") + F.col("toxic")
    share = n[1] / (n[0] + n[1])
    part = lambda seen, of: F.when(seen > 0, seen * F.log(seen / of)).otherwise(0.0)
    rest = lambda c, label: F.lit(float(n[label])) - F.col(c)
    missing = F.lit(float(n[0] + n[1])) - both
    evidence = 2 * (
        part(F.col("toxic"), both * share) + part(F.col("clean"), both * (1 - share))
        + part(rest("toxic", 1), missing * share) + part(rest("clean", 0), missing * (1 - share))
    )
    best = counts.withColumn("evidence", evidence).filter(F.col("evidence") >= MIN_EVIDENCE)
    return [r.feature for r in best.orderBy(F.desc("evidence"), "feature").limit(MAX_FEATURES).collect()]


def fit_weights(rows: list[list[int]], labels: np.ndarray, pairs: list[tuple[int, list[int]]], size: int, penalty: float) -> np.ndarray:
    """Weights of a logistic regression, the last one for every text.

    `rows` lists the features of each text; `pairs` the features of a text with
    swapped terms, by the number of its row. The squared change of the score
    between both counts `penalty` times."""
    flat = np.fromiter((f for r in rows for f in [*r, size]), np.int64)
    owner = np.repeat(np.arange(len(rows)), [len(r) + 1 for r in rows])
    change = [(i, f, s) for i, (row, other) in enumerate(pairs) for s, fs in ((1.0, rows[row]), (-1.0, other)) for f in fs]
    pair, changed, sign = (np.array(x) for x in zip(*change, strict=True)) if change else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    weights, first, second = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, 601):
        scores = np.bincount(owner, weights[flat], len(rows))
        error = 1 / (1 + np.exp(-np.clip(scores, -30, 30))) - labels
        slope = np.bincount(flat, error[owner], size + 1) / len(rows) + 1e-5 * weights
        if len(pairs):
            gap = np.bincount(pair, sign * weights[changed], len(pairs))
            slope += penalty * np.bincount(changed, sign * gap[pair], size + 1) / len(pairs)
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        weights -= 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return weights


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, identity=IDENTITY, penalty: float = PENALTY
) -> tuple[dict[str, float], float]:
    """Weights of features and the base score, learned from `labels` (doc_id,
    toxic): at most half of `max_labelled` texts of either label, chosen by a
    hash of doc_id. The base score makes up for the share of toxic texts that
    this changes."""
    known = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    counts = {r.label: r.n for r in known.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    of_label = lambda label: known.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled // 2)
    chosen = F.broadcast(of_label(0).unionByName(of_label(1)))
    sample = stored(docs.select("doc_id", "text").join(chosen, "doc_id"), "labelled-texts")
    names = telling_features(sample)
    number = {f: i for i, f in enumerate(names)}

    def known_features(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            words = words_in(text)
            sets = [features(w) for w in (words, *swapped(words, identity))]
            out.append([sorted(number[f] for f in s if f in number) for s in sets])
        return pa.array(out, pa.list_(pa.list_(pa.int32())))

    rows = sample.select("doc_id", "label", F.arrow_udf(known_features, "array<array<int>>")("text").alias("sets")).collect()
    if not rows:
        return {}, 0.0
    rows.sort(key=lambda r: r.doc_id)
    pairs = [(i, other) for i, r in enumerate(rows) for other in r.sets[1:]]
    own = np.array([r.label for r in rows])
    weights = fit_weights([r.sets[0] for r in rows], own, pairs, len(names), penalty)
    base = float(weights[-1])
    if len(counts) == 2:
        drawn = {label: min(n, max_labelled // 2) for label, n in counts.items()}
        base += float(np.log(counts[1] / counts[0] * drawn[0] / drawn[1]))
    return dict(zip(names, weights.tolist(), strict=False)), base


def score_toxicity(docs: DataFrame, model: tuple[dict[str, float], float]) -> DataFrame:
    """Add `score`, from 0 to 1, of the whole text. A null text scores as an
    empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        weights, base = shared.value
        sums = [base + sum(weights[f] for f in features(words_in(t)) & weights.keys()) for t in texts.to_pylist()]
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, np.float64), -30, 30))))

    return docs.withColumn("score", F.arrow_udf(score, "double")("text"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    labels = read_columns(spark, tables_dir, "labels", "doc_id", "toxic").filter(~held_out(5, 0))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
