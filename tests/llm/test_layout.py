from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import mix
from surgewatch.llm.hilbert import curve_index, hilbert_shards, write_shards
from surgewatch.llm.mixing import mix_sources
from tests.llm.texts import DOCUMENTS, with_doubled, words


def test_curve_visits_every_cell_by_single_steps():
    for bits, axes in ((3, 2), (2, 3)):
        cells = np.indices((1 << bits,) * axes).reshape(axes, -1)
        order = np.argsort(curve_index(list(cells), bits))
        assert sorted(curve_index(list(cells), bits)) == list(range(cells.shape[1]))
        assert (np.abs(np.diff(cells[:, order], axis=1)).sum(0) == 1).all()


def test_shards_are_even_and_prune(spark, scratch):
    rows = [(i, f"s{i % 7}" if i % 11 else None, "de" if i % 3 else None, i * 37 % 1000 if i % 13 else None, "x") for i in range(1, 1500)]
    docs = spark.createDataFrame(with_doubled(rows), "doc_id long, source string, lang string, size long, slot string")
    out = hilbert_shards(docs, shards=20)
    by = out.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("last"), F.count_distinct("slot").alias("slots"), (F.max("size") - F.min("size")).alias("wide"))
    by = by.collect()
    assert len(by) == 20 and {r.n for r in by} <= {75, 76} and all(r.last == r.n - 1 and r.slots == r.n for r in by)
    assert sum(r.wide for r in by) / 20 < 700
    write_shards(out, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == len(rows) + 2
    assert hilbert_shards(docs.limit(0)).count() == 0


def targets_by_sharing_again(sizes, weights=(3, 1, 2), share=1.5):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, full = share * sum(sizes.values()), {}
    while True:
        rest = [s for s in names if s not in full]
        own = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        over = [s for s in rest if own[s] > 2 * sizes[s]]
        if not over:
            return full | own
        for s in over:
            full[s] = 2 * sizes[s]
            left -= full[s]


def test_mix_meets_targets(spark):
    rows = [(i, f"s{i % 5}" if i % 6 else None, i * 53 % 400 if i % 10 else 0, "x") for i in range(400)] + [(1000, "big", 60_000, "x"), (1001, "tiny", 3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, taken string")
    out = mix_sources(docs, block_words=64).collect()
    sizes, taken = {}, {}
    for r in out:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.taken <= 2 * r.size
    expected = targets_by_sharing_again(sizes)
    assert len(out) == len(rows)
    assert all(abs(r.target - expected[r.source]) < 1e-6 * expected[r.source] and r.source_size == sizes[r.source] for r in out)
    assert all(abs(taken[s] - expected[s]) <= 0.5 for s in sizes)
    assert sorted(map(str, out)) == sorted(map(str, mix_sources(docs, block_words=64).collect()))
    assert mix_sources(docs.limit(0)).count() == 0


def test_mix_reads_sources_evenly_and_documents_in_order(spark):
    rows = [(i, f"s{i % 3}", i * 53 % 400) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mix_sources(docs, block_words=64)
    reads = mixed.select("doc_id", "source", F.inline("reads")).orderBy("turn", "place").collect()
    assert len({(r.turn, r.place) for r in reads}) == len(reads)
    # Each tenth of the mix holds the sources near their shares of the whole.
    total = sum(r.n_words for r in reads)
    share = {s: sum(r.n_words for r in reads if r.source == s) / total for s in ("s0", "s1", "s2")}
    parts, at = [dict.fromkeys(share, 0) for _ in range(10)], 0
    for r in reads:
        parts[at * 10 // total][r.source] += r.n_words
        at += r.n_words
    assert all(abs(part[s] / sum(part.values()) - share[s]) < 0.05 for part in parts for s in share)
    # In each pass a document is read from its first word on without gaps.
    ends, taken = {}, dict.fromkeys(range(600), 0)
    for r in sorted(reads, key=lambda r: (r.doc_id, r["pass"], r.first_word)):
        assert r.first_word == ends.get((r.doc_id, r["pass"]), 0)
        ends[r.doc_id, r["pass"]] = r.first_word + r.n_words
        taken[r.doc_id] += r.n_words
    assert all(end <= rows[i][2] for (i, _), end in ends.items())
    assert taken == {r.doc_id: r.taken for r in mixed.collect()}


def test_pipeline_mixes_rows_without_or_with_equal_ids(spark):
    ids = [None, None, 7, 7, *range(10, 30)]
    texts = [" ".join(words(i, 300)) for i in range(len(ids))]
    docs = spark.createDataFrame([(i, t, "a", "en", "", "kept") for i, t in zip(ids, texts, strict=True)], DOCUMENTS)
    out = mix(spark, docs, "").collect()
    times = Counter((r.doc_id, r.text) for r in out)
    # The mix has 150% of the words, so it reads every document once or twice.
    assert set(times) == set(zip(ids, texts, strict=True)) and set(times.values()) == {1, 2}
    assert all(r.row == "kept" and r.turn is not None for r in out)
