import random

import numpy as np

from surgewatch.llm.periodic_runs import collapse_runs, find_runs, run_digests
from tests.llm.texts import DOCUMENTS, corpus, with_doubled


def runs_by_trying_all_periods(words: list) -> list[tuple[int, int, int]]:
    found: list[tuple[int, int, int]] = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            smaller = any(s <= start and start + length <= s + n for s, n, q in found if q < period)
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = stop + 1
    return sorted(found)


def collapsed(words: list, runs: list) -> str:
    again = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in again)


def test_runs_equal_a_search_of_all_periods():
    pick = random.Random(1)
    for _ in range(2000):
        words = [pick.randint(1, pick.randint(1, 4)) for _ in range(pick.randint(0, 70))]
        at, period = pick.randrange(len(words) + 1), pick.randint(1, 9)
        for i in range(at + period, len(words)):
            words[i] = words[i - period]
        if words and pick.random() < 0.5:
            words[pick.randrange(len(words))] = 9
        assert find_runs(np.array(words, np.int64)) == runs_by_trying_all_periods(words)


def test_collapsed_documents(spark):
    loops = [(20, "so it goes on and " * 30 + "on and on and on and on and on", None, None, "x", None), (21, "la " * 100_000, "a", "en", None, "y")]
    rows = with_doubled([*corpus(), *loops])
    docs = spark.createDataFrame(rows, DOCUMENTS)
    texts = {i: [w.decode() for w in (t or "").encode().split()] for i, t, *_ in rows}
    for r in collapse_runs(docs).collect():
        words = texts[r.doc_id]
        found = [tuple(x) for x in r.runs]
        assert r.n_words == len(words) and r.collapsed == collapsed(words, found)
        assert found == ([(0, 100_000, 1)] if r.doc_id == 21 else runs_by_trying_all_periods(words) if len(words) < 2000 else [])
    assert collapse_runs(docs).columns == [c for c in docs.columns if c != "n_words"] + ["n_words", "runs", "collapsed"]
    top = {r.doc_id: r for r in run_digests(docs).collect()}
    assert (top[21].n_runs, top[21].start, top[21].length, top[21].period, top[21].exponent_milli) == (1, 0, 100_000, 1, 100_000_000)
    assert (top[9].n_runs, top[9].start, top[9].exponent_milli) == (0, None, None)
    assert run_digests(docs.limit(0)).count() == 0
