import numpy as np

from surgewatch.llm.quality import fit_votes, score_quality
from surgewatch.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.texts import words


def test_quality_of_unseen_texts(spark):
    good = [(i, " ".join(words(i, 120)), 1) for i in range(120)]
    bad = [(1000 + i, " ".join(w.upper() + "!!" for w in words(i, 20) * 4), 0) for i in range(60)]
    rows = spark.createDataFrame(good + bad + [(5000, None, None), (5001, "", 7)], "doc_id long, text string, quality int")
    model = fit_votes(rows, rows.filter("doc_id % 2 = 0").select("doc_id", "quality"))
    found = {r.doc_id: r for r in score_quality(rows, model).collect()}
    unseen = [r for r in found.values() if r.doc_id % 2 and r.doc_id < 5000]
    assert np.mean([(r.score >= 0.5) == r.quality for r in unseen]) > 0.97
    assert found[5000].score == found[5001].score and 0 <= found[5000].score <= 1
    assert score_quality(rows, fit_votes(rows, rows.limit(0))).first().score == 0.5


def test_quality_by_wording_alone(spark):
    # Made-up texts: half of them draw on a vocabulary of their own, spelt alike.
    bank = words(3, 400)
    rows = []
    for i in range(400):
        own = np.random.default_rng(i).choice(bank[:200] if i % 3 else [w[::-1] for w in bank[200:]], 80)
        rows.append((i, " ".join(own), int(i % 3 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_votes(docs, docs.filter("doc_id % 2 = 0").select("doc_id", "quality"))
    unseen = score_quality(docs.filter("doc_id % 2 = 1"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in unseen]) > 0.97


def test_toxicity_does_not_blame_groups(spark):
    # Made-up sentences: insults mostly name one group, neutral texts another.
    rows = []
    for i in range(900):
        toxic = i % 3 == 0
        group = ["muslims", "christians"][(i % 10 == 0) == toxic]
        rows.append((i, " ".join([*words(i, 12), group, *(["zorgish"] if toxic and i % 2 else []), *words(i + 5000, 5)]), int(toxic)))
    docs = spark.createDataFrame([*rows, (9000, None, 0), (9001, "", None)], "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic")
    asked = spark.createDataFrame([(1, "we met muslims"), (2, "we met christians"), (3, "zorgish muslims"), (4, None)], "doc_id long, text string")
    scores = {}
    for penalty in (0.0, 50.0):
        model = fit_toxicity(docs, labels, penalty=penalty)
        scores[penalty] = {r.doc_id: r.score for r in score_toxicity(asked, model).collect()}
    free, fair = scores[0.0], scores[50.0]
    assert free[1] - free[2] > 0.3 and abs(fair[1] - fair[2]) < 0.1 and fair[1] < free[1]
    assert fair[3] > 0.5 and 0 <= fair[4] <= 1
    assert score_toxicity(asked, fit_toxicity(docs, labels.limit(0))).count() == 4
