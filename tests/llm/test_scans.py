import re

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_leaks
from surgewatch.llm.decontaminate import find_benchmark, without_hits
from surgewatch.llm.pseudonyms import luhn_sum, replace_personal_data
from surgewatch.llm.runs import run_hashes
from surgewatch.llm.secrets import scan_secrets, span_text
from surgewatch.llm.syncmers import add_fingerprints, compare_fingerprints, fingerprint, likeness, matches
from tests.llm.texts import DOCUMENTS, corpus, with_doubled, words

PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return PLAIN.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def hits_by_comparing_all(text, items):
    found, hit, names = plain_words(text), set(), set()
    for item, passage in items:
        own = plain_words(passage)
        n = min(10, len(own))
        windows = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if own else set()
        for at in range(len(found) - n + 1 if own else 0):
            if tuple(found[at : at + n]) in windows:
                hit |= set(range(at, at + n))
                names.add(str(item or ""))
    return len(found), len(hit), sorted(names)


def test_benchmark_hits_equal_a_comparison_of_all_windows(spark):
    items = [(1, " ".join(words(1, 200)[20:40])), (2, "One, two!"), (3, None), (4, "..."), (None, " ".join(words(2, 12))), (10, "äö ß x again")]
    rows = with_doubled(corpus())
    docs, benchmark = spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(items, "item_id long, text string")
    for limit in (1 << 20, 200):  # one index, and several
        found = find_benchmark(docs, benchmark, max_bytes=limit).collect()
        own = {r.doc_id: (r.n_words, sum(h["last"] - h["first"] + 1 for h in r.hits), r["items"]) for r in found}
        assert own == {i: hits_by_comparing_all(t, items) for i, t, *_ in rows}
    cut = {r.doc_id: r.text for r in without_hits(find_benchmark(docs, benchmark)).collect()}
    assert cut[11] == "" and cut[9] is None and cut[16] == corpus()[15][1]
    assert plain_words(cut[1]) == words(1, 200)[:20] + words(1, 200)[40:]


def test_pipeline_keeps_documents_with_short_benchmark_items(spark, scratch):
    passage = " ".join(words(70, 10))
    spark.createDataFrame([(1, passage), (2, "of the")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = [(1, f"before {passage} after"), (2, "one of the many"), (3, "nothing"), (4, None)]
    out = drop_benchmark_leaks(spark, spark.createDataFrame(texts, "doc_id long, text string"), scratch).collect()
    assert {r.doc_id: (r.text or "").split() for r in out} == {2: ["one", "many"], 3: ["nothing"], 4: []}


def test_secrets_with_places_and_owners(spark):
    # All credentials here are made up for the test.
    shared, own = "0a1b2c3d4e5f6a7b8c9d0e1f", "Zx81Qw9LmN4rT7uVb2Kp"
    texts = [
        (1, f"é𝄞 password = \"{shared}\" end", "a"), (2, f"API-KEY token:{shared}", "b"), (3, f"secret='{shared}'", "c"),
        (4, f"see {own} here", "a"), (5, f"AKIA{'Q7' * 9} token=ab token = abcdef", "d"), (6, None, None), (7, "", "a"),
    ]
    found = scan_secrets(spark.createDataFrame(texts, "doc_id long, text string, source string"))
    spans = {r.doc_id: r.s for r in found.select("doc_id", span_text(F.col("secrets")).alias("s")).collect()}
    expected = {6: "", 7: ""}
    for doc_id, text, _ in texts[:5]:
        assign = [m for m in re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[1]) > 5]
        base = [(m.start(), 0, m.end(), "assign") for m in assign] + [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]{16,}", text)]
        base += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]{24,}", text)] + [(m.start(), 3, m.end(), "opaque") for m in re.finditer(own, text)]
        expected[doc_id] = ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(base))
    assert spans == expected
    live = {r.doc_id: [s["live"] for s in r.secrets] for r in found.collect()}
    assert live[1] == [False, False] and live[4] == [True]


def test_pseudonyms_keep_format_and_links(spark):
    # Invented numbers and addresses.
    card, date = "4111 1111 1111 1111", "2024-02-29"
    text = f"Pay {card} on {date}, call +1 (555) 010-9999 or mail jo.doe7@mail.example.com from 10.0.255.7."
    rows = [(1, text), (2, f"again {card}; 4111111111111112 and 2024-02-30 stay"), (3, None), (4, ""), (5, "plain text 123")]
    out = {r.doc_id: r for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    new = re.fullmatch(
        r"Pay (\d{4} \d{4} \d{4} \d{4}) on (\d{4}-\d\d-\d\d), call (\+1 \(\d{3}\) \d{3}-\d{4}) or mail ([a-z]{2}\.[a-z]{3}\d@mail\.example\.com) from ([\d.]+)\.",
        out[1].text,
    )
    assert new and out[1].n_replaced == 5
    assert not any(old in out[1].text for old in (card, date, "010-9999", "jo.doe7", "10.0.255.7"))
    assert out[2].text == f"again {new[1]}; 4111111111111112 and 2024-02-30 stay"
    assert spark.range(1).select(luhn_sum(F.lit(new[1].replace(" ", ""))) % 10).first()[0] == 0
    assert [(out[i].text, out[i].n_replaced) for i in (3, 4, 5)] == [(None, 0), ("", 0), ("plain text 123", 0)]
    # One number in several notations stays one number.
    same = ["4111111111111111", "4111-1111-1111-1111", card, "+49 151 2345678", "+491512345678", "+49 (151) 234-5678"]
    found = replace_personal_data(spark.createDataFrame(list(enumerate(same)), "doc_id long, text string"), "k").orderBy("doc_id").collect()
    assert [re.sub("[0-9]", "0", r.text) for r in found] == [re.sub("[0-9]", "0", t) for t in same]
    assert len({re.sub("[^0-9]", "", r.text) for r in found}) == 2 and not {r.text for r in found} & set(same)
    cards = spark.range(2000).select("id", F.format_string("+49 %06d", "id").alias("text"))
    assert replace_personal_data(cards, "k").select("text").distinct().count() == 2000


def anchors_by_definition(text: str) -> set[str]:
    """Runs of 12 characters whose inner run of 6 with the smallest hash is the
    first or the last."""
    padded = "\0" * 11 + text
    code = lambda run: int(run_hashes(np.frombuffer(run.encode("utf-32-le"), np.uint32), 6)[0])
    found = set()
    for i in range(len(text)):
        inner = [code(padded[i + j : i + j + 6]) for j in range(7)]
        if min(inner) in (inner[0], inner[-1]):
            found.add(padded[i : i + 12])
    return found


def test_fingerprints_and_likeness(spark):
    texts = {i: t or "" for i, t, *_ in corpus()}
    pairs = [(i, texts[i], texts[i % 16 + 1], "x") for i in texts]
    docs = spark.createDataFrame([*pairs, pairs[0], (20, None, "", None)], "doc_id long, text string, other string, likeness string")
    found = {r.doc_id: r for r in compare_fingerprints(docs, "text", "other").collect()}
    for i, text, other, _ in pairs:
        own, theirs = anchors_by_definition(text[:3000]), anchors_by_definition(other[:3000])
        if len(own | theirs) <= 128 and own and theirs:  # fingerprints hold all anchors, so likeness is exact
            assert found[i].likeness == [2 * len(own & theirs) / (len(own) + len(theirs))]
    assert found[1].fingerprints[0] == found[3].fingerprints[0] and found[1].likeness[0] > 0.9
    assert found[20].fingerprints == ["", ""] and found[20].likeness == [1.0]
    assert likeness(fingerprint(" ".join(words(60, 99))), fingerprint(" ".join(words(61, 99)))) < 0.1
    assert add_fingerprints(docs).filter("doc_id = 8").first().fingerprint == ""
    assert compare_fingerprints(docs.limit(0), "text", "other").count() == 0


def test_fingerprints_of_many_texts_in_one_batch(spark):
    docs = spark.range(1200, numPartitions=1).selectExpr("id", "concat('text number ', id) AS text", "concat('text number ', id + 1) AS other")
    found = compare_fingerprints(docs, "text", "other").orderBy("id").collect()
    assert [r.id for r in found] == list(range(1200))
    assert all(a.fingerprints[1] == b.fingerprints[0] for a, b in zip(found, found[1:]))
    alone = compare_fingerprints(docs, "text").orderBy("id").collect()
    assert [r.fingerprints for r in alone] == [r.fingerprints[:1] for r in found]


def test_anchors_match_a_moved_passage():
    passage = " ".join(words(62, 80))
    moved = matches("start " + passage, "another and longer start " + passage)
    assert len(moved) > 20 and {b - a for a, b in moved[5:]} == {len("another and longer start ") - len("start ")}
