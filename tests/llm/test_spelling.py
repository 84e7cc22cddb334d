import random
from collections import Counter

from surgewatch.llm.spelling import document_variants, spelling_variants, word_counts
from tests.llm.texts import DOCUMENTS, corpus, with_doubled


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants_by_comparing_all(words: dict[str, int]) -> dict[str, tuple]:
    near = {w: sorted((-words[v], v) for v in words if one_edit_apart(v, w)) for w in words}
    form = {w: n[0][1] if n and -n[0][0] >= 10 * words[w] else None for w, n in near.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), words[w], len(near[w]), words[form[w]] if form[w] else None) for w in words}


def test_variants_equal_a_comparison_of_all_words(spark):
    pick = random.Random(5)
    words = {"".join(pick.choice("aabé𝄞") for _ in range(pick.randint(1, 9))): 10 ** pick.randint(0, 6) for _ in range(900)}
    # A chain of forms, and words that only a letter in their middle tells apart.
    words |= {"aaaaaaab": 1, "aaaaaab": 10, "aaaaaa": 100, "aaaaaaaaaaaaaaaaaaaaa": 3, "aaaaaaaaaaaaaaaaaaaaaa": 40, "z" * 5000: 2}
    found = spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {r.word: tuple(r)[1:] for r in found} == variants_by_comparing_all(words)
    assert len(found) == len(words)


def test_words_of_documents(spark):
    rows = with_doubled(corpus())
    texts = [*[r[:2] for r in rows], (50, "Straßen STRAßEN straßen, ÉclairésĀéclairés x÷ylophone X÷YLOPHONE")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {r.word: r.n for r in word_counts(docs).collect()}
    assert found["straßen"] == 3 and found["x÷ylophone"] == 2 and "éclairés" not in found
    plain = Counter(w for _, t, *_ in rows for w in (t or "").lower().replace("ä", " ").split() if w.isascii() and len(w) >= 7)
    assert {w: n for w, n in plain.items() if n > 1} == {w: n for w, n in found.items() if w.isascii()}
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert document_variants(empty).count() == document_variants(empty.limit(0)).count() == 0
    assert document_variants(spark.createDataFrame(rows, DOCUMENTS)).count() == len(found) - 2  # without the two words of document 50
