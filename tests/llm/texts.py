"""Small made-up corpora for the tests of the corpus operators."""

import random

DOCUMENTS = "doc_id long, text string, source string, lang string, n_words string, row string"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 7))) for _ in range(n)]


def corpus() -> list[tuple]:
    """Copies, near copies, shared passages, repeated rows, empty and very long
    texts, nulls, and extra columns that bear names the operators use."""
    base, passage = words(1, 200), words(2, 70)
    texts = {
        1: " ".join(base),
        2: " ".join(base[:100] + ["changed"] + base[101:]),
        3: " ".join(base),
        4: "\t".join(base[:150]).upper(),
        5: " ".join(words(3, 60) + passage + words(4, 10)),
        6: " ".join(words(5, 30) + passage[5:] + words(6, 30)),
        7: " ".join(passage[:49]),
        8: "",
        9: None,
        10: " \n ",
        11: "one two",
        12: "One  TWO",
        13: " ".join(words(7, 30_000)),
        14: " ".join(["again"] * 300),
        15: " ".join(["again"] * 120 + ["ÄÖ", "ß x"]),
        16: " ".join(base[40:] + words(8, 25)),
    }
    rows = [(i, t, ["a", "b", None][i % 3], "en" if i % 4 else None, "extra", None) for i, t in texts.items()]
    return rows


def with_doubled(rows: list[tuple]) -> list[tuple]:
    return [*rows, rows[0], rows[0]]
