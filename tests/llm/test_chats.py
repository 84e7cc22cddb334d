import random

from surgewatch.llm.chats import chat_digests, format_chats, read_turns, unescape
from surgewatch.llm.chats import END, TURN

TURNS = "conv_id long, turn long, role string, text string, part string"
#: Invented pieces of texts that look like control strings, or nearly.
PIECES = [TURN, "<\\|im_end|>\n", "<", "|im_end|>", "</s>", "[INST]", "[\\", "/INST]", "\\", "é", "\n", "%0A", "%", "𝄞", "s>", "<\\\\s>", " "]


def conversations(seed: int = 1) -> list[tuple]:
    pick = random.Random(seed)
    said = lambda: pick.choice([None, "".join(pick.choice(PIECES) for _ in range(pick.randint(0, 9)))])
    rows = [(c, t, pick.choice(["user", "assistant", said()]), said(), "x") for c in (None, -5, 1, 2, 3) for t in (None, 0, 1, 1, 4)]
    return [*rows, rows[7], (9, 0, "assistant", "long " * 300_000, "x"), (10, 0, None, None, None)]


def expected(rows: list[tuple]) -> dict:
    first = lambda value: (value is not None, value or (0 if isinstance(value, int) else ""))
    found: dict = {}
    for conv_id, _, role, text, _ in sorted(rows, key=lambda r: [first(r[1]), first(r[2]), first(r[3])]):
        found.setdefault(conv_id, []).append((role or "", text or ""))
    return found


def test_texts_and_masks_read_back(spark):
    rows = conversations()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)  # conversations cross batches
    try:
        for part_bytes in (1 << 26, 1):
            found: dict = {}
            for r in sorted(format_chats(spark.createDataFrame(rows, TURNS), part_bytes).collect(), key=lambda r: r.part):
                assert r.text.count(TURN) == r.text.count(END) == len(read_turns(r.text))
                turns, learned = found.setdefault(r.conv_id, ([], []))
                turns += read_turns(r.text)
                learned += [unescape(r.text[s["start"] : s["stop"]]) for s in r.learned]
            assert {c: t for c, (t, _) in found.items()} == expected(rows)
            assert all(learned == [text for role, text in turns if role == "assistant"] for turns, learned in found.values())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_digests_count_each_conversation_once(spark):
    docs = spark.createDataFrame(conversations(), TURNS)
    found = {r.conv_id: r for r in chat_digests(docs).collect()}
    own = expected(conversations())
    assert {c: r.n_turns for c, r in found.items()} == {c: len(t) for c, t in own.items()}
    assert {c: r.loss_chars for c, r in found.items()} == {c: sum(len(x) for role, x in t if role == "assistant") for c, t in own.items()}
    assert chat_digests(docs.limit(0)).count() == 0
