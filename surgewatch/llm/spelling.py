"""Spelling variants: rare words next to a frequent one by a single edit.

The vocabulary is an automaton that accepts its words. Composed with a
transducer that makes one edit, and with itself again, it accepts the pairs of
words one edit apart. One half of a word stays free of the edit, so the
composition is cut at the states that such halves lead to: each of them is a
partition of its own, with a small minimised automaton of what can follow.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surgewatch.llm.tables import stored

LEAST_LENGTH = 7  # code points of a word
LEAST_SEEN = 2  # occurrences of a word in the corpus
TIMES = 10  # a form is so many times as frequent as its variant
COUNTED = 300_000  # different words counted in a task before it passes them on
CELLS_AT_ONCE = 2_000_000  # characters, padded, of the words that one automaton holds

#: Latin-1 letters with A-Z in lower case; all other characters part words.
LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0xC0 else 0x20 for b in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """Words of Latin letters in Latin-1, where a byte is a code point."""
    return text.encode("latin-1", "replace").translate(LETTERS).split() if text else []


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, least_seen: int = LEAST_SEEN) -> DataFrame:
    """Words (word, n) of `text` with so many code points and occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(w for w in letter_runs(text.as_py()) if len(w) >= least_length)
                if len(counts) > COUNTED:
                    yield flush()
                    counts.clear()
        yield flush()

    counts = docs.select("text").mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_seen)


def spread(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges given by start and count: the range of each element, and the elements."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]


class Automaton:
    """Minimised acceptor of the tails of many cells, one initial state for each.

    `tails` has a row of code points for each word, filled up with zeros, sorted
    by cell and tail. States with equal continuations are one state. A
    transition knows how many words of its state come before those it leads to,
    so a path gives the place of its word."""

    END = np.uint64(0x5851F42D4C957F2D)

    def __init__(self, cells: np.ndarray, tails: np.ndarray):
        rows, width = tails.shape
        tails = np.hstack([tails, np.zeros((rows, 1), tails.dtype)])
        new = np.concatenate([[True], cells[1:] != cells[:-1]])
        alive = np.ones(rows, bool)
        levels = []  # per depth: first row of each node, and its transitions
        for depth in range(width + 1):
            first = np.flatnonzero(new & alive)
            node = np.cumsum(new & alive) - 1
            new = new | np.concatenate([[True], tails[1:, depth] != tails[:-1, depth]])
            into = np.flatnonzero(new & alive)
            levels.append((first, node[into], into))
            alive &= tails[:, depth] != 0
        # From the leaves up: a state is known by its transitions.
        names, moves, below, base = [], [], np.zeros(0, np.uint64), 0
        deeper = np.zeros(rows, np.int64)
        for depth in range(width, -1, -1):
            first, parent, into = levels[depth]
            char = tails[into, depth].astype(np.int64)
            target = np.full(len(into), self.END)
            target[char > 0] = below[deeper[into[char > 0]]]
            moves.append((parent + base, char, target, into - first[parent]))
            x = (target ^ (char.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            starts = np.searchsorted(parent, np.arange(len(first)))
            below = np.add.reduceat(x ^ (x >> np.uint64(32)), starts) if len(first) else x
            names.append(below)
            base += len(first)
            deeper[first] = np.arange(len(first))
        states, chosen, self.state = np.unique(np.concatenate(names), return_index=True, return_inverse=True)
        self.row = np.concatenate([level[0] for level in reversed(levels)])
        node, char, target, before = (np.concatenate(c) for c in zip(*moves, strict=True))
        used = chosen[self.state[node]] == node
        state, self.char, self.before = self.state[node][used], char[used], before[used]
        self.target = np.where(self.char > 0, np.searchsorted(states, target[used]), -1)
        order = np.lexsort((self.char, state))
        state, self.char, self.before, self.target = state[order], self.char[order], self.before[order], self.target[order]
        self.key = state * 0x110000 + self.char
        self.first = np.searchsorted(state, np.arange(len(states) + 1))
        self.owner = state

    def one_edit_apart(self) -> tuple[np.ndarray, np.ndarray]:
        """Rows of all pairs whose tails differ by one edit: a replaced
        character, or one that only the second has."""
        every = np.flatnonzero(self.char > 0)
        # The edit: two different ways on from a state, or one that only the second takes.
        later, other = spread(every + 1, self.first[self.owner[every] + 1] - every - 1)
        one = every[later]
        root = np.concatenate([self.owner[one], self.owner[every]])
        a = np.concatenate([self.target[one], self.owner[every]])
        b = np.concatenate([self.target[other], self.target[every]])
        i = np.concatenate([self.before[one], np.zeros(len(every), np.int64)])
        j = np.concatenate([self.before[other], self.before[every]])
        # Of equal neighbours the last one counts as added, so each pair has one path.
        added = np.concatenate([np.full(len(one), -1), self.char[every]])
        found = []
        while len(root):
            at, move = spread(self.first[a], self.first[a + 1] - self.first[a])
            key = b[at] * 0x110000 + self.char[move]
            match = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            both = (self.key[match] == key) & (self.char[move] != added[at])
            at, move, match = at[both], move[both], match[both]
            root, i, j = root[at], i[at] + self.before[move], j[at] + self.before[match]
            done = self.char[move] == 0
            found.append((root[done], i[done], j[done]))
            root, i, j, a, b = root[~done], i[~done], j[~done], self.target[move[~done]], self.target[match[~done]]
            added = np.full(len(root), -1)
        root, i, j = (np.concatenate(c) for c in zip(*found, strict=True))
        order = np.argsort(root, kind="stable")
        root, i, j = root[order], i[order], j[order]
        # Every path into a state continues with all of its pairs.
        low, high = np.searchsorted(root, self.state), np.searchsorted(root, self.state, "right")
        node, pair = spread(low, high - low)
        return self.row[node] + i[pair], self.row[node] + j[pair]


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by length and cell, cut only between cells."""
    held: list[pa.Table] = []
    size = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(pa.Table.from_batches([batch]))
        size += len(batch) * batch.column("half")[-1].as_py()
        if size > CELLS_AT_ONCE:
            rows = pa.concat_tables(held)
            cells = rows["cell"].to_numpy()
            cut = int(np.flatnonzero(cells != cells[-1])[-1]) + 1 if cells[0] != cells[-1] else 0
            if cut:
                yield rows.slice(0, cut)
            held, size = [rows.slice(cut)], 0
    if held:
        yield pa.concat_tables(held)


NEAR = "word string, n_near long, best struct<rare: long, word: string>"


def near_in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word with near ones in its cells: how many, and the most frequent."""
    for rows in whole_cells(batches):
        cells, length, back = rows["cell"].to_numpy(), rows["length"].to_numpy(), rows["back"].to_numpy()
        _, cell, size = np.unique(cells, return_inverse=True, return_counts=True)
        shared = size[cell] > 1
        if not shared.any():
            continue
        rows, cells, length, back = rows.filter(pa.array(shared)), cells[shared], length[shared], back[shared]
        texts = rows["word"].to_pylist()
        tails = [w[: len(w) - m + m // 2][::-1] if b else w[m // 2 :] for w, m, b in zip(texts, length.tolist(), back.tolist(), strict=True)]
        tails = np.array(tails)
        order = np.lexsort((tails, cells))
        words, cells, length, back, tails = np.array(texts)[order], cells[order], length[order], back[order], tails[order]
        n = rows["n"].to_numpy()[order]
        codes = tails.view(np.uint32).reshape(len(tails), -1)
        a, b = Automaton(cells, codes).one_edit_apart()
        longer = np.char.str_len(words) > length
        keep = ~longer[a]  # two longer words meet in the cells of their own length
        # Equal letters across the middle: the pair has also met in a cell of first halves.
        half = length // 2
        crossing = keep & back[a] & longer[b]
        if crossing.any():
            x, y = words[a[crossing]], words[b[crossing]]
            keep[crossing] = [u[:h] != v[:h] for u, v, h in zip(x.tolist(), y.tolist(), half[a[crossing]].tolist(), strict=True)]
        a, b = a[keep], b[keep]
        if not len(a):
            continue
        me, other = np.concatenate([a, b]), np.concatenate([b, a])
        order = np.lexsort((words[other], -n[other], me))
        me, other = me[order], other[order]
        mine, at, count = np.unique(me, return_index=True, return_counts=True)
        best = pa.StructArray.from_arrays([pa.array(-n[other[at]]), pa.array(words[other[at]].tolist(), pa.string())], ["rare", "word"])
        yield pa.RecordBatch.from_arrays([pa.array(words[mine].tolist(), pa.string()), pa.array(count), best], ["word", "n_near", "best"])


def near_words(words: DataFrame) -> DataFrame:
    """Per word (word, n): n and, if other words are one inserted, deleted or
    replaced code point away, their number `n_near` and the most frequent of
    them, `best` (rare: its n below zero, word).

    A word of m code points meets words of m and m + 1 in a cell for each half:
    one holds words of equal first halves, the other of equal last halves."""
    length = F.char_length("word")
    cells = []
    for m in (length, length - 1):
        half = F.floor(m / 2).cast("int")
        for back, key in ((False, F.left("word", half)), (True, F.right("word", m - half))):
            cell = F.xxhash64(m, F.lit(back), key)
            cells.append(F.struct(m.alias("length"), half.alias("half"), F.lit(back).alias("back"), cell.alias("cell")))
    placed = words.select("word", "n", F.explode(F.array(*cells)).alias("c")).select("word", "n", "c.*")
    placed = placed.repartition("cell").sortWithinPartitions("length", "cell")
    near = placed.mapInArrow(near_in_cells, NEAR)
    every = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<rare: long, word: string>").alias("best"))
    both = every.unionByName(near.withColumn("n", F.lit(None).cast("long")))
    return both.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """word, form, root, n, n_near and form_n for a table of different words
    (word, n).

    `form` is the most frequent word one edit away (of equals the first in code
    point order), if it is at least `times` as frequent; `root` is the last form
    reached from a word by its form's form, and so on. Each step multiplies the
    frequency, so few are needed."""
    near = near_words(words)
    has = F.col("best").isNotNull() & (-F.col("best.rare") >= F.col("n") * times)
    near = stored(near.select("word", "n", "n_near", F.when(has, F.col("best.word")).alias("form"), F.when(has, -F.col("best.rare")).alias("form_n")), "near-words")
    steps = near.filter("form is not null").select("word", F.col("form").alias("root"))
    # Forms that have a form themselves, led on to their root; each round doubles the steps taken.
    further = stored(steps.join(steps.select(F.col("root").alias("word")).distinct(), "word", "left_semi"), "further-forms")
    while True:
        ahead = further.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if further.join(ahead, "root", "left_semi").isEmpty():
            break
        further = stored(further.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "further-forms")
    steps = steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    out = near.join(steps, "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(stored(word_counts(docs), "word-counts"))
