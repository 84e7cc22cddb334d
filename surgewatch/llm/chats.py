"""Formatting conversations for training, with a mask of what to learn.

Turns are assembled column by column: the lengths of all headers, texts and
footers of a batch give their places in the output, and the bytes are copied
there by index into one buffer, without a string per turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|im_start|>", "\n", "<|im_end|>\n"
LEARNED = "assistant"
#: Control strings of common chat templates. Inside a text each of them gets a
#: backslash after its first character.
CONTROL = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
PART_BYTES = 64 << 20  # text of a conversation in one row; longer ones take several
COPIED = 1 << 22  # bytes copied at once

_rest = {first: "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == first) for first in {c[0] for c in CONTROL}}
ESCAPED = re.compile("|".join(rf"(?<={re.escape(first)})\\(?=\\*(?:{rest}))" for first, rest in sorted(_rest.items())))


def escape(texts: pa.Array) -> pa.Array:
    """Put one more backslash after the first character of every control
    string, also of those that have some there, so that it can be undone."""
    for first, rest in sorted(_rest.items()):
        texts = pc.replace_substring_regex(texts, rf"({re.escape(first)})(\\*(?:{rest}))", r"\1\\\2")
    return texts


def unescape(text: str) -> str:
    return ESCAPED.sub("", text) if "\\" in text else text


def role_names(roles: pa.Array) -> pa.Array:
    """Roles as they stand in a header, which ends with its line."""
    return escape(pc.replace_substring(pc.replace_substring(roles, "%", "%25"), "\n", "%0A"))


def role_of(name: str) -> str:
    return unescape(name).replace("%0A", "\n").replace("%25", "%")


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Data, starts and lengths of an array of strings."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets[:-1], np.diff(offsets)


def assemble(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """The strings of each row side by side, all rows in one buffer, and the
    places of all strings in it (one row per string column, and the end)."""
    parts = [string_bytes(c) for c in columns]
    lengths = np.stack([p[2] for p in parts], 1)
    places = np.concatenate([[0], np.cumsum(lengths.ravel())])
    out = np.empty(places[-1], np.uint8)
    for i, (data, starts, size) in enumerate(parts):
        to, ends = places[i : -1 : len(parts)], np.cumsum(size)
        for at in range(0, int(ends[-1]) if len(ends) else 0, COPIED):
            # Scatter indices of the next bytes of this column.
            byte = np.arange(at, min(at + COPIED, int(ends[-1])))
            row = np.searchsorted(ends, byte[0], "right")
            row = row + np.repeat(np.arange(len(ends) - row), np.diff(np.clip(ends[row:], byte[0], byte[-1] + 1), prepend=byte[0]))
            inside = byte - (ends - size)[row]
            out[to[row] + inside] = data[starts[row] + inside]
    return out, places


FORMATTED = "conv_id {id}, part int, text string, learned array<struct<start: bigint, stop: bigint>>"


def format_turns(turns: pa.Table, numbers: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Text and learned spans (code points) of each conversation of `turns`;
    `numbers` tells the conversation of each row, from 0 without gaps."""
    roles, texts = (pc.fill_null(turns[c].combine_chunks(), "") for c in ("role", "text"))
    n = len(turns)
    columns = [pa.repeat(TURN, n), role_names(roles), pa.repeat(TEXT, n), escape(texts), pa.repeat(END, n)]
    data, places = assemble(columns)
    first = np.searchsorted(numbers, np.arange(numbers[-1] + 2))
    row_places = places[:: len(columns)]
    text = pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(row_places[first]), pa.py_buffer(data))
    # The same places counted in code points, from the start of each conversation.
    chars = np.stack([pc.utf8_length(c).to_numpy(zero_copy_only=False) for c in columns], 1).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(chars.ravel())])
    at = starts[3 : -1 : len(columns)] - starts[:: len(columns)][first][numbers]
    learned = pc.equal(roles, LEARNED).to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays([pa.array(at[learned]), pa.array((at + chars[:, 3])[learned])], ["start", "stop"])
    bounds = np.searchsorted(numbers[learned], np.arange(len(first)))
    return text, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)


def format_chats(conversations: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per conversation: conv_id, part, text (all turns by `turn`, each
    with its role) and `learned`, the spans of assistant texts in code points.

    A conversation of more than `part_bytes` continues in further rows (part 1,
    2, ...), cut between turns. Rows of equal turn go by role, then text; null
    turns come first; a null role or text counts as empty. Rows with a null
    conv_id form one conversation. The rows of a conversation are read as a
    stream in one task and come out next to each other."""

    def assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        last, part = None, 0  # the conversation that the last row belonged to, and its next part

        def emit(turns: pa.Table) -> pa.RecordBatch:
            nonlocal last, part
            ids = turns["conv_id"].combine_chunks()
            changed = np.concatenate([[0], pc.fill_null(pc.not_equal(ids[1:], ids[:-1]), False).to_numpy(zero_copy_only=False)])
            changed[1:] += np.diff(ids.is_null().to_numpy(zero_copy_only=False).astype(int)) != 0
            numbers = np.cumsum(changed > 0)
            text, learned = format_turns(turns, numbers)
            first = ids.take(pa.array(np.searchsorted(numbers, np.arange(numbers[-1] + 1))))
            parts = np.zeros(len(first), np.int32)
            parts[0] = part if (first[0].as_py(),) == last else 0
            last, part = (first[-1].as_py(),), int(parts[-1]) + 1
            return pa.RecordBatch.from_arrays([first, pa.array(parts), text.cast(pa.string()), learned], ["conv_id", "part", "text", "learned"])

        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held else rows
            ids = held["conv_id"].combine_chunks()
            end = ids[-1]
            same = ids.is_null() if not end.is_valid else pc.fill_null(pc.equal(ids, end), False)
            whole = len(held) - int(pc.sum(same).as_py())
            if held.slice(whole).nbytes > part_bytes:
                whole = len(held)
            if whole:
                yield emit(held.slice(0, whole))
                held = held.slice(whole)
        if held:
            yield emit(held)

    order = ["conv_id", "turn", "role", "text"]
    turns = conversations.select(*order).repartition("conv_id").sortWithinPartitions(*order)
    id_type = conversations.schema["conv_id"].dataType.simpleString()
    return turns.mapInArrow(assembled, FORMATTED.format(id=id_type))


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    turns = []
    for turn in text.split(TURN)[1:]:
        role, _, said = turn[: -len(END)].partition(TEXT)
        turns.append((role_of(role), unescape(said)))
    return turns


DIGESTS = "conv_id {id}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and read them back: per conversation its turns,
    the text under the loss mask, and digests of both."""
    chats = format_chats(conversations)
    schema = DIGESTS.format(id=chats.schema["conv_id"].dataType.simpleString())
    names = [field.strip().split(" ")[0] for field in schema.split(",")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        now = None

        def finish() -> None:
            if now:
                conv_id, turns, loss, n_turns, n_loss, n_chars = now
                done.append((conv_id, n_turns, turns.hexdigest(), n_loss, loss.hexdigest(), n_chars))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [chats_id, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        chats_id = pa.int64()
        for batch in batches:
            chats_id = batch.schema.field("conv_id").type
            for conv_id, part, text, learned in zip(*(batch.column(i) for i in range(4)), strict=True):
                text = text.as_py()
                if part.as_py() == 0:
                    finish()
                    now = [conv_id.as_py(), sha256(), sha256(), 0, 0, 0]
                for role, said in read_turns(text):
                    now[1].update(f"{role}\n{said}\n".encode())
                    now[3] += 1
                for span in learned.as_py():
                    said = unescape(text[span["start"] : span["stop"]])
                    now[2].update(said.encode())
                    now[4] += len(said)
                now[5] += len(text)
            yield batch_of(done)
            done.clear()
        finish()
        if done:
            yield batch_of(done)

    return chats.mapInArrow(read, schema)
