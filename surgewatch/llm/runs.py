"""Hashes of words and of runs of words or characters, on whole arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
MAX_KNOWN = 100_000  # words whose hashes a worker remembers
SLICE = 512  # texts that a worker holds results of at a time


def slices(batches: Iterator, rows: int = SLICE) -> Iterator:
    """The same arrays, or tuples of arrays, in smaller pieces."""
    for batch in batches:
        columns = (batch,) if isinstance(batch, pa.Array) else batch
        for at in range(0, len(columns[0]), rows):
            part = tuple(c.slice(at, rows) for c in columns)
            yield part[0] if isinstance(batch, pa.Array) else part


class WordHashes(dict):
    """64-bit hashes of words, remembered while a worker meets them again."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_KNOWN:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` codes, from two shorter runs that cover it."""
    if length == 1:
        h = (codes.astype(np.uint64) + np.uint64(1)) * MIX
        return h ^ (h >> np.uint64(32))
    half = (length + 1) // 2
    short = run_hashes(codes, half)
    h = short[: max(0, len(short) - (length - half))] * np.uint64(0xC2B2AE3D27D4EB4F) + short[length - half :]
    return h ^ (h >> np.uint64(29))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every `width` neighbouring values."""
    low, done = values, 1
    while done < width:
        step = min(done, width - done)
        low = np.minimum(low[:-step], low[step:])
        done += step
    return low


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
