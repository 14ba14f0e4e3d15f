"""Vectorised word splitting and hashing over Arrow string columns.

A word is a maximal run of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``). ASCII bytes never occur inside a multi-byte UTF-8
character, so words are found on the raw UTF-8 buffer without decoding it.
All hashes are 64-bit polynomial hashes taken from prefix sums, so the hash of
any run of words costs one subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # text handled at once; bounds a worker's memory
_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd, so invertible modulo 2**64

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
BYTE_VALUES.setflags(write=False)


class PowerTable:
    """``base ** i`` modulo 2**64 for i below n, kept in a worker for its next call."""

    def __init__(self):
        self.tables: dict[int, np.ndarray] = {}

    def __getstate__(self) -> dict:
        return {"tables": {}}  # a job ships the table empty

    def __call__(self, n: int, base: int) -> np.ndarray:
        if base not in self.tables or len(self.tables[base]) < n:
            table = np.full(1 << max(16, max(n - 1, 0).bit_length()), base, np.uint64)
            table[0] = 1
            self.tables[base] = np.multiply.accumulate(table)
        return self.tables[base][:n]


powers = PowerTable()


class RunHashes:
    """Hashes of any run ``[start, end)`` of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray, base: int = _WORD_BASE):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(len(values), base), out=self.sums[1:])
        self.inverse = powers(len(values) + 1, pow(base, -1, 1 << 64))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def windows(self, size: int) -> np.ndarray:
        """Hash of every run of ``size`` values, by its start."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.inverse[: len(self.sums) - size])


@dataclass
class Words:
    """The words of a batch of texts: byte bounds of each, and each text's word range."""

    data: np.ndarray  # the texts' UTF-8 bytes, one after another
    text_at: np.ndarray  # byte offset of each text, and the end
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # index of each text's first word, and the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return RunHashes(BYTE_VALUES[self.data], _BASE).of(self.start, self.end)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(column: pa.Array) -> Words:
    data, text_at = text_bytes(column)
    inside = ~SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = text_at[(text_at > 0) & (text_at < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(opens)
    return Words(data, text_at, start, np.flatnonzero(closes) + 1, np.searchsorted(start, text_at))


def lines_of(words: Words) -> Words:
    """The same words with every line as a text of its own; a line keeps its line feed."""
    breaks = np.flatnonzero(words.data == 0x0A) + 1
    return Words(words.data, at := np.union1d(words.text_at, breaks), words.start, words.end, np.searchsorted(words.start, at))


def line_numbers(words: Words, lines: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text that holds each line, and the line's number in it."""
    text = np.searchsorted(words.text_at, lines.text_at[:-1], "right") - 1
    return text, np.arange(len(text)) - np.searchsorted(lines.text_at, words.text_at)[text]


def lower_ascii(words: Words) -> Words:
    """The same words with A-Z in lower case; other letters stay."""
    data = words.data + 32 * ((words.data >= 65) & (words.data <= 90)).astype(np.uint8)
    return Words(data, words.text_at, words.start, words.end, words.first)


def text_chunks(batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the leftmost smallest value in every run of ``width`` values, by its start."""
    best, have = np.arange(len(values)), 1
    while have < width:
        step = min(have, width - have)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        have += step
    return best


def list_items(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The items of a list column and the row that holds each; a null list is empty."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), lengths), column.flatten()


def covered(total: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``total`` positions lie in any of the ranges ``[start, end)``."""
    depth = np.bincount(start, minlength=total + 1) - np.bincount(end, minlength=total + 1)
    return np.cumsum(depth[: total + 1])[:total] > 0


def texts_from(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A string column from concatenated UTF-8 bytes and each text's length."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.string())


def join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    kept = np.flatnonzero(keep)
    text = words.text_of()[kept]
    follows = np.append(text[1:] == text[:-1], False) if len(kept) else np.zeros(0, bool)
    start, end = words.start[kept], words.end[kept]
    data = words.data.copy()
    data[end[follows]] = 0x20
    inside = covered(len(data), start, end + follows)
    sums = np.concatenate([[0], np.cumsum(inside)])
    return texts_from(data[inside], np.diff(sums[words.text_at]))


def word_ids(words: Words) -> np.ndarray:
    """A number for each word, the same for equal words of the batch only. Words are compared whole, not by hash."""
    inside = ~SPACE[words.data]
    ends = np.concatenate([[0], np.cumsum(words.end - words.start)])
    parts = [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(words.data[inside]))]
    coded = pa.Array.from_buffers(pa.large_binary(), len(words.start), parts).dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
