"""Compress sequences of token ids with a context-mixing range coder.

Ids are cut into blocks that are coded on their own: every block starts with a
fresh model and has its own checksum, so a damaged block costs only itself and
blocks can be read in any order. All blocks of a segment advance together, one
id at a time, which turns every step into a few numpy operations.

The model guesses the next id from the last two ids (order 2) and from the last
one (order 1). Two adaptive estimates of which guess holds, one for the trust
in either guess, are mixed with a weight that follows the better one. An id
that neither guess names is coded by how often ids of its size occur (order 0).
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
SLOTS = 256  # contexts a block remembers per order
SMALL = 9  # ids below 2**9 - 1 are one size; each further binary digit is another
SIZES = 8
ONE = 1 << 12  # probabilities count in parts of this
LOW_WORD = np.uint64(0xFFFFFFFF)
WORD = np.uint64(32)


class Model:
    """The state of all blocks' predictions; encoder and decoder drive equal ones."""

    def __init__(self, blocks: int):
        self.slots, self.rows = np.arange(blocks) * SLOTS, np.arange(blocks) * 4
        # Per order and context: the id that followed last, times 4, plus how often in a row it did (at most 3).
        self.guess = np.zeros((2, blocks * SLOTS), np.int32)
        # By the trust in a guess: how likely order 2 is right, and how likely only order 1 is.
        self.holds = np.full((2, 2, blocks * 4), ONE // 3, np.int32)
        self.weight = np.full(blocks, 8, np.int32)
        self.counts = np.ones((SIZES, blocks), np.int32)
        self.last = np.zeros(blocks, np.int64)
        self.before = np.zeros(blocks, np.int64)

    def choices(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Order 2's guess, order 1's guess, and the chances (in parts of ONE + 3) of the first and of the first or second."""
        key = self.last * 40503
        self.slot = (self.slots + ((key + self.before * 30011 >> 4) & (SLOTS - 1)), self.slots + ((key >> 4) & (SLOTS - 1)))
        self.found = [table[slot] for table, slot in zip(self.guess, self.slot)]
        self.row = [self.rows + (found & 3) for found in self.found]
        self.seen = [[share[row] for share in holds] for holds, row in zip(self.holds, self.row)]
        (two, two_next), (one, one_next) = self.seen
        first = (one * 16 + (two - one) * self.weight >> 4) + 1
        return self.found[0] >> 2, self.found[1] >> 2, first, first + (one_next * 16 + (two_next - one_next) * self.weight >> 4) + 1

    def learn(self, ids: np.ndarray, first: np.ndarray, second: np.ndarray, size: np.ndarray) -> None:
        (two, two_next), (one, one_next) = self.seen
        lead = np.where(first, two - one, np.where(second, two_next - one_next, one + one_next - two - two_next))
        self.weight = np.minimum(np.maximum(self.weight + np.sign(lead), 1), 15)
        for order in range(2):
            for share, seen, hit in zip(self.holds[order], self.seen[order], (first, second)):
                share[self.row[order]] = seen + (hit * ONE - seen >> 4)
            found = self.found[order]
            trust = np.where(found >> 2 == ids, np.minimum((found & 3) + 1, 3), 0)
            self.guess[order][self.slot[order]] = ids * 4 + trust
        self.counts += (np.arange(SIZES)[:, None] == np.where(first | second, -1, size)) * np.int32(24)
        self.before, self.last = self.last, ids


def _sizes(ids: np.ndarray) -> np.ndarray:
    digits = np.frexp((ids + 1).astype(np.float32))[1].astype(np.int32)
    return np.maximum(digits - SMALL, 0)


def _range(size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First id of a size, and the binary digits that tell its ids apart."""
    return np.where(size == 0, 0, (1 << (size + SMALL - 1)) - 1), np.where(size == 0, SMALL, size + SMALL - 1).astype(np.uint64)


def _settle(low: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Blocks whose upper word is final; a span that straddles a word boundary for too long is cut at it."""
    fixed = (low ^ (low + span)) <= LOW_WORD
    cut = np.flatnonzero((span <= LOW_WORD) & ~fixed)
    if len(cut):
        span[cut] = (~low[cut] + np.uint64(1)) & LOW_WORD
        fixed[cut] = True
    return fixed


def encode(ids: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Payload, words per block, and checksum per block, for ids below 65,535."""
    blocks = -(-len(ids) // BLOCK_IDS)
    table = np.zeros((blocks, BLOCK_IDS), np.int64)
    table.ravel()[: len(ids)] = ids
    sums = np.array([zlib.crc32(row) for row in table.astype("<u2")], np.uint32)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    words, sent = np.zeros((2 * BLOCK_IDS + 2, blocks), np.uint32), np.zeros((2 * BLOCK_IDS + 2, blocks), bool)
    model, by_step = Model(blocks), np.ascontiguousarray(table.T)
    sizes = _sizes(by_step)

    def send(step: int) -> None:
        out = _settle(low, span)
        words[step], sent[step] = low >> WORD, out
        shift = out * WORD
        np.left_shift(low, shift, out=low)
        np.left_shift(span, shift, out=span)

    for step in range(min(BLOCK_IDS, len(ids))):
        now, size = by_step[step], sizes[step]
        two, one, upto_first, upto_second = model.choices()
        first = two == now
        second = (one == now) & ~first
        start = np.where(first, 0, np.where(second, upto_first, upto_second))
        end = np.where(first, upto_first, np.where(second, upto_second, ONE + 3))
        part = span // np.uint64(ONE + 3)
        low += part * start.astype(np.uint64)
        np.multiply(part, (end - start).astype(np.uint64), out=span)
        send(2 * step)
        new = ~(first | second)
        upto = np.cumsum(model.counts, axis=0)
        width = np.take_along_axis(model.counts, size[None], 0)[0].astype(np.uint64)
        start = np.take_along_axis(upto, size[None], 0)[0].astype(np.uint64) - width
        lowest, digits = _range(size)
        part = span // upto[-1].astype(np.uint64)
        rest = part * width >> digits
        low += new * (part * start + rest * (now - lowest).astype(np.uint64))
        np.copyto(span, rest, where=new)
        send(2 * step + 1)
        model.learn(now, first, second, size)
    words[-2], words[-1], sent[-2:] = low >> WORD, low & LOW_WORD, True
    return words.T[sent.T].astype("<u4").tobytes(), sent.sum(axis=0).astype(np.int32), sums


def decode(payload: bytes, lengths: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """The ids back; raises ValueError if a block doesn't match its checksum."""
    blocks = len(lengths)
    words = np.append(np.frombuffer(payload, "<u4"), np.zeros(2, np.uint32)).astype(np.uint64)
    at = np.cumsum(lengths, dtype=np.int64) - lengths
    code = (words[at] << WORD) | words[at + 1]
    at += 2
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, 2**64 - 1, np.uint64)
    by_step, model = np.zeros((BLOCK_IDS, blocks), np.int64), Model(blocks)

    def fetch() -> None:
        out = _settle(low, span)
        shift = out * WORD
        np.left_shift(low, shift, out=low)
        np.left_shift(span, shift, out=span)
        np.left_shift(code, shift, out=code)
        np.bitwise_or(code, words[np.minimum(at, len(words) - 1)] * out, out=code)
        np.add(at, out, out=at)

    for step in range(min(BLOCK_IDS, n)):
        two, one, upto_first, upto_second = model.choices()
        part = span // np.uint64(ONE + 3)
        value = ((code - low) // part).astype(np.int64)
        first = value < upto_first
        second = (value < upto_second) & ~first
        start = np.where(first, 0, np.where(second, upto_first, upto_second))
        end = np.where(first, upto_first, np.where(second, upto_second, ONE + 3))
        low += part * start.astype(np.uint64)
        np.multiply(part, (end - start).astype(np.uint64), out=span)
        fetch()
        new = ~(first | second)
        upto = np.cumsum(model.counts, axis=0)
        part = span // upto[-1].astype(np.uint64)
        ahead = code - low
        value = (ahead // part).astype(np.int64)
        size = np.minimum((upto <= value).sum(axis=0), SIZES - 1)
        width = np.take_along_axis(model.counts, size[None], 0)[0].astype(np.uint64)
        start = part * (np.take_along_axis(upto, size[None], 0)[0].astype(np.uint64) - width)
        lowest, digits = _range(size)
        rest = np.maximum(part * width >> digits, np.uint64(1))
        value = np.minimum((ahead - start) // rest, (np.uint64(1) << digits) - np.uint64(1))
        low += new * (start + rest * value)
        np.copyto(span, rest, where=new)
        fetch()
        now = np.where(first, two, np.where(second, one, lowest + value.astype(np.int64)))
        by_step[step] = now
        model.learn(now, first, second, size)
    table = np.ascontiguousarray(by_step.T)
    table.ravel()[n:] = 0
    for block, row in enumerate(table.astype("<u2")):
        if zlib.crc32(row) != sums[block]:
            raise ValueError(f"block {block} is damaged")
    return table.ravel()[:n]
