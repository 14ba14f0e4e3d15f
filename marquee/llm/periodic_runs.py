"""Stretches of text that repeat themselves, and the text without the repeats.

A run is a longest stretch of words in which words a period apart are equal.
Any run holds a block of 4, 8, 16, ... words that occurs again one period later. So blocks
at regular places look for their next occurrences in a window nearby: the smallest
position in the block's part of the suffix array that isn't below the window's start, read from a wavelet tree.
Occurrences of a block that overlap by half or more form a progression, found in one step.
Each distance is a candidate period, and the text around it decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import covered, join_words, split_words, text_chunks, word_ids

SHORTEST_BLOCK = 4
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def block_names(symbols: np.ndarray) -> list[np.ndarray]:
    """For blocks of 1, 2, 4, ... symbols: a number by each start, the same for equal blocks, or -1 if the block occurs once."""
    names, size, at, keys = [], 1, np.arange(len(symbols)), symbols
    while True:
        _, number, times = np.unique(keys, return_inverse=True, return_counts=True)
        again = times[number] > 1
        level = np.full(len(symbols), -1, np.int64)
        level[at[again]] = number[again]
        names.append(level)
        at = np.flatnonzero(level[:-size] >= 0) if size < len(symbols) else np.zeros(0, np.int64)
        at = at[level[at + size] >= 0]
        if not len(at):
            return names
        keys = level[at] * (level.max() + 1) + level[at + size]
        size *= 2


class Matches:
    """How far equal text reaches on from two places, or back from them."""

    def __init__(self, names: list[np.ndarray]):
        self.names = names

    def _reach(self, place: Callable[[np.ndarray, int], np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        reach = np.zeros(len(a), np.int64)
        for power in reversed(range(len(self.names))):
            level, size = self.names[power], 1 << power
            left, right = place(a, reach, size), place(b, reach, size)
            fits = (left >= 0) & (right < len(level))
            left, right = left * fits, right * fits
            reach += size * (fits & (level[left] >= 0) & (level[left] == level[right]))
        return reach

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._reach(lambda at, reach, size: at + reach, a, b)

    def behind(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._reach(lambda at, reach, size: at - reach - size, a, b)


class WaveletTree:
    """Answers, for many ranges of a list at once, which is the smallest value from a bound on."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(int(values.max(initial=0)).bit_length(), 1))):
            ones = (values >> bit) & 1 == 1
            zeros = np.concatenate([[0], np.cumsum(~ones)])
            self.levels.append((bit, zeros))
            values = np.concatenate([values[~ones], values[ones]])

    def _below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        count = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            one = (bound >> bit) & 1 == 1
            low0, high0 = zeros[low], zeros[high]
            count += (high0 - low0) * one
            low, high = np.where(one, zeros[-1] + low - low0, low0), np.where(one, zeros[-1] + high - high0, high0)
        return count

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray, none: int) -> np.ndarray:
        """The smallest value of at least ``bound`` in ``[low, high)``, or ``none``."""
        top = 2 << self.levels[0][0]
        rank = np.where(bound < top, self._below(low, high, np.minimum(bound, top - 1)), high - low)
        found = rank < high - low
        rank, value = rank * found, np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            low0, high0 = zeros[low], zeros[high]
            one = rank >= high0 - low0
            rank = rank - (high0 - low0) * one
            value |= one.astype(np.int64) << bit
            low, high = np.where(one, zeros[-1] + low - low0, low0), np.where(one, zeros[-1] + high - high0, high0)
        return np.where(found, value, none)


def _candidates(names: list[np.ndarray], matches: Matches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances at which a block occurs again, among them one inside every run with the run's period."""
    shortest = SHORTEST_BLOCK.bit_length() - 1
    if len(names) <= shortest:
        return
    n = len(names[0])
    suffixes = np.flatnonzero(names[shortest] >= 0)
    suffixes = suffixes[np.lexsort([level[suffixes] for level in reversed(names[shortest:])])]
    rank = np.zeros(n, np.int64)
    rank[suffixes] = np.arange(len(suffixes))
    tree = WaveletTree(suffixes)
    for power in range(shortest, len(names)):
        size, level = 1 << power, names[power]
        # Blocks of 4 stand at every second word and serve periods up to 14; longer ones stand side by side.
        nearest, furthest, step = (1, 4 * size - 2, size // 2) if power == shortest else (2 * size - 1, 4 * size - 2, size)
        named = level[suffixes]
        starts = np.flatnonzero(np.append(True, named[1:] != named[:-1]))
        part = np.searchsorted(starts, np.arange(len(suffixes)), "right")
        ends = np.append(starts[1:], len(suffixes))
        block = np.arange(0, n, step)
        block = block[level[block] >= 0]
        bound = block + nearest
        while len(block):
            part_of = part[rank[block]] - 1
            low, high = starts[part_of], ends[part_of]
            found = tree.successor(low, high, bound, none=n)
            near = found <= np.minimum(block + furthest, n - 1)
            block, found, low, high = block[near], found[near], low[near], high[near]
            yield block, found - block
            after = tree.successor(low, high, found + 1, none=n)
            period = after - found
            chained = (after < n) & (2 * period <= size)
            here, first, second, period = block[chained], found[chained], after[chained], period[chained]
            last = first + (second + matches.ahead(first, second) - size - first) // period * period
            # A block inside the same progression would only give multiples of its period.
            apart = first - matches.behind(first, second) > here
            terms = np.where(apart, (np.minimum(last, here + furthest) - first) // period, 0)
            number = np.arange(terms.sum()) - np.repeat(np.cumsum(terms) - terms, terms) + 1
            yield np.repeat(here, terms), np.repeat(first - here, terms) + number * np.repeat(period, terms)
            bound = found + 1
            bound[chained] = last + 1


def find_runs(symbols: np.ndarray, shortest: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of at least ``shortest`` symbols and two periods, by start, then period.

    ``shortest`` is 12 or more, so that each run holds one of the blocks searched for.
    """
    names = block_names(symbols)
    matches = Matches(names)
    runs = [np.zeros((3, 0), np.int64)]
    for at, period in _candidates(names, matches):
        start, end = at - matches.behind(at, at + period), at + period + matches.ahead(at, at + period)
        long = end - start >= np.maximum(shortest, 2 * period)
        runs.append(np.unique(np.stack([start, end, period])[:, long], axis=1))
    start, end, period = np.unique(np.concatenate(runs, axis=1), axis=1)
    smallest = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])) if len(start) else np.zeros(0, bool)
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort([period, start])
    return start[order], end[order], period[order]


def _collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        words = split_words(batch.column("text"))
        text = words.text_of()
        # Words of different texts get different symbols, so nothing matches across texts.
        start, end, period = find_runs(text * (len(text) + 1) + word_ids(words))
        bounds = np.searchsorted(start, words.first)
        first = words.first[text[start]]
        runs = pa.StructArray.from_arrays([pa.array(start - first), pa.array(end - start), pa.array(period)], fields=list(RUN))
        runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs)
        kept = join_words(words, ~covered(len(text), start + period, end))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts), runs, kept], ["doc_id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, its runs (start, length, period, in words) and its text with each run cut to its first period.

    A word goes if any run holds it after that run's first period. Kept words are
    joined by one space. Texts that are null, empty or without runs
    have an empty list, every row is handled by itself, and other columns are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_collapse, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one with its exponent, and digests of all runs and of the collapsed text.

    Of runs equally long the first counts, then the one with the smaller period; without runs these columns are null.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.array_join(lines, "").alias("lines"), "text").select(
        "doc_id",
        "n_runs",
        F.col("longest.start").alias("start"),
        (-F.col("longest.shorter")).alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(-1000 * F.col("longest.shorter") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
