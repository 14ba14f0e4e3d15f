"""Sets of word n-grams per text or line, and how common each n-gram is in the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import RunHashes, Words, lower_ascii, split_words, text_chunks

BUCKETS = 1 << 16  # counters of n-gram frequency; fixed, whatever the size of the corpus


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def commonness(hashes: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """How much more often than usual the n-grams of each hash's bucket occur."""
    return frequencies[bucket(hashes)]


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every run of ``size`` words, A-Z in lower case; a shorter text is one run."""
    words = lower_ascii(words)
    runs, text = RunHashes(words.hashes()), words.text_of()
    at = np.flatnonzero(text[: len(text) - size + 1] == text[size - 1 :]) if len(text) >= size else np.zeros(0, np.int64)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    row = np.concatenate([text[at], short])
    hashes = np.concatenate([runs.of(at, at + size), runs.of(words.first[short], words.first[short + 1])])
    return row, hashes


def distinct(row: np.ndarray, hashes: np.ndarray, first_by: np.ndarray | None = None) -> np.ndarray:
    """Positions of the distinct hashes of each row, in order of row, ``first_by`` and hash."""
    order = np.lexsort((hashes, row) if first_by is None else (hashes, first_by, row))
    same = (row[order][1:] == row[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    return order[np.append(True, ~same)] if len(order) else order


def _count_buckets(size: int, units: Callable[[Words], Words]):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in text_chunks(batches, "text"):
            _, hashes = shingles(units(split_words(batch.column("text"))), size)
            total += np.bincount(bucket(hashes), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return count


def shingle_frequencies(texts: DataFrame, size: int, units: Callable[[Words], Words] = lambda words: words) -> np.ndarray:
    """How often the n-grams of each hash bucket occur in the whole corpus, above the middle bucket."""
    rows = texts.mapInArrow(_count_buckets(size, units), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return np.maximum(counts - int(np.median(counts)), 0)
