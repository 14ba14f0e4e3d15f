"""Find test items of a benchmark inside training documents, edited copies included.

Every run of ``seed`` words of an item is a seed, also where many items share
it. Documents that hold a seed are aligned with its items around it by the
Smith-Waterman algorithm, whose score allows for changed, missing and added
words. Passages that lack too many of an item's words can't reach the score and
are passed over.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.storage import doc_id, keyed_texts, saved
from marquee.llm.words import RunHashes, list_items, lower_ascii, split_words, text_chunks
from marquee.sources.tables import read_table

SLOTS = 1 << 22  # a fixed-size table of seeds that may occur; it only saves rows, the join decides


def _item_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        words = lower_ascii(split_words(batch.column("text")))
        lists = pa.ListArray.from_arrays(pa.array(words.first.astype(np.int32)), pa.array(words.hashes().view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("item"), lists], ["item", "words"])


def _item_seeds(seed: int):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, words = list_items(batch.column("words"))
            words = words.to_numpy().view(np.uint64)
            if len(words) >= seed:
                at = np.flatnonzero(row[: len(row) - seed + 1] == row[seed - 1 :])
                seeds = RunHashes(words).of(at, at + seed)
                yield pa.RecordBatch.from_arrays([pa.array(seeds.view(np.int64)), pa.array(batch.column("item").to_numpy()[row[at]])], ["gram", "item"])

    return find


def _hits(seed: int, used: np.ndarray):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            words = lower_ascii(split_words(batch.column("text")))
            if len(words.start) < seed:
                continue
            text, grams = words.text_of(), RunHashes(words.hashes()).windows(seed)
            at = np.flatnonzero(used[(grams % np.uint64(SLOTS)).astype(np.int64)] & (text[: len(grams)] == text[seed - 1 :]))
            place = (at - words.first[text[at]]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(grams[at].view(np.int64)), pa.array(batch.column("key").to_numpy()[text[at]]), pa.array(place)], ["gram", "key", "at"])

    return find


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two word sequences and where it ends in the passage.

    An equal word counts 1; a changed, missing or added word costs 1.
    """
    column = np.arange(len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        score = np.maximum(above - 1, 0)
        score[1:] = np.maximum(score[1:], above[:-1] + np.where(passage == word, 1, -1))
        # Added words: the best score to the left, less one for every word in between.
        above = np.maximum.accumulate(score + column) - column
        if above.max() > best:
            best, end = int(above.max()), int(above.argmax())
    return best, end


def _aligned(percent: int):
    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            words = lower_ascii(split_words(batch.column("text")))
            hashes, found = words.hashes().view(np.int64), []
            for row, (key, seeds) in enumerate(zip(batch.column("key").to_pylist(), batch.column("items"))):
                text = hashes[words.first[row] : words.first[row + 1]]
                for seed in seeds:
                    item, places = seed["words"].values.to_numpy(), np.sort(seed["places"].values.to_numpy())
                    reach, best = 2 * len(item), (0, 0)
                    for near in np.split(places, np.flatnonzero(np.diff(places) > reach) + 1):
                        start = max(0, int(near[0]) - reach)
                        passage = text[start : int(near[-1]) + reach]
                        if 100 * int(np.isin(item, passage).sum()) < percent * len(item):
                            continue
                        score, end = align(item, passage)
                        best = max(best, (score, start + end))
                    if 100 * best[0] >= percent * len(item):
                        found.append((key, seed["item"].as_py(), best[0] / len(item), best[1]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["key", "item", "score", "end_word"])

    return check


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, seed: int = 4, percent: int = 60) -> DataFrame:
    """Documents that hold a test item: doc_id, item_id, score, end_word.

    ``benchmark`` has item_id and text. ``score`` is the alignment score over
    the item's number of words, 1 for an exact copy; pairs from ``percent`` /
    100 on are returned. Items with equal texts count as one, the smallest
    item_id. Items or documents with fewer than ``seed`` words, without text or
    null have no leaks. A null doc_id comes back as null; rows that share a
    doc_id are judged as the first of them.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item"), F.col("text").cast("string").alias("text")).filter("item is not null")
    items = items.groupBy("text").agg(F.min("item").alias("item")).mapInArrow(_item_words, "item long, words array<long>")
    items = saved(items, "benchmark-items")
    seeds = saved(items.mapInArrow(_item_seeds(seed), "gram long, item long").distinct(), "benchmark-seeds")
    used = np.zeros(SLOTS, bool)
    used[seeds.select(F.pmod("gram", F.lit(SLOTS)).alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True

    texts = keyed_texts(docs)
    hits = texts.mapInArrow(_hits(seed, used), "gram long, key long, at int").join(seeds, "gram")
    hits = hits.groupBy("key", "item").agg(F.collect_set("at").alias("places")).join(items, "item")
    hits = hits.groupBy("key").agg(F.collect_list(F.struct("item", "words", "places")).alias("items"))
    found = texts.join(hits, "key").mapInArrow(_aligned(percent), "key long, item long, score double, end_word long")
    return found.groupBy("key", "item").agg(F.max(F.struct("score", "end_word")).alias("best")).select(doc_id(), F.col("item").alias("item_id"), "best.score", "best.end_word")


def corpus_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an exact or edited copy of a benchmark item."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
