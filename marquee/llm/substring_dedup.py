"""Remove long word passages that occur earlier in the corpus, by compacting a De Bruijn graph.

Every window of ``window`` words is an edge of the graph. Edges are grouped
into paths: consecutive edges of a document that share their minimiser (the
``seed``-word run with the smallest hash) form one row, so a path of edges
costs one row instead of one row per word. Equal edges always share their
minimiser. Where all paths around a minimiser are equal, the path doesn't
branch and is judged as a whole; where they differ, the first copy of each
distinct path is read again and split into its single edges. The coordinates
(document, first word) kept with each path and edge tell which occurrence
comes first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.storage import ROW_KEY, by_row, keyed_texts, numbered, saved
from marquee.llm.words import RunHashes, covered, join_words, leftmost_minima, list_items, split_words, text_chunks
from marquee.sources.tables import read_table

PATH = "seed long, content long, key long, start int, edges int, copy int"
EDGE = "seed long, edge long, key long, start int"


def _paths(window: int, seed: int):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            words = split_words(batch.column("text"))
            if len(words.start) < window:
                continue
            key = batch.column("key").to_numpy()
            runs = RunHashes(words.hashes())
            seeds = runs.windows(seed)
            lowest = leftmost_minima(seeds, window - seed + 1)
            text = words.text_of()
            at = np.flatnonzero(text[: len(lowest)] == text[window - 1 :])
            if not len(at):
                continue
            lowest = lowest[at]
            new = np.flatnonzero(np.append(True, (lowest[1:] != lowest[:-1]) | (at[1:] != at[:-1] + 1)))
            start, edges = at[new], np.diff(np.append(new, len(at)))
            content = runs.of(start, start + edges + window - 1)
            row_key, row_start = key[text[start]], start - words.first[text[start]]
            # Later copies inside this piece are certain to go; numbered apart, they never meet in one group.
            order = np.lexsort((row_start, row_key, content))
            same = content[order][1:] == content[order][:-1]
            later = same & ((row_key[order][1:] != row_key[order][:-1]) | (row_start[order][1:] != row_start[order][:-1]))
            group = np.flatnonzero(np.append(True, ~same))
            rank = np.cumsum(np.append(0, later))
            copy = np.empty(len(order), np.int64)
            copy[order] = rank - np.repeat(rank[group], np.diff(np.append(group, len(order))))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (seeds[lowest[new]].view(np.int64), content.view(np.int64), row_key, row_start.astype(np.int32), edges.astype(np.int32), copy.astype(np.int32))],
                ["seed", "content", "key", "start", "edges", "copy"],
            )

    return find


def _edges(window: int):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            words = split_words(batch.column("text"))
            row, paths = list_items(batch.column("paths"))
            count = paths.field("edges").to_numpy().astype(np.int64)
            which = np.repeat(np.arange(len(row)), count)
            step = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
            start = paths.field("start").to_numpy().astype(np.int64)[which] + step
            at = words.first[row[which]] + start
            edge = RunHashes(words.hashes()).of(at, at + window)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (paths.field("seed").to_numpy()[which], edge.view(np.int64), batch.column("key").to_numpy()[row[which]], start.astype(np.int32))],
                ["seed", "edge", "key", "start"],
            )

    return find


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        words = split_words(batch.column("text"))
        row, spans = list_items(batch.column("spans"))
        first = words.first[row]
        gone = covered(len(words.start), first + spans.field("start").to_numpy(), first + spans.field("end").to_numpy())
        sums = np.concatenate([[0], np.cumsum(gone)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(words.counts), pa.array(np.diff(sums[words.first])), join_words(words, ~gone)],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def repeated_passages(docs: DataFrame, window: int = 20, seed: int = 10) -> DataFrame:
    """Word ranges (key, start, end) covered by windows whose words also start earlier in the corpus."""
    texts = keyed_texts(docs)
    paths = texts.mapInArrow(_paths(window, seed), PATH)
    here = F.struct("key", "start")
    group = Window.partitionBy("seed", "copy")
    paths = (
        paths.withColumn("first", F.min(here).over(Window.partitionBy("seed", "copy", "content")))
        .withColumn("branches", F.min("content").over(group) != F.max("content").over(group))
        .withColumn("later", (F.col("copy") > 0) | (here > F.col("first")))
        .filter(F.col("later") | F.col("branches"))
        .select("seed", "key", "start", "edges", "later")
    )
    paths = saved(paths, "passages")
    branching = paths.filter(~F.col("later")).groupBy("key").agg(F.collect_list(F.struct("seed", "start", "edges")).alias("paths"))
    edges = texts.join(branching, "key").mapInArrow(_edges(window), EDGE)
    edges = edges.withColumn("first", F.min(here).over(Window.partitionBy("seed", "edge"))).filter(here > F.col("first"))
    whole = paths.filter("later").select("key", "start", (F.col("start") + F.col("edges") + F.lit(window - 1)).alias("end"))
    return whole.unionByName(edges.select("key", "start", (F.col("start") + F.lit(window)).alias("end")))


def remove_repeated_passages(docs: DataFrame, window: int = 20, seed: int = 10) -> DataFrame:
    """Documents without the words of passages that occur earlier: doc_id, n_words, n_removed, text.

    A word goes if any run of ``window`` words that covers it also starts at a
    smaller (doc_id, word position). Runs are judged on the input, never across
    documents. ``text`` holds the kept words joined by single spaces. A null
    text has no words and gives an empty text; a null doc_id sorts first. Rows
    that share a doc_id, or have none, are documents of their own, in order of a
    hash of their text. An empty table gives no rows.
    """
    rows = numbered(docs.select("doc_id", "text"))
    spans = repeated_passages(by_row(rows), window, seed).groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    texts = rows.select(F.col(ROW_KEY).alias("key"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(spans, "key", "left").mapInArrow(_without, "doc_id long, n_words long, n_removed long, text string")


def corpus_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word count, removed words and the digest of what is left, for passages of 20 words."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
