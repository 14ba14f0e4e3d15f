"""Remove lines that are nearly equal to an earlier line, by an exact set-similarity join.

A line is the set of its five-word runs. All runs are put in one order, rare
ones first. Lines as similar as asked then share a run in the first fifth of
their sets (prefix filter), have sets of similar size (length filter), and
share it early enough for the rest to reach the similarity (position filter).
Pairs that pass are compared in full.

Only whether an earlier match exists counts. So every line is first compared
with the earliest line that shares a run, which settles nearly all copies of a
line that stands in many documents, and only unsettled lines with all others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.shingles import commonness, distinct, shingle_frequencies, shingles
from marquee.llm.storage import ROW_KEY, Steps, by_row, keyed_rows, keyed_texts, numbered
from marquee.llm.words import covered, line_numbers, lines_of, list_items, mix, split_words, text_chunks, texts_from
from marquee.sources.tables import read_table

LINE = "key long, line int, n int, copy boolean, prefix array<long>"


def _lines(size: int, percent: int, fewest_words: int, frequencies: np.ndarray):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            words = split_words(batch.column("text"))
            lines = lines_of(words)
            text, number = line_numbers(words, lines)
            row, hashes = shingles(lines, size)
            order = distinct(row, hashes, commonness(hashes, frequencies))
            row, hashes = row[order], hashes[order]
            first = np.searchsorted(row, np.arange(len(text) + 1))
            n = np.diff(first)
            key = batch.column("key").to_numpy()[text]
            # A later line with the same set in this piece certainly goes, and needs no comparison.
            sums = np.append(np.uint64(0), np.cumsum(mix(hashes)))
            content = sums[first[1:]] - sums[first[:-1]]
            ranked = np.lexsort((number, key, content))
            leader = ranked[np.maximum.accumulate(np.where(np.append(True, content[ranked][1:] != content[ranked][:-1]), np.arange(len(ranked)), 0))] if len(ranked) else ranked
            copy = np.zeros(len(text), bool)
            copy[ranked] = (key[ranked] != key[leader]) | (number[ranked] != number[leader])
            length = np.where(copy | (n == 0), 0, n - (percent * n + 99) // 100 + 1)
            ends = np.concatenate([[0], np.cumsum(length)])
            take = np.repeat(first[:-1] - ends[:-1], length) + np.arange(ends[-1])
            rows = pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(number.astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(copy), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes[take].view(np.int64)))],
                ["key", "line", "n", "copy", "prefix"],
            )
            yield rows.filter(pa.array((lines.counts >= fewest_words) & (n > 0)))

    return find


def _line_sets(size: int):
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            words = split_words(batch.column("text"))
            lines = lines_of(words)
            text, number = line_numbers(words, lines)
            row, asked = list_items(batch.column("lines"))
            start = np.searchsorted(text, row) + asked.to_numpy()
            of_line, hashes = shingles(lines, size)
            order = distinct(of_line, hashes)
            first = np.searchsorted(of_line[order], np.arange(len(text) + 1))
            length = np.diff(first)[start]
            ends = np.concatenate([[0], np.cumsum(length)])
            take = np.repeat(first[start] - ends[:-1], length) + np.arange(ends[-1])
            sets = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes[order][take].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(batch.column("key").to_numpy()[row]), asked, sets], ["key", "line", "grams"])

    return find


def _without_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        words = split_words(batch.column("text"))
        lines = lines_of(words)
        text, _ = line_numbers(words, lines)
        row, gone = list_items(batch.column("lines"))
        at = np.unique(np.searchsorted(text, row) + gone.to_numpy())
        kept = ~covered(len(words.data), lines.text_at[at], lines.text_at[at + 1])
        sums = np.concatenate([[0], np.cumsum(kept)])
        kept_text = texts_from(words.data[kept], np.diff(sums[words.text_at]))
        counts = [np.bincount(text, minlength=batch.num_rows), np.bincount(text[at], minlength=batch.num_rows)]
        yield pa.RecordBatch.from_arrays([batch.column("key"), *map(pa.array, counts), kept_text, batch.column("row")], ["key", "n_lines", "n_removed", "text", "row"])


def _may_match(a: str, b: str, percent: int) -> Column:
    """Length and position filters for two lines (n runs each) that share the run at position ``at`` of their prefixes."""
    least = F.ceil(percent * (F.col(f"{a}.n") + F.col(f"{b}.n")) / (100 + percent))
    rest = F.least(F.col(f"{a}.n") - F.col(f"{a}.at"), F.col(f"{b}.n") - F.col(f"{b}.at"))
    return (100 * F.least(f"{a}.n", f"{b}.n") >= percent * F.greatest(f"{a}.n", f"{b}.n")) & (rest >= least)


def _matched(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Lines (key, line) of ``pairs`` (earlier, later) whose sets are as similar as asked."""
    side = lambda s: sets.select(F.struct("key", "line").alias(s), F.col("grams").alias(f"grams_{s}"))
    both = F.size(F.array_intersect("grams_earlier", "grams_later"))
    either = F.size("grams_earlier") + F.size("grams_later") - both
    return pairs.join(side("earlier"), "earlier").join(side("later"), "later").filter(100 * both >= percent * either).select("later.key", "later.line").distinct()


def similar_later_lines(docs: DataFrame, steps: Steps, size: int = 5, percent: int = 80, fewest_words: int = 1) -> DataFrame:
    """(key, line) of every line with a similar line earlier, in order of (doc_id, line); it reads what ``steps`` wrote."""
    texts = keyed_texts(docs)
    lines = texts.mapInArrow(_lines(size, percent, fewest_words, shingle_frequencies(texts, size, lines_of)), LINE)
    lines = steps.saved(lines, "lines")
    grams = lines.select(F.posexplode("prefix").alias("at", "gram"), "key", "line", "n").select("gram", F.struct("key", "line", "n", "at").alias("here"))
    group = Window.partitionBy("gram").orderBy("here.key", "here.line")
    grams = grams.withColumn("first", F.first("here").over(group)).withColumn("more", (F.row_number().over(group) > 1) | F.lead("gram").over(group).isNotNull())
    grams = steps.saved(grams.filter("more").drop("more"), "shared-runs")

    asked = grams.select("here.key", "here.line").distinct().groupBy("key").agg(F.collect_list("line").alias("lines"))
    sets = steps.saved(texts.join(asked, "key").mapInArrow(_line_sets(size), "key long, line int, grams array<long>"), "line-sets")
    pair = lambda a, b: (F.struct(f"{a}.key", f"{a}.line").alias("earlier"), F.struct(f"{b}.key", f"{b}.line").alias("later"))
    with_first = grams.filter("(first.key, first.line) <> (here.key, here.line)").filter(_may_match("first", "here", percent))
    settled = steps.saved(_matched(with_first.select(*pair("first", "here")).distinct(), sets, percent), "matched-lines")

    open_lines = grams.filter("(first.key, first.line) <> (here.key, here.line)").join(
        settled.select(F.struct("key", "line").alias("done")), F.struct("here.key", "here.line") == F.col("done"), "left_anti")
    others = grams.select("gram", F.col("here").alias("there"))
    rest = open_lines.join(others, "gram").filter("(there.key, there.line) < (here.key, here.line) and (there.key, there.line) <> (first.key, first.line)")
    late = _matched(rest.filter(_may_match("there", "here", percent)).select(*pair("there", "here")).distinct(), sets, percent)
    return lines.filter("copy").select("key", "line").unionAll(settled).unionAll(late)


def remove_similar_lines(docs: DataFrame, size: int = 5, percent: int = 80, fewest_words: int = 1) -> DataFrame:
    """Documents without lines that resemble an earlier line: doc_id, n_lines, n_removed, text, row.

    Lines are judged on the input: a line goes if any earlier one, in order of
    (doc_id, line number), has a set of ``size``-word runs (A-Z in lower case)
    with ``100 * intersection >= percent * union``. A line with fewer words is
    one run. Blank lines and those under ``fewest_words`` words stay. A removed
    line goes with its line feed. ``row`` holds the other input columns. A null
    or empty text becomes an empty text without lines; a null doc_id sorts
    first. Rows that share a doc_id, or have none, are documents of their own,
    in order of a hash of their text.
    """
    rows = numbered(docs)
    with Steps() as steps:
        gone = similar_later_lines(by_row(rows), steps, size, percent, fewest_words)
        gone = steps.keep(gone.groupBy("key").agg(F.collect_list("line").alias("lines")), "similar-lines")
    rows = keyed_rows(rows)
    kind = rows.schema["row"].dataType.simpleString()
    joined = rows.join(gone, "key", "left")
    kept = joined.mapInArrow(_without_lines, f"key long, n_lines long, n_removed long, text string, row {kind}")
    row = F.col("row") if ROW_KEY in docs.columns else F.col("row").dropFields(ROW_KEY).alias("row")
    return kept.select(F.col("row.doc_id").cast("long").alias("doc_id"), "n_lines", "n_removed", "text", row)


def corpus_without_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that resemble an earlier line of the corpus."""
    return remove_similar_lines(read_table(spark, data_dir, "documents")).drop("row")
