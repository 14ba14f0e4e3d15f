"""Prepare a text corpus for training: quality, repeated lines, near copies, benchmark leaks, packing.

Each stage takes the documents that the one before it kept, told apart by a key
that the first stage gives every row, as doc_id may be null or shared. Between stages the
documents are written to the shared folder, so a lost executor repeats at most
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.decontaminate import benchmark_leaks
from marquee.llm.line_dedup import remove_similar_lines
from marquee.llm.ngram_join import near_duplicates
from marquee.llm.packing import packed_texts
from marquee.llm.quality_rules import judge_quality
from marquee.llm.storage import ROW_KEY, by_row, numbered, saved
from marquee.sources.tables import read_table


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Numbered documents whose row key is not a doc_id in ``found``."""
    return docs.join(found.select(F.col("doc_id").alias(ROW_KEY)), ROW_KEY, "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    docs = numbered(docs)
    return _without(docs, judge_quality(by_row(docs)).filter("not kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that resemble an earlier line; a document left without words goes."""
    docs = numbered(docs)
    kept = remove_similar_lines(docs).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[columns.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document, by doc_id, of every group of near copies (five-word runs, 80 % alike)."""
    docs = numbered(docs)
    return _without(docs, near_duplicates(by_row(docs), size=5, percent=80).filter("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item, edited copies included."""
    docs = numbered(docs)
    return _without(docs, benchmark_leaks(by_row(docs), read_table(spark, sf_dir, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of up to 4,096 words with the documents they hold; only one of each group of near copies is left by now."""
    return packed_texts(docs, near_copies=False)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
