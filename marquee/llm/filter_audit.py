"""What each filter of a cleaning pipeline removes, in every order the filters could run.

Documents arrive as a stream. Each text's state holds the smallest doc_id that
carried it so far. All other copies fail the duplicate filter. If a smaller id arrives
later, the counts of the document that held the text until then are taken back
and booked again as a duplicate. The totals per part of the corpus and set of failed filters
then answer for all orders at once.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from marquee.llm.storage import Steps, run_folder
from marquee.llm.words import split_words, text_chunks, word_ids
from marquee.sources.sql_tables import stream_source
from marquee.sources.tables import read_table, table_path

#: A: too short. B: too few different words. C: too many capitals. D: holds a symbol. E: its text has a smaller doc_id too.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
CAPITAL = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
SYMBOL = np.isin(np.arange(256), list(b"#$%&*|"))
#: Texts whose state is read and written together, about 60 bytes each.
TEXTS_PER_SHELF = 2000
BOOKED = ["part", "failed", "good", "toxic"]


def _failures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filters A to D that each text fails, as bits."""
    for batch in text_chunks(batches, "text"):
        words = split_words(batch.column("text"))
        ids = word_ids(words)
        different = np.unique(words.text_of() * (len(ids) + 1) + ids) // (len(ids) + 1)
        n, n_different = words.counts, np.bincount(different, minlength=batch.num_rows)

        def per_text(flags: np.ndarray, bounds: np.ndarray = words.text_at) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

        n_chars = per_text((words.data & 0xC0) != 0x80)
        fails = [n < 100, 100 * n_different < 80 * n, 100 * per_text(CAPITAL[words.data]) > 10 * n_chars, per_text(SYMBOL[words.data]) > 0]
        failed = sum(flags.astype(np.int64) << bit for bit, flags in enumerate(fails))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), batch.column("content"), pa.array(failed)], ["doc_id", "part", "content", "failed"])


def _merge_copies(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per text and booking: its smallest id, the rows with that id, and all rows. A text with very many copies stays small this way."""
    for rows in frames:
        by = ["shelf", "content", *BOOKED]
        rows["low"] = rows.groupby(by)["doc_id"].transform("min")
        rows["n_low"] = (rows["doc_id"] == rows["low"]).astype("int64")
        yield rows.groupby([*by, "low"], as_index=False).agg(n_low=("n_low", "sum"), n=("n_low", "size"))


def _book(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes to the counters by new copies of a shelf's texts. The state lists who holds each text: the rows with its smallest id."""
    new = pd.concat(frames)
    held = pd.read_feather(io.BytesIO(state.get[0])) if state.exists else new[:0]
    seen = pd.concat([held, new]) if len(held) else new
    holders = seen[seen["low"] == seen.groupby("content")["low"].transform("min")]
    holders = holders.groupby(["content", *BOOKED, "low"], as_index=False)["n_low"].sum()
    file = io.BytesIO()
    holders.to_feather(file, compression="uncompressed")
    state.update((file.getvalue(),))

    # Every new row is booked as a copy. Holders move from there to their own filters alone, and earlier ones move back.
    changes = [new.assign(failed=new["failed"] | COPY)]
    for rows, sign in ((held, -1), (holders, 1)):
        changes += [rows.assign(n=sign * rows["n_low"]), rows.assign(n=-sign * rows["n_low"], failed=rows["failed"] | COPY)]
    booked = pd.concat([rows[[*BOOKED, "n"]] for rows in changes if len(rows)]).groupby(BOOKED, as_index=False)["n"].sum()
    yield booked[booked["n"] != 0]


def failure_counts(docs: DataFrame, labels: DataFrame, steps: Steps, shelves: int) -> DataFrame:
    """(part, failed, good, toxic, n) from a stream of documents: how many fail exactly the filters whose bits ``failed`` holds.

    Runs until all files present are read. Each micro-batch adds its changes
    to the counters in a folder of its own, so a repeated one counts once. The state of all texts
    is kept on ``shelves`` by a hash of the text, each handled as a whole.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "filter-audit")
    steps.folders.append((spark, folder))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("content"), text.alias("text"))
    judged = rows.mapInArrow(_failures, "doc_id long, part string, content binary, failed long")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(to) for c, to in (("quality", "good"), ("toxic", "toxic"))])
    shelf = F.pmod(F.xxhash64("content"), F.lit(shelves)).alias("shelf")
    marked = judged.join(marks, "doc_id", "left").select(shelf, "doc_id", "part", "content", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    booking = "part string, failed long, good boolean, toxic boolean"
    merged = marked.mapInPandas(_merge_copies, f"shelf long, content binary, {booking}, low long, n_low long, n long")
    changes = merged.groupBy("shelf").applyInPandasWithState(_book, f"{booking}, n long", "holders binary", "append", GroupStateTimeout.NoTimeout)

    def add(batch: DataFrame, number: int) -> None:
        batch.groupBy(*BOOKED).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    query = changes.writeStream.foreachBatch(add).option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    return steps.keep(spark.read.schema(f"{booking}, n long").parquet(f"{folder}/changes").groupBy(*BOOKED).agg(F.sum("n").alias("n")), "filter-counts")


def _outcomes() -> pd.DataFrame:
    """For each set of failed filters, order and step: where a document that fails them goes."""
    rows = []
    for order in permutations(FILTERS):
        earlier = 0
        for step, letter in enumerate(order, 1):
            bit = 1 << FILTERS.index(letter)
            for failed in range(1 << len(FILTERS)):
                gone, fails = bool(failed & earlier), bool(failed & bit)
                # In 120 orders, each of the filters that a document fails comes first equally often.
                share = 120 // failed.bit_count() if fails else 0
                rows.append((failed, "".join(order), step, not gone and not fails, fails and not gone, fails and gone, failed == bit, share))
            earlier |= bit
    return pd.DataFrame(rows, columns=["failed", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "shapley"])


def audit_filters(docs: DataFrame, labels: DataFrame, shelves: int = 64) -> DataFrame:
    """Per part, filter order and step: documents kept, removed, failing though removed earlier, failing only here, and what is lost.

    ``docs`` is a stream with doc_id, text and lang; the part is the language.
    A task holds the state of one of the ``shelves`` at a time, so let their number grow with the texts.
    ``shapley`` sums a filter's removals over all orders. Null and empty texts are equal.
    A null doc_id comes before all others. Copies that share the smallest id don't
    make each other duplicates. Of repeated rows in ``labels`` the highest mark counts. Parts without documents have no rows.
    """
    spark = docs.sparkSession
    with Steps() as steps:
        counts = failure_counts(docs, labels, steps, shelves)
    outcomes = spark.createDataFrame(_outcomes(), "failed long, filter_order string, step int, kept boolean, removed boolean, redundant boolean, unique_fails boolean, shapley long")
    total = {c: F.sum(F.when(F.col(c), F.col("n")).otherwise(0)) for c in ("kept", "removed", "redundant", "unique_fails")}
    total |= {f"{c}_lost": F.sum(F.when(F.col("removed") & F.col(c), F.col("n")).otherwise(0)) for c in ("good", "toxic")}
    total["shapley"] = F.sum(F.col("n") * F.col("shapley"))
    return counts.join(F.broadcast(outcomes), "failed").groupBy("part", "filter_order", "step").agg(*[value.alias(name) for name, value in total.items()])


def corpus_filter_audit(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """The audit of every document, its files read in about ``batches`` micro-batches."""
    docs = read_table(spark, data_dir, "documents")
    files = -(-len(docs.inputFiles()) // batches)
    stream = stream_source(spark, table_path(data_dir, "documents"), docs.schema, max(files, 1))
    return audit_filters(stream, read_table(spark, data_dir, "labels"), shelves=docs.count() // TEXTS_PER_SHELF + 1)
