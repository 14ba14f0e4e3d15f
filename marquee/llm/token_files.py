"""Write a corpus as compressed files of token ids, and read the ids back.

The files are Parquet. Each row is a segment: whole documents in ascending
doc_id order, their ids coded in independent, checksummed blocks (see
``id_coder``). Spark's writers commit the files, so a task that is lost and run
again leaves no doubles.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm import id_coder
from marquee.llm.storage import doc_id, keyed_texts, run_folder
from marquee.llm.words import split_words, text_chunks
from marquee.sources.tables import read_table

SEGMENT_IDS = 1024 * id_coder.BLOCK_IDS
KNOWN_WORDS = 1 << 20  # words whose ids a task remembers before it starts afresh
SEGMENT = "shard int, segment int, keys array<long>, counts array<long>, payload binary, lengths array<int>, sums array<long>"


class WordTokenizer:
    """Token ids of texts, encoding every distinct word of a task once.

    Right for tokenizers that drop white space, where the ids of a text are
    those of its words one after another.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.at = np.zeros(0, np.uint64), np.zeros((2, 0), np.int64)
        self.ids: np.ndarray = np.zeros(0, np.uint16)

    def _learn(self, words, hashes: np.ndarray, first: np.ndarray) -> None:
        texts = [words.data[start:end].tobytes().decode("utf-8", "replace") for start, end in zip(words.start[first], words.end[first])]
        ids = [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ends = len(self.ids) + np.cumsum([len(x) for x in ids])
        places = np.stack([np.append(len(self.ids), ends[:-1]), ends])
        self.ids = np.concatenate([self.ids, np.array([i for x in ids for i in x], np.uint16)])
        hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(hashes)
        self.hashes, self.at = hashes[order], np.concatenate([self.at, places], axis=1)[:, order]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and how many each text has."""
        words = split_words(column)
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        distinct, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        if new.any():
            self._learn(words, distinct[new], first[new])
        start, end = self.at[:, np.searchsorted(self.hashes, distinct)][:, which]
        ends = np.concatenate([[0], np.cumsum(end - start)])
        ids = self.ids[np.repeat(start - ends[:-1], end - start) + np.arange(ends[-1])]
        return ids, np.diff(ends[words.first])


def _segments(definition: str, end_id: int):
    def segment(number: int, keys: list, counts: list, ids: list) -> pa.RecordBatch:
        payload, lengths, sums = id_coder.encode(np.concatenate(ids))
        row = [TaskContext.get().partitionId(), number, np.concatenate(keys), np.concatenate(counts), payload, lengths, sums.astype(np.int64)]
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds)], ["shard", "segment", "keys", "counts", "payload", "lengths", "sums"])

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        tokenizer, number, keys, counts, ids = WordTokenizer(definition), 0, [], [], []
        for batch in text_chunks(batches, "text"):
            found, count = tokenizer.encode(batch.column("text"))
            ids.append(np.insert(found, np.cumsum(count), end_id))
            keys.append(batch.column("key").to_numpy())
            counts.append(count + 1)
            if sum(map(len, ids)) >= SEGMENT_IDS:
                yield segment(number, keys, counts, ids)
                number, keys, counts, ids = number + 1, [], [], []
        if keys:
            yield segment(number, keys, counts, ids)

    return write


def _ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            counts = row["counts"].values.to_numpy()
            ids = id_coder.decode(row["payload"].as_py(), row["lengths"].values.to_numpy(), row["sums"].values.to_numpy(), int(counts.sum()))
            data = ids.astype("<u4").tobytes()
            ends = np.concatenate([[0], np.cumsum(counts)])
            texts = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(4 * ends), pa.py_buffer(data)]).cast(pa.binary())
            place = [pa.array(np.full(len(counts), row[name].as_py(), np.int32)) for name in ("shard", "segment")]
            yield pa.RecordBatch.from_arrays([*place, row["keys"].values, pa.array(ends[:-1]), pa.array(counts), texts], ["shard", "segment", "key", "before", "n_tokens", "ids"])


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int) -> None:
    """Write the ids of all documents, ``end_id`` after each, to a new folder in ascending doc_id order.

    ``definition`` is the JSON text of a tokenizer (tokenizers library) with
    ids below 65,535 that drops white space. A null or empty text has only the
    end id. A null doc_id comes first; rows that share a doc_id follow each other.
    """
    ordered = keyed_texts(docs).repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(_segments(definition, end_id), SEGMENT).write.option("compression", "none").parquet(folder)


def read_token_files(spark: SparkSession, folder: str, of_ids: Callable[[], dict] = lambda: {"ids": F.col("ids")}) -> DataFrame:
    """Documents from token files: doc_id, start (ids of all documents before it), n_tokens, and columns made from ids.

    ``ids`` is binary: unsigned 32-bit little-endian integers. ``of_ids`` gives
    other columns by name instead, which are then taken where the ids are read.
    """
    files = spark.read.schema(SEGMENT).parquet(folder)
    sizes = files.select("shard", "segment", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    earlier = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n")).select("shard", earlier(Window.orderBy("shard")).alias("shard_start"))
    starts = sizes.select("shard", "segment", earlier(Window.partitionBy("shard").orderBy("segment")).alias("segment_start")).join(shards, "shard")
    kept = of_ids()
    texts = files.mapInArrow(_ids, "shard int, segment int, key long, before long, n_tokens long, ids binary")
    texts = texts.select("shard", "segment", "key", "before", "n_tokens", *[column.alias(name) for name, column in kept.items()])
    start = F.col("shard_start") + F.col("segment_start") + F.col("before")
    return texts.join(starts, ["shard", "segment"]).select(doc_id(), start.alias("start"), "n_tokens", *kept)


def corpus_token_ids(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the corpus as token files in the shared folder and return each document's place and checksum as read back."""
    path = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    folder = run_folder(spark, "token-ids")
    write_token_files(read_table(spark, data_dir, "documents"), folder, path.read_text(encoding="utf-8"), end_id=2)
    return read_token_files(spark, folder, lambda: {"ids_crc32": F.crc32("ids")})
