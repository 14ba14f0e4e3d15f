"""Join documents whose word n-gram sets are similar, with prefixes that adapt to each document.

All n-grams are put in one order, rare ones first. Two sets as similar as asked
must share at least m of the n-grams in their prefixes of ``size - overlap + m``.
m is chosen per document: where common n-grams in the prefix promise many
candidates, a longer prefix and more shared n-grams are asked for.

Groups of near copies are not expanded into pairs. First every document is
compared with one hub per shared n-gram; only documents that are then still in
different components are compared with each other.

Before whole texts are compared, small sketches of their sets rule out pairs
that differ in too many n-grams. A sketch never rules out a similar pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.shingles import commonness, distinct, shingle_frequencies, shingles
from marquee.llm.storage import ROW_KEY, Steps, by_row, doc_id, has_own_ids, keyed_texts, numbered
from marquee.llm.words import mix, split_words, text_chunks
from marquee.sources.tables import read_table

SHARED_SHARES = np.array([0, 1, 2, 4, 8])  # n-grams that may be asked for, in percent of a document's set; at least one
CHANCE = 0.1  # documents that share a rare n-gram by chance
SKETCH_WORDS = 16  # 64-bit words of a set's sketch
PREFIXES = "key long, n long, content long, shared int, prefix array<long>, sketch array<long>"


def sketches(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """One sketch per set: every n-gram flips one bit, so two sketches differ in at most as many bits as the sets in n-grams."""
    bits = np.zeros(rows * SKETCH_WORDS, np.uint64)
    word = (hashes >> np.uint64(6)) % np.uint64(SKETCH_WORDS)
    np.bitwise_xor.at(bits, row * SKETCH_WORDS + word.astype(np.int64), np.uint64(1) << (hashes & np.uint64(63)))
    return bits


def _prefixes(size: int, percent: int, frequencies: np.ndarray):
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            row, hashes = shingles(split_words(batch.column("text")), size)
            common = commonness(hashes, frequencies)
            order = distinct(row, hashes, common)
            row, hashes, common = row[order], hashes[order], common[order]
            first = np.searchsorted(row, np.arange(batch.num_rows + 1))
            n = np.diff(first)
            overlap = (percent * n + 99) // 100
            cost = np.concatenate([[0], np.cumsum(common)])
            choices = np.minimum(np.maximum(1, n * SHARED_SHARES[:, None] // 100), np.maximum(overlap, 1))
            rows = np.minimum(n - overlap + choices, n)
            met = cost[first[:-1] + rows] - cost[first[:-1]] + CHANCE * rows
            # At most met / m documents hold m of the prefix's n-grams; each costs a comparison of about n words.
            shared = np.take_along_axis(choices, np.argmin(rows + met / choices * n, axis=0)[None], 0)[0]
            length = np.minimum(n - overlap + shared, n)
            ends = np.concatenate([[0], np.cumsum(length)])
            take = np.repeat(first[:-1] - ends[:-1], length) + np.arange(ends[-1])
            sums = np.append(np.uint64(0), np.cumsum(mix(hashes)))
            content = mix((sums[first[1:]] - sums[first[:-1]]) ^ mix(n.astype(np.uint64)))
            bits = pa.array(sketches(row, hashes, batch.num_rows).view(np.int64))
            sketch = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * SKETCH_WORDS), bits)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(n), pa.array(content.view(np.int64)), pa.array(shared.astype(np.int32)), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(hashes[take].view(np.int64))), sketch],
                ["key", "n", "content", "shared", "prefix", "sketch"],
            )

    return cut


def _similar(size: int, percent: int):
    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text_a"):
            sides = []
            for side in ("text_a", "text_b"):
                row, hashes = shingles(split_words(batch.column(side)), size)
                keep = distinct(row, hashes)
                sides.append((row[keep], mix(hashes[keep] ^ mix(row[keep].astype(np.uint64) + np.uint64(1)))))
            (row_a, a), (row_b, b) = sides
            both = np.bincount(row_a[np.isin(a, b)], minlength=batch.num_rows)
            either = np.bincount(row_a, minlength=batch.num_rows) + np.bincount(row_b, minlength=batch.num_rows) - both
            yield batch.select(["a", "b"]).filter(pa.array((100 * both >= percent * either) & (both > 0)))

    return check


def _enough(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of similar size that met at as many n-grams as the less demanding of the two asks for."""
    close = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    return pairs.filter(close & (F.col("met") >= F.least("shared_a", "shared_b"))).select("a", "b")


def _promising(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sketches differ in no more bits than sets as similar as asked may differ in n-grams."""
    side = lambda s: sets.select(F.col("key").alias(s), F.col("n").alias(f"n_{s}"), F.col("sketch").alias(f"sketch_{s}"))
    bits = F.zip_with("sketch_a", "sketch_b", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    differ = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    near = differ * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(near).select("a", "b")


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose whole texts are as similar as asked; only texts that stand in a pair are moved."""
    paired = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    texts = texts.join(paired, "key", "left_semi")
    side = lambda s: texts.select(F.col("key").alias(s), F.col("text").alias(f"text_{s}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_similar(size, percent), "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar n-gram sets: doc_id, n_shingles, component_id.

    Two documents link when ``100 * intersection >= percent * union`` of their
    sets of distinct ``size``-word runs (A-Z in lower case); a text with fewer
    words is one run. component_id is the smallest doc_id reachable by links,
    the document's own where it has none. A null or empty text has an empty set
    and no links. Rows that share a doc_id, or have none, are compared as
    documents of their own. A null doc_id sorts first and comes back as null.
    """
    if not has_own_ids(docs):
        rows = numbered(docs.select("doc_id", "text"))
        names = rows.select(F.col(ROW_KEY).alias("key"), F.col("doc_id").cast("long").alias("name"))
        found = near_duplicates(by_row(rows), size, percent).withColumnRenamed("doc_id", "key").join(names, "key")
        first = names.select(F.col("key").alias("component_id"), F.col("name").alias("first"))
        return found.join(first, "component_id").select(F.col("name").alias("doc_id"), "n_shingles", F.col("first").alias("component_id"))
    with Steps() as steps:
        texts = keyed_texts(docs)
        found = steps.saved(texts.mapInArrow(_prefixes(size, percent, shingle_frequencies(texts, size)), PREFIXES), "prefixes")
        sets = found.filter("n > 0").groupBy("content").agg(F.min(F.struct("key", "n", "shared", "prefix")).alias("set"))
        grams = sets.select("set.key", "set.n", "set.shared", F.explode("set.prefix").alias("gram"))
        hubs = grams.groupBy("gram").agg(F.min("key").alias("hub"), F.max("key").alias("last")).filter("hub < last").drop("last")
        grams = steps.saved(grams.join(hubs, "gram"), "shared-grams")

        known = grams.select("key", "n", "shared").distinct()
        member = lambda s: known.select(F.col("key").alias(s), F.col("n").alias(f"n_{s}"), F.col("shared").alias(f"shared_{s}"))
        to_hub = grams.filter("key <> hub").groupBy(F.col("hub").alias("a"), F.col("key").alias("b")).agg(F.count("*").alias("met")).join(member("a"), "a").join(member("b"), "b")
        to_hub = steps.saved(_promising(_enough(to_hub, percent), found, percent), "hub-pairs")
        copies = found.filter("n > 0").join(sets.select("content", F.col("set.key").alias("a")), "content").select("a", F.col("key").alias("b")).filter("a <> b")
        links = steps.saved(_verified(to_hub, texts, size, percent), "links")

        # Components that still meet at an n-gram: compare their members across, never within.
        placed = grams.join(components(links, steps).withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
        apart = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high").select("gram")
        placed = steps.saved(placed.join(apart, "gram").select("gram", "component", "key"), "apart")
        groups = placed.select("gram", "component").distinct()
        meeting = groups.select("gram", F.col("component").alias("in_a")).join(groups.select("gram", F.col("component").alias("in_b")), "gram").filter("in_a < in_b")
        inside = lambda s: placed.select("gram", F.col("component").alias(f"in_{s}"), F.col("key").alias(s))
        across = meeting.join(inside("a"), ["gram", "in_a"]).join(inside("b"), ["gram", "in_b"])
        across = across.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("met")).join(member("a"), "a").join(member("b"), "b")
        across = _enough(across, percent).join(to_hub, ["a", "b"], "left_anti")
        across = steps.saved(_promising(across, found, percent), "other-pairs")
        links = links.unionAll(_verified(across, texts, size, percent)).unionAll(copies)

        placed = components(links, steps).withColumnRenamed("node", "key")
        placed = found.join(placed, "key", "left").withColumn("component", F.coalesce("component", "key"))
        return steps.keep(placed.select(doc_id(), F.col("n").alias("n_shingles"), doc_id("component").alias("component_id")), "near-duplicates")


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word runs, 90 % alike."""
    return near_duplicates(read_table(spark, data_dir, "documents"), size=3, percent=90)
