"""Quality rules per document, with a verdict on every host from all of its documents.

Counts are taken per document. A host's share of documents that fail a rule is
shrunk towards the share of all hosts with a beta prior fitted to them, so a
host with few documents isn't condemned by one bad page. The documents of a
distrusted host must then meet stricter limits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.storage import saved
from marquee.llm.words import BYTE_VALUES, RunHashes, line_numbers, lines_of, mix, split_words, text_chunks
from marquee.sources.tables import read_table

SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeats(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether its owner has it more than once, and whether it had it before."""
    tagged = mix(values ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(tagged, kind="stable")
    same = tagged[order][1:] == tagged[order][:-1]
    again, before = np.zeros((2, len(values)), bool)
    before[order[1:]] = same
    again[order] = np.append(same, False) | np.append(False, same) if len(values) else False
    return again, before


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds]))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        words = split_words(batch.column("text"))
        data, text = words.data, words.text_of()
        inside = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        chars = np.concatenate([[0], np.cumsum(inside[words.end] - inside[words.start])])

        # A line's text ends before its line feed; only lines with a word count.
        lines = lines_of(words)
        line_text, _ = line_numbers(words, lines)
        filled = lines.counts > 0
        opens, closes, line_text = lines.text_at[:-1][filled], lines.text_at[1:][filled], line_text[filled]
        _, seen = _repeats(RunHashes(BYTE_VALUES[data]).of(opens, closes - (data[closes - 1] == 0x0A)), line_text)

        repeated = np.zeros(len(text), bool)
        if len(text) >= 3:
            three = np.flatnonzero(text[:-2] == text[2:])
            again, _ = _repeats(RunHashes(words.hashes()).windows(3)[three], text[three])
            for step in range(3):
                repeated[three[again] + step] = True

        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("host"),
                pa.array(words.counts),
                pa.array(np.diff(chars[words.first])),
                _per_text(SYMBOL[data], words.text_at),
                pa.array(np.bincount(line_text[seen], minlength=batch.num_rows)),
                _per_text(repeated, words.first),
            ],
            ["doc_id", "host", *COUNTS],
        )


def quality_counts(docs: DataFrame, host: str = "source") -> DataFrame:
    """Per document: doc_id, host, words, characters in words, symbols, repeated lines, and words in repeated 3-word runs."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_count, "doc_id long, host string, " + ", ".join(f"{c} long" for c in COUNTS))


@dataclass(frozen=True)
class Limits:
    """Where a document fails: bounds on the rates of ``quality_counts`` to the number of words."""

    symbols: float
    repeated_words: float
    shortest_word: float
    longest_word: float

    def failed(self) -> Column:
        n = F.col("n_words")
        return (
            (F.col("n_symbols") > self.symbols * n)
            | (F.col("n_repeat_words") > self.repeated_words * n)
            | ~F.col("word_chars").between(self.shortest_word * n, self.longest_word * n)
        )


USUAL = Limits(symbols=0.3, repeated_words=0.5, shortest_word=2, longest_word=15)
STRICT = Limits(symbols=0.1, repeated_words=0.3, shortest_word=3, longest_word=10)


def host_verdicts(judged: DataFrame, most_failed: float = 0.5) -> DataFrame:
    """Per host: documents, how many failed, the shrunk share of failures, and whether the host is distrusted.

    ``judged`` has ``host`` and boolean ``failed``. The beta prior takes its mean
    from the hosts' shares and its strength from how much they differ beyond
    what chance explains, so a host's own share counts more the more documents it has.
    """
    hosts = judged.groupBy("host").agg(F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed"))
    share = F.col("n_failed") / F.col("n_docs")
    mean = F.avg(share)
    chance = mean * (1 - mean) * F.avg(1 / F.col("n_docs"))
    spread = F.greatest(F.var_pop(share) - chance, F.lit(1e-6))
    strength = F.greatest(mean * (1 - mean) / spread - 1, F.lit(1.0))
    prior = hosts.agg(F.struct((mean * strength).alias("failed"), strength.alias("docs")).alias("prior")).scalar()
    shrunk = hosts.withColumn("prior", prior).withColumn("failed_share", (F.col("n_failed") + F.col("prior.failed")) / (F.col("n_docs") + F.col("prior.docs")))
    return shrunk.select("host", "n_docs", "n_failed", "failed_share", (F.col("failed_share") > most_failed).alias("distrusted"))


def judge_quality(docs: DataFrame, host: str = "source", fewest_words: int = 50, usual: Limits = USUAL, strict: Limits = STRICT, most_failed: float = 0.5) -> DataFrame:
    """Per document: doc_id, host, the counts, base_failed, distrusted (its host) and kept.

    ``base_failed`` means fewer than ``fewest_words`` words, or over half of
    them in repeated three-word runs. Other documents must stay within the
    usual limits, or within the strict ones if their host is distrusted. A null
    text has no words and so fails; null hosts count as one host. Rows that
    share a doc_id are judged separately. An empty table gives no rows.
    """
    counts = saved(quality_counts(docs, host), "quality")
    base = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = counts.withColumn("base_failed", base)
    hosts = host_verdicts(counts.select("host", (F.col("base_failed") | strict.failed()).alias("failed")), most_failed)
    hosts = hosts.select(F.col("host").alias("judged_host"), "distrusted")
    joined = counts.join(hosts, F.col("host").eqNullSafe(F.col("judged_host"))).drop("judged_host")
    return joined.withColumn("kept", ~(F.col("base_failed") | F.when(F.col("distrusted"), strict.failed()).otherwise(usual.failed())))


def corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document, with its source as the host."""
    return judge_quality(read_table(spark, data_dir, "documents"))
