"""Parquet tables partitioned by a hash of their key, so that an update rewrites only the partitions it touches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.workspace import run_dir, write_step

#: Partition column of such a table.
PART = "part"


def part_of(parts: int, *key: str | Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(parts)).cast("int").alias(PART)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write the rows to a fresh run folder and return a reader of them."""
    folder = run_dir(df.sparkSession, label)
    write_step(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def join_same(left: DataFrame, right: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Join on equal columns, where NULL equals NULL; the right side's columns of these names are dropped."""
    named = right.withColumnsRenamed({c: f"__{c}" for c in columns})
    matching = [left[c].eqNullSafe(named[f"__{c}"]) for c in columns]
    return left.join(named, matching, how).drop(*[f"__{c}" for c in columns])


def touched_parts(df: DataFrame) -> list[int]:
    return [part for (part,) in df.select(PART).distinct().collect()]


def replace_parts(df: DataFrame, folder: str) -> None:
    """Replace the partitions that ``df`` has rows for, from a written copy, so it may read the table itself. Others stay as they are."""
    rows = staged(df, "new-partitions").repartition(PART)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(folder)
