"""Grouped counts and their wide (pivoted) form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_count(df: DataFrame, keys: Sequence[str], count_col: str, out: str = "n") -> DataFrame:
    """Count non-null ``count_col`` per key combination; rows with a NULL key are dropped.

    A group whose ``count_col`` values are all NULL still appears, with 0.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond).groupBy(*keys).agg(F.count(count_col).alias(out))


def value_column_name(prefix: str, value: float) -> str:
    """Column name for a pivot value: 0.5 gives ``rating_0_5`` (no dots in names)."""
    return prefix + f"{value:.1f}".replace(".", "_").replace("-", "m")


def pivot_counts(df: DataFrame, index: str, column: str, count_col: str, values: Sequence[float],
                 prefix: str, absent_as_zero: bool = False) -> DataFrame:
    """One row per ``index`` and one count column per known ``column`` value.

    Written as conditional aggregates in a single grouped aggregation, so it
    needs one shuffle with map-side partial aggregation (``pivot`` without
    values would need a second pass to discover them).  A column counts rows
    with that value and a non-null ``count_col``; it is NULL when the index has
    no row with the value, unless ``absent_as_zero``.  Rows with a NULL index or
    value are dropped; rows with other values still make their index row.
    """
    kept = df.filter(F.col(index).isNotNull() & F.col(column).isNotNull())
    aggs = []
    for v in values:
        hit = F.col(column) == F.lit(v)
        n = F.count(F.when(hit, F.col(count_col)))
        if not absent_as_zero:
            n = F.when(F.count_if(hit) > 0, n)
        aggs.append(n.cast("bigint").alias(value_column_name(prefix, v)))
    return kept.groupBy(index).agg(*aggs)
