"""Bounded-memory sketches: quantiles, distinct counts and frequent items.

All are aggregate functions with partial (map-side) merge, so a key holding a
large share of the rows is summarised per task before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _accuracy(rank_error: float) -> int:
    # percentile_approx guarantees a rank error of at most 1 / accuracy.
    return max(int(round(1.0 / rank_error)) * 4, 100)


def approx_quantiles(df: DataFrame, col: str, qs: Sequence[float], rank_error: float = 0.01,
                     names: Sequence[str] | None = None) -> DataFrame:
    """One row of approximate quantiles over the non-null values of ``col``."""
    names = names or [f"q{q}" for q in qs]
    arr = F.percentile_approx(F.col(col), F.array(*[F.lit(q) for q in qs]), _accuracy(rank_error))
    one = df.agg(arr.alias("q"))
    return one.select(*[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_group_quantile(df: DataFrame, key: str, col: str, q: float = 0.5, rank_error: float = 0.01,
                          out: str = "q", count_out: str = "n") -> DataFrame:
    """Exact non-null count and an approximate quantile of ``col`` per key."""
    return (df.filter(F.col(col).isNotNull()).groupBy(key)
            .agg(F.count(col).alias(count_out),
                 F.percentile_approx(F.col(col), F.lit(q), _accuracy(rank_error)).alias(out)))


def approx_distinct(df: DataFrame, key: str, col: str, relative_error: float = 0.02,
                    out: str = "distinct_approx") -> DataFrame:
    """HyperLogLog estimate of distinct non-null ``col`` values per key.

    A sketch starts as a short list of hashes and grows with its key's values, so
    many keys with few values each need little memory.
    """
    registers = max(4, math.ceil(2 * math.log2(1.04 / relative_error)))
    sketch = F.hll_sketch_agg(col, F.lit(registers))
    return df.groupBy(key).agg(F.hll_sketch_estimate(sketch).alias(out))


def heavy_hitters(df: DataFrame, col: str, min_share: float, out: str = "n_approx") -> DataFrame:
    """Values of ``col`` holding at least ``min_share`` of all rows, with their counts.

    Counts are reduced per task before the shuffle (one row per value per
    task), and the total row count is a scalar subquery, so no single task ever
    sees more than one value's partial counts.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(out))
    total = counts.select(F.sum(out)).scalar()
    return counts.filter(F.col(out) >= F.lit(min_share) * total)
