"""Single-pass profiling: row counts, column profiles, frequencies, statistics.

Each profile is one aggregate over the input (all columns at once), followed
by an unpivot of the one-row result, so a wide table is scanned once rather
than once per column.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Buckets that a range of values is dealt over in one pass towards a quartile.
RANGE_BUCKETS = 1024


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def _as_text(df: DataFrame, c: str) -> Column:
    """A column as comparable text: lists, maps, structs and variants as compact JSON."""
    from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

    dtype = df.schema[c].dataType
    if isinstance(dtype, (ArrayType, MapType, StructType, VariantType)):
        return F.to_json(_q(c))
    return _q(c).cast("string")


def _long_rows(spark_df: DataFrame, rows: list[Column]) -> DataFrame:
    """Unpivot a one-row frame into one row per struct in ``rows``."""
    return spark_df.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per named stage, one row each, in the given order."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
             for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: its type, non-null count and null count, from one aggregate."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count(_q(c)).alias(f"nn_{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    types = dict((f.name, f.dataType.simpleString().upper()) for f in df.schema.fields)
    rows = [F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("data_type"),
                     F.col(f"nn_{i}").alias("non_null"), (F.col("__rows") - F.col(f"nn_{i}")).alias("nulls"))
            for i, c in enumerate(df.columns)]
    return _long_rows(one, rows)


def value_counts(df: DataFrame, cols: Sequence[str], include_nulls: bool = False) -> DataFrame:
    """Long-form frequency table ``(column, value, n)`` for several columns in one pass.

    A list counts as one whole value (its compact JSON), equal only to a list
    with the same elements in the same order.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), _as_text(df, c).alias("value"))
                                for c in cols]))
    long = df.select(pairs.alias("p")).select("p.*")
    if not include_nulls:
        long = long.filter(F.col("value").isNotNull())
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def pattern_coverage(df: DataFrame, col: str, patterns: Mapping[str, str], ignore_case: bool = True) -> DataFrame:
    """One row: non-null count, count per pattern, and count matching none."""
    flag = "(?i)" if ignore_case else ""
    c = _q(col)
    hits = {name: c.rlike(flag + p) for name, p in patterns.items()}
    none = F.lit(True)
    for h in hits.values():
        none = none & ~h
    return df.agg(
        F.count(c).alias("non_null"),
        *[F.count_if(h).alias(name) for name, h in hits.items()],
        F.count_if(c.isNotNull() & none).alias("neither"),
    )


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns with exactly one distinct value, NULL counting as a value.

    ``(column, value)``; value is NULL for an all-null column.  Empty input gives
    no rows.  Text comparison is exact (binary).
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(df.columns):
        col = _as_text(df, c)
        aggs += [F.count(col).alias(f"nn_{i}"), F.min(col).alias(f"lo_{i}"), F.max(col).alias(f"hi_{i}")]
    one = df.agg(*aggs)
    rows = []
    for i, c in enumerate(df.columns):
        nn, lo, hi, n = F.col(f"nn_{i}"), F.col(f"lo_{i}"), F.col(f"hi_{i}"), F.col("__rows")
        single = (n > 0) & ((nn == 0) | ((nn == n) & (lo == hi)))
        rows.append(F.struct(F.lit(c).alias("column"), lo.alias("value"), single.alias("__single")))
    return _long_rows(one, rows).filter("__single").drop("__single")


def _spread(values: DataFrame, ranges: list[tuple[float, float]], mean: float) -> list[dict[int, Row]]:
    """For each range, its values dealt by size over ``RANGE_BUCKETS`` buckets: count, minimum, maximum and squared distance from the mean.

    The ends of a range get buckets of their own, so every range that holds two
    different values comes apart, infinities and NaN (above all others) included.
    """
    v, places = F.col("v"), []
    for i, (low, high) in enumerate(ranges):
        scale = 0.5 if math.isfinite(low) and math.isfinite(high) and math.isinf(high - low) else 1.0
        share = (v * scale - F.lit(low * scale)) / F.nullif(F.lit(high * scale - low * scale), F.lit(0.0))
        between = F.least(F.greatest(F.coalesce(F.nanvl(share, F.lit(0.0)), F.lit(0.0)) * RANGE_BUCKETS, F.lit(1.0)), F.lit(RANGE_BUCKETS - 2.0))
        bucket = F.when(v == F.lit(low), 0).when(v == F.lit(high), RANGE_BUCKETS - 1).otherwise(between.cast("int"))
        places.append(F.when((v >= F.lit(low)) & (v <= F.lit(high)), F.struct(F.lit(i).alias("range"), bucket.alias("bucket"))))
    # The first pass has one range, which holds every value.
    at = places[0] if len(ranges) == 1 else F.explode(F.array_compact(F.array(*places)))
    dealt = values.select("v", at.alias("at")).select("v", "at.range", "at.bucket").filter("range IS NOT NULL").groupBy("range", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high"), F.sum((v - F.lit(mean)) * (v - F.lit(mean))).alias("squares"))
    found: list[dict[int, Row]] = [{} for _ in ranges]
    for row in dealt.collect():
        found[row["range"]][row["bucket"]] = row
    return found


def describe_numeric(df: DataFrame, col: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of one column, all exact.

    Runs when called. The values around each quartile are found in passes over
    the column: each counts the values per bucket of a range and goes on with
    the bucket that holds the place sought. So memory is bounded even if no two
    values are equal; a column of few different values needs a single such pass.
    """
    values = df.filter(_q(col).isNotNull()).select(_q(col).cast("double").alias("v"))
    n, mean, low, high = values.agg(F.count(F.lit(1)), F.avg("v"), F.min("v"), F.max("v")).first()
    std, quartiles = None, [None] * 3
    if n:
        places = [share * (n - 1) for share in (0.25, 0.5, 0.75)]
        # Per place in ascending order: the range that holds its value, and how many values lie below it.
        sought = {at: (low, high, 0) for place in places for at in (math.floor(place), math.ceil(place))}
        squares = None
        while squares is None or not all(a == b or math.isnan(a) for a, b, _ in sought.values()):
            ranges = sorted({state[:2] for state in sought.values()}, key=str)
            dealt = _spread(values, ranges, mean)
            squares = squares if squares is not None else sum(row["squares"] for row in dealt[0].values())
            for at, (a, b, below) in sought.items():
                for _, row in sorted(dealt[ranges.index((a, b))].items()):
                    if at < below + row["n"]:
                        sought[at] = (row["low"], row["high"], below)
                        break
                    below += row["n"]
        std = math.sqrt(squares / (n - 1)) if n > 1 else None
        for i, place in enumerate(places):
            a, b = sought[math.floor(place)][0], sought[math.ceil(place)][0]
            quartiles[i] = a if a == b else a + (b - a) * (place - math.floor(place))
    row = {"mean": mean, "std": std, "min": low, "p25": quartiles[0], "p50": quartiles[1], "p75": quartiles[2], "max": high}
    return df.sparkSession.range(1).select(F.lit(n).cast("bigint").alias("count"), *[F.lit(value).cast("double").alias(name) for name, value in row.items()])


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Counts in equal-width bins from min to max; the last bin is closed.

    If min equals max the range is widened by 0.5 on each side.  The column is
    read once and reduced to distinct ``(value, frequency)`` pairs; the bounds
    are a scalar subquery over those pairs, and values are placed in bins by
    comparing against the same edge arithmetic the output reports.  No
    non-null value gives no rows.
    """
    c = _q(col)
    freq = df.filter(c.isNotNull()).groupBy(c.cast("double").alias("v")).agg(F.count(F.lit(1)).alias("f"))
    bounds = freq.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi")).alias("b")).scalar()

    def edges(b: Column) -> tuple[Column, Column]:
        same = b["lo"] == b["hi"]
        lo = F.when(same, b["lo"] - 0.5).otherwise(b["lo"])
        hi = F.when(same, b["hi"] + 0.5).otherwise(b["hi"])
        return lo, (hi - lo) / F.lit(bins)

    placed = freq.select("v", "f", bounds.alias("b"))
    lo, w = edges(F.col("b"))
    v = F.col("v")
    guess = F.least(F.greatest(F.floor((v - lo) / w).cast("int") + 1, F.lit(1)), F.lit(bins))
    fixed = (F.when(v < lo + (guess - 1) * w, guess - 1)
             .when((guess < bins) & (v >= lo + guess * w), guess + 1)
             .otherwise(guess))
    counted = placed.select(fixed.alias("bin"), "f").groupBy("bin").agg(F.sum("f").alias("n"))
    all_bins = (df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"), bounds.alias("b"))
                .filter(F.col("b.lo").isNotNull()))
    blo, bw = edges(F.col("b"))
    return (all_bins.join(counted, "bin", "left")
            .select("bin", (blo + (F.col("bin") - 1) * bw).alias("lower"), (blo + F.col("bin") * bw).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def scatter_points(df: DataFrame, plots: Mapping[str, tuple[Column, Column, Column | None]],
                   fill=0.0) -> DataFrame:
    """Distinct ``(plot, x, y)`` points with their multiplicity.

    Each plot is ``(x, y, where)``; ``where`` filters before NULLs on both axes
    become ``fill``.  All plots come from one pass over the input.
    """
    structs = []
    for name, (x, y, where) in plots.items():
        keep = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
        structs.append(F.when(keep, F.struct(F.lit(name).alias("plot"),
                                             F.coalesce(x, F.lit(fill)).cast("double").alias("x"),
                                             F.coalesce(y, F.lit(fill)).cast("double").alias("y"))))
    points = df.select(F.explode(F.filter(F.array(*structs), lambda s: s.isNotNull())).alias("p")).select("p.*")
    return points.groupBy("plot", "x", "y").agg(F.count(F.lit(1)).alias("n"))


def prune_sparse_columns(df: DataFrame, max_null_share: float = 0.9, keep: Sequence[str] = ()) -> DataFrame:
    """Drop columns whose share of NULLs is at least ``max_null_share``.

    One aggregate counts the non-null values of every column; the decision
    (one boolean per column) comes back to the driver because it changes the
    schema.  Columns in ``keep`` always stay.
    """
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(_q(c)).alias(f"nn_{i}") for i, c in enumerate(df.columns)]).first()
    rows = counts["__rows"]
    kept = [c for i, c in enumerate(df.columns)
            if c in keep or (rows - counts[f"nn_{i}"]) < max_null_share * rows]
    return df.select(*[_q(c) for c in kept])
