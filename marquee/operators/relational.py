"""Row filters, projections, fills and joins with explicit null semantics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from marquee.functions.text import is_blank


def filter_equals(df: DataFrame, col: str, value, drop: bool = False) -> DataFrame:
    """Keep rows where ``col`` equals ``value`` exactly; NULL never matches."""
    out = df.filter(F.col(col) == F.lit(value))
    return out.drop(col) if drop else out


def filter_nulls(df: DataFrame, col: str, keep: str = "non_null") -> DataFrame:
    """Keep only the non-null rows (``keep='non_null'``) or only the null rows."""
    c = F.col(col)
    return df.filter(c.isNotNull() if keep == "non_null" else c.isNull())


def outside_domain(col: Column, allowed: Iterable) -> Column:
    """True for values outside ``allowed``, NULL included."""
    return ~F.coalesce(col.isin(list(allowed)), F.lit(False))


def filter_outside_domain(df: DataFrame, col: str, allowed: Iterable) -> DataFrame:
    return df.filter(outside_domain(F.col(col), allowed))


def mismatch(left: Column, right: Column) -> Column:
    """Two columns disagree; a NULL on either side, or both, counts as disagreement."""
    return F.coalesce(left != right, F.lit(True))


def filter_mismatch(df: DataFrame, left: str, right: str) -> DataFrame:
    return df.filter(mismatch(F.col(left), F.col(right)))


def filter_blank(df: DataFrame, col: str) -> DataFrame:
    """Rows whose text is NULL or empty."""
    return df.filter(is_blank(F.col(col)))


def filter_bounds(df: DataFrame, above: Mapping[str, object] = {}, below: Mapping[str, object] = {}) -> DataFrame:
    """AND of strict bounds: ``col > above[col]`` and ``col < below[col]``; NULL fails."""
    cond = F.lit(True)
    for c, v in above.items():
        cond = cond & (F.col(c) > F.lit(v))
    for c, v in below.items():
        cond = cond & (F.col(c) < F.lit(v))
    return df.filter(F.coalesce(cond, F.lit(False)))


def _check_names(df: DataFrame, cols: Iterable[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select and reorder; a missing name is an error."""
    _check_names(df, cols)
    return df.select(*[F.col(f"`{c}`") for c in cols])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns after checking that they exist (Spark ignores unknown names)."""
    _check_names(df, cols)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in set(cols)])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    _check_names(df, mapping)
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def prefer_unless(primary: Column, fallback: Column, sentinel=0) -> Column:
    """The primary value unless it equals ``sentinel``, then the fallback (even NULL).

    A NULL primary stays NULL; this is not ``coalesce``.
    """
    return F.when(primary == F.lit(sentinel), fallback).otherwise(primary)


def fill_from_fallback(df: DataFrame, primary: str, fallback: str, sentinel=0) -> DataFrame:
    out = df.withColumn(primary, prefer_unless(F.col(primary), F.col(fallback), sentinel))
    return out.drop(fallback)


def fill_nulls(df: DataFrame, value, cols: Sequence[str] | None = None) -> DataFrame:
    cols = list(cols) if cols is not None else df.columns
    return df.select(*[
        (F.coalesce(F.col(f"`{c}`"), F.lit(value)).alias(c) if c in cols else F.col(f"`{c}`"))
        for c in df.columns
    ])


def _hashable(dtype) -> bool:
    if isinstance(dtype, (MapType, VariantType)):
        return False
    if isinstance(dtype, ArrayType):
        return _hashable(dtype.elementType)
    if isinstance(dtype, StructType):
        return all(_hashable(f.dataType) for f in dtype.fields)
    return True


def join_nulls_matching(left: DataFrame, right: DataFrame, lkey: str, rkey: str,
                        null_salts: int | None = None) -> DataFrame:
    """Inner join where a NULL key matches a NULL key, in one join without a NULL hot spot.

    A plain NULL-safe join hashes every NULL-key row of both sides to one
    partition.  Here both sides carry a salt: each NULL-key row of ``right``
    takes one of ``n`` salts from a hash of its input partition index and its
    values (the same on a task retry; exact copies in different input splits
    get different salts), each NULL-key row of ``left`` is copied once per
    salt, and non-NULL keys take salt 0.  Joining on (key, salt), NULL equal to NULL, reads each
    side once and spreads ``right``'s NULL-key rows over ``n`` partitions.
    ``null_salts`` sets ``n``; by default it is the session's shuffle partition
    count, which suits a ``left`` with few NULL keys (keep-first leaves one).
    """
    n = null_salts or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = [F.col(f"`{f.name}`") for f in right.schema.fields if _hashable(f.dataType)]
    lnull, rnull = F.col(lkey).isNull(), F.col(rkey).isNull()
    copies = F.when(lnull, F.sequence(F.lit(0), F.lit(n - 1))).otherwise(F.array(F.lit(0)))
    l = left.withColumn("__lsalt", F.explode(copies))
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hashed), F.lit(n))
    r = right.withColumn("__rsalt", F.when(rnull, salt).otherwise(F.lit(0).cast("bigint")))
    cond = l[lkey].eqNullSafe(r[rkey]) & (l["__lsalt"] == r["__rsalt"])
    return l.join(r, cond, "inner").drop("__lsalt", "__rsalt")


def join_with_suffixes(left: DataFrame, right: DataFrame, on: str,
                       suffixes: tuple[str, str] = ("_wiki", "_kaggle"),
                       null_keys_match: bool = True, how: str = "inner",
                       null_salts: int | None = None) -> DataFrame:
    """Join on one key column; only non-key names both sides share get suffixes.

    With ``null_keys_match`` a NULL key matches a NULL key, as in pandas.
    Overlap is detected ignoring case, as Spark resolves names that way.
    """
    lnames = {c.lower(): c for c in left.columns if c != on}
    shared = {c.lower() for c in right.columns if c != on} & set(lnames)
    lsel = [F.col(f"`{c}`").alias(c + suffixes[0] if c.lower() in shared else c) for c in left.columns]
    rkey = "__right_key"
    rsel = [F.col(f"`{c}`").alias(c + suffixes[1] if c.lower() in shared else c)
            for c in right.columns if c != on] + [F.col(on).alias(rkey)]
    l, r = left.select(*lsel), right.select(*rsel)
    if null_keys_match and how == "inner":
        return join_nulls_matching(l, r, on, rkey, null_salts).drop(rkey)
    cond = l[on].eqNullSafe(r[rkey]) if null_keys_match else (l[on] == r[rkey])
    return l.join(r, cond, how).drop(rkey)


def left_join_fill(left: DataFrame, right: DataFrame, left_on: str, right_on: str, fill=0) -> DataFrame:
    """Left join, filling only the right side's columns and omitting its key."""
    fill_cols = [c for c in right.columns if c != right_on]
    joined = left.join(right.withColumnRenamed(right_on, "__rk"), F.col(left_on) == F.col("__rk"), "left")
    return joined.select(
        *[F.col(f"`{c}`") for c in left.columns],
        *[F.coalesce(F.col(f"`{c}`"), F.lit(fill)).alias(c) for c in fill_cols],
    )


def exclude_rows(df: DataFrame, flagged: Column) -> DataFrame:
    """Remove rows where ``flagged`` is true; rows where it is NULL stay."""
    return df.filter(~F.coalesce(flagged, F.lit(False)))


def first_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep, per ``key``, the row with the smallest ``order`` (NULL keys form one group).

    Implemented as ``min`` over a struct led by ``order`` so the reduction is
    an aggregate with map-side partial aggregation: a hot key ships one row per
    task rather than every copy to a single task, as a window would.
    ``order`` must be unique for the result to be deterministic.
    """
    others = [c for c in df.columns if c not in (key, order)]
    packed = F.min(F.struct(F.col(order), *[F.col(f"`{c}`") for c in others])).alias("__first")
    return (df.groupBy(key).agg(packed)
            .select(F.col(f"__first.{order}").alias(order), F.col(key),
                    *[F.col("__first").getField(c).alias(c) for c in others]))


def take_slices(df: DataFrame, order: str, slices: Mapping[str, tuple[int, int]],
                tail: int = 0) -> DataFrame:
    """Rows at given zero-based positions of ``order``, labelled by slice name.

    ``slices`` maps a name to ``(offset, n)``; ``tail`` adds the last n rows as
    slice ``tail``.  All named slices come from one bounded top-k (as deep as
    the deepest slice), the tail from another; never a global sort.  A row in
    overlapping slices appears once per slice.
    """
    parts = []
    if slices:
        depth = max(offset + n for offset, n in slices.values())
        top = df.orderBy(F.col(order)).limit(depth)
        ranked = top.withColumn("position", F.row_number().over(_whole_order(order)) - 1)
        pos = F.col("position")
        names = F.array(*[F.when((pos >= offset) & (pos < offset + n), F.lit(name))
                          for name, (offset, n) in slices.items()])
        parts.append(ranked.withColumn("slice", F.explode(F.filter(names, lambda x: x.isNotNull()))))
    if tail:
        total = df.select(F.count(F.lit(1))).scalar()
        last = df.orderBy(F.col(order).desc()).limit(tail)
        part = last.withColumn("position", total - F.row_number().over(_whole_order(order, desc=True)))
        parts.append(part.withColumn("slice", F.lit("tail")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _whole_order(order: str, desc: bool = False):
    return Window.orderBy(F.col(order).desc() if desc else F.col(order))


def filter_unmatched(df: DataFrame, col: str, patterns: Sequence[str], ignore_case: bool = True) -> DataFrame:
    """Non-null text matching none of ``patterns`` (leftovers for refining a parser)."""
    flag = "(?i)" if ignore_case else ""
    c = F.col(f"`{col}`")
    cond = c.isNotNull()
    for p in patterns:
        cond = cond & ~c.rlike(flag + p)
    return df.filter(cond)


def repeated_rows(df: DataFrame, out: str = "n") -> DataFrame:
    """Rows that occur more than once (all columns equal, NULL equal to NULL), with their count."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(out)).filter(F.col(out) > 1)


def with_previous(df: DataFrame, group: str, order: str, value: str, block: int) -> DataFrame:
    """Add ``previous_<order>`` and ``previous``: order and value of the row before, within each group.

    ``order`` holds unique whole numbers. A window sees at most ``block`` rows of
    a group; the last row of each block is handed on to the group's next one.
    Only order numbers of those last rows are ever sorted for a whole group.
    """
    rows = df.withColumn("__block", F.floor(F.col(order) / block))
    last = rows.groupBy(group, "__block").agg(F.max(order).alias("__last"))
    handed = last.select(group, F.lead("__block").over(Window.partitionBy(group).orderBy("__block")).alias("__to"), "__last").filter("__to IS NOT NULL")
    handed = handed.join(df.select(F.col(group).alias("__group"), F.col(order).alias("__order"), F.col(value).alias("__value")), (F.col("__group") == F.col(group)) & (F.col("__order") == F.col("__last")))
    handed = handed.select(F.col("__group"), "__to", "__last", "__value")
    here = Window.partitionBy(group, "__block").orderBy(order)
    before = rows.withColumns({"__order": F.lag(order).over(here), "__before": F.lag(value).over(here)})
    # Only the first row of a block takes what the block before hands on.
    joined = before.join(handed, F.col("__order").isNull() & (F.col(group) == F.col("__group")) & (F.col("__block") == F.col("__to")), "left")
    first = F.col("__order").isNull()
    return joined.select(*df.columns, F.when(first, F.col("__last")).otherwise(F.col("__order")).alias(f"previous_{order}"), F.when(first, F.col("__value")).otherwise(F.col("__before")).alias("previous"))
