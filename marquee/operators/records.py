"""Operators over irregular records held as ``MAP<STRING, VARIANT>``.

Records keep their raw keys until they are normalised, because keys may differ
only in case or trailing spaces, which a Spark schema cannot hold.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.binding import let
from marquee.functions.json_cells import has_key, json_kind, last_key_wins, parse_record, present_value, value_of


def materialise(df: DataFrame, keep: Sequence[str], **exprs: Column) -> DataFrame:
    """Select ``keep`` plus ``exprs``, each evaluated exactly once per row.

    The expressions come out of a one-row generator, and the optimizer never
    pushes a filter below a generator for columns it produces.  A later filter
    on them therefore runs on the computed values instead of re-evaluating the
    expressions (for instance parsing the JSON again) below the projection.
    """
    bound = F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()])))
    return df.select(*[F.col(f"`{c}`") for c in keep], bound)


def with_record(df: DataFrame, text: str, out: str = "rec", keep: Sequence[str] | None = None) -> DataFrame:
    """Add the parsed record ``out`` from JSON text column ``text``, parsed once per row.

    Of a repeated key the last occurrence counts, at every depth.  For nested
    objects that is a setting of the session, which is switched on here.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    keep = list(df.columns) if keep is None else list(keep)
    return materialise(df, keep, **{out: last_key_wins(parse_record(F.col(text)))})


def with_normalised_keys(df: DataFrame, rec: str, alt_keys: Sequence[str], into: str,
                         renames: Sequence[tuple[str, str]]) -> DataFrame:
    """Fold ``alt_keys`` into ``into``, then apply ``renames``, once per row."""
    others = [c for c in df.columns if c != rec]
    return materialise(df, others, **{rec: apply_renames(fold_keys(F.col(rec), alt_keys, into), renames)})


def key_filter(rec: Column, any_of: Sequence[str] = (), all_of: Sequence[str] = (),
               none_of: Sequence[str] = ()) -> Column:
    """Predicate on key presence; a key holding JSON null counts as present.

    A NULL record (text that was not a JSON object) never passes.
    """
    cond = rec.isNotNull()
    if any_of:
        anyc = F.lit(False)
        for k in any_of:
            anyc = anyc | has_key(rec, k)
        cond = cond & anyc
    for k in all_of:
        cond = cond & has_key(rec, k)
    for k in none_of:
        cond = cond & ~has_key(rec, k)
    return cond


def filter_by_keys(df: DataFrame, rec: str, any_of: Sequence[str] = (), all_of: Sequence[str] = (),
                   none_of: Sequence[str] = ()) -> DataFrame:
    """Keep records that have one of ``any_of``, all of ``all_of`` and none of ``none_of``."""
    return df.filter(key_filter(F.col(rec), any_of, all_of, none_of))


def fold_keys(rec: Column, keys: Sequence[str], into: str) -> Column:
    """Move ``keys`` out of the record into one nested object under ``into``.

    The nested object holds exactly the keys that were present, JSON nulls
    included.  When none was present the record is unchanged and gains no
    ``into`` key.
    """
    return let(rec, lambda r: _fold_keys(r, keys, into))


def _fold_keys(rec: Column, keys: Sequence[str], into: str) -> Column:
    moved = F.array(*[F.lit(k) for k in keys])
    folded = F.map_filter(rec, lambda k, v: F.array_contains(moved, k))
    rest = F.map_filter(rec, lambda k, v: ~F.array_contains(moved, k) & (k != F.lit(into)))
    nested = F.create_map(F.lit(into), F.to_variant_object(folded))
    return F.when(F.size(folded) > 0, F.map_concat(rest, nested)).otherwise(rec)


def apply_renames(rec: Column, renames: Sequence[tuple[str, str]]) -> Column:
    """Apply ordered key renames; each overwrites its target.

    A rename whose source is present (even holding JSON null) removes the
    source and sets the target to its value.  The sequence is resolved once,
    symbolically, into one presence flag and one value per touched key, so the
    map is rebuilt a single time instead of once per rename.
    """
    return let(rec, lambda r: _apply_renames(r, renames))


def _apply_renames(rec: Column, renames: Sequence[tuple[str, str]]) -> Column:
    touched: list[str] = []
    for src, dst in renames:
        for k in (src, dst):
            if k not in touched:
                touched.append(k)
    present = {k: has_key(rec, k) for k in touched}
    value = {k: value_of(rec, k) for k in touched}
    gone: set[str] = set()
    for src, dst in renames:
        if src in gone:
            continue
        if dst in gone:
            value[dst], present[dst] = value[src], present[src]
        else:
            value[dst] = F.when(present[src], value[src]).otherwise(value[dst])
            present[dst] = present[src] | present[dst]
        gone.discard(dst)
        gone.add(src)
    untouched = F.map_filter(rec, lambda k, v: ~F.array_contains(F.array(*[F.lit(t) for t in touched]), k))
    entries = F.array(*[
        F.struct(F.lit(k).alias("key"), value[k].alias("value"), present[k].alias("present"))
        for k in touched if k not in gone
    ])
    kept = F.transform(F.filter(entries, lambda e: e["present"]),
                       lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    return F.when(rec.isNull(), rec).otherwise(F.map_concat(untouched, F.map_from_entries(kept)))


def filter_non_text(df: DataFrame, col: str) -> DataFrame:
    """Rows whose VARIANT cell is present but neither a JSON string nor JSON null."""
    kind = json_kind(F.col(f"`{col}`"))
    return df.filter(kind.isNotNull() & ~kind.isin("string", "null"))


def key_counts(df: DataFrame, rec: str) -> DataFrame:
    """Every distinct key with the number of records holding it.

    Partial aggregation keeps the shuffle at one row per key per task, however
    common a key is.
    """
    return (df.select(F.explode(F.map_keys(F.col(rec))).alias("key"))
            .groupBy("key").agg(F.count(F.lit(1)).alias("records")))


def distinct_keys(df: DataFrame, rec: str) -> list[str]:
    """Sorted list of all keys; a small action whose result shapes a schema."""
    rows = df.select(F.explode(F.map_keys(F.col(rec))).alias("key")).distinct().orderBy("key").collect()
    return [r["key"] for r in rows]


def _column_names(keys: Iterable[str], taken: Iterable[str]) -> list[str]:
    """Column names for keys, made unique regardless of case."""
    seen = {t.lower() for t in taken}
    out = []
    for k in keys:
        name, n = k, 2
        while name.lower() in seen:
            name, n = f"{k} ({n})", n + 1
        seen.add(name.lower())
        out.append(name)
    return out


def records_to_table(df: DataFrame, rec: str, keys: Sequence[str] | None = None,
                     keep: Sequence[str] = ()) -> DataFrame:
    """One column per key seen in any record; absent keys and JSON nulls give NULL.

    Values stay VARIANT.  Keys that clash when case is ignored get a numbered
    suffix, since Spark resolves column names case-insensitively.
    """
    if keys is None:
        keys = distinct_keys(df, rec)
    names = _column_names(keys, keep)
    cols = [F.col(c) for c in keep]
    for k, name in zip(keys, names):
        v = value_of(F.col(rec), k)
        cols.append(F.when(present_value(v), v).alias(name))
    return df.select(*cols)
