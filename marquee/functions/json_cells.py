"""Column functions over semi-structured JSON records.

A raw record is a JSON object held as text.  It is parsed into a
``MAP<STRING, VARIANT>`` so that key text, key presence and JSON nulls all
survive: an absent key is a SQL NULL lookup, while a key holding JSON null
yields a non-null variant for which ``is_variant_null`` is true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.binding import let

RECORD_TYPE = "map<string,variant>"
END_MARK = "end of record"  # key of an object set behind each record; it is read only if nothing follows the record


def parse_record(text: Column) -> Column:
    """Parse JSON object text into ``MAP<STRING, VARIANT>``; other text gives NULL.

    Text after the object and single-quoted strings make the text invalid.  The
    JSON parser stops after the first value, so the record is parsed as the
    first item of a list whose second item has to be reached.

    A repeated key keeps every occurrence here; apply ``last_key_wins`` to the
    result (in a later ``select``, so the parse runs once) to resolve it.
    """
    listed = F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":true}}]'))
    items = F.from_json(listed, f"array<{RECORD_TYPE}>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return let(items, lambda x: F.when((F.size(x) == 2) & F.map_contains_key(x[1], END_MARK), x[0]))


def last_key_wins(parsed: Column) -> Column:
    """Resolve repeated keys of a parsed record: the last occurrence wins."""
    return let(parsed, _last_key_wins)


def _last_key_wins(parsed: Column) -> Column:
    keys = F.map_keys(parsed)
    unique = F.size(F.array_distinct(keys)) == F.size(parsed)
    resolved = F.map_from_entries(
        F.filter(
            F.map_entries(parsed),
            lambda e, i: ~F.exists(
                F.slice(keys, i + 2, F.greatest(F.size(parsed) - i - 1, F.lit(0))),
                lambda k: k == e["key"],
            ),
        )
    )
    return F.when(parsed.isNull() | unique, parsed).otherwise(resolved)


def has_key(rec: Column, key: str) -> Column:
    """True when the record holds ``key``, whatever its value (JSON null included)."""
    return F.coalesce(F.map_contains_key(rec, F.lit(key)), F.lit(False))


def value_of(rec: Column, key: str) -> Column:
    """The raw variant stored under ``key``; NULL when the key is absent."""
    return F.element_at(rec, F.lit(key))


def json_kind(v: Column) -> Column:
    """JSON kind of a variant: string, number, boolean, array, object or null.

    NULL when the variant itself is NULL (absent key).
    """
    return let(v, _json_kind)


def _json_kind(v: Column) -> Column:
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(F.is_variant_null(v), F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("number"))
    )


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(False))


def present_value(v: Column) -> Column:
    """True when a key is present with a value other than JSON null."""
    return let(v, _present)


def string_value(v: Column) -> Column:
    """The text of a JSON string; NULL for any other kind or an absent key."""
    return let(v, lambda x: F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string")))


def cell_text(v: Column) -> Column:
    """Text of a string-or-list cell.

    A JSON string gives itself; a list of strings gives its elements joined by
    one space (an empty list gives empty text).  Anything else, JSON null, a
    number, an object or a list holding a non-string, gives NULL.
    """
    return let(v, _cell_text)


def _cell_text(v: Column) -> Column:
    elems = F.try_variant_get(v, "$", "array<variant>")
    all_strings = F.forall(elems, lambda e: F.coalesce(F.schema_of_variant(e) == "STRING", F.lit(False)))
    joined = F.array_join(F.transform(elems, lambda e: F.variant_get(e, "$", "string")), " ")
    return (
        F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
        .when(F.schema_of_variant(v).startswith("ARRAY") & all_strings, joined)
    )


def cell_array(v: Column) -> Column:
    """A string-or-list cell as ``ARRAY<STRING>``.

    A lone string becomes a one-element array, list elements keep their order
    (strings as text, other kinds as compact JSON, JSON null as NULL), and an
    absent key or JSON null gives NULL.
    """
    return let(v, _cell_array)


def _cell_array(v: Column) -> Column:
    elems = F.try_variant_get(v, "$", "array<variant>")
    as_text = F.transform(
        elems,
        lambda e: F.when(F.is_variant_null(e), F.lit(None).cast("string"))
        .when(F.schema_of_variant(e) == "STRING", F.variant_get(e, "$", "string"))
        .otherwise(F.to_json(e)),
    )
    return (
        F.when(F.schema_of_variant(v) == "STRING", F.array(F.try_variant_get(v, "$", "string")))
        .when(F.schema_of_variant(v).startswith("ARRAY"), as_text)
        .when(_present(v), F.array(F.to_json(v)))
    )


def compact_json(v: Column) -> Column:
    """Compact JSON text of a variant; NULL for an absent key or JSON null."""
    return let(v, lambda x: F.when(_present(x), F.to_json(x)))
