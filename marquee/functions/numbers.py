"""Strict and lenient conversion of numeric and date text, and epoch times.

Strict conversions fail the job on bad text by raising inside the expression,
so the failure happens where the value is computed and no partial output is
produced.  Lenient conversions turn bad text into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.binding import let
from marquee.functions.text import SPACE

# Integer text: an optional minus sign followed by ASCII digits only.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Decimal text: optional sign, digits with at most one dot, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A calendar date written YYYY-MM-DD.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_integer_text(text: Column) -> Column:
    return F.coalesce(text.rlike(INTEGER_TEXT), F.lit(False))


def is_decimal_text(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))


def safe_date(year: Column, month: Column, day: Column) -> Column:
    """``make_date`` that gives NULL for impossible dates instead of failing."""
    parts = F.struct(year.cast("int").alias("y"), month.cast("int").alias("m"), day.cast("int").alias("d"))
    return let(parts, lambda p: _safe_date(p["y"], p["m"], p["d"]))


def _safe_date(y: Column, m: Column, d: Column) -> Column:
    month_ok = m.between(1, 12) & (y >= 1) & (d >= 1)
    return F.when(
        month_ok,
        F.when(d <= F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1)))), F.make_date(y, m, d)),
    )


def iso_date(text: Column) -> Column:
    """YYYY-MM-DD text to a DATE; NULL for other text or impossible dates."""
    return F.when(
        F.coalesce(text.rlike(ISO_DATE_TEXT), F.lit(False)),
        safe_date(F.substring(text, 1, 4), F.substring(text, 6, 2), F.substring(text, 9, 2)),
    )


def is_iso_date(text: Column) -> Column:
    return iso_date(text).isNotNull()


def lenient_double(text: Column) -> Column:
    """Decimal text (surrounding white space allowed) to DOUBLE; anything else NULL."""
    trimmed = F.regexp_replace(text, rf"^{SPACE}+|{SPACE}+\z", "")
    return F.when(is_decimal_text(trimmed), trimmed.try_cast("double"))


def lenient_bigint(text: Column) -> Column:
    """Decimal text to BIGINT (``123.0`` gives 123); anything else NULL."""
    return lenient_double(text).try_cast("bigint")


def _fail(name: str, text: Column, what: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"{name}: {what}: "), F.coalesce(text, F.lit("NULL"))))


def strict_bigint(text: Column, name: str, null_ok: bool = True) -> Column:
    """Integer text to BIGINT, failing the job on any other text.

    NULL passes through unless ``null_ok`` is False, in which case it fails.
    """
    out = F.when(is_integer_text(text), text.cast("bigint"))
    if null_ok:
        out = out.when(text.isNull(), F.lit(None).cast("bigint"))
    return out.otherwise(_fail(name, text, "not integer text"))


def strict_double(text: Column, name: str) -> Column:
    """Decimal text to DOUBLE, failing the job on other text; NULL passes."""
    return (
        F.when(text.isNull(), F.lit(None).cast("double"))
        .when(is_decimal_text(text), text.cast("double"))
        .otherwise(_fail(name, text, "not decimal text"))
    )


def strict_date(text: Column, name: str) -> Column:
    """YYYY-MM-DD text to DATE, failing the job on other text; NULL passes."""
    parsed = iso_date(text)
    return (
        F.when(text.isNull(), F.lit(None).cast("date"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(_fail(name, text, "not a YYYY-MM-DD date"))
    )


def exact_flag(text: Column, true_text: str = "True") -> Column:
    """True only when the text is exactly ``true_text``; NULL and all else are False."""
    return F.coalesce(text == F.lit(true_text), F.lit(False))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Unix seconds to a zone-less timestamp (UTC wall clock), whatever the session zone."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
