"""Hand-worked cases for the free-text money, date and duration parsers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions.dates import parse_free_date
from marquee.functions.duration import parse_duration
from marquee.functions.money import parse_money
from marquee.functions.text import collapse_ranges, strip_footnotes

MONEY = [
    ("$12.5 million", 12.5e6),
    ("$1.5 Billion", 1.5e9),
    ("$ 4 millon", 4e6),
    ("$1,234,567", 1234567.0),
    ("$10–12 million", 12e6),
    ("$10 million–$12 million", 12e6),
    ("$3 million-plus", 3e6),
    ("$5 million (1990–91)", None),
    ("A$7 million", 7e6),
    ("$1,234 million", None),
    ("$1,234,567 million", 1234.0),
    ("$1.234", 1.234),
    ("$1.234.567", None),
    ("$5[1] million", None),
    ("$500", None),
    ("£5 million", None),
    ("unknown", None),
    (None, None),
    ("$8.2 million", 8.2 * 10**6),
]

DATES = [
    ("March 15, 1995", dt.date(1995, 3, 15)),
    ("1995-03-15", dt.date(1995, 3, 15)),
    ("March 1995", dt.date(1995, 3, 1)),
    ("15 March 1995", dt.date(1995, 3, 1)),
    ("1995", dt.date(1995, 1, 1)),
    ("March 5, 1995", dt.date(1995, 1, 1)),
    ("1995-03-05", dt.date(1995, 1, 1)),
    ("march 15, 1995", dt.date(1995, 1, 1)),
    ("July 11, 1990 ( 1990-07-11 )", dt.date(1990, 7, 11)),
    ("February 30, 1995", None),
    ("1995-00-15", None),
    ("TBA", None),
    (None, None),
]

DURATIONS = [
    ("102 minutes", 102.0), ("102 min", 102.0), ("1 hour 42 minutes", 102.0), ("1h 42m", 102.0),
    ("2 hours", 120.0), ("1 hour, 42 minutes", 60.0), ("90–95 minutes", 95.0), ("1.5 hours", 300.0),
    ("88 minutes 97 minutes (extended)", 88.0), ("102 Minutes", 0.0), ("unknown", 0.0), (None, None),
]


def _apply(spark, cases, fn, out_type="double"):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", fn(F.col("t")).alias("v")).collect()}
    return [(cases[i][0], got[i], cases[i][1]) for i in range(len(cases))]


def test_money(spark):
    for text, got, want in _apply(spark, MONEY, parse_money):
        assert got == want, text


def test_money_after_footnotes_removed(spark):
    df = spark.createDataFrame([("$5[1] million",)], "t string")
    assert df.select(parse_money(strip_footnotes(F.col("t")))).first()[0] == 5e6


def test_collapse_ranges(spark):
    cases = [("$10–12 million", "$12 million"), ("$10 million–$12 million", "$$12 million"),
             ("$3 million-plus", "$3 million-plus"), ("$5 million (1990–91)", "$91)"), (None, None)]
    for text, got, want in _apply(spark, cases, collapse_ranges):
        assert got == want, text


def test_strip_footnotes(spark):
    cases = [("$5[1] million", "$5million"), ("$45 million[3] (est.)", "$45 million(est.)"), ("[a]", "[a]"),
             (None, None)]
    for text, got, want in _apply(spark, cases, strip_footnotes):
        assert got == want, text


def test_dates(spark):
    for text, got, want in _apply(spark, DATES, parse_free_date):
        assert got == want, text


def test_durations(spark):
    for text, got, want in _apply(spark, DURATIONS, parse_duration):
        assert got == want, text


@pytest.mark.parametrize("text", ["$12.5 million", "$1,234,567"])
def test_money_plan_has_no_python(spark, text):
    df = spark.createDataFrame([(text,)], "t string").select(parse_money(F.col("t")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_parsers_can_fail_on_bad_tokens(spark):
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException
    df = spark.createDataFrame([("$1.234.567",), ("February 30, 1995",), ("$5 million, March 15, 1995",)], "t string")
    ok = df.filter(F.col("t").startswith("$5"))
    assert ok.select(parse_money(F.col("t"), on_error="raise"), parse_free_date(F.col("t"), on_error="raise")).first() \
        == (5e6, dt.date(1995, 3, 15))
    for bad, fn in (("$1.234.567", parse_money), ("February 30, 1995", parse_free_date)):
        with pytest.raises((Py4JJavaError, PySparkException)):
            df.filter(F.col("t") == bad).select(fn(F.col("t"), on_error="raise")).collect()


def test_csv_null_tokens(spark, scratch):
    from marquee.sources.csv_files import COMMON_NULL_TOKENS, read_csv_table
    with open(f"{scratch}/t.csv", "w") as f:
        f.write('a,b\nNA,x\n"N/A",null\nok,\n')
    rows = read_csv_table(spark, f"{scratch}/t.csv", columns=["a", "b"], null_tokens=COMMON_NULL_TOKENS).collect()
    assert [tuple(r) for r in rows] == [(None, "x"), (None, None), ("ok", None)]
