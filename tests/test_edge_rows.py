"""Edge rows built by the tests: numeric and date text, slices, ranking ties.

All values below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from marquee.functions.numbers import epoch_to_timestamp, is_decimal_text, is_integer_text, iso_date, lenient_double
from marquee.operators.relational import take_slices


def _one_col(spark, values, kind="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")


def test_integer_and_decimal_text(spark):
    values = ["12", "-3", "+3", " 12", "1.5", "1e5", "", None, "٣"]
    df = _one_col(spark, values)
    got = {r["i"]: (r["a"], r["b"]) for r in df.select("i", is_integer_text(F.col("v")).alias("a"),
                                                        is_decimal_text(F.col("v")).alias("b")).collect()}
    assert [got[i] for i in range(len(values))] == [
        (True, True), (True, True), (False, True), (False, False), (False, True), (False, True),
        (False, False), (False, False), (False, False)]


def test_lenient_numbers(spark):
    values = [" 1.5 ", "+5", ".5", "5.", "nan", "1e3", "", "0", "0.0", "/a.jpg", "2002-04-19", "Infinity", None]
    df = _one_col(spark, values)
    got = {r["i"]: r["d"] for r in df.select("i", lenient_double(F.col("v")).alias("d")).collect()}
    assert [got[i] for i in range(len(values))] == [
        1.5, 5.0, 0.5, 5.0, None, 1000.0, None, 0.0, 0.0, None, None, None, None]


def test_iso_dates(spark):
    values = ["1995-03-15", "1995-02-29", "1996-02-29", "0000-01-01", "1995-3-15", "1995-13-01", " 1995-03-15", None]
    df = _one_col(spark, values)
    got = {r["i"]: r["d"] for r in df.select("i", iso_date(F.col("v")).alias("d")).collect()}
    assert [got[i] for i in range(len(values))] == [
        dt.date(1995, 3, 15), None, dt.date(1996, 2, 29), None, None, None, None, None]


def test_epoch_seconds_ignore_session_zone(spark):
    df = _one_col(spark, [0, -1, 86400 * 365, None], "long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r[0] for r in df.orderBy("i").select(epoch_to_timestamp(F.col("v"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(1970, 1, 1), dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(1971, 1, 1), None]


def test_slices_positions(spark):
    df = spark.range(4000).select((F.col("id") * 3).alias("ord"), F.col("id").cast("string").alias("record"))
    out = {(r["slice"], r["position"]): r["ord"] for r in take_slices(df, "ord", {"head": (0, 5), "middle": (3600, 5)},
                                                                    tail=5).collect()}
    assert out[("head", 0)] == 0 and out[("middle", 3600)] == 10800 and out[("middle", 3604)] == 10812
    assert out[("tail", 3999)] == 11997 and out[("tail", 3995)] == 11985 and len(out) == 15
    small = {(r["slice"], r["position"]) for r in take_slices(df.limit(3), "ord", {"head": (0, 5), "middle": (3600, 5)},
                                                            tail=5).collect()}
    assert small == {("head", 0), ("head", 1), ("head", 2), ("tail", 0), ("tail", 1), ("tail", 2)}


def test_overlapping_slices_repeat_rows(spark):
    df = spark.range(30).select((29 - F.col("id")).alias("ord"))
    got = sorted((r["slice"], r["position"], r["ord"])
                 for r in take_slices(df, "ord", {"a": (0, 4), "b": (2, 3), "c": (28, 5)}).collect())
    want = sorted([("a", p, p) for p in range(4)] + [("b", p, p) for p in range(2, 5)] + [("c", 28, 28), ("c", 29, 29)])
    assert got == want


def test_most_rated_ties_go_to_smaller_id(spark, scratch):
    from marquee.plans.ratings import most_rated_films
    rows = [(1, m, 4.0, 0) for m in (5, 5, 3, 3, 9, 9, 1)] + [(None, m, None, 0) for m in range(20, 30)]
    spark.createDataFrame(rows, "user_id long, movie_id long, rating double, unix_ts long") \
        .write.parquet(f"{scratch}/ratings.parquet")
    got = [tuple(r) for r in most_rated_films(spark, scratch).collect()]
    assert got[:4] == [(1, 3, 2), (2, 5, 2), (3, 9, 2), (4, 1, 1)]
    assert [r[0] for r in got] == list(range(1, 11)) and got[4][1] == 20
