"""Round trips through CSV and SQL tables, exactly-once loads and stream restarts.

All rows below are made up for the tests.
"""

import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.plans import loads, movies
from marquee.sources import sql_tables
from marquee.sources.csv_files import read_csv_table, write_csv_table
from marquee.sources.sql_tables import (
    SqlTarget, count_rows, embedded_derby, read_table, resumable_load, sql_ready, write_table,
)
from marquee.sources.workspace import local_path, shared_dir
from marquee.streaming import infobox as infobox_streams
from marquee.streaming import ratings as rating_streams

RATINGS_SCHEMA = "user_id long, movie_id long, rating double, unix_ts long"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    rows = [("a, b", 'say "hi"', "line\nbreak"), ("  lead", "trail  ", "Ünïcödé"), ("", None, "\"\""),
            ("a\r\nb", ",", "x")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string").repartition(3)
    write_csv_table(df, f"{scratch}/csv")
    back = read_csv_table(spark, f"{scratch}/csv", columns=["c1", "c2", "c3"])
    got = _rows(back)
    want = Counter((None if a == "" else a, b, c) for a, b, c in rows)
    # Empty text may come back as NULL; everything else must be identical.
    assert got == want or got == Counter(rows)


def test_sql_table_modes(spark, scratch):
    target = SqlTarget(embedded_derby(spark, "t"), "films")
    df = spark.createDataFrame([(1, "a", True), (1, "a", True), (2, None, False)], "id long, t string, f boolean")
    write_table(df, target, "fail")
    with pytest.raises(Exception):
        write_table(df, target, "fail")
    write_table(df, target, "replace")
    write_table(df, target, "replace")
    assert _rows(read_table(spark, target)) == _rows(df)
    assert read_table(spark, target).columns == ["id", "t", "f"]
    write_table(df, target, "append")
    assert read_table(spark, target).count() == 6


def _write_ratings_dir(spark, path, rows, parts):
    spark.createDataFrame(rows, RATINGS_SCHEMA).repartition(parts).write.mode("append").parquet(path)


def test_resumable_load_survives_a_stop(spark, scratch):
    src = f"{scratch}/src"
    first = [(1, 10, 4.0, 100), (1, 10, 4.0, 100), (None, 11, None, 5)]
    second = [(2, 12, 3.5, 7), (3, 13, 0.5, -4)]
    _write_ratings_dir(spark, src, first, 1)
    target = SqlTarget(embedded_derby(spark, "load"), "ratings")
    state = f"{scratch}/state"
    resumable_load(spark, src, RATINGS_SCHEMA, target, state, max_files_per_trigger=1)
    assert _rows(read_table(spark, target)) == Counter(first)
    # A stop after the database commit but before the stream's own commit:
    # the batch runs again on restart and must add nothing.
    commits = sorted(glob.glob(f"{state}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    _write_ratings_dir(spark, src, second, 1)
    resumable_load(spark, src, RATINGS_SCHEMA, target, state, max_files_per_trigger=1)
    assert _rows(read_table(spark, target)) == Counter(first + second)
    resumable_load(spark, src, RATINGS_SCHEMA, target, state, max_files_per_trigger=1)
    assert read_table(spark, target).count() == len(first + second)


def test_bulk_load_reports_rows_and_appends(spark, data_root):
    target = SqlTarget(embedded_derby(spark, "bulk"), "ratings")
    data = f"{data_root}/sf0.001"
    n = loads.load_ratings(spark, data, target, "replace")
    src = spark.read.parquet(f"{data}/ratings.parquet")
    assert n == src.count()
    assert _rows(read_table(spark, target)) == _rows(src)
    loads.load_ratings(spark, data, target, "append")
    assert read_table(spark, target).count() == 2 * n


def test_streams_resume_without_double_counting(spark, scratch):
    data = f"{scratch}/data"
    early = [(1, 10, 4.0, 86400 * 3), (1, 10, 4.0, 86400 * 3), (None, 10, 4.0, 0)]
    late = [(2, 10, 4.0, 86400 * 3), (5, 11, 2.0, -86400)]
    _write_ratings_dir(spark, f"{data}/ratings.parquet", early, 1)
    out, ck = f"{scratch}/counts", f"{scratch}/counts-ck"
    rating_streams.stream_rating_counts(spark, data, out, ck)
    dout, dck = f"{scratch}/days", f"{scratch}/days-ck"
    rating_streams.stream_daily_rating_counts(spark, data, dout, dck)
    lout, lck = f"{scratch}/load", f"{scratch}/load-ck"
    rating_streams.stream_ratings_load(spark, data, lout, lck)
    _write_ratings_dir(spark, f"{data}/ratings.parquet", late, 1)
    counts = rating_streams.stream_rating_counts(spark, data, out, ck)
    assert {(r["movie_id"], r["rating"]): r["n"] for r in counts.collect()} == {(10, 4.0): 3, (11, 2.0): 1}
    days = rating_streams.stream_daily_rating_counts(spark, data, dout, dck)
    assert {str(r["day"]): r["n"] for r in days.collect()} == {"1970-01-04": 3, "1970-01-01": 1, "1969-12-31": 1}
    loaded = rating_streams.stream_ratings_load(spark, data, lout, lck)
    assert _rows(loaded) == Counter(early + late)
    assert rating_streams.stream_ratings_load(spark, data, lout, lck).count() == 5


def test_stream_dedupe_replaces_with_late_lower_ord(spark, scratch):
    import datetime as dt
    data = f"{scratch}/data"
    schema = "ord long, scraped_at timestamp, record string"
    rec = '{"imdb_link": "x/tt0000001", "Director": "d", "v": %d}'
    t = dt.datetime(2019, 6, 1)
    first = [(5, t, rec % 5), (9, t, rec % 9), (7, t, '{"imdb_link": "none", "Director": "d"}')]
    later = [(3, t - dt.timedelta(days=3), rec % 3), (2, t, '{"imdb_link": "none", "Directed by": null}')]
    spark.createDataFrame(first, schema).write.parquet(f"{data}/infobox_records.parquet")
    out, ck = f"{scratch}/firsts", f"{scratch}/firsts-ck"
    got = infobox_streams.stream_infobox_dedupe(spark, data, out, ck)
    assert sorted((r["ord"], r["imdb_id"]) for r in got.collect()) == [(5, "tt0000001"), (7, None)]
    spark.createDataFrame(later, schema).write.mode("append").parquet(f"{data}/infobox_records.parquet")
    got = infobox_streams.stream_infobox_dedupe(spark, data, out, ck)
    assert sorted((r["ord"], r["imdb_id"]) for r in got.collect()) == [(2, None), (3, "tt0000001")]
    movies = infobox_streams.stream_movie_records(spark, data, f"{scratch}/m", f"{scratch}/m-ck")
    assert sorted(r["ord"] for r in movies.collect()) == [2, 3, 5, 7, 9]


def test_run_etl_checks_inputs_first(spark, scratch):
    with pytest.raises(FileNotFoundError):
        loads.run_etl(spark, f"{scratch}/nothing-here")


def test_run_etl_counts(spark, data_root):
    data = f"{data_root}/sf0.001"
    url = embedded_derby(spark, "etl-test")
    got = {r["table_name"]: r["rows"] for r in loads.run_etl(spark, data, url).collect()}
    assert got["movies"] == got["movies_with_ratings"]
    assert got["ratings"] == spark.read.parquet(f"{data}/ratings.parquet").count()
    # The stored tables hold exactly what the batch jobs compute.
    assert _rows(read_table(spark, SqlTarget(url, "movies"))) == _rows(sql_ready(movies.build_movies(spark, data)))
    assert _rows(read_table(spark, SqlTarget(url, "movies_with_ratings"))) == _rows(
        sql_ready(movies.movies_with_ratings(spark, data)))
    # The film table's lineage cut lives under the session's shared folder.
    assert local_path(spark.sparkContext.getCheckpointDir()).startswith(local_path(shared_dir(spark)))


def test_split_read_returns_every_row(spark):
    target = SqlTarget(embedded_derby(spark, "split"), "ratings")
    rows = [(1, 10, 4.0, 100), (1, 10, 4.0, 100), (2, 11, 3.0, None), (3, 12, 5.0, -7),
            (4, 13, 1.0, 10**12), (5, 14, 2.5, 55)]
    write_table(spark.createDataFrame(rows, RATINGS_SCHEMA), target, "fail")
    split = read_table(spark, target, "unix_ts", num_partitions=4)
    assert split.rdd.getNumPartitions() == 4
    assert _rows(split) == Counter(rows)
    empty = SqlTarget(target.url, "no_rows")
    write_table(spark.createDataFrame([], RATINGS_SCHEMA), empty, "fail")
    assert read_table(spark, empty, "unix_ts").count() == 0
    assert count_rows(spark, target).collect()[0]["rows"] == len(rows)


@pytest.fixture
def tasks_run_twice(monkeypatch):
    """Staged rows are written twice, as if every task had committed its rows and then been run again."""
    insert = sql_tables._insert

    def twice(df, target, *args):
        insert(df, target, *args)
        if "_stage_" in target.table and not target.table.endswith("_new"):
            insert(df, target, *args)

    monkeypatch.setattr(sql_tables, "_insert", twice)


def test_rows_of_a_repeated_task_count_once(spark, tasks_run_twice, scratch):
    target = SqlTarget(embedded_derby(spark, "retry"), "ratings")
    rows = [(1, 10, 4.0, 100), (1, 10, 4.0, 100), (2, 11, 3.0, 5), (None, 11, None, 5)]
    df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    write_table(df, target, "fail")
    assert sql_tables.bulk_load(df, target, "replace") == 4
    write_table(df, target, "append", num_partitions=1)
    assert _rows(read_table(spark, target)) == Counter(rows * 2)
    df.write.parquet(f"{scratch}/src")
    resumable_load(spark, f"{scratch}/src", RATINGS_SCHEMA, target, f"{scratch}/state")
    assert _rows(read_table(spark, target)) == Counter(rows * 3)


def test_a_failed_load_leaves_the_table_as_it_was(spark):
    target = SqlTarget(embedded_derby(spark, "failure"), "t")
    good = spark.createDataFrame([(1, "a")], "id long, t string")
    write_table(good, target, "fail")
    bad = spark.range(100, numPartitions=4).select("id", F.when(F.col("id") < 90, "x").otherwise(F.raise_error(F.lit("made up"))).alias("t"))
    for mode in ("replace", "append"):
        with pytest.raises(Exception, match="made up"):
            write_table(bad, target, mode)
        assert _rows(read_table(spark, target)) == _rows(good)


def test_a_new_state_folder_loads_a_dropped_table_again(spark, scratch):
    target = SqlTarget(embedded_derby(spark, "dropped"), "ratings")
    rows = [(1, 10, 4.0, 100), (2, 11, 3.0, 5)]
    _write_ratings_dir(spark, f"{scratch}/src", rows, 1)
    resumable_load(spark, f"{scratch}/src", RATINGS_SCHEMA, target, f"{scratch}/state")
    with sql_tables._connected(spark, target) as conn:
        sql_tables._execute(conn, "DROP TABLE ratings")
    resumable_load(spark, f"{scratch}/src", RATINGS_SCHEMA, target, f"{scratch}/new-state")
    assert _rows(read_table(spark, target)) == Counter(rows)


def test_split_read_with_one_value_or_only_nulls(spark):
    url = embedded_derby(spark, "split-edges")
    same = [(1, 10, 4.0, 7), (2, 11, 3.0, 7), (3, 12, 2.0, 7)]
    nulls = [(1, 10, 4.0, None), (2, 11, 3.0, None)]
    for table, rows in (("same_time", same), ("no_time", nulls)):
        target = SqlTarget(url, table)
        write_table(spark.createDataFrame(rows, RATINGS_SCHEMA), target, "fail")
        assert _rows(read_table(spark, target, "unix_ts", num_partitions=4)) == Counter(rows)
