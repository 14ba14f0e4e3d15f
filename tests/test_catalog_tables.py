"""Loads into tables of the session's own SQL catalog."""

import pytest

from marquee.plans.loads import load_ratings_table, resume_ratings_load
from marquee.sources.sql_tables import SqlTarget, catalog_database, count_rows, read_table, write_table

RATINGS = "user_id long, movie_id long, rating double, unix_ts long"
ROWS = [(1, 10, 4.5, 100), (1, 10, 4.5, 100), (None, 11, None, 200)]


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_write_modes(spark):
    target = SqlTarget(catalog_database(spark, "modes"), "films")
    first, second = spark.createDataFrame([(1, ["a", "b"])], "id long, names array<string>"), spark.createDataFrame([(2.5,)], "score double")
    write_table(first, target)
    with pytest.raises(FileExistsError):
        write_table(first, target, "fail")
    write_table(first, target, "append")
    assert [tuple(r) for r in read_table(spark, target).collect()] == [(1, '["a","b"]')] * 2
    for _ in range(2):
        write_table(second, target, "replace")
        assert [tuple(r) for r in read_table(spark, target).collect()] == [(2.5,)] and count_rows(spark, target).first()[0] == 1


def test_loads_without_a_database_server(spark, scratch):
    ratings = spark.createDataFrame(ROWS, RATINGS)
    ratings.write.parquet(f"{scratch}/ratings.parquet")
    assert rows_of(load_ratings_table(spark, scratch)) == rows_of(ratings)
    target = SqlTarget(catalog_database(spark, "resumed"), "ratings")
    for _ in range(2):
        assert rows_of(resume_ratings_load(spark, scratch, target)) == rows_of(ratings)
    ratings.write.mode("append").parquet(f"{scratch}/ratings.parquet")
    assert rows_of(resume_ratings_load(spark, scratch, target)) == rows_of(ratings.unionAll(ratings))
    write_table(ratings, target.named("other"))
    with pytest.raises(FileExistsError):
        resume_ratings_load(spark, scratch, target.named("other"))
