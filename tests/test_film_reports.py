"""Strict record parsing, and the reports on credits, page edits, genres and unparsed running times."""

import json

import pytest
from pyspark.sql import functions as F

from marquee.operators.records import with_record
from marquee.plans import infobox, loads, movies
from marquee.sources import sql_tables
from marquee.sources.csv_files import write_csv_table
from marquee.sources.sql_tables import SqlTarget, embedded_derby

LINK = "https://www.imdb.com/title/{}/"


def _film(number: int, **fields) -> dict:
    return {"imdb_link": LINK.format(f"tt{number:07d}"), "Director": "A", **fields}


@pytest.fixture()
def films(spark, scratch):
    """Writes made-up infobox records, one per row in scrape order; returns their folder."""
    def write(*records) -> str:
        texts = [(i, r if isinstance(r, str) else json.dumps(r)) for i, r in enumerate(records, 1)]
        rows = spark.createDataFrame(texts, "ord long, record string").withColumn("scraped_at", F.current_timestamp())
        rows.write.parquet(f"{scratch}/infobox_records.parquet")
        return scratch
    return write


def _rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("text, expected", [
    ('{"a":1}', {"a": 1}), (' {"a":1}\n', {"a": 1}), ("{}", {}),
    ("{'a':1}", None), ('{"a":NaN}', None), ('{"a":-Infinity}', None), ('{"a":1} xyz', None), ('{"a":1}{"b":2}', None), ('{"a":1},{"b":2}', None), ('{"a":1}]', None),
    ("null", None), ("5", None), ("[1]", None), ("", None), (None, None),
    ('{"a":1,"a":2}', {"a": 2}), ('{"a":{"x":1,"x":{"y":1,"y":2}}}', {"a": {"x": {"y": 2}}}),
])
def test_only_whole_json_objects_are_records(spark, text, expected):
    parsed = with_record(spark.createDataFrame([(text,)], "t string"), "t", "rec", []).select(F.to_json("rec")).first()[0]
    assert (parsed and json.loads(parsed)) == expected


def test_credits_keep_order_and_skip_what_is_no_name(spark, films):
    data = films(_film(1, **{"Directed by": " Zoë ", "Starring": ["B", "", None, 3, " B", "C, D"], "Edited by": None, "Music by": {"x": "y"}}))
    assert _rows(infobox.film_credits(spark, data).select("role", "place", "name")) == [
        ("director", 1, "Zoë"), ("starring", 1, "B"), ("starring", 2, "B"), ("starring", 3, "C, D")]


def test_edit_history_compares_with_the_scrape_before(spark, films):
    data = films(_film(1, a=1, b={"x": 1, "y": 2}), _film(2), _film(1, a=None, b={"y": 2, "x": 1}), _film(1, c=["é"], b="t"))
    got = _rows(infobox.infobox_edit_history(spark, data).select("ord", "previous_ord", "key", "change", "old_value", "new_value").na.fill("-"))
    assert got == [(3, 1, "a", "changed", "1", "null"), (4, 3, "a", "removed", "null", "-"),
                   (4, 3, "b", "changed", '{"x":1,"y":2}', '"t"'), (4, 3, "c", "added", "-", '["é"]')]


def test_running_times_that_are_no_plain_minutes(spark, films):
    texts = ["102 minutes", "102 Min", "102m", "1 hour 42 minutes", "90–95 minutes", "", None]
    data = films(*[_film(i, **{"Running time": t}) for i, t in enumerate(texts)])
    got = _rows(infobox.duration_pattern_leftovers(spark, data))
    assert got == [(4, "1 hour 42 minutes"), (5, "90–95 minutes"), (6, "")]
    assert infobox.duration_pattern_coverage(spark, data).first()["leftovers"] == len(got)


@pytest.mark.parametrize("text, expected", [
    ("[{'id': 18, 'name': 'Drama'}, {'id': 1, 'name': \"Children's\"}, {'id': 18, 'name': 'Drama'}]", ["Drama", "Children's"]),
    ("[{'id': 1, 'name': \"'name': 'x'\"}]", ["'name': 'x'"]), ("[]", None), (None, None), ("1995-01-01", None), ("[{'id': 1, 'name': 'x'}", None),
    ("[{'id': 1, 'name': '" + "ab\\'" * 40_000 + "'}]", ["ab'" * 40_000]), ("[" + ", ".join(["{'id': 1, 'name': 'x'}"] * 20_000) + "]", ["x"]), ("[{'id': 1, 'name': '" + "a" * 100_000, None),
])
def test_genre_names(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string").select(movies.genre_names(F.col("t")))
    assert df.first()[0] == expected


def test_date_points_count_every_pair_with_both_dates(spark, data_root):
    data = f"{data_root}/sf0.01"
    pairs = movies._release_pairs(spark, data).filter("release_date_wiki is not null and c_release_date is not null").count()
    assert movies.release_date_comparison_points(spark, data).agg(F.sum("n")).first()[0] == pairs


def test_ratings_csv_load(spark, scratch):
    rows = [(1, 2, 4.5, 900000000), (1, 2, 4.5, 900000000), (None, 3, None, 900000001)]
    write_csv_table(spark.createDataFrame(rows, "user_id long, movie_id long, rating double, unix_ts long"), f"{scratch}/ratings")
    target = SqlTarget(embedded_derby(spark), "ratings")
    assert loads.load_ratings_csv(spark, f"{scratch}/ratings", target).count() == 3
    again = loads.load_ratings_csv(spark, f"{scratch}/ratings", target, "append")
    assert sorted(map(str, map(tuple, again.collect()))) == sorted(map(str, rows * 2))
    with pytest.raises(FileNotFoundError):
        loads.load_ratings_csv(spark, f"{scratch}/none", target)
    for i, text in enumerate(("good", "3.5d", "NaN", " 3")):
        spark.createDataFrame([("1", "2", text, "3")], ["user_id", "movie_id", "rating", "unix_ts"]).write.option("header", True).option("ignoreLeadingWhiteSpace", False).csv(f"{scratch}/bad{i}")
        with pytest.raises(Exception, match="rating: not decimal text"):
            loads.load_ratings_csv(spark, f"{scratch}/bad{i}", target, "append")
    assert sql_tables.read_table(spark, target).count() == 6
