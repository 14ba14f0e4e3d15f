"""Every column of the film tables, from one made-up film whose values all differ."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from marquee.plans import infobox, movies
from marquee.sources.tables import read_table

RECORD = {
    "url": "https://example.org/wiki/film", "imdb_link": "https://example.org/title/tt0000001/", "title": "Infobox title", "Language": "Infobox language",
    "Productioncompany ": "Infobox company", "Country of origin": ["Country A", "Country B"], "Distributed by": "Distributor", "Produced by": ["Producer"], "Directed by": "Director",
    "Starring": ["Actor A", "Actor B"], "Cinematography": "Camera", "Edited by": "Editor", "Screenplay by": "Writer", "Music by": "Composer", "Based on": "Book",
    "Box office": "$3 million", "Budget": "$2 million", "Released": "March 15, 1995", "Length": "101 minutes", "year": 1995,
}
CATALOG = {
    "adult": "False", "belongs_to_collection": "Collection", "budget": "0", "genres": "Genres", "homepage": "Homepage", "id": "77", "imdb_id": "tt0000001", "original_language": "xx",
    "original_title": "Original title", "overview": "Overview", "popularity": "1.5", "poster_path": "Poster", "production_companies": "Companies", "production_countries": "Countries",
    "release_date": "1996-02-01", "revenue": "0.0", "runtime": "99.0", "spoken_languages": "Spoken", "status": "Released", "tagline": "Tagline", "title": "Catalog title", "video": "True",
    "vote_average": "6.5", "vote_count": "123.0",
}
FILM = {
    "imdb_id": "tt0000001", "kaggle_id": 77, "title": "Catalog title", "original_title": "Original title", "tagline": "Tagline", "belongs_to_collection": "Collection",
    "wikipedia_url": "https://example.org/wiki/film", "imdb_link": "https://example.org/title/tt0000001/", "runtime": 99.0, "budget": 2e6, "revenue": 3e6, "release_date": dt.date(1996, 2, 1),
    "popularity": 1.5, "vote_average": 6.5, "vote_count": 123, "genres": "Genres", "original_language": "xx", "overview": "Overview", "spoken_languages": "Spoken",
    "country": ["Country A", "Country B"], "production_companies": "Companies", "production_countries": "Countries", "distributor": ["Distributor"], "producers": ["Producer"],
    "director": ["Director"], "starring": ["Actor A", "Actor B"], "cinematography": ["Camera"], "editors": ["Editor"], "writers": ["Writer"], "composers": ["Composer"], "based_on": ["Book"],
}


@pytest.fixture()
def film(spark, scratch) -> str:
    """A data folder with the film, its catalog row and its ratings: one of 0.5, two of 1.0, and so on up to ten of 5.0."""
    infobox_row = spark.createDataFrame([(1, json.dumps(RECORD))], "ord long, record string").withColumn("scraped_at", F.current_timestamp())
    infobox_row.write.parquet(f"{scratch}/infobox_records.parquet")
    spark.createDataFrame([tuple(CATALOG.values())], ", ".join(f"{c} string" for c in CATALOG)).write.parquet(f"{scratch}/film_catalog.parquet")
    ratings = [(user, 77, value / 2, 1) for value in range(1, 11) for user in range(value)]
    spark.createDataFrame(ratings, "user_id long, movie_id long, rating double, unix_ts long").write.parquet(f"{scratch}/ratings.parquet")
    return scratch


def test_film_table(spark, film):
    assert [list(r.asDict().items()) for r in movies.build_movies(spark, film).collect()] == [list(FILM.items())]
    assert movies.build_movies_notebook(spark, film).first().asDict() == FILM


def test_film_table_with_ratings(spark, film):
    counts = {f"rating_{value // 2}_{value % 2 * 5}": value for value in range(1, 11)}
    assert list(movies.movies_with_ratings(spark, film).first().asDict().items()) == list((FILM | counts).items())


def test_joined_sources(spark, film):
    """The join keeps both sources' columns; only names that both have get a suffix."""
    row = movies.join_wiki_catalog(spark, film).first().asDict()
    from_infobox = {
        "ord": 1, "imdb_id": "tt0000001", "url": RECORD["url"], "imdb_link": RECORD["imdb_link"], "title_wiki": "Infobox title", "Language": ["Infobox language"],
        "Production company(s)": ["Infobox company"], "Country": FILM["country"], "Distributor": ["Distributor"], "Producer(s)": ["Producer"], "Director": ["Director"], "Starring": FILM["starring"],
        "Cinematography": ["Camera"], "Editor(s)": ["Editor"], "Writer(s)": ["Writer"], "Composer(s)": ["Composer"], "Based on": ["Book"],
        "box_office": 3e6, "budget_wiki": 2e6, "release_date_wiki": dt.date(1995, 3, 15), "running_time": 101.0,
    }
    typed = {"id": 77, "budget": 0, "popularity": 1.5, "release_date": dt.date(1996, 2, 1), "runtime": 99.0, "revenue": 0.0, "video": True, "vote_average": 6.5, "vote_count": 123}
    from_catalog = {{"title": "title_kaggle", "budget": "budget_kaggle", "release_date": "release_date_kaggle"}.get(c, c): typed.get(c, text) for c, text in CATALOG.items() if c not in ("adult", "imdb_id")}
    assert row == from_infobox | from_catalog


def test_comparison_points_have_the_infobox_on_x(spark, film):
    points = {(r.plot, r.x, r.y, r.n) for r in movies.source_comparison_points(spark, film).collect()}
    assert points == {("runtime", 101.0, 99.0, 1), ("budget", 2e6, 0.0, 1), ("revenue", 3e6, 0.0, 1), ("revenue_under_billion", 3e6, 0.0, 1)}


def test_wide_record_table_holds_every_value(spark, data_root):
    data = f"{data_root}/sf0.001"
    table = infobox.infobox_to_table(spark, data)
    keys = [c for c in table.columns if c not in ("ord", "scraped_at")]
    rows = {r[0]: {key: json.loads(text) for key, text in zip(keys, r[1:], strict=True) if text is not None} for r in table.select("ord", *[F.to_json(F.col(f"`{c}`")) for c in keys]).collect()}
    want = {r.ord: json.loads(r.record) for r in read_table(spark, data, "infobox_records").select("ord", "record").collect()}
    # Keys that differ only in case from another get a name of their own, so values are compared.
    assert {ord: sorted(map(json.dumps, row.values())) for ord, row in rows.items()} == {ord: sorted(map(json.dumps, row.values())) for ord, row in want.items()}
    assert all(row[key] == want[ord][key] for ord, row in rows.items() for key in ("url", "title", "Budget") if key in row)
