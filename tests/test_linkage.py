"""Films without a film-database id, matched to the catalog by title and year."""

import json
import re

import pytest
from pyspark.sql import functions as F

from marquee.plans import infobox as infobox_plans
from marquee.plans.linkage import match_unlinked, match_unlinked_films, plain_title
from marquee.plans.movies import catalog_films_without_infobox
from marquee.sources.tables import read_table

RECORDS = "ord long, record string"
CATALOG = "adult string, id string, imdb_id string, title string, release_date string, overview string"


@pytest.mark.parametrize(("title", "plain"), [
    ("  The  Éclair\n(film) ", "the éclair"), ("Solaris (1972 FILM)", "solaris"), ("Solaris (1972 film) II", "solaris (1972 film) ii"),
    ("Microfilm (microfilm)", "microfilm (microfilm)"), ("(film)", None), (" ", None), (None, None), ("A (b) (c film)", "a (b)"),
])
def test_plain_titles(spark, title, plain):
    assert spark.createDataFrame([(title,)], "t string").select(plain_title(F.col("t"))).first()[0] == plain


def test_matches_by_title_and_year(spark):
    def record(**fields):
        return json.dumps({"Director": "A", **fields})

    records = [
        record(title="Heat (1995 film)", year=1995), record(title="HEAT", year="1995"), record(title="Heat", year=1996), record(title="Heat"), record(year=1995),
        record(title="Heat", year=1995, imdb_link="https://example.org/tt0000001/"), record(title="Heat", year=1995, imdb_link=None), record(title="Heat", year=1995, **{"No. of episodes": None}),
        json.dumps({"title": "Heat", "year": 1995}), record(title="Heat", year=1995.5), record(title=["Heat"], year=1995), record(title="Heat", year="in 1995"), "no record", None,
    ]
    catalog = [
        ("False", "1", "tt0000009", "heat", "1995-12-15", "a"), ("False", "1", "tt0000009", "heat", "1995-12-15", "a"), ("False", "2", None, "Heat", "1995-01-01", None),
        ("True", "3", None, "Heat", "1995-01-01", None), ("False", "4", "tt0000001", "Heat", "1995-01-01", None), ("False", "5", None, "Heat", "1995", None), ("False", "6", None, None, "1995-01-01", None),
    ]
    got = match_unlinked(spark.createDataFrame(list(enumerate(records)), RECORDS).withColumn("scraped_at", F.current_timestamp()), spark.createDataFrame(catalog, CATALOG))
    want = [(ord, title, *film, 2) for ord, title in ((0, "Heat (1995 film)"), (1, "HEAT"), (6, "Heat")) for film in (("1", "heat"), ("2", "Heat"))]
    assert sorted(tuple(r) for r in got.collect()) == want


def test_equals_a_plain_search(spark, data_root):
    data = f"{data_root}/sf0.1"
    free = {tuple(r) for r in catalog_films_without_infobox(spark, data).collect()}
    titles = {}
    for row in read_table(spark, data, "film_catalog").distinct().collect():
        if row.adult == "False" and (row.id, row.imdb_id, row.title) in free:
            titles.setdefault((plain(row.title), (row.release_date or "")[:4]), []).append((row.id, row.title))
    want = []
    ids = {r.ord: r.imdb_id for r in infobox_plans.extract_imdb_id(spark, data).collect()}
    for row in read_table(spark, data, "infobox_records").select("ord", "record").collect():
        record = json.loads(row.record)
        if {"Director", "Directed by"} & set(record) and "No. of episodes" not in record and ids[row.ord] is None and isinstance(record.get("title"), str):
            found = titles.get((plain(record["title"]), str(record.get("year"))), []) if plain(record["title"]) else []
            want += [(row.ord, record["title"], *film, len(found)) for film in found]
    assert sorted(tuple(r) for r in match_unlinked_films(spark, data).collect()) == sorted(want)


def plain(title: str | None) -> str:
    spaced = re.sub(r"\s+", " ", (title or "").lower()).strip()
    return re.sub(r" ?\(([^()]* )?film ?\)$", "", spaced).strip()
