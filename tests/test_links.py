"""Items linked to films keep their ids over loads."""

from collections import Counter

from marquee.plans.catalog import catalog_entities
from marquee.plans.infobox import film_credits
from marquee.plans.links import found_links, load_film_links, store_links
from marquee.plans.movies import reconcile_sources
from marquee.sources.sql_tables import SqlTarget, embedded_derby, read_table

LINKS = "imdb_id string, relation string, kind string, source_id string, name string"


def test_items_keep_their_ids(spark):
    url = embedded_derby(spark, "links-test")
    items, links = SqlTarget(url, "film_items"), SqlTarget(url, "film_links")
    first = [("tt1", "director", "person", None, "Ann"), ("tt1", "starring", "person", None, "Ann"), ("tt1", "genres", "genres", "18", "Drama"), ("tt1", "genres", "genres", None, "Drama"), ("tt2", "genres", "genres", "18", None)]
    store_links(spark.createDataFrame(first, LINKS), items, links)
    before = {tuple(r) for r in read_table(spark, items).collect()}
    assert len(before) == 4 and len({r[0] for r in before}) == 4
    assert len({r.item_id for r in read_table(spark, links).collect() if r.relation in ("director", "starring")}) == 1
    store_links(spark.createDataFrame(first, LINKS), items, links)
    assert {tuple(r) for r in read_table(spark, items).collect()} == before and read_table(spark, links).count() == 5

    later = [("tt3", "genres", "genres", "18", "Drama"), ("tt3", "editors", "person", None, "ann"), ("tt3", "editors", "person", None, "Bo")]
    store_links(spark.createDataFrame(later, LINKS), items, links)
    after = {tuple(r) for r in read_table(spark, items).collect()}
    assert before < after and len(after) == 6 == len({r[0] for r in after})
    ids = {r[1:]: r[0] for r in after}
    assert {(r.relation, r.item_id) for r in read_table(spark, links).collect()} == {("genres", ids["genres", "18", "Drama"]), ("editors", ids["person", None, "ann"]), ("editors", ids["person", None, "Bo"])}


def test_no_links(spark):
    url = embedded_derby(spark, "links-test")
    items, links = SqlTarget(url, "film_items"), SqlTarget(url, "film_links")
    for _ in range(2):
        store_links(spark.createDataFrame([], LINKS), items, links)
        assert read_table(spark, items).count() == read_table(spark, links).count() == 0


def test_every_link_comes_back(spark, data_root):
    data = f"{data_root}/odd"
    films = {r.imdb_id for r in reconcile_sources(spark, data).collect()} - {None}
    want = {(r.imdb_id, r.role, None, r.name) for r in film_credits(spark, data).collect()} | {(r.imdb_id, r.field, r.source_id, r.name) for r in catalog_entities(spark, data).collect()}
    got = load_film_links(spark, data).collect()
    assert Counter((r.imdb_id, r.relation, r.source_id, r.name) for r in got) == Counter(link for link in want if link[0] in films)
    assert len(got) > 100 and all(r.item_id is not None for r in got)
    assert found_links(film_credits(spark, data), catalog_entities(spark, data), reconcile_sources(spark, data).limit(0)).isEmpty()
