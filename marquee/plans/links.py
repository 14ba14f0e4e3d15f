"""People, genres, companies, countries, languages and collections as SQL tables linked to the films.

``film_items`` holds one row per person or other item with its id, and
``film_links`` the films that each belongs to. An item keeps the id that it got
first, however often the tables are loaded again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.catalog import catalog_entities
from marquee.plans.infobox import film_credits
from marquee.plans.movies import reconcile_sources
from marquee.plans.recommendations import dense_ids
from marquee.sources.sql_tables import SqlTarget, catalog_database, has_table, read_table, write_table
from marquee.sources.workspace import stored

ITEM = ("kind", "source_id", "name")


def found_links(credits: DataFrame, entities: DataFrame, films: DataFrame) -> DataFrame:
    """``(imdb_id, relation, kind, source_id, name)``: every link once, for the film ids in ``films``.

    A person is told by name alone, whatever the role; other items by kind, source id and name.
    """
    people = credits.select("imdb_id", F.col("role").alias("relation"), F.lit("person").alias("kind"), F.lit(None).cast("string").alias("source_id"), "name")
    others = entities.select("imdb_id", F.col("field").alias("relation"), F.col("field").alias("kind"), "source_id", "name")
    wanted = films.select("imdb_id").filter("imdb_id IS NOT NULL").distinct()
    return people.unionByName(others).join(wanted, "imdb_id", "left_semi").distinct()


def _same_item(a: DataFrame, b: DataFrame) -> Column:
    same = [a[c].eqNullSafe(b[c]) for c in ITEM]
    return same[0] & same[1] & same[2]


def store_links(links: DataFrame, items: SqlTarget, film_links: SqlTarget) -> None:
    """Add the items that the database lacks, then replace the links.

    Stored items are never changed or removed. A load that stops between the two
    steps leaves items without links, which the next one uses. Only one load may run at a time.
    """
    spark = links.sparkSession
    links = stored(links, "film-links")
    named = links.select(*ITEM).distinct()
    highest = 0
    if has_table(spark, items):
        old = stored(read_table(spark, items, "item_id"), "stored-items")
        highest = old.agg(F.max("item_id")).first()[0] or 0
        named = named.join(old, _same_item(named, old), "left_anti")
    new = dense_ids(named.select(F.struct(*ITEM).alias("item")), "item", "place")
    new = stored(new.select((F.col("place") + F.lit(highest + 1)).cast("long").alias("item_id"), "item.*"), "new-items")
    if highest == 0 or not new.isEmpty():
        write_table(new, items, "append")
    every = new if highest == 0 else old.select(new.columns).unionByName(new)
    write_table(links.join(every, _same_item(links, every)).select("imdb_id", "relation", "item_id"), film_links, "replace")


def load_film_links(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Store the links of all reconciled films in the database; return both tables as read back, joined.

    Without ``url`` a fresh database in the session's catalog is used, where every item is new.
    """
    url = url or catalog_database(spark, "film-links")
    items, film_links = SqlTarget(url, "film_items"), SqlTarget(url, "film_links")
    store_links(found_links(film_credits(spark, data_dir), catalog_entities(spark, data_dir), reconcile_sources(spark, data_dir)), items, film_links)
    linked = read_table(spark, film_links, "item_id").join(read_table(spark, items, "item_id"), "item_id")
    return linked.select("imdb_id", "relation", "item_id", "source_id", "name")
