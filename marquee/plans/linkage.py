"""Catalog partners, by title and year, for infobox films without a film-database id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.json_cells import json_kind, string_value, value_of
from marquee.functions.numbers import iso_date
from marquee.functions.text import SPACE
from marquee.operators.records import key_filter, materialise, with_record
from marquee.plans.catalog import catalog_table, non_adult
from marquee.plans.infobox import DIRECTOR_KEYS, EPISODES_KEY, imdb_id, infobox_table, movie_records

# What an encyclopedia adds to a title to tell a film from its book: (film), (1999 film).
FILM_NOTE = r" ?\((?:[^()]* )?film ?\)\z"


def plain_title(title: Column) -> Column:
    """The title in lower case, with single spaces and no closing note such as ``(1999 film)``; NULL if nothing is left."""
    spaced = F.trim(F.regexp_replace(F.lower(title), f"{SPACE}+", " "))
    return F.nullif(F.trim(F.regexp_replace(spaced, FILM_NOTE, "")), F.lit(""))


def year_number(value: Column) -> Column:
    """A year given as a JSON number or as a text of digits."""
    text = string_value(value)
    number = F.when(json_kind(value) == "number", F.try_variant_get(value, "$", "double"))
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int")).otherwise(F.when(number == F.floor(number), number.try_cast("int")))


def unlinked_films(infobox: DataFrame) -> DataFrame:
    """``(ord, title_wiki, plain, year)`` of films, linked or not, whose record gives no film-database id."""
    parsed = with_record(infobox, "record", "rec", ["ord"])
    rec = F.col("rec")
    films = parsed.filter(key_filter(rec, any_of=DIRECTOR_KEYS, none_of=(EPISODES_KEY,)) & imdb_id(rec).isNull())
    titled = materialise(films, ["ord"], title_wiki=string_value(value_of(rec, "title")), year=year_number(value_of(rec, "year")))
    return titled.withColumn("plain", plain_title(F.col("title_wiki"))).filter("plain IS NOT NULL AND year IS NOT NULL")


def match_unlinked(infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(ord, title_wiki, catalog_id, title_kaggle, candidates)``: catalog films with the same plain title, released in the record's year.

    Only non-adult catalog films that no infobox film is linked to take part,
    and exact copies count once. The number of candidates is counted per title and year before the
    join, so a very common title is only ever joined, which adaptive
    execution splits over tasks.
    """
    films = unlinked_films(infobox)
    linked = movie_records(infobox).select("imdb_id").filter(F.col("imdb_id").isNotNull()).distinct()
    released = non_adult(catalog).withColumn("plain", plain_title(F.col("title"))).withColumn("year", F.year(iso_date(F.col("release_date"))))
    free = released.join(films.select("plain", "year").distinct(), ["plain", "year"], "left_semi").join(linked, "imdb_id", "left_anti").distinct()
    found = free.select("plain", "year", F.col("id").alias("catalog_id"), F.col("title").alias("title_kaggle"))
    counts = found.groupBy("plain", "year").agg(F.count(F.lit(1)).alias("candidates"))
    matched = films.join(counts, ["plain", "year"]).join(found, ["plain", "year"])
    return matched.select("ord", "title_wiki", "catalog_id", "title_kaggle", "candidates")


def match_unlinked_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_unlinked(infobox_table(spark, data_dir), catalog_table(spark, data_dir))
