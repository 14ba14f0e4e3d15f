"""The film catalog export: every field arrives as text and is validated here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.literals import dict_value, dicts
from marquee.functions.numbers import (
    exact_flag, is_decimal_text, is_integer_text, is_iso_date, lenient_bigint, lenient_double,
    strict_bigint, strict_date, strict_double,
)
from marquee.functions.text import is_blank
from marquee.operators.profiling import constant_columns as constant_column_report
from marquee.operators.profiling import profile_columns, value_counts
from marquee.operators.relational import outside_domain, repeated_rows
from marquee.sources.tables import read_table

# The two legal texts of the adult flag.
ADULT_VALUES = ("True", "False")
CATEGORY_COLUMNS = ("adult", "video", "status", "original_language")
# Columns that hold lists of named things (a collection stands alone), and the key of each thing's id.
ENTITY_KEYS = {
    "genres": "id", "production_companies": "id", "production_countries": "iso_3166_1", "spoken_languages": "iso_639_1",
    "belongs_to_collection": "id",
}
LENIENT_NUMBERS = ("budget", "revenue", "runtime", "popularity", "vote_average", "vote_count")


def catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_catalog")


def non_adult(catalog: DataFrame) -> DataFrame:
    """Rows whose adult flag is exactly ``False`` (case and spaces matter; NULL fails)."""
    return catalog.filter(F.col("adult") == F.lit("False"))


def clean_catalog_frame(catalog: DataFrame) -> DataFrame:
    """Non-adult rows with typed columns; bad strict text fails the job.

    ``budget`` and ``id`` must be integer text (a NULL budget fails), popularity
    decimal text and release_date a real YYYY-MM-DD date.  runtime, revenue,
    vote_average and vote_count convert leniently.  The adult filter runs
    first, so spilled rows never reach the strict conversions.
    """
    kept = non_adult(catalog).drop("adult")
    typed = {
        "budget": strict_bigint(F.col("budget"), "budget", null_ok=False),
        "id": strict_bigint(F.col("id"), "id"),
        "popularity": strict_double(F.col("popularity"), "popularity"),
        "release_date": strict_date(F.col("release_date"), "release_date"),
        "runtime": lenient_double(F.col("runtime")),
        "revenue": lenient_double(F.col("revenue")),
        "vote_average": lenient_double(F.col("vote_average")),
        "vote_count": lenient_bigint(F.col("vote_count")),
        "video": exact_flag(F.col("video")),
    }
    return kept.select(*[typed.get(c, F.col(c)).alias(c) for c in kept.columns])


def catalog_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genres, companies, countries, languages and collections of every non-adult film, one row each, in their order.

    Exact copies of a catalog row count once. Text that isn't wholly a list of dicts, or one dict for collections, gives no row.
    """
    def entities(field: str, key: str) -> Column:
        found = dicts(F.col(field), single=field == "belongs_to_collection")
        items = F.transform(found, lambda d, i: F.struct(F.lit(field).alias("field"), (i + 1).alias("place"), dict_value(d, key).alias("source_id"), dict_value(d, "name").alias("name")))
        return F.coalesce(items, F.array().cast("array<struct<field: string, place: int, source_id: string, name: string>>"))

    films = non_adult(catalog_table(spark, data_dir)).distinct()
    return films.select(F.col("id").alias("catalog_id"), "imdb_id", F.inline(F.concat(*[entities(field, key) for field, key in ENTITY_KEYS.items()])))


def adult_outside_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose adult flag is neither True nor False, NULL included."""
    cat = catalog_table(spark, data_dir)
    return cat.filter(outside_domain(F.col("adult"), ADULT_VALUES)).select("id", "adult", "title")


def blank_catalog_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose title is NULL or empty."""
    cat = catalog_table(spark, data_dir)
    return cat.filter(is_blank(F.col("title"))).select("id", "imdb_id", "title")


def catalog_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables of the flag and category columns, in one pass."""
    return value_counts(catalog_table(spark, data_dir), CATEGORY_COLUMNS)


def profile_catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null and null counts of every catalog column."""
    return profile_columns(catalog_table(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog columns holding a single value (NULL counting) across non-adult rows."""
    return constant_column_report(non_adult(catalog_table(spark, data_dir)))


def catalog_type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each value of budget, id, popularity and release_date that fails strict conversion."""
    cat = catalog_table(spark, data_dir)
    b, i, p, d = (F.col(c) for c in ("budget", "id", "popularity", "release_date"))
    checks = [
        ("budget", b, ~is_integer_text(b)),
        ("id", i, i.isNotNull() & ~is_integer_text(i)),
        ("popularity", p, p.isNotNull() & ~is_decimal_text(p)),
        ("release_date", d, d.isNotNull() & ~is_iso_date(d)),
    ]
    cells = F.array(*[F.struct(F.lit(n).alias("column"), c.alias("value"), bad.alias("bad")) for n, c, bad in checks])
    long = cat.select(F.explode(cells).alias("c")).select("c.*").filter("bad")
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def catalog_lenient_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric text columns as DOUBLE, bad text becoming NULL, for all rows."""
    cat = catalog_table(spark, data_dir)
    return cat.select("id", *[lenient_double(F.col(c)).alias(c) for c in LENIENT_NUMBERS])


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-adult catalog rows, typed; fails on bad strict text."""
    return clean_catalog_frame(catalog_table(spark, data_dir))


def catalog_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog export lines that repeat an earlier line exactly, with how often each occurs.

    The film table never de-duplicates the catalog, so each such line yields
    repeated film rows; this lists them for review.
    """
    cat = catalog_table(spark, data_dir)
    return repeated_rows(cat.select("id", "imdb_id", "title", *[c for c in cat.columns if c not in ("id", "imdb_id", "title")]))


def id_collisions(catalog: DataFrame) -> DataFrame:
    """Integer catalog ids whose rows disagree on ``imdb_id`` or ``title``.

    Ratings join the catalog on the integer value of ``id``, so each id listed
    here merges the ratings of different films.  Ids are compared as integers
    (``"07"`` and ``"7"`` are one id; text beyond the 64-bit range matches no
    rating and is left out) and NULL counts as a value of its own.
    Rows are first reduced to one per (id, id text, imdb_id, title) with
    map-side partial aggregation, so exact repeats, however many, cost one row
    per task; the distinct counts then run over those few variants.
    """
    ids = (catalog.filter(is_integer_text(F.col("id")))
           .select(F.col("id").try_cast("bigint").alias("movie_id"), F.col("id").alias("id_text"), "imdb_id", "title")
           .filter(F.col("movie_id").isNotNull()))
    variants = (ids.groupBy("movie_id", "id_text", "imdb_id", "title")
                .agg(F.count(F.lit(1)).alias("n")))

    def with_null(c: str) -> Column:
        return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))

    per_id = variants.groupBy("movie_id").agg(
        F.sum("n").alias("rows"),
        F.count_distinct("id_text").alias("id_texts"),
        with_null("imdb_id").alias("imdb_ids"),
        with_null("title").alias("titles"),
    )
    return per_id.filter((F.col("imdb_ids") > 1) | (F.col("titles") > 1))


def catalog_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids shared by rows for different films (by imdb_id or title), with counts."""
    return id_collisions(catalog_table(spark, data_dir))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return
# ----------------------------------------------------------------------------

ADULT_OUTSIDE_DOMAIN_SQL = """
SELECT id, adult, title FROM film_catalog
WHERE adult IS NULL OR adult NOT IN ('True', 'False')
"""

BLANK_CATALOG_TITLES_SQL = """
SELECT id, imdb_id, title FROM film_catalog WHERE title IS NULL OR title = ''
"""

CATALOG_VALUE_COUNTS_SQL = """
SELECT 'adult' AS "column", adult AS value, count(*) AS n FROM film_catalog WHERE adult IS NOT NULL GROUP BY adult
UNION ALL SELECT 'video', video, count(*) FROM film_catalog WHERE video IS NOT NULL GROUP BY video
UNION ALL SELECT 'status', status, count(*) FROM film_catalog WHERE status IS NOT NULL GROUP BY status
UNION ALL SELECT 'original_language', original_language, count(*) FROM film_catalog
    WHERE original_language IS NOT NULL GROUP BY original_language
"""

CATALOG_COLUMN_PROFILE_SQL = """
WITH nn AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM film_catalog) ON COLUMNS(*) INTO NAME "column" VALUE non_null),
     total AS (SELECT count(*) AS n FROM film_catalog)
SELECT "column", 'STRING' AS data_type, non_null, total.n - non_null AS nulls FROM nn, total
"""

CATALOG_TYPE_VIOLATIONS_SQL = """
WITH cells AS (
    SELECT 'budget' AS "column", budget AS value,
           budget IS NULL OR NOT regexp_full_match(budget, '-?[0-9]+') AS bad FROM film_catalog
    UNION ALL SELECT 'id', id, id IS NOT NULL AND NOT regexp_full_match(id, '-?[0-9]+') FROM film_catalog
    UNION ALL SELECT 'popularity', popularity, popularity IS NOT NULL
        AND NOT regexp_full_match(popularity, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') FROM film_catalog
    UNION ALL SELECT 'release_date', release_date, release_date IS NOT NULL
        AND (NOT regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             OR try_strptime(release_date, '%Y-%m-%d') IS NULL OR substr(release_date, 1, 4) = '0000')
        FROM film_catalog)
SELECT "column", value, count(*) AS n FROM cells WHERE bad GROUP BY "column", value
"""

_LENIENT = ("CASE WHEN regexp_full_match(trim({c}, ' \t\n\r\x0b\x0c'), "
            "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            "THEN CAST(trim({c}, ' \t\n\r\x0b\x0c') AS DOUBLE) END AS {c}")

CATALOG_LENIENT_NUMBERS_SQL = "SELECT id, " + ", ".join(
    _LENIENT.format(c=c) for c in LENIENT_NUMBERS) + " FROM film_catalog"

CATALOG_REPEATED_ROWS_SQL = """
SELECT id, imdb_id, title, COLUMNS(lambda c: c NOT IN ('id', 'imdb_id', 'title')), count(*) AS n
FROM film_catalog GROUP BY ALL HAVING count(*) > 1
"""

CLEAN_CATALOG_SQL = """
SELECT belongs_to_collection, CAST(budget AS BIGINT) AS budget, genres, homepage, CAST(id AS BIGINT) AS id,
       imdb_id, original_language, original_title, overview, CAST(popularity AS DOUBLE) AS popularity,
       poster_path, production_companies, production_countries, CAST(release_date AS DATE) AS release_date,
       """ + _LENIENT.format(c="revenue") + """, """ + _LENIENT.format(c="runtime") + """,
       spoken_languages, status, tagline, title, coalesce(video = 'True', false) AS video,
       """ + _LENIENT.format(c="vote_average") + """,
       CAST(trunc(""" + _LENIENT.format(c="vote_count").replace(" AS vote_count", "") + """) AS BIGINT) AS vote_count
FROM film_catalog WHERE adult = 'False'
"""

CATALOG_ID_COLLISIONS_SQL = """
SELECT TRY_CAST(id AS BIGINT) AS movie_id, count(*) AS rows, count(DISTINCT id) AS id_texts,
       count(DISTINCT imdb_id) + max(CASE WHEN imdb_id IS NULL THEN 1 ELSE 0 END) AS imdb_ids,
       count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS titles
FROM film_catalog WHERE regexp_matches(id, '^-?[0-9]+$') AND TRY_CAST(id AS BIGINT) IS NOT NULL
GROUP BY 1 HAVING imdb_ids > 1 OR titles > 1
"""
