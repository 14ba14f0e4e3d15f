"""Reconciling infobox films with the catalog, and the final film tables.

Infobox records are reduced to one row per film-database id before any join,
so the joins pair at most one infobox row with each catalog row.  A NULL id
matches a NULL id, as in the data frames the job was designed on; since all
NULL-id records collapse to one, that pairing stays linear.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.json_cells import string_value, value_of
from marquee.functions.literals import QUOTED
from marquee.functions.numbers import iso_date, lenient_double, strict_bigint
from marquee.operators.profiling import profile_columns, scatter_points
from marquee.operators.relational import (
    exclude_rows, join_nulls_matching, join_with_suffixes, left_join_fill, mismatch, prefer_unless,
)
from marquee.plans.catalog import catalog_table, clean_catalog_frame, non_adult
from marquee.operators.records import with_record
from marquee.plans.infobox import (
    clean_wiki_frame, field_text, first_movie_records, infobox_table, kept_flags, movie_records,
    normalised_movies, with_dates, with_durations, with_money,
)
from marquee.plans.ratings import rating_count_columns, ratings_table

# Infobox columns dropped after the join because the catalog's versions win.
WIKI_COLUMNS_SUPERSEDED = ("title_wiki", "release_date_wiki", "Language", "Production company(s)")
# (catalog column, infobox column): the catalog value unless it is 0.
FILL_FROM_INFOBOX = (("runtime", "running_time"), ("budget_kaggle", "budget_wiki"), ("revenue", "box_office"))
# Numbers that both sources give, and the infobox key of each.
INFOBOX_NUMBERS = {"runtime": "Running time", "budget": "Budget", "revenue": "Box office"}
# The film table's columns, in order, as named after the join.
MOVIES_COLUMNS = (
    "imdb_id", "id", "title_kaggle", "original_title", "tagline", "belongs_to_collection", "url", "imdb_link",
    "runtime", "budget_kaggle", "revenue", "release_date_kaggle", "popularity", "vote_average", "vote_count",
    "genres", "original_language", "overview", "spoken_languages", "Country", "production_companies",
    "production_countries", "Distributor", "Producer(s)", "Director", "Starring", "Cinematography", "Editor(s)",
    "Writer(s)", "Composer(s)", "Based on",
)
# Output names of the film table.
MOVIES_RENAMES = {
    "id": "kaggle_id", "title_kaggle": "title", "url": "wikipedia_url", "budget_kaggle": "budget",
    "release_date_kaggle": "release_date", "Country": "country", "Distributor": "distributor",
    "Producer(s)": "producers", "Director": "director", "Starring": "starring",
    "Cinematography": "cinematography", "Editor(s)": "editors", "Writer(s)": "writers",
    "Composer(s)": "composers", "Based on": "based_on",
}
# The notebook's sign of a wrong match: infobox date after, catalog date before.
OUTLIER_WIKI_AFTER = "1996-01-01"
OUTLIER_CATALOG_BEFORE = "1965-01-01"


# A list of flat objects, as Python writes it.
GENRE_OBJECT = rf"\{{{QUOTED}: (?:-?\d++|{QUOTED})(?:, {QUOTED}: (?:-?\d++|{QUOTED}))*+\}}"
GENRE_LIST = rf"\A\[{GENRE_OBJECT}(?:, {GENRE_OBJECT})*+\]\z"


def is_date_outlier(wiki_date: Column, catalog_date: Column) -> Column:
    return (wiki_date > F.lit(OUTLIER_WIKI_AFTER).cast("date")) & (catalog_date < F.lit(OUTLIER_CATALOG_BEFORE).cast("date"))


# ----------------------------------------------------------------------------
# Pairs of de-duplicated infobox records and non-adult catalog rows
# ----------------------------------------------------------------------------

def film_pairs(raw: DataFrame | None, catalog: DataFrame, normalised: DataFrame | None = None,
               wiki: DataFrame | None = None,
               fields: tuple[str, ...] = ("title", "release_date", "runtime", "budget", "revenue")) -> DataFrame:
    """``(ord, imdb_id, <infobox fields>, catalog_id, c_*)`` per record-catalog pair (NULL ids pair).

    ``wiki`` is the infobox side, one row per film with only the fields the
    caller needs (so the join never ships whole records); by default it is the
    normalised record ``rec``.  ``normalised`` may pass in
    ``normalised_movies(raw)`` when the caller has it.
    """
    if wiki is None:
        wiki = normalised if normalised is not None else normalised_movies(raw)
    cat = non_adult(catalog).select(
        F.col("imdb_id").alias("c_imdb_id"), F.col("id").alias("catalog_id"),
        *[F.col(c).alias(f"c_{c}") for c in fields])
    # Keep-first de-duplication leaves at most one infobox row with a NULL id.
    return join_nulls_matching(wiki, cat, "imdb_id", "c_imdb_id").drop("c_imdb_id")


def _pairs(spark: SparkSession, data_dir: str, **fields: Column) -> DataFrame:
    """Pairs carrying only ``fields``, computed from the normalised record before the join."""
    raw = infobox_table(spark, data_dir)
    wiki = normalised_movies(raw).select("ord", "imdb_id", *[c.alias(n) for n, c in fields.items()])
    return film_pairs(raw, catalog_table(spark, data_dir), wiki=wiki)


def _release_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with ``release_date_wiki``: the infobox release date, from the merged key
    (Released, Release Date, Original release, then Release date; first present wins)."""
    raw = infobox_table(spark, data_dir)
    norm = normalised_movies(raw)
    texts = norm.select("ord", "imdb_id", field_text(F.col("rec"), "Release date").alias("release_date_wiki"))
    return film_pairs(raw, catalog_table(spark, data_dir), wiki=with_dates(texts, ["release_date_wiki"]))


def title_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose titles differ exactly, or where either title is missing."""
    p = _pairs(spark, data_dir, title_wiki=string_value(value_of(F.col("rec"), "title")))
    out = p.select("ord", "imdb_id", "catalog_id", "title_wiki", F.col("c_title").alias("title_kaggle"))
    return out.filter(mismatch(F.col("title_wiki"), F.col("title_kaggle")))


def date_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs dated after 1996 by the infobox but before 1965 by the catalog."""
    p = _release_pairs(spark, data_dir).select(
        "ord", "imdb_id", "catalog_id", "release_date_wiki",
        iso_date(F.col("c_release_date")).alias("release_date_kaggle"))
    return p.filter(F.coalesce(is_date_outlier(F.col("release_date_wiki"), F.col("release_date_kaggle")), F.lit(False)))


def release_date_comparison_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter points comparing infobox and catalog release dates, for pairs that have both."""
    dates = _release_pairs(spark, data_dir).select(
        "release_date_wiki", iso_date(F.col("c_release_date")).alias("release_date_kaggle"))
    return dates.dropna().groupBy("release_date_wiki", "release_date_kaggle").agg(F.count(F.lit(1)).alias("n"))


def wiki_null_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs where the infobox gives no usable release date."""
    p = _release_pairs(spark, data_dir)
    return (p.filter(F.col("release_date_wiki").isNull())
            .select("ord", "imdb_id", "catalog_id", F.col("c_release_date").alias("release_date")))


def infobox_numbers(normalised: DataFrame, *also: Column) -> DataFrame:
    """``(ord, imdb_id, w_runtime, w_budget, w_revenue)`` of normalised records, and the columns ``also``."""
    texts = normalised.select("ord", "imdb_id", *[field_text(F.col("rec"), key).alias(f"w_{name}") for name, key in INFOBOX_NUMBERS.items()], *also)
    return with_durations(with_money(texts, ["w_budget", "w_revenue"]), ["w_runtime"])


def compared_numbers(wiki: DataFrame, catalog: DataFrame, kept: dict[str, Column], also: tuple[str, ...] = ()) -> DataFrame:
    """Pairs with both sources' runtime, budget and revenue, before choosing, and the catalog columns ``also``.

    ``wiki`` comes from ``infobox_numbers``, so only three doubles per film are shuffled; ``kept`` says which of them survive pruning.
    """
    parsed = film_pairs(None, catalog, wiki=wiki, fields=("runtime", "budget", "revenue", *also))
    return parsed.select(
        "ord", "imdb_id", "catalog_id", *[f"c_{c}" for c in also],
        *[F.when(kept[key], F.col(f"w_{name}")).alias(f"w_{name}") for name, key in INFOBOX_NUMBERS.items()],
        lenient_double(F.col("c_runtime")).alias("k_runtime"),
        strict_bigint(F.col("c_budget"), "budget", null_ok=False).cast("double").alias("k_budget"),
        lenient_double(F.col("c_revenue")).alias("k_revenue"),
    )


def valued_pairs(raw: DataFrame, catalog: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    norm = normalised_movies(raw)
    return compared_numbers(infobox_numbers(norm), catalog, kept_flags(raw, list(INFOBOX_NUMBERS.values())), also)


def reconciled(pairs: DataFrame, *also: str) -> DataFrame:
    """Per compared pair: runtime, budget and revenue from the catalog unless 0, then the infobox, where each comes from, and the columns ``also``."""
    cols = []
    for name in INFOBOX_NUMBERS:
        k, w = F.col(f"k_{name}"), F.col(f"w_{name}")
        val = prefer_unless(k, w, 0)
        src = F.when(val.isNull(), "none").when(k == 0, "infobox").otherwise("catalog")
        cols.append((val.alias(name), src.alias(f"{name}_source")))
    return pairs.select("ord", "imdb_id", "catalog_id", *[c[0] for c in cols], *[c[1] for c in cols], *also)


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair: runtime, budget and revenue from the catalog unless 0, then the infobox."""
    return reconciled(valued_pairs(infobox_table(spark, data_dir), catalog_table(spark, data_dir)))


def source_comparison_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter points comparing infobox and catalog runtime, budget and revenue."""
    v = valued_pairs(infobox_table(spark, data_dir), catalog_table(spark, data_dir))
    under = F.col("w_revenue").isNotNull() & (F.col("w_revenue") < F.lit(1e9))
    return scatter_points(v, {
        "runtime": (F.col("w_runtime"), F.col("k_runtime"), None),
        "budget": (F.col("w_budget"), F.col("k_budget"), None),
        "revenue": (F.col("w_revenue"), F.col("k_revenue"), None),
        "revenue_under_billion": (F.col("w_revenue"), F.col("k_revenue"), under),
    })


def genre_names(text: Column) -> Column:
    """The distinct names in a genre list such as ``[{'id': 18, 'name': 'Drama'}]``; NULL for any other text.

    A name stands in single quotes, or in double quotes if it holds an apostrophe.
    """
    quoted = F.regexp_extract_all(text, F.lit(rf"'name': ({QUOTED})"), 1)
    names = F.transform(quoted, lambda q: F.regexp_replace(F.substring(q, F.lit(2), F.length(q) - 2), r"\\(.)", "$1"))
    return F.when(text.rlike(GENRE_LIST), F.array_distinct(names))


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre and release year: films, their reconciled revenue, and their ratings.

    Catalog lines that repeat another exactly count once. Ratings are summed up
    per film before they meet the films.
    """
    films = valued_pairs(infobox_table(spark, data_dir), catalog_table(spark, data_dir).distinct(), ("genres", "release_date"))
    films = films.select(
        F.col("catalog_id").try_cast("bigint").alias("movie_id"),
        F.year(iso_date(F.col("c_release_date"))).alias("release_year"),
        F.coalesce(prefer_unless(F.col("k_revenue"), F.col("w_revenue"), 0), F.lit(0.0)).alias("revenue"),
        F.explode(genre_names(F.col("c_genres"))).alias("genre"))
    rated = ratings_table(spark, data_dir).groupBy("movie_id").agg(F.count("rating").alias("ratings"), F.sum("rating").alias("total"))
    n = F.coalesce(F.sum("ratings"), F.lit(0))
    return (films.join(rated, "movie_id", "left").groupBy("genre", "release_year")
            .agg(F.count(F.lit(1)).alias("films"), F.sum("revenue").alias("revenue"),
                 F.count_if(F.col("revenue") != 0).alias("revenue_films"), n.alias("ratings"),
                 F.try_divide(F.sum("total"), F.sum("ratings")).alias("mean_rating")))


def duplicate_imdb_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film ids occurring more than once among movie records or catalog rows."""
    movies = movie_records(infobox_table(spark, data_dir)).select("imdb_id")
    cat = catalog_table(spark, data_dir).select("imdb_id")

    def dupes(df: DataFrame, source: str) -> DataFrame:
        return (df.filter(F.col("imdb_id").isNotNull()).groupBy("imdb_id").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1).select(F.lit(source).alias("source"), "imdb_id", "n"))

    return dupes(movies, "infobox").unionByName(dupes(cat, "catalog"))


def null_id_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infobox and catalog films paired only because neither has a film-database id.

    The film pairing lets a NULL id match a NULL id, so the first infobox film
    without an id pairs with every non-adult catalog row without one, and each
    such pair becomes a film-table row worth reviewing.  Only the id-less rows
    of each side reach the join (the filter on the de-duplication key runs
    before its shuffle), and the join spreads the catalog rows over partitions.
    """
    firsts = first_movie_records(infobox_table(spark, data_dir)).filter(F.col("imdb_id").isNull())
    rec = F.col("rec")
    wiki = with_record(firsts, "record", "rec", ["ord", "imdb_id"]).select(
        "ord", "imdb_id", string_value(value_of(rec, "url")).alias("url"),
        string_value(value_of(rec, "title")).alias("title_wiki"))
    cat = non_adult(catalog_table(spark, data_dir)).filter(F.col("imdb_id").isNull()).select(
        F.col("imdb_id").alias("c_imdb_id"), F.col("id").alias("catalog_id"), F.col("title").alias("title_kaggle"))
    pairs = join_nulls_matching(wiki, cat, "imdb_id", "c_imdb_id")
    return pairs.select("ord", "url", "title_wiki", "catalog_id", "title_kaggle")


def catalog_films_without_infobox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-adult catalog rows with no infobox movie record for their id."""
    ids = movie_records(infobox_table(spark, data_dir)).select("imdb_id").filter(F.col("imdb_id").isNotNull()).distinct()
    cat = non_adult(catalog_table(spark, data_dir)).select("id", "imdb_id", "title")
    return cat.join(ids, "imdb_id", "left_anti").select("id", "imdb_id", "title")


def infobox_without_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-duplicated infobox movie records whose id matches no non-adult catalog row."""
    firsts = with_record(first_movie_records(infobox_table(spark, data_dir)), "record", "rec", ["ord", "imdb_id"])
    # The title is taken before the join, so the join ships no record text.
    titled = firsts.select("ord", "imdb_id", string_value(value_of(F.col("rec"), "title")).alias("title"))
    ids = non_adult(catalog_table(spark, data_dir)).select("imdb_id").filter(F.col("imdb_id").isNotNull()).distinct()
    return titled.join(ids, "imdb_id", "left_anti").select("ord", "imdb_id", "title")


# ----------------------------------------------------------------------------
# The film tables
# ----------------------------------------------------------------------------

def join_frames(raw: DataFrame, catalog: DataFrame, notebook: bool = False) -> DataFrame:
    """Cleaned infobox films inner-joined to the cleaned catalog on ``imdb_id``."""
    wiki = clean_wiki_frame(raw, strip_budget_footnotes=notebook)
    return join_with_suffixes(wiki, clean_catalog_frame(catalog), "imdb_id", ("_wiki", "_kaggle"))


def build_movies_frame(raw: DataFrame, catalog: DataFrame, notebook: bool = False) -> DataFrame:
    """The 31-column film table.

    The catalog wins on title, release date, language and production
    companies; runtime, budget and revenue come from the catalog unless it
    holds 0, then from the infobox.  The ``notebook`` variant also strips
    footnote marks from budgets and drops pairs whose dates conflict.
    """
    joined = join_frames(raw, catalog, notebook)
    if notebook:
        joined = exclude_rows(joined, is_date_outlier(F.col("release_date_wiki"), F.col("release_date_kaggle")))
    fills = {p: prefer_unless(F.col(p), F.col(f), 0).cast("double") for p, f in FILL_FROM_INFOBOX}
    missing = [c for c in MOVIES_COLUMNS if c not in joined.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return joined.select(*[fills.get(c, F.col(f"`{c}`")).alias(MOVIES_RENAMES.get(c, c)) for c in MOVIES_COLUMNS])


def add_rating_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ten zero-filled per-value rating counts per film, joined after aggregation."""
    counts = rating_count_columns(ratings, absent_as_zero=True)
    return left_join_fill(movies, counts, "kaggle_id", "movie_id", 0)


def join_wiki_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_frames(infobox_table(spark, data_dir), catalog_table(spark, data_dir))


def build_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_movies_frame(infobox_table(spark, data_dir), catalog_table(spark, data_dir))


def build_movies_notebook(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_movies_frame(infobox_table(spark, data_dir), catalog_table(spark, data_dir), notebook=True)


def movies_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the film table: its type and how many films still lack a value.

    Shows what reconciliation left empty, from one aggregate over the table.
    """
    return profile_columns(build_movies(spark, data_dir))


def movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    movies = build_movies(spark, data_dir)
    return add_rating_counts(movies, ratings_table(spark, data_dir))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return
# ----------------------------------------------------------------------------

def _sql_merged_release_text() -> str:
    from marquee.plans.infobox import _sql_has, _sql_text
    order = ("Released", "Release Date", "Original release")
    whens = " ".join(f"WHEN {_sql_has(k)} THEN {_sql_text(k)}" for k in order)
    return f"(CASE {whens} ELSE {_sql_text('Release date')} END)"


def _sql_pairs() -> str:
    from marquee.plans.infobox import FIRST_MOVIE_RECORDS_SQL
    return (f"({FIRST_MOVIE_RECORDS_SQL}) w JOIN (SELECT * FROM film_catalog WHERE adult = 'False') c "
            "ON w.imdb_id IS NOT DISTINCT FROM c.imdb_id")


def _sql_movie_ids() -> str:
    from marquee.plans.infobox import _SQL_IMDB_ID, _SQL_MOVIE
    return f"SELECT {_SQL_IMDB_ID} AS imdb_id FROM infobox_records WHERE {_SQL_MOVIE}"


DUPLICATE_IMDB_REPORT_SQL = f"""
SELECT 'infobox' AS source, imdb_id, count(*) AS n FROM ({_sql_movie_ids()}) WHERE imdb_id IS NOT NULL
GROUP BY imdb_id HAVING count(*) > 1
UNION ALL
SELECT 'catalog', imdb_id, count(*) FROM film_catalog WHERE imdb_id IS NOT NULL GROUP BY imdb_id HAVING count(*) > 1
"""

CATALOG_FILMS_WITHOUT_INFOBOX_SQL = f"""
SELECT id, imdb_id, title FROM film_catalog
WHERE adult = 'False' AND (imdb_id IS NULL OR imdb_id NOT IN (SELECT imdb_id FROM ({_sql_movie_ids()}) WHERE imdb_id IS NOT NULL))
"""


def _sql_infobox_without_catalog() -> str:
    from marquee.plans.infobox import FIRST_MOVIE_RECORDS_SQL
    return f"""
SELECT ord, imdb_id, CASE WHEN json_type(record, '$.title') = 'VARCHAR' THEN json_extract_string(record, '$.title') END AS title
FROM ({FIRST_MOVIE_RECORDS_SQL})
WHERE imdb_id IS NULL OR imdb_id NOT IN (SELECT imdb_id FROM film_catalog WHERE adult = 'False' AND imdb_id IS NOT NULL)
"""


INFOBOX_WITHOUT_CATALOG_SQL = _sql_infobox_without_catalog()


def _sql_null_id_pairs() -> str:
    from marquee.plans.infobox import FIRST_MOVIE_RECORDS_SQL
    return f"""
SELECT w.ord,
       CASE WHEN json_type(w.record, '$.url') = 'VARCHAR' THEN json_extract_string(w.record, '$.url') END AS url,
       CASE WHEN json_type(w.record, '$.title') = 'VARCHAR' THEN json_extract_string(w.record, '$.title') END AS title_wiki,
       c.id AS catalog_id, c.title AS title_kaggle
FROM ({FIRST_MOVIE_RECORDS_SQL}) w JOIN film_catalog c ON w.imdb_id IS NULL AND c.imdb_id IS NULL AND c.adult = 'False'
"""


NULL_ID_PAIRS_SQL = _sql_null_id_pairs()

TITLE_MISMATCHES_SQL = f"""
SELECT w.ord, w.imdb_id, c.id AS catalog_id,
       CASE WHEN json_type(w.record, '$.title') = 'VARCHAR' THEN json_extract_string(w.record, '$.title') END AS title_wiki,
       c.title AS title_kaggle
FROM {_sql_pairs()}
WHERE coalesce(title_wiki <> c.title, true)
"""


def _sql_release_pairs() -> str:
    from marquee.plans.infobox import _sql_date
    text = _sql_merged_release_text().replace("record", "w.record")
    return (f"SELECT w.ord, w.imdb_id, c.id AS catalog_id, {_sql_date(text)} AS release_date_wiki, "
            f"try_cast(c.release_date AS DATE) AS release_date_kaggle, c.release_date FROM {_sql_pairs()}")


WIKI_NULL_RELEASE_DATES_SQL = f"""
SELECT ord, imdb_id, catalog_id, release_date FROM ({_sql_release_pairs()}) WHERE release_date_wiki IS NULL
"""

DATE_OUTLIER_ROWS_SQL = f"""
SELECT ord, imdb_id, catalog_id, release_date_wiki, release_date_kaggle FROM ({_sql_release_pairs()})
WHERE release_date_wiki > DATE '{OUTLIER_WIKI_AFTER}' AND release_date_kaggle < DATE '{OUTLIER_CATALOG_BEFORE}'
"""
