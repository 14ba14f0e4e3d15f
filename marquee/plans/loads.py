"""Loading the film tables: CSV round trip, SQL tables and the ETL entry point.

SQL targets are any JDBC URL.  When none is given, a job creates a fresh
database in the session's own SQL catalog, with its rows in a run folder under
the shared checkpoint folder, so it works on any cluster.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numbers import strict_bigint, strict_double
from marquee.plans.catalog import catalog_table, clean_catalog_frame
from marquee.plans.movies import add_rating_counts, build_movies_frame
from marquee.plans.ratings import ratings_table
from marquee.sources.csv_files import read_csv_table, write_csv_table
from marquee.sources.json_records import read_json_texts
from marquee.sources.sql_tables import (
    SqlTarget, bulk_load, catalog_database, count_rows, read_table, resumable_load, write_table,
)
from marquee.sources.tables import read_table as read_parquet_table
from marquee.sources.tables import require_paths, table_path
from marquee.sources.workspace import checkpoint, run_dir, shared_dir

INPUT_TABLES = ("infobox_records", "film_catalog", "ratings")
# Ratings are read back from SQL in ranges of rating time: one account or
# film may hold a large share of the rows, a single second does not.
RATINGS_SPLIT_COLUMN = "unix_ts"
RATINGS_COLUMNS = {"user_id": strict_bigint, "movie_id": strict_bigint, "rating": strict_double, "unix_ts": strict_bigint}


def _target(spark: SparkSession, target: SqlTarget | None, table: str) -> SqlTarget:
    return target if target is not None else SqlTarget(catalog_database(spark), table)


def catalog_csv_roundtrip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the catalog to a CSV folder with a header and read it back as text."""
    cat = catalog_table(spark, data_dir)
    folder = folder or run_dir(spark, "catalog-csv")
    write_csv_table(cat, folder)
    return read_csv_table(spark, folder, columns=cat.columns)


def load_catalog_table(spark: SparkSession, data_dir: str, target: SqlTarget | None = None,
                       mode: str = "replace") -> DataFrame:
    """Write the cleaned catalog to a SQL table (``fail`` or ``replace``) and read it back."""
    if mode not in ("fail", "replace"):
        raise ValueError("mode must be 'fail' or 'replace'")
    target = _target(spark, target, "catalog")
    write_table(clean_catalog_frame(catalog_table(spark, data_dir)), target, mode)
    return read_table(spark, target)


def load_ratings(spark: SparkSession, data_dir: str, target: SqlTarget, mode: str = "replace") -> int:
    """Bulk-load the ratings (``replace`` or ``append``); returns the rows loaded."""
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    return bulk_load(ratings_table(spark, data_dir), target, mode)


def load_ratings_table(spark: SparkSession, data_dir: str, target: SqlTarget | None = None,
                       mode: str = "replace") -> DataFrame:
    """Bulk-load the ratings into a SQL table and read the table back."""
    target = _target(spark, target, "ratings")
    loaded = load_ratings(spark, data_dir, target, mode)
    logging.getLogger(__name__).info("loaded %d ratings rows into %s", loaded, target.table)
    return read_table(spark, target, RATINGS_SPLIT_COLUMN)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ratings from CSV files with a header; a field that is no number of its column's type fails the job."""
    texts = read_csv_table(spark, path, columns=list(RATINGS_COLUMNS), multiline=False)
    return texts.select(*[convert(F.col(name), name).alias(name) for name, convert in RATINGS_COLUMNS.items()])


def load_ratings_csv(spark: SparkSession, folder: str, target: SqlTarget | None = None, mode: str = "replace") -> DataFrame:
    """Bulk-load a folder of ratings CSV files into a SQL table (``replace`` or ``append``) and read the table back."""
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    require_paths(spark, {"ratings": folder})
    target = _target(spark, target, "ratings")
    loaded = bulk_load(read_ratings_csv(spark, folder), target, mode)
    logging.getLogger(__name__).info("loaded %d ratings rows into %s", loaded, target.table)
    return read_table(spark, target, RATINGS_SPLIT_COLUMN)


def resume_ratings_load(spark: SparkSession, data_dir: str, target: SqlTarget | None = None,
                        state_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the ratings exactly once, resumable after any stop; read the table back.

    Rerunning with the same ``target`` continues an interrupted load, adds
    files that have come since, and adds nothing otherwise.  The progress lies
    in ``state_dir``, by default a folder named after the target; when the
    table is dropped, use a new one.  For a large
    folder of files, ``max_files_per_trigger`` bounds each committed batch.
    """
    target = _target(spark, target, "ratings")
    if state_dir is None:
        name = hashlib.sha256(f"{target.url} {target.table}".encode()).hexdigest()[:16]
        state_dir = f"{shared_dir(spark)}/marquee/ratings-load-{name}"
    source = table_path(data_dir, "ratings")
    schema = read_parquet_table(spark, data_dir, "ratings").schema
    resumable_load(spark, source, schema, target, state_dir, max_files_per_trigger)
    return read_table(spark, target, RATINGS_SPLIT_COLUMN)


def run_etl(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Read the three inputs, build and load the film tables and the ratings.

    Every input is checked before anything is written.  Tables ``movies``,
    ``movies_with_ratings`` and ``ratings`` are replaced; the output lists each
    table with its row count as read back.
    """
    paths = {name: table_path(data_dir, name) for name in INPUT_TABLES}
    require_paths(spark, paths)
    url = url or catalog_database(spark, "etl")
    targets = _load_film_tables(spark, *[read_parquet_table(spark, data_dir, name) for name in INPUT_TABLES], url)
    parts = [count_rows(spark, t).select(F.lit(name).alias("table_name"), "rows") for name, t in targets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def etl_from_files(spark: SparkSession, infobox_json: str, catalog_csv: str, ratings_csv: str,
                   url: str | None = None, infobox_lines: bool = False) -> DataFrame:
    """The same load from JSON files of infoboxes and CSV exports of catalog and ratings.

    Returns table ``movies_with_ratings`` as read back. Infobox files are JSON
    arrays, or JSON Lines with ``infobox_lines``; many tasks can read either.
    Infoboxes count in the order of file name and place in the file.
    """
    require_paths(spark, dict(zip(INPUT_TABLES, (infobox_json, catalog_csv, ratings_csv))))
    infobox = read_json_texts(spark, infobox_json, infobox_lines).withColumn("scraped_at", F.lit(None).cast("timestamp"))
    catalog = read_csv_table(spark, catalog_csv)
    targets = _load_film_tables(spark, infobox, catalog, read_ratings_csv(spark, ratings_csv), url or catalog_database(spark, "etl"))
    return read_table(spark, targets["movies_with_ratings"])


def _load_film_tables(spark: SparkSession, infobox: DataFrame, catalog: DataFrame, ratings: DataFrame,
                      url: str) -> dict[str, SqlTarget]:
    """Replace the two film tables and the ratings table in the database."""
    # The film table is checkpointed to the shared folder: both SQL tables are
    # written from it, so the cleaning runs once and a lost executor does not
    # send the job back to the raw records.
    movies = checkpoint(build_movies_frame(infobox, catalog), spark)
    targets = {name: SqlTarget(url, name) for name in ("movies", "movies_with_ratings", "ratings")}
    write_table(movies, targets["movies"], "replace")
    write_table(add_rating_counts(movies, ratings), targets["movies_with_ratings"], "replace")
    bulk_load(ratings, targets["ratings"], "replace")
    return targets
