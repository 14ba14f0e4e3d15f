"""Infobox records read as a stream: screening and keep-first de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.records import with_record
from marquee.plans.infobox import imdb_id, is_movie
from marquee.streaming.common import run_append, run_upserts, table_stream
from marquee.streaming.ratings import _dirs


def movie_record_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    raw = table_stream(spark, data_dir, "infobox_records", max_files_per_trigger)
    parsed = with_record(raw, "record", "rec", ["ord", "scraped_at", "record"])
    return (parsed.filter(is_movie(F.col("rec")))
            .select("ord", "scraped_at", "record", imdb_id(F.col("rec")).alias("imdb_id")))


def stream_movie_records(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append screened movie records with their film id, each exactly once."""
    out_dir, checkpoint = _dirs(spark, "movie-records-stream", out_dir, checkpoint)
    run_append(movie_record_stream(spark, data_dir, max_files_per_trigger), out_dir, checkpoint)
    return spark.read.parquet(out_dir)


def stream_infobox_dedupe(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lowest-``ord`` movie record per film id, replaced whenever a lower ord arrives.

    State is one row per film id (NULL ids form one group) in the checkpoint;
    arrival order and scrape time never decide which record is kept.
    """
    out_dir, checkpoint = _dirs(spark, "infobox-dedupe-stream", out_dir, checkpoint)
    movies = movie_record_stream(spark, data_dir, max_files_per_trigger)
    firsts = movies.groupBy("imdb_id").agg(F.min(F.struct("ord", "scraped_at")).alias("first"))
    return run_upserts(firsts, ["imdb_id"], out_dir, checkpoint).select("first.ord", "imdb_id", "first.scraped_at")
