"""Ratings read as a stream: exactly-once append and running counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numbers import epoch_to_timestamp
from marquee.sources.workspace import run_dir
from marquee.streaming.common import run_append, run_upserts, table_stream


def _dirs(spark: SparkSession, label: str, out_dir: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = run_dir(spark, label) if out_dir is None or checkpoint is None else None
    return out_dir or f"{base}/table", checkpoint or f"{base}/checkpoint"


def stream_ratings_load(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the ratings to a parquet table exactly once; return the table."""
    out_dir, checkpoint = _dirs(spark, "ratings-stream-load", out_dir, checkpoint)
    run_append(table_stream(spark, data_dir, "ratings", max_files_per_trigger), out_dir, checkpoint)
    return spark.read.parquet(out_dir)


def stream_rating_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-film, per-value counts of ratings by a known user."""
    out_dir, checkpoint = _dirs(spark, "rating-counts-stream", out_dir, checkpoint)
    s = table_stream(spark, data_dir, "ratings", max_files_per_trigger)
    counts = (s.filter(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())
              .groupBy("movie_id", "rating").agg(F.count("user_id").alias("n")))
    return run_upserts(counts, ["movie_id", "rating"], out_dir, checkpoint)


def stream_daily_rating_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of ratings per UTC day of rating time; late rows are never dropped."""
    out_dir, checkpoint = _dirs(spark, "daily-ratings-stream", out_dir, checkpoint)
    s = table_stream(spark, data_dir, "ratings", max_files_per_trigger)
    day = F.to_date(epoch_to_timestamp(F.col("unix_ts")))
    counts = s.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return run_upserts(counts, ["day"], out_dir, checkpoint)
