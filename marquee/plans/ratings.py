"""The ratings table: counts, statistics and sketches per film and over time.

Ratings are by far the largest input and are skewed (one film can hold a
large share of rows), so every job here reduces with map-side partial
aggregation before any shuffle and never gathers a film's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.numbers import epoch_to_timestamp, is_integer_text
from marquee.operators.approx import approx_distinct, approx_group_quantile, approx_quantiles, heavy_hitters
from marquee.operators.counts import group_count, pivot_counts
from marquee.operators.profiling import describe_numeric, histogram
from marquee.plans.catalog import catalog_table, non_adult
from marquee.functions.numbers import strict_bigint
from marquee.sources.tables import read_table

# The rating scale: 0.5 to 5.0 in steps of 0.5.
RATING_VALUES = tuple(i / 2 for i in range(1, 11))
RATING_PREFIX = "rating_"


def ratings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def rating_count_columns(ratings: DataFrame, absent_as_zero: bool) -> DataFrame:
    """One row per film with ten per-value counts of ratings by a known user."""
    return pivot_counts(ratings, "movie_id", "rating", "user_id", RATING_VALUES, RATING_PREFIX, absent_as_zero)


def ratings_with_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ratings_table(spark, data_dir)
    return r.select("user_id", "movie_id", "rating", epoch_to_timestamp(F.col("unix_ts")).alias("rated_at"))


def rating_counts_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per (film, value) by a known user, in long form."""
    return group_count(ratings_table(spark, data_dir), ["movie_id", "rating"], "user_id")


def rating_counts_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per film, one count column per rating value; absent pairs NULL."""
    return rating_count_columns(ratings_table(spark, data_dir), absent_as_zero=False)


def catalog_films(catalog: DataFrame) -> DataFrame:
    """Distinct integer ids of non-adult catalog rows; fails on non-integer id text."""
    return non_adult(catalog).select(strict_bigint(F.col("id"), "id").alias("movie_id")).distinct()


def film_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled per-value rating counts for every non-adult catalog film.

    Ratings are reduced to one row per film before the join, so the join
    moves film-count rows, not rating rows.
    """
    films = catalog_films(catalog_table(spark, data_dir)).filter(F.col("movie_id").isNotNull())
    counts = rating_count_columns(ratings_table(spark, data_dir), absent_as_zero=True)
    cols = [c for c in counts.columns if c != "movie_id"]
    joined = films.join(counts, "movie_id", "left")
    return joined.select("movie_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_numeric(ratings_table(spark, data_dir), "rating")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(ratings_table(spark, data_dir), "rating", bins=10)


def film_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: ratings, mean, distinct raters, first and last rating times."""
    r = ratings_table(spark, data_dir)
    return (r.groupBy("movie_id").agg(
        F.count("rating").alias("n"), F.avg("rating").alias("mean_rating"),
        F.count_distinct("user_id").alias("raters"),
        F.min("unix_ts").alias("lo"), F.max("unix_ts").alias("hi"))
        .select("movie_id", "n", "mean_rating", "raters",
                epoch_to_timestamp(F.col("lo")).alias("first_rated"),
                epoch_to_timestamp(F.col("hi")).alias("last_rated")))


def monthly_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings and mean rating per calendar month (UTC) of rating time."""
    r = ratings_table(spark, data_dir)
    month = F.trunc(F.to_date(epoch_to_timestamp(F.col("unix_ts"))), "month")
    return r.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean_rating"))


def dedupe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings without exact repeated rows (NULL equal to NULL)."""
    return ratings_table(spark, data_dir).distinct()


def most_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten films with the most rating rows; ties go to the smaller id.

    The top ten is taken per task and merged (``TakeOrderedAndProject``); the
    rank window then runs over at most ten rows.
    """
    counts = ratings_table(spark, data_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("movie_id").asc()).limit(10)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("movie_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "movie_id", "n")


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated film ids missing from the catalog, with their number of ratings."""
    cat = catalog_table(spark, data_dir)
    ids = cat.filter(is_integer_text(F.col("id"))).select(F.col("id").try_cast("bigint").alias("movie_id"))
    counts = ratings_table(spark, data_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(ids, "movie_id", "left_anti")


def repeated_user_film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that rated the same film more than once, with their rows and distinct values.

    Exact repeated rows (a chunk exported twice) and re-ratings with another
    value both show here; ``values`` tells them apart.  Grouping is by
    (account, film), so a hot film or account is spread over many groups.
    """
    r = ratings_table(spark, data_dir).filter(F.col("user_id").isNotNull())
    return (r.groupBy("user_id", "movie_id")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("rating").alias("values"))
            .filter(F.col("n") > 1))


def user_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: rating rows, distinct films rated, and the first and last rating times.

    Sizes accounts before per-user work; the distinct count shuffles on
    (account, film) first, so a very active account is spread over many tasks.
    """
    r = ratings_table(spark, data_dir).filter(F.col("user_id").isNotNull())
    return (r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("movie_id").alias("films"),
        F.min("unix_ts").alias("lo"), F.max("unix_ts").alias("hi"))
        .select("user_id", "n", "films", epoch_to_timestamp(F.col("lo")).alias("first_rated"),
                epoch_to_timestamp(F.col("hi")).alias("last_rated")))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of all ratings within a rank error of 1%."""
    return approx_quantiles(ratings_table(spark, data_dir), "rating", (0.25, 0.5, 0.75), 0.01, ("p25", "p50", "p75"))


def approx_film_median_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: exact rating count and median rating within a rank error of 1%."""
    return approx_group_quantile(ratings_table(spark, data_dir), "movie_id", "rating", 0.5, 0.01,
                                 out="median_approx", count_out="n")


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film: estimated distinct raters (HyperLogLog, about 2% relative error)."""
    out = approx_distinct(ratings_table(spark, data_dir), "movie_id", "user_id", 0.02, out="raters_approx")
    return out.select("movie_id", F.col("raters_approx").cast("bigint"))


def approx_most_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films holding at least 1% of all rating rows, with their row counts."""
    return heavy_hitters(ratings_table(spark, data_dir), "movie_id", 0.01)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return
# ----------------------------------------------------------------------------

_EPOCH = "(TIMESTAMP '1970-01-01 00:00:00' + to_seconds({c}))"

RATINGS_WITH_TIMESTAMPS_SQL = (
    "SELECT user_id, movie_id, rating, " + _EPOCH.format(c="unix_ts") + " AS rated_at FROM ratings")

RATING_COUNTS_BY_VALUE_SQL = """
SELECT movie_id, rating, count(user_id) AS n FROM ratings
WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id, rating
"""

_VALUE_COLS = ", ".join(
    f"CASE WHEN count_if(rating = {v}) > 0 THEN count(user_id) FILTER (WHERE rating = {v}) END AS rating_{str(v).replace('.', '_')}"
    for v in RATING_VALUES)

RATING_COUNTS_PIVOT_SQL = (
    "SELECT movie_id, " + _VALUE_COLS + " FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY movie_id")

FILM_RATING_COUNTS_SQL = """
WITH films AS (SELECT DISTINCT CAST(id AS BIGINT) AS movie_id FROM film_catalog WHERE adult = 'False'),
     counts AS (SELECT movie_id, """ + ", ".join(
    f"count(user_id) FILTER (WHERE rating = {v}) AS rating_{str(v).replace('.', '_')}" for v in RATING_VALUES) + """
                FROM ratings GROUP BY movie_id)
SELECT f.movie_id, """ + ", ".join(
    f"coalesce(c.rating_{str(v).replace('.', '_')}, 0) AS rating_{str(v).replace('.', '_')}" for v in RATING_VALUES) + """
FROM films f LEFT JOIN counts c ON f.movie_id = c.movie_id
"""

DESCRIBE_RATINGS_SQL = """
SELECT count(rating) AS count, avg(rating) AS mean, stddev_samp(rating) AS std, min(rating) AS min,
       quantile_cont(rating, 0.25) AS p25, quantile_cont(rating, 0.5) AS p50, quantile_cont(rating, 0.75) AS p75,
       max(rating) AS max
FROM ratings
"""

FILM_RATING_SUMMARY_SQL = """
SELECT movie_id, count(rating) AS n, avg(rating) AS mean_rating, count(DISTINCT user_id) AS raters,
       """ + _EPOCH.format(c="min(unix_ts)") + """ AS first_rated, """ + _EPOCH.format(c="max(unix_ts)") + """ AS last_rated
FROM ratings GROUP BY movie_id
"""

MONTHLY_RATING_COUNTS_SQL = """
SELECT CAST(date_trunc('month', """ + _EPOCH.format(c="unix_ts") + """) AS DATE) AS month,
       count(*) AS n, avg(rating) AS mean_rating
FROM ratings GROUP BY 1
"""

DISTINCT_RATINGS_SQL = "SELECT DISTINCT user_id, movie_id, rating, unix_ts FROM ratings"

MOST_RATED_FILMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, movie_id) AS INTEGER) AS rank, movie_id, n
FROM (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id)
ORDER BY n DESC, movie_id LIMIT 10
"""

ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS n FROM ratings
WHERE movie_id NOT IN (SELECT CAST(id AS BIGINT) FROM film_catalog WHERE regexp_full_match(id, '-?[0-9]+'))
GROUP BY movie_id
"""

REPEATED_USER_FILM_RATINGS_SQL = """
SELECT user_id, movie_id, count(*) AS n, count(DISTINCT rating) AS "values" FROM ratings
WHERE user_id IS NOT NULL GROUP BY user_id, movie_id HAVING count(*) > 1
"""

USER_RATING_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS films,
       """ + _EPOCH.format(c="min(unix_ts)") + """ AS first_rated, """ + _EPOCH.format(c="max(unix_ts)") + """ AS last_rated
FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id
"""

RATING_HISTOGRAM_SQL = """
WITH b AS (SELECT CASE WHEN min(rating) = max(rating) THEN min(rating) - 0.5 ELSE min(rating) END AS lo,
                  CASE WHEN min(rating) = max(rating) THEN max(rating) + 0.5 ELSE max(rating) END AS hi,
                  count(rating) AS k FROM ratings),
     bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * ((hi - lo) / 10) AS lower, lo + i * ((hi - lo) / 10) AS upper, hi
              FROM b, range(1, 11) t(i) WHERE k > 0)
SELECT bin, lower, upper,
       (SELECT count(*) FROM ratings r WHERE r.rating >= lower AND (r.rating < upper OR (bin = 10 AND r.rating <= hi))) AS n
FROM bins
"""
