"""Pairs of films that share much of their audience, by an exact set-similarity join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.similar_sets import LONGEST_LIST, similar_sets
from marquee.plans.ratings import ratings_table
from marquee.plans.recommendations import consecutive
from marquee.sources.workspace import stored

LEAST_AUDIENCE = 20
LEAST_PERCENT = 30


def shared_audiences(ratings: DataFrame, least_audience: int = LEAST_AUDIENCE, percent: int = LEAST_PERCENT) -> DataFrame:
    """Film pairs whose audiences overlap by at least ``percent`` of the accounts in either, with the exact overlap.

    An audience is the set of accounts that gave the film a rating. Films with
    a smaller audience than ``least_audience`` take no part. Accounts are
    numbered by their number of films, so very active ones hardly ever bring
    films together.
    """
    rated = ratings.filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("rating").isNotNull()).select("user_id", "movie_id").distinct()
    rated = stored(rated, "audiences")
    sizes = rated.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_audience)
    activity = stored(rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("films")), "activity")
    accounts = consecutive(activity.orderBy("films", "user_id").select("user_id"), "account")
    members = rated.join(sizes, "movie_id").join(accounts, "user_id").groupBy(F.col("movie_id").alias("name"), "n", F.floor(F.col("account") / LONGEST_LIST).cast("int").alias("part"))
    pairs = similar_sets(stored(members.agg(F.sort_array(F.collect_list("account")).alias("members")), "film-audiences"), percent)
    in_order = F.col("small") < F.col("large")
    return pairs.select(
        F.least("small", "large").alias("movie_id_a"), F.greatest("small", "large").alias("movie_id_b"),
        F.when(in_order, F.col("n_small")).otherwise(F.col("n_large")).alias("audience_a"), F.when(in_order, F.col("n_large")).otherwise(F.col("n_small")).alias("audience_b"),
        (F.col("shared") / (F.col("n_small") + F.col("n_large") - F.col("shared"))).alias("overlap_approx"))


def shared_audience_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films whose audiences overlap by 30 percent or more, for lists such as "viewers of this film also rated"."""
    return shared_audiences(ratings_table(spark, data_dir))


SHARED_AUDIENCES_SQL = """
WITH rated AS (SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id IS NOT NULL AND rating IS NOT NULL),
sizes AS (SELECT movie_id, count(*) AS n FROM rated GROUP BY movie_id HAVING count(*) >= 20),
shared AS (
  SELECT a.movie_id AS movie_id_a, b.movie_id AS movie_id_b, count(*) AS both_rated
  FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
  GROUP BY a.movie_id, b.movie_id)
SELECT movie_id_a, movie_id_b, a.n AS audience_a, b.n AS audience_b, both_rated / (a.n + b.n - both_rated) AS overlap_approx
FROM shared JOIN sizes a ON a.movie_id = movie_id_a JOIN sizes b ON b.movie_id = movie_id_b
WHERE 100 * both_rated >= 30 * (a.n + b.n - both_rated)
"""
