"""Estimated revenue of films for which neither source gives one."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numbers import iso_date, lenient_double
from marquee.plans.catalog import catalog_table
from marquee.plans.infobox import infobox_table
from marquee.plans.movies import reconciled, valued_pairs
from marquee.sources.workspace import stored

# Catalog columns that say something about a film's success.
HINTS = ("vote_count", "popularity", "vote_average", "release_date")


def _known(number: Column) -> Column:
    """The number if it is finite and above 0, else NULL."""
    return F.when((number > 0) & (number < F.lit(float("inf"))), number)


def _features() -> dict[str, Column]:
    """Logarithms of what is known of a film, 0 where it isn't, and a flag for each unknown."""
    known = {name: _known(F.col(name)) for name in ("budget", "runtime")}
    known |= {name: _known(lenient_double(F.col(f"c_{name}")) + 1) for name in ("vote_count", "popularity", "vote_average")}
    known["year"] = _known(F.year(iso_date(F.col("c_release_date"))).cast("double"))
    logs = {f"log_{name}": F.coalesce(F.log(value), F.lit(0.0)) for name, value in known.items()}
    return logs | {f"no_{name}": value.isNull().cast("double") for name, value in known.items()}


def estimate_revenue(infobox: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(ord, imdb_id, catalog_id, budget, revenue_estimated)`` of film pairs without a revenue in either source.

    Revenue grows with budget, votes and so on by factors, not by amounts, so a
    linear model of the logarithms is fitted to all films with known revenue.
    An estimate is at most ten times the highest known revenue and at least a
    tenth of the lowest. It is NULL if no film has a known revenue.
    """
    pairs = reconciled(valued_pairs(infobox, catalog, HINTS), *[f"c_{c}" for c in HINTS])
    features = _features()
    films = stored(pairs.select("ord", "imdb_id", "catalog_id", "budget", "revenue", *[value.alias(name) for name, value in features.items()]), "films-with-hints")
    unknown = films.filter(F.col("revenue").isNull() | (F.col("revenue") == 0))
    known = films.withColumn("label", F.log(_known(F.col("revenue")))).filter("label IS NOT NULL")
    low, high = known.agg(F.min("label"), F.max("label")).first()
    columns = ("ord", "imdb_id", "catalog_id", "budget")
    if low is None:
        return unknown.select(*columns, F.lit(None).cast("double").alias("revenue_estimated"))
    vectors = VectorAssembler(inputCols=list(features), outputCol="features")
    model = LinearRegression(regParam=1e-6, solver="normal").fit(vectors.transform(known))
    tenfold = F.log(F.lit(10.0))
    estimate = F.exp(F.greatest(F.lit(low) - tenfold, F.least(F.lit(high) + tenfold, F.col("prediction"))))
    return model.transform(vectors.transform(unknown)).select(*columns, estimate.alias("revenue_estimated"))


def estimate_missing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue estimates for film pairs that lack one, learned from all others."""
    return estimate_revenue(infobox_table(spark, data_dir), catalog_table(spark, data_dir))
