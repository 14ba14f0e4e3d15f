"""A stored table of reconciled films that takes in new scrapes without being built anew.

Two Parquet tables lie in one folder, both partitioned by a hash of the film:
``films`` holds the numbers of each film's first infobox record, ``movies`` the
reconciled pairs. A refresh parses only the new records, finds the films that
they change, and rewrites the partitions that hold those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.json_cells import present_value, value_of
from marquee.plans.catalog import catalog_table
from marquee.plans.infobox import MAX_NULL_SHARE, infobox_table, normalised_movies
from marquee.plans.movies import INFOBOX_NUMBERS, compared_numbers, infobox_numbers, reconciled
from marquee.sources.partitions import join_same, part_of, replace_parts, staged, touched_parts
from marquee.sources.tables import path_exists
from marquee.sources.workspace import run_dir

# Scrapes from this time on are taken as new.
NEW_SINCE = "2019-09-01T00:00:00Z"


class StoredMovies:
    """The reconciled films in ``folder``, spread over ``parts`` partitions. Both tables must be made with the same number."""

    def __init__(self, spark: SparkSession, folder: str, parts: int = 64):
        self.spark, self.folder, self.parts = spark, folder, parts

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table}")

    def _films(self, infobox: DataFrame) -> DataFrame:
        """The first record of each film: its numbers, and which of them its infobox mentions at all."""
        mentions = [present_value(value_of(F.col("rec"), key)).alias(f"has_{name}") for name, key in INFOBOX_NUMBERS.items()]
        return infobox_numbers(normalised_movies(infobox), *mentions).withColumn("part", part_of(self.parts, "imdb_id"))

    @staticmethod
    def _kept(films: DataFrame) -> dict[str, bool]:
        """Which infobox keys enough films mention for their values to count."""
        counts = films.agg(F.count(F.lit(1)).alias("films"), *[F.count_if(f"has_{name}").alias(name) for name in INFOBOX_NUMBERS]).first()
        return {key: counts["films"] - counts[name] < MAX_NULL_SHARE * counts["films"] for name, key in INFOBOX_NUMBERS.items()}

    def _pairs(self, films: DataFrame, catalog: DataFrame, kept: dict[str, bool]) -> DataFrame:
        # Films without an id all pair with each other, so their rows are dealt out by catalog id.
        return reconciled(compared_numbers(films, catalog, {key: F.lit(keep) for key, keep in kept.items()})).withColumn("part", part_of(self.parts, F.coalesce("imdb_id", "catalog_id")))

    def create(self, infobox: DataFrame, catalog: DataFrame) -> None:
        """Store the films of ``infobox`` reconciled with the catalog. The folder must not hold a table yet."""
        if path_exists(self.spark, f"{self.folder}/films"):
            raise FileExistsError(f"{self.folder} holds a film table already")
        films = staged(self._films(infobox), "films")
        movies = self._pairs(films, catalog, self._kept(films)).withColumns({"change": F.lit("inserted"), "refresh": F.lit("")})
        movies.repartition("part").write.partitionBy("part").parquet(f"{self.folder}/movies")
        films.repartition("part").write.partitionBy("part").parquet(f"{self.folder}/films")

    def refresh(self, infobox: DataFrame, catalog: DataFrame) -> DataFrame:
        """Take in more infobox records; return the table with what the refresh did to each row in ``change``.

        A film's record with the lowest ``ord`` counts, whenever it arrives, so
        records may come twice or late. ``change`` is ``unchanged``, ``updated`` (the pair was stored with other values) or ``inserted``.
        The catalog must be the stored one. If so many new films lack a value that its column is now
        pruned, or the reverse, all films are reconciled again. The films are written last: a refresh that
        broke off is completed by running it again.
        """
        stored = self._read("films")
        known = stored.select("imdb_id", F.col("ord").alias("stored_ord"))
        incoming = join_same(self._films(infobox), known, ["imdb_id"], "left")
        changed = staged(incoming.filter("stored_ord IS NULL OR ord < stored_ord").drop("stored_ord"), "changed-films")
        run = run_dir(self.spark, "refresh").rsplit("-", 1)[1]
        if not changed.isEmpty():
            others = join_same(stored, changed.select("imdb_id"), ["imdb_id"], "left_anti")
            films = others.unionByName(changed)
            before, after = self._kept(stored), self._kept(films)
            self._update_movies(changed if before == after else films, catalog, after, run)
            touched = touched_parts(changed)
            replace_parts(films.filter(F.col("part").isin(touched)), f"{self.folder}/films")
        change = F.when(F.col("refresh") == run, F.col("change")).otherwise("unchanged")
        return self._read("movies").withColumn("change", change).drop("part", "refresh")

    def _update_movies(self, films: DataFrame, catalog: DataFrame, kept: dict[str, bool], run: str) -> None:
        """Replace the pairs of ``films`` in the stored table."""
        stored = self._read("movies").drop("change", "refresh")
        ids = films.select("imdb_id")
        earlier = join_same(stored, ids, ["imdb_id"], "left_semi")
        values = [c for c in stored.columns if c != "part"]
        new = self._pairs(films, catalog, kept)
        new = join_same(new, earlier.select(values).distinct().withColumn("same", F.lit(True)), values, "left")
        new = join_same(new, earlier.select("imdb_id", "catalog_id").distinct().withColumn("paired", F.lit(True)), ["imdb_id", "catalog_id"], "left")
        change = F.when(F.col("same"), "unchanged").when(F.col("paired"), "updated").otherwise("inserted")
        new = staged(new.withColumn("change", change).drop("same", "paired"), "changed-movies")
        touched = touched_parts(new)
        others = join_same(stored.filter(F.col("part").isin(touched)), ids, ["imdb_id"], "left_anti").withColumn("change", F.lit("unchanged"))
        replace_parts(others.unionByName(new).withColumn("refresh", F.lit(run)), f"{self.folder}/movies")


def refresh_movies(spark: SparkSession, data_dir: str, folder: str | None = None, since: str = NEW_SINCE) -> DataFrame:
    """Store the films scraped before ``since``, then bring in the later scrapes.

    If ``folder`` holds the table of an earlier run, only the refresh takes place.
    """
    infobox, catalog = infobox_table(spark, data_dir), catalog_table(spark, data_dir)
    earlier = F.coalesce(F.col("scraped_at") < F.lit(since).cast("timestamp"), F.lit(False))
    movies = StoredMovies(spark, folder or run_dir(spark, "movies-table"))
    if not path_exists(spark, f"{movies.folder}/films"):
        movies.create(infobox.filter(earlier), catalog)
    return movies.refresh(infobox.filter(~earlier), catalog)
