"""Shared helpers: sources, exactly-once sinks and running a stream to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.partitions import PART, join_same, part_of, replace_parts, staged, touched_parts
from marquee.sources.sql_tables import stream_source
from marquee.sources.tables import path_exists, table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A parquet table read as a stream with its stored schema."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    return stream_source(spark, path, schema, max_files_per_trigger)


def run_append(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append a stream to a parquet folder exactly once (file sink + commit log)."""
    q = (stream.writeStream.format("parquet").option("path", out_dir)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def run_upserts(aggregate: DataFrame, keys: list[str], out_dir: str, checkpoint: str, parts: int = 16) -> DataFrame:
    """Keep a streaming aggregate's result in a table, updated after every micro-batch; return the table.

    A micro-batch brings the groups it changed. They replace their earlier rows,
    and only the partitions that hold those are rewritten. A group's row states its full result, so a
    micro-batch repeated after a restart changes nothing.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        changed = staged(batch.withColumn(PART, part_of(parts, *keys)), "changed-groups")
        rows = changed
        if path_exists(batch.sparkSession, out_dir):
            stored = batch.sparkSession.read.schema(changed.schema).parquet(out_dir)
            others = join_same(stored.filter(F.col(PART).isin(touched_parts(changed))), changed.select(*keys), keys, "left_anti")
            rows = others.unionByName(changed)
        replace_parts(rows, out_dir)

    q = (aggregate.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return aggregate.sparkSession.read.schema(aggregate.withColumn(PART, F.lit(0)).schema).parquet(out_dir).drop(PART)
