"""A per-run folder under the cluster's shared checkpoint folder.

Sinks, stream checkpoints and lineage cuts must live on storage every executor
and the driver can reach, so the location comes from the session's
``spark.checkpoint.dir``.  Each run takes a fresh sub-folder and never removes
anything it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Whether Spark deletes the shuffle files of a query as soon as it has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error if none is configured."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    return d.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path for one run of a job (created lazily by writers)."""
    return f"{shared_dir(spark)}/marquee/{label}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for libraries that want a plain local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def checkpoint(df, spark: SparkSession):
    """Cut lineage by writing to the shared checkpoint folder (reliable checkpoint)."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def write_step(df, folder: str) -> None:
    """Write the rows as Parquet and free the shuffle files that this took.

    Later steps read the written rows. Without this, the shuffle files of every
    step stay on the executors' disks until the driver happens to collect its garbage.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        conf.set(FREE_SHUFFLES, before)


def stored(df, label: str):
    """The rows written once as Parquet in the run folder, and read back from there."""
    folder = run_dir(df.sparkSession, label)
    write_step(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
