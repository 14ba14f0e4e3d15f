"""Results written once to the cluster's shared folder and read back, so a lost executor costs no recomputation."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.workspace import write_step

#: Stands for a null document id inside the operators; such rows form one document that comes before all others.
NULL_ID = -(1 << 63)
#: Column that ``numbered`` adds. Rows that have it already are taken as numbered.
ROW_KEY = "corpus_row_key"


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``; a local session without that setting gets a temporary folder."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
        shared = tempfile.mkdtemp(prefix="marquee-")
        spark.conf.set("spark.checkpoint.dir", shared)
    return f"{shared.rstrip('/')}/marquee/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame as Parquet in the shared folder and return a reader of those files."""
    path = run_folder(df.sparkSession, label)
    write_step(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Results of the steps of one job. ``keep`` the last one, and the folders of the others go when the block ends.

    Only folders that this job wrote itself are removed.
    """

    def __init__(self):
        self.folders: list[tuple[SparkSession, str]] = []

    def saved(self, df: DataFrame, label: str) -> DataFrame:
        path = run_folder(df.sparkSession, label)
        self.folders.append((df.sparkSession, path))
        write_step(df, path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def keep(self, df: DataFrame, label: str) -> DataFrame:
        return saved(df, label)

    def __enter__(self) -> Steps:
        return self

    def __exit__(self, *error: object) -> None:
        for spark, folder in self.folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def has_own_ids(docs: DataFrame) -> bool:
    """Whether every row has a doc_id and none share one."""
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("n"))
    return ids.filter("n > 1 OR doc_id IS NULL").isEmpty()


def numbered(docs: DataFrame) -> DataFrame:
    """The rows with a ``corpus_row_key`` of their own that rises with doc_id.

    Where every row has a doc_id of its own, that is the key. Otherwise the rows
    are sorted and written once: a null doc_id comes first, and rows that share
    one are ordered by a hash of their text, equal ones by their place in the
    input, so they also spread over tasks.
    """
    if ROW_KEY in docs.columns:
        return docs
    if has_own_ids(docs):
        return docs.withColumn(ROW_KEY, F.col("doc_id").cast("long"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.monotonically_increasing_id().alias("place"))
    rows = rows.select(F.col("row.doc_id").cast("long").alias("id"), F.xxhash64(F.col("row.text").cast("string")).alias("content"), "place", "row")
    return saved(rows.orderBy("id", "content", "place").select(F.monotonically_increasing_id().alias(ROW_KEY), "row.*"), "numbered-rows")


def by_row(rows: DataFrame) -> DataFrame:
    """Numbered rows with their own key as doc_id."""
    return rows.withColumn("doc_id", F.col(ROW_KEY)).drop(ROW_KEY)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Just ``key`` (the document id, never null) and ``text``; other columns, whatever their names, stay out."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("key"), F.col("text").cast("string").alias("text"))


def keyed_rows(rows: DataFrame) -> DataFrame:
    """``key``, ``text`` and the whole row in the struct column ``row``, for numbered rows."""
    return rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")).select(
        F.col(f"row.{ROW_KEY}").alias("key"), F.col("row.text").cast("string").alias("text"), F.col("row").dropFields("text").alias("row")
    )


def doc_id(key: str = "key") -> Column:
    """The document id back from its never-null key."""
    return F.nullif(F.col(key), F.lit(NULL_ID)).alias("doc_id")
