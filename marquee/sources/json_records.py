"""Irregular JSON records from files, as text or as ``(ord, rec MAP<STRING, VARIANT>)``.

``ord`` is the place of a record in the input, packed into a sortable struct,
so that "first" follows source order.

A JSON array is read like any large text file, in splits, however long it is. It is cut at
every closing brace. Which pieces start inside a string, and how deep in
nested objects each one is, follows from running totals of quotes and
braces. Pieces up to the next brace that closes an item of the array make up a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.records import with_record
from marquee.sources.workspace import run_dir

# What stands before an object in an array: commas, brackets, white space and items that are no objects.
BEFORE_OBJECT = r'\A(?:[^"{]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+'


def _running(pieces: DataFrame, amount: Column, out: str) -> DataFrame:
    """Add the total of ``amount`` over all earlier pieces of the file.

    Each split sums up its own pieces; one row per split carries the totals on.
    """
    splits = pieces.groupBy("file", "split").agg(F.sum(amount).alias("total"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file", "split", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    before = Window.partitionBy("file", "split").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    joined = pieces.join(F.broadcast(starts), ["file", "split"])
    return joined.withColumn(out, F.col("start") + F.coalesce(F.sum(amount).over(before), F.lit(0))).drop("start")


def _count(text: Column, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(mark), F.lit("")))


def read_json_array(spark: SparkSession, path: str) -> DataFrame:
    """``(ord, record)``: the text of every object in files that each hold one JSON array of objects.

    Other items of an array are left out. A file may be far larger than a task's memory, a record may not.
    """
    pieces = spark.read.text(path, lineSep="}").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"), "value")
    # Between quotes, text is by turns outside and inside of strings.
    turns = F.split(F.regexp_replace("value", r"(?s)\\.", ""), '"')
    sides = [F.array_join(F.filter(turns, turn), "") for turn in (lambda _, i: i % 2 == 0, lambda _, i: i % 2 == 1)]
    marked = pieces.select("*", (F.size(turns) - 1).alias("quotes"), *[_count(text, "{").alias(name) for text, name in zip(sides, ("opened", "opened_if_inside"))])
    folder = run_dir(spark, "json-pieces")
    marked.write.parquet(folder)

    placed = _running(spark.read.schema(marked.schema).parquet(folder), F.col("quotes"), "quotes_before")
    inside = F.col("quotes_before") % 2 == 1
    opened = F.when(inside, F.col("opened_if_inside")).otherwise(F.col("opened"))
    closes = ((F.col("quotes_before") + F.col("quotes")) % 2 == 0).cast("int")
    placed = placed.select("file", "split", "place", "value", opened.alias("opened"), closes.alias("closes"))
    deep = _running(placed, F.col("opened") - F.col("closes"), "depth")
    ends = (F.col("closes") == 1) & (F.col("depth") + F.col("opened") == 1)
    numbered = _running(deep.withColumn("ends", ends.cast("int")), F.col("ends"), "item")

    records = numbered.groupBy("file", "item").agg(F.sort_array(F.collect_list(F.struct("split", "place", "value"))).alias("pieces"), F.max("ends").alias("ended"))
    text = F.concat(F.array_join(F.col("pieces.value"), "}"), F.lit("}"))
    # What follows the last record is the array's closing bracket.
    return records.filter("ended = 1").select(F.struct("file", F.col("item").alias("pos")).alias("ord"), F.regexp_replace(text, BEFORE_OBJECT, "").alias("record"))


def read_json_texts(spark: SparkSession, path: str, lines: bool = False) -> DataFrame:
    """``(ord, record)``: the JSON text of each record of JSON Lines or of JSON array files."""
    if not lines:
        return read_json_array(spark, path)
    return spark.read.text(path).select(
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("pos")).alias("ord"),
        F.col("value").alias("record"))


def read_json_records(spark: SparkSession, path: str, lines: bool = False) -> DataFrame:
    """``(ord, rec)``: each record as an exact key-to-value map; NULL where the text is no JSON object."""
    return with_record(read_json_texts(spark, path, lines), "record", "rec", ["ord"])
