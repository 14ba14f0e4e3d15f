"""CSV folders with a header row, keeping quoted commas, quotes and line breaks.

Quotes inside fields are escaped by doubling (RFC 4180), white space is never
trimmed, and reading uses ``multiLine`` so a quoted line break stays inside its
field.  A multi-line CSV file is read by one task, so writers should emit many
part files; each one then reads in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Text that data-frame libraries commonly read as missing; pass as ``null_tokens``.
COMMON_NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                      "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def write_csv_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**_COMMON).option("quoteAll", "false").csv(path)


def read_csv_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                   schema: StructType | str | None = None, multiline: bool = True,
                   null_tokens: Sequence[str] | None = None) -> DataFrame:
    """Read a CSV file or folder with a header.

    With ``columns`` every field is read as text under those names; rows with
    too few fields are padded with NULL, and a row with too many fails the read
    rather than being silently truncated.  Text fields equal to one of
    ``null_tokens`` (for instance ``COMMON_NULL_TOKENS``) become NULL.
    """
    if schema is None and columns is not None:
        schema = StructType([StructField(c, StringType(), True) for c in columns])
    reader = spark.read.options(**_COMMON).option("multiLine", str(multiline).lower()).option("mode", "FAILFAST")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "false")
    df = reader.csv(path)
    if not null_tokens:
        return df
    tokens = list(null_tokens)
    return df.select(*[
        (F.when(~F.col(f"`{f.name}`").isin(tokens), F.col(f"`{f.name}`")) if isinstance(f.dataType, StringType)
         else F.col(f"`{f.name}`")).alias(f.name)
        for f in df.schema.fields])
