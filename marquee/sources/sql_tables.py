"""SQL tables: create, replace, append, bulk load and resumable load.

A target is a table in a database reached over JDBC, or in the session's own SQL
catalog (``catalog_database``), whose rows lie in the shared folder, where every
executor reaches them. The rest of this text is about JDBC.

The writer is Spark's distributed JDBC writer: each partition opens its own
connection and inserts in batches.  Nested columns (arrays, maps, structs,
variants) are stored as JSON text, since most SQL dialects have no array type.

Every load is all or nothing.  Rows first land in a staging table.  From there one
database transaction moves them into place, so readers see the table as it was or as it is to be.
Staged rows carry a row id that is the same when a task runs again, and a
random number that isn't, so the rows of a task that was lost after it had
committed are taken once.  The data never passes through the driver: the copy
is an ``INSERT ... SELECT`` inside the database, which must support table
definitions inside transactions for ``replace`` (Derby and PostgreSQL do).

``resumable_load`` runs the input as a stream with a checkpoint.  The transaction that
adds a micro-batch also records it in a ledger table, under the stream's own
id.  A batch that Spark repeats after a stop is found there and adds nothing.
"""

from __future__ import annotations

import json
import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from marquee.sources.tables import is_directory
from marquee.sources.workspace import local_path, run_dir, write_step

_MODES = ("fail", "replace", "append")
# Columns of a staging table: a row's id, and a number that differs each time the row is written.
ROW_ID, ATTEMPT = "__row", "__attempt"
# Rows a read fetches at once; some drivers otherwise hold a whole result in memory.
FETCH_SIZE = 10_000
# Starts the URL of a database in the session's own catalog; its name follows.
CATALOG = "catalog:"


@dataclass(frozen=True)
class SqlTarget:
    """A table in a SQL database reached over JDBC, or in the session's catalog."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)

    def named(self, table: str) -> "SqlTarget":
        return SqlTarget(self.url, table, dict(self.properties))

    @property
    def catalog_name(self) -> str | None:
        """The table's full name in the session's catalog; None for a JDBC table."""
        return f"{self.url.removeprefix(CATALOG)}.{self.table}" if self.url.startswith(CATALOG) else None


def catalog_database(spark: SparkSession, label: str = "sqldb") -> str:
    """URL of a fresh database in the session's catalog, in a new run folder that all executors share."""
    name = f"{label}_{uuid.uuid4().hex[:12]}".replace("-", "_")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{run_dir(spark, label)}'")
    return CATALOG + name


def embedded_derby(spark: SparkSession, label: str = "sqldb") -> str:
    """JDBC URL of a fresh embedded Derby database in a new run folder.

    Embedded Derby lives inside one JVM, so it suits local runs and tests only;
    on a cluster pass the URL of a database server instead.
    """
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("embedded Derby lives on one machine; on a cluster pass the URL of a database server")
    return f"jdbc:derby:{local_path(run_dir(spark, label))}/db;create=true"


def sql_ready(df: DataFrame) -> DataFrame:
    """Store nested values as JSON text so any SQL dialect can hold them."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (ArrayType, MapType, StructType, VariantType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_table(df: DataFrame, target: SqlTarget, mode: str = "fail", batch_size: int = 10000,
                num_partitions: int | None = None) -> None:
    """Create the table (``fail`` if it exists), ``replace`` it or ``append`` to it, all or nothing.

    No row index or other extra column is stored.  The input's partitions are
    kept, one connection per running task; ``num_partitions`` merges them into fewer.
    """
    if mode not in _MODES:
        raise ValueError(f"mode must be one of {_MODES}")
    spark = df.sparkSession
    exists = has_table(spark, target)
    if exists and mode == "fail":
        raise FileExistsError(f"table {target.table} exists")
    if target.catalog_name:
        return _write_catalog_table(df.coalesce(num_partitions) if num_partitions else df, target, exists, mode)
    stage = _stage(df, target, batch_size, num_partitions)
    # A replacement gets its own columns, whatever the old table's are.
    filled = target if exists and mode == "append" else target.named(f"{stage.table}_new")
    if filled is not target:
        _insert(df.limit(0), filled)
    with _connected(spark, target) as conn:
        _copy_rows(conn, stage, filled, df.columns)
        if filled is not target:
            if exists:
                _execute(conn, f"DROP TABLE {target.table}")
            _execute(conn, _rename(conn, filled.table, target.table))
        _execute(conn, f"DROP TABLE {stage.table}")


def _write_catalog_table(df: DataFrame, target: SqlTarget, exists: bool, mode: str) -> None:
    """Append to the table, or let it name newly written rows; a replaced table's files stay for those who still read them."""
    spark, name, rows = df.sparkSession, target.catalog_name, sql_ready(df)
    if exists and mode == "append":
        rows.select(spark.table(name).columns).write.insertInto(name)
        return
    folder = run_dir(spark, target.table)
    write_step(rows, folder)
    if exists:
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=folder, source="parquet", schema=rows.schema)


def _insert(df: DataFrame, target: SqlTarget, batch_size: int = 10000) -> None:
    """Add rows with Spark's writer, which creates a missing table."""
    sql_ready(df).write.mode("append").option("batchsize", batch_size).jdbc(target.url, target.table, properties=dict(target.properties))


def _stage(df: DataFrame, target: SqlTarget, batch_size: int, num_partitions: int | None) -> SqlTarget:
    """Write the rows, tagged, to a new staging table beside the target."""
    stage = target.named(f"{target.table}_stage_{uuid.uuid4().hex[:12]}")
    # The row id depends only on the input split and the row's place in it.
    attempt = F.reflect(F.lit("java.lang.Math"), F.lit("random")).cast("double")
    tagged = df.select("*", F.monotonically_increasing_id().alias(ROW_ID), attempt.alias(ATTEMPT))
    # coalesce keeps any observation on ``df`` inside the plan that is written.
    _insert(tagged.coalesce(num_partitions) if num_partitions else tagged, stage, batch_size)
    return stage


def _copy_rows(conn, stage: SqlTarget, target: SqlTarget, columns: list[str]) -> None:
    """Add every staged row to the target once."""
    row, attempt, names = _quote(ROW_ID), _quote(ATTEMPT), ", ".join(_quote(c) for c in columns)
    written, ids = _numbers(conn, f"SELECT COUNT(*), COUNT(DISTINCT {row}) FROM {stage.table}", 2)
    once = ""
    if written > ids:
        once = f" s JOIN (SELECT {row} AS r, MIN({attempt}) AS a FROM {stage.table} GROUP BY {row}) f ON s.{row} = f.r AND s.{attempt} = f.a"
    _execute(conn, f"INSERT INTO {target.table} ({names}) SELECT {names} FROM {stage.table}{once}")


def _rename(conn, old: str, new: str) -> str:
    new = new.rsplit(".", 1)[-1]
    if conn.getMetaData().getDatabaseProductName() in ("Apache Derby", "MySQL", "MariaDB"):
        return f"RENAME TABLE {old} TO {new}"
    return f"ALTER TABLE {old} RENAME TO {new}"


def read_table(spark: SparkSession, target: SqlTarget, split_column: str | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Read a whole table; with ``split_column`` (an integer column) in parallel ranges.

    Without ``split_column`` one task reads the table over one connection,
    which suits small tables.  With it, one ``MIN``/``MAX`` query inside the
    database gives the bounds and ``num_partitions`` tasks (default: the
    session's default parallelism) each read one stride; NULLs and values
    outside the bounds go to the first or last stride, so no row is lost.
    Choose a column no single value of which holds a large share of the rows.
    """
    if target.catalog_name:
        return spark.table(target.catalog_name)
    props = {"fetchsize": str(FETCH_SIZE), **target.properties}
    if split_column is None:
        return spark.read.jdbc(target.url, target.table, properties=props)
    lo, hi = _bounds(spark, target, split_column)
    if lo is None:
        return spark.read.jdbc(target.url, target.table, properties=props)
    n = num_partitions or spark.sparkContext.defaultParallelism
    return spark.read.jdbc(target.url, target.table, column=split_column, lowerBound=lo,
                           upperBound=hi, numPartitions=n, properties=props)


def count_rows(spark: SparkSession, target: SqlTarget) -> DataFrame:
    """One row, ``rows``: the table's row count, counted inside the database."""
    if target.catalog_name:
        return spark.table(target.catalog_name).agg(F.count(F.lit(1)).alias("rows"))
    q = f"SELECT COUNT(*) AS row_count FROM {target.table}"
    reader = spark.read.format("jdbc").option("url", target.url).option("query", q)
    for k, v in target.properties.items():
        reader = reader.option(k, v)
    return reader.load().select(F.col("row_count").cast("bigint").alias("rows"))


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _bounds(spark: SparkSession, target: SqlTarget, column: str) -> tuple[int | None, int | None]:
    conn = _connection(spark, target)
    try:
        c = _quote(column)
        rs = conn.createStatement().executeQuery(f"SELECT MIN({c}), MAX({c}) FROM {target.table}")
        rs.next()
        lo, hi = rs.getLong(1), rs.getLong(2)
        return (None, None) if rs.wasNull() else (lo, hi)
    finally:
        conn.close()


def bulk_load(df: DataFrame, target: SqlTarget, mode: str = "replace", batch_size: int = 10000,
              num_partitions: int | None = None) -> int:
    """Load every row into the table and return the number of rows written.

    The count is gathered by an ``Observation`` during the write itself, so the
    input is scanned once.
    """
    obs = Observation("bulk_load")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write_table(observed, target, mode, batch_size, num_partitions)
    return int(obs.get["rows"])


@contextmanager
def _connected(spark: SparkSession, target: SqlTarget):
    """A connection whose statements form one transaction, undone when one of them fails."""
    conn = _connection(spark, target)
    try:
        conn.setAutoCommit(False)
        yield conn
        conn.commit()
    except BaseException:
        conn.rollback()
        raise
    finally:
        conn.close()


def _execute(conn, statement: str) -> None:
    st = conn.createStatement()
    st.executeUpdate(statement)
    st.close()


def _numbers(conn, query: str, columns: int = 1) -> list[int]:
    """The integers in the single row of a query's result."""
    st = conn.createStatement()
    row = st.executeQuery(query)
    row.next()
    values = [row.getLong(i + 1) for i in range(columns)]
    st.close()  # an open result would keep its table from being dropped
    return values


def _connection(spark: SparkSession, target: SqlTarget):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in target.properties.items():
        props.setProperty(k, str(v))
    return jvm.java.sql.DriverManager.getConnection(target.url, props)


def _table_exists(conn, table: str) -> bool:
    meta = conn.getMetaData()
    for name in {table, table.upper(), table.lower()}:
        rs = meta.getTables(None, None, name, None)
        found = rs.next()
        rs.close()
        if found:
            return True
    return False


def has_table(spark: SparkSession, target: SqlTarget) -> bool:
    if target.catalog_name:
        return spark.catalog.tableExists(target.catalog_name)
    with _connected(spark, target) as conn:
        return _table_exists(conn, target.table)


def _commit_batch(spark: SparkSession, batch: DataFrame, stream: str, batch_id: int, target: SqlTarget,
                  batch_size: int, num_partitions: int | None) -> None:
    """Add a micro-batch and its ledger entry in one transaction, unless the ledger has it."""
    ledger = f"{target.table}_loads"
    with _connected(spark, target) as conn:
        if not _table_exists(conn, ledger):
            _execute(conn, f"CREATE TABLE {ledger} (stream_id VARCHAR(64) NOT NULL, batch_id BIGINT NOT NULL, PRIMARY KEY (stream_id, batch_id))")
        if _numbers(conn, f"SELECT COUNT(*) FROM {ledger} WHERE stream_id = '{stream}' AND batch_id = {int(batch_id)}")[0]:
            return
        exists = _table_exists(conn, target.table)
    if not exists:
        _insert(batch.limit(0), target)
    stage = _stage(batch, target, batch_size, num_partitions)
    with _connected(spark, target) as conn:
        _copy_rows(conn, stage, target, batch.columns)
        _execute(conn, f"INSERT INTO {ledger} (stream_id, batch_id) VALUES ('{stream}', {int(batch_id)})")
        _execute(conn, f"DROP TABLE {stage.table}")


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet file or folder as a streaming source (a single file is matched by name)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def resumable_load(spark: SparkSession, source: str, schema, target: SqlTarget, state_dir: str,
                   max_files_per_trigger: int | None = None, batch_size: int = 10000,
                   num_partitions: int | None = None) -> None:
    """Load a parquet source into a SQL table exactly once, resumable after any stop.

    Progress lives in ``state_dir`` (the stream checkpoint: which files are in
    which batch) and in the database ledger (which batches are committed).
    Starting again with the same arguments continues where the last run
    stopped; after a completed load it adds nothing.
    """
    stream = stream_source(spark, source, schema, max_files_per_trigger)
    if target.catalog_name:
        return _resume_catalog_load(stream, target, state_dir)

    def commit(batch: DataFrame, batch_id: int) -> None:
        # The stream's id lies in its checkpoint, so a restart finds the same one.
        stream_id = json.loads(spark.read.text(f"{state_dir}/metadata").first()[0])["id"]
        _commit_batch(spark, batch, stream_id, batch_id, target, batch_size, num_partitions)

    query = (stream.writeStream.foreachBatch(commit)
             .option("checkpointLocation", state_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _resume_catalog_load(stream: DataFrame, target: SqlTarget, state_dir: str) -> None:
    """The same for a table in the session's catalog: Spark's file sink lists the files of every finished batch beside the rows."""
    spark, name, origin = stream.sparkSession, target.catalog_name, f"loaded with the progress in {state_dir}"
    exists = has_table(spark, target)
    if exists and spark.catalog.getTable(name).description != origin:
        raise FileExistsError(f"table {target.table} holds rows that this load did not write")
    rows, folder = sql_ready(stream), f"{state_dir}-rows"
    rows.writeStream.format("parquet").option("path", folder).option("checkpointLocation", state_dir).trigger(availableNow=True).start().awaitTermination()
    if exists:
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=folder, source="parquet", schema=rows.schema, description=origin)
