"""Writers: typed tables, run-scoped Parquet outputs and JDBC appends.

Outputs are written to folders that the writing run creates itself, and never over
existing data: a run that stops midway leaves an incomplete folder without a
manifest, and the next run writes a complete new set beside it.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "_manifest"


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"run-{stamp}-{uuid.uuid4().hex[:8]}"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Order and cast columns to a declared schema (an insert into a typed table)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to a path that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_manifest(spark: SparkSession, run_path: str, rows: list[tuple[str, int]]) -> DataFrame:
    """Record the finished tables of a run; its presence marks the run complete."""
    manifest = spark.createDataFrame(rows, "table_name string, row_count bigint")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{run_path}/{MANIFEST}")
    return manifest


def create_table(spark: SparkSession, name: str, schema: T.StructType,
                 location: str | None = None, if_not_exists: bool = True) -> None:
    """Declare a typed Parquet table in the session catalog."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    guard = "IF NOT EXISTS " if if_not_exists else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {guard}{name} ({cols}) USING parquet{where}")


def create_table_as_select(df: DataFrame, name: str, location: str | None = None) -> None:
    """Create a catalog table from a query's result; fails if the table exists."""
    writer = df.write.mode("errorifexists").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def insert_select(df: DataFrame, table: str, spark: SparkSession) -> None:
    """Append to a catalog table, casting and ordering columns to its schema."""
    target = spark.table(table).schema
    conform(df, target).write.insertInto(table)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict,
                create_ddl: str | None = None, batch_size: int = 1000,
                partitions: int | None = None) -> None:
    """Append rows to a database table with bound, batched inserts.

    When ``create_ddl`` is given the table is created on first use with those column
    types. Each task writes its partition in one transaction, so a retried task can
    append its rows again: the load is at-least-once.
    """
    out = df.coalesce(partitions) if partitions else df
    writer = (out.write.mode("append")
              .option("batchsize", str(batch_size))
              .option("isolationLevel", "READ_COMMITTED"))
    if create_ddl:
        writer = writer.option("createTableColumnTypes", create_ddl)
    writer.jdbc(url, table, properties=properties)


def jdbc_read(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark can reach."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Make a staged output visible under its final path with one file-system rename.

    The final path must not exist. Nothing is copied or removed; on file systems with
    atomic renames the table appears whole or not at all.
    """
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(staged)
    dst = jvm.org.apache.hadoop.fs.Path(final)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(dst):
        raise FileExistsError(final)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise OSError(f"could not publish {staged} as {final}")
