"""Reading the corpus tables and writing intermediates to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitemart.session import fresh_location, prepare
from kitemart.sources.tables import table_path


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table stored as ``<root>/<name>.parquet``."""
    return prepare(spark).read.parquet(table_path(root, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate to the shared folder and read it back.

    Later steps then neither repeat the work nor depend on executors that may be lost, and
    Spark knows the size when it chooses joins.
    """
    path = fresh_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns text operators scan, as long and string."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
