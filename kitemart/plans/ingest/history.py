"""The history of each country's figure over all crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kitemart.functions.expressions import written_figure
from kitemart.sources.sinks import new_run_id, write_new

SEEN = "country string, fetched_at timestamp_ntz, figure long"


def seen_figures(rows: DataFrame) -> DataFrame:
    """The largest figure that a country has at each crawl time, from ``country_rows``."""
    read = rows.select("country", "fetched_at", written_figure(F.col("populations")).alias("figure"))
    return read.filter("figure is not null").groupBy("country", "fetched_at").agg(F.max("figure").alias("figure"))


def periods(seen: DataFrame) -> DataFrame:
    """One row for each run of equal figures of a country: from when it held, until when, and when it was last seen."""
    in_time = Window.partitionBy("country").orderBy("fetched_at")
    starts = seen.withColumn("before", F.lag("figure").over(in_time)).withColumn(
        "period", F.count_if(F.col("before").isNull() | (F.col("before") != F.col("figure"))).over(in_time))
    runs = starts.groupBy("country", "period").agg(
        F.min("fetched_at").alias("valid_from"), F.first("figure").alias("population"), F.max("fetched_at").alias("confirmed_at"))
    following = F.lead("valid_from").over(Window.partitionBy("country").orderBy("valid_from"))
    return runs.select("country", "valid_from", following.alias("valid_to"), "population", "confirmed_at")


def merge_history(spark: SparkSession, rows: DataFrame, location: str) -> DataFrame:
    """Add the figures of ``rows`` (country_rows of any crawls) to the history at ``location`` and return its periods.

    Figures are stored by country and crawl time; periods follow from them, so a page that arrives late changes just the
    periods that it touches. Only figures that are new or larger than the stored one are written, so a rerun writes no row.
    """
    base = location.rstrip("/")
    spark.createDataFrame([], SEEN).write.mode("ignore").parquet(f"{base}/start")

    def stored() -> DataFrame:
        parts = spark.read.schema(SEEN).option("recursiveFileLookup", "true").parquet(base)
        return parts.groupBy("country", "fetched_at").agg(F.max("figure").alias("figure"))

    known = stored().withColumnRenamed("figure", "known")
    new = seen_figures(rows).join(known, ["country", "fetched_at"], "left").filter("known is null or figure > known")
    write_new(new.select("country", "fetched_at", "figure"), f"{base}/{new_run_id()}")
    return periods(stored())
