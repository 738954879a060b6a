"""Entry points of the shape-area jobs, reading ``<root>/shapes.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitemart.plans.shapes import builders as B
from kitemart.session import prepare
from kitemart.sources.tables import read_table


def _shapes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(prepare(spark), root, "shapes")


def parse_int_job(spark: SparkSession, root: str) -> DataFrame:
    return B.parse_int_report(_shapes(spark, root))


def shape_areas_job(spark: SparkSession, root: str) -> DataFrame:
    return B.shape_areas(_shapes(spark, root))


def shape_input_errors_job(spark: SparkSession, root: str) -> DataFrame:
    return B.shape_input_errors(_shapes(spark, root))


def shape_area_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return B.shape_area_summary(_shapes(spark, root))


def shape_area_quantiles_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return B.shape_area_quantiles_approx(_shapes(spark, root))
