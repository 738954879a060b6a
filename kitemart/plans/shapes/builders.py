"""Builders of the shape-area jobs.

Dimensions are text typed at a console and are read as Python's ``int()`` reads
them. Areas are exact ``decimal(38,2)`` values: square ``a*a``, rectangle ``a*b``,
triangle ``a*h/2``, circle ``3.14*a*a`` (3.14, not pi) and trapezoid ``h*(a+b)/2``.
An area that does not fit ``decimal(38,2)`` is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitemart.functions.expressions import parse_int
from kitemart.operators.rank import global_row_number

SHAPES = ["square", "rectangle", "triangle", "circle", "trapezoid"]
NEEDS = {"square": ["a"], "rectangle": ["a", "b"], "triangle": ["a", "h"],
         "circle": ["a"], "trapezoid": ["a", "b", "h"]}
PI_AS_TYPED = "3.14"  # the circle constant the calculator uses
AREA_TYPE = "decimal(38,2)"


def _dec(c: Column) -> Column:
    return c.cast("decimal(20,0)")


def area_expression(shape: Column, a: Column, b: Column, h: Column) -> Column:
    """Exact area from parsed integer dimensions; NULL for unknown shapes or overflow."""
    half = F.lit("0.5").cast("decimal(1,1)")
    pi = F.lit(PI_AS_TYPED).cast("decimal(3,2)")
    def fit(c: Column) -> Column:
        return c.try_cast(AREA_TYPE)

    # Each branch is brought to decimal(38,2) on its own: a CASE over branches of
    # different scales would widen to a common type that drops the cents.
    return (F.when(shape == "square", fit(F.try_multiply(_dec(a), _dec(a))))
            .when(shape == "rectangle", fit(F.try_multiply(_dec(a), _dec(b))))
            .when(shape == "triangle", fit(F.try_multiply(F.try_multiply(_dec(a), _dec(h)), half)))
            .when(shape == "circle", fit(F.try_multiply(F.try_multiply(pi, _dec(a)), _dec(a))))
            .when(shape == "trapezoid",
                  fit(F.try_multiply(F.try_multiply(_dec(h), _dec(a) + _dec(b)), half))))


def parsed(shapes: DataFrame) -> DataFrame:
    return shapes.select("shape_id", "shape", "a", "b", "h",
                         parse_int(F.col("a")).alias("a_value"),
                         parse_int(F.col("b")).alias("b_value"),
                         parse_int(F.col("h")).alias("h_value"))


def with_areas(shapes: DataFrame) -> DataFrame:
    p = parsed(shapes)
    return p.withColumn("area", area_expression(F.col("shape"), F.col("a_value"),
                                                F.col("b_value"), F.col("h_value")))


def parse_int_report(shapes: DataFrame) -> DataFrame:
    """One row per non-NULL dimension text with its integer value or NULL."""
    dims = shapes.select("shape_id", F.explode(F.array(
        *[F.struct(F.lit(d).alias("dim"), F.col(d).alias("text")) for d in ("a", "b", "h")]))
        .alias("d"))
    dims = dims.select("shape_id", "d.dim", "d.text").filter(F.col("text").isNotNull())
    return dims.withColumn("value", parse_int(F.col("text")))


def shape_areas(shapes: DataFrame) -> DataFrame:
    """Every entry's area, its ascending rank among computed areas, and the grand total."""
    # Read three times (ranked rows, unranked rows, total), so computed once.
    areas = with_areas(shapes).select("shape_id", "shape", "area").checkpoint(eager=True)
    ranked = global_row_number(areas.filter(F.col("area").isNotNull()), ["area", "shape_id"],
                               "area_rank")
    unranked = areas.filter(F.col("area").isNull()).withColumn(
        "area_rank", F.lit(None).cast("long"))
    # The grand total is one value: computed by a map-side-combined aggregation and
    # attached as a literal, with no join.
    total = areas.agg(F.coalesce(F.sum("area"), F.lit(0)).cast(AREA_TYPE)).first()[0]
    rows = ranked.unionByName(unranked)
    return rows.select("shape_id", "shape", "area", "area_rank",
                       F.lit(total).cast(AREA_TYPE).alias("total_area"))


def shape_input_errors(shapes: DataFrame) -> DataFrame:
    """Entries without an area and the first problem found."""
    p = with_areas(shapes).filter(F.col("area").isNull())
    shape = F.col("shape")
    problem = F.when(~F.coalesce(shape.isin(*SHAPES), F.lit(False)), F.lit("unknown_shape"))
    for dim in ("a", "b", "h"):
        needed = F.coalesce(shape.isin(*[s for s, d in NEEDS.items() if dim in d]), F.lit(False))
        problem = (problem
                   .when(needed & F.col(dim).isNull(), F.lit(f"missing_{dim}"))
                   .when(needed & F.col(f"{dim}_value").isNull(), F.lit(f"bad_{dim}")))
    problem = problem.otherwise(F.lit("overflow"))
    return p.select("shape_id", "shape", problem.alias("problem"))


def shape_area_summary(shapes: DataFrame) -> DataFrame:
    areas = with_areas(shapes).filter(F.col("shape").isin(*SHAPES))
    return areas.groupBy("shape").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("area").alias("computed"),
        F.coalesce(F.sum("area"), F.lit(0)).cast(AREA_TYPE).alias("total_area"),
        F.min("area").alias("min_area"),
        F.max("area").alias("max_area"))


def shape_area_quantiles_approx(shapes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of computed areas per shape kind; rank error at most 1/accuracy."""
    areas = with_areas(shapes).filter(F.col("shape").isin(*SHAPES) & F.col("area").isNotNull())
    q = F.percentile_approx("area", [0.25, 0.5, 0.75], accuracy)
    out = areas.groupBy("shape").agg(F.count(F.lit(1)).alias("computed"), q.alias("q"))
    return out.select("shape", "computed", *[F.col("q")[i].cast(AREA_TYPE).alias(n)
                                              for i, n in enumerate(("p25", "p50", "p75"))])
