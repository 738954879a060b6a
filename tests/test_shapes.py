"""Console-style integer parsing and exact areas."""

from decimal import Decimal

from pyspark.sql import functions as F

from kitemart.functions.expressions import parse_int
from kitemart.plans.shapes import builders as B
from kitemart.sources.tables import SHAPES


def test_parse_int_like_python(spark):
    texts = [" 12", "+7", "1_000", "٣٤", "", "3.5", "12 cm", "0x1f", "seven",
             "12345678901234567890", "-9223372036854775808", "9223372036854775808", "1__0",
             "_1", "-0", "\t8\n", " 5 ", "\U0001D7D9"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.v for r in df.select("t", parse_int(F.col("t")).alias("v")).collect()}
    for t in texts:
        try:
            want = int(t)
            if not -2**63 <= want < 2**63:
                want = None
        except ValueError:
            want = None
        assert got[t] == want, t


def _shapes(spark, rows):
    from datetime import datetime
    return spark.createDataFrame([(i, *r, datetime(2024, 1, 1)) for i, r in enumerate(rows, 1)],
                                 SHAPES)


def test_areas_ranks_and_total(spark):
    rows = [("square", "4", None, None), ("rectangle", "3", "5", None), ("triangle", "3", None, "5"),
            ("circle", "3", None, None), ("trapezoid", "3", "4", "5"), ("hexagon", "1", "1", "1"),
            ("square", "9223372036854775807", None, None), (" square", "2", None, None),
            ("triangle", "3", None, None)]
    out = {r.shape_id: r for r in B.shape_areas(_shapes(spark, rows)).collect()}
    areas = [out[i].area for i in range(1, 6)]
    assert areas == [Decimal("16.00"), Decimal("15.00"), Decimal("7.50"), Decimal("28.26"),
                     Decimal("17.50")]
    assert [out[i].area_rank for i in (3, 2, 1, 5, 4)] == [1, 2, 3, 4, 5]
    assert all(out[i].area is None and out[i].area_rank is None for i in (6, 7, 8, 9))
    assert {r.total_area for r in out.values()} == {Decimal("84.26")}
    problems = {r.shape_id: r.problem for r in B.shape_input_errors(_shapes(spark, rows)).collect()}
    assert problems == {6: "unknown_shape", 7: "overflow", 8: "unknown_shape", 9: "missing_h"}


def test_empty_total_is_zero(spark):
    out = B.shape_areas(_shapes(spark, [("hexagon", "1", None, None)])).collect()
    assert out[0].total_area == Decimal("0.00")
