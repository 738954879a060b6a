"""Plain-SQL statements of the shape jobs, for checking them on a second engine.

They need the table of Unicode digits, so they are built here from the same rule as
the Spark expressions instead of being stored as ``.sql`` files. Areas are computed
in whole cents with 128-bit integers, guarded so that no product overflows.
"""

from __future__ import annotations

from kitemart.functions.expressions import ASCII_OF_DIGITS, UNICODE_DIGITS, WHITESPACE


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _ws_class() -> str:
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]"


def _parsed(col: str) -> str:
    ws = _ws_class()
    stripped = f"regexp_replace({col}, '^{ws}+|{ws}+$', '', 'g')"
    t = f"translate({stripped}, {_quote(UNICODE_DIGITS)}, {_quote(ASCII_OF_DIGITS)})"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(_[0-9]+)*') "
            f"THEN TRY_CAST(replace({t}, '_', '') AS BIGINT) END")


_E36 = "CAST('1" + "0" * 36 + "' AS HUGEINT)"
_E37 = "CAST('1" + "0" * 37 + "' AS HUGEINT)"
_E38 = "CAST('1" + "0" * 38 + "' AS HUGEINT)"

_AREAS = f"""
WITH p AS (
  SELECT shape_id, shape, a, b, h,
         CAST({_parsed('a')} AS HUGEINT) AS av,
         CAST({_parsed('b')} AS HUGEINT) AS bv,
         CAST({_parsed('h')} AS HUGEINT) AS hv
  FROM shapes),
c AS (
  SELECT *, CASE
    WHEN shape = 'square' THEN CASE WHEN av * av < {_E36} THEN av * av * 100 END
    WHEN shape = 'rectangle' THEN CASE WHEN abs(av * bv) < {_E36} THEN av * bv * 100 END
    WHEN shape = 'triangle' THEN CASE WHEN abs(av * hv) < 2 * {_E36} THEN av * hv * 50 END
    WHEN shape = 'circle' THEN CASE WHEN av * av < 5 * {_E36} / 10
                                     AND av * av * 314 < {_E38} THEN av * av * 314 END
    WHEN shape = 'trapezoid' THEN CASE
      WHEN abs(CAST(hv AS DOUBLE) * CAST(av + bv AS DOUBLE)) < 1e37
           AND abs(hv * (av + bv)) < 2 * {_E36} THEN hv * (av + bv) * 50 END
  END AS cents
  FROM p),
areas AS (
  SELECT *, CAST(CAST(cents AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(38, 2)) AS area
  FROM c)
"""

PARSE_INT_SQL = f"""
WITH d AS (SELECT shape_id, 'a' AS dim, a AS text FROM shapes
           UNION ALL SELECT shape_id, 'b', b FROM shapes
           UNION ALL SELECT shape_id, 'h', h FROM shapes)
SELECT shape_id, dim, text, {_parsed('text')} AS value FROM d WHERE text IS NOT NULL
"""

SHAPE_AREAS_SQL = _AREAS + """
SELECT shape_id, shape, area,
       CASE WHEN area IS NOT NULL THEN CAST(row_number() OVER (
         PARTITION BY area IS NULL ORDER BY area, shape_id) AS BIGINT) END AS area_rank,
       CAST(coalesce((SELECT sum(area) FROM areas), 0) AS DECIMAL(38, 2)) AS total_area
FROM areas
"""

SHAPE_INPUT_ERRORS_SQL = _AREAS + """
SELECT shape_id, shape, CASE
  WHEN shape IS NULL OR shape NOT IN ('square', 'rectangle', 'triangle', 'circle', 'trapezoid')
    THEN 'unknown_shape'
  WHEN a IS NULL THEN 'missing_a'
  WHEN av IS NULL THEN 'bad_a'
  WHEN shape IN ('rectangle', 'trapezoid') AND b IS NULL THEN 'missing_b'
  WHEN shape IN ('rectangle', 'trapezoid') AND bv IS NULL THEN 'bad_b'
  WHEN shape IN ('triangle', 'trapezoid') AND h IS NULL THEN 'missing_h'
  WHEN shape IN ('triangle', 'trapezoid') AND hv IS NULL THEN 'bad_h'
  ELSE 'overflow' END AS problem
FROM areas WHERE area IS NULL
"""

SHAPE_AREA_SUMMARY_SQL = _AREAS + """
SELECT shape, CAST(count(*) AS BIGINT) AS entries, CAST(count(area) AS BIGINT) AS computed,
       CAST(coalesce(sum(area), 0) AS DECIMAL(38, 2)) AS total_area,
       min(area) AS min_area, max(area) AS max_area
FROM areas WHERE shape IN ('square', 'rectangle', 'triangle', 'circle', 'trapezoid')
GROUP BY shape
"""

SQL = {
    "parse_int": PARSE_INT_SQL,
    "shape_areas": SHAPE_AREAS_SQL,
    "shape_input_errors": SHAPE_INPUT_ERRORS_SQL,
    "shape_area_summary": SHAPE_AREA_SUMMARY_SQL,
}
