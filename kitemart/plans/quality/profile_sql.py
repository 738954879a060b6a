"""Plain-SQL statement of the source profile, built from the declared source schemas."""

from __future__ import annotations

from kitemart.sources.tables import SCHEMAS, WAREHOUSE_SOURCES


def _table_profile(name: str) -> str:
    cols = [f.name for f in SCHEMAS[name].fields]
    whole = ", ".join(f'"{c}"' for c in cols)
    parts = []
    for c in cols:
        parts.append(
            f"SELECT '{name}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS \"rows\", "
            f"CAST(count(*) - count(\"{c}\") AS BIGINT) AS nulls, "
            f"CAST(count(DISTINCT \"{c}\") AS BIGINT) AS distinct_values, "
            f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {whole} FROM {name})) AS BIGINT) "
            f"AS repeated_rows FROM {name}")
    return "\nUNION ALL\n".join(parts)


SOURCE_PROFILE_SQL = "\nUNION ALL\n".join(_table_profile(n) for n in WAREHOUSE_SOURCES)

SQL = {"source_profile": SOURCE_PROFILE_SQL}
