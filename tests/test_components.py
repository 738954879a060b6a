"""Connected components and the jobs' incremental and empty-input cases."""

import datetime as dt
import random

import pytest

from kitemart.operators.components import connected_components
from kitemart.plans.quality.builders import source_profile
from kitemart.plans.quality.incremental import DailyEventCounts


@pytest.mark.parametrize("size", [60, 5000])
@pytest.mark.parametrize("falling", [True, False])
def test_long_chain(spark, size, falling):
    nodes = list(range(size, 0, -1))
    if not falling:
        random.Random(1).shuffle(nodes)
    links = spark.createDataFrame([*zip(nodes, nodes[1:], strict=False), (None, 3), (9999, 9999)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {n: 1 for n in range(2, size + 1)}


def test_late_row_of_the_last_instant_is_counted(spark, tmp_path):
    schema = "user_id long, event_type string, timestamp timestamp_ntz, received_at timestamp_ntz"
    at = dt.datetime(2024, 1, 1, 12)
    rows = [(1, "click", at, at), (2, "click", at, at)]
    table = DailyEventCounts(spark, str(tmp_path))
    for size in (1, 1, 2, 2):
        table.run(spark.createDataFrame(rows[:size], schema))
    assert [tuple(r)[1:] for r in table.table().collect()] == [("click", 2, 2)]


def test_profile_of_an_empty_table(spark):
    got = source_profile({"t": spark.createDataFrame([], "a int, b string")}).collect()
    assert sorted(tuple(r) for r in got) == [("t", "a", 0, 0, 0, 0), ("t", "b", 0, 0, 0, 0)]
