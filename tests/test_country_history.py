"""Periods of a country's figure, built up crawl by crawl."""

import datetime as dt
import random

from kitemart.plans.ingest.history import SEEN, merge_history
from tests.compare import normalized


def test_history_in_any_order(spark, tmp_path):
    def t(day: int) -> dt.datetime:
        return dt.datetime(2024, 1, day)

    # Made-up crawls: a repeated figure, a change back, two figures at one time and a text without one.
    rows = [("u", t(d), 1, c, p) for d, c, p in
            [(1, "X", "5"), (2, "X", "5"), (3, "X", "n/a"), (4, "X", "7"), (4, "X", "6"), (6, "X", "5"), (9, "X", "~5"),
             (2, "Y", "1"), (3, "Z", None)]]
    want = normalized([("X", t(1), t(4), 5, t(2)), ("X", t(4), t(6), 7, t(4)), ("X", t(6), None, 5, t(9)), ("Y", t(2), None, 1, t(2))])
    random.Random(3).shuffle(rows)
    schema = "url string, fetched_at timestamp_ntz, row_no int, country string, populations string"
    for part in (rows[:4], rows[4:], rows):
        history = merge_history(spark, spark.createDataFrame(part, schema), str(tmp_path / "history"))
    assert normalized(history.collect()) == want
    files = spark.read.schema(SEEN).option("recursiveFileLookup", "true").parquet(str(tmp_path / "history"))
    assert files.count() <= 8
