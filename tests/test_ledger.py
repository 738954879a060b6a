"""The ledger of web answers: nothing that is stored is asked for again."""

import os
import threading
import time
from collections import Counter

import pytest

from kitemart.sources.ledger import fetch_missing, http_requests, stored_answers


class LoggedWeb:
    """A made-up site that logs its requests to a file and fails its task once, after the other answers are stored."""

    def __init__(self, folder: str):
        self.folder = folder

    def get(self, url, params=None):
        if url.endswith("/crash") and not os.path.exists(f"{self.folder}/crashed"):
            time.sleep(3)
            open(f"{self.folder}/crashed", "w").close()
            raise RuntimeError("worker lost")
        with open(f"{self.folder}/log", "a") as log:
            log.write(url + "\n")
        if url.endswith("/busy"):
            return 503, None, "HTTP 503"
        return 200, f"page {url}", None


def test_failed_run_goes_on_where_it_stopped(spark, tmp_path):
    urls = [f"https://a.test/{i}" for i in range(6)] + ["https://a.test/crash", "https://a.test/busy"]
    table = spark.createDataFrame([(u,) for u in [*urls, urls[0], None]], "url string")
    folder, ledger = str(tmp_path), str(tmp_path / "ledger")
    requests = http_requests(lambda: LoggedWeb(folder), urls_per_task=1, most_answers=3)
    with pytest.raises(Exception, match="worker lost"):
        fetch_missing(spark, table, ledger, requests)
    assert stored_answers(spark, ledger).count() >= 6
    for _ in range(2):
        got = {r["url"]: (r["answers"], r["status"], r["body"]) for r in fetch_missing(spark, table, ledger, requests).collect()}
        assert got == {u: (3, 503, None) if u.endswith("busy") else (1, 200, f"page {u}") for u in urls}
        asked = Counter((tmp_path / "log").read_text().split())
        assert asked == {u: 3 if u.endswith("busy") else 1 for u in urls}


class CrowdedWeb:
    """A made-up site that answers only when four requests are waiting."""

    def __init__(self):
        self.waiting = threading.Barrier(4, timeout=10)

    def get(self, url, params=None):
        self.waiting.wait()
        return 200, f"page {url}", None


def test_a_task_makes_requests_at_once(spark, tmp_path):
    urls = [f"https://a.test/{i}" for i in range(8)]
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    got = fetch_missing(spark, table, str(tmp_path / "ledger"), http_requests(CrowdedWeb, urls_per_task=4))
    assert {r["url"]: r["body"] for r in got.collect()} == {u: f"page {u}" for u in urls}


def test_rounds_are_bounded(spark, tmp_path):
    table = spark.createDataFrame([(f"https://a.test/{i}",) for i in range(7)], "url string")
    requests = http_requests(lambda: LoggedWeb(str(tmp_path)), urls_per_task=2)
    assert fetch_missing(spark, table, str(tmp_path / "ledger"), requests, urls_per_round=3).count() == 7
    assert len((tmp_path / "log").read_text().split()) == 7
