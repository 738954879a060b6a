"""HTML table extraction, geocoder parsing, enrichment and the country table."""

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from kitemart.functions.expressions import written_figure
from kitemart.plans.ingest import builders as B
from kitemart.plans.ingest import jobs as J
from kitemart.sources.html import extract_table, table_rows
from kitemart.sources.http import http_fetch
from kitemart.sources.tables import COUNTRY_PAGES, GEOCODE_RESPONSES

PAGE = ('<table class="dogs"><tr><th>x</th><th>y</th></tr><tr><td>no</td><td>no</td></tr></table>'
        '<table class="wide cats"><tr><th>Country</th><th>Count</th></tr>'
        '<tr><td>&nbsp;<b>A &amp; B</b> </td><td>1,234,000</td></tr>'
        '<tr><th>Sub heading</th></tr>'
        '<tr><td>Short</td></tr>'
        "<tr><td>Côte d'Ivoire</td><td>\t5\n</td></tr></table>"
        '<table class="cats"><tr><th>Other</th><th>T</th></tr><tr><td>z</td><td>z</td></tr></table>')


def test_subheading_counts_as_header():
    # A th-only row adds a header, so the two-cell rows no longer match the headers.
    status, headers, rows = extract_table(PAGE, 200)
    assert (status, headers, rows) == ("bad_shape", ["Country", "Count", "Sub heading"], [])


def test_extract_first_matching_table():
    page = PAGE.replace("<tr><th>Sub heading</th></tr>", "")
    status, headers, rows = extract_table(page, 200)
    assert (status, headers) == ("ok", ["Country", "Count"])
    assert rows == [["A & B", "1,234,000"], ["Short"], ["Côte d'Ivoire", "5"]]


def test_extract_statuses():
    assert extract_table(None, 200)[0] == "fetch_failed"
    assert extract_table(PAGE, 503)[0] == "fetch_failed"
    assert extract_table('<table class="Cats catsup"><tr><th>a</th></tr></table>', 200)[0] == "no_table"
    wide = '<table class="cats"><tr><th>a</th><th>b</th></tr><tr><td>1</td><td>2</td><td>3</td></tr></table>'
    assert extract_table(wide, 200)[0] == "bad_shape"
    one = '<table class="cats"><tr><th>a</th></tr><tr><td>1</td></tr></table>'
    assert extract_table(one, 200)[0] == "bad_shape"
    empty = '<table class="cats"><tr><th>a</th><th>b</th></tr></table>'
    assert extract_table(empty, 200) == ("ok", ["a", "b"], [])


def _pages(spark, rows):
    return spark.createDataFrame(rows, COUNTRY_PAGES)


def test_country_rows_pad_short_rows(spark):
    t = dt.datetime(2024, 1, 1)
    page = PAGE.replace("<tr><th>Sub heading</th></tr>", "")
    rows = B.country_rows(B.extracted_rows(_pages(spark, [("u1", t, 200, page), ("u1", t, 200, page)])))
    got = sorted((r.row_no, r.country, r.populations) for r in rows.collect())
    assert got == [(1, "A & B", "1,234,000"), (2, "Short", None), (3, "Côte d'Ivoire", "5")]


def _responses(spark, rows):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(q, t + dt.timedelta(days=i), s, b) for i, (q, s, b) in enumerate(rows)],
                                 GEOCODE_RESPONSES)


def test_geocode_parse_cases(spark):
    # Made-up geocoder answers, including deliberately broken and truncated bodies.
    ok = '{"results":[{"components":{"country_code":"fr"},"geometry":{"lat":1.5,"lng":-2}},{"components":{"country_code":"xx"},"geometry":{"lat":9,"lng":9}}]}'
    rows = [("ok", 200, ok),
            ("absent", 200, '{"results":[{"components":{},"geometry":{"lng":3}}]}'),
            ("nullcode", 200, '{"results":[{"components":{"country_code":null},"geometry":{"lat":1,"lng":2}}]}'),
            ("empty", 200, '{"results":[]}'),
            ("quota", 429, '{"status":{"code":429}}'),
            ("html", 502, "<html>bad gateway</html>"),
            ("nobody", 200, None),
            ("broken", 200, '{"results": [{"compo'),
            ("nogeo", 200, '{"results":[{"components":{}}]}'),
            ("noarray", 200, '{"results":{}}')]
    got = {r.query: (r.status, r.country_code, r.latitude, r.longitude)
           for r in B.geocode_parse(_responses(spark, rows)).collect()}
    assert got["ok"] == ("ok", "fr", 1.5, -2.0)
    assert got["absent"] == ("ok", "", None, 3.0)
    assert got["nullcode"] == ("ok", None, 1.0, 2.0)
    assert got["empty"][0] == "no_results"
    assert got["quota"][0] == got["html"][0] == got["nobody"][0] == "http_error"
    assert got["broken"][0] == got["nogeo"][0] == got["noarray"][0] == "invalid_json"


def test_enrich_uses_latest_ok_answer_per_exact_name(spark):
    old = '{"results":[{"components":{"country_code":"aa"},"geometry":{"lat":1,"lng":1}}]}'
    new = '{"results":[{"components":{"country_code":"bb"},"geometry":{"lat":2,"lng":2}}]}'
    responses = _responses(spark, [("X", 200, old), ("X", 200, new), ("X", 502, None), ("y", 200, old)])
    rows = spark.createDataFrame([("u", dt.datetime(2024, 1, 1), i, c, None) for i, c in
                                  enumerate(["X", "X", "Y", "x"], 1)],
                                 "url string, fetched_at timestamp_ntz, row_no int, country string, populations string")
    got = sorted((r.row_no, r.country_code, r.status) for r in B.geocode_enrich(rows, responses).collect())
    assert got == [(1, "bb", "ok"), (2, "bb", "ok"), (3, None, "not_found"), (4, None, "not_found")]
    unmatched = {r.country: (r.rows, r.looked_up) for r in
                 B.unmatched_countries(B.geocode_enrich(rows, responses), responses).collect()}
    assert unmatched == {"Y": (1, False), "x": (1, False)}


class FakeTransport:
    """Answers from a fixed table of made-up pages; unknown URLs fail like a dead host."""

    PAGES = {"https://a.test/1": (200, "<p>one</p>"), "https://a.test/2": (404, "missing")}

    def get(self, url, params=None):
        if url in self.PAGES:
            status, body = self.PAGES[url]
            return status, body, None if status == 200 else f"HTTP {status}"
        return None, None, f"URLError: cannot resolve {url} key={(params or {}).get('key')}"


def test_http_fetch_one_row_per_url(spark):
    # The hosts and the key below are made up for the test.
    urls = spark.createDataFrame([("https://a.test/1",), ("https://a.test/2",), ("https://b.test/",)], "url string")
    out = {r.url: (r.status, r.body, r.error) for r in
           http_fetch(urls, "url", FakeTransport, partitions=2, secret_params={"key": "s3cr3t"}).collect()}
    assert out["https://a.test/1"] == (200, "<p>one</p>", None)
    assert out["https://a.test/2"][0] == 404
    assert out["https://b.test/"][0] is None and "s3cr3t" not in out["https://b.test/"][2]


def test_ingest_appends_and_upsert_is_idempotent(spark, tmp_path, data_dir):
    root = f"{data_dir}/odd"
    pages, responses = J._inputs(spark, root)
    rows, report = J.run_ingest(spark, pages, responses, str(tmp_path / "ingest"), "country_t1")
    n = rows.count()
    assert n > 0 and spark.table("country_t1").count() == n
    assert report.filter(F.col("kind") == "page").count() > 0
    J.run_ingest(spark, pages, responses, str(tmp_path / "ingest"), "country_t1")
    assert spark.table("country_t1").count() == 2 * n
    target = str(tmp_path / "merge")
    first = J.upsert_countries(spark, rows, target)
    assert first.count() == rows.distinct().count()
    assert first.groupBy("country").count().filter("count > 1").count() == 0
    again = J.upsert_countries(spark, rows, target)
    assert again.exceptAll(first).count() == 0 and first.exceptAll(again).count() == 0
    assert len(J._country_commits(spark, target)) == 1


class FakeWeb:
    """Made-up site and geocoder for the test: two pages and answers for two names."""

    PAGE = ('<table class="cats"><tr><th>Country</th><th>Cats</th></tr>'
            "<tr><td>Aland</td><td>1</td></tr><tr><td>Bo'ria</td><td>2</td></tr>"
            "<tr><td>Aland</td><td>3</td></tr><tr><td>Nowhere</td><td>4</td></tr></table>")
    ANSWERS = {"Aland": '{"results":[{"components":{"country_code":"al"},"geometry":{"lat":1,"lng":2}}]}',
               "Bo'ria": '{"results":[{"components":{},"geometry":{"lat":3,"lng":4}}]}',
               "Nowhere": '{"results":[]}'}
    calls = []

    def get(self, url, params=None):
        if url.startswith("https://geo.test"):
            assert params["key"] == "k-test"
            return 200, self.ANSWERS[params["q"]], None
        return (200, self.PAGE, None) if url.endswith("/1") else (503, None, "HTTP 503")


def test_live_ingest_with_fake_services(spark, tmp_path):
    urls = spark.createDataFrame([("https://pets.test/1",), ("https://pets.test/2",)], "url string")
    rows, report = J.run_live_ingest(spark, urls, "https://geo.test/v1", "k-test",
                                     str(tmp_path / "live"), "country_live", FakeWeb, partitions=2)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [("Aland", "al", 1.0, 2.0), ("Aland", "al", 1.0, 2.0), ("Bo'ria", "", 3.0, 4.0)]
    statuses = {(r.kind, r.item, r.status) for r in report.collect()}
    assert ("page", "https://pets.test/2", "fetch_failed") in statuses
    assert ("name", "Nowhere", "not_found") in statuses
    responses = spark.read.parquet(str(tmp_path / "live" / "fetched" / "*" / "responses"))
    assert responses.count() == 3 and "k-test" not in "".join(r.body for r in responses.collect())


def test_written_figures(spark):
    cases = {"1,234,567": 1234567, "2.5 million": 2500000, "~3,000": 3000, "n/a": None, "": None, None: None, "12,34": None,
             "1234,567": None, "0.000001\tMILLION": 1, "~1.0000001 million": None, "3 million": 3000000, "3million": None, "1.5": None,
             "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "00000000000000000000000007": 7, "~ 5": None, "5 ": None,
             "9223372036855 million": None, "-4": None, "1,000 million": 10**9, "٣": None, "0": 0, "7\xa0million": 7000000}
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(cases)], "i int, text string")
    got = {r["i"]: r["figure"] for r in rows.select("i", written_figure(F.col("text")).alias("figure")).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_latest_figure_of_each_country(spark):
    def t(day: int) -> dt.datetime:
        return dt.datetime(2024, 1, day)

    rows = spark.createDataFrame(
        [("u", t(1), 1, "X", "500"), ("u", t(2), 1, "X", "~20"), ("v", t(2), 1, "X", "30"), ("u", t(3), 1, "X", "n/a"),
         ("u", t(3), 2, "Y", None)],
        "url string, fetched_at timestamp_ntz, row_no int, country string, populations string")
    answer = '{"results":[{"components":{"country_code":"xx"},"geometry":{"lat":1,"lng":2}}]}'
    got = {tuple(r) for r in B.country_populations(rows, _responses(spark, [("X", 200, answer)])).collect()}
    assert got == {("X", "xx", 1.0, 2.0, 30, 20, 500, 3, 4), ("Y", None, None, None, None, None, None, 0, 1)}


def test_pages_are_passed_on_one_by_one():
    page = PAGE.replace("<tr><th>Sub heading</th></tr>", "")
    schema = pa.schema([("url", pa.string()), ("fetched_at", pa.timestamp("us")), ("http_status", pa.int32()), ("html", pa.string())])
    batch = pa.RecordBatch.from_pylist(
        [{"url": f"u{i}", "http_status": 200, "html": page if i % 2 else None} for i in range(4)], schema=schema)
    served = []

    def pages():
        served.append(1)
        yield batch
        served.append(2)
        yield batch

    out = table_rows(pages(), "cats")
    assert [next(out).num_rows for _ in range(4)] == [1, 3, 1, 3] and served == [1]
    assert next(out)["url"].to_pylist() == ["u0"] and served == [1, 2]


def test_database_append_binds_values_in_batches(spark, monkeypatch):
    # No database: the writer's last step is replaced and its options are recorded.
    calls = []
    options = DataFrameWriter.option

    def option(self, key, value):
        calls.append((key, value))
        return options(self, key, value)

    monkeypatch.setattr(DataFrameWriter, "option", option)
    monkeypatch.setattr(DataFrameWriter, "mode", lambda self, mode: calls.append(("mode", mode)) or self)
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda self, url, table, properties: calls.append(
        (url, table, properties, self._df.columns)))
    rows = spark.createDataFrame([("Côte d'Ivoire", None, 1.0, 2.0, "x")],
                                 "country string, country_code string, latitude double, longitude double, extra string")
    monkeypatch.setattr(J, "jdbc_read", lambda spark, url, table, properties: ("read back", url, table, properties))
    url, login = "jdbc:made-up:db", {"user": "u"}
    assert J.country_db_append(rows, url, login) == ("read back", url, "country", login)
    assert ("mode", "append") in calls and ("batchsize", "1000") in calls and ("isolationLevel", "READ_COMMITTED") in calls
    assert calls[-1] == (url, "country", login, B.COUNTRY_COLUMNS)
