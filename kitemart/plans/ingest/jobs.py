"""Entry points of the ingest jobs, reading ``<root>/country_pages.parquet`` and
``<root>/geocode_responses.parquet`` (the stored crawl and stored geocoder answers)."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kitemart.plans.ingest import builders as B
from kitemart.plans.ingest.history import merge_history
from kitemart.session import fresh_location, prepare
from kitemart.sources.http import UrllibTransport, http_fetch
from kitemart.sources.ledger import fetch_missing, http_requests
from kitemart.sources.sinks import jdbc_append, jdbc_read
from kitemart.sources.tables import read_table

COUNTRY = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_table(spark, root, "country_pages"), read_table(spark, root, "geocode_responses")


def page_latest_fetch_job(spark: SparkSession, root: str) -> DataFrame:
    return B.page_latest_fetch(_inputs(spark, root)[0])


def html_table_extract_job(spark: SparkSession, root: str) -> DataFrame:
    return B.extracted_rows(_inputs(spark, root)[0])


def country_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return B.country_rows(B.extracted_rows(_inputs(spark, root)[0]))


def geocode_parse_job(spark: SparkSession, root: str) -> DataFrame:
    return B.geocode_parse(_inputs(spark, root)[1]).drop("body")


def geocode_enrich_job(spark: SparkSession, root: str) -> DataFrame:
    pages, responses = _inputs(spark, root)
    return B.geocode_enrich(B.country_rows(B.extracted_rows(pages)), responses)


def unmatched_countries_job(spark: SparkSession, root: str) -> DataFrame:
    pages, responses = _inputs(spark, root)
    enriched = B.geocode_enrich(B.country_rows(B.extracted_rows(pages)), responses)
    return B.unmatched_countries(enriched, responses)


def country_populations_job(spark: SparkSession, root: str) -> DataFrame:
    pages, responses = _inputs(spark, root)
    return B.country_populations(B.country_rows(B.extracted_rows(B.page_latest_fetch(pages))), responses)


def country_history_job(spark: SparkSession, root: str) -> DataFrame:
    rows = B.country_rows(B.extracted_rows(_inputs(spark, root)[0]))
    return merge_history(spark, rows, fresh_location(spark, "country-history"))


def http_fetch_job(spark: SparkSession, root: str) -> DataFrame:
    """GET every distinct crawled URL again; network failures come back as errors.

    The answers are stored first, so reading the result again makes no requests.
    """
    pages = _inputs(spark, root)[0]
    requests = http_requests(lambda: UrllibTransport(timeout=5.0, retries=1), most_answers=1)
    return fetch_missing(spark, pages, fresh_location(spark, "fetched"), requests).drop("answers")


# ---------------------------------------------------------------- the country table

def ensure_country_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the country table at ``location`` if the catalog does not have it yet."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in COUNTRY.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{location}'")


def run_ingest(spark: SparkSession, pages: DataFrame, responses: DataFrame, target: str,
               table: str = "country") -> tuple[DataFrame, DataFrame]:
    """One ingest run: save the inputs it used, append the ok rows to the country
    table (created if absent), and write a status report of failed pages and names.

    Returns the appended rows and the status report. A rerun appends the same rows
    again, as an append-only load does.
    """
    run = f"{target.rstrip('/')}/runs/{uuid.uuid4().hex[:12]}"
    pages.write.mode("errorifexists").parquet(f"{run}/raw_pages")
    responses.write.mode("errorifexists").parquet(f"{run}/raw_responses")
    raw_pages = spark.read.parquet(f"{run}/raw_pages")
    raw_responses = spark.read.parquet(f"{run}/raw_responses")
    latest = B.page_latest_fetch(raw_pages)
    extracted = B.extracted_rows(latest).checkpoint(eager=True)
    enriched = B.geocode_enrich(B.country_rows(extracted), raw_responses).checkpoint(eager=True)
    failed_pages = extracted.filter(F.col("status") != "ok").select(
        F.lit("page").alias("kind"), F.col("url").alias("item"), "status")
    unmatched = enriched.filter(F.col("status") != "ok").select(
        F.lit("name").alias("kind"), F.col("country").alias("item"), "status").distinct()
    report = failed_pages.unionByName(unmatched)
    report.write.mode("errorifexists").parquet(f"{run}/status")
    rows = enriched.filter(F.col("status") == "ok").select(*B.COUNTRY_COLUMNS)
    ensure_country_table(spark, table, f"{target.rstrip('/')}/{table}")
    rows.select(*[F.col(f.name).cast(f.dataType) for f in COUNTRY.fields]).write.insertInto(table)
    return rows, spark.read.parquet(f"{run}/status")


def fetch_pages(urls: DataFrame, transport_factory=UrllibTransport,
                partitions: int = 8) -> DataFrame:
    """GET each URL once; rows shaped like stored crawls (url, fetched_at, http_status, html)."""
    fetched = http_fetch(urls.select("url").distinct(), "url", transport_factory,
                         partitions=partitions)
    return fetched.select("url", F.localtimestamp().alias("fetched_at"),
                          F.col("status").alias("http_status"),
                          F.when(F.col("status") == 200, F.col("body")).alias("html"))


def fetch_geocodes(names: DataFrame, endpoint: str, api_key: str | None,
                   transport_factory=UrllibTransport, partitions: int = 8) -> DataFrame:
    """Look each distinct name up once (GET ``endpoint?q=<name>&key=<api_key>``); rows
    shaped like stored answers (query, fetched_at, http_status, body). The key is added
    on the workers and never stored."""
    queries = names.select(F.col("country").alias("query")).filter(F.col("query").isNotNull()).distinct()
    requests = queries.select("query", F.lit(endpoint).alias("url"),
                              F.create_map(F.lit("q"), F.col("query")).alias("params"))
    fetched = http_fetch(requests, "url", transport_factory, params_col="params",
                         partitions=partitions,
                         secret_params={"key": api_key} if api_key else None, keep=["query"])
    return fetched.select("query", F.localtimestamp().alias("fetched_at"),
                          F.col("status").alias("http_status"), "body")


def run_live_ingest(spark: SparkSession, urls: DataFrame, endpoint: str, api_key: str | None,
                    target: str, table: str = "country", transport_factory=UrllibTransport,
                    partitions: int = 8) -> tuple[DataFrame, DataFrame]:
    """Fetch the pages and the geocoder answers over HTTP, then run the stored-input ingest.

    Raw pages and raw answers are written before anything is parsed, so later steps and
    reruns read them from storage instead of calling the services again.
    """
    staging = f"{target.rstrip('/')}/fetched/{uuid.uuid4().hex[:12]}"
    fetch_pages(urls, transport_factory, partitions).write.mode("errorifexists").parquet(
        f"{staging}/pages")
    pages = spark.read.parquet(f"{staging}/pages")
    names = B.country_rows(B.extracted_rows(B.page_latest_fetch(pages)))
    fetch_geocodes(names, endpoint, api_key, transport_factory, partitions).write.mode(
        "errorifexists").parquet(f"{staging}/responses")
    responses = spark.read.parquet(f"{staging}/responses")
    return run_ingest(spark, pages, responses, target, table)


def country_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    pages, responses = _inputs(spark, root)
    table = f"country_{uuid.uuid4().hex[:8]}"
    rows, _ = run_ingest(spark, pages, responses, fresh_location(spark, "ingest"), table)
    return rows


# ---------------------------------------------------------------- merge by name

def upsert_countries(spark: SparkSession, rows: DataFrame, location: str) -> DataFrame:
    """Merge rows into the country table at ``location``, one current row per name.

    Each merge that changes something writes a complete new version beside the old
    ones and then a commit record naming it; readers take the latest committed
    version, so a stopped merge is invisible and nothing is deleted. A merge that
    changes nothing writes nothing.
    """
    base = location.rstrip("/")
    commits = _country_commits(spark, base)
    current = (spark.read.parquet(f"{base}/versions/{commits[-1]}") if commits
               else spark.createDataFrame([], COUNTRY))
    incoming = rows.select(*[F.col(f.name).cast(f.dataType) for f in COUNTRY.fields]).distinct()
    # Read by both comparisons and the write, so the pages are read only once.
    incoming = incoming.checkpoint(eager=True)
    kept = current.join(incoming.select("country"), "country", "left_anti")
    merged = kept.unionByName(incoming)
    changed = merged.exceptAll(current).limit(1).count() + current.exceptAll(merged).limit(1).count()
    if commits and changed == 0:
        return current
    version = f"{len(commits) + 1:06d}-{uuid.uuid4().hex[:8]}"
    merged.write.mode("errorifexists").parquet(f"{base}/versions/{version}")
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode(
        "errorifexists").json(f"{base}/commits/{version}")
    return spark.read.parquet(f"{base}/versions/{version}")


def _country_commits(spark: SparkSession, base: str) -> list[str]:
    try:
        rows = (spark.read.schema("version string").option("recursiveFileLookup", "true")
                .json(f"{base}/commits").collect())
    except AnalysisException as error:
        # Only a folder that doesn't exist yet is an empty table.
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(r["version"] for r in rows)


def country_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    pages, responses = _inputs(spark, root)
    return upsert_countries(spark, B.country_ingest(pages, responses),
                            fresh_location(spark, "country_merge"))


# ---------------------------------------------------------------- database load

def country_db_append(rows: DataFrame, url: str, properties: dict,
                      table: str = "country") -> DataFrame:
    """Append the rows to ``table`` in the database at ``url`` (created if absent) with
    bound, batched inserts, and return the table's whole contents read back."""
    jdbc_append(rows.select(*B.COUNTRY_COLUMNS), url, table, properties)
    return jdbc_read(rows.sparkSession, url, table, properties)
