"""Builders of the ingest steps.

Pages -> latest version per URL -> first table of class ``cats`` -> country rows ->
one geocoder lookup per distinct name -> parsed first result -> enriched rows. Every
step returns a DataFrame with a status column for what failed, so one bad page or
answer never stops the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitemart.functions.expressions import json_text_kind, json_value, written_figure
from kitemart.sources.html import html_table_extract

COUNTRY_COLUMNS = ["country", "country_code", "latitude", "longitude"]


def page_latest_fetch(pages: DataFrame) -> DataFrame:
    """Per URL, the crawl with the greatest fetched_at, then the greatest html (NULL lowest)."""
    best = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "html", "http_status"))
                                    .alias("p"))
    return best.select("url", "p.fetched_at", "p.http_status", "p.html")


def extracted_rows(pages: DataFrame, table_class: str = "cats") -> DataFrame:
    """The table rows of each distinct page, with a status per page."""
    return html_table_extract(pages.distinct(), table_class)


def country_rows(extracted: DataFrame) -> DataFrame:
    """The first two cells of every ``ok`` row as country and populations (text)."""
    ok = extracted.filter(F.col("status") == "ok")
    return ok.select("url", "fetched_at", "row_no",
                     F.get(F.col("cells"), 0).alias("country"),
                     F.get(F.col("cells"), 1).alias("populations"))


def geocode_parse(responses: DataFrame) -> DataFrame:
    """Status and first-result fields of each stored geocoder response."""
    v = json_value(F.col("body"))
    r = responses.select("query", "fetched_at", "http_status", "body", v.alias("v"))
    results = F.try_variant_get(F.col("v"), "$.results", "variant")
    first = F.try_variant_get(F.col("v"), "$.results[0]", "variant")
    comp = F.try_variant_get(first, "$.components", "variant")
    geo = F.try_variant_get(first, "$.geometry", "variant")
    http_bad = F.coalesce(F.col("http_status") != 200, F.lit(True)) | F.col("body").isNull()
    not_object = (F.col("v").isNull() | (json_text_kind(F.col("v")) != "object")
                  | results.isNull() | (json_text_kind(results) != "array"))
    empty = F.try_variant_get(F.col("v"), "$.results", "array<variant>")
    first_bad = (comp.isNull() | (json_text_kind(comp) != "object")
                 | geo.isNull() | (json_text_kind(geo) != "object"))
    status = (F.when(http_bad, F.lit("http_error"))
              .when(not_object, F.lit("invalid_json"))
              .when(F.size(empty) == 0, F.lit("no_results"))
              .when(first_bad, F.lit("invalid_json"))
              .otherwise(F.lit("ok")))
    code_v = F.try_variant_get(comp, "$.country_code", "variant")
    code = (F.when(code_v.isNull(), F.lit(""))
            .when(F.is_variant_null(code_v), F.lit(None).cast("string"))
            .otherwise(F.try_variant_get(code_v, "$", "string")))
    lat = F.try_variant_get(geo, "$.lat", "double")
    lng = F.try_variant_get(geo, "$.lng", "double")
    ok = F.col("status") == "ok"
    parsed = r.withColumn("status", status)
    return parsed.select("query", "fetched_at", "status",
                         F.when(ok, code).alias("country_code"),
                         F.when(ok, lat).alias("latitude"),
                         F.when(ok, lng).alias("longitude"),
                         "body")


def best_answers(responses: DataFrame) -> DataFrame:
    """One ``ok`` answer per query text: the latest, then the greatest body text."""
    ok = geocode_parse(responses).filter(F.col("status") == "ok")
    best = ok.groupBy("query").agg(F.max(F.struct(
        "fetched_at", "body", "country_code", "latitude", "longitude")).alias("a"))
    return best.select("query", "a.country_code", "a.latitude", "a.longitude")


def geocode_enrich(rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Attach the answer for each row's exact country text, or status ``not_found``."""
    answers = best_answers(responses).withColumn("_found", F.lit(True))
    joined = rows.join(answers, rows["country"] == answers["query"], "left")
    return joined.select("url", "fetched_at", "row_no", "country", "country_code", "latitude",
                         "longitude",
                         F.when(F.col("_found"), F.lit("ok")).otherwise(F.lit("not_found"))
                         .alias("status"))


def country_populations(rows: DataFrame, responses: DataFrame) -> DataFrame:
    """One figure per country from the population texts of ``country_rows``, with the country's location.

    ``population`` is the figure of the latest crawl that states one, the largest if several do.
    """
    read = rows.select("country", "fetched_at", written_figure(F.col("populations")).alias("figure"))
    latest = F.max(F.when(F.col("figure").isNotNull(), F.struct("fetched_at", "figure")))
    per_country = read.groupBy("country").agg(
        latest["figure"].alias("population"), F.min("figure").alias("lowest"), F.max("figure").alias("highest"),
        F.count("figure").alias("figures"), F.count(F.lit(1)).alias("rows"))
    located = per_country.join(best_answers(responses), F.col("country") == F.col("query"), "left")
    return located.select("country", "country_code", "latitude", "longitude", "population", "lowest", "highest",
                          "figures", "rows")


def unmatched_countries(enriched: DataFrame, responses: DataFrame) -> DataFrame:
    missing = enriched.filter(F.col("status") == "not_found").groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"))
    asked = responses.select(F.col("query").alias("_q")).distinct().withColumn("_asked", F.lit(True))
    out = missing.join(asked, missing["country"] == asked["_q"], "left")
    return out.select("country", "rows", F.coalesce("_asked", F.lit(False)).alias("looked_up"))


def ingest_rows(pages: DataFrame, responses: DataFrame, table_class: str = "cats") -> DataFrame:
    """The enriched rows of the latest pages (all statuses)."""
    latest = page_latest_fetch(pages)
    return geocode_enrich(country_rows(extracted_rows(latest, table_class)), responses)


def country_ingest(pages: DataFrame, responses: DataFrame, table_class: str = "cats") -> DataFrame:
    enriched = ingest_rows(pages, responses, table_class)
    return enriched.filter(F.col("status") == "ok").select(*COUNTRY_COLUMNS)
