"""A stored ledger of answers to web requests, so that nothing is asked twice.

Requests are made in rounds. Each round asks once for URLs that have no final answer yet. A task's answers are stored when it
ends and count from then on, even if other tasks or the whole run fail later. A run that is started again asks only
for what is missing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitemart.operators.keys import assign_ids
from kitemart.sources.http import UrllibTransport
from kitemart.sources.sinks import new_run_id

# ``answer`` numbers the answers of a URL from 1. After a final one the URL is not asked for again.
ANSWERS = "url string, answer long, status int, body string, error string, final boolean"

# Takes the URLs to ask for with the number of answers that each has (url, answers); returns rows like the ledger's.
Requests = Callable[[DataFrame], DataFrame]


def http_requests(transport_factory=UrllibTransport, urls_per_task: int = 20, most_answers: int = 3,
                  at_once: int = 20) -> Requests:
    """Requests over HTTP, with one transport for each task, whose threads make up to ``at_once`` requests at a time.

    Status 200 is final, and so is any answer after ``most_answers - 1`` others. A lost task asks again for at most
    ``urls_per_task`` URLs.
    """
    schema = pa.schema([("url", pa.string()), ("answer", pa.int64()), ("status", pa.int32()), ("body", pa.string()),
                        ("error", pa.string()), ("final", pa.bool_())])

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transport = transport_factory()
        with ThreadPoolExecutor(at_once) as pool:
            for batch in batches:
                urls = batch["url"].to_pylist()
                replies = pool.map(lambda url: transport.get(url, None), urls)
                for url, answers, (status, body, error) in zip(urls, batch["answers"].to_pylist(), replies, strict=True):
                    final = status == 200 or answers + 1 >= most_answers
                    row = {"url": url, "answer": answers + 1, "status": status, "body": body, "error": error, "final": final}
                    yield pa.RecordBatch.from_pylist([row], schema=schema)

    def request(asked: DataFrame) -> DataFrame:
        numbered = assign_ids(asked, "n", start=0)
        tasks = -(-numbered.count() // urls_per_task)
        dealt = numbered.repartitionById(max(1, tasks), (F.col("n") / urls_per_task).cast("int"))
        return dealt.select("url", "answers").mapInArrow(fetch, ANSWERS)

    return request


def stored_answers(spark: SparkSession, location: str) -> DataFrame:
    """Every answer in the ledger at ``location``, also those of runs that failed."""
    return spark.read.schema(ANSWERS).option("recursiveFileLookup", "true").parquet(location)


def fetch_missing(spark: SparkSession, urls: DataFrame, location: str, requests: Requests | None = None,
                  urls_per_round: int = 1_000_000) -> DataFrame:
    """Ask for the distinct non-NULL ``url`` values until each has a final answer, and return the last answer of each.

    Answers are added to the ledger at ``location``, which is made if absent. ``requests`` makes the requests, by
    default over HTTP. Returns (url, answers, status, body, error), where answers counts those stored. A round that
    brings no answer ends the run; its URLs are then missing or have the answer before.
    """
    requests = requests or http_requests()
    spark.createDataFrame([], ANSWERS).write.mode("ignore").parquet(f"{location}/start")
    wanted = urls.select("url").filter(F.col("url").isNotNull()).distinct()
    while True:
        known = stored_answers(spark, location).groupBy("url").agg(
            F.max("answer").alias("answers"), F.bool_or("final").alias("final"))
        missing = wanted.join(known, "url", "left").filter(~F.coalesce("final", F.lit(False)))
        missing = missing.select("url", F.coalesce("answers", F.lit(0)).cast("long").alias("answers")).limit(urls_per_round)
        missing = missing.checkpoint()
        if missing.isEmpty():
            break
        # The second commit algorithm publishes each task's file when the task ends, not when the job does.
        path = f"{location}/{new_run_id()}"
        requests(missing).write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(path)
        if spark.read.schema(ANSWERS).parquet(path).isEmpty():
            break
    last = stored_answers(spark, location).groupBy("url").agg(F.max(F.struct("answer", "status", "body", "error")).alias("last"))
    return wanted.join(last, "url").select("url", F.col("last.answer").alias("answers"), "last.status", "last.body", "last.error")
