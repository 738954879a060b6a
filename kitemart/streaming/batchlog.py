"""A commit log for ``foreachBatch`` outputs: exactly-once results from at-least-once calls.

Each micro-batch writes its rows under ``tables/<name>/part=<part id>`` and then a commit
record naming the batch id and part. Readers take only committed parts, one per batch id, so a batch
that Spark replays after a failure is skipped once committed, and the parts of a
batch that stopped midway are never read. Nothing is rewritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT = "batch_id long, part string, mark string"


def _only_missing(error: AnalysisException) -> None:
    """A folder that doesn't exist yet is an empty store; anything else is an error."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


class BatchLog:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def records(self) -> list:
        """Commit records (batch_id, part, mark), one per batch id, in batch order."""
        try:
            rows = (self.spark.read.schema(_COMMIT).option("recursiveFileLookup", "true")
                    .json(f"{self.location}/commits").collect())
        except AnalysisException as error:
            _only_missing(error)
            return []
        first: dict[int, object] = {}
        for r in sorted(rows, key=lambda r: r["part"]):
            first.setdefault(r["batch_id"], r)
        return [first[k] for k in sorted(first)]

    def commits(self) -> dict[int, str]:
        return {r["batch_id"]: r["part"] for r in self.records()}

    def new_part(self, batch_id: int) -> str:
        return f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"

    def path(self, part: str, name: str) -> str:
        return f"{self.location}/tables/{name}/part={part}"

    def commit(self, batch_id: int, part: str, mark: str | None = None) -> None:
        record = self.spark.createDataFrame([(batch_id, part, mark)], _COMMIT)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.location}/commits/{part}")

    def read(self, name: str, schema: str) -> DataFrame:
        """Rows of ``name`` from committed parts only. Parts are the top partition level
        of one folder per name, so the filter prunes whole parts at listing time."""
        parts = sorted(self.commits().values())
        if not parts:
            return self.spark.createDataFrame([], schema)
        try:
            df = self.spark.read.schema(f"{schema}, part string").parquet(
                f"{self.location}/tables/{name}")
        except AnalysisException as error:
            _only_missing(error)
            return self.spark.createDataFrame([], schema)
        return df.filter(F.col("part").isin(*parts)).drop("part")

    def read_part(self, part: str, name: str, schema: str) -> DataFrame:
        """Rows of ``name`` that one committed batch wrote."""
        return self.spark.read.schema(schema).parquet(self.path(part, name))
