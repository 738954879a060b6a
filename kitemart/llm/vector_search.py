"""Exact top-k search by inner product over integer vectors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitemart.llm.tables import stored

BLOCK_ROWS = 16_384
PIVOTS = 32
PIVOT_SAMPLE = 1024
STEP = 512


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other, taken one by one."""
    chosen = [0]
    far = ((sample - sample[0]) ** 2).sum(1)
    while len(chosen) < min(count, len(sample)) and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    return sample[chosen]


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, query_table: np.ndarray, ids: np.ndarray,
                  vectors: np.ndarray, table: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The k best rows of a block for each query: (query id, ids, scores).

    By the triangle inequality, two vectors are at least as far apart as their distances to any
    pivot differ. The largest difference bounds the inner product from above. Rows are scored in
    the order of their bounds until no bound reaches the k-th best score.
    """
    norms = (vectors.astype(float) ** 2).sum(1)
    exact = vectors.astype(float) if np.abs(vectors).max(initial=0) ** 2 * max(1, vectors.shape[1]) < 2 ** 52 else vectors
    for query_id, query, own in zip(query_ids, queries, query_table, strict=True):
        apart = np.zeros(len(ids))
        for pivot in range(table.shape[1]):
            np.maximum(apart, np.abs(table[:, pivot] - own[pivot]), out=apart)
        square = float((query.astype(float) ** 2).sum())
        bound = (square + norms - apart ** 2) / 2 + 1e-9 * (square + norms) + 1e-6
        bound[ids == query_id] = -np.inf
        order = np.argsort(-bound)
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for start in range(0, len(order), STEP):
            part = order[start:start + STEP]
            if len(best) == k and bound[part[0]] < best[-1]:
                break
            part = part[bound[part] > -np.inf]
            best = np.concatenate((best, (exact[part] @ query.astype(exact.dtype)).astype(np.int64)))
            best_ids = np.concatenate((best_ids, ids[part]))
            top = np.lexsort((best_ids, -best))[:k]
            best, best_ids = best[top], best_ids[top]
        yield query_id, best_ids, best


def top_k_by_inner_product(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query its k rows of the highest inner product: (query_id, rank, vec_id, score).

    Both inputs have the columns id (long) and vector (array of long); scores must fit in 64
    bits. A query is not compared with the row of its own id. Ties go to the smaller id. Only
    vectors of one length are compared. Rows with a null id, a null vector or a null component take no part.

    Queries and rows meet in blocks of bounded size, so no task holds either side whole.
    """
    spark = vectors.sparkSession
    valid = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors, queries = (d.where(valid).select("id", "vector", F.size("vector").alias("width")) for d in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).collect()
    by_width: dict[int, list] = {}
    for row in sample:
        by_width.setdefault(row["width"], []).append(row["vector"])
    pivots = spark.sparkContext.broadcast(
        {w: choose_pivots(np.array(rows, float).reshape(len(rows), w), PIVOTS) for w, rows in by_width.items()})

    def measure(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby("width"):
                points = np.stack(part["vector"].to_list()).astype(float)
                near = pivots.value.get(width, np.zeros((0, width)))
                table = np.sqrt(np.stack([((points - p) ** 2).sum(1) for p in near], 1)) if len(near) else np.zeros((len(part), 0))
                yield part.assign(distances=list(table))

    measured = [stored(d.mapInPandas(measure, "id long, vector array<long>, width int, distances array<double>"), "pivot-table")
                for d in (vectors, queries)]
    blocks = [max(1, -(-d.count() // BLOCK_ROWS)) for d in measured]
    place = [F.pmod(F.xxhash64("id"), F.lit(n)) for n in blocks]
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in blocks]
    rows = measured[0].withColumn("part", place[0]).withColumn("query_part", every[1])
    asked = measured[1].withColumn("query_part", place[1]).withColumn("part", every[0])

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            arrays = [np.stack(d[c].to_list()) for d in (queries, rows) for c in ("vector", "distances")]
            for query_id, ids, scores in best_in_block(queries["id"].to_numpy(), arrays[0], arrays[1],
                                                       rows["id"].to_numpy(), arrays[2], arrays[3], k):
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    keys = ["width", "query_part", "part"]
    best = asked.groupBy(keys).cogroup(rows.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """Integer vectors (id, vector): each component becomes floor(scale * x). Vectors with a
    null or non-finite component are left out."""
    finite = ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))
