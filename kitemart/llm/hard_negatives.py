"""Hard negatives for contrastive training, found exactly over labelled integer vectors.

Anchors are joined into minimum spanning trees. The inner product of a row with an anchor differs from that with the
anchor's parent by at most the distance of the two anchors times the row's norm. So the scores at a parent bound those
at its children, and only rows whose bounds reach an anchor's score window are scored again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitemart.llm.tables import stored
from kitemart.operators.keys import assign_ids_in_order

ANCHOR_BLOCK = 512
ROW_BLOCK = 8192


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A minimum spanning tree: points in an order in which parents come first, the parent's place in that order (-1 for
    the first point), and the distance to it."""
    count = len(points)
    order, parent, edge = np.zeros(count, int), np.full(count, -1), np.zeros(count)
    distance, nearest = np.full(count, np.inf), np.full(count, -1)
    distance[:1] = 0
    for place in range(count):
        point = int(distance.argmin())
        order[place], parent[place], edge[place] = point, nearest[point], distance[point]
        apart = np.sqrt(((points - points[point]) ** 2).sum(1))
        closer = apart < distance
        distance[closer], nearest[closer] = apart[closer], place
        distance[order[:place + 1]] = np.inf
    return order, parent, edge


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows, in floats while their inner products are exact in them."""
    whole = np.stack(vectors.to_list()).astype(np.int64)
    largest = float(np.abs(whole).max(initial=0))
    return whole.astype(float) if largest ** 2 * max(1, whole.shape[1]) < 2 ** 52 else whole


def scored_rows(anchors: np.ndarray, parent: np.ndarray, edge: np.ndarray, low: np.ndarray, high: np.ndarray,
                rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each anchor, the rows that may score between ``low`` and ``high``, and their exact scores."""
    norms = np.sqrt((rows.astype(float) ** 2).sum(1))
    slack = 1e-6 + 1e-9 * norms * np.sqrt((anchors.astype(float) ** 2).sum(1).max(initial=0))
    middle, spread = np.zeros((len(anchors), len(rows))), np.zeros((len(anchors), len(rows)))
    for place, anchor in enumerate(anchors):
        if parent[place] < 0:
            middle[place] = rows @ anchor
            spread[place] = slack
        else:
            middle[place] = middle[parent[place]]
            spread[place] = spread[parent[place]] + edge[place] * norms + slack
        near = np.flatnonzero((middle[place] + spread[place] >= low[place]) & (middle[place] - spread[place] <= high[place]))
        scores = (rows[near] @ anchor.astype(rows.dtype)).astype(np.int64)
        middle[place, near], spread[place, near] = scores, slack[near]
        yield near, scores


def _blocks(rows: Column, size: int) -> Column:
    return F.greatest(F.ceil(rows / size), F.lit(1)).cast("long")


def _each(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))


def best_positives(rows: DataFrame, anchors: DataFrame, count: int) -> DataFrame:
    """The ``count`` rows of an anchor's label with the highest scores: (anchor_id, positive_id, positive_score).

    A label is cut into blocks of bounded size on both sides, so a frequent one is shared by many tasks.
    """
    of = ["width", "label"]
    sizes = rows.groupBy(of).agg(_blocks(F.count("*"), ROW_BLOCK).alias("row_blocks")).join(
        anchors.groupBy(of).agg(_blocks(F.count("*"), ANCHOR_BLOCK).alias("anchor_blocks")), of)
    row_block, anchor_block = (F.pmod(F.xxhash64("id"), F.col(c)) for c in ("row_blocks", "anchor_blocks"))
    left = anchors.join(sizes, of).select(*of, "id", "vector", anchor_block.alias("a"), _each(F.col("row_blocks")).alias("b"))
    right = rows.join(sizes, of).select(*of, "id", "vector", row_block.alias("b"), _each(F.col("anchor_blocks")).alias("a"))

    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []}, dtype="int64")]
        if len(anchors) and len(rows):
            points, ids = matrix(rows["vector"]), rows["id"].to_numpy()
            for anchor, vector in zip(anchors["id"], matrix(anchors["vector"]), strict=True):
                scores = (points @ vector.astype(points.dtype)).astype(np.int64)
                best = np.lexsort((ids, -scores))[:count + 1]
                best = best[ids[best] != anchor][:count]
                found.append(pd.DataFrame({"anchor_id": anchor, "positive_id": ids[best], "positive_score": scores[best]}))
        return pd.concat(found)

    keys = [*of, "a", "b"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(
        search, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).drop("rank")


def anchor_trees(anchors: DataFrame) -> DataFrame:
    """Anchors in blocks, each a spanning tree: adds the block, the place in it, the parent's place and the distance to it.

    Vectors whose first components have equal signs are put together, to keep distances short.
    """
    signs = F.transform(F.slice("vector", 1, 16), lambda x: x < 0)
    numbered = assign_ids_in_order(anchors.withColumn("signs", signs), ["width", "signs", "id"], "number", start=0)
    blocks = numbered.withColumn("a", F.floor(F.col("number") / ANCHOR_BLOCK)).drop("number", "signs")

    def connect(block: pd.DataFrame) -> pd.DataFrame:
        order, parent, edge = spanning_tree(np.stack(block["vector"].to_list()).astype(float))
        return block.iloc[order].assign(place=np.arange(len(order)), parent=parent, edge=edge)

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in blocks.schema)
    return blocks.groupBy("width", "a").applyInPandas(connect, f"{kept}, place int, parent int, edge double")


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """For each anchor and positive, the best-scoring rows of other labels in a window below the positive's score.

    Both inputs have the columns id (long), vector (array of long) and label. An anchor's positives are the rows of its
    label with the highest inner products; its own id is left out. Negatives score from ``low_percent`` to
    ``high_percent`` of the positive's score, so a positive with a score below zero has none. Ties go to the smaller id.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score). Rows with a null in id, vector
    or label take no part; vectors of different lengths are not compared; a repeated row counts each time; empty tables
    give no rows; further columns are ignored. A hundred times a score must fit in 64 bits.

    Anchors and rows meet in blocks of bounded size, so no task holds either side whole.
    """
    valid = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
             & ~F.exists("vector", lambda x: x.isNull()))
    rows, anchors = (stored(d.where(valid).select("id", "label", "vector", F.size("vector").alias("width")), "labelled-vectors")
                     for d in (rows, anchors))
    pairs = stored(best_positives(rows, anchors, positives), "positives")
    found = F.collect_list(F.struct("positive_score", "positive_id"))
    chosen = pairs.groupBy("anchor_id").agg(F.sort_array(found).alias("positives"))
    trees = stored(anchor_trees(anchors), "anchor-trees").join(chosen, F.col("id") == F.col("anchor_id"), "left")
    row_blocks, anchor_blocks = max(1, -(-rows.count() // ROW_BLOCK)), max(1, -(-anchors.count() // ANCHOR_BLOCK))
    left = trees.select("width", "a", "id", "label", "vector", "place", "parent", "edge",
                        F.col("positives.positive_id").alias("positive_ids"),
                        F.col("positives.positive_score").alias("positive_scores"), _each(F.lit(row_blocks)).alias("b"))
    right = rows.withColumn("b", F.pmod(F.xxhash64("id"), F.lit(row_blocks))).withColumn("a", _each(F.lit(anchor_blocks)))

    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        columns = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
        found = [pd.DataFrame({c: [] for c in columns}, dtype="int64")]
        if len(anchors) and len(rows):
            anchors = anchors.sort_values("place")
            scores_of = [np.zeros(0, np.int64) if s is None else np.asarray(s) for s in anchors["positive_scores"]]
            low = np.array([min(s[s >= 0], default=np.inf) * low_percent / 100 for s in scores_of])
            high = np.array([max(s[s >= 0], default=-np.inf) * high_percent / 100 for s in scores_of])
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            scored = scored_rows(matrix(anchors["vector"]), anchors["parent"].to_numpy(), anchors["edge"].to_numpy(), low, high,
                                 matrix(rows["vector"]))
            for anchor, label, positive_ids, positive_scores, (near, scores) in zip(
                    anchors["id"], anchors["label"], anchors["positive_ids"], scores_of, scored, strict=True):
                other = labels[near] != label
                near, scores = near[other], scores[other]
                order = np.lexsort((ids[near], -scores))
                near, scores = near[order], scores[order]
                for positive, limit in zip(() if positive_ids is None else positive_ids, positive_scores, strict=True):
                    fits = (100 * scores >= low_percent * limit) & (100 * scores <= high_percent * limit)
                    best = np.flatnonzero(fits)[:negatives]
                    if len(best):
                        found.append(pd.DataFrame({"anchor_id": anchor, "positive_id": positive, "negative_id": ids[near[best]],
                                                   "positive_score": limit, "negative_score": scores[best]}))
        return pd.concat(found)

    keys = ["width", "a", "b"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(
        search, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
