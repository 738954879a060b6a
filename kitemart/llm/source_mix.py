"""Mixing the sources of a corpus to target weights, over many output shards.

Each source's documents, in a shuffled order and repeated as often as needed, form a stream of words that ends at the
source's target. The stream is cut into blocks. A splitting tree deals the blocks to the shards: at each node the
blocks of every source are divided between the two halves of the shards by a multivariate hypergeometric draw, as if
they were drawn from one urn. All draws follow from a seed, so any task can work out its own shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitemart.llm.tables import stored

WORDS = r"[^\x20\x09-\x0D]+"


def word_targets(sizes: list[int], weights: list[float], most_repeats: float) -> list[float]:
    """Share the sum of ``sizes`` by weight. No target exceeds ``most_repeats`` times its size; what is over goes to the
    others by weight."""
    targets = [0.0] * len(sizes)
    open_sources = [i for i, w in enumerate(weights) if w > 0]
    left = float(sum(sizes))
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if weights[i] * unit > most_repeats * sizes[i]]
        for i in full or open_sources:
            targets[i] = float(most_repeats * sizes[i]) if full else weights[i] * unit
        left -= sum(targets[i] for i in full)
        open_sources = [i for i in open_sources if i not in set(full)] if full else []
    return targets


def shard_blocks(shard: int, shards: int, blocks: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The blocks of each source that one shard holds: (first rank, number).

    Walks down the splitting tree. The blocks of a source are ranked; the left half of a node takes the lower ranks.
    """
    total = int(blocks.sum())
    first, count = np.zeros_like(blocks), blocks.copy()
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        draw = np.random.default_rng([seed, low, high])
        left = draw.multivariate_hypergeometric(count, middle * total // shards - low * total // shards, method="marginals")
        if shard < middle:
            count, high = left, middle
        else:
            first, count, low = first + left, count - left, middle
    return first, count


def shuffled(ranks: np.ndarray, count: int, key: int) -> np.ndarray:
    """Which of ``count`` blocks stands at each rank of a pseudo-random order, without the whole order in memory.

    Four rounds of a Feistel network permute the numbers of the next even bit length; numbers past the end are permuted
    again.
    """
    half = np.uint64(max(1, (int(count - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = ranks.astype(np.uint64)
    again = np.ones(len(out), bool)
    while again.any():
        left, right = out[again] >> half, out[again] & mask
        for step in range(4):
            mixed = (right + np.uint64((key * 4 + step) & 0xFFFFFFFF)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[again] = left << half | right
        again = out >= count
    return out.astype(np.int64)


def _with_starts(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, the words of a source before each of its documents in a shuffled order.

    Documents are dealt out by ranges of (source, order) and summed up within each; the sums of the ranges before are added
    afterwards, one row for each source and range.
    """

    def add_up(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, words = None, 0
        for batch in batches:
            new = batch["source_no"].to_numpy()
            sums = batch.groupby("source_no")["size"].cumsum() + np.where(new == source, words, 0)
            if len(batch):
                source, words = new[-1], int(sums.iloc[-1])
            yield batch.assign(start=sums - batch["size"])

    order = ["source_no", "_order", "id", "size"]
    ranges = docs.withColumn("_order", F.xxhash64(F.lit(seed), "id")).repartitionByRange(*order)
    ranges = ranges.sortWithinPartitions(*order).drop("_order")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranges.schema)
    summed = ranges.mapInPandas(add_up, f"{columns}, start long").withColumn("range", F.spark_partition_id())
    summed = stored(summed, "word-starts")
    held = summed.groupBy("source_no", "range").agg(F.sum("size").alias("held"))
    before = Window.partitionBy("source_no").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = held.select("source_no", "range", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    start = F.col("start") + F.col("before")
    return summed.join(offsets, ["source_no", "range"]).withColumn("start", start).drop("before", "range")


def mix_sources(docs: DataFrame, weights: dict[str | None, float], most_repeats: float = 3, block_words: int = 1 << 16,
                blocks_per_shard: int = 64, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Draw documents so that each source has its weight in the mix, which is as large as the corpus.

    One row for each time that a document is drawn: id, source, size (its words), source_size, target (words), shard, place
    (rows of a shard are read in this order) and taken (words). A document is taken whole, but the last one of a source
    is cut to end at the target. A document that isn't drawn has one row with null shard and place and taken 0.

    No source takes more than ``most_repeats`` times its words; the excess is shared among the others by weight. Sources
    without a weight are left out of the mix; a null source is one too. Null and empty texts have no words and are never
    drawn. Rows with equal ids are documents of their own. Further columns are ignored.

    Every task holds one number for each source. The splitting tree takes up to a billion blocks; choose larger blocks
    beyond that.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORDS)), F.lit(0)).cast("long")
    source = F.col(source_col).cast("string").alias("source")
    sized = stored(docs.select(F.col(id_col).cast("long").alias("id"), source, size.alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("n")).orderBy(F.asc_nulls_last("source"))
    sources = [(r["source"], r["n"]) for r in totals.collect()]
    targets = word_targets([n for _, n in sources], [weights.get(name, 0) for name, _ in sources], most_repeats)
    quotas = [int(t + 0.5) for t in targets]
    blocks = np.array([-(-q // block_words) for q in quotas], np.int64)
    shards = max(1, -(-int(blocks.sum()) // blocks_per_shard))
    table = spark.createDataFrame(
        [(i, name, n, t, q) for i, ((name, n), t, q) in enumerate(zip(sources, targets, quotas, strict=True))],
        "source_no int, _source string, source_size long, target double, quota long")

    def deal(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, count = shard_blocks(int(shard), shards, blocks, seed)
                for source in np.flatnonzero(count):
                    ranks = np.arange(first[source], first[source] + count[source])
                    numbers = shuffled(ranks, int(blocks[source]), seed + int(source))
                    yield pd.DataFrame({"source_no": source, "block": numbers, "shard": shard})

    dealt = spark.range(shards).mapInPandas(deal, "source_no int, block long, shard long")
    known = sized.join(table.select("source_no", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = _with_starts(known, seed)
    copies = F.when((F.col("size") > 0) & (F.col("quota") > F.col("start")),
                    F.sequence(F.lit(0).cast("long"), F.floor((F.col("quota") - F.col("start") - 1) / F.col("source_size"))))
    drawn = placed.join(table.drop("_source"), "source_no").withColumn("copy", F.explode_outer(copies))
    at = F.col("start") + F.col("copy") * F.col("source_size")
    # Documents that aren't drawn get numbers that no block has, so that they are spread over the tasks of the join.
    none = -1 - F.pmod(F.xxhash64("id"), F.lit(1 << 20))
    drawn = drawn.withColumn("block", F.coalesce(F.floor(at / block_words), none)).withColumn(
        "taken", F.when(F.col("copy").isNull(), 0).otherwise(F.least("size", F.col("quota") - at)).cast("long"))
    mixed = drawn.join(dealt, ["source_no", "block"], "left")
    place = F.when(F.col("shard").isNotNull(), F.xxhash64(F.lit(seed), "shard", "id", "copy"))
    return mixed.select("id", "source", "size", "source_size", "target", "shard", place.alias("place"), "taken")


def write_shards(docs: DataFrame, mix: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the drawn texts as Parquet, each shard in one file and in its shuffled order: shard, id, text, taken.

    Ids must be unique. ``taken`` below the text's number of words means that only that many words count.
    """
    drawn = mix.where("shard is not null").select("shard", "place", "id", "taken")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = drawn.join(texts, "id").repartition("shard").sortWithinPartitions("shard", "place")
    rows.select("shard", "id", "text", "taken").write.parquet(path)
