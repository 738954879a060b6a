"""Documents that contain items of a benchmark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitemart.llm.tables import id_and_text, stored

WORDS = 5


def _words() -> Column:
    """The words of a text; case and punctuation don't count."""
    return F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")), " ")


def _shingles(texts: DataFrame) -> DataFrame:
    """One row (id, shingle) for each run of five words."""
    cut = texts.select("id", _words().alias("w")).where(F.size("w") >= WORDS)
    last = F.size("w") - (WORDS - 1)
    shifted = [F.slice("w", i + 1, last).alias(f"w{i}") for i in range(WORDS)]
    return cut.select("id", F.inline(F.arrays_zip(*shifted)))


def _hash() -> Column:
    return F.xxhash64(*[f"w{i}" for i in range(WORDS)])


def _runs(length: int) -> Column:
    """All runs of so many words in ``w``. A shorter text has itself as its only run."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (length - 1), F.lit(1)))
    return F.transform(starts, lambda start: F.array_join(F.slice("w", start, length), " "))


def _with_short_items(texts: DataFrame, items: DataFrame, percent: int) -> DataFrame | None:
    """Pairs (id, item_id, n_shared, n_item) for items under five words, each one shingle of its own length."""
    cut = items.select(F.col("id").alias("item_id"), _words().alias("w")).where("w[0] != ''")
    whole = cut.groupBy("item_id").agg(F.max(F.size("w")).alias("longest"), F.collect_set(F.array_join("w", " ")).alias("runs"))
    short = stored(whole.where(F.col("longest") < WORDS).select("item_id", F.size("runs").cast("long").alias("n_item"),
                                                                F.explode("runs").alias("run")), "short-items")
    # At most four lengths.
    lengths = [r[0] for r in short.select(F.size(F.split("run", " "))).distinct().collect()]
    if not lengths:
        return None
    held = texts.select("id", _words().alias("w")).select(
        "id", F.explode(F.array_distinct(F.concat(*[_runs(n) for n in lengths]))).alias("run"))
    return (held.join(short, "run").select("id", "item_id", "n_item", "run").distinct()
            .groupBy("id", "item_id", "n_item").agg(F.count("*").alias("n_shared"))
            .where(F.col("n_shared") * 100 >= F.col("n_item") * percent).select("id", "item_id", "n_shared", "n_item"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, percent: int = 80,
                           id_col: str = "doc_id", text_col: str = "text",
                           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs (doc_id, item_id, n_shared, n_item, containment) where the document holds at least
    ``percent`` % of the item's five-word shingles.

    Items are partitioned by size. Each gets a MinHash signature, its smallest shingle hashes,
    just long enough for its size that a document without any of them holds too little of the
    item. A document's own signature is all its hashes up to the largest one in use. Documents that
    meet a signature are then compared exactly, shingle by shingle.

    An item under five words is one shingle of its own length. Null and empty texts match nothing; rows without an id take no part;
    repeated rows of one id count once.
    """
    items = id_and_text(benchmark, item_col, item_text_col).where("id is not null")
    shingles = _shingles(items).distinct().withColumn("hash", _hash())
    sizes = shingles.groupBy("id").agg(F.count("*").alias("n_item"), F.sort_array(F.collect_set("hash")).alias("hashes"))
    spare = F.floor(F.col("n_item") * (100 - percent) / 100).cast("int")
    signatures = stored(sizes.select(F.col("id").alias("item_id"), "n_item",
                                     F.explode(F.slice("hashes", F.lit(1), spare + 1)).alias("hash")), "signatures")
    largest = signatures.agg(F.max("hash")).first()[0]
    texts = id_and_text(docs, id_col, text_col).where("id is not null")
    sketch = _shingles(texts).select("id", _hash().alias("hash")).where(F.col("hash") <= F.lit(largest).cast("long"))
    candidates = stored(sketch.join(signatures, "hash").select("id", "item_id", "n_item").distinct(), "candidates")

    found = texts.join(candidates.select("id").distinct(), "id", "left_semi")
    names = [f"w{i}" for i in range(WORDS)]
    wanted = shingles.select(F.col("id").alias("item_id"), *names)
    shared = (_shingles(found).join(wanted, names).select("id", "item_id", *names).distinct()
              .groupBy("id", "item_id").agg(F.count("*").alias("n_shared")))
    pairs = (shared.join(candidates, ["id", "item_id"]).where(F.col("n_shared") * 100 >= F.col("n_item") * percent)
             .select("id", "item_id", "n_shared", "n_item"))
    short = _with_short_items(texts, items, percent)
    return (pairs if short is None else pairs.unionByName(short)).select(
        F.col("id").alias("doc_id"), "item_id", "n_shared", "n_item", (F.col("n_shared") / F.col("n_item")).alias("containment"))
