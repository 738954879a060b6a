"""A Merkle manifest of a data set: one root digest, and a proof for each record.

Records form one tree for each partition value, and the roots of those trees form a last one. A node is the SHA-256 digest
of its children's hexadecimal digests; a node without neighbour has one child.

Only every eighth level is stored. Proofs are made block by block: the nodes between two stored levels are computed again
from the lower one, give the siblings of each path and are then forgotten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitemart.operators.keys import assign_ids_in_order

STRIDE = 8


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def record_digest(*columns: Column) -> Column:
    """The digest of a record: each value's text with its length in bytes before it, so that values can't run
    together; a null is a dash."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _parents(nodes: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.shiftright(F.size(nodes) - 1, 1))
    return F.transform(pairs, lambda i: digest(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))))


def _steps(level: int) -> Column:
    """The levels between a stored one and the next: fewer at the top of a tree."""
    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    steps = F.greatest(F.least(height - level, F.lit(STRIDE)), F.lit(0))
    return F.slice(F.array(*[F.lit(i) for i in range(STRIDE)]), F.lit(1), steps)


def _in_blocks(nodes: DataFrame, *kept: str) -> DataFrame:
    """Neighbouring nodes of a tree in one row: tree, size, block, nodes."""
    rows = F.sort_array(F.collect_list(F.struct("pos", "digest", *[c for c in kept if c != "digest"])))
    return nodes.groupBy("tree", "size", F.shiftright("pos", STRIDE).alias("block")).agg(rows.alias("nodes"))


def _grow(leaves: DataFrame, path: str) -> int:
    """Write the leaves (tree, size, pos, digest, ...) and every eighth level above; returns the number of written levels."""
    spark = leaves.sparkSession
    leaves.write.parquet(f"{path}/0")
    largest = spark.read.parquet(f"{path}/0").agg(F.max("size")).first()[0] or 1
    written = 1
    while (largest - 1) >> (STRIDE * (written - 1)):
        blocks = _in_blocks(spark.read.parquet(f"{path}/{written - 1}"))
        top = F.aggregate(_steps(STRIDE * (written - 1)), F.col("nodes.digest"), lambda nodes, _: _parents(nodes))
        above = blocks.select("tree", "size", F.col("block").alias("pos"), F.get(top, 0).alias("digest"))
        above.write.parquet(f"{path}/{written}")
        written += 1
    return written


def write_manifest(records: DataFrame, path: str) -> None:
    """Write the manifest of ``records`` (part, id, digest) to a new folder.

    Each part is a tree of its digests in the order of ids; the trees are ordered by part, null first. Null ids come
    first and equal ids are ordered by digest. Null digests count as empty text. An empty table gives an empty manifest.
    Further columns are ignored.
    """
    spark = records.sparkSession
    leaves = records.select("part", "id", F.coalesce("digest", F.lit("")).alias("digest"))
    numbered = assign_ids_in_order(leaves, ["part", "id", "digest"], "number", start=0)
    trees = numbered.groupBy(F.col("part").alias("_part")).agg(F.min("number").alias("tree"), F.count("*").alias("size"))
    placed = numbered.join(trees, F.col("part").eqNullSafe(F.col("_part")))
    leaves = placed.select("tree", "size", (F.col("number") - F.col("tree")).alias("pos"), "digest", "id")
    levels = _grow(leaves, f"{path}/records")
    roots = spark.read.parquet(f"{path}/records/{levels - 1}").select(F.col("tree").alias("id"), "digest")
    numbered = assign_ids_in_order(roots, ["id"], "pos", start=0)
    only = numbered.select(F.lit(0).cast("long").alias("tree"), F.lit(numbered.count()).alias("size"), "pos", "digest", "id")
    tops = _grow(only, f"{path}/parts")
    spark.createDataFrame([(levels, tops)], "records int, parts int").write.json(f"{path}/levels")


def _sibling(levels: Column, place: Column, step: Column) -> Column:
    """What stands before and after a node's digest in the text that gives its parent."""
    at = F.call_function("shiftright", place, step)
    odd = at % 2 == 1
    beside = F.coalesce(F.get(F.get(levels, step), F.when(odd, at - 1).otherwise(at + 1)), F.lit(""))
    return F.struct(F.when(odd, beside).otherwise("").alias("before"), F.when(odd, F.lit("")).otherwise(beside).alias("after"))


def _proofs(levels: list[DataFrame], tops: DataFrame, *kept: str) -> DataFrame:
    """The proofs of all leaves, with the columns of ``tops`` and those of the leaves named in ``kept``.

    ``tops`` has the proof of each tree's root. ``levels`` are the stored ones from the leaves up.
    """
    of_tree = [c for c in tops.columns if c not in ("tree", "proof")]
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for level, nodes in reversed(list(enumerate(levels))):
        carried = kept if level == 0 else ()
        steps = _steps(STRIDE * level)
        between = F.aggregate(steps, F.array("nodes.digest"),
                              lambda known, _: F.concat(known, F.array(_parents(F.element_at(known, -1)))))
        blocks = _in_blocks(nodes, *carried).withColumn("levels", between).withColumn("steps", steps)
        rows = F.transform("nodes", lambda node, i: F.struct(node.alias("node"), F.transform(
            F.col("steps"), lambda step: _sibling(F.col("levels"), i, step)).alias("own")))
        found = blocks.select("tree", "block", F.explode(rows).alias("row")).join(above, ["tree", "block"])
        above = found.select("tree", F.col("row.node.pos").alias("block"), F.concat("row.own", "proof").alias("proof"), *of_tree,
                             *[F.col(f"row.node.{c}").alias(c) for c in carried])
    return above


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def verify_records(spark: SparkSession, path: str, claims: DataFrame) -> DataFrame:
    """Compare the records of a copy, given by ``claims`` (id, digest), with the manifest at ``path``.

    One row for each record of the manifest: id, leaf (its digest), subroot (of its part), root, proof (what stands before
    and after each node on the way to the root), folded_root (from the claimed digest and the proof) and verified
    (whether that is the root). A record without a claim has a null folded_root and isn't verified. If an id is
    claimed more than once, its smallest digest counts.
    """
    counts = spark.read.schema("records int, parts int").json(f"{path}/levels").first()
    parts, records = ([spark.read.parquet(f"{path}/{name}/{level}") for level in range(counts[name])]
                      for name in ("parts", "records"))
    no_steps = F.array().cast("array<struct<before: string, after: string>>")
    top = spark.range(1).select(F.col("id").alias("tree"), no_steps.alias("proof"))
    subroots = _proofs(parts, top, "id", "digest").select(
        F.col("id").alias("tree"), "proof", F.col("digest").alias("subroot"), folded(F.col("digest"), F.col("proof")).alias("root"))
    claimed = claims.groupBy(F.col("id").alias("_id")).agg(F.min("digest").alias("claimed"))
    records[0] = records[0].join(claimed, F.col("id").eqNullSafe(F.col("_id")), "left")
    proven = _proofs(records, subroots, "id", "digest", "claimed")
    result = proven.select("id", F.col("digest").alias("leaf"), "subroot", "root", "proof",
                           folded(F.col("claimed"), F.col("proof")).alias("folded_root"))
    return result.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
