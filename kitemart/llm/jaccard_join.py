"""Exact similarity join of documents on the Jaccard similarity of their word n-grams.

The universe of n-gram hashes is cut into segments. Two sets that differ in few n-grams agree
on some segment, or differ there by one element, so equal segment hashes name every pair that
can reach the threshold. How many segments a size band gets, and whether they also index the
sets with one element deleted, is chosen by cost. Documents that share a segment hash form a
family; families are verified exactly, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitemart.llm.line_dedup import _IS_SPACE, _LOWER
from kitemart.llm.repeats import id_filter, twice_seen
from kitemart.llm.tables import id_and_text, stored
from kitemart.llm.textblocks import TextBlock, mix, prefix_hash, span_hash, text_blocks
from kitemart.llm.workers import lean_group, lean_task
from kitemart.operators.components import connected_components

TOKEN_BITS = 52
CELL_TOKENS = 2_000_000
CHANCE_COST = 200.0


@dataclass(frozen=True)
class Allocation:
    """How a size band is indexed: the number of segments, whether single deletions are
    indexed too, and the number of n-grams from which a segment counts as telling."""

    segments: int
    deletions: bool
    telling: int


def _at_least(size: int, segments: int, count: int) -> float:
    """Chance that a segment holds ``count`` or more of ``size`` n-grams."""
    rate, term, below = size / segments, math.exp(-size / segments), 0.0
    for i in range(count):
        below += term
        term *= rate / (i + 1)
    return max(0.0, 1 - below)


def allocate(low: int, most: int) -> Allocation:
    """The cheapest index for sets of ``low`` n-grams or more that differ in ``most`` at most.

    The cost counts index entries and, for segments with few n-grams, unrelated documents that
    would agree by chance.
    """
    best = (math.inf, Allocation(most + 1, False, 0))
    for deletions in (False, True):
        least = math.ceil((most + 1) / (1 + deletions))
        for segments in sorted({least, *(math.ceil(least * x) for x in (1.05, 1.1, 1.2, 1.35, 1.5, 1.75, 2.0))}):
            for telling in range(1 + deletions, 9):
                share = _at_least(low, segments, telling)
                spread = 2 * math.sqrt(segments * share * (1 - share))
                if (segments * share - spread) * (1 + deletions) <= most:
                    break
                cost = segments * (1 + CHANCE_COST * math.exp(deletions - telling)) + deletions * low
                best = min(best, (cost, Allocation(segments, deletions, telling)), key=lambda x: x[0])
    return best[1]


class SizeBands:
    """Bands of set sizes such that linked sets lie in the same band or in adjacent ones."""

    def __init__(self, percent: int, largest: int = 1 << 31):
        self.percent = percent
        edges = [1]
        while edges[-1] <= largest:
            edges.append(edges[-1] * 100 // percent + 1)
        self.edges = np.array(edges)
        plans = [allocate(low, self.difference(2 * (high - 1))) for low, high in zip(edges, edges[1:], strict=False)]
        self.segments = np.array([x.segments for x in plans], np.uint64)
        self.deletions = np.array([x.deletions for x in plans])
        self.telling = np.array([x.telling for x in plans])

    def difference(self, both_sizes):
        """The most n-grams in which linked sets of this total size differ."""
        return both_sizes * (100 - self.percent) // (100 + self.percent)


def shingle_sets(block: TextBlock, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each document, end to end, and where each set begins."""
    data = np.append(block.data, np.uint8(32))
    solid = ~_IS_SPACE[data]
    solid[-1] = False
    before = np.concatenate(([False], solid[:-1]))
    before[block.offsets[:-1]] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.append(solid[1:], False)
    after[block.offsets[1:] - 1] = False
    ends = np.flatnonzero(solid & ~after) + 1
    hashes = np.concatenate((span_hash(prefix_hash(_LOWER[data]), starts, ends), np.zeros(words, np.uint64)))
    edges = np.searchsorted(starts, block.offsets)
    count = np.diff(edges)
    room = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    docs = np.repeat(np.arange(len(room)), room)
    first = np.arange(len(docs)) + np.repeat(edges[:-1] - np.cumsum(room) + room, room)
    short = count[docs] < words
    grams = np.zeros(len(docs), np.uint64)
    for i in range(words):
        word = hashes[first + i]
        word[short & (count[docs] <= i)] = 0
        grams = (grams + word) * np.uint64(0x9FB21C651E98DF25)
        grams ^= grams >> np.uint64(29)
    keys = np.sort(docs.astype(np.uint64) << np.uint64(TOKEN_BITS) | mix(grams) >> np.uint64(64 - TOKEN_BITS))
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    edges = np.searchsorted(keys >> np.uint64(TOKEN_BITS), np.arange(len(room) + 1, dtype=np.uint64))
    return keys & np.uint64((1 << TOKEN_BITS) - 1), edges


def segment_hashes(grams: np.ndarray, edges: np.ndarray, bands: SizeBands) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of all documents: document index and hash.

    A set is indexed in its own band and, as the smaller partner, in the next. Segments with
    few n-grams are left out unless the rest can't be sure to hold an agreement.
    """
    size = np.diff(edges)
    docs = np.repeat(np.arange(len(size)), size)
    mixed = mix(grams + np.uint64(1))
    out_docs, out_hashes = [], []
    for up in (0, 1):
        band = np.searchsorted(bands.edges, size, "right") - 1 + up
        band = np.maximum(band, 0)
        segment = grams >> np.uint64(TOKEN_BITS - 32)
        segment = segment * bands.segments[band][docs] >> np.uint64(32)
        if not len(docs):
            continue
        heads = np.flatnonzero(np.concatenate(([True], (segment[1:] != segment[:-1]) | (docs[1:] != docs[:-1]))))
        total, held = np.add.reduceat(mixed, heads), np.diff(np.append(heads, len(docs)))
        doc, name = docs[heads], mix(segment[heads] + (band[docs[heads]].astype(np.uint64) << np.uint64(40)))
        one, telling = bands.deletions[band], bands.telling[band]
        sure = np.bincount(doc[held >= telling[doc]], minlength=len(size)) * (1 + one)
        partner = size * 100 // bands.percent if up else size
        most = bands.difference(size + partner)
        unsure = (sure <= most) & (most > 0)
        use = (most[doc] > 0) & (unsure[doc] | (held >= telling[doc] - one[doc]))
        out_docs.append(doc[use])
        out_hashes.append(mix(total[use] + name[use]))
        group = np.repeat(np.arange(len(heads)), held)
        cut = use[group] & one[docs]
        out_docs.append(docs[cut])
        out_hashes.append(mix(total[group[cut]] - mixed[cut] + name[group[cut]]))
        for d in np.flatnonzero(unsure & (size > 0)):
            every = np.arange(bands.segments[band[d]], dtype=np.uint64)
            empty = np.setdiff1d(every, segment[edges[d]:edges[d + 1]])
            out_docs.append(np.full(len(empty), d))
            out_hashes.append(mix(mix(empty + (np.uint64(band[d]) << np.uint64(40)))))
    if not out_docs:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(out_docs), np.concatenate(out_hashes)


def linked_groups(grams: np.ndarray, edges: np.ndarray, percent: int) -> np.ndarray:
    """For sets laid end to end, the index of the first set that each is linked to, directly
    or through others.

    Sets are visited outwards from a start. Linked sets share one of their rarest n-grams, so
    only sets that hold one of these are compared, each comparison exact.
    """
    size = np.diff(edges)
    owner = np.repeat(np.arange(len(size)), size)
    _, gram, often = np.unique(grams, return_inverse=True, return_counts=True)
    order = np.lexsort((gram, often[gram], owner))
    place = np.arange(len(gram)) - edges[owner]
    rare = order[place < (size - -(-size * percent // 100) + 1)[owner]]
    lists = rare[np.argsort(gram[rare], kind="stable")]
    list_edges = np.searchsorted(gram[lists], np.arange(len(often) + 1))
    prefix = gram[rare]
    prefix_edges = np.searchsorted(owner[rare], np.arange(len(size) + 1))
    root = np.full(len(size), -1)
    mark = np.zeros(len(often), bool)
    list_owner = owner[lists]
    for start in range(len(size)):
        if root[start] >= 0:
            continue
        root[start] = start
        todo = [start]
        while todo:
            now = todo.pop()
            probes = prefix[prefix_edges[now]:prefix_edges[now + 1]]
            probes = probes[often[probes] > 1]
            near = [list_owner[list_edges[x]:list_edges[x + 1]] for x in probes.tolist()]
            if not near:
                continue
            near = np.concatenate(near)
            near = np.unique(near[root[near] < 0])
            near = near[(size[near] * 100 >= size[now] * percent) & (size[now] * 100 >= size[near] * percent)]
            if not len(near):
                continue
            own = gram[edges[now]:edges[now + 1]]
            mark[own] = True
            held = size[near]
            heads = np.cumsum(held) - held
            common = np.add.reduceat(mark[gram[np.arange(held.sum()) + np.repeat(edges[near] - heads, held)]].astype(np.int64), heads)
            mark[own] = False
            near = near[100 * common >= percent * (size[now] + held - common)]
            root[near] = start
            todo.extend(near.tolist())
    return root


def near_duplicate_components(docs: DataFrame, words: int = 5, percent: int = 80,
                              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by near-equal sets of word n-grams.

    Words are runs without ASCII white space, A-Z lower-cased; a text with fewer than ``words``
    words has its whole sequence as one n-gram. Two documents link when their intersection is
    at least ``percent`` % of their union. Returns one row per row of ``docs``: (id,
    n_shingles, component_id), the latter being the smallest id reachable by links. Null and
    blank texts have no n-grams and stay alone; so do rows without an id. Percent is from 50 to 99.
    """
    bands = SizeBands(percent)
    texts = id_and_text(docs, id_col, text_col)

    def entries(block: TextBlock) -> np.ndarray:
        return segment_hashes(*shingle_sets(block, words), bands)[1]

    seen = texts.sparkSession.sparkContext.broadcast(twice_seen(texts, entries))

    @lean_task
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            grams, edges = shingle_sets(block, words)
            doc, hashes = segment_hashes(grams, edges, bands)
            hit = seen.value.contains(hashes)
            doc, hashes = doc[hit], hashes[hit]
            order = np.argsort(doc, kind="stable")
            cuts = np.searchsorted(doc[order], np.arange(len(edges)))
            hashes = hashes[order].view(np.int64)
            sums = np.append(np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(7))))
            sets = mix(sums[edges[1:]] - sums[edges[:-1]]).view(np.int64)
            shared = np.diff(cuts) > 0
            yield pa.record_batch([
                pa.array(block.ids, pa.int64(), from_pandas=True), pa.array(np.diff(edges), pa.int64()), pa.array(sets),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(hashes)),
                pa.array([grams[a:b].tobytes() if s else None for s, a, b in zip(shared, edges, edges[1:], strict=False)], pa.binary()),
            ], ["id", "n_shingles", "set_id", "entries", "grams"])

    described = stored(texts.mapInArrow(
        describe, "id long, n_shingles long, set_id long, entries array<long>, grams binary"), "shingle-sets")
    seen.destroy()
    filled = described.where("n_shingles > 0 and id is not null")
    sets = filled.groupBy("set_id").agg(F.min("id").alias("first_id"))
    components = connected_components(_links(filled, percent))
    labelled = sets.join(components, sets["set_id"] == components["node"], "left").select(
        "set_id", "first_id", F.coalesce("component", "set_id").alias("component"))
    lowest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = labelled.join(lowest, "component").select(F.col("set_id").alias("_set"), "component_id")
    own_set = F.when(F.col("n_shingles") > 0, F.col("set_id"))
    return (described.select("id", "n_shingles", own_set.alias("set_id"))
            .join(names, F.col("set_id") == F.col("_set"), "left")
            .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))


def _links(described: DataFrame, percent: int) -> DataFrame:
    """Links that join all documents of a component; each equal set takes part once."""
    # With its null checks stated here, both uses of the entries share one shuffle.
    entries = described.where("grams is not null").select("set_id", F.explode("entries").alias("entry"))
    entries = entries.where("entry is not null and set_id is not null").repartition("entry")
    heads = entries.groupBy("entry").agg(F.min("set_id").alias("head"), F.max("set_id").alias("last")).where("head < last")
    families = connected_components(
        entries.join(heads, "entry").where("set_id <> head").select(F.col("set_id").alias("a"), F.col("head").alias("b")))
    families = families.unionByName(families.select(F.col("component").alias("node"), "component").distinct())
    once = described.groupBy("set_id").agg(F.min(F.struct("id", "n_shingles")).alias("one")).select("set_id", "one.*")
    members = stored(once.join(families, F.col("set_id") == F.col("node")).drop("node"), "families")
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("held"))
    total = sizes.agg(F.sum("held")).first()[0] or 0
    bins = 1 + 4 * total // CELL_TOKENS
    parts = sizes.select("component", F.ceil(F.col("held") / CELL_TOKENS).alias("parts"))
    own = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    # Small families share a cell; a large one gets a cell for each pair of its parts.
    places = (members.join(parts, "component")
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
              .withColumn("cell", F.when(F.col("parts") == 1, F.struct(
                  F.pmod(F.xxhash64("component"), F.lit(bins)).alias("family"), F.lit(-1).cast("long").alias("i"),
                  F.lit(-1).cast("long").alias("j"))).otherwise(F.struct(
                      F.col("component").alias("family"), F.least(own, "other").alias("i"), F.greatest(own, "other").alias("j"))))
              .select("id", "set_id", "cell.*"))
    places = stored(places, "cells")
    wanted = described.sparkSession.sparkContext.broadcast(id_filter(places.select("id")))

    def needed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Leave out most n-grams without a cell before they are moved."""
        for batch in batches:
            yield batch.filter(pa.array(wanted.value.contains(mix(batch.column(0).to_numpy().view(np.uint64)))))

    grams = described.where("grams is not null").select("id", "grams").mapInArrow(needed, "id long, grams binary")
    cells = grams.join(places, "id").drop("id")

    @lean_group
    def link(table: pa.Table) -> pa.Table:
        sets = table.column("set_id").to_numpy()
        parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("grams")]
        edges = np.concatenate(([0], np.cumsum([len(x) for x in parts])))
        root = linked_groups(np.concatenate(parts), edges, percent)
        return pa.table({"a": sets, "b": sets[root]})

    return cells.groupBy("family", "i", "j").applyInArrow(link, "a long, b long")
