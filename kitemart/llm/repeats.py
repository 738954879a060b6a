"""Which 64-bit hashes occur more than once in a corpus, found without shuffling the texts.

Every task sends its hashes as packed, sorted 4-byte values, one row for each shard of the
hash range, and at most two of each value at a time. Each shard sorts its values and keeps a Bloom filter of those that repeat.
The filters have a fixed total size, so they can be broadcast: a second scan then
picks out the few items that may repeat, and only those are shuffled for an exact check. If
the corpus outgrows the filter, more items are checked exactly and results stay the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kitemart.llm.tables import stored
from kitemart.llm.textblocks import TextBlock, mix, text_blocks
from kitemart.llm.workers import lean_group, lean_task

FILTER_BYTES = 32 << 20
HELD_HASHES = 2 << 20
# One task holds a whole shard, so there are many.
LEAST_SHARDS = 256


def places(values: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The four bits that stand for each value in a filter of ``bits`` bits."""
    mixed = mix(values.astype(np.uint64))
    first, step = mixed & np.uint64(0xFFFFFFFF), mixed >> np.uint64(32) | np.uint64(1)
    for i in range(4):
        yield (first + np.uint64(i) * step) % np.uint64(bits)


class BloomFilter:
    """A set of values that may also claim a few it does not hold."""

    def __init__(self, bits: int):
        self.set = np.zeros(bits, bool)

    def add(self, values: np.ndarray) -> None:
        for place in places(values, len(self.set)):
            self.set[place] = True


@dataclass(frozen=True)
class ShardedFilter:
    """The Bloom filters of all shards, one after another."""

    shard_bits: int
    bits: int
    packed: np.ndarray

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """True for every hash that was added, and for a few others."""
        shard, value = split_hash(hashes, self.shard_bits)
        out = np.ones(len(hashes), bool)
        for place in places(value, self.bits):
            place = place + shard * np.uint64(self.bits)
            out &= (self.packed[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return out


def split_hash(hashes: np.ndarray, shard_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading bits name the shard, the next 32 bits are the value kept there."""
    shard = hashes >> np.uint64(64 - shard_bits)
    return shard, (hashes >> np.uint64(32 - shard_bits)) & np.uint64(0xFFFFFFFF)


def _packed(held: list[np.ndarray], shard_bits: int) -> pa.RecordBatch:
    """The values of each shard, sorted. Two of a kind are enough to show that it repeats."""
    hashes = np.sort(np.concatenate(held))
    kinds = hashes >> np.uint64(32 - shard_bits)
    hashes = np.concatenate((hashes[:2], hashes[2:][kinds[2:] != kinds[:-2]]))
    shard, value = split_hash(hashes, shard_bits)
    edges = np.searchsorted(shard, np.arange((1 << shard_bits) + 1, dtype=np.uint64))
    value = value.astype("<u4")
    filled = [s for s in range(1 << shard_bits) if edges[s] < edges[s + 1]]
    parts = [value[edges[s]:edges[s + 1]].tobytes() for s in filled]
    return pa.record_batch([pa.array(filled, pa.int32()), pa.array(parts, pa.binary())], ["shard", "part"])


def _shard_sizes(spark: SparkSession, filter_bytes: int) -> tuple[int, int]:
    """The bits that name a shard and the bits of each shard's filter."""
    shards = max(LEAST_SHARDS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shard_bits = min(20, (shards - 1).bit_length())
    return shard_bits, filter_bytes * 8 >> shard_bits


def _joined(filters: DataFrame, shard_bits: int, bits: int) -> ShardedFilter:
    """Put rows (shard, filter) together; their total size is fixed.

    They are stored first, as reading row by row would compute one partition after another.
    """
    packed = np.zeros((1 << shard_bits, bits >> 3), np.uint8)
    for row in stored(filters, "filters").toLocalIterator():
        packed[row["shard"]] = np.frombuffer(row["filter"], np.uint8)
    return ShardedFilter(shard_bits, bits, packed.reshape(-1))


def id_filter(ids: DataFrame, filter_bytes: int = FILTER_BYTES // 8) -> ShardedFilter:
    """A filter of the values ``mix(id)`` of all ``ids`` (id)."""
    shard_bits, bits = _shard_sizes(ids.sparkSession, filter_bytes)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _packed([mix(batch.column(0).to_numpy().view(np.uint64))], shard_bits)

    def fill(table: pa.Table) -> pa.Table:
        held = BloomFilter(bits)
        for part in table.column("part"):
            held.add(np.frombuffer(part.as_buffer(), "<u4"))
        out = np.packbits(held.set, bitorder="little").tobytes()
        return pa.table({"shard": table.column("shard")[:1].cast(pa.int32()), "filter": pa.array([out], pa.binary())})

    parts = ids.mapInArrow(pack, "shard int, part binary")
    return _joined(parts.groupBy("shard").applyInArrow(fill, "shard int, filter binary"), shard_bits, bits)


def twice_seen(texts: DataFrame, hashes_of: Callable[[TextBlock], np.ndarray],
               filter_bytes: int = FILTER_BYTES) -> ShardedFilter:
    """Scan ``texts`` (id, text) and return a filter of the hashes that occur repeatedly."""
    shard_bits, bits = _shard_sizes(texts.sparkSession, filter_bytes)

    @lean_task
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for block in text_blocks(batches):
            held.append(hashes_of(block))
            if sum(map(len, held)) > HELD_HASHES:
                yield _packed(held, shard_bits)
                held = []
        if held:
            yield _packed(held, shard_bits)

    @lean_group
    def repeated(table: pa.Table) -> pa.Table:
        values = np.concatenate([np.frombuffer(x.as_buffer(), "<u4") for x in table.column("part")])
        values.sort()
        twice = BloomFilter(bits)
        again = values[1:][values[1:] == values[:-1]]
        for first in range(0, len(again), HELD_HASHES):
            twice.add(again[first:first + HELD_HASHES])
        out = np.packbits(twice.set, bitorder="little").tobytes()
        return pa.table({"shard": table.column("shard")[:1].cast(pa.int32()), "filter": pa.array([out], pa.binary())})

    segments = (texts.mapInArrow(pack, "shard int, part binary")
                .groupBy("shard").applyInArrow(repeated, "shard int, filter binary"))
    return _joined(segments, shard_bits, bits)
