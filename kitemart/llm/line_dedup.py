"""Removal of lines that several documents share."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitemart.llm.repeats import twice_seen
from kitemart.llm.tables import id_and_text, stored
from kitemart.llm.textblocks import TextBlock, prefix_hash, span_hash, text_blocks

SPACE = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.isin(np.arange(256), list(SPACE))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def line_key(line: bytes) -> bytes:
    """The form in which lines are compared: ASCII white space stripped, A-Z lower-cased."""
    return line.strip(SPACE).lower()


def digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _keys(block: TextBlock, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of the key of every line that is long enough, and the key's hash."""
    data = block.data
    cuts = np.union1d(np.flatnonzero(data == 10), block.offsets[1:-1] - 0.5)
    starts = np.concatenate(([0], np.ceil(cuts + 0.5))).astype(np.int64)
    ends = np.concatenate((np.ceil(cuts), [len(data)])).astype(np.int64)
    solid = np.append(np.flatnonzero(~_IS_SPACE[data]), len(data))
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends) - 1
    filled = last >= first
    starts, ends = solid[first[filled]], solid[last[filled]] + 1
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    long = chars[ends] - chars[starts] >= min_chars
    starts, ends = starts[long], ends[long]
    return starts, ends, span_hash(prefix_hash(_LOWER[data]), starts, ends)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = 10) -> DataFrame:
    """Keep each shared line only in the document with the smallest id.

    Lines are compared by ``line_key``; keys under ``min_chars`` characters never count as
    shared. Returns every column of ``docs`` with the text shortened, plus ``n_lines`` (before)
    and ``n_dropped``, which replace columns of these names. A null or empty text is one empty
    line and becomes an empty text. Repeated rows of one id count as one document and rows
    without an id keep their lines.

    Two Bloom filters find the lines that may repeat; only their digests are shuffled.
    """
    texts = id_and_text(docs, id_col, text_col)
    seen = texts.sparkSession.sparkContext.broadcast(
        twice_seen(texts, lambda block: _keys(block, min_chars)[2]))

    def suspects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            starts, ends, hashes = _keys(block, min_chars)
            hit = seen.value.contains(hashes)
            starts, ends = starts[hit], ends[hit]
            ids = block.ids[np.searchsorted(block.offsets, starts, "right") - 1]
            lowered = _LOWER[block.data].tobytes()
            keys = [digest(lowered[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["id", "key"])

    found = stored(texts.where("id is not null").mapInArrow(suspects, "id long, key binary"), "line-suspects")
    firsts = (found.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where("first < last").drop("last"))
    repeats = (found.join(firsts, "key").where("id > first")
               .groupBy(F.col("id").alias("_id")).agg(F.collect_set("key").alias("_keys")))

    kept = docs.drop("n_lines", "n_dropped")
    names, at = kept.columns, kept.columns.index(text_col)
    schema = kept.withColumns({text_col: F.lit("").cast("string"), "n_lines": F.lit(0).cast("long"),
                               "n_dropped": F.lit(0).cast("long")}).schema

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, keys in zip(batch.column(at), batch.column(len(names)), strict=True):
                text = (text.as_py() or "")
                dropped = 0
                total = text.count("\n") + 1
                if keys.is_valid:
                    drop = set(keys.as_py())
                    lines = [x for x in text.encode().split(b"\n") if digest(line_key(x)) not in drop]
                    text, dropped = b"\n".join(lines).decode(), total - len(lines)
                texts.append(text)
                n_lines.append(total)
                n_dropped.append(dropped)
            columns = [*batch.columns[:at], pa.array(texts, pa.string()), *batch.columns[at + 1:len(names)]]
            yield pa.record_batch([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                                  [*names, "n_lines", "n_dropped"])

    joined = kept.join(repeats, kept[id_col].cast("long") == F.col("_id"), "left").drop("_id")
    return joined.mapInArrow(cut, schema)
