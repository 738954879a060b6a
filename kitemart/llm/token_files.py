"""Token ids of a corpus in Parquet files made for selective reads.

Rows are sorted by document id over all files. Token lists are dictionary-encoded and the
sorted metadata delta-encoded, row groups are small, and page indexes let a reader fetch single
documents, or only the metadata.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kitemart.llm.bpe import byte_characters, read_vocabulary, small_groups
from kitemart.llm.tables import id_and_text

FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#id": "false",
    "parquet.enable.dictionary#offset": "false",
}

# How lower-casing word vocabularies cut text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_BYTE_TABLE = dict(enumerate(byte_characters()))
CACHED_CHUNKS = 400_000


class WordEncoder:
    """The tokenizers library's encoding, with results kept for each chunk between spaces.

    This kind of vocabulary drops white space, so chunks don't influence each other.
    """

    def __init__(self, text: str):
        self.tokenizer = Tokenizer.from_str(text)
        self.cache: dict[str, bytes] = {}

    def chunk(self, chunk: str) -> bytes:
        plain = chunk.isascii() or max(chunk) < "\u0250" and unicodedata.is_normalized("NFC", chunk)
        if not plain or "<|" in chunk or chunk != chunk.lower():
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        else:
            tokenize = self.tokenizer.model.tokenize
            words = [chunk] if chunk.isalpha() else WORDS.findall(chunk)
            ids = [t.id for w in words for t in tokenize(w.encode().decode("latin-1").translate(_BYTE_TABLE))]
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as packed 4-byte integers."""
        # Lower-casing first lets chunks share results; special tokens and sigma depend on case.
        if "<|" not in text and "Σ" not in text:
            text = text.lower()
        chunks = text.replace("\n", " ").split(" ")
        if len(self.cache) > CACHED_CHUNKS:
            self.cache.clear()
        cache = self.cache
        for chunk in set(chunks):
            if chunk not in cache:
                cache[chunk] = self.chunk(chunk)
        return b"".join([cache[c] for c in chunks])


@lru_cache(maxsize=1)
def _encoder(text: str) -> WordEncoder:
    return WordEncoder(text)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the ids to ``path`` in id order.

    Columns: part (order of the files), id, offset (ids before the document in its part),
    n_tokens and ids. A null text has only the end id. Rows without an id come first and equal
    ids follow each other, ordered by text.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_path))
    end = np.int32(end_id).tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        offset = 0
        for batch in batches:
            first = 0
            for texts in small_groups(batch.column(1)):
                packed = [encoder.encode(t) + end for t in texts]
                edges = np.cumsum([0, *(len(p) // 4 for p in packed)])
                ids = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.record_batch([batch.column(0).slice(first, len(texts)), pa.array(edges[:-1] + offset),
                                       pa.array(np.diff(edges)), ids], ["id", "offset", "n_tokens", "ids"])
                first += len(texts)
                offset += int(edges[-1])

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("id").sortWithinPartitions("id", "text")
    encoded = ordered.mapInArrow(encode, "id long, offset long, n_tokens long, ids array<int>")
    encoded.select(F.spark_partition_id().alias("part"), "*").write.options(**FILE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: (id, start, n_tokens, ids), where start counts the ids of all
    documents before. Filters on id and a choice of columns reach the files."""
    rows = spark.read.parquet(path)
    sizes = rows.groupBy(F.col("part").alias("_part")).agg(F.sum("n_tokens").alias("held"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    # One row for each written file part.
    return (rows.join(F.broadcast(starts), F.col("part") == F.col("_part"))
            .select("id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids"))


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace the ids of token rows by the CRC-32 of their little-endian 4-byte form."""

    def checksum(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            data = lists.values.to_numpy().astype("<u4", copy=False)
            edges = lists.offsets.to_numpy()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
            yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())], ["id", "start", "n_tokens", "crc32"])

    return tokens.select("id", "start", "n_tokens", "ids").mapInArrow(
        checksum, "id long, start long, n_tokens long, crc32 long")
