"""Byte-level byte-pair encoding and decoding of whole documents.

A piece of text is encoded with a segment tree over the merge ranks of its adjacent symbols.
The root names the leftmost pair of the lowest rank; a merge changes three leaves and their
ancestors. The trees of many pieces are kept in one array and advance together.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from kitemart.llm.tables import id_and_text
from kitemart.llm.workers import lean_task

# How this family of vocabularies cuts text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_PAIR = np.int64(1) << 60
LEARNED_CHUNKS = 150_000
TREE_CELLS = 1 << 20


@lru_cache(maxsize=1)
def byte_characters() -> str:
    """The character that vocabulary files write for each byte: printable ones stand for
    themselves, the others follow from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return "".join(chr(b if b in plain else next(other)) for b in range(256))


class Vocabulary:
    """Token ids, merges and special tokens of a byte-level vocabulary file's JSON text."""

    def __init__(self, text: str):
        spec = json.loads(text)
        ids = spec["model"]["vocab"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.symbols = np.array([ids[c] for c in byte_characters()], np.int64)
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = np.append(pairs[order], NO_PAIR), np.append(order, 0)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        to_byte = {c: b for b, c in enumerate(byte_characters())}
        self.bytes_of = {i: bytes(to_byte[c] for c in t) for t, i in ids.items()}
        self.bytes_of.update({i: t.encode() for t, i in self.special.items()})
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.marks = {t[0] for t in self.special}
        self.pieces: dict[str, bytes] = {}
        self.cache: dict[str, bytes | None] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, ``NO_PAIR`` where none exists."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_PAIR)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as packed 4-byte integers."""
        out = [b""] * len(pieces)
        by_depth: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            by_depth.setdefault(max(1, (len(piece) - 1).bit_length()), []).append(i)
        for depth, rows in by_depth.items():
            step = max(1, TREE_CELLS >> depth)
            for i in range(0, len(rows), step):
                part = rows[i:i + step]
                packed, ends = self._merge_trees([pieces[r] for r in part], depth)
                start = 0
                for row, end in zip(part, ends, strict=True):
                    out[row] = packed[start:end]
                    start = end
        return out

    def _merge_trees(self, pieces: list[bytes], depth: int) -> tuple[bytes, list[int]]:
        """Merge pieces of up to 2**depth bytes; returns all ids and where each piece ends.

        A row holds a border cell, the symbols, and another border cell; cells that were merged
        into their left neighbour hold -1. All arrays are addressed by flat positions.
        """
        width = 1 << depth
        row_cells, row_nodes = width + 2, 2 * width
        filled = np.arange(width) < np.array([len(p) for p in pieces])[:, None]
        symbol = np.full((len(pieces), row_cells), -1, np.int64)
        symbol[:, 1:-1][filled] = self.symbols[np.frombuffer(b"".join(pieces), np.uint8)]
        tree = np.full((len(pieces), row_nodes), NO_PAIR)
        rows, at = np.nonzero(filled[:, 1:])
        rank = self.rank(symbol[rows, at + 1], symbol[rows, at + 2])
        tree[rows, width + at] = np.where(rank < NO_PAIR, rank << 32 | at, NO_PAIR)
        for level in range(depth - 1, -1, -1):
            low = 1 << level
            tree[:, low:2 * low] = np.minimum(tree[:, 2 * low:4 * low:2], tree[:, 2 * low + 1:4 * low:2])
        symbols, nodes = symbol.reshape(-1), tree.reshape(-1)
        before = np.arange(-1, len(symbols) - 1)
        after = np.arange(1, len(symbols) + 1)
        row = np.arange(len(pieces))
        while True:
            root = nodes[row * row_nodes + 1]
            going = root < NO_PAIR
            row, root = row[going], root[going]
            if not len(row):
                break
            first_cell, first_leaf = row * row_cells + 1, row * row_nodes + width
            here = first_cell + (root & 0xFFFFFFFF)
            gone = after[here]
            right, left = after[gone], before[here]
            symbols[here] = self.merged[root >> 32]
            symbols[gone] = -1
            after[here], before[right] = right, here
            one, two = symbols[np.concatenate((left, here))], symbols[np.concatenate((here, right))]
            rank = self.rank(one, two)
            rank[(one < 0) | (two < 0)] = NO_PAIR
            place = np.concatenate((np.maximum(left - first_cell, 0), here - first_cell))
            leaf = np.where(rank < NO_PAIR, rank << 32 | place, NO_PAIR)
            # Where nothing stands to the left, the left leaf is the merged cell's own.
            lone = left < first_cell
            place[:len(row)][lone] = (here - first_cell)[lone]
            leaf[:len(row)][lone] = leaf[len(row):][lone]
            nodes[first_leaf + gone - first_cell] = NO_PAIR
            nodes[np.concatenate((first_leaf, first_leaf)) + place] = leaf
            node = np.concatenate((width + gone - first_cell, width + place))
            base = np.tile(row * row_nodes, 3)
            for _ in range(depth):
                low = np.minimum(nodes[base + node], nodes[base + (node ^ 1)])
                node >>= 1
                nodes[base + node] = low
        kept = symbol[:, 1:-1] >= 0
        return symbol[:, 1:-1][kept].astype(np.int32).tobytes(), (4 * np.cumsum(kept.sum(1))).tolist()

    def encode_exact(self, text: str) -> bytes:
        """Encode one text piece by piece, special tokens included."""
        parts = self.cut.split(text) if self.cut else [text]
        pieces: list[bytes] = []
        special: dict[int, int] = {}
        for part in parts:
            if part in self.special:
                special[len(pieces)] = self.special[part]
                pieces.append(b"")
            else:
                pieces.extend(p.encode() for p in PIECES.findall(part))
        ids = self.merge(pieces)
        for at, token in special.items():
            ids[at] = np.int32(token).tobytes()
        return b"".join(ids)

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks and remember them.

        A chunk is what lies between two spaces, or from a line break to the next space. Its
        tokens don't depend on the neighbours unless white space meets white space or a special
        token may be near; such chunks are marked with None.
        """
        cut: list[tuple[str, list[str]]] = []
        for chunk in chunks:
            if chunk.isalpha():
                cut.append((chunk, [" " + chunk]))
            elif chunk[:-1].isalpha() and chunk[-1] in ".,":
                cut.append((chunk, [" " + chunk[:-1], chunk[-1]]))
            else:
                body = chunk.removeprefix("\n")
                if not body or body[0].isspace() or body[-1].isspace() or not self.marks.isdisjoint(body):
                    self.cache[chunk] = None
                else:
                    cut.append((chunk, PIECES.findall(chunk if chunk[0] == "\n" else " " + chunk)))
        new = list({p for _, pieces in cut for p in pieces if p not in self.pieces})
        self.pieces.update(zip(new, self.merge([p.encode() for p in new]), strict=True))
        for chunk, pieces in cut:
            self.cache[chunk] = self.pieces[pieces[0]] if len(pieces) == 1 else b"".join([self.pieces[p] for p in pieces])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as packed 4-byte integers."""
        # A line break in front makes the first chunk like any other; its token is cut off.
        chunks = [("\n" + t).replace("\n", " \n").split(" ")[1:] for t in texts]
        wanted = set().union(*chunks)
        if len(self.cache) > LEARNED_CHUNKS or len(self.pieces) > LEARNED_CHUNKS:
            # Frequent chunks are among those wanted now.
            self.cache, self.pieces = {c: self.cache[c] for c in wanted if c in self.cache}, {}
        self.learn({c for c in wanted if c not in self.cache})
        out = []
        for text, parts in zip(texts, chunks, strict=True):
            try:
                out.append(b"".join([self.cache[p] for p in parts])[4:])
            except TypeError:
                out.append(self.encode_exact(text))
        return out

    def forget(self) -> None:
        """Free what was learned from texts. Python workers outlive their tasks."""
        self.pieces, self.cache = {}, {}

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _vocabulary(text: str) -> Vocabulary:
    return Vocabulary(text)


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file, which every task receives."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def small_groups(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[list[str]]:
    """Texts of a batch in runs of a few MB; null counts as empty."""
    held: list[str] = []
    size = 0
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size > most_bytes:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode_documents(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: (id, ids).

    Strings of special tokens in a text become these tokens; none are added. A null text is
    empty and has no ids. Rows are independent: repeats, ties and null ids are returned as
    they come.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @lean_task
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _vocabulary(vocabulary.value)
        for batch in batches:
            first = 0
            for texts in small_groups(batch.column(1)):
                packed = model.encode(texts)
                edges = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.record_batch([batch.column(0).slice(first, len(texts)), ids], ["id", "ids"])
                first += len(texts)
        model.forget()

    return id_and_text(docs, id_col, text_col).mapInArrow(encode, "id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add the column ``text`` to rows of (id, ids); null ids become an empty text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @lean_task
    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _vocabulary(vocabulary.value)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                batch = whole.slice(first, 500)
                texts = [model.decode(x.values.to_numpy().tolist()) if x.is_valid else "" for x in batch.column(1)]
                yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])

    return encoded.select("id", "ids").mapInArrow(decode, "id long, ids array<int>, text string")
