"""Removal of byte passages that an earlier document already holds.

Prefix-free parsing cuts every text at rolling-hash triggers, in two steps. Long phrases come
first: copies of one are repeated whole, so only its first occurrence enters the dictionary. The
dictionary is then parsed into short phrases, to find what different long phrases share. Here a trigger is the
24-byte window with the smallest hash among those inside some 50-byte string, so every
50-byte string holds one, and equal strings hold the same one. A phrase is the run of string
starts that share a trigger. Highly repetitive text therefore parses alike wherever it occurs:
bringing equal triggers together also brings together all equal strings, and the order inside
such a group (trigger, then document) replaces one suffix array over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitemart.llm.repeats import twice_seen
from kitemart.llm.tables import id_and_text, stored
from kitemart.llm.textblocks import TextBlock, prefix_hash, span_hash, text_blocks, window_hash

TRIGGER_BYTES = 24
LONG_PHRASE_STARTS = 128
_PLACE_BITS = np.uint64(22)
SEGMENT_BYTES = 1 << 21
GROUP_STARTS = 1 << 20


def _segments(block: TextBlock, width: int) -> Iterator[tuple[TextBlock, int]]:
    """Cut a very long document into overlapping pieces, each string start in one of them."""
    size = len(block.data)
    if size <= SEGMENT_BYTES:
        yield block, 0
        return
    for start in range(0, size, SEGMENT_BYTES - width):
        piece = block.data[start:start + SEGMENT_BYTES - 1]
        yield TextBlock(block.ids, piece, np.array([0, len(piece)]), block.places), start


def _string_starts(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every position where a whole string fits into its document, with the document's index."""
    room = np.maximum(block.lengths - width + 1, 0)
    docs = np.repeat(np.arange(len(room)), room)
    return docs, np.arange(len(docs)) + np.repeat(block.offsets[:-1] - np.cumsum(room) + room, room)


def _long_phrases(block: TextBlock, width: int) -> tuple[np.ndarray, ...]:
    """Per long phrase: document index, first string start, end of its last string, and two hashes
    of all bytes between, as a large corpus has too many phrases for 64 bits. A phrase begins at one window in ``LONG_PHRASE_STARTS``, by its hash."""
    docs, starts = _string_starts(block, width)
    if not len(starts):
        nothing = np.zeros(0, np.int64)
        return nothing, nothing, nothing, nothing.astype(np.uint64), nothing.astype(np.uint64)
    prefix = prefix_hash(block.data)
    marked = window_hash(prefix, TRIGGER_BYTES) % np.uint64(LONG_PHRASE_STARTS) == 0
    new = np.flatnonzero(np.concatenate(([True], marked[starts[1:]] | (docs[1:] != docs[:-1]))))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    end = last + width
    return docs[new], first, end, span_hash(prefix, first, end), span_hash(prefix_hash(block.data, seed=2), first, end)


def _phrases(block: TextBlock, width: int) -> tuple[np.ndarray, ...]:
    """Per phrase: document index, first string start, number of starts, trigger hash."""
    nothing = np.zeros(0, np.int64)
    if len(block.data) < width:
        return nothing, nothing, nothing, nothing.astype(np.uint64)
    hashes = window_hash(prefix_hash(block.data), TRIGGER_BYTES)
    ordered = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    hashes = np.append(hashes, np.uint64(0))
    span, reach = width - TRIGGER_BYTES, 1
    while reach * 2 <= span:
        ordered = np.minimum(ordered[:-reach], ordered[reach:])
        reach *= 2
    if reach < span:
        ordered = np.minimum(ordered[:reach - span], ordered[span - reach:])
    docs, starts = _string_starts(block, width)
    if not len(starts):
        return nothing, nothing, nothing, nothing.astype(np.uint64)
    triggers = (ordered[starts] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (triggers[1:] != triggers[:-1]) | (docs[1:] != docs[:-1]))))
    return docs[new], starts[new], np.diff(np.append(new, len(starts))), hashes[triggers[new]]


def _slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow binary column of the given slices."""
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[places])])


def _repeated_starts(table: pa.Table, width: int, known: np.ndarray) -> tuple[pa.RecordBatch, np.ndarray]:
    """Resolve phrases in order of trigger and document id; ``known`` holds hashes from earlier parts
    of the first trigger's group. Returns the runs of repeated starts and all hashes of the last
    trigger's group so far, sorted."""
    context = pa.concat_arrays(table.column("context").chunks).cast(pa.large_binary())
    _, offsets, data = context.buffers()
    offsets = np.frombuffer(offsets, np.int64)[context.offset:context.offset + len(context) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    room = np.diff(offsets) - width + 1
    rows = np.repeat(np.arange(len(room)), room)
    inner = np.arange(len(rows)) - np.repeat(np.cumsum(room) - room, room)
    hashes = window_hash(np.append(prefix_hash(data), np.uint64(0)), width)[inner + np.repeat(offsets[:-1] - offsets[0], room)]
    ids = table.column("id").to_numpy()[rows]
    order = np.argsort(hashes)
    ordered = hashes[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    heads = np.flatnonzero(new)
    holder = np.minimum.reduceat(ids[order], heads)
    if len(known):
        place = np.minimum(np.searchsorted(known["hash"], ordered[heads]), len(known) - 1)
        met = known["hash"][place] == ordered[heads]
        holder = np.where(met, np.minimum(known["id"][place], holder), holder)
    repeated = np.zeros(len(rows), bool)
    repeated[order] = ids[order] > holder[np.cumsum(new) - 1]
    triggers = table.column("trigger").to_numpy()
    last_group = rows[order[heads]] >= np.searchsorted(triggers, triggers[-1])
    seen = np.zeros(np.count_nonzero(last_group), known.dtype)
    seen["hash"], seen["id"] = ordered[heads][last_group], holder[last_group]
    if len(known) and triggers[0] == triggers[-1]:
        # Ids of hashes met again are in ``seen``.
        again = np.zeros(len(known), bool)
        again[place[met]] = True
        seen = np.concatenate((known[~again], seen))
        seen = seen[np.argsort(seen["hash"])]
    hit = np.flatnonzero(repeated)
    if len(hit):
        cut = np.flatnonzero(np.concatenate(([True], (np.diff(hit) > 1) | (np.diff(rows[hit]) > 0))))
        first, last = hit[cut], hit[np.append(cut[1:], len(hit)) - 1]
    else:
        first = last = hit
    start = table.column("start").to_numpy()[rows[first]] + inner[first]
    return pa.record_batch([pa.array(ids[first], pa.int64()), pa.array(start, pa.int64()),
                            pa.array(start + (last - first) + width, pa.int64())], ["id", "start", "end"]), seen


def _by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(F.col("id").alias("_id")).agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))


def _copied_phrases(texts: DataFrame, width: int) -> DataFrame:
    """Byte ranges (id, start, end) of long phrases that a smaller id holds too."""
    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in text_blocks(batches):
            for block, base in _segments(whole, width):
                doc, start, end, phrase, check = _long_phrases(block, width)
                shift = base - block.offsets[doc]
                yield pa.record_batch([pa.array(phrase.view(np.int64)), pa.array(check.view(np.int64)), pa.array(block.ids[doc], pa.int64()),
                                       pa.array(start + shift), pa.array(end + shift)], ["phrase", "check", "id", "start", "end"])

    phrases = stored(texts.mapInArrow(parse, "phrase long, check long, id long, start long, end long"), "long-phrases")
    firsts = (phrases.groupBy("phrase", "check").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where("first < last").drop("last"))
    return stored(phrases.join(firsts, ["phrase", "check"]).where("id > first").select("id", "start", "end"), "copied-phrases")


def _dictionary(texts: DataFrame, copied: DataFrame, width: int) -> DataFrame:
    """What is left of the texts without copied phrases: (id, part, place), where each string
    outside of these phrases lies in one part."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                ids, parts, places = [], [], []
                for doc, text, starts, ends in zip(*whole.slice(first, 500).columns, strict=True):
                    data = (text.as_py() or "").encode()
                    begin, stop = np.zeros(1, np.int64), np.array([len(data) - width + 1])
                    if starts.is_valid:
                        begin = np.append(begin, np.maximum.accumulate(np.sort(ends.values.to_numpy())) - width + 1)
                        stop = np.append(np.sort(starts.values.to_numpy()), stop)
                    for a, b in zip(begin[begin < stop].tolist(), stop[begin < stop].tolist(), strict=True):
                        ids.append(doc.as_py())
                        parts.append(data[a:b + width - 1])
                        places.append(a)
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(parts, pa.binary()), pa.array(places, pa.int64())],
                                      ["id", "part", "place"])

    joined = texts.join(_by_document(copied), F.col("id") == F.col("_id"), "left").select("id", "text", "starts", "ends")
    return stored(joined.mapInArrow(cut, "id long, part binary, place long"), "phrase-dictionary")


def repeated_spans(docs: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte ranges (id, start, end) covered by ``width``-byte strings of smaller ids.

    Ranges of one document may overlap or touch. Of the dictionary, only short phrases whose
    trigger occurs twice are shuffled.
    """
    documents = id_and_text(docs, id_col, text_col).where("id is not null")
    copied = _copied_phrases(documents, width)
    texts = _dictionary(documents, copied, width)

    def trigger_hashes(block: TextBlock) -> np.ndarray:
        return np.concatenate([_phrases(piece, width)[3] for piece, _ in _segments(block, width)])

    seen = texts.sparkSession.sparkContext.broadcast(twice_seen(texts, trigger_hashes))

    def suspects(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in text_blocks(batches):
            for block, base in _segments(whole, width):
                doc, start, count, trigger = _phrases(block, width)
                hit = seen.value.contains(trigger)
                doc, start, count = doc[hit], start[hit], count[hit]
                yield pa.record_batch([
                    pa.array(trigger[hit].view(np.int64)), pa.array(block.ids[doc], pa.int64()),
                    pa.array(start - block.offsets[doc] + base + block.places[doc], pa.int64()),
                    _slices(block.data, start, count + width - 1)], ["trigger", "id", "start", "context"])

    def resolve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(0, [("hash", np.uint64), ("id", np.int64)])
        held: list[pa.RecordBatch] = []
        size = 0

        def flush(last_trigger: int | None) -> Iterator[pa.RecordBatch]:
            """Resolve what is held; keep the hashes if its last trigger goes on."""
            nonlocal known, held, size
            table = pa.Table.from_batches(held)
            found, seen_now = _repeated_starts(table, width, known)
            goes_on = last_trigger is not None and last_trigger == table.column("trigger")[-1].as_py()
            known = seen_now if goes_on else known[:0]
            held, size = [], 0
            yield found

        for batch in batches:
            if not batch.num_rows:
                continue
            if size > GROUP_STARTS:
                yield from flush(batch.column(0)[0].as_py())
            held.append(batch)
            size += batch.num_rows * width
        if held:
            yield from flush(None)

    phrases = texts.mapInArrow(suspects, "trigger long, id long, start long, context binary")
    shared = (phrases.repartition("trigger").sortWithinPartitions("trigger", "id")
              .mapInArrow(resolve, "id long, start long, end long"))
    return copied.unionByName(shared)


def drop_repeated_spans(docs: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut from each text every byte that lies in a ``width``-byte string which also starts in
    a document with a smaller id.

    Strings are judged on the texts as given, not on what is left, and never cross documents.
    Returns (id, n_bytes, n_removed, n_spans, kept): ``kept`` is binary, as cuts may split a
    character, and a span is a maximal removed run. A null text is empty; texts shorter than
    ``width`` stay whole. Repeated rows of one id count as one document; if their texts differ,
    a range found in one is cut from all. Rows without an id keep their text.
    """
    texts = id_and_text(docs, id_col, text_col)
    spans = _by_document(repeated_spans(docs, width, id_col, text_col))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, kept = [], [], [], []
            for text, starts, ends in zip(*batch.columns[1:], strict=True):
                data = (text.as_py() or "").encode()
                sizes.append(len(data))
                if not starts.is_valid:
                    removed.append(0)
                    runs.append(0)
                    kept.append(data)
                    continue
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, np.minimum(starts.values.to_numpy(), len(data)), 1)
                np.add.at(change, np.minimum(ends.values.to_numpy(), len(data)), -1)
                gone = np.cumsum(change)[:-1] > 0
                removed.append(int(gone.sum()))
                runs.append(int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum()))
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                  ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(spans, texts["id"] == spans["_id"], "left").select("id", "text", "starts", "ends")
    return joined.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
