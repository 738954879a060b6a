"""Deduplication operators against brute-force versions on small, odd texts."""

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from kitemart.llm.jaccard_join import near_duplicate_components
from kitemart.llm.line_dedup import drop_repeated_lines
from kitemart.llm.repeats import _joined, _packed, twice_seen
from kitemart.llm.span_dedup import _repeated_starts, drop_repeated_spans

SCHEMA = "doc_id long, text string, id string, n_lines string"


def made_up_texts() -> list[str | None]:
    """Invented words with copies, near copies, shared lines and passages, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=n)) for n in (0, 1, 2, 4, 9, 30, 80, 200, 900) for _ in range(4)]
    for base in list(texts[12:]):
        near = base.split(" ")
        near[rng.randrange(len(near))] = "Changed"
        texts += [base, " ".join(near), texts[20] + "\n" + base[:60].upper() + "\n  " + texts[13]]
    return [*texts, None, "", " \n\n ", "a" * 5000, "x y " * 800]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(7 * i % 1009, t, "clash", None) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def texts_of(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_lines_stay_in_the_first_document(docs):
    first: dict[str, int] = {}
    want = {}
    for doc, text in sorted(texts_of(docs).items()):
        keys = [re.sub("[A-Z]", lambda m: m[0].lower(), x.strip(" \t\n\x0b\x0c\r")) for x in text.split("\n")]
        kept = [x for x, k in zip(text.split("\n"), keys, strict=True) if len(k) < 10 or first.get(k, doc) == doc]
        for key in keys:
            first.setdefault(key, doc)
        want[doc] = ("\n".join(kept), len(keys), len(keys) - len(kept), "clash")
    got = drop_repeated_lines(docs).collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"], r["id"]) for r in got} == want


def test_spans_of_earlier_documents_are_cut(docs):
    seen: dict[bytes, int] = {}
    want = {}
    for doc, text in sorted(texts_of(docs).items()):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if seen.setdefault(data[i:i + 50], doc) < doc:
                gone[i:i + 50] = b"\1" * 50
        want[doc] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(data, gone, strict=True) if not g))
    got = drop_repeated_spans(docs).collect()
    assert {r["id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got} == want


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_components_match_all_pairs(docs, words, percent):
    sets = {}
    for doc, text in texts_of(docs).items():
        parts = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc] = {tuple(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))} if parts else set()
    label = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {d: low if x == high else x for d, x in label.items()}
    got = near_duplicate_components(docs, words, percent).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in got} == {d: (len(sets[d]), label[d]) for d in sets}


def test_hashes_of_a_trigger_are_carried_to_its_next_part_only():
    def part(phrases):
        return pa.table({"trigger": [t for t, _, _ in phrases], "id": [i for _, i, _ in phrases], "start": [0] * len(phrases),
                         "context": pa.array([c for _, _, c in phrases], pa.binary())})

    none = np.zeros(0, [("hash", np.uint64), ("id", np.int64)])
    found, known = _repeated_starts(part([(1, 1, b"abcd"), (1, 2, b"abcx"), (2, 1, b"klmn"), (2, 4, b"klmn")]), 4, none)
    assert found.to_pylist() == [{"id": 4, "start": 0, "end": 4}]
    assert known["id"].tolist() == [1]
    found, known = _repeated_starts(part([(2, 5, b"lmno"), (2, 6, b"klmn"), (2, 7, b"lmno")]), 4, known)
    assert [r["id"] for r in found.to_pylist()] == [6, 7]
    assert sorted(known["id"].tolist()) == [1, 5] and (np.diff(known["hash"]) > 0).all()
    found, known = _repeated_starts(part([(2, 8, b"lmno"), (3, 9, b"wxyz")]), 4, known)
    assert [r["id"] for r in found.to_pylist()] == [8] and known["id"].tolist() == [9]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_lines(empty).count() == 0
    assert drop_repeated_spans(empty).count() == 0
    assert near_duplicate_components(empty).count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    line = "a line that is long enough to be shared by documents " * 2
    docs = spark.createDataFrame([(None, line), (3, line), (3, line), (5, line)], "doc_id long, text string")
    lines = sorted((r["doc_id"] or 0, r["n_dropped"]) for r in drop_repeated_lines(docs).collect())
    assert lines == [(0, 0), (3, 0), (3, 0), (5, 1)]
    spans = sorted((r["id"] or 0, r["n_removed"] > 0) for r in drop_repeated_spans(docs).collect())
    assert spans == [(0, False), (3, False), (3, False), (5, True)]
    groups = sorted((r["id"] or 0, r["component_id"]) for r in near_duplicate_components(docs).where("id is not null").collect())
    assert groups == [(3, 3), (3, 3), (5, 3)]


def test_a_frequent_hash_is_sent_twice_at_most():
    hashes = np.array([7 << 40] * 1000 + [9 << 50, 5], np.uint64)
    parts = _packed([hashes[:600], hashes[600:]], shard_bits=4).column("part").to_pylist()
    assert np.frombuffer(b"".join(parts), "<u4").tolist() == [0, 7 << 12, 7 << 12, 9 << 22]


def test_filters_of_shards_are_made_at_once(spark, tmp_path):
    folder = str(tmp_path)

    def fill(batches):
        """Wait for another task to begin, as one after another would take too long."""
        for batch in batches:
            shard = batch.column(0)[0].as_py()
            open(f"{folder}/{shard}", "w").close()
            end = time.monotonic() + 15
            while len(os.listdir(folder)) < 2:
                assert time.monotonic() < end, "no other task has begun"
                time.sleep(0.05)
            yield pa.record_batch([pa.array([shard], pa.int32()), pa.array([bytes([shard])], pa.binary())], ["shard", "filter"])

    filters = _joined(spark.range(0, 2, 1, 2).mapInArrow(fill, "shard int, filter binary"), shard_bits=1, bits=8)
    assert filters.packed.tolist() == [0, 1]


def test_only_repeated_hashes_are_found(spark):
    hashes = np.arange(1, 3000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    texts = spark.createDataFrame([(1, "a"), (2, "b")], "id long, text string").repartition(2)
    seen = twice_seen(texts, lambda block: np.concatenate((hashes[::3], block.data * hashes[1])))
    assert seen.contains(hashes[::3]).all()
    assert not np.delete(seen.contains(hashes), np.s_[::3]).any()


def test_many_short_texts(spark):
    # More short texts in a row than a block of documents holds.
    texts = [f"note {i % 4900} of the {i % 7} kind" for i in range(5000)]
    first = {t: i for i, t in reversed(list(enumerate(texts)))}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = near_duplicate_components(docs, words=3, percent=90).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (4, first[t]) for i, t in enumerate(texts)}
