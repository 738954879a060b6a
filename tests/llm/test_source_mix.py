"""The source mix: exact totals, whole documents and a fair deal to the shards."""

from collections import Counter

import numpy as np

from kitemart.llm.source_mix import mix_sources, shard_blocks, shuffled, word_targets, write_shards

SCHEMA = "doc_id long, text string, source string, size int"


def test_targets_stop_at_the_limit():
    assert word_targets([100, 100, 800], [8, 1, 1], 3) == [300, 350 - 50, 400]
    assert word_targets([10, 90], [1, 1], 3) == [30, 70]
    assert word_targets([10, 0, 5], [0, 1, 1], 3) == [0, 0, 15]
    assert word_targets([], [], 3) == []


def test_shards_share_all_blocks():
    blocks = np.array([500, 3, 0, 77])
    held = [shard_blocks(s, 9, blocks, seed=1) for s in range(9)]
    assert sum(count for _, count in held).tolist() == blocks.tolist()
    assert {int(count.sum()) for _, count in held} <= {64, 65}
    for source, total in enumerate(blocks):
        ranks = [r for first, count in held for r in range(first[source], first[source] + count[source])]
        assert sorted(ranks) == list(range(total))
    assert all(abs(count[0] - 55) < 15 for _, count in held)


def test_shuffled_is_a_permutation():
    for count in (1, 2, 3, 17, 1000, 4097):
        order = shuffled(np.arange(count), count, key=3)
        assert sorted(order) == list(range(count))
    assert abs(np.corrcoef(np.arange(4097), order)[0, 1]) < 0.1


def made_up_docs() -> list[tuple]:
    rows = [(i, "w " * (i * 37 % 50), ("a", "b", None)[min(i % 7, 2)], 0) for i in range(400)]
    return [*rows, (400, None, "a", 0), (401, "", "c", 0), (402, "  x\ty", "d", 0), (403, "w " * 5000, "b", 0)]


def test_mix(spark, tmp_path):
    rows = made_up_docs()
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}
    mix = mix_sources(docs, weights, block_words=64, blocks_per_shard=8)
    got = mix.collect()
    again = mix_sources(docs.repartition(5), weights, block_words=64, blocks_per_shard=8).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, again), key=str)
    words = {i: len([w for w in (text or "").replace("\t", " ").split(" ") if w]) for i, text, _, _ in rows}
    sources = Counter()
    for i, _, source, _ in rows:
        sources[source] += words[i]
    taken, by_source, copies = Counter(), Counter(), Counter()
    for r in got:
        assert (r["size"], r["source_size"]) == (words[r["id"]], sources[r["source"]])
        assert (r["shard"] is None) == (r["taken"] == 0)
        taken[r["id"]] += r["taken"]
        copies[r["id"]] += 1
        by_source[r["source"]] += r["taken"]
    targets = {r["source"]: r["target"] for r in got}
    assert set(taken) == set(words)
    assert abs(sum(targets.values()) - sum(words.values())) < 1e-6
    assert all(abs(by_source[s] - t) <= 0.5 for s, t in targets.items())
    assert all(taken[i] <= 3 * n for i, n in words.items())
    # All but the last document of a source are taken whole.
    assert sum(1 for i, n in words.items() if n and taken[i] % n) <= len(sources)
    write_shards(docs, mix, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    texts = {i: text for i, text, _, _ in rows}
    assert Counter((r["id"], r["text"]) for r in written.collect()) == Counter((r["id"], texts[r["id"]]) for r in got if r["taken"])


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty, {"a": 1}).count() == 0
    docs = spark.createDataFrame([(1, "a b", "x", 0), (1, "a b", "x", 0), (None, "c", "y", 0)], SCHEMA)
    assert [r["taken"] for r in mix_sources(docs, {}).collect()] == [0, 0, 0]
    whole = mix_sources(docs, {"x": 1, "y": 1}).groupBy("source").sum("taken").collect()
    assert {tuple(r) for r in whole} == {("x", 2), ("y", 3)} or {tuple(r) for r in whole} == {("x", 3), ("y", 3)}
