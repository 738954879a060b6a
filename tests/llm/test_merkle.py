"""The manifest's proofs against trees built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from kitemart.llm.merkle import record_digest, verify_records, write_manifest


def h(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings of each leaf from the bottom up."""
    siblings = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            siblings[leaf] += nodes[place ^ 1:(place ^ 1) + 1]
            places[leaf] = place // 2
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "a": 1, "é": 2, "z": 700}, {"b": 256, "c": 257}])
def test_proofs(spark, tmp_path, sizes):
    parts = [part for part, size in sizes.items() for _ in range(size)]
    numbered = [(part, n, h(f"{part} {n}")) for n, part in enumerate(parts)]
    path = str(tmp_path / "manifest")
    table = spark.createDataFrame(numbered, "part string, id long, digest string").withColumn("tree", F.lit("clash"))
    write_manifest(table, path)
    changed = F.when(F.col("id") % 3 == 0, F.lit("0" * 64)).otherwise(F.col("digest"))
    claims = table.where("id % 5 <> 1").select("id", changed.alias("digest"))
    got = {r["id"]: r for r in verify_records(spark, path, claims).collect()}
    parts = sorted(sizes, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: tree([d for part, _, d in numbered if part == p]) for p in parts}
    root, above = tree([trees[p][0] for p in parts])
    assert len(got) == len(numbered)
    seen = dict.fromkeys(parts, 0)
    for part, n, leaf in numbered:
        row, (subroot, below) = got[n], trees[part]
        shown = below[seen[part]] + above[parts.index(part)]
        seen[part] += 1
        assert (row["leaf"], row["subroot"], row["root"]) == (leaf, subroot, root)
        assert [step["before"] + step["after"] for step in row["proof"] if step["before"] + step["after"]] == shown
        assert row["verified"] == (n % 5 != 1 and n % 3 != 0)
        assert (row["folded_root"] is None) == (n % 5 == 1)


def test_odd_records(spark, tmp_path):
    rows = [(None, None, None), (None, 1, "d"), ("a", 1, "d"), ("a", 1, "d"), ("a", 2, "")]
    table = spark.createDataFrame(rows, "part string, id long, digest string")
    write_manifest(table, str(tmp_path / "odd"))
    got = verify_records(spark, str(tmp_path / "odd"), table).collect()
    assert len(got) == 5 and {r["id"] for r in got if not r["verified"]} == {None}
    write_manifest(table.where("id > 5"), str(tmp_path / "empty"))
    assert verify_records(spark, str(tmp_path / "empty"), table).count() == 0


def test_record_digest_keeps_values_apart(spark):
    rows = spark.createDataFrame([("ab", "c", None), ("a", "bc", None), ("é", "", 12)], "a string, b string, n long")
    got = [r[0] for r in rows.select(record_digest(F.col("a"), F.col("b"), F.col("n"))).collect()]
    assert got == [h("2:ab1:c-"), h("1:a2:bc-"), h("2:é0:2:12")]
