"""The manifest against a tree built in plain Python. All rows are made up."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from coldtrace.llm import dataset_manifest

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, tree int, hash string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_of(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_roots_and_proofs_of_groups_of_any_size(spark):
    sizes = {None: 5, "": 1, "a": 1, "b": 3, "c": 4, "é": 82, "z": 28}
    rows = [(i, source, f"t{i}é") for source, n in sizes.items() for i in range(n)]
    rows += [(None, "c", None), (2, "c", "t2é"), (2, "c", "other")]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(6)
    got = dataset_manifest.manifest(table, COLUMNS, carry={"n": F.length("text"), "bad": F.sha2("text", 256)})
    got = got.withColumns({"folded": dataset_manifest.fold("leaf"), "folded_bad": dataset_manifest.fold("bad")}).collect()

    ordered = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(*r)))
    subroots = {s: root_of([leaf(*r) for r in ordered if r[1] == s]) for s in dict.fromkeys(r[1] for r in ordered)}
    root = root_of(list(subroots.values()))
    assert sorted((r.leaf, r.subroot) for r in got) == sorted((leaf(*r), subroots[r[1]]) for r in rows)
    assert {(r.root, r.folded) for r in got} == {(root, root)} and all(r.folded_bad != root for r in got)


def test_broadcast_and_shuffled_levels_agree(spark, monkeypatch):
    table = spark.range(300).selectExpr("id doc_id", "string(id % 2) source", "string(id) text")
    both = []
    for most in (0, 10_000):
        monkeypatch.setattr(dataset_manifest, "BROADCAST_NODES", most)
        both.append(sorted(map(str, dataset_manifest.manifest(table, COLUMNS).collect())))
    assert both[0] == both[1] and len(both[0]) == 300


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(7, "s", None, 1, "x")], SCHEMA)
    row = dataset_manifest.manifest(one, COLUMNS).first()
    assert row.leaf == row.subroot == row.root == leaf(7, "s", None) and row.proof == []
    assert dataset_manifest.manifest(one.limit(0), COLUMNS).isEmpty()
