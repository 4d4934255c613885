"""A Merkle tree over the rows of a table: one digest for all of it, and a proof for every row.

Rows form a tree per source, and the sources' roots form a tree above them. Every node carries
the interval of leaf ranks that it covers. Nodes of one level are joined to the level above by
the bucket of ranks that a parent can cover, and by containment of the intervals. The siblings of a node
are what its parent's interval covers besides its own. No tree is ever held in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldtrace.session import write_once

#: A parent has this many children; the last one of a level may have fewer.
FAN_OUT = 3
#: Levels of at most this many nodes are broadcast (some 6 MB with their proofs).
BROADCAST_NODES = 2000


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(columns: Sequence[str | Column]) -> Column:
    """Digest of a row: each value with its length in bytes, or a dash for null."""

    def framed(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(framed, columns))


def ranked(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``rank`` in their group from 0, and the group's size as ``n``.

    Rows are written once in sorted ranges. A large group spreads over many of them, and only
    their sizes are added up.
    """
    placed = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = write_once(placed.withColumn("_at", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(group, part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_size"))
    whole = Window.partitionBy(group)
    sizes = sizes.select(
        F.col(group).alias("_group"), "_part", "_first", F.sum("_size").over(whole).alias("n"),
        (F.sum("_size").over(whole.orderBy("_part")) - F.col("_size")).alias("_before"),
    )
    found = placed.join(sizes, placed[group].eqNullSafe(sizes["_group"]) & (part == sizes["_part"]))
    return found.select(*rows.columns, "n", (F.col("_before") + F.col("_at") - F.col("_first")).alias("rank"))


def level_above(nodes: DataFrame, width: int) -> DataFrame:
    """Parents of the nodes that aren't roots, each covering up to ``width`` ranks."""
    bucket = F.floor(F.col("low") / width).alias("bucket")
    children = F.array_sort(F.collect_list(F.struct("low", "high", "hash"))).alias("children")
    parents = nodes.filter("high - low < n").groupBy("tree", "n", bucket).agg(children)
    return parents.select(
        "tree", "n", "bucket", "children",
        F.col("children")[0]["low"].alias("low"), F.element_at("children", -1)["high"].alias("high"),
        digest(F.array_join("children.hash", "")).alias("hash"),
    )


def no_proof() -> Column:
    return F.array().cast("array<struct<before:string,after:string>>")


def with_proofs(nodes: DataFrame, parents: DataFrame, width: int) -> DataFrame:
    """``nodes`` with their proof, given the level above with its proofs; roots have an empty one."""
    up = parents.select(*[F.col(c).alias(f"_{c}") for c in ("tree", "bucket", "low", "high", "children", "proof")])
    inside = (
        (F.col("tree") == F.col("_tree")) & (F.floor(F.col("low") / width) == F.col("_bucket"))
        & (F.col("low") >= F.col("_low")) & (F.col("high") <= F.col("_high"))
    )
    before = F.filter("_children", lambda c: c["high"] <= F.col("low"))["hash"]
    after = F.filter("_children", lambda c: c["low"] >= F.col("high"))["hash"]
    siblings = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
    proof = F.when(F.col("_tree").isNull(), no_proof()).otherwise(F.concat(F.array(siblings), "_proof"))
    joined = nodes.join(up, inside, "left")
    return joined.select(*nodes.columns, proof.alias("proof"))


def prove(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``leaves`` (tree, rank, n, hash and others) with their proofs, and the root of every tree.

    A proof lists for every level upwards what stands ``before`` and ``after`` the node under its
    parent. Proofs are handed down from the roots, so only the last join has a row per leaf.
    """
    largest, n_leaves, n_trees = leaves.agg(F.max("n"), F.count("*"), F.count_distinct("tree")).first()
    levels = [leaves.withColumns({"low": F.col("rank"), "high": F.col("rank") + 1})]
    while FAN_OUT ** (len(levels) - 1) < (largest or 0):
        levels.append(write_once(level_above(levels[-1], FAN_OUT ** len(levels)), "level"))
    roots = [level.filter("high - low = n").select("tree", F.col("hash").alias("root")) for level in levels]

    proven = levels.pop().withColumn("proof", no_proof())
    while levels:
        width = FAN_OUT ** len(levels)
        small = n_leaves / width + n_trees <= BROADCAST_NODES
        proven = with_proofs(levels.pop(), F.broadcast(proven) if small else proven, width)
    return proven, reduce(DataFrame.unionByName, roots)


def fold(leaf: str | Column, proof: str | Column = "proof") -> Column:
    """Root that follows from a leaf's digest and its proof."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, level: digest(level["before"], node, level["after"]))


def manifest(
    rows: DataFrame, columns: Sequence[str], group: str = "source", key: str = "doc_id", carry: dict[str, Column] | None = None
) -> DataFrame:
    """One row per row of ``rows``: key, leaf, subroot, root and proof, and the columns of ``carry``.

    ``columns`` enter the leaf's digest. Leaves are ordered by ``key`` and groups by name, null
    first. Rows with equal keys are ordered by digest and are leaves of their own, so the root does
    not depend on how rows are stored. An empty table has an empty manifest.
    """
    carry = carry or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("tree")
    carried = F.struct(F.lit(0), *[value.alias(name) for name, value in carry.items()]).alias("carried")
    leaves = rows.select(tree, F.col(key).alias("key"), row_digest(columns).alias("hash"), carried)
    proven, subroots = prove(ranked(leaves, "tree", ["key", "hash"]))
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("hash"))
    above, roots = prove(ranked(groups, "tree", ["group"]))
    above = above.join(roots, "tree").select(F.col("group").alias("tree"), F.col("hash").alias("subroot"), "root", F.col("proof").alias("rest"))
    return proven.join(above, "tree").select(
        F.col("key").alias(key), F.col("hash").alias("leaf"), "subroot", "root", F.concat("proof", "rest").alias("proof"),
        *[F.col("carried")[name].alias(name) for name in carry],
    )
