"""Near-duplicate groups by SimHash fingerprints that differ in a few bits.

The fingerprint's bits are cut into 32 segments of two, and each segment is replaced by its
number of set bits. The Manhattan distance of two such count vectors never exceeds the Hamming
distance of the fingerprints, so a range join on the counts finds every link. The join grid
has blocks of neighbouring segments: if the whole vectors differ by at most d, then of d + 3
blocks at least three are equal, and every choice of three blocks is one grid. Pairs that meet
in a cell are checked on the fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.llm.components import connected_components
from coldtrace.session import write_once

SEED = 42
SHARED_BLOCKS = 3
LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a text; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, and repeated shingles count each time.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(s, SEED) for s in shingles]), np.uint8).reshape(-1, 8)
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        set_bits += np.unpackbits(hashes[i : i + 65536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(hashes)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", prints("text").alias("fingerprint"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def cell_masks(max_bits: int) -> list[int]:
    """One mask of the packed count vector for every choice of three of the blocks."""
    blocks = max_bits + SHARED_BLOCKS
    cuts = [2 * (32 * i // blocks) for i in range(blocks + 1)]
    spans = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(cuts, cuts[1:])]
    return [_signed(sum(chosen)) for chosen in combinations(spans, SHARED_BLOCKS)]


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    ``prints`` holds each fingerprint once, so copies of a text add nothing here.
    """
    value = F.col("fingerprint")
    upper, low = F.shiftrightunsigned(value, 1), F.lit(LOW_BITS)
    two, one = value.bitwiseAND(upper).bitwiseAND(low), value.bitwiseXOR(upper).bitwiseAND(low)
    counts = F.shiftleft(two, 1).bitwiseOR(one)
    masks = F.array(*[F.lit(m) for m in cell_masks(max_bits)])
    cells = (
        prints.select(value, counts.alias("counts"), F.posexplode(masks).alias("grid", "mask"))
        .select("grid", F.col("counts").bitwiseAND(F.col("mask")).alias("cell"), "fingerprint")
    )
    a, b = cells.alias("a"), cells.alias("b")
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    return a.join(
        b,
        (F.col("a.grid") == F.col("b.grid"))
        & (F.col("a.cell") == F.col("b.cell"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & near,
    ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; component_id is
    the smallest doc_id reachable through links. A null or empty text has fingerprint 0 and
    links like any other. A row without a doc_id gets the id of its group; a group without any
    id has a null component_id. Columns besides doc_id and text are ignored.
    """
    rows = write_once(with_fingerprints(docs, shingle_words), "fingerprints")
    distinct = write_once(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-prints")
    roots = connected_components(fingerprint_links(distinct, max_bits), "a", "b")
    roots = roots.select(F.col("node").alias("fingerprint"), "root")
    linked = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = write_once(linked.join(lowest, "root").select("fingerprint", "component_id"), "print-groups")
    return rows.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document left of each near-duplicate group: that of the smallest doc_id.

    Rows without a doc_id are kept, since nothing tells which of them a group's id names.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    dropped = groups.filter("doc_id > component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
