"""Delete runs of lines that an earlier document, or an earlier part of the same one, holds.

Documents are sequences of line ids. Prefix doubling ranks every suffix by its first 1, 2, 4,
... lines: the rank of a suffix at twice the depth is the order of its pair of ranks, half the
depth apart. The suffixes that share a rank at depth d are the suffix array's interval whose
longest common prefix is d lines or more; intervals of one suffix are dropped at once, so each
round handles only text that repeats. Doubling ends at the depth of the longest run that is
needed to reach ``min_words``: overlapping runs of that length make up every longer one. Of
each interval the first suffix stays and the others are later copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldtrace.session import write_once

DOC = ["doc", "body"]
_LINE_SCHEMA = "doc long, body long, pos int, hash_a long, hash_b long, run_from int, run_to int"
_ARROW = pa.schema(
    [("doc", pa.int64()), ("body", pa.int64()), ("pos", pa.int32()), ("hash_a", pa.int64()),
     ("hash_b", pa.int64()), ("run_from", pa.int32()), ("run_to", pa.int32())]
)


def shortest_runs(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Lines needed from each line on, and up to each line, to reach ``min_words``; 0 if too few."""
    n = len(words)
    before = np.concatenate([[0], np.cumsum(words)])
    at = np.arange(n)
    end = np.searchsorted(before, before[:-1] + min_words)
    begin = np.searchsorted(before, before[1:] - min_words, side="right") - 1
    return np.where(end <= n, end - at, 0), np.where(begin >= 0, at + 1 - begin, 0)


def _key() -> list[Column]:
    """A document is known by its doc_id and a hash of its text, so repeated rows are one."""
    return [F.coalesce("doc_id", F.lit(-(2**63))).alias("doc"), F.xxhash64("text").alias("body")]


def document_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line: its place, a 128-bit hash of its text and the shortest runs at it."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                parts = []
                for doc, body, text in zip(*(c.to_pylist() for c in batch.slice(part, 500).columns)):
                    lines = (text or "").encode().split(b"\n")
                    hashes = np.frombuffer(b"".join([xxhash.xxh3_128_digest(x) for x in lines]), "<i8").reshape(-1, 2)
                    run_from, run_to = shortest_runs(np.array([len(x.split()) for x in lines]), min_words)
                    n = len(lines)
                    parts.append((np.full(n, doc), np.full(n, body), np.arange(n), hashes[:, 0], hashes[:, 1], run_from, run_to))
                columns = [np.concatenate(c) for c in zip(*parts)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)

    return docs.select(*_key(), "text").mapInArrow(split, _LINE_SCHEMA)


def ranked(rows: DataFrame, names: list[str]) -> DataFrame:
    """``rows`` with ``rank``, the order of their values in ``names``; values held once are dropped."""
    repeated = rows.groupBy(*names).count().filter("count > 1").orderBy(*names)
    ranks = repeated.select(*names, F.monotonically_increasing_id().alias("rank"))
    return rows.join(ranks, names).drop(*names)


def _ahead(suffixes: DataFrame, by: Column | int, name: str) -> DataFrame:
    """The rank of the suffix ``by`` lines further on, to be joined under ``name``."""
    return suffixes.select(*DOC, (F.col("pos") - by).alias("pos"), F.col("rank").alias(name))


def later_copies(runs: DataFrame, suffixes: DataFrame, depth: int) -> DataFrame:
    """Those of ``runs`` (depth to 2 x depth - 1 lines each) whose lines occur earlier.

    Two overlapping prefixes of ``depth`` lines, one at either end, tell a run's whole content.
    """
    head = suffixes.select(*DOC, "pos", F.col("rank").alias("head"))
    tail = suffixes.select(*DOC, F.col("pos").alias("tail_pos"), F.col("rank").alias("tail"))
    known = runs.join(head, [*DOC, "pos"]).withColumn("tail_pos", F.col("pos") + F.col("n") - depth)
    known = write_once(known.join(tail, [*DOC, "tail_pos"]).drop("tail_pos"), "line-runs")
    place = F.struct(*DOC, "pos")
    content = ["n", "head", "tail"]
    first = known.groupBy(*content).agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    return known.join(first.filter("copies > 1"), content).filter(place > F.col("first")).select(*DOC, "pos", "n")


def repeated_runs(docs: DataFrame, min_words: int = 10) -> DataFrame:
    """(doc, body, runs): the later copies of line runs of ``min_words`` words or more.

    ``runs`` are (pos, n) structs, which may overlap. Earlier means a smaller doc_id, then a
    smaller line number.
    """
    lines = write_once(document_lines(docs, min_words), "lines")
    suffixes = ranked(lines, ["hash_a", "hash_b"]).dropDuplicates([*DOC, "pos"])
    suffixes = write_once(suffixes, "suffix-ranks")
    ends = suffixes.select(*DOC, "pos", F.col("run_from").alias("n")).unionByName(
        suffixes.select(*DOC, (F.col("pos") + 1 - F.col("run_to")).alias("pos"), F.col("run_to").alias("n"))
    )
    runs = write_once(ends.filter("n > 0").distinct(), "shortest-runs")
    longest = runs.agg(F.max("n")).first()[0] or 0
    suffixes = suffixes.select(*DOC, "pos", "rank")
    found, depth = [], 1
    while True:
        due = runs.filter((F.col("n") >= depth) & (F.col("n") < 2 * depth))
        found.append(later_copies(due, suffixes, depth))
        if 2 * depth > longest:
            break
        pairs = suffixes.join(_ahead(suffixes, depth, "next"), [*DOC, "pos"]).withColumnRenamed("rank", "this")
        suffixes = write_once(ranked(write_once(pairs, "rank-pairs"), ["this", "next"]), "suffix-ranks")
        depth *= 2
    copies = found[0]
    for more in found[1:]:
        copies = copies.unionByName(more)
    return copies.groupBy(*DOC).agg(F.collect_list(F.struct("pos", "n")).alias("runs"))


@F.pandas_udf(T.StructType().add("text", T.StringType()).add("n_lines_removed", T.IntegerType()))
def cut_runs(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    """Each text without the lines of its runs; a null text stays null."""
    out = []
    for text, own in zip(texts, runs):
        if text is None:
            out.append((None, 0))
            continue
        lines = text.split("\n")
        steps = np.zeros(len(lines) + 1, np.int64)
        for run in own:
            steps[run["pos"]] += 1
            steps[run["pos"] + run["n"]] -= 1
        gone = np.cumsum(steps)[:-1] > 0
        out.append(("\n".join([x for x, g in zip(lines, gone) if not g]), int(gone.sum())))
    return pd.DataFrame(out, columns=["text", "n_lines_removed"])


def without_repeated_runs(docs: DataFrame, min_words: int = 10, count: str | None = None) -> DataFrame:
    """``docs`` with the later copies of repeated line runs deleted from ``text``.

    A run counts from ``min_words`` words on, whatever its number of lines; lines are compared
    exactly. Every distinct run survives at its first place. Copies of a whole document become
    empty texts. Null and empty texts stay as they are, repeated rows get the same result, rows
    without a doc_id come first in the order, and other columns pass through. ``count`` names a
    column to add with the number of deleted lines.
    """
    runs = repeated_runs(docs, min_words)
    whole = docs.select(F.struct("*").alias("row"), *_key()).join(runs, DOC, "left")
    cut = cut_runs(F.when(F.col("runs").isNotNull(), F.col("row.text")), F.col("runs"))
    whole = whole.select("row", "runs", cut.alias("cut"))
    columns = [F.col("row")[c].alias(c) for c in docs.columns]
    columns[docs.columns.index("text")] = F.coalesce("cut.text", "row.text").alias("text")
    if count:
        columns.append(F.col("cut.n_lines_removed").alias(count))
    return whole.select(*columns)
