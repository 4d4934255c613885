"""Remove every byte of texts that lies in a long string which occurs more than once.

Every window of the wanted length is anchored at its 64-byte gram with the smallest hash, so
equal windows have equal anchors at the same place within them, and windows need comparing only
under one anchor. Neighbouring windows share an anchor, and are settled together where possible:

1. The stretch of text that an anchor's windows cover occurs elsewhere: all of them repeat. Its
   anchor occurs nowhere else: none does. This settles most of a corpus.
2. What is left is cut into blocks of 32 windows at fixed places from the anchor. If the text
   common to a block's windows occurs nowhere else, none repeats; if the whole block's text
   does, all repeat.
3. Only blocks at the edge of a repetition have their windows compared one by one.

Each comparison is a count of hashes, so a string that a third of all documents hold is counted
in parts before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldtrace.session import write_once

GRAM = 64
BLOCK = 32
#: Windows handled at once; their places fit in PLACE_BITS.
CHUNK = 1 << 19
PLACE_BITS = 20
DOC = ["doc", "body"]
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEED = (1 << 64) - 1


def gram_hashes(data: bytes) -> np.ndarray:
    """A hash of the 64 bytes from every place of ``data`` on."""
    n = len(data)
    padded = data + bytes(8)
    hashes = np.empty(n, np.uint64)
    for shift in range(8):
        own = len(range(shift, n, 8))
        hashes[shift::8] = np.frombuffer(padded, "<u8", count=own, offset=shift)
    hashes *= _MIX
    for step in (8, 16, 32):
        ahead = hashes[step:]
        hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))) * _MIX + (ahead ^ (ahead >> np.uint64(31)))
        hashes *= _MIX
    return hashes[: n - GRAM + 1]


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, anchor, first window, last window) of every run of windows with one anchor."""
    hashes = gram_hashes(data)
    places = np.uint64((1 << PLACE_BITS) - 1)
    least = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
    span, wanted = 1, length - GRAM + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    at = (least & places).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.append(first[1:], len(at)) - 1
    return hashes[at[first]], at[first], first, last


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _rows(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _map_rows(table: DataFrame, columns: str, types: str, of_row: Callable[..., Iterator[tuple]]) -> DataFrame:
    """``of_row`` of every row of ``table``; types: l for long, b for binary."""
    kinds = {"l": (pa.int64(), "long"), "b": (pa.binary(), "binary")}
    names = columns.split()
    schema = pa.schema([(n, kinds[t][0]) for n, t in zip(names, types)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for batch in batches:
            for i in range(batch.num_rows):
                out += of_row(*(c[i].as_py() for c in batch.columns))
                if len(out) > 50_000:
                    yield _rows(schema, out)
                    out = []
        yield _rows(schema, out)

    return table.mapInArrow(run, ", ".join(f"{n} {kinds[t][1]}" for n, t in zip(names, types)))


def anchored_stretches(docs: DataFrame, length: int) -> DataFrame:
    """One row per run of windows with one anchor, with hashes of the anchor and of its text."""

    def stretches(doc: int, body: int, text: str | None) -> Iterator[tuple]:
        data = (text or "").encode()
        for start in range(0, len(data) - length + 1, CHUNK):
            part = data[start : start + CHUNK + length - 1]
            for gram, at, first, last in zip(*(x.tolist() for x in anchors(part, length))):
                whole = xxhash.xxh3_64_intdigest(part[first : last + length], at - first)
                yield doc, body, start + at, start + first, start + last, _signed(gram), _signed(whole)

    return _map_rows(docs, "doc body anchor first last gram whole", "lllllll", stretches)


def _blocks(anchor: int, first: int, last: int) -> Iterator[tuple[int, int, int]]:
    """(block, first window, last window) of the blocks at fixed places from ``anchor``."""
    for block in range((first - anchor) // BLOCK, (last - anchor) // BLOCK + 1):
        start = anchor + block * BLOCK
        yield block, max(first, start), min(last, start + BLOCK - 1)


def block_hashes(stretches: DataFrame, length: int) -> DataFrame:
    """Each block with hashes of the text common to its windows and of its whole text."""

    def blocks(doc: int, body: int, anchor: int, first: int, last: int, gram: int, text: bytes) -> Iterator[tuple]:
        for block, low, high in _blocks(anchor, first, last):
            start = anchor + block * BLOCK - first
            common = xxhash.xxh3_64_intdigest(text[start + BLOCK - 1 : start + length], gram + block & _SEED)
            whole = xxhash.xxh3_64_intdigest(text[low - first : high - first + length], low - anchor & _SEED)
            yield doc, body, anchor, low, high, gram, _signed(common), _signed(whole)

    columns = "doc body anchor first last gram common whole"
    return _map_rows(stretches, columns, "llllllll", blocks)


def window_hashes(blocks: DataFrame, length: int) -> DataFrame:
    """Each window of ``blocks`` with a hash of its text and its place from the anchor."""

    def windows(doc: int, body: int, anchor: int, first: int, last: int, gram: int, text: bytes) -> Iterator[tuple]:
        for at in range(first, last + 1):
            part = text[at - first : at - first + length]
            yield doc, body, at, gram, _signed(xxhash.xxh3_64_intdigest(part, at - anchor & _SEED))

    return _map_rows(blocks, "doc body first gram whole", "lllll", windows)


def repeated_windows(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc, body, first, last): runs of places at which a string of ``length`` bytes starts that
    also starts elsewhere. ``docs`` has doc, body and text; runs may touch or overlap.
    """
    runs = write_once(anchored_stretches(docs.select(*DOC, "text"), length), "stretches")
    place = F.struct(*DOC, "anchor", "first", "last")
    kinds = runs.groupBy("gram", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("place"))
    kinds = write_once(kinds, "stretch-kinds")
    copied = runs.join(kinds.filter("copies > 1").select("gram", "whole"), ["gram", "whole"]).select(*DOC, "first", "last")

    shared = kinds.groupBy("gram").count().filter("count > 1").select("gram")
    open_runs = kinds.join(shared, "gram").select("place.*", "gram")
    wanted = open_runs.groupBy(*DOC).agg(F.collect_list(F.struct("anchor", "first", "last", "gram")).alias("runs"))

    def cut(doc: int, body: int, text: str, own: list[dict]) -> Iterator[tuple]:
        data = text.encode()
        for r in own:
            part = data[r["first"] : r["last"] + length]
            yield doc, body, r["anchor"], r["first"], r["last"], r["gram"], part

    columns = "doc body anchor first last gram text"
    texts = _map_rows(docs.select(*DOC, "text").join(wanted, DOC), columns, "llllllb", cut)
    texts = write_once(texts, "open-stretches")

    blocks = write_once(block_hashes(texts, length), "blocks")
    by_text = blocks.groupBy("gram", "common", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("place"))
    by_text = write_once(by_text, "block-kinds")
    same = by_text.filter("copies > 1").select("gram", "common", "whole")
    copied_blocks = blocks.join(same, ["gram", "common", "whole"]).select(*DOC, "first", "last")

    edges = by_text.groupBy("gram", "common").count().filter("count > 1").select("gram", "common")
    edges = by_text.join(edges, ["gram", "common"]).select("place.*")
    edges = edges.withColumnsRenamed({"first": "low", "last": "high"})
    near = texts.join(edges, [*DOC, "anchor"]).filter("low >= first and high <= last")
    part = F.substring("text", F.col("low") - F.col("first") + 1, F.col("high") - F.col("low") + length)
    near = near.select(*DOC, "anchor", "low", "high", "gram", part.alias("text"))
    windows = write_once(window_hashes(near, length), "windows")
    twice = windows.groupBy("gram", "whole").count().filter("count > 1").select("gram", "whole")
    copied_windows = windows.join(twice, ["gram", "whole"]).select(*DOC, "first", F.col("first").alias("last"))
    return copied.unionByName(copied_blocks).unionByName(copied_windows)


_CUT = T.StructType([
    T.StructField("kept", T.BinaryType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
])


def without_repeated_bytes(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, kept, spans) of every row of ``docs``.

    ``kept`` is the UTF-8 text without the bytes of any string of ``length`` bytes that starts at
    two places or more, in one document or several; ``spans`` are the removed (start, end) runs.
    Every copy goes, the first one too. Strings never cross documents. Null texts count as empty,
    a repeated row is a copy like any other, and other columns are ignored. ``length`` is at
    least 128.
    """

    @F.pandas_udf(_CUT)
    def remove(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, runs):
            if text is None:
                out.append((None, None))
                continue
            data = text.encode()
            steps = np.zeros(len(data) + 1, np.int64)
            np.add.at(steps, [r["first"] for r in own], 1)
            np.add.at(steps, [r["last"] + length for r in own], -1)
            gone = np.cumsum(steps)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]))).reshape(-1, 2)
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            out.append((kept, [{"start": a, "end": b} for a, b in edges.tolist()]))
        return pd.DataFrame(out, columns=["kept", "spans"])

    keyed = docs.select(
        "doc_id", F.coalesce("doc_id", F.lit(-(2**63))).alias("doc"), F.xxhash64("text").alias("body"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    found = repeated_windows(keyed, length).groupBy(*DOC).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    rows = keyed.join(found, DOC, "left")
    rows = rows.withColumn("cut", remove(F.when(F.col("runs").isNotNull(), F.col("text")), F.col("runs")))
    return rows.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("cut.kept", F.encode("text", "UTF-8")).alias("kept"), F.coalesce("cut.spans", F.array()).alias("spans"),
    )
