"""Compress vectors to a few bytes: each part is named by its nearest entry in a learnt codebook.

All arithmetic is on integers, so every machine gets the same codes. Parts and entries are
padded with zeros and put through the Walsh-Hadamard transform, which scales all squared distances by the
padded length. The coefficients of slow changes come first. They tell most entries apart, and an
entry is dropped as soon as its sum exceeds the whole distance of another one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.session import write_once

#: Vectors compared with all entries at once; bounds a task's memory.
CHUNK = 2048
#: Steps in which the coefficients of a part are compared.
STEPS = 4


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of integer rows whose length is a power of two."""
    step, width = 1, rows.shape[1]
    while step < width:
        pairs = rows.reshape(len(rows), -1, 2, step)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([a + b, a - b], axis=2).reshape(len(rows), width)
        step *= 2
    return rows


def sequency_coefficients(rows: np.ndarray) -> np.ndarray:
    """Transform of zero-padded rows, ordered by the sign changes of each coefficient's pattern."""
    width = 1 << (rows.shape[1] - 1).bit_length()
    patterns = hadamard(np.eye(width, dtype=np.int64))
    order = np.argsort((np.diff(patterns, axis=1) != 0).sum(axis=1))
    return hadamard(np.pad(rows, ((0, 0), (0, width - rows.shape[1]))))[:, order]


def nearest_entries(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of every row, the lowest of ties, and its squared distance."""
    x, c = sequency_coefficients(rows), sequency_coefficients(entries)
    width = x.shape[1]
    step = -(-width // STEPS)
    sums = np.zeros((len(x), len(c)), np.int64)
    for i in range(step):
        sums += np.square(x[:, i, None] - c[None, :, i])
    bound = np.square(x - c[sums.argmin(axis=1)]).sum(axis=1)
    row, entry = np.nonzero(sums <= bound[:, None])
    total = sums[row, entry]
    for lo in range(step, width, step):
        total += np.square(x[row, lo : lo + step] - c[entry, lo : lo + step]).sum(axis=1)
        left = total <= bound[row]
        row, entry, total = row[left], entry[left], total[left]
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.minimum.reduceat(total, starts) if len(starts) else total
    best = np.flatnonzero(total == least[row])
    best = best[np.diff(row[best], prepend=-1) > 0]
    return entry[best], least // width


def integer_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 4, scale: int = 1024
) -> DataFrame:
    """Usable rows of ``vectors`` with floor(scale * x) of every component in column ``cells``, written once.

    Rows whose vector is null or empty or holds a null or non-finite component are left out. So are
    those of another length than the first one by ``key``, and those with a component so large
    that squared distances would not fit into 64 bits (65,536 for vectors of 64 components in 4 parts).
    """
    usable = vectors.filter(F.size(vector) > 0).filter(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    first = usable.select(F.min_by(F.size(vector), F.struct(key, vector))).first()[0] or 0
    width = 1 << max(-(-first // parts) - 1, 0).bit_length()
    small = F.forall(vector, lambda x: F.abs(x) < (1 << 30) / width / scale)
    cells = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return write_once(usable.filter((F.size(vector) == first) & small).withColumn("cells", cells), "integer-vectors")


def cut_parts(cells: pa.Array, parts: int) -> np.ndarray:
    """(vector, part, position) of a column of equally long vectors; the last part may end in zeros."""
    rows = cells.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(cells), -1)
    return np.pad(rows, ((0, 0), (0, -rows.shape[1] % parts))).reshape(len(rows), parts, -1)


def refined(codebooks: np.ndarray, rows: DataFrame) -> np.ndarray:
    """Codebooks whose used entries moved to the floor of the mean of the parts nearest to them.

    Tasks return sums for each entry, so what reaches the driver has the size of the codebooks.
    """
    parts, entries, length = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((parts, entries), np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for lo in range(0, batch.num_rows, CHUNK):
                cut = cut_parts(batch.column(0).slice(lo, CHUNK), parts)
                for part in range(parts):
                    entry, _ = nearest_entries(cut[:, part], codebooks[part])
                    count[part] += np.bincount(entry, minlength=entries)
                    np.add.at(total[part], entry, cut[:, part])
        part, entry = np.nonzero(count)
        columns = [part, entry, count[part, entry], *total[part, entry].T]
        names = ["part", "entry", "n", *(f"x{i}" for i in range(length))]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)

    columns = ["n", *(f"x{i}" for i in range(length))]
    schema = ", ".join(f"{c} long" for c in ["part", "entry", *columns])
    added = rows.select("cells").mapInArrow(sums, schema).groupBy("part", "entry")
    moved = codebooks.copy()
    for part, entry, n, *total in added.agg(*[F.sum(F.col(c).cast("decimal(38,0)")) for c in columns]).collect():
        moved[part, entry] = [int(x) // int(n) for x in total]
    return moved


def fit_codebooks(rows: DataFrame, key: str = "vec_id", parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part, entry, position) learnt from all rows of ``integer_vectors``.

    They start from the ``entries`` rows with the smallest keys, or all rows if there are fewer.
    """
    first = [r.cells for r in rows.orderBy(key, "cells").select("cells").limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = cut_parts(pa.array(first, pa.list_(pa.int64())), parts).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = refined(codebooks, rows)
    return codebooks


def with_codes(rows: DataFrame, codebooks: np.ndarray, name: str = "code", error: str = "error") -> DataFrame:
    """``rows`` with a byte per part that names its nearest entry, and the summed squared distances."""

    @F.arrow_udf("struct<code:binary,error:long>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for cells in batches:
            codes, errors = [], []
            for lo in range(0, len(cells), CHUNK):
                cut = cut_parts(cells.slice(lo, CHUNK), len(codebooks))
                found = [nearest_entries(cut[:, part], book) for part, book in enumerate(codebooks)]
                codes += map(bytes, np.stack([entry for entry, _ in found], axis=1).astype(np.uint8))
                errors.append(sum(distance for _, distance in found))
            columns = [pa.array(codes, pa.binary()), pa.array(np.concatenate([*errors, []]).astype(np.int64))]
            yield pa.StructArray.from_arrays(columns, ["code", "error"])

    found = rows.withColumn("_found", encode("cells"))
    return found.withColumns({name: F.col("_found.code"), error: F.col("_found.error")}).drop("_found")
