"""Vector codes against a plain search. All vectors are made up."""

from __future__ import annotations

import numpy as np

from coldtrace.llm import vector_codes

SCHEMA = "vec_id long, embedding array<double>, code string"


def plain_nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[list[int], list[int]]:
    distances = ((rows[:, None, :] - entries[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1).tolist(), distances.min(axis=1).tolist()


def test_nearest_entries_equal_a_plain_search():
    r = np.random.default_rng(1)
    for length in (1, 2, 3, 5, 16, 20):
        for spread in (2, 1000):
            rows, entries = r.integers(-spread, spread, (300, length)), r.integers(-spread, spread, (40, length))
            entries[7] = entries[3]
            found = vector_codes.nearest_entries(rows, entries)
            assert tuple(x.tolist() for x in found) == plain_nearest(rows, entries)


def test_coefficients_keep_distances_and_follow_sequency():
    rows = np.random.default_rng(2).integers(-50, 50, (9, 6))
    found = vector_codes.sequency_coefficients(rows)
    assert ((found[0] - found[1]) ** 2).sum() == 8 * ((rows[0] - rows[1]) ** 2).sum()
    patterns = vector_codes.sequency_coefficients(np.eye(8, dtype=np.int64)).T
    assert (np.diff(patterns, axis=1) != 0).sum(axis=1).tolist() == list(range(8))


def test_codebooks_and_codes_equal_a_plain_calculation(spark):
    r = np.random.default_rng(3)
    points = r.normal(size=(200, 10)).round(3)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(points)] + [(5, points[5].tolist(), "x")]
    odd = [None, [], [None] * 10, [float("nan")] * 10, [float("inf")] * 10, [1.0], [1e300] * 10]
    table = spark.createDataFrame(rows + [(500 + i, v, "x") for i, v in enumerate(odd)], SCHEMA).repartition(5)
    usable = vector_codes.integer_vectors(table)
    codebooks = vector_codes.fit_codebooks(usable, entries=16, rounds=3)

    cells = np.pad(np.floor(np.array([v for _, v, _ in rows]) * 1024).astype(int), ((0, 0), (0, 2))).reshape(-1, 4, 3)
    first = sorted(range(len(rows)), key=lambda i: (rows[i][0], cells[i].tolist()))[:16]
    expected = cells[first].transpose(1, 0, 2).copy()
    for _ in range(3):
        for part in range(4):
            nearest = np.array(plain_nearest(cells[:, part], expected[part])[0])
            for entry in set(nearest.tolist()):
                own = cells[nearest == entry, part]
                expected[part, entry] = own.sum(axis=0) // len(own)
    assert codebooks.tolist() == expected.tolist()

    found = [plain_nearest(cells[:, part], expected[part]) for part in range(4)]
    codes = [bytes(c) for c in zip(*(f[0] for f in found))]
    errors = [sum(e) for e in zip(*(f[1] for f in found))]
    got = vector_codes.with_codes(usable, codebooks).collect()
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in got) == sorted(zip((r[0] for r in rows), codes, errors))


def test_no_usable_vectors(spark):
    table = spark.createDataFrame([(1, None, "x")], SCHEMA)
    for rows in (table, table.limit(0)):
        usable = vector_codes.integer_vectors(rows)
        codebooks = vector_codes.fit_codebooks(usable)
        assert codebooks.shape == (4, 0, 0) and vector_codes.with_codes(usable, codebooks).count() == 0
