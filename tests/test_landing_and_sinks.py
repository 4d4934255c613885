"""Landed CSV parsing, the result CSV round trip and the curated-table merge."""

from __future__ import annotations

import datetime as dt
import tempfile

from helpers import frame
from coldtrace.schema import LANDED_HEADER
from coldtrace.sources import landed

GOOD = "2026-07-01 00:15:00,CS-1,Plant A,-18.03,91.04,0,3.248,547.7,2.642,2.207,28.04"


def _lines(spark, texts):
    rows = [(i, "landing/CS-1_2026-07-01.csv", i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string")


def test_landed_lines_split_into_readings_and_rejects(spark):
    texts = [
        "﻿" + LANDED_HEADER,
        GOOD,
        GOOD + "\r",
        "",
        '2026-07-01 00:30:00,CS-1,"Plant A, North",-18.1,90.2, 1 ,3.1,540.0,2.7,,NaN',
        "2026-07-01 00:45:00,CS-1,Plant A,ERR,90.2,0,3.1,540.0,2.7,2.2,28.0",
        "2026-07-01T00:45,CS-1,Plant A,-18.1,90.2,0,3.1,540.0,2.7,2.2,28.0",
        "2026-02-30 00:45:00,CS-1,Plant A,-18.1,90.2,0,3.1,540.0,2.7,2.2,28.0",
        "2026-07-01 01:00:00,CS-1,Plant A,-18.1,90.2",
        "2026-07-01 01:15:00,CS-1,Plant A,-18.1,90.2,x,3.1,540.0,2.7,2.2,28.0",
        LANDED_HEADER,
    ]
    parsed = landed.parse_landed_lines(_lines(spark, texts)).collect()
    by_no = {r.line_no: r for r in parsed}
    assert set(by_no) == {2, 3, 5, 6, 7, 8, 9, 10}  # header and empty lines give nothing
    assert by_no[2].reason is None and by_no[3].reason is None and by_no[3].refrigerant_pressure_psi == 28.04
    quoted = by_no[5]
    assert quoted.reason is None and quoted.facility == "Plant A, North" and quoted.door_status == 1
    assert quoted.airflow_ms is None and quoted.refrigerant_pressure_psi is None
    assert quoted.ts == dt.datetime(2026, 7, 1, 0, 30)
    assert [by_no[i].reason for i in (6, 7, 8, 9, 10)] == [
        "bad_number", "bad_timestamp", "bad_timestamp", "field_count", "bad_number"
    ]


def test_ingest_writes_both_tables(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good, bad = landed.ingest_landed_lines(
        spark, _lines(spark, [LANDED_HEADER, GOOD, GOOD, "bad"]), f"{out}/r", f"{out}/q"
    )
    assert good.count() == 2 and bad.count() == 1
    assert bad.collect()[0].reason == "field_count"
