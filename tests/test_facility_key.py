"""Facility names match regardless of case, spacing, no-break spaces and en dashes."""

from __future__ import annotations

import pandas as pd

from helpers import frame, reading
from coldtrace.functions.columns import facility_key_of
from coldtrace.operators import ensemble
from coldtrace.operators.series import SeriesSpec


def test_folding_rules():
    names = pd.Series(
        [
            "North Ridge Cold Hub - Facility A",
            "  north ridge  cold hub – FACILITY A ",
            "North Ridge Cold Hub - Facility A",
            "North Ridge Cold Hub - Facility A (note: sensor moved)",
            None,
        ]
    )
    keys = facility_key_of(names)
    assert keys[0] == keys[1] == keys[2] == "north ridge cold hub - facility a"
    assert keys[3] != keys[0] and keys[4] is None


def test_daily_alerts_group_spellings_together(spark):
    from pyspark.sql import functions as F

    from coldtrace.functions.columns import facility_key

    rows = [reading(i, facility=f) for i, f in enumerate(["Plant A", " plant  a", "PLANT A", "Plant B"])]
    detected = ensemble.statistical_detection(frame(spark, rows), SeriesSpec(chunk_rows=16), keep=("facility",))
    names = detected.select("facility").distinct().withColumn("facility_key", facility_key("facility"))
    keys = {r.facility_key for r in names.collect()}
    assert keys == {"plant a", "plant b"}
