"""Minutes until the first alert of labelled episodes, on made-up readings."""

from __future__ import annotations

import datetime as dt

from helpers import BASE
from coldtrace.operators.episodes import delays_by_type
from coldtrace.operators.series import SeriesSpec


def test_delays_of_overlapping_and_broken_episodes(spark):
    at = [BASE + dt.timedelta(minutes=10 * i) for i in range(40)]
    alerts = {3, 4, 21, 30}
    rows = [(i, "A", t, int(i in alerts)) for i, t in enumerate(at)]
    detected = spark.createDataFrame(rows, "reading_id long, sensor_id string, ts timestamp_ntz, predicted_anomaly int")
    truth = dict.fromkeys(range(40), (0, None))
    truth |= {1: (1, "leak"), 2: (1, "leak|spike"), 3: (1, "leak|spike"), 4: (1, "spike")}  # leak after 20, spike after 10
    truth |= {10: (1, "leak"), 11: (None, None), 12: (1, "leak"), 13: (1, None), 14: (1, "leak")}  # one episode, missed
    truth |= {20: (1, "leak"), 21: (1, "leak"), 30: (1, "leak"), 31: (0, None), 32: (1, "leak")}  # after 10, after 0, missed
    labels = [(i, "A", at[i], a, kind) for i, (a, kind) in truth.items() if i != 5]
    labels.append((100, "A", at[8], 1, "late"))  # a second label of one time doesn't count
    labels.append((101, "a", at[9], 1, "other"))
    table = spark.createDataFrame(labels, "label_id long, sensor_id string, ts timestamp_ntz, is_anomaly int, anomaly_type string")
    for spec in (SeriesSpec(), SeriesSpec(chunk_rows=3)):
        found = {r.single_type: tuple(r)[1:] for r in delays_by_type(detected, table, spec).collect()}
        assert found == {"leak": (5, 3, 10.0, 20.0), "spike": (1, 1, 10.0, 10.0)}
