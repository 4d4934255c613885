"""The comparison of approaches equals a count over the separate detectors' own results."""

from __future__ import annotations

import pytest

from coldtrace.plans import detection, evaluation, windows
from coldtrace.sources import tables


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_approaches_equal_the_separate_detectors(spark, data_dir, folder):
    path = str(data_dir / folder)
    judged = evaluation.attach_labels(spark, path).toPandas().drop_duplicates("reading_id").set_index("reading_id")
    # Flags by reading: copies of one reading may differ in jumps only, and then the flagged copy counts here.
    flags = detection.spike_aware_flags(spark, path).toPandas().groupby("reading_id").max(numeric_only=True)
    flags.columns = [c.removeprefix("flag_") for c in flags.columns]
    forest = detection.isolation_forest_flag(spark, path).toPandas()
    flags["isolation_forest"] = forest.groupby("reading_id")["flag_isolation_forest"].max()
    lof = detection.local_outlier_factor(spark, path).toPandas()
    limit = lof["lof"].quantile(0.95)
    flags["local_outlier_factor"] = (lof.groupby("reading_id")["lof"].max() > limit).astype(int)
    for name, queries in {
        "out_of_range": [windows.flag_out_of_range],
        "jump": [windows.flag_jumps],
        "contextual": [windows.flag_contextual_door, windows.flag_contextual_hour],
    }.items():
        hit = set()
        for query in queries:
            found = query(spark, path)
            hit |= {r[0] for r in (found.filter("flag = 1") if "flag" in found.columns else found).select("reading_id").collect()}
        flags[name] = flags.index.isin(hit).astype(int)
    flags = flags.fillna(0)
    once = {r.reading_id for r in tables.readings(spark, path).groupBy("reading_id").count().filter("count = 1").collect()}

    rows = detection.all_approaches(spark, tables.readings(spark, path), tables.channel_limits(spark, path)).toPandas()
    rows = rows[rows["reading_id"].isin(once)].set_index("reading_id")
    for name in detection.APPROACH_DETECTORS:
        differ = rows.index[rows[f"flag_{name}"] != flags[name].reindex(rows.index)]
        # Scaled values may differ in their last digit between the two plans, which can grow another tree.
        assert len(differ) <= (len(rows) // 200 if name == "isolation_forest" else 0), (name, list(differ[:5]))

    families = tables.detector_families(spark, path).toPandas().groupby("family")["detector"].agg(list)
    got = evaluation.compare_approaches(spark, path).toPandas()
    assert set(got["family"]) == set(families.index)
    copies = tables.readings(spark, path).filter("ts is not null").groupBy("reading_id").count().toPandas()
    times = copies.set_index("reading_id")["count"].reindex(judged.index)
    for r in got.itertuples():
        members = [d for d in families[r.family] if d in flags.columns]
        slack = (times > 1).sum() + (10 if "isolation_forest" in members else 0)
        fired = flags[members].max(axis=1).reindex(judged.index) == 1
        is_type = (judged["is_anomaly"] == 1) & judged["anomaly_type"].fillna("unknown").str.split("|").map(lambda t: r.single_type in t)
        assert r.total_points == times[is_type].sum()
        assert abs(r.caught - times[is_type & fired].sum()) <= slack and r.missed == r.total_points - r.caught
        assert r.recall == pytest.approx(times[fired & (judged["is_anomaly"] == 1)].sum() / times[judged["is_anomaly"] == 1].sum(), abs=0.02)
