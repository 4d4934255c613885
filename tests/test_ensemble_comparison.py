"""The comparison of both ensembles detects once."""

from __future__ import annotations

from coldtrace.operators import ensemble
from coldtrace.plans import evaluation


def test_both_ensembles_share_one_detection_pass(spark, small, monkeypatch):
    passes, detect = [], ensemble.statistical_detection
    monkeypatch.setattr(ensemble, "statistical_detection", lambda *a, **k: passes.append(1) or detect(*a, **k))
    assert evaluation.ensemble_recall_comparison(spark, small).count() > 0
    assert len(passes) == 1
