"""The prediction queries meet their quality bars against the simple per-job baselines."""

import math
import statistics
from collections import defaultdict

import pytest

from opslake.plans import models, queries

SPLIT = 1777593600000


def _finished(spark, base):
    return [r.asDict() for r in models.finished_runs(queries.export_all_job_runs(spark, base)).collect()]


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("which", ["sf001", "sf01"])
def test_duration_beats_job_median(spark, request, which):
    base = request.getfixturevalue(which)
    rows = _finished(spark, base)
    train = [r for r in rows if r["start_time"] < SPLIT and r["duration"] > 0]
    test = {(r["job_id"], r["run_id"], r["_workspace_url"]): r for r in rows if r["start_time"] >= SPLIT}
    by_job = defaultdict(list)
    for r in train:
        by_job[(r["_workspace_url"], r["job_id"])].append(r["duration"])
    glob = statistics.median(r["duration"] for r in train)
    pred = {(r["job_id"], r["run_id"], r["_workspace_url"]): r["predicted_ms"]
            for r in queries.predict_run_duration(spark, base).collect()}
    assert set(pred) == set(test)
    errs, base_errs = [], []
    for k, r in test.items():
        if r["duration"] <= 0:
            continue
        b = statistics.median(by_job.get((r["_workspace_url"], r["job_id"]), [glob]))
        errs.append(abs(math.log(pred[k]) - math.log(r["duration"])))
        base_errs.append(abs(math.log(b) - math.log(r["duration"])))
    assert statistics.median(errs) <= 1.05 * statistics.median(base_errs)


@pytest.mark.parametrize("which", ["sf001", "sf01"])
def test_failure_auc_not_below_job_share(spark, request, which):
    base = request.getfixturevalue(which)
    rows = _finished(spark, base)
    train = [r for r in rows if r["start_time"] < SPLIT]
    test = [r for r in rows if r["start_time"] >= SPLIT]
    share = defaultdict(list)
    for r in train:
        share[(r["_workspace_url"], r["job_id"])].append(r["failed"])
    glob = sum(r["failed"] for r in train) / len(train)
    p = {(r["job_id"], r["run_id"], r["_workspace_url"]): r["p_fail"]
         for r in queries.predict_run_failure(spark, base).collect()}
    assert all(0.0 <= v <= 1.0 for v in p.values())
    labels = [r["failed"] for r in test]
    ours = _auc([p[(r["job_id"], r["run_id"], r["_workspace_url"])] for r in test], labels)
    basel = _auc([sum(share[(r["_workspace_url"], r["job_id"])]) / len(share[(r["_workspace_url"], r["job_id"])])
                  if share.get((r["_workspace_url"], r["job_id"])) else glob for r in test], labels)
    if ours is not None:
        assert ours >= basel - 0.01
