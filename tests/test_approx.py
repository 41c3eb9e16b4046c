"""Approximate queries stay within their stated error of the exact answer; duplicate keys are exact."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from opslake.plans import queries
from opslake.plans.replay import runs_after_all_loads
from opslake.plans.runs import cluster_turnover, cluster_use
from opslake.sources.landed import LandedTables


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_heavy_hitter_clusters(spark, base):
    recs = queries.event_records(spark, base).collect()
    exact = Counter(json.loads(r["record"]).get("cluster_id") for r in recs)
    exact.pop(None, None)
    n = sum(exact.values())
    got = {r["cluster_id"]: r["approx_events"] for r in queries.approx_top_event_clusters(spark, base).collect()}
    for c, cnt in exact.items():
        if cnt >= 0.01 * n:
            assert c in got
    for c, est in got.items():
        assert exact[c] >= 0.005 * n
        assert abs(est - exact[c]) <= 0.005 * n


def test_duration_percentiles(spark, base):
    runs = queries.export_all_job_runs(spark, base).where(
        F.col("job_id").isNotNull() & (F.col("end_time") > 0) & F.col("start_time").isNotNull()).collect()
    durations = defaultdict(list)
    for r in runs:
        durations[(r["_workspace_url"], r["job_id"])].append(r["end_time"] - r["start_time"])
    got = queries.job_duration_percentiles(spark, base).collect()
    assert len(got) == len(durations)
    for r in got:
        d = durations[(r["_workspace_url"], r["job_id"])]
        n = len(d)
        assert r["n_finished"] == n
        for q, v in ((0.5, r["p50_ms"]), (0.95, r["p95_ms"])):
            assert v in d
            assert abs(sum(x <= v for x in d) - q * n) <= max(1, 0.01 * n)


def test_distinct_clusters_per_day(spark, base):
    pairs = queries.run_cluster_pairs(spark, base)
    runs = queries.export_all_job_runs(spark, base).select("job_id", "run_id", "_workspace_url", "start_time")
    starts = defaultdict(set)
    for r in runs.collect():
        if r["start_time"] is not None:
            starts[(r["job_id"], r["run_id"], r["_workspace_url"])].add(r["start_time"])
    exact = defaultdict(set)
    for p in pairs.collect():
        for s in starts.get((p["job_id"], p["run_id"], p["_workspace_url"]), ()):
            day = s // 86_400_000
            exact[(p["_workspace_url"], day)].add(p["cluster_id"])
    got = queries.approx_distinct_clusters_daily(spark, base).collect()
    assert len(got) == len(exact)
    bad = 0
    for r in got:
        true = len(exact[(r["_workspace_url"], (r["day"].toordinal() - 719163))])
        ok = r["approx_clusters"] == true if true < 100 else abs(r["approx_clusters"] - true) <= 0.05 * true
        bad += not ok
    assert bad <= 0.05 * len(got)


def test_weekly_cluster_turnover(spark, base):
    exact = defaultdict(set)
    for r in cluster_use(runs_after_all_loads(LandedTables(spark, base))).where("start_time is not null").collect():
        day = r["start_time"] // 86_400_000
        exact[(r["_workspace_url"], day - (day + 3) % 7)].add(r["cluster_id"])
    got = {(r[0], r["week"].toordinal() - 719163): tuple(r[2:]) for r in queries.approx_cluster_turnover_weekly(spark, base).collect()}
    assert got == {
        (w, week): (len(ids), len(ids - exact.get((w, week - 7), set())), len(exact.get((w, week - 7), set()) - ids))
        for (w, week), ids in list(exact.items())
    }


def test_turnover_of_many_clusters(spark):
    """40,000 made-up clusters a week, a quarter of them new each week, then a week without any."""
    week = 7 * 86_400_000
    used = spark.range(3).selectExpr("id as n", "if(id = 2, 3, id) as w").selectExpr(
        "'x' as _workspace_url", f"{4 * 86_400_000} + w * {week} as start_time", "explode(sequence(n * 10000, n * 10000 + 39999)) as c"
    ).selectExpr("_workspace_url", "start_time", "concat('c', c) as cluster_id")
    got = [tuple(r[2:]) for r in cluster_turnover(used).orderBy("week").collect()]
    for found, true in zip(got, [(40_000, 40_000, 0), (40_000, 10_000, 10_000), (40_000, 40_000, 0)], strict=True):
        assert all(abs(a - b) <= 4 * 50_000 / 64 for a, b in zip(found, true))


def test_duplicate_event_keys(spark, base):
    admitted = queries.typed_events(spark, base)
    ok = queries.eligible_clusters(spark, base).where("eligible").select("load_id", F.col("cluster_id").alias("requested_id"))
    rows = admitted.join(ok, ["load_id", "requested_id"], "left_semi").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r["timestamp"], r["type"], r["cluster_id"], r["_workspace_url"])].append(
            json.dumps(json.loads(r["_raw_data"]), sort_keys=True))
    exp = {k: (len(v), len(set(v))) for k, v in groups.items() if len(set(v)) >= 2}
    got = {(r["timestamp"], r["type"], r["cluster_id"], r["_workspace_url"]): (r["n_records"], r["n_variants"])
           for r in queries.duplicate_event_keys(spark, base).collect()}
    assert got == exp
