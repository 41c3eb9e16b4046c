"""Pages that landed as one file, or for one load, are parsed by all tasks."""

import datetime as dt
import os

import pytest

from opslake.plans import exports
from opslake.streaming import pages as streams

LOADS = "load_id string, kind string, workspace_name string, host string, started_at timestamp, last_n_days int, jobs_only boolean, cluster_ids array<string>"
AT = dt.datetime(2026, 5, 1)


@pytest.fixture
def loads(spark):
    return spark.createDataFrame([("r", "job_runs", "w", "https://a", AT, 7, None, None), ("e", "cluster_events", "w", "https://a", AT, None, False, ["c"])], LOADS)


@pytest.fixture
def run_pages(spark):
    """Made-up pages of one failed run each, in one partition."""
    body = '{"runs":[{"job_id":1,"run_id":%d,"start_time":0,"state":{"result_state":"FAILED"}}]}'
    return spark.createDataFrame([("r", i, i * 25, AT, AT, 200, body % i) for i in range(100)], streams.RUN_PAGE_SCHEMA).coalesce(1)


@pytest.fixture
def lookups(spark):
    return spark.createDataFrame([("e", "c", 0, AT, 200, "{}")], "load_id string, cluster_id string, request_no int, fetched_at timestamp, status_code int, body string")


def event_pages(spark, *days):
    """Made-up pages of one event each, at the start of the given days."""
    body = '{"events":[{"timestamp":%d,"type":"RUNNING","cluster_id":"c"}]}'
    return spark.createDataFrame([("e", "c", i, "{}", AT, AT, 200, body % (d * 86_400_000)) for i, d in enumerate(days)], streams.EVENT_PAGE_SCHEMA).coalesce(1)


def busy(df):
    """How many tasks have rows."""
    return df.rdd.mapPartitions(lambda rows: [int(any(True for _ in rows))]).sum()


def watch(monkeypatch, module, name):
    """The first arguments that a function of ``module`` gets from now on."""
    seen, real = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda first, *a, **k: seen.append(first) or real(first, *a, **k))
    return seen


def test_events_stream(spark, loads, lookups, tmp_path, monkeypatch):
    event_pages(spark, *range(100)).write.parquet(str(tmp_path / "in"))
    seen = watch(monkeypatch, streams, "event_records_v")
    streams.stream_cluster_events(spark, str(tmp_path / "in"), loads, lookups, str(tmp_path / "t"), str(tmp_path / "c"), str(tmp_path / "a"))
    assert busy(seen[0].select("request_no")) > 4


def test_runs_stream(spark, loads, run_pages, tmp_path, monkeypatch):
    run_pages.write.parquet(str(tmp_path / "in"))
    seen = watch(monkeypatch, streams, "typed_runs")
    streams.stream_job_runs(spark, str(tmp_path / "in"), loads, str(tmp_path / "t"), str(tmp_path / "c"), str(tmp_path / "a"))
    assert busy(seen[0].select("request_no")) > 4


def test_only_days_with_new_events_are_recounted(spark, loads, lookups, tmp_path, monkeypatch):
    counted, real = [], streams.recount_hours
    monkeypatch.setattr(streams, "recount_hours", lambda *a: counted.append(sorted(a[3])) or real(*a))
    for days in ((1, 2), (1, 2, 3)):
        event_pages(spark, *days).write.mode("append").parquet(str(tmp_path / "in"))
    for i, f in enumerate(sorted((tmp_path / "in").glob("*.parquet"), key=lambda f: f.stat().st_mtime_ns)):
        os.utime(f, (1_700_000_000 + 10 * i,) * 2)
    streams.stream_cluster_events(spark, str(tmp_path / "in"), loads, lookups, str(tmp_path / "t"), str(tmp_path / "c"), str(tmp_path / "a"),
                                  hourly_path=str(tmp_path / "h"))
    assert [len(days) for days in counted] == [2, 1]
    assert streams.read_hourly(spark, str(tmp_path / "h")).count() == 3


def test_alerts_stream(spark, loads, run_pages, tmp_path, monkeypatch):
    run_pages.write.parquet(str(tmp_path / "in"))
    seen = watch(monkeypatch, streams, "page_records_v")
    streams.stream_failure_alerts(spark, str(tmp_path / "in"), loads, str(tmp_path / "t"), str(tmp_path / "c"))
    assert "RepartitionByExpression" in seen[0]._jdf.queryExecution().logical().toString()
    assert streams.read_alerts(spark, str(tmp_path / "t")).count() == 100


def test_export_of_one_load(spark, loads, run_pages, tmp_path, monkeypatch):
    seen = watch(monkeypatch, exports, "typed_runs")
    exports.export_job_runs(spark, exports.ExportPaths.under(str(tmp_path), "runs"), run_pages, loads)
    assert busy(seen[0].select("request_no")) > 4
