"""Streams over landed pages: stopped and restarted ones end like one batch, and pages that land again change nothing."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from opslake.functions.epoch import hour_start
from opslake.plans import queries
from opslake.sources.landed import LandedTables
from opslake.specs import CLUSTER_EVENTS, JOB_RUNS
from opslake.streaming import pages as streams
from opslake.tables.store import KeyedTable


def land(pages, folder, first=0, files=3):
    """Add pages to a landing folder as files that arrive in the order of landed_at."""
    order = ["landed_at", "fetched_at", "request_no", "load_id"]
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    pages.repartitionByRange(files, *order).sortWithinPartitions(*order).write.mode("append").parquet(str(folder))
    new = sorted(f for f in os.listdir(folder) if f.endswith(".parquet") and f not in before)
    for i, f in enumerate(new, first):
        os.utime(folder / f, (1_700_000_000 + i * 10,) * 2)


def rows(df):
    return Counter(tuple(r) for r in df.select(*sorted(df.columns)).collect())


def alerts_by_hand(spark, base):
    """The first failed record to land of each run, from all pages at once."""
    t = LandedTables(spark, base)
    records = streams.typed_records(
        streams.page_records_v(t.run_pages, t.loads, "runs", ("landed_at",)), keep=[*streams.ORIGIN, "landed_at"])
    first = {}
    for r in records.where(F.get_json_object("_raw_data", "$.state.result_state") == "FAILED").collect():
        key = tuple(r[k] for k in JOB_RUNS.keys)
        place = (r.landed_at, r.fetched_at, r.request_no, r.pos, r.load_id)
        if key not in first or place < first[key][0]:
            first[key] = place, (*key, r.run_name, r.end_time, r.landed_at)
    return Counter(row for _, row in first.values())


@pytest.mark.parametrize("base", ["sf001", "odd"])
def test_failure_alerts(spark, base, request, tmp_path):
    base = request.getfixturevalue(base)
    t = LandedTables(spark, base)
    args = dict(landing=str(tmp_path / "in"), loads=t.loads, alerts_path=str(tmp_path / "alerts"), checkpoint=str(tmp_path / "state"))
    land(t.run_pages, tmp_path / "in")
    assert len(streams.stream_failure_alerts(spark, max_batches=1, **args).batches) == 1
    streams.stream_failure_alerts(spark, **args)
    columns = [*JOB_RUNS.keys, "run_name", "end_time", "alerted_at"]
    once = Counter(map(tuple, streams.read_alerts(spark, args["alerts_path"]).select(columns).collect()))
    assert once == alerts_by_hand(spark, base) and once
    land(t.run_pages.withColumn("landed_at", F.expr("landed_at + interval 300 days")), tmp_path / "in", first=10, files=1)
    streams.stream_failure_alerts(spark, **args)
    assert Counter(map(tuple, streams.read_alerts(spark, args["alerts_path"]).select(columns).collect())) == once


def test_runs_table(spark, odd, tmp_path):
    t = LandedTables(spark, odd)
    args = dict(landing=str(tmp_path / "in"), loads=t.loads, table_path=str(tmp_path / "table"), checkpoint=str(tmp_path / "state"),
                audit_path=str(tmp_path / "audit"), initial=t.prior_runs)
    land(t.run_pages, tmp_path / "in")
    streams.stream_job_runs(spark, max_batches=1, **args)
    streams.stream_job_runs(spark, **args)
    assert rows(KeyedTable(spark, args["table_path"], JOB_RUNS).read()) == rows(queries.export_all_job_runs(spark, odd))


def test_events_and_hourly_counts(spark, odd, tmp_path, monkeypatch):
    t = LandedTables(spark, odd)
    args = dict(landing=str(tmp_path / "in"), loads=t.loads, lookups=t.cluster_lookups, table_path=str(tmp_path / "table"),
                checkpoint=str(tmp_path / "state"), audit_path=str(tmp_path / "audit"), hourly_path=str(tmp_path / "hourly"))
    land(t.event_pages, tmp_path / "in")
    streams.stream_cluster_events(spark, max_batches=1, **args)
    streams.stream_cluster_events(spark, **args)
    events = queries.export_all_cluster_events(spark, odd)
    assert rows(KeyedTable(spark, args["table_path"], CLUSTER_EVENTS).read()) == rows(events)
    hours = events.where("timestamp is not null").groupBy(hour_start("timestamp").alias("window_start"), "type").agg(F.count("*").alias("n_events"))
    assert rows(streams.read_hourly(spark, args["hourly_path"])) == rows(hours)

    recounts = []
    recount = streams.recount_hours
    monkeypatch.setattr(streams, "recount_hours", lambda *a: recounts.append(a[3]) or recount(*a))
    land(t.event_pages, tmp_path / "in", first=10, files=2)
    assert len(streams.stream_cluster_events(spark, **args).batches) == 2
    assert len(recounts) == 1  # only the first batch after a start is counted without new events
    assert rows(streams.read_hourly(spark, args["hourly_path"])) == rows(hours)
