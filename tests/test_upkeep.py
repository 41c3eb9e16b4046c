"""Repairs of stored runs and the look-back of the next export, on made-up rows."""

import datetime as dt
import json
from collections import Counter

from opslake.functions.epoch import DAY_MS
from opslake.plans import queries
from opslake.plans.upkeep import backfill_plan, repair_runs
from opslake.specs import JOB_RUNS
from opslake.tables import fs
from opslake.tables.store import KeyedTable

JAN = 1767225600000  # 2026-01-01T00:00:00Z


def _runs(spark, rows):
    """(job_id, run_id, start_time, end_time, run_type in the raw record)"""
    made = [{"job_id": j, "run_id": r, "start_time": s, "end_time": e, "_workspace_url": "u", "_raw_data": json.dumps({"run_type": t})} for j, r, s, e, t in rows]
    return spark.createDataFrame([tuple(m.get(c) for c in JOB_RUNS.columns) for m in made], JOB_RUNS.schema)


def test_repair(spark):
    """The longer-lasting copy stays, also where that empties the month of the other one."""
    rows = [(1, 10, JAN, 5, "A"), (1, 10, JAN + 40 * DAY_MS, 7, 3), (2, None, JAN, 1, "B"), (2, None, JAN, 1, "B"), (2, None, JAN, 2, "B"), (None, 11, JAN + 80 * DAY_MS, None, "C"),
            (None, 11, JAN + 120 * DAY_MS, 0, "D")]
    table = KeyedTable(spark, fs.scratch_dir(spark, "test-repair"), JOB_RUNS)
    table.create_if_absent(_runs(spark, rows))
    table = table.widen(["run_type"])
    for _ in range(2):  # the second repair changes nothing
        repair_runs(table, ["run_type"])
        found = Counter((r.job_id, r.run_id, r.end_time, r.run_type) for r in table.read().collect())
        assert found == Counter([(1, 10, 7, None), (2, None, 1, "B"), (2, None, 2, "B"), (None, 11, 0, "D")])
        assert KeyedTable(spark, table.path, JOB_RUNS).row_count() == 4


def test_repair_keeps_every_run(spark, odd):
    before, after = queries.widen_runs_schema(spark, odd), queries.repair_runs_table(spark, odd)
    keys = list(JOB_RUNS.keys)
    assert after.columns == before.columns
    assert {tuple(r) for r in before.select(keys).collect()} == {tuple(r) for r in after.select(keys).collect()}
    assert after.where("run_id is not null").groupBy(keys).count().where("count > 1").isEmpty()


def test_upsert_empties_a_partition(spark):
    """A run stored in two months is replaced in one and leaves the other, whose only row it was."""
    table = KeyedTable(spark, fs.scratch_dir(spark, "test-repair"), JOB_RUNS)
    table.create_if_absent(_runs(spark, [(1, 10, JAN, 5, "A"), (1, 10, JAN + 40 * DAY_MS, 6, "A")]))
    arriving = _runs(spark, [(1, 10, JAN, 9, "A")]).selectExpr("*", "timestamp'2026-05-01' fetched_at", "0 request_no", "0 pos")
    table.upsert(arriving)
    assert [r.end_time for r in table.read().collect()] == [9] and table.row_count() == 1


def test_backfill_plan(spark):
    """Made-up loads: one gap, none, and a failed load that covers nothing."""
    workspaces = spark.createDataFrame([("a/",), ("a",), ("b",), ("c",), ("u",)], "host string")
    day = lambda n: dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)
    loads = spark.createDataFrame(
        [("job_runs", "SUCCEEDED", "a", day(3), 3), ("job_runs", "SUCCEEDED", "a/", day(10), 5), ("job_runs", "SUCCEEDED", "b", day(10), None),
         ("job_runs", "FAILED", "c", day(10), 0), ("job_runs", "SUCCEEDED", "u", day(10), 0)],
        "kind string, status string, host string, started_at timestamp, last_n_days int")
    runs = _runs(spark, [(1, 10, JAN + 9 * DAY_MS + 1, 0, ""), (1, 10, JAN + 8 * DAY_MS, None, ""), (1, 11, JAN, 4, ""), (1, 12, None, 0, "")])
    found = {r[0]: tuple(r)[1:] for r in backfill_plan(workspaces, loads, runs, JAN, JAN + 10 * DAY_MS).collect()}
    assert found == {"a": (2 * DAY_MS, JAN + 3 * DAY_MS, 0, 7), "b": (0, None, 0, None), "c": (10 * DAY_MS, JAN, 0, 10), "u": (0, None, 1, 2)}
