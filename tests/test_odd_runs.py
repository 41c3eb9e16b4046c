"""Runs with missing states and reversed times; all rows are made up."""

import json

import pytest
from pyspark.sql import functions as F

from opslake.plans.events import events_during_runs
from opslake.plans.runs import consecutive_failure_streaks
from opslake.specs import CLUSTER_EVENTS, JOB_RUNS

START = 1772323200000


@pytest.fixture
def runs(spark):
    def make(rows):
        full = []
        for run_id, start, end, state in rows:
            rec = dict.fromkeys(JOB_RUNS.columns)
            rec.update(job_id=1, run_id=run_id, start_time=START + start, end_time=START + end, _workspace_url="u", _workspace_name="w",
                       _raw_data=json.dumps({"run_id": run_id, "state": {"result_state": state}}))
            full.append(tuple(rec[c] for c in JOB_RUNS.columns))
        return spark.createDataFrame(full, JOB_RUNS.schema)
    return make


def test_a_missing_state_ends_a_failure_streak(runs):
    row = consecutive_failure_streaks(runs([(1, 0, 1, "FAILED"), (2, 10, 11, None), (3, 20, 21, "FAILED")])).first().asDict()
    assert [v for k, v in row.items() if "streak" in k] == [1, 1], row


def test_a_run_that_ends_before_it_starts_has_no_events(spark, runs):
    table = runs([(1, 100, 50, "FAILED"), (2, 0, 200, "FAILED")])
    use = table.select("job_id", "run_id", "_workspace_url", F.lit("c").alias("cluster_id"), "start_time", "end_time")
    events = spark.createDataFrame([(START + 70, "NODES_LOST", "c", "{}", "w", "u")], CLUSTER_EVENTS.schema)
    found = {r.run_id: (r.n_events, r.n_failures) for r in events_during_runs(use, events).collect()}
    assert found == {1: (0, 0), 2: (1, 1)}
