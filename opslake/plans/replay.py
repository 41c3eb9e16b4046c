"""The state stored tables reach after applying landed loads, as lazy DataFrames.

These are the declarative form of the exports: the job-runs table after every load is the
prior table with each arriving key replaced by its last-arriving record (by fetched_at,
request_no, pos, across all loads), and the events table is the last arrival of every key
among events of eligible clusters. Analytical queries build on them; the writers in
``opslake.plans.exports`` produce the same rows on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.operators.clusters import eligible_clusters, gate_events
from opslake.operators.keys import ARRIVAL_ORDER, latest_per_key, replace_by_key
from opslake.operators.pages import event_records_v, run_records_v
from opslake.operators.typing import typed_events, typed_runs
from opslake.sources.landed import LandedTables
from opslake.specs import CLUSTER_EVENTS, JOB_RUNS


def job_runs_loads(t: LandedTables) -> DataFrame:
    return t.loads.where(F.col("kind") == "job_runs")


def accepted_runs(t: LandedTables, extra_text: tuple[str, ...] = ()) -> DataFrame:
    """typed_runs over every landed load, FAILED ones included."""
    return typed_runs(run_records_v(t.run_pages, t.loads), extra_text=extra_text)


def latest_run_versions(t: LandedTables) -> DataFrame:
    """Last-arriving version of each run key among all landed records.

    A page landed by two loads gives copies equal in arrival; the greater load_id is reported,
    so the answer is the same on every run and on every task retry.
    """
    order = (*ARRIVAL_ORDER, "load_id")
    return latest_per_key(accepted_runs(t), JOB_RUNS.keys, order).select(*JOB_RUNS.columns, "load_id", "fetched_at")


def runs_after_loads(prior: DataFrame, accepted: DataFrame, extra_text: tuple[str, ...] = ()) -> DataFrame:
    """Prior table with every arriving key replaced by its last arrival (NULL-safe keys)."""
    spec = JOB_RUNS.widened(list(extra_text)) if extra_text else JOB_RUNS
    base = prior
    for n in extra_text:
        base = base.withColumn(n, F.lit(None).cast("string"))
    latest = latest_per_key(accepted, spec.keys)
    return replace_by_key(base, latest, spec.keys, spec.columns)


def runs_after_all_loads(t: LandedTables) -> DataFrame:
    """The job-runs table after every landed job-runs load has been applied."""
    return runs_after_loads(t.prior_runs, accepted_runs(t))


def eligibility(t: LandedTables) -> DataFrame:
    return eligible_clusters(t.loads, t.cluster_lookups)


def admitted_events(t: LandedTables) -> DataFrame:
    """typed_events of every load limited to requested ids eligible for that load."""
    return gate_events(typed_events(event_records_v(t.event_pages, t.loads)), eligibility(t))


def events_after_all_loads(t: LandedTables) -> DataFrame:
    """The events table after every landed cluster-events load, starting empty."""
    return latest_per_key(admitted_events(t), CLUSTER_EVENTS.keys).select(*CLUSTER_EVENTS.columns)
