"""Named queries over a folder of landed tables: each takes ``(spark, tables_dir)``.

``tables_dir`` holds ``workspaces``, ``export_loads``, ``run_pages``, ``event_pages``,
``cluster_lookups`` and ``prior_runs`` as Parquet. Queries that write tables put them in a
fresh folder under the session's shared checkpoint folder and return what they read back.
Fixed parameters (instants, windows) are module constants, named for what they mean.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.functions.epoch import utc_day
from opslake.operators import clusters as C
from opslake.operators import pages as P
from opslake.operators.sketches import heavy_hitters
from opslake.operators.typing import rejected_records, typed_events as _typed_events, typed_runs as _typed_runs
from opslake.operators.graph import bipartite_components
from opslake.plans import events as E
from opslake.plans import history as H
from opslake.plans import landing as L
from opslake.plans import models as M
from opslake.plans import replay as R
from opslake.plans import runs as RU
from opslake.plans import triage as TR
from opslake.plans import upkeep as U
from opslake.plans.exports import ExportPaths, earliest_load, export_cluster_events as _export_events
from opslake.plans.exports import export_job_runs as _export_runs
from opslake.sources.landed import LandedTables
from opslake.specs import JOB_RUNS, WS_URL
from opslake.tables import fs
from opslake.tables.audit import AuditLog
from opslake.tables.store import KeyedTable

# Instants the reports are anchored to (epoch milliseconds, UTC).
END_OF_MAY_2026 = 1780272000000      # 2026-06-01T00:00:00Z
START_OF_MARCH_2026 = 1772323200000  # 2026-03-01T00:00:00Z
START_OF_MAY_2026 = 1777593600000    # 2026-05-01T00:00:00Z, train/test split of the models
MID_APRIL_2026 = datetime(2026, 4, 15, tzinfo=timezone.utc)
LOOKBACK_DAYS = 7


def _t(spark: SparkSession, d: str) -> LandedTables:
    return LandedTables(spark, d)


def _runs(spark, d) -> DataFrame:
    return R.runs_after_all_loads(_t(spark, d))


def _events(spark, d) -> DataFrame:
    return R.events_after_all_loads(_t(spark, d))


def _stored(spark, df: DataFrame, name: str) -> DataFrame:
    """The frame written as a new table of its own, and read back."""
    path = fs.scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ records and typing
def run_records(spark, d):
    t = _t(spark, d)
    return P.run_records(t.run_pages, t.loads)


def event_records(spark, d):
    t = _t(spark, d)
    return P.event_records(t.event_pages, t.loads)


def rejected_pages(spark, d):
    """Unusable pages; their side table also keeps the bodies."""
    t = _t(spark, d)
    return _stored(spark, P.rejected_pages(t.run_pages, t.event_pages, with_body=True), "rejected_pages").drop("body")


def typed_runs(spark, d):
    return R.accepted_runs(_t(spark, d))


def rejected_run_records(spark, d):
    t = _t(spark, d)
    return _stored(spark, rejected_records(P.run_records_v(t.run_pages, t.loads)), "rejected_run_records")


def typed_events(spark, d):
    t = _t(spark, d)
    return _typed_events(P.event_records_v(t.event_pages, t.loads))


def latest_run_versions(spark, d):
    return R.latest_run_versions(_t(spark, d))


# ------------------------------------------------------------------ clusters
def cluster_dimension(spark, d):
    t = _t(spark, d)
    return _stored(spark, C.cluster_dimension(t.cluster_lookups, t.loads), "cluster_dimension")


def eligible_clusters(spark, d):
    return R.eligibility(_t(spark, d))


def missing_cluster_markers(spark, d):
    t = _t(spark, d)
    return C.missing_cluster_markers(R.eligibility(t), t.loads)


def lookup_status_summary(spark, d):
    return C.lookup_status_summary(_t(spark, d).cluster_lookups)


def cluster_inventory(spark, d):
    return C.cluster_inventory(cluster_dimension(spark, d))


# ------------------------------------------------------------------ exports (write, read back)
def _paths(spark, name: str) -> ExportPaths:
    return ExportPaths.under(fs.scratch_dir(spark, name), name)


def export_job_runs(spark, d):
    t = _t(spark, d)
    first = earliest_load(t.loads, "job_runs")
    table = _export_runs(spark, _paths(spark, "job_runs"), t.run_pages, t.loads,
                         load_ids=[first] if first else [], initial=t.prior_runs)
    return table.read()


def export_all_job_runs(spark, d):
    t = _t(spark, d)
    return _export_runs(spark, _paths(spark, "job_runs"), t.run_pages, t.loads, initial=t.prior_runs).read()


ADDED_RUN_FIELDS = ("run_type", "format")


def _widened_runs(spark, d) -> KeyedTable:
    t = _t(spark, d)
    paths = _paths(spark, "job_runs")
    KeyedTable(spark, paths.table, JOB_RUNS).create_if_absent(t.prior_runs)
    return _export_runs(spark, paths, t.run_pages, t.loads, widen=ADDED_RUN_FIELDS)


def widen_runs_schema(spark, d):
    """All loads exported into a table that is stored first and then widened."""
    return _widened_runs(spark, d).read()


def repair_runs_table(spark, d):
    """That table with its added columns filled for old rows too, and one row for each run."""
    table = _widened_runs(spark, d)
    U.repair_runs(table, ADDED_RUN_FIELDS)
    return table.read()


def export_backfill_plan(spark, d):
    """How far each workspace's next export has to look back."""
    t = _t(spark, d)
    return U.backfill_plan(t.workspaces, t.loads, R.runs_after_all_loads(t), START_OF_MARCH_2026, END_OF_MAY_2026)


def export_into_widened_table(spark, d):
    """The last load exported plainly into a table that the other loads had widened."""
    t = _t(spark, d)
    paths = _paths(spark, "job_runs")
    *earlier, last = [r[0] for r in t.loads.where(F.col("kind") == "job_runs").orderBy("started_at", "load_id")
                      .select("load_id").collect()]
    _export_runs(spark, paths, t.run_pages, t.loads, load_ids=earlier, initial=t.prior_runs, widen=ADDED_RUN_FIELDS)
    table = _export_runs(spark, paths, t.run_pages, t.loads, load_ids=[last], replace=True)
    added = [c for c in ADDED_RUN_FIELDS if c not in table.spec.columns]  # no landed row brought them
    return table.widen(added).read()


def export_events_marking_missing(spark, d):
    """All cluster events, with a marker row for every requested cluster that does not exist."""
    t = _t(spark, d)
    return _export_events(spark, _paths(spark, "cluster_events"), t.event_pages, t.loads, t.cluster_lookups,
                          mark_missing=True).read()


def export_cluster_events(spark, d):
    t = _t(spark, d)
    first = earliest_load(t.loads, "cluster_events")
    return _export_events(spark, _paths(spark, "cluster_events"), t.event_pages, t.loads, t.cluster_lookups,
                          load_ids=[first] if first else []).read()


def export_all_cluster_events(spark, d):
    t = _t(spark, d)
    return _export_events(spark, _paths(spark, "cluster_events"), t.event_pages, t.loads, t.cluster_lookups).read()


def runs_table_count(spark, d):
    return _runs(spark, d).agg(F.count(F.lit(1)).alias("row_count"))


def load_audit(spark, d):
    t = _t(spark, d)
    recs = P.run_records_v(t.run_pages, t.loads)
    rows = H.load_audit(t.loads, t.prior_runs, recs, rejected_records(recs), _typed_runs(recs))
    audit = AuditLog(spark, fs.scratch_dir(spark, "audit"))
    audit.append_frame(rows.withColumn("table_name", F.lit(JOB_RUNS.name)))
    return audit.read().select(rows.columns)


def run_change_feed(spark, d):
    t = _t(spark, d)
    return H.run_change_feed(t.loads, t.prior_runs, R.accepted_runs(t))


def runs_table_as_of(spark, d):
    t = _t(spark, d)
    return H.runs_table_as_of(t.loads, t.prior_runs, R.accepted_runs(t), MID_APRIL_2026)


def run_versions_history(spark, d):
    t = _t(spark, d)
    return H.run_versions_history(t.prior_runs, R.accepted_runs(t))


def finish_detection_lag(spark, d):
    return H.finish_detection_lag(R.accepted_runs(_t(spark, d)))


def repeated_key_rows(spark, d):
    return L.repeated_key_rows(_t(spark, d).prior_runs)


# ------------------------------------------------------------------ cluster usage of runs
def recent_job_clusters(spark, d):
    return RU.recent_job_clusters(_t(spark, d).prior_runs, START_OF_MARCH_2026, LOOKBACK_DAYS)


def recent_job_clusters_current(spark, d):
    return RU.recent_job_clusters(_runs(spark, d), END_OF_MAY_2026, LOOKBACK_DAYS)


def recent_cluster_events(spark, d):
    t = _t(spark, d)
    pairs = RU.recent_cluster_pairs(R.runs_after_all_loads(t), END_OF_MAY_2026, LOOKBACK_DAYS)
    return E.recent_cluster_events(R.events_after_all_loads(t), pairs, t.cluster_lookups, t.loads)


def run_cluster_pairs(spark, d):
    return RU.run_cluster_pairs(_runs(spark, d))


def job_cluster_reuse(spark, d):
    return RU.job_cluster_reuse(run_cluster_pairs(spark, d))


def job_cluster_components(spark, d):
    pairs = run_cluster_pairs(spark, d).where(F.col("job_id").isNotNull()).select(WS_URL, "job_id", "cluster_id").distinct()
    fs.checkpoint_root(spark)
    pairs = pairs.checkpoint()  # read by every round and again for the sizes
    labels = bipartite_components(pairs, [WS_URL], "job_id", "cluster_id")
    edges = pairs.join(labels, [WS_URL, "job_id"])
    sizes = edges.groupBy(WS_URL, "component").agg(F.countDistinct("job_id").alias("n_jobs"),
                                                   F.countDistinct("cluster_id").alias("n_clusters"))
    return labels.join(sizes, [WS_URL, "component"]).select(WS_URL, "job_id", "component", "n_jobs", "n_clusters")


def cluster_state_at_run_start(spark, d):
    t = _t(spark, d)
    runs = R.runs_after_all_loads(t)
    return E.cluster_state_at_run_start(RU.cluster_use(runs), R.events_after_all_loads(t))


def events_during_runs(spark, d):
    t = _t(spark, d)
    runs = R.runs_after_all_loads(t)
    return E.events_during_runs(RU.cluster_use(runs), R.events_after_all_loads(t))


def approx_distinct_clusters_daily(spark, d):
    used = RU.cluster_use(_runs(spark, d)).where(F.col("start_time").isNotNull())
    sk = used.groupBy(WS_URL, utc_day("start_time").alias("day")).agg(F.hll_sketch_agg("cluster_id", 12).alias("sketch"))
    return sk.select(WS_URL, "day", F.hll_sketch_estimate("sketch").alias("approx_clusters"))


def approx_cluster_turnover_weekly(spark, d):
    return RU.cluster_turnover(RU.cluster_use(_runs(spark, d)))


def failed_run_triage(spark, d):
    return TR.failed_run_triage(_runs(spark, d), _events(spark, d))


def job_critical_tasks(spark, d):
    return TR.job_critical_tasks(_runs(spark, d))


def runs_missed_by_loads(spark, d):
    t = _t(spark, d)
    return TR.runs_missed_by_loads(R.runs_after_all_loads(t), t.loads, P.run_records_v(t.run_pages, t.loads))


# ------------------------------------------------------------------ run analytics
def daily_runs_by_workspace(spark, d):
    return RU.daily_runs_by_workspace(_runs(spark, d))


def job_duration_stats(spark, d):
    return RU.job_duration_stats(_runs(spark, d))


def job_duration_percentiles(spark, d):
    return RU.job_duration_percentiles(_runs(spark, d))


def job_result_counts(spark, d):
    return RU.job_result_counts(_runs(spark, d))


def job_last_run_status(spark, d):
    return RU.job_last_run_status(_runs(spark, d))


def longest_runs_per_workspace(spark, d):
    return RU.longest_runs_per_workspace(_runs(spark, d))


def consecutive_failure_streaks(spark, d):
    return RU.consecutive_failure_streaks(_runs(spark, d))


def concurrent_runs_peak(spark, d):
    from opslake.operators.intervals import concurrent_peak
    return concurrent_peak(_runs(spark, d), END_OF_MAY_2026)


def trigger_mix_weekly(spark, d):
    return RU.trigger_mix_weekly(_runs(spark, d))


def retry_chains(spark, d):
    return RU.retry_chains(_runs(spark, d))


def task_dependency_depth(spark, d):
    return RU.task_dependency_depth(_runs(spark, d))


def task_runs(spark, d):
    return RU.task_runs(_runs(spark, d))


def stale_unfinished_runs(spark, d):
    return RU.stale_unfinished_runs(_runs(spark, d), END_OF_MAY_2026, LOOKBACK_DAYS)


def creator_activity(spark, d):
    return RU.creator_activity(_runs(spark, d))


def run_duration_anomalies(spark, d):
    return RU.run_duration_anomalies(_runs(spark, d))


def setup_overhead_by_job(spark, d):
    return RU.setup_overhead_by_job(_runs(spark, d))


def job_start_intervals(spark, d):
    return RU.job_start_intervals(_runs(spark, d))


def predict_run_duration(spark, d):
    return M.predict_run_duration(_runs(spark, d), START_OF_MAY_2026)


def predict_run_failure(spark, d):
    return M.predict_run_failure(_runs(spark, d), START_OF_MAY_2026)


# ------------------------------------------------------------------ event analytics
def cluster_sessions(spark, d):
    return E.cluster_sessions(_events(spark, d))


def cluster_uptime_daily(spark, d):
    return E.cluster_uptime_daily(E.cluster_sessions(_events(spark, d)), END_OF_MAY_2026)


def event_type_counts_daily(spark, d):
    return E.event_type_counts_daily(_events(spark, d))


def cluster_event_gaps(spark, d):
    return E.cluster_event_gaps(_events(spark, d))


def autoscale_changes(spark, d):
    return E.autoscale_changes(_events(spark, d))


def termination_reasons(spark, d):
    return E.termination_reasons(_events(spark, d))


def workspace_health_daily(spark, d):
    return E.workspace_health_daily(_runs(spark, d), _events(spark, d))


def top_clusters_by_events(spark, d):
    return E.top_clusters_by_events(_events(spark, d))


def approx_top_event_clusters(spark, d):
    t = _t(spark, d)
    recs = P.event_records_v(t.event_pages, t.loads)
    # Records without a cluster id are not counted, so they do not raise the support threshold.
    own = recs.select(F.try_variant_get(F.col(P.REC), "$.cluster_id", "string").alias("cluster_id")) \
        .where(F.col("cluster_id").isNotNull())
    return heavy_hitters(own, "cluster_id").select(F.col("key").alias("cluster_id"),
                                                   F.col("approx_count").alias("approx_events"))


def duplicate_event_keys(spark, d):
    return E.duplicate_event_keys(R.admitted_events(_t(spark, d)))


def clusters_without_events(spark, d):
    t = _t(spark, d)
    return E.clusters_without_events(R.eligibility(t), P.event_records(t.event_pages, t.loads), t.event_pages,
                                     L.usable_event_pages(t.event_pages))


# ------------------------------------------------------------------ landing zone
def page_fetch_stats(spark, d):
    t = _t(spark, d)
    return L.page_fetch_stats(t.loads, t.run_pages, t.event_pages)


def landing_lag(spark, d):
    t = _t(spark, d)
    return L.landing_lag(t.run_pages, t.event_pages)


def out_of_window_records(spark, d):
    t = _t(spark, d)
    return L.out_of_window_records(R.accepted_runs(t), t.loads)


def undeclared_run_fields(spark, d):
    t = _t(spark, d)
    return L.undeclared_run_fields(P.run_records(t.run_pages, t.loads))


def workspace_url_variants(spark, d):
    t = _t(spark, d)
    return L.workspace_url_variants(t.workspaces, t.loads)

