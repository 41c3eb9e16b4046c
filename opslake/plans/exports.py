"""Exporter jobs: apply landed loads to stored tables, the way one exporter invocation does.

Each job creates the table if absent, quarantines unusable pages and rejected records into
side tables, upserts the accepted records by key (last arrival wins), compacts fragmented
partitions and appends audit rows. Paths are the caller's; nothing here deletes data it did
not create.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.operators.clusters import eligible_clusters, gate_events, missing_cluster_markers
from opslake.operators.pages import event_records_v, page_rejections, run_records_v, spread_pages
from opslake.operators.typing import rejected_records, typed_events, typed_runs
from opslake.plans.history import applied_loads
from opslake.specs import CLUSTER_EVENTS, JOB_RUNS, RAW, RecordSpec
from opslake.tables.audit import AuditLog
from opslake.tables.store import KeyedTable


@dataclass
class ExportPaths:
    """Where an export writes: the keyed table, its audit log and the quarantine side tables."""

    table: str
    audit: str
    quarantine: str

    @classmethod
    def under(cls, root: str, name: str) -> "ExportPaths":
        root = root.rstrip("/")
        return cls(f"{root}/{name}", f"{root}/_audit", f"{root}/_quarantine")


def _quarantine(pages: DataFrame, source: str, path: str) -> None:
    page_rejections(pages, source).write.mode("append").parquet(f"{path}/pages")


def _earliest_load(loads: DataFrame, kind: str) -> str | None:
    row = loads.where(F.col("kind") == kind).orderBy("started_at", "load_id").select("load_id").first()
    return None if row is None else row[0]


# ------------------------------------------------------------------ job runs
def export_job_runs(spark: SparkSession, paths: ExportPaths, run_pages: DataFrame, loads: DataFrame,
                    load_ids: list[str] | None = None, initial: DataFrame | None = None,
                    widen: tuple[str, ...] = (), compact: bool = True, replace: bool = False) -> KeyedTable:
    """Apply the landed pages of ``load_ids`` (all job_runs loads when None) to the job-runs table.

    ``initial`` seeds a table that does not exist yet (for example an older export). ``widen``
    adds undeclared top-level run fields as text columns after the standard ones; rows written
    earlier read them as NULL. With ``replace``, arriving runs replace stored ones even if those
    were fetched later.
    """
    spec: RecordSpec = JOB_RUNS.widened(list(widen)) if widen else JOB_RUNS
    table = KeyedTable(spark, paths.table, spec)
    audit = AuditLog(spark, paths.audit)
    if table.create_if_absent(initial):
        audit.append_rows([{"table_name": spec.name, "operation": "CREATE", "rows_after": table.row_count()}])

    jr = loads.where(F.col("kind") == "job_runs")
    if load_ids is not None:
        jr = jr.where(F.col("load_id").isin(list(load_ids)))
    pages = spread_pages(run_pages.join(F.broadcast(jr.select("load_id")), "load_id", "left_semi"))
    _quarantine(pages, "run_pages", paths.quarantine)
    records = run_records_v(pages, jr).checkpoint()
    rejected_records(records).write.mode("append").parquet(f"{paths.quarantine}/records")
    accepted = typed_runs(records, extra_text=widen)

    n_prior = spark.createDataFrame([(table.row_count(),)], "n_prior long")
    result = table.upsert(accepted, replace)
    stored = spark.createDataFrame([], "job_id long, run_id long, _workspace_url string, m long") if result.stored_keys is None else result.stored_keys
    audit_rows = applied_loads(jr, stored, n_prior, records.drop("_rec"), rejected_records(records), accepted).collect()
    if compact:
        f0, f1 = table.compact(partitions=result.partitions)
        audit.append_rows([{"table_name": spec.name, "operation": "COMPACT", "files_before": f0, "files_after": f1}])
    audit.append_rows([dict(r.asDict(), table_name=spec.name) for r in audit_rows])
    return table


# ------------------------------------------------------------------ cluster events
def export_cluster_events(spark: SparkSession, paths: ExportPaths, event_pages: DataFrame, loads: DataFrame,
                          lookups: DataFrame, load_ids: list[str] | None = None, mark_missing: bool = False,
                          compact: bool = True) -> KeyedTable:
    """Apply the landed event pages of ``load_ids`` (all cluster_events loads when None).

    Each load contributes only events of requested ids that exist and, for jobs-only loads,
    come from a job cluster source. ``mark_missing`` also writes a MISSING_DATA marker row
    for every requested cluster that does not exist.
    """
    table = KeyedTable(spark, paths.table, CLUSTER_EVENTS)
    audit = AuditLog(spark, paths.audit)
    if table.create_if_absent():
        audit.append_rows([{"table_name": CLUSTER_EVENTS.name, "operation": "CREATE", "rows_after": 0}])

    ce = loads.where(F.col("kind") == "cluster_events")
    if load_ids is not None:
        ce = ce.where(F.col("load_id").isin(list(load_ids)))
    pages = spread_pages(event_pages.join(F.broadcast(ce.select("load_id")), "load_id", "left_semi"))
    _quarantine(pages, "event_pages", paths.quarantine)
    eligibility = eligible_clusters(ce, lookups).checkpoint()
    records = event_records_v(pages, ce)
    admitted = gate_events(typed_events(records), eligibility)
    if mark_missing:
        markers = missing_cluster_markers(eligibility, ce).select(
            "*", F.to_json(F.struct("timestamp", "type", "cluster_id")).alias(RAW),
            F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(-1).alias("request_no"), F.lit(-1).alias("pos"))
    received = admitted.groupBy("load_id").agg(F.count(F.lit(1)).alias("received"))
    per_load = ce.select("load_id").join(received, "load_id", "left").na.fill(0, ["received"]).collect()
    if mark_missing:
        columns = [*CLUSTER_EVENTS.columns, "fetched_at", "request_no", "pos"]
        admitted = admitted.select(*columns).unionByName(markers.select(*columns))
    result = table.upsert(admitted)
    if compact:
        f0, f1 = table.compact(partitions=result.partitions)
        audit.append_rows([{"table_name": CLUSTER_EVENTS.name, "operation": "COMPACT",
                            "files_before": f0, "files_after": f1}])
    rows = [{"table_name": CLUSTER_EVENTS.name, "load_id": r["load_id"], "operation": "UPSERT",
             "received": r["received"]} for r in per_load]
    rows.append({"table_name": CLUSTER_EVENTS.name, "operation": "UPSERT_TOTAL", "received": result.received,
                 "distinct_keys": result.distinct_keys, "inserted": result.inserted, "updated": result.updated,
                 "rows_after": table.row_count()})
    audit.append_rows(rows)
    return table


def compact_table(spark: SparkSession, paths: ExportPaths, spec: RecordSpec = JOB_RUNS) -> KeyedTable:
    """Rewrite fragmented partitions of a stored table and record it in the audit log."""
    table = KeyedTable(spark, paths.table, spec)
    f0, f1 = table.compact()
    AuditLog(spark, paths.audit).append_rows([{"table_name": spec.name, "operation": "COMPACT",
                                               "files_before": f0, "files_after": f1,
                                               "rows_after": table.read().count()}])
    return table


def earliest_load(loads: DataFrame, kind: str) -> str | None:
    """The load of ``kind`` that started first (ties by load_id)."""
    return _earliest_load(loads, kind)
