"""Bring a stored table up to date from a live workspace in one call.

A refresh fetches on executors, lands every response unparsed, records the load with how it
ended, and merges the landed records into the stored table. Everything lives under one root
folder: the landed ``run_pages``, ``event_pages`` and ``cluster_lookups``, the list of
``export_loads``, the stored tables, their audit log and the quarantine tables.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.functions.epoch import epoch_ms
from opslake.functions.hosts import workspace_url
from opslake.operators.clusters import eligible_clusters
from opslake.plans.exports import ExportPaths, export_cluster_events, export_job_runs
from opslake.plans.runs import recent_cluster_pairs
from opslake.sources import rest
from opslake.specs import WS_URL
from opslake.tables import fs
from opslake.tables.store import KeyedTable

LOADS_DDL = ("load_id string, kind string, workspace_name string, host string, started_at timestamp, "
             "finished_at timestamp, status string, last_n_days int, jobs_only boolean, cluster_ids array<string>")


def _load(spark: SparkSession, kind: str, host: str, name: str | None, load_id: str | None,
          last_n_days: int | None = None, jobs_only: bool | None = None, cluster_ids: Sequence[str] | None = None) -> DataFrame:
    row = (load_id or uuid.uuid4().hex, kind, name, host, datetime.now(timezone.utc), None, None, last_n_days, jobs_only,
           None if cluster_ids is None else list(cluster_ids))
    return spark.createDataFrame([row], LOADS_DDL)


def _landed(pages: DataFrame, load: DataFrame, root: str, table: str) -> DataFrame:
    """Fetch ``pages`` once, into the landing folder, and read this load's back."""
    rest.land(pages, f"{root}/{table}")
    stored = pages.sparkSession.read.schema(pages.schema).parquet(f"{root}/{table}")
    return stored.where(F.col("load_id") == load.first()["load_id"])


def _record(load: DataFrame, complete: bool, root: str) -> None:
    """Add the load to the list of loads; it failed if any of its lists ended with an error."""
    load.withColumn("finished_at", F.current_timestamp()).withColumn("status", F.lit("SUCCEEDED" if complete else "FAILED")) \
        .write.mode("append").parquet(f"{root}/export_loads")


def refresh_job_runs(spark: SparkSession, root: str, host: str, name: str | None = None, last_n_days: int = 7,
                     token_env: Mapping[str, str] | None = None, transport: rest.Transport | None = None,
                     policy: rest.RetryPolicy = rest.RetryPolicy(), initial: DataFrame | None = None,
                     load_id: str | None = None) -> KeyedTable:
    """Fetch the runs that started in the last ``last_n_days`` days (0: all) into the stored runs table.

    ``initial`` seeds a table that does not exist yet. A load whose list ended with an error is
    recorded as FAILED; the runs it got are stored all the same, and the next refresh gets the rest.
    """
    fs.checkpoint_root(spark)
    load = _load(spark, "job_runs", host, name, load_id, last_n_days=last_n_days)
    pages = _landed(rest.fetch_run_pages(load, transport, policy, token_env, partitions=1), load, root, "run_pages")
    _record(load, rest.incomplete_lists(pages, "load_id").isEmpty(), root)
    return export_job_runs(spark, ExportPaths.under(root, "job_runs"), pages, load, initial=initial)


def refresh_cluster_events(spark: SparkSession, root: str, host: str, cluster_ids: Sequence[str] | DataFrame, name: str | None = None,
                           jobs_only: bool = True, token_env: Mapping[str, str] | None = None,
                           transport: rest.Transport | None = None, policy: rest.RetryPolicy = rest.RetryPolicy(),
                           mark_missing: bool = False, partitions: int = 8, load_id: str | None = None) -> KeyedTable:
    """Fetch the events of ``cluster_ids`` into the stored events table.

    The ids are a list, or a DataFrame with ``cluster_id`` such as ``recent_cluster_pairs`` gives; of
    one that also has ``_workspace_url``, only the rows of ``host`` count. They become part of the
    load's row in the list of loads.

    Each cluster is looked up first; events are fetched only for those that exist and, with
    ``jobs_only``, belong to jobs. ``mark_missing`` stores a marker for each that does not exist.
    """
    ids = None if isinstance(cluster_ids, DataFrame) else cluster_ids
    load = _load(spark, "cluster_events", host, name, load_id, jobs_only=jobs_only, cluster_ids=ids)
    if isinstance(cluster_ids, DataFrame):
        own = cluster_ids.where(F.col(WS_URL) == workspace_url(F.lit(host))) if WS_URL in cluster_ids.columns else cluster_ids
        load = load.drop("cluster_ids").join(own.agg(F.sort_array(F.collect_set("cluster_id")).alias("cluster_ids"))).checkpoint()
    found = rest.fetch_cluster_lookups(load, transport, policy, token_env, partitions)
    lookups = _landed(found, load, root, "cluster_lookups")
    events = rest.fetch_cluster_events(eligible_clusters(load, lookups), load, transport, policy, token_env, partitions)
    pages = _landed(events, load, root, "event_pages")
    unanswered = rest.incomplete_lists(lookups, "load_id", "cluster_id").where(~F.col("status_code").between(400, 420))
    complete = unanswered.isEmpty() and rest.incomplete_lists(pages, "load_id", "cluster_id").isEmpty()
    _record(load, complete, root)
    return export_cluster_events(spark, ExportPaths.under(root, "cluster_events"), pages, load, lookups, mark_missing=mark_missing)


def refresh_workspaces(spark: SparkSession, root: str, workspaces: DataFrame, last_n_days: int = 7,
                       token_env: Mapping[str, str] | None = None, transport: rest.Transport | None = None,
                       policy: rest.RetryPolicy = rest.RetryPolicy()) -> dict[str, str]:
    """Update the stored runs of all ``workspaces`` (host, workspace_name), then the events of the clusters they used.

    Workspaces take their turns, as each has a request limit of its own and the calls for one are
    spread over tasks already. One that cannot be reached at all doesn't keep the others from theirs;
    the result gives the error, or '' for success, by host.
    """
    outcome = {}
    for host, name in workspaces.select("host", "workspace_name").distinct().orderBy("host").collect():
        settings = {"token_env": token_env, "transport": transport, "policy": policy}
        try:
            runs = refresh_job_runs(spark, root, host, name, last_n_days, **settings).read(parsed=True)
            now_ms = spark.range(1).select(epoch_ms(F.current_timestamp())).first()[0]
            refresh_cluster_events(spark, root, host, recent_cluster_pairs(runs, now_ms, last_n_days), name, **settings)
            outcome[host] = ""
        except PySparkException as error:
            outcome[host] = str(error)[:500]
    return outcome
