"""Cluster lookups: the dimension table, per-load eligibility and missing-cluster markers.

A requested cluster exists unless its lookup answered 400-420 (so 403 and 404 count as
missing); a jobs-only export further admits only clusters whose source is one of the job
sources. Lookups are joined on the requested id exactly as given, blanks included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opslake.functions.hosts import workspace_name, workspace_url
from opslake.functions.jsonv import allow_repeated_keys, parse_object, typed_text
from opslake.specs import JOB_CLUSTER_SOURCES, WS_NAME, WS_URL


def exists_status(status: str = "status_code"):
    """False when there is no lookup or it answered 400-420 inclusive."""
    s = F.col(status)
    return s.isNotNull() & ~s.between(400, 420)


def body_text(field: str, status: str = "status_code", body: str = "body"):
    """Top-level text field of a 200 lookup body, else NULL."""
    return F.when(F.col(status) == 200, typed_text(parse_object(body), field))


def cluster_dimension(lookups: DataFrame, loads: DataFrame) -> DataFrame:
    """Latest non-throttled lookup of every (workspace_url, cluster_id)."""
    ws = loads.select("load_id", workspace_url("host").alias("workspace_url"))
    w = Window.partitionBy("workspace_url", "cluster_id").orderBy(
        F.col("fetched_at").desc(), F.col("request_no").desc()
    )
    latest = (
        allow_repeated_keys(lookups).where(F.col("status_code") != 429)
        .join(ws, "load_id", "left")
        .withColumn("__rn", F.row_number().over(w))
        .where("__rn = 1")
    )
    return latest.select(
        "workspace_url", "cluster_id", "status_code",
        body_text("cluster_source").alias("cluster_source"),
        body_text("state").alias("state"),
        body_text("spark_version").alias("spark_version"),
        body_text("node_type_id").alias("node_type_id"),
        "fetched_at",
    )


def requested_ids(loads: DataFrame) -> DataFrame:
    """One row per cluster-events load and distinct requested id string."""
    return (
        loads.where(F.col("kind") == "cluster_events")
        .select("load_id", "jobs_only", F.explode("cluster_ids").alias("cluster_id"))
        .where(F.col("cluster_id").isNotNull())
        .dropDuplicates(["load_id", "cluster_id"])
    )


def eligible_clusters(loads: DataFrame, lookups: DataFrame,
                      sources: Sequence[str] = JOB_CLUSTER_SOURCES) -> DataFrame:
    """Per cluster-events load and requested id: lookup status, source, exists and eligible."""
    w = Window.partitionBy("load_id", "cluster_id").orderBy(F.col("request_no").desc())
    last = (
        allow_repeated_keys(lookups).select("load_id", "cluster_id", "request_no", "status_code", "body")
        .withColumn("__rn", F.row_number().over(w))
        .where("__rn = 1")
        .select("load_id", "cluster_id", "status_code",
                body_text("cluster_source").alias("cluster_source"))
    )
    req = requested_ids(loads)
    j = req.join(last, ["load_id", "cluster_id"], "left")
    exists = exists_status()
    jobs_only = F.coalesce(F.col("jobs_only"), F.lit(True))
    eligible = exists & (~jobs_only | F.coalesce(F.col("cluster_source").isin(*sources), F.lit(False)))
    return j.select(
        "load_id", "cluster_id", "status_code", "cluster_source",
        exists.alias("exists"), eligible.alias("eligible"),
    )


def missing_cluster_markers(eligibility: DataFrame, loads: DataFrame) -> DataFrame:
    """Marker rows (timestamp -1, type MISSING_DATA) for requested clusters that do not exist."""
    ws = loads.select(
        "load_id", "started_at",
        workspace_name("workspace_name").alias(WS_NAME), workspace_url("host").alias(WS_URL),
    )
    w = Window.partitionBy("cluster_id", WS_URL).orderBy(F.col("started_at").desc(), F.col("load_id").desc())
    return (
        eligibility.where(~F.col("exists"))
        .join(ws, "load_id")
        .withColumn("__rn", F.row_number().over(w))
        .where("__rn = 1")
        .select(
            F.lit(-1).cast("bigint").alias("timestamp"), F.lit("MISSING_DATA").alias("type"),
            "cluster_id", WS_NAME, WS_URL,
        )
    )


def gate_events(typed_events: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Events whose requested id is eligible for the load that fetched them."""
    ok = eligibility.where("eligible").select("load_id", F.col("cluster_id").alias("requested_id"))
    return typed_events.join(ok, ["load_id", "requested_id"], "left_semi")


def lookup_status_summary(lookups: DataFrame) -> DataFrame:
    """Per load and status: requests made and distinct ids asked."""
    return lookups.groupBy("load_id", "status_code").agg(
        F.count(F.lit(1)).alias("n_requests"), F.countDistinct("cluster_id").alias("n_ids")
    )


def cluster_inventory(dimension: DataFrame) -> DataFrame:
    """Known clusters per workspace, source and runtime version, with how many are running."""
    return (
        dimension.where(F.col("status_code") == 200)
        .groupBy("workspace_url", "cluster_source", "spark_version")
        .agg(
            F.count(F.lit(1)).alias("n_clusters"),
            F.count(F.when(F.col("state") == "RUNNING", 1)).alias("n_running"),
        )
    )
