"""Unnest landed response pages into one row per record.

A page is usable when its status is 2xx and its body parses as a JSON object. Each element of
the body's record array that is a JSON object becomes a row carrying its position, the
page's identity and the workspace of the load that fetched it. Unusable pages go to a
quarantine list instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions.hosts import workspace_name, workspace_url
from opslake.functions.jsonv import allow_repeated_keys, parse_object

REC = "_rec"  # the record as a VARIANT, carried for typing and dropped from public outputs


def usable(status: str = "status_code", body: str = "body"):
    """2xx status and a body that is a JSON object."""
    return F.col(status).between(200, 299) & parse_object(body).isNotNull()


def spread_pages(pages: DataFrame) -> DataFrame:
    """``pages`` dealt out to all tasks, which parse them.

    A landed file is small for what its bodies hold, often a single row group, and one task would read it all.
    """
    spark = pages.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return pages.repartition(tasks, *[c for c in ("load_id", "cluster_id", "request_no") if c in pages.columns])


def load_workspaces(loads: DataFrame) -> DataFrame:
    """load_id -> workspace_name (default 'undefined') and workspace_url (host without trailing '/')."""
    return loads.select(
        "load_id",
        workspace_name("workspace_name").alias("workspace_name"),
        workspace_url("host").alias("workspace_url"),
    )


def _unnest(pages: DataFrame, array_field: str, extra: list[str]) -> DataFrame:
    body = parse_object("body")
    items = F.try_variant_get(body, f"$.{array_field}", "array<variant>")
    exploded = (
        allow_repeated_keys(pages).where(F.col("status_code").between(200, 299))
        .select("load_id", "fetched_at", "request_no", *extra, F.posexplode(items).alias("pos", REC))
    )
    is_obj = F.schema_of_variant(F.col(REC)).startswith("OBJECT")
    return exploded.where(is_obj)


def _with_workspace(records: DataFrame, loads: DataFrame) -> DataFrame:
    """Loads are few, so they go to the records; a shuffle would bring all records of a load to one task."""
    return records.join(F.broadcast(load_workspaces(loads)), "load_id", "left")


def page_records_v(pages: DataFrame, loads: DataFrame, array_field: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records of any page table whose bodies hold them in ``array_field``, ready for
    :func:`opslake.operators.typing.typed_records` with the record type's own spec.
    ``keep`` names further page columns to carry along."""
    recs = _unnest(pages, array_field, list(keep))
    return _with_workspace(recs, loads).select(
        "load_id", "fetched_at", "request_no", F.col("pos").cast("int").alias("pos"), *keep,
        F.to_json(F.col(REC)).alias("record"), "workspace_name", "workspace_url", REC,
    )


def run_records_v(run_pages: DataFrame, loads: DataFrame) -> DataFrame:
    """Run records with the record kept as a VARIANT in ``_rec``."""
    return page_records_v(run_pages, loads, "runs")


def run_records(run_pages: DataFrame, loads: DataFrame) -> DataFrame:
    """One row per run record of a usable run-list page, with its JSON and origin."""
    return run_records_v(run_pages, loads).drop(REC)


def event_records_v(event_pages: DataFrame, loads: DataFrame) -> DataFrame:
    """Event records with the record kept as a VARIANT in ``_rec``."""
    recs = _unnest(event_pages, "events", ["cluster_id"]).withColumnRenamed("cluster_id", "requested_id")
    return _with_workspace(recs, loads).select(
        "load_id", "fetched_at", "request_no", F.col("pos").cast("int").alias("pos"), "requested_id",
        F.to_json(F.col(REC)).alias("record"), "workspace_name", "workspace_url", REC,
    )


def event_records(event_pages: DataFrame, loads: DataFrame) -> DataFrame:
    """One row per event record of a usable cluster-events page, with its request and workspace."""
    return event_records_v(event_pages, loads).drop(REC)


def page_rejections(pages: DataFrame, source: str) -> DataFrame:
    """Unusable pages of one page table with the reason and body, one row per request."""
    allow_repeated_keys(pages)
    reason = F.when(~F.col("status_code").between(200, 299), F.lit("status")).otherwise(F.lit("invalid_json"))
    return (
        pages.where(~usable())
        .select(F.lit(source).alias("source"), "load_id", "request_no", "status_code",
                reason.alias("reason"), "body")
        .dropDuplicates(["source", "load_id", "request_no"])
    )


def rejected_pages(run_pages: DataFrame, event_pages: DataFrame, with_body: bool = False) -> DataFrame:
    """Quarantine list of landed responses that carry no records, for both page tables."""
    out = page_rejections(run_pages, "run_pages").unionByName(page_rejections(event_pages, "event_pages"))
    return out if with_body else out.drop("body")
