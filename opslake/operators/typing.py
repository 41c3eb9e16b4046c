"""Project records onto a stored table's typed columns, quarantining records of the wrong type.

Integer fields take only JSON integers: a record whose integer field holds a string, a
fraction or a structure is rejected with the first offending field named, so one bad record
cannot fail a load. Text fields keep their text unchanged; a JSON number gives its digits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions.jsonv import is_bad_integer, typed_int, typed_text
from opslake.operators.pages import REC
from opslake.specs import CLUSTER_EVENTS, JOB_RUNS, RAW, WS_NAME, WS_URL, RecordSpec

ORIGIN = ["load_id", "fetched_at", "request_no", "pos"]


def _bad_field(spec: RecordSpec):
    bad = [F.when(is_bad_integer(REC, f), F.lit(f)) for f in spec.integer_fields]
    return F.coalesce(*bad) if bad else F.lit(None).cast("string")


def _promote(spec: RecordSpec, extra_text: list[str] | tuple[str, ...] = ()) -> list:
    cols = []
    for f in spec.promoted.fields:
        if f.name in spec.integer_fields:
            cols.append(typed_int(REC, f.name).alias(f.name))
        else:
            cols.append(typed_text(REC, f.name).alias(f.name))
    cols += [
        F.col("record").alias(RAW),
        F.col("workspace_name").alias(WS_NAME),
        F.col("workspace_url").alias(WS_URL),
    ]
    cols += [typed_text(REC, n).alias(n) for n in extra_text]
    return cols


def with_bad_field(records_v: DataFrame, spec: RecordSpec = JOB_RUNS) -> DataFrame:
    return records_v.withColumn("_bad_field", _bad_field(spec))


def typed_records(records_v: DataFrame, spec: RecordSpec = JOB_RUNS, keep: list[str] | None = None,
                  extra_text: list[str] | tuple[str, ...] = (), keep_variant: bool = False) -> DataFrame:
    """Accepted records projected onto ``spec``'s columns plus the origin columns in ``keep``."""
    keep = ORIGIN if keep is None else keep
    checked = with_bad_field(records_v, spec).where(F.col("_bad_field").isNull())
    cols = _promote(spec, extra_text) + [F.col(c) for c in keep]
    if keep_variant:
        cols.append(F.col(REC))
    return checked.select(*cols)


def rejected_records(records_v: DataFrame, spec: RecordSpec = JOB_RUNS) -> DataFrame:
    """Records whose integer fields hold a non-integer JSON value, with the first such field."""
    return (
        with_bad_field(records_v, spec)
        .where(F.col("_bad_field").isNotNull())
        .select("load_id", "request_no", "pos", F.col("_bad_field").alias("field"), "record")
    )


def typed_runs(run_records_v: DataFrame, extra_text: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Accepted run records as the job-runs table's 15 columns plus their origin."""
    return typed_records(run_records_v, JOB_RUNS, extra_text=extra_text)


def typed_events(event_records_v: DataFrame) -> DataFrame:
    """Event records as the events table's columns plus origin; a non-integer timestamp drops the event."""
    return typed_records(event_records_v, CLUSTER_EVENTS, keep=ORIGIN + ["requested_id"])
