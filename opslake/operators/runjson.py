"""Read nested fields of a stored run.

A stored table read with ``parsed=True`` has every record as a VARIANT whose fields are Parquet
columns, so only the fields that a query names are read. Other frames have the JSON text alone,
which one narrow ``from_json`` parses. Numbers are read as text and converted with ``try_cast``, so a
stray string never nulls a whole record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.specs import JSON, RAW

STATE = "struct<life_cycle_state:string,result_state:string>"
CLUSTER = "struct<cluster_id:string>"
TASK_FIELDS = {
    "run_id": "string", "task_key": "string", "depends_on": "array<struct<task_key:string>>", "cluster_instance": CLUSTER,
    "start_time": "string", "end_time": "string", "setup_duration": "string", "execution_duration": "string", "state": STATE,
}
RUN_FIELDS = {"cluster_instance": CLUSTER, "state": STATE, "original_attempt_run_id": "string", "run_type": "string", "format": "string"}


def run_json(runs: DataFrame, *task_fields: str) -> Column:
    """The parsed nested part of each run in ``runs``; of its tasks, the given fields or all."""
    tasks = ",".join(f"{n}:{TASK_FIELDS[n]}" for n in task_fields or TASK_FIELDS)
    fields = {"tasks": f"array<struct<{tasks}>>", **RUN_FIELDS}
    if JSON in runs.columns:
        return F.struct(*[F.try_variant_get(JSON, f"$.{n}", kind).alias(n) for n, kind in fields.items()])
    return F.from_json(RAW, f"struct<{','.join(f'{n}:{kind}' for n, kind in fields.items())}>")


def as_long(c: Column) -> Column:
    return c.try_cast("bigint")


def cluster_ids(j: Column) -> Column:
    """Distinct non-NULL cluster ids of a run: every task's and the run-level one.

    Absent tasks count as an empty list, so a run without tasks keeps its run-level id.
    """
    task_ids = F.transform(F.coalesce(j["tasks"], F.array()), lambda t: t["cluster_instance"]["cluster_id"])
    both = F.array_union(task_ids, F.array(j["cluster_instance"]["cluster_id"]))
    return F.array_compact(both)


def result_state(j: Column) -> Column:
    return j["state"]["result_state"]


def life_cycle_state(j: Column) -> Column:
    return j["state"]["life_cycle_state"]
