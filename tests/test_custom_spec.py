"""A record type other than runs and events goes through typing and the keyed table by its own spec."""

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from opslake.operators.pages import page_records_v
from opslake.operators.typing import rejected_records, typed_records
from opslake.specs import WS_URL, RecordSpec
from opslake.tables import fs
from opslake.tables.store import KeyedTable

# A made-up record type: job definitions listed under "jobs", keyed by job id and workspace.
JOB_DEFINITIONS = RecordSpec(
    name="job_definitions",
    promoted=StructType([StructField("job_id", LongType()), StructField("created_time", LongType()),
                         StructField("creator_user_name", StringType())]),
    keys=("job_id", WS_URL),
    time_column="created_time",
    sort_keys=("job_id",),
)


def _pages(spark, bodies):
    """Made-up landed pages: (load_id, request_no, fetched second, body dict or text)."""
    rows = [(load, req, dt.datetime(2026, 5, 1, 0, 0, sec), 200, b if isinstance(b, str) else json.dumps(b))
            for load, req, sec, b in bodies]
    return spark.createDataFrame(rows, "load_id string, request_no int, fetched_at timestamp, status_code int, body string")


def test_custom_spec_types_rejects_and_upserts(spark):
    loads = spark.createDataFrame([("L1", "https://ws.example.net//", None)],
                                  "load_id string, host string, workspace_name string")
    pages = _pages(spark, [
        ("L1", 0, 1, {"jobs": [{"job_id": 1, "created_time": 1767225600000, "creator_user_name": "a"},
                               {"job_id": 2, "created_time": "soon"},
                               {"job_id": 3, "created_time": 1772323200000, "extra": [1, 2]}]}),
        ("L1", 1, 2, {"jobs": [{"job_id": 1, "created_time": 1767225600000, "creator_user_name": "b"}, 7]}),
        ("L1", 2, 3, "not json"),
    ])
    recs = page_records_v(pages, loads, "jobs")
    assert [(r["load_id"], r["field"]) for r in rejected_records(recs, JOB_DEFINITIONS).collect()] == [("L1", "created_time")]
    typed = typed_records(recs, JOB_DEFINITIONS)
    assert set(typed.columns) >= {"job_id", "created_time", "creator_user_name", "_raw_data", "_workspace_url"}

    table = KeyedTable(spark, fs.scratch_dir(spark, f"test-custom-{uuid.uuid4().hex[:6]}"), JOB_DEFINITIONS)
    table.create_if_absent()
    r = table.upsert(typed)
    assert (r.received, r.distinct_keys, r.inserted) == (3, 2, 2)
    rows = {x["job_id"]: x for x in table.read().collect()}
    assert rows[1]["creator_user_name"] == "b" and rows[1]["_workspace_url"] == "https://ws.example.net"
    assert rows[1]["_workspace_name"] == "undefined"
    assert json.loads(rows[3]["_raw_data"])["extra"] == [1, 2]
    assert table.upsert(typed).inserted == 0


def test_spec_rejects_reserved_names_and_foreign_sort_keys():
    with pytest.raises(ValueError):
        RecordSpec("bad", StructType([StructField("_raw_data", StringType()), StructField("k", LongType())]), ("k",), "k")
    with pytest.raises(ValueError):
        RecordSpec("bad", StructType([StructField("k", LongType()), StructField("t", LongType())]), ("k",), "t",
                   sort_keys=("t",))
