"""Stored runs hold their raw record as a VARIANT, of which queries read only the fields they name."""

import contextlib
import io
import re

import pytest

from opslake.plans import runs as R
from opslake.sources.landed import LandedTables
from opslake.specs import JOB_RUNS
from opslake.tables import fs
from opslake.tables.store import KeyedTable

from compare import spark_rows

QUERIES = [R.run_cluster_pairs, R.task_runs, R.task_dependency_depth, R.cluster_use, R.job_result_counts, R.setup_overhead_by_job, R.retry_chains]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def table(spark, request):
    stored = KeyedTable(spark, fs.scratch_dir(spark, "test-json"), JOB_RUNS)
    stored.create_if_absent(LandedTables(spark, request.getfixturevalue(request.param)).prior_runs)
    return stored


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_result_as_from_text(table, query):
    assert spark_rows(query(table.read(parsed=True))) == spark_rows(query(table.read()))


@pytest.mark.parametrize("query", [lambda runs: R.recent_job_clusters(runs, 0, 0), R.run_cluster_pairs, R.cluster_use])
def test_plan_reads_named_fields_only(table, query):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        query(table.read(parsed=True)).explain("formatted")
    schema = re.search("ReadSchema: (.*)", out.getvalue())[1]
    assert "cluster_id" in schema and not any(c in schema for c in ("_raw_data", "task_key", "result_state", "variant"))


def test_table_from_before_the_column_was_stored(spark, table):
    old = fs.scratch_dir(spark, "test-json")
    table.read_stored().write.partitionBy("_part").parquet(old)
    found = KeyedTable(spark, old, JOB_RUNS)
    assert spark_rows(R.run_cluster_pairs(found.read(parsed=True))) == spark_rows(R.run_cluster_pairs(table.read()))
