"""How much of a stored table is read to look up the keys of a batch."""

import uuid

from pyspark.sql import functions as F

from opslake.specs import JOB_RUNS
from opslake.tables import fs
from opslake.tables.store import KeyedTable

N = 200_000
JAN = 1767225600000  # 2026-01-01T00:00:00Z


def _made_up_runs(spark, ids, second):
    """Runs whose ids are even and spread over the whole range in each month."""
    month = F.pmod(F.col("id"), F.lit(4)) * 31 * 86_400_000
    known = {"job_id": F.col("id") % 50, "run_id": F.col("id") * 2, "start_time": JAN + month, "_workspace_url": F.lit("u"),
             "_raw_data": F.format_string('{"run_id": %d}', F.col("id") * 2)}
    fields = [known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in JOB_RUNS.schema.fields]
    return ids.select(*fields, F.timestamp_seconds(F.lit(second)).alias("fetched_at"), F.lit(0).alias("request_no"), F.lit(0).alias("pos"))


def _rows_read(found):
    """Rows that the scan of ``found`` gave after row groups were skipped."""
    found.collect()
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_scattered_runs_skip_row_groups(spark):
    table = KeyedTable(spark, fs.scratch_dir(spark, f"test-lookups-{uuid.uuid4().hex[:6]}"), JOB_RUNS)
    table.create_if_absent()
    assert table.upsert(_made_up_runs(spark, spark.range(N), 1)).inserted == N

    missing = [2 * i + 1 for i in range(1000, N - 1000, N // 20)]
    between = _rows_read(table.read().where(F.col("run_id").between(missing[0], missing[-1])).select("run_id"))
    listed = _rows_read(table.read().where(F.col("run_id").isin(missing)).select("run_id"))
    assert between > N / 2 and listed < between / 4

    # Old and new runs in one batch are still found, and new ones are added.
    again = table.upsert(_made_up_runs(spark, spark.createDataFrame([(0,), (N - 1,), (N + 5,)], "id long"), 2))
    assert (again.inserted, again.unchanged) == (1, 2) and table.row_count() == N + 1
