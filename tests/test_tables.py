"""Keyed-table upserts on hand-made rows: NULL keys, replays, late arrivals, moved times, empty batches."""

import datetime as dt
import os
import uuid
from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from opslake.plans import queries
from opslake.plans.exports import ExportPaths, export_job_runs
from opslake.sources.landed import LandedTables
from opslake.specs import CLUSTER_EVENTS, JOB_RUNS
from opslake.tables import fs
from opslake.tables.store import KeyedTable

JAN = 1767225600000  # 2026-01-01T00:00:00Z
MAR = 1772323200000  # 2026-03-01T00:00:00Z


def _rows(spark, rows):
    """Made-up run records: (job_id, run_id, url, start_time, run_name, fetched second, pos)."""
    cols = JOB_RUNS.columns
    data = []
    for job, run, url, start, name, sec, pos in rows:
        rec = dict.fromkeys(cols)
        rec.update(job_id=job, run_id=run, _workspace_url=url, start_time=start, run_name=name,
                   _raw_data='{"run_id": %d}' % run, _workspace_name="w")
        data.append(tuple(rec[c] for c in cols) + (dt.datetime(2026, 5, 1, 0, 0, sec), 0, pos))
    schema = JOB_RUNS.schema.add("fetched_at", "timestamp").add("request_no", "integer").add("pos", "integer")
    return spark.createDataFrame(data, schema)


@pytest.fixture()
def table(spark):
    path = fs.scratch_dir(spark, f"test-table-{uuid.uuid4().hex[:6]}")
    t = KeyedTable(spark, path, JOB_RUNS)
    t.create_if_absent()
    return t


def _names(t):
    return sorted((r["job_id"], r["run_id"], r["run_name"]) for r in t.read().collect())


def test_later_arrival_wins_in_a_batch_and_across_batches(spark, table):
    table.upsert(_rows(spark, [(1, 10, "u", JAN, "old", 1, 0), (1, 10, "u", JAN, "new", 2, 0)]))
    assert _names(table) == [(1, 10, "new")]
    # An older fetch that lands afterwards does not overwrite the newer row.
    r = table.upsert(_rows(spark, [(1, 10, "u", JAN, "stale", 1, 5)]))
    assert _names(table) == [(1, 10, "new")] and r.unchanged == 1


def test_null_key_loaded_twice_gives_one_row(spark, table):
    batch = _rows(spark, [(None, 11, "u", JAN, "a", 1, 0)])
    table.upsert(batch)
    table.upsert(batch)
    assert _names(table) == [(None, 11, "a")]


def test_replay_leaves_files_untouched(spark, table):
    batch = _rows(spark, [(1, 10, "u", JAN, "a", 1, 0), (2, 20, "u", MAR, "b", 1, 1)])
    table.upsert(batch)
    before = sorted(table.read_stored().inputFiles())
    r = table.upsert(batch)
    assert r.inserted == 0 and r.updated == 0
    assert sorted(table.read_stored().inputFiles()) == before


def test_moved_time_keeps_first_partition(spark, table):
    table.upsert(_rows(spark, [(1, 10, "u", JAN, "a", 1, 0)]))
    table.upsert(_rows(spark, [(1, 10, "u", MAR, "b", 2, 0)]))
    rows = table.read_stored().select("run_name", "start_time", "_part").collect()
    assert [(r["run_name"], r["start_time"], r["_part"].split(".")[0]) for r in rows] == [("b", MAR, "2026-01")]


def test_untouched_partitions_keep_their_files(spark, table):
    table.upsert(_rows(spark, [(1, 10, "u", JAN, "a", 1, 0), (2, 20, "u", MAR, "b", 1, 1)]))
    jan = sorted(f for f in table.read_stored().inputFiles() if "_part=2026-01" in f)
    table.upsert(_rows(spark, [(2, 20, "u", MAR, "c", 2, 0)]))
    assert sorted(f for f in table.read_stored().inputFiles() if "_part=2026-01" in f) == jan
    assert _names(table) == [(1, 10, "a"), (2, 20, "c")]


def test_empty_batch_changes_nothing(spark, table):
    table.upsert(_rows(spark, [(1, 10, "u", JAN, "a", 1, 0)]))
    before = sorted(table.read_stored().inputFiles())
    r = table.upsert(_rows(spark, [(1, 10, "u", JAN, "a", 1, 0)]).where(F.lit(False)))
    assert r.received == 0 and sorted(table.read_stored().inputFiles()) == before


def test_compaction_keeps_every_row(spark, table):
    for i in range(4):
        table.upsert(_rows(spark, [(i, 100 + i, "u", JAN, "r", 1, 0)]))
    before = sorted(map(tuple, table.read().collect()))
    f0, f1 = table.compact()
    assert f1 <= f0 and sorted(map(tuple, table.read().collect())) == before


def _files_of(table, month):
    return [n for part, n in table.files_per_partition().items() if part.startswith(month)]


def _append_files(table, df, n):
    """Add ``n`` extra files to the partitions of ``df`` the way an unbalanced writer would."""
    from opslake.specs import PART
    stored = table._to_stored(df.select(*JOB_RUNS.columns), with_arrival=False)
    stored.repartition(n).write.mode("append").partitionBy(PART).parquet(table.path)


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    table.upsert(_rows(spark, [(1, 10, "u", MAR, "m", 1, 0)]))
    mar = sorted(f for f in table.read_stored().inputFiles() if "_part=2026-03" in f)
    _append_files(table, _rows(spark, [(i, 200 + i, "u", JAN, "j", 1, 0) for i in range(8)]), 4)
    before = sorted(map(tuple, table.read().collect()))
    assert _files_of(table, "2026-01") == [4]
    table.compact()
    assert _files_of(table, "2026-01") == [1]
    assert sorted(f for f in table.read_stored().inputFiles() if "_part=2026-03" in f) == mar
    assert sorted(map(tuple, table.read().collect())) == before


def test_compaction_leaves_partitions_of_full_size_files(spark, table):
    _append_files(table, _rows(spark, [(i, 300 + i, "u", JAN, "j", 1, 0) for i in range(8)]), 3)
    files = sorted(table.read_stored().inputFiles())
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    try:
        f0, f1 = table.compact()
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert f0 == f1 == 3 and sorted(table.read_stored().inputFiles()) == files


def _holding(table, column, value):
    """Share of the table's files whose statistics allow ``value``."""
    found = []
    for f in table.read_stored().inputFiles():
        groups = pq.ParquetFile(urlparse(f).path)
        at = next(i for i in range(groups.metadata.num_columns) if groups.metadata.schema.column(i).path == column)
        stats = [groups.metadata.row_group(g).column(at).statistics for g in range(groups.num_row_groups)]
        found.append(any(s.min <= value <= s.max for s in stats))
    return sum(found) / len(found), len(found)


def test_compacted_files_are_skipped_by_id_and_by_time(spark, table):
    """Made-up runs whose ids say nothing about their times."""
    n = 40_000
    runs = spark.range(n).select(
        (F.col("id") % 50).alias("job_id"), (F.col("id") * 7919 % n).alias("run_id"), (JAN + F.col("id") * 60_000).alias("start_time"),
        F.sha2(F.col("id").cast("string"), 256).alias("run_name"), F.lit("{}").alias("_raw_data"), F.lit("u").alias("_workspace_url"))
    _append_files(table, runs.select("*", *[F.lit(None).alias(c) for c in JOB_RUNS.columns if c not in runs.columns]), 40)
    before = table.read().groupBy().agg(F.count("*"), F.sum(F.xxhash64(*JOB_RUNS.columns).cast("decimal(38,0)"))).first()
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "250k")
    try:
        after = table.compact()[1]
        assert table.compact() == (after, after)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert table.read().groupBy().agg(F.count("*"), F.sum(F.xxhash64(*JOB_RUNS.columns).cast("decimal(38,0)"))).first() == before
    by_id, files = _holding(table, "run_id", 12_345)
    by_time, _ = _holding(table, "start_time", JAN + 20_001 * 60_000)
    assert files >= 8 and by_id < 0.5 and by_time < 0.5


def test_lookup_reads_only_the_batch_key_range(spark, table):
    table.upsert(_rows(spark, [(1, 100 + i, "u", JAN, "a", 1, 0) for i in range(50)] + [(None, 111, "u", JAN, "n", 1, 0)]))
    stats = {"__lo_run_id": 110, "__hi_run_id": 112, "__lo_job_id": 1, "__hi_job_id": 1}
    lookup = table.read_stored()
    for f in table._key_range(stats):
        lookup = lookup.where(f)
    # The range keeps the matching ids and the NULL job id, which matches a NULL batch job id.
    assert sorted((r["job_id"] or 0, r["run_id"]) for r in lookup.collect()) == [(0, 111), (1, 110), (1, 111), (1, 112)]
    r = table.upsert(_rows(spark, [(1, 111, "u", JAN, "b", 2, 0), (None, 111, "u", JAN, "m", 2, 0)]))
    assert (r.inserted, r.updated) == (0, 2)
    assert table.read().count() == 51


def test_upsert_replaces_a_key_stored_in_two_months(spark):
    """A key that an older export stored twice, in January and March, has one row after it arrives."""
    path = fs.scratch_dir(spark, f"test-table-{uuid.uuid4().hex[:6]}")
    t = KeyedTable(spark, path, JOB_RUNS)
    stored = [(1, 10, "u", JAN, "january", 0, 0), (1, 10, "u", MAR, "march", 0, 0), (1, 11, "u", MAR, "other", 0, 0)]
    t.create_if_absent(_rows(spark, stored).select(*JOB_RUNS.columns))
    t.upsert(_rows(spark, [(1, 10, "u", MAR, "new", 1, 0)]))
    assert _names(t) == [(1, 10, "new"), (1, 11, "other")]


def test_a_plain_write_keeps_columns_that_an_earlier_one_added(spark, table):
    wide = table.widen(["run_type"])
    wide.upsert(_rows(spark, [(1, 10, "u", JAN, "a", 1, 0), (1, 11, "u", JAN, "b", 1, 0)]).withColumn("run_type", F.lit("JOB")))
    again = KeyedTable(spark, table.path, JOB_RUNS)
    again.upsert(_rows(spark, [(1, 10, "u", JAN, "new", 2, 0)]))
    assert sorted((r.run_id, r.run_name, r.run_type) for r in again.read().collect()) == [(10, "new", None), (11, "b", "JOB")]


def test_refetching_unchanged_rows_rewrites_no_file(spark, table):
    """Rows fetched again unchanged leave all files alone, yet an older version still loses to them."""
    rows = [(i, 10 + i, "u", JAN if i % 2 else MAR, "a", 1, 0) for i in range(6)]
    table.upsert(_rows(spark, rows))
    before = sorted(table.read_stored().inputFiles())
    for second in (9, 11):
        r = table.upsert(_rows(spark, [(*row[:5], second, 0) for row in rows]))
        assert (r.inserted, r.updated, r.unchanged) == (0, 0, 6)
    assert sorted(table.read_stored().inputFiles()) == before
    late = _rows(spark, [(0, 10, "u", MAR, "older", 5, 0)])
    assert table.upsert(late).updated == 0
    table.compact()
    assert table._refetched().count() == 6
    assert table.upsert(late).updated == 0
    assert table.upsert(_rows(spark, [(0, 10, "u", MAR, "newer", 12, 0)])).updated == 1
    assert table.upsert(late, replace=True).updated == 1
    assert (0, 10, "older") in _names(table) and len(_names(table)) == 6


def test_a_load_leaves_files_of_other_workspaces_alone(spark, table):
    table.upsert(_rows(spark, [(i, i, f"https://w{i}", JAN, "a", 1, 0) for i in range(8)]))
    before = set(table.read_stored().inputFiles())
    table.upsert(_rows(spark, [(3, 3, "https://w3", JAN, "b", 2, 0)]))
    assert len(before - set(table.read_stored().inputFiles())) == 1 < len(before)


def test_broken_files_elsewhere_do_not_matter(spark):
    """Opening, writing and compacting touch only the partitions of the batch: another day holds 3,000 files that are no Parquet."""
    path = fs.scratch_dir(spark, "test-table").removeprefix("file:")
    rows = [(JAN, "RUNNING", "c", '{"a": 1}', "w", "u", dt.datetime(2026, 5, 1), 0, i) for i in range(3)]
    schema = CLUSTER_EVENTS.schema.add("fetched_at", "timestamp").add("request_no", "integer").add("pos", "integer")
    KeyedTable(spark, path, CLUSTER_EVENTS).create_if_absent()
    os.makedirs(f"{path}/_part=2025-12-31")
    for i in range(3000):
        with open(f"{path}/_part=2025-12-31/part-{i}.parquet", "w") as file:
            file.write("made up for the test")
    table = KeyedTable(spark, path, CLUSTER_EVENTS)
    result = table.upsert(spark.createDataFrame(rows, schema))
    assert (result.inserted, result.partitions, table.row_count()) == (1, ["2026-01-01"], 1)
    assert table.compact(partitions=result.partitions) == (1, 1)
    assert table.files_per_partition() == {"2025-12-31": 3000, "2026-01-01": 1}


def test_row_count_after_an_interrupted_write(spark, table):
    table.upsert(_rows(spark, [(i, i, "u", JAN, "a", 1, 0) for i in range(5)]))
    assert KeyedTable(spark, table.path, JOB_RUNS).row_count() == 5
    table._write_record(None)  # as a write that never ended leaves it
    assert KeyedTable(spark, table.path, JOB_RUNS).row_count() == 5


def test_export_audit_equals_the_loads_history(spark, odd):
    """What the upsert reports about a batch's keys gives the audit that the whole stored table would."""
    t = LandedTables(spark, odd)
    paths = ExportPaths.under(fs.scratch_dir(spark, "test-export"), "job_runs")
    table = export_job_runs(spark, paths, t.run_pages, t.loads, initial=t.prior_runs)
    columns = ["load_id", "received", "rejected", "distinct_keys", "inserted", "updated"]
    found = spark.read.parquet(paths.audit).where("operation = 'UPSERT'")
    assert Counter(map(tuple, found.select(columns).collect())) == Counter(map(tuple, queries.load_audit(spark, odd).select(columns).collect()))
    assert table.row_count() == table.read().count() == found.agg(F.max_by("rows_after", "rows_after")).first()[0] or found.count() == 0
