"""Micro-batch upserts of landed run and event pages, and hourly event counts kept exact.

``stream_job_runs`` and ``stream_cluster_events`` read a landing folder as a file stream and
upsert every micro-batch into a keyed table. ``stream_cluster_events`` can also maintain an
hourly table of distinct event keys per type: after each batch with new events the hours of the
days it touched are recounted from the events table itself and overwritten, so late pages (even
months late), repeated pages and replayed batches all leave the counts exact. A watermark
would instead drop late events, which is why none is used.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from opslake.functions.epoch import hour_start
from opslake.operators.clusters import eligible_clusters, gate_events
from opslake.operators.pages import event_records_v, page_records_v, run_records_v, spread_pages
from opslake.operators.runjson import result_state, run_json
from opslake.operators.typing import ORIGIN, rejected_records, typed_events, typed_records, typed_runs
from opslake.specs import CLUSTER_EVENTS, JOB_RUNS, PART
from opslake.tables.audit import AuditLog
from opslake.tables.store import KeyedTable

RUN_PAGE_SCHEMA = StructType([
    StructField("load_id", StringType()),
    StructField("request_no", IntegerType()),
    StructField("request_offset", LongType()),
    StructField("fetched_at", TimestampType()),
    StructField("landed_at", TimestampType()),
    StructField("status_code", IntegerType()),
    StructField("body", StringType()),
])

EVENT_PAGE_SCHEMA = StructType([
    StructField("load_id", StringType()),
    StructField("cluster_id", StringType()),
    StructField("request_no", IntegerType()),
    StructField("request", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("landed_at", TimestampType()),
    StructField("status_code", IntegerType()),
    StructField("body", StringType()),
])


ALERTS_SCHEMA = StructType([
    *[JOB_RUNS.schema[k] for k in (*JOB_RUNS.keys, "run_name", "end_time")],
    StructField("alerted_at", TimestampType()),
    StructField("batch_id", LongType()),
])

#: Setting that names the keeper of a stream's state.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@dataclass
class StreamResult:
    batches: list[int] = field(default_factory=list)


def _page_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _run(stream: DataFrame, fn, checkpoint: str, max_batches: int | None) -> StreamResult:
    """Run the query over everything available now (or stop after ``max_batches``)."""
    result = StreamResult()

    def each(batch: DataFrame, batch_id: int) -> None:
        if max_batches is not None and len(result.batches) >= max_batches:
            raise _Stop()
        fn(batch, batch_id)
        result.batches.append(batch_id)

    q = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    try:
        q.awaitTermination()
    except Exception as e:  # a requested stop surfaces as the query's failure
        if max_batches is None or "_Stop" not in str(e):
            raise
    return result


class _Stop(Exception):
    """Raised inside a batch to stop the query early (used to exercise restarts)."""


def stream_job_runs(spark: SparkSession, landing: str, loads: DataFrame, table_path: str, checkpoint: str,
                    audit_path: str, files_per_batch: int = 1, initial: DataFrame | None = None,
                    max_batches: int | None = None) -> StreamResult:
    """Keep the job-runs table current from run pages as they land.

    ``loads`` supplies each page's workspace; ``initial`` seeds a table that does not exist yet.
    """
    table = KeyedTable(spark, table_path, JOB_RUNS)
    table.create_if_absent(initial)
    audit = AuditLog(spark, audit_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        records = run_records_v(spread_pages(batch), loads).checkpoint()
        r = table.upsert(typed_runs(records))
        audit.append_batch({"table_name": JOB_RUNS.name, "stream": checkpoint, "batch_id": batch_id, "operation": "STREAM_UPSERT",
                            "received": records.count(), "rejected": rejected_records(records).count(),
                            "distinct_keys": r.distinct_keys, "inserted": r.inserted, "updated": r.updated})

    return _run(_page_stream(spark, landing, RUN_PAGE_SCHEMA, files_per_batch), apply, checkpoint, max_batches)


def _first_alerts(failed: DataFrame) -> DataFrame:
    """The first record to land of each run in a stream of failed ones.

    The stream's keyed state holds which runs had one, so later batches look up no written alerts.
    """
    place = ("landed_at", "fetched_at", "request_no", "pos", "load_id")
    columns = [f.name for f in ALERTS_SCHEMA.fields if f.name not in ("alerted_at", "batch_id")]

    class FirstAlert(StatefulProcessor):
        def init(self, handle):
            self.alerted = handle.getValueState("alerted", "alerted_at timestamp")

        def handleInputRows(self, key, rows, timerValues):
            if not self.alerted.exists():
                first = min(rows, key=lambda r: [(r[c] is not None, r[c]) for c in place])
                self.alerted.update((first["landed_at"],))
                yield Row(**{c: first[c] for c in columns}, alerted_at=first["landed_at"])

        def close(self):
            pass

    by_run = failed.select(*columns, *place).groupBy(*JOB_RUNS.keys)
    return by_run.transformWithState(FirstAlert(), StructType([f for f in ALERTS_SCHEMA.fields if f.name != "batch_id"]), "Append", "None")


def stream_failure_alerts(spark: SparkSession, landing: str, loads: DataFrame, alerts_path: str, checkpoint: str,
                          files_per_batch: int = 1, max_batches: int | None = None) -> StreamResult:
    """Write one alert for each failed run, by the first record that reports the failure to land.

    Which runs were alerted is kept in the stream's state under ``checkpoint``, however old they
    are. Each batch writes a partition of its own; a replayed batch overwrites it with the same
    alerts. Pages must land in the order of ``landed_at``.
    """
    pages = spread_pages(_page_stream(spark, landing, RUN_PAGE_SCHEMA, files_per_batch))
    records = typed_records(page_records_v(pages, loads, "runs", ("landed_at",)), keep=[*ORIGIN, "landed_at"])
    first = _first_alerts(records.where(result_state(run_json(records)) == "FAILED"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(alerts_path)

    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        return _run(first, apply, checkpoint, max_batches)
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    return spark.read.schema(ALERTS_SCHEMA).parquet(alerts_path).drop("batch_id")


def stream_cluster_events(spark: SparkSession, landing: str, loads: DataFrame, lookups: DataFrame,
                          table_path: str, checkpoint: str, audit_path: str, files_per_batch: int = 1,
                          hourly_path: str | None = None, max_batches: int | None = None) -> StreamResult:
    """Keep the events table (and optionally hourly counts) current from event pages as they land.

    Each page's events are admitted only when its requested id is eligible for its own load.
    """
    table = KeyedTable(spark, table_path, CLUSTER_EVENTS)
    table.create_if_absent()
    audit = AuditLog(spark, audit_path)
    recounted: list[int] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        b = spread_pages(batch).checkpoint()
        ids = b.select("load_id").distinct()
        eligibility = eligible_clusters(loads.join(ids, "load_id", "left_semi"), lookups.join(ids, "load_id", "left_semi"))
        admitted = gate_events(typed_events(event_records_v(b, loads)), eligibility)
        r = table.upsert(admitted)
        # The first batch of a run may be one that broke off between its upsert and its recount.
        if hourly_path is not None and (r.inserted or not recounted):
            days = r.partitions if recounted else [x[0] for x in admitted.where(F.col("timestamp").isNotNull())
                                                   .select(CLUSTER_EVENTS.period()).distinct().collect()]
            recounted.append(batch_id)
            recount_hours(spark, table, hourly_path, days)
        audit.append_batch({"table_name": CLUSTER_EVENTS.name, "stream": checkpoint, "batch_id": batch_id,
                            "operation": "STREAM_UPSERT", "received": r.received, "distinct_keys": r.distinct_keys,
                            "inserted": r.inserted, "updated": r.updated})

    return _run(_page_stream(spark, landing, EVENT_PAGE_SCHEMA, files_per_batch), apply, checkpoint, max_batches)


HOURLY_SCHEMA = StructType([
    StructField("window_start", TimestampType()),
    StructField("type", StringType()),
    StructField("n_events", LongType()),
    StructField("day", StringType()),
])


def recount_hours(spark: SparkSession, events: KeyedTable, hourly_path: str, days: list[str]) -> None:
    """Recount distinct event keys per (hour, type) for the given storage periods and overwrite them."""
    if not days:
        return
    e = events.read_stored().where(F.col(PART).isin(days) & F.col("timestamp").isNotNull())
    counts = e.groupBy(hour_start("timestamp").alias("window_start"), "type", F.col(PART).alias("day")) \
        .agg(F.count(F.lit(1)).alias("n_events"))
    counts.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("day").parquet(hourly_path)


def read_hourly(spark: SparkSession, hourly_path: str) -> DataFrame:
    return spark.read.schema(HOURLY_SCHEMA).parquet(hourly_path).select("window_start", "type", "n_events")
