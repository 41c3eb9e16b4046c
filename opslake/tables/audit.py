"""Append-only audit table: one row per write to a stored table (create, upsert, compaction).

It replaces a table-format history: a plain Parquet dataset that any engine can read.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from opslake.tables import fs

AUDIT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("load_id", StringType()),
    StructField("batch_id", LongType()),
    StructField("operation", StringType()),
    StructField("received", LongType()),
    StructField("rejected", LongType()),
    StructField("distinct_keys", LongType()),
    StructField("inserted", LongType()),
    StructField("updated", LongType()),
    StructField("rows_after", LongType()),
    StructField("files_before", LongType()),
    StructField("files_after", LongType()),
    StructField("finished_at_ms", LongType()),
    StructField("stream", StringType()),
])


class AuditLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append_rows(self, rows: list[dict]) -> None:
        """Append a handful of audit rows built on the driver (one per write)."""
        now = int(time.time() * 1000)
        data = [tuple(r.get(f.name, now if f.name == "finished_at_ms" else None) for f in AUDIT_SCHEMA.fields)
                for r in rows]
        if data:
            self.spark.createDataFrame(data, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def append_batch(self, row: dict) -> None:
        """Append the row of a micro-batch, unless the batch had one before it was replayed.

        ``stream`` (the query's checkpoint) and ``batch_id`` name the batch.
        """
        if fs.exists(self.spark, self.path):
            same = (F.col("stream") == row["stream"]) & (F.col("batch_id") == row["batch_id"])
            if self.read().where(same).limit(1).count():
                return
        self.append_rows([row])

    def append_frame(self, df: DataFrame) -> None:
        """Append audit rows computed by Spark (for example one per replayed load)."""
        out = df
        for f in AUDIT_SCHEMA.fields:
            if f.name not in out.columns:
                default = F.lit(int(time.time() * 1000)) if f.name == "finished_at_ms" else F.lit(None)
                out = out.withColumn(f.name, default.cast(f.dataType))
        out.select(*[F.col(f.name).cast(f.dataType) for f in AUDIT_SCHEMA.fields]) \
            .coalesce(1).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.path)
