"""Record specifications: the promoted columns, key and partition rule of each stored table.

A stored table holds the promoted top-level fields of each record as typed columns, followed
by ``_raw_data`` (the whole record as JSON), ``_workspace_name`` and ``_workspace_url``. Any
record type can be exported by giving its own spec; the two built in are job runs and
cluster events.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from opslake.functions.epoch import utc_day

RAW = "_raw_data"
WS_NAME = "_workspace_name"
WS_URL = "_workspace_url"
RESERVED = (RAW, WS_NAME, WS_URL)

# Hidden bookkeeping columns of a stored table: the arrival that wrote a row (NULL for rows
# that came from before the exporter kept arrivals) and the storage partition.
ARRIVAL = ("_fetched_at", "_request_no", "_pos")
CONTENT = "_content"  # hash of a row's visible columns
PART = "_part"
JSON = "_json"  # the raw record once more, as a VARIANT that Parquet splits into a column for each field
NO_PERIOD = "none"


@dataclass(frozen=True)
class RecordSpec:
    """Promoted fields, key columns and the time column that picks a row's storage partition."""

    name: str
    promoted: StructType
    keys: tuple[str, ...]
    time_column: str
    period_format: str = "yyyy-MM"
    extra: tuple[StructField, ...] = field(default_factory=tuple)
    # Key columns that order rows inside each partition's files. A batch's key lookup then
    # reads only the row groups whose min/max statistics overlap the batch's range of them.
    sort_keys: tuple[str, ...] = ()
    # Each period is split by workspace into so many buckets (0: not at all), so that writing one
    # workspace's records leaves the files of most others alone.
    buckets: int = 0

    def __post_init__(self) -> None:
        clash = [f.name for f in self.promoted.fields if f.name in RESERVED]
        if clash:
            raise ValueError(f"{self.name}: promoted fields may not use reserved names {clash}")
        if not set(self.sort_keys) <= set(self.keys):
            raise ValueError(f"{self.name}: sort keys must be key columns")

    @property
    def schema(self) -> StructType:
        """The stored table's visible columns, in order."""
        return StructType(
            list(self.promoted.fields)
            + [StructField(n, StringType()) for n in RESERVED]
            + list(self.extra)
        )

    @property
    def partition_follows_key(self) -> bool:
        """True when the time column is part of the key, so a key can never change partition."""
        return self.time_column in self.keys

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def integer_fields(self) -> list[str]:
        return [f.name for f in self.promoted.fields if isinstance(f.dataType, LongType)]

    @property
    def text_fields(self) -> list[str]:
        return [f.name for f in self.promoted.fields if isinstance(f.dataType, StringType)]

    def widened(self, names: list[str]) -> "RecordSpec":
        """The same spec with extra text columns appended after the standard ones."""
        have = set(self.columns)
        add = tuple(StructField(n, StringType()) for n in names if n not in have)
        return RecordSpec(self.name, self.promoted, self.keys, self.time_column,
                          self.period_format, self.extra + add, self.sort_keys, self.buckets)

    def period(self, time_col: Column | None = None) -> Column:
        """Storage partition of a row: the UTC period of its time column, and its workspace's bucket."""
        t = F.col(self.time_column) if time_col is None else time_col
        period = F.when(t.isNull() | (t < 0), F.lit(NO_PERIOD)).otherwise(
            F.date_format(utc_day(t), self.period_format)
        )
        if not self.buckets:
            return period
        return F.concat_ws(".", period, F.pmod(F.xxhash64(WS_URL), F.lit(self.buckets)).cast("string"))


def _longs(*names: str) -> list[StructField]:
    return [StructField(n, LongType()) for n in names]


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# Job runs: promoted fields in stored order, keyed by job, run and workspace.
JOB_RUNS = RecordSpec(
    name="job_runs",
    promoted=StructType(
        _longs("job_id", "run_id")
        + _strings("creator_user_name")
        + _longs("start_time", "setup_duration", "cleanup_duration", "end_time", "run_duration")
        + _strings("trigger", "run_name", "run_page_url", "attempt_number")
    ),
    keys=("job_id", "run_id", WS_URL),
    time_column="start_time",
    period_format="yyyy-MM",
    sort_keys=("run_id", "job_id"),
    buckets=32,
)

# Cluster events: keyed by time, type, cluster and workspace; partitioned by UTC day.
CLUSTER_EVENTS = RecordSpec(
    name="cluster_events",
    promoted=StructType(_longs("timestamp") + _strings("type", "cluster_id")),
    keys=("timestamp", "type", "cluster_id", WS_URL),
    time_column="timestamp",
    period_format="yyyy-MM-dd",
    sort_keys=("timestamp", "cluster_id"),
)

# Source values that a jobs-only event export accepts, spelled as the service reports them.
JOB_CLUSTER_SOURCES = ("JOB", "SQL", "MODELS", "PIPELINE", "PIPELINE_MAINTAINANCE")
