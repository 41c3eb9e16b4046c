"""A keyed table on plain Parquet with last-writer-wins upserts.

Layout: ``<path>/_part=<period>/part-*.parquet``. ``_part`` is the UTC period of the spec's
time column (a month for runs, a day for events) and is hidden from readers. Each row also
keeps its arrival ``(_fetched_at, _request_no, _pos)``; rows imported from an older table have
no arrival and lose to any landed record.

Upsert of a batch of records:

1. Keep the last arrival per key in the batch and materialise it with ``checkpoint()``.
2. Look its keys up in the stored table (a column-pruned scan of key, arrival and partition
   columns, semi-joined to the batch keys). A key that exists keeps the partition it was first
   written to, so a changed time never leaves a second copy behind. When the time column is
   part of the key (events), a key cannot move, and only the batch's own partitions are read.
   Files are written sorted by the spec's sort keys (run id for runs, which grows with time),
   and the scan carries the batch's range of each sort key as a pushed filter, so Parquet
   skips row groups whose statistics lie outside it (old months for a recent batch). A small
   batch gives the values themselves, which each row group's Bloom filter is asked for, so old and
   new runs in one batch don't make it read all runs between them.
3. A batch row wins when its key is new, or when its arrival is later than the stored one and its
   content differs. Replaying a batch therefore changes nothing, and the final table does not
   depend on batch order. Of a row that arrives again unchanged, only key and arrival are added to
   the hidden folder ``_refetched``, which the lookup in step 2 also reads, so an older version
   that lands later still loses. Fetching a whole history again thus rewrites no stored file.
4. Only partitions that receive a winner are rewritten: their stored rows minus the winning
   keys, plus the winners, written with dynamic partition overwrite. Other partitions keep
   their files. Writes use a rebalance on the partition column rather than a hash repartition,
   so adaptive execution splits a hot period over several tasks (and files) and packs small
   periods together instead of sending each period to exactly one task.

Every file also has the raw record as a VARIANT, which Parquet splits into a column for each field.
``read(parsed=True)`` shows it, and queries that name some fields of it read nothing else. It is made
from the text as files are written, so no shuffle carries it.

Beside the data lies the small file ``_table``: the columns that were added to the standard ones
and the number of rows. Opening a table reads that file alone, and an upsert lists only the
partitions that can hold its keys, so neither gets slower with the number of stored files.

The rewrite is not atomic across partitions and allows one writer at a time. Landed pages
are kept, so a table can always be rebuilt by replaying them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType, VariantType

from opslake.functions.jsonv import allow_repeated_keys, parse_object
from opslake.operators.keys import key_frame, latest_per_key, nullsafe_on
from opslake.specs import ARRIVAL, CONTENT, JSON, PART, RAW, RecordSpec
from opslake.tables import fs

# Batches up to this many keys are broadcast to the stored-table scan; larger ones shuffle.
# A key is two longs and a workspace url (well under 100 bytes), so the broadcast stays below
# about 50 MB.
BROADCAST_KEYS = 500_000
# Batches up to this many keys are looked up by value; longer lists would slow down planning.
LISTED_KEYS = 1000
# compact() rewrites a partition holding at least this many files whose mean file size is below
# half the advisory size, so a large partition already split into full-size files is left alone.
COMPACT_MIN_FILES = 2
DEFAULT_TARGET_FILE_BYTES = 64 * 1024 * 1024
#: Ranges of time that compaction makes up strips from.
TIME_CUTS = 64

ARRIVAL_FIELDS = [
    StructField(ARRIVAL[0], TimestampType()),
    StructField(ARRIVAL[1], IntegerType()),
    StructField(ARRIVAL[2], IntegerType()),
]


def arrival_key(prefix: str = ""):
    """A comparable arrival: missing arrivals sort before every landed one."""
    return F.struct(
        F.coalesce(F.unix_micros(F.col(prefix + ARRIVAL[0])), F.lit(-1)).alias("t"),
        F.coalesce(F.col(prefix + ARRIVAL[1]), F.lit(-1)).alias("r"),
        F.coalesce(F.col(prefix + ARRIVAL[2]), F.lit(-1)).alias("p"),
    )


@dataclass
class UpsertResult:
    received: int = 0
    distinct_keys: int = 0
    inserted: int = 0
    updated: int = 0
    unchanged: int = 0
    #: Partitions that were written.
    partitions: list[str] = field(default_factory=list)
    #: Keys of the batch that were stored before, with how many rows each of them had.
    stored_keys: DataFrame | None = None


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, spec: RecordSpec):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        fs.checkpoint_root(spark)
        self._record = self._read_record() if self.exists() else {"added": [], "rows": 0, "parsed": True}
        self.spec = spec.widened(self._record["added"])

    # ----------------------------------------------------------------- schema and reads
    @property
    def stored_schema(self) -> StructType:
        hidden = [StructField(CONTENT, LongType()), StructField(PART, StringType())]
        return StructType(list(self.spec.schema.fields) + ARRIVAL_FIELDS + hidden)

    def _read_record(self) -> dict:
        """What ``_table`` says: text columns that writes added, and the number of rows if it is known.

        A table without that file, from before there was one, is looked through once.
        """
        text = fs.read_text(self.spark, f"{self.path}/_table")
        if text:
            return json.loads(text)
        stored = self.spark.read.schema(self.stored_schema).parquet(self.path)
        found = [] if stored.isEmpty() else self.spark.read.option("mergeSchema", "true").parquet(self.path).columns
        self._record = {"added": [c for c in found if c not in (*self.spec.columns, *ARRIVAL, CONTENT, PART, JSON)], "rows": None}
        self._write_record(None)
        return self._record

    def _write_record(self, rows: int | None) -> None:
        added = [f.name for f in self.spec.extra]
        self._record |= {"added": [*self._record["added"], *[n for n in added if n not in self._record["added"]]], "rows": rows}
        fs.write_text(self.spark, f"{self.path}/_table", json.dumps(self._record))

    def row_count(self) -> int:
        """Number of rows; they are counted only if an earlier write broke off."""
        if self._record["rows"] is None:
            self._write_record(self.read().count())
        return self._record["rows"]

    def exists(self) -> bool:
        return fs.exists(self.spark, self.path)

    def read_stored(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """All stored columns, hidden ones included, of all or some partitions; no others are listed."""
        return self._read_partitions(self.path, self.stored_schema, partitions)

    def _read_partitions(self, path: str, schema: StructType, partitions: Sequence[str] | None) -> DataFrame:
        if partitions is not None and not partitions:
            return self.spark.createDataFrame([], schema)
        folders = [path] if partitions is None else [f"{path}/{PART}={p}" for p in partitions]
        return self.spark.read.schema(schema).option("basePath", path).parquet(*folders)

    def read(self, parsed: bool = False) -> DataFrame:
        """The table as users see it: the spec's columns only.

        With ``parsed``, ``_json`` follows, the raw record as a VARIANT. In a table from before
        that column was stored, it is parsed from the text.
        """
        if not parsed:
            return self.read_stored().select(*self.spec.columns)
        if not self._record.get("parsed"):
            return self.with_json(self.read())
        stored = StructType([*self.stored_schema.fields, StructField(JSON, VariantType())])
        return self._read_partitions(self.path, stored, None).select(*self.spec.columns, JSON)

    def with_json(self, rows: DataFrame) -> DataFrame:
        """``rows`` with their raw record as the VARIANT ``_json``, if they have it as text."""
        return allow_repeated_keys(rows).withColumn(JSON, parse_object(RAW)) if RAW in rows.columns else rows

    def _content(self):
        """Hash of the visible columns; NULL in an added column leaves it as it was."""
        return F.xxhash64(*self.spec.columns)

    # ----------------------------------------------------------------- create and import
    def _to_stored(self, df: DataFrame, with_arrival: bool) -> DataFrame:
        out = df
        for f in self.spec.schema.fields:
            if f.name not in out.columns:
                out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
        if not with_arrival:
            for f in ARRIVAL_FIELDS:
                out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
        if PART not in out.columns:
            out = out.withColumn(PART, self.spec.period())
        out = out.withColumn(CONTENT, self._content())
        return out.select(*[F.col(f.name).cast(f.dataType) for f in self.stored_schema.fields])

    def create_if_absent(self, initial: DataFrame | None = None) -> bool:
        """Write the table (empty, or with ``initial`` rows) unless the path already holds one."""
        if self.exists():
            return False
        src = initial if initial is not None else self.spark.createDataFrame([], self.spec.schema)
        (
            self.with_json(self._ordered(self._to_stored(src, with_arrival=False).hint("rebalance", PART)))
            .write.mode("errorifexists")
            .options(**self._bloom_filters)
            .partitionBy(PART)
            .parquet(self.path)
        )
        self._write_record(0 if initial is None else None)
        return True

    def widen(self, names: Sequence[str]) -> "KeyedTable":
        """The same table with extra text columns; files written before read them as NULL."""
        return KeyedTable(self.spark, self.path, self.spec.widened(list(names)))

    # ----------------------------------------------------------------- upsert
    def _write_partitions(self, df: DataFrame, path: str | None = None) -> None:
        self._write_files(self._ordered(df.hint("rebalance", PART)), path)

    def _write_files(self, df: DataFrame, path: str | None = None) -> None:
        """Replace the partitions that ``df`` has rows of; each Spark partition and its order become files."""
        (
            self.with_json(df)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**self._bloom_filters)
            .partitionBy(PART)
            .parquet(path or self.path)
        )

    @property
    def _refetched_path(self) -> str:
        return f"{self.path}/_refetched"

    def _refetched(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Keys and arrivals of rows that came again unchanged."""
        fields = [f for f in self.stored_schema.fields if f.name in (*self.spec.keys, *ARRIVAL, PART)]
        if partitions is None and not fs.exists(self.spark, self._refetched_path):
            partitions = []
        return self._read_partitions(self._refetched_path, StructType(fields), partitions)

    def _ordered(self, df: DataFrame) -> DataFrame:
        """Rows of each written file in partition, then sort-key order (tight row-group stats)."""
        return df.sortWithinPartitions(PART, *self.spec.sort_keys) if self.spec.sort_keys else df

    @property
    def _bloom_filters(self) -> dict[str, str]:
        """Writer options: each row group says which sort keys it may hold, in a few bytes a key.

        So few wrong guesses are allowed that a list of ``LISTED_KEYS`` still skips nine groups in ten.
        """
        settings = {"parquet.bloom.filter.adaptive.enabled": "true"}
        for c in self.spec.sort_keys:
            settings |= {f"parquet.bloom.filter.enabled#{c}": "true", f"parquet.bloom.filter.fpp#{c}": "0.0001"}
        return settings

    def _on_curve(self, rows: DataFrame, files: dict[str, int]) -> DataFrame:
        """``rows`` with ``__strip`` and ``__along``, their place on a curve that fills the plane of time and key.

        The curve runs through strips of time, up the keys in one and down in the next, so a stretch of
        it is narrow in both. A partition of n ``files`` has about the square root of n strips of equally
        many rows. The key is the first sort key beside the time; text goes by its hash, as Bloom
        filters find a value in whatever order it is stored.
        """
        time = self.spec.time_column
        key = next(c for c in (*self.spec.sort_keys, *self.spec.keys) if c != time)
        number = F.col(key) if isinstance(self.spec.schema[key].dataType, LongType) else F.xxhash64(key)
        strips = self.spark.createDataFrame([(p, round(n**0.5)) for p, n in files.items()], f"{PART} string, __strips int")
        cuts = rows.groupBy(PART).agg(F.percentile_approx(time, [i / TIME_CUTS for i in range(1, TIME_CUTS)]).alias("__cuts")).join(strips, PART)
        cell = F.greatest(F.size(F.filter("__cuts", lambda cut: cut < F.col(time))), F.lit(0))
        placed = rows.join(cuts, PART).withColumn("__strip", F.floor(cell * F.col("__strips") / TIME_CUTS))
        return placed.withColumn("__along", F.when(F.col("__strip") % 2 == 0, number).otherwise(F.bitwise_not(number))).drop("__cuts", "__strips")

    def _key_range(self, stats) -> list:
        """Filters a stored row must pass to match any batch key: within the batch's range of
        each sort key, or NULL (keys compare NULL equal to NULL)."""
        return [F.col(c).isNull() | F.col(c).between(F.lit(stats["__lo_" + c]), F.lit(stats["__hi_" + c]))
                for c in self.spec.sort_keys if stats["__lo_" + c] is not None]

    def _key_values(self, batch: DataFrame) -> list:
        """The same for a small batch, by the values themselves, which the Bloom filters are asked for."""
        found = batch.agg(*[F.collect_set(c).alias(c) for c in self.spec.sort_keys]).first() if self.spec.sort_keys else {}
        return [F.col(c).isNull() | F.col(c).isin(found[c]) for c in self.spec.sort_keys if found[c]]

    def upsert(self, records: DataFrame, replace: bool = False) -> UpsertResult:
        """Merge records (spec columns plus fetched_at, request_no, pos) by key, last writer wins.

        With ``replace``, arriving keys replace stored ones even if those were fetched later.
        """
        keys = list(self.spec.keys)
        records = records.withColumns(
            {f.name: F.lit(None).cast(f.dataType) for f in self.spec.extra if f.name not in records.columns})
        seen = Observation("received")
        batch = latest_per_key(records.observe(seen, F.count(F.lit(1)).alias("n")), keys).select(
            *self.spec.columns,
            F.col("fetched_at").alias(ARRIVAL[0]),
            F.col("request_no").cast("int").alias(ARRIVAL[1]),
            F.col("pos").cast("int").alias(ARRIVAL[2]),
            self._content().alias(CONTENT),
        ).withColumn("__own_part", self.spec.period()).checkpoint()
        sk = list(self.spec.sort_keys)
        stats = batch.agg(F.count(F.lit(1)).alias("__n"), F.collect_set("__own_part").alias("__parts"),
                          *[F.min(c).alias("__lo_" + c) for c in sk], *[F.max(c).alias("__hi_" + c) for c in sk]).first()
        n_keys = stats["__n"]
        if n_keys == 0:
            return UpsertResult()
        received = int(seen.get.get("n", 0) or 0)
        small = n_keys <= BROADCAST_KEYS

        stored = self.read_stored(self._partitions_of(stats["__parts"]))
        bkeys = key_frame(batch, keys)
        bkeys = F.broadcast(bkeys) if small else bkeys

        filters = self._key_values(batch) if n_keys <= LISTED_KEYS else self._key_range(stats)

        def of_batch(rows: DataFrame) -> DataFrame:
            for f in filters:
                rows = rows.where(f)
            return rows.join(bkeys, nullsafe_on(keys), "left_semi")

        known = of_batch(stored.select(*keys, *ARRIVAL, PART, CONTENT)).withColumn("__copy", F.lit(1)).unionByName(
            of_batch(self._refetched(self._partitions_of(stats["__parts"], self._refetched_path))), allowMissingColumns=True)
        matched = known.groupBy(*keys).agg(
            F.sort_array(F.collect_set(F.when(F.col("__copy") == 1, F.col(PART)))).alias("__s_parts"),
            F.max(arrival_key()).alias("__s_arr"),
            F.sum("__copy").alias("__s_copies"), F.when(F.sum("__copy") == 1, F.max(CONTENT)).alias("__s_content"))
        m = matched.select([F.col(k).alias("__k_" + k) for k in keys] + ["__s_parts", "__s_arr", "__s_copies", "__s_content"])
        later = F.lit(True) if replace else arrival_key() > F.col("__s_arr")
        same = F.col(CONTENT).eqNullSafe(F.col("__s_content"))
        assigned = (
            batch.join(m, nullsafe_on(keys), "left")
            .withColumn("__new", F.col("__s_arr").isNull())
            .withColumn("__wins", F.col("__new") | (later & ~same))
            .withColumn("__again", ~F.col("__new") & same & (arrival_key() > F.col("__s_arr")))
            .withColumn(PART, F.coalesce(F.get("__s_parts", F.lit(0)), F.col("__own_part")))
            .checkpoint()
        )
        # The partition lists are bounded by the number of periods and buckets, not by the data. A
        # key may be stored in several partitions; all of them lose it when it is replaced.
        holders = F.array_union(F.array(PART), F.coalesce("__s_parts", F.array().cast("array<string>")))
        total = assigned.agg(
            F.count_if(F.col("__wins") & F.col("__new")).alias("ins"), F.count_if(F.col("__wins") & ~F.col("__new")).alias("upd"),
            F.count_if("__again").alias("again"), F.sum(F.when(F.col("__wins"), 1 - F.coalesce("__s_copies", F.lit(0)))).alias("more"),
            F.array_distinct(F.flatten(F.collect_set(F.when(F.col("__wins"), F.slice("__s_parts", 2, 1 << 30))))).alias("left"),
            F.collect_set(F.when(F.col("__wins"), F.col(PART))).alias("own"),
            F.array_distinct(F.flatten(F.collect_set(F.when(F.col("__wins"), holders)))).alias("touched")).first()
        result = UpsertResult(received, n_keys, total["ins"], total["upd"], n_keys - total["ins"] - total["upd"], total["touched"],
                              assigned.where(~F.col("__new")).select(*keys, F.when(F.col("__wins"), F.col("__s_copies")).otherwise(1).alias("m")))
        if total["again"]:
            again = assigned.where("__again").select(*keys, *ARRIVAL, PART)
            self._ordered(again.hint("rebalance", PART)).write.mode("append").partitionBy(PART).parquet(self._refetched_path)
        if not total["touched"]:
            return result
        winners = assigned.where("__wins")
        wkeys = key_frame(winners, keys)
        wkeys = F.broadcast(wkeys) if small else wkeys
        rows = self.row_count()
        present = set(self._partitions())
        kept = self.read_stored([p for p in total["touched"] if p in present]).join(wkeys, nullsafe_on(keys), "left_anti")
        new_rows = winners.select(*[f.name for f in self.stored_schema.fields])
        self._write_record(None)  # until the write has ended
        # Of a key stored in several partitions, all but the first lose it, perhaps as their last row.
        left = [p for p in total["left"] if p not in total["own"]]
        emptied = set(left) - {r[0] for r in kept.where(F.col(PART).isin(left)).select(PART).distinct().collect()} if left else ()
        self._write_partitions(kept.unionByName(new_rows))
        self._empty(emptied)
        self._write_record(rows + total["more"])
        return result

    def _partitions(self, path: str | None = None) -> list[str]:
        return [n.split("=", 1)[1] for n in fs.names_in(self.spark, path or self.path, f"{PART}=*")]

    def _partitions_of(self, parts: list[str], path: str | None = None) -> list[str]:
        """Stored partitions that can hold keys of a batch whose own partitions are ``parts``."""
        stored = self._partitions(path)
        if self.spec.partition_follows_key:
            return [p for p in stored if p in set(parts)]
        if self.spec.buckets:  # the period may have been another one, but the workspace never changes
            buckets = {p.rsplit(".", 1)[-1] for p in parts}
            return [p for p in stored if p.rsplit(".", 1)[-1] in buckets]
        return stored

    def rewrite(self, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace all rows by what ``change`` makes of them, hidden columns included."""
        rows = change(self.read_stored()).withColumn(CONTENT, self._content()).select(*self.stored_schema.names).checkpoint()
        counts = {r[0]: r[1] for r in rows.groupBy(PART).count().collect()}
        self._write_record(None)  # until the write has ended
        self._write_partitions(rows)
        self._empty(p for p in self._partitions() if p not in counts)
        self._write_record(sum(counts.values()))

    def _empty(self, partitions: Iterable[str]) -> None:
        """Leave no rows in partitions; writing by partition passes over those that get none."""
        for p in partitions:
            self.with_json(self.spark.createDataFrame([], self.stored_schema)).drop(PART).write.mode("overwrite").parquet(f"{self.path}/{PART}={p}")

    # ----------------------------------------------------------------- compaction
    def _files(self, partitions: Sequence[str] | None, path: str | None = None) -> dict[str, tuple[int, int]]:
        """Number and bytes of the data files of partitions, from their metadata alone, listed by Spark."""
        path = path or self.path
        stored = self._partitions(path)
        wanted = stored if partitions is None else [p for p in stored if p in set(partitions)]
        if not wanted:
            return {}
        found = self.spark.read.format("binaryFile").option("basePath", path).load([f"{path}/{PART}={p}" for p in wanted])
        part = F.regexp_extract("path", f"/{PART}=([^/]*)/[^/]*$", 1)
        return {r[0]: (r[1], r[2]) for r in found.groupBy(part).agg(F.count("*"), F.sum("length")).collect()}

    def _fragmented(self, files: dict[str, tuple[int, int]], min_files: int) -> list[str]:
        half = self._target_file_bytes() // 2
        return [p for p, (n, size) in files.items() if n >= min_files and size / n < half]

    def files_per_partition(self) -> dict[str, int]:
        """Data files of each partition."""
        return {k: n for k, (n, _) in self._files(None).items()}

    def _target_file_bytes(self) -> int:
        """The session's advisory partition size ("64MB", "67108864", ...) in bytes."""
        v = (self.spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) or "").strip().lower()
        units = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
        num = v.rstrip("kmgb")
        try:
            return int(float(num) * units[v[len(num):]])
        except (KeyError, ValueError):
            return DEFAULT_TARGET_FILE_BYTES

    def compact(self, min_files: int = COMPACT_MIN_FILES, partitions: Sequence[str] | None = None) -> tuple[int, int]:
        """Rewrite fragmented partitions, of all or of those given; rows are unchanged.

        A partition is fragmented when it holds ``min_files`` or more files and their mean size
        is below half the advisory size. A small partition becomes one file. The rows of a larger one are
        laid along a curve through time and key and cut into advisory-size files, so that a look-up by
        either skips most of them. The list of rows that came again unchanged keeps only
        the last arrival of each key. Returns how many files the partitions had before and have after.
        """
        before = self._files(partitions)
        frag = self._fragmented(before, min_files)
        files = {p: round(before[p][1] / self._target_file_bytes()) for p in frag}
        if small := [p for p in frag if files[p] < 2]:
            self._write_partitions(self.read_stored(small))
        if large := {p: n for p, n in files.items() if n >= 2}:
            curve = [PART, "__strip", "__along"]
            placed = self._on_curve(self.read_stored(list(large)), large).repartitionByRange(sum(large.values()), *curve)
            self._write_files(placed.sortWithinPartitions(*curve).drop(*curve[1:]))
        again = self._fragmented(self._files(partitions, self._refetched_path), min_files)
        if again:
            self._write_partitions(latest_per_key(self._refetched(again), [*self.spec.keys, PART], ARRIVAL), self._refetched_path)
        after = before | (self._files(frag) if frag else {})
        return sum(n for n, _ in before.values()), sum(n for n, _ in after.values())
