"""Ordered operations per group that stay parallel when one group is huge.

One cluster or one job can hold a large share of all rows, so a window partitioned by the
group alone would put that share into a single task. These operators split every group into
time buckets (a UTC day by default): windows run per (group, bucket), and a small per-bucket
summary, ordered per group, carries state across bucket boundaries. Work per task is then
bounded by a bucket, not by a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opslake.functions.epoch import DAY_MS


def day_bucket(ms: Column | str) -> Column:
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.floor(c / F.lit(DAY_MS))


def _nullsafe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    r = right
    for c in cols:
        r = r.withColumnRenamed(c, "__j_" + c)
    cond = None
    for c in cols:
        e = F.col(c).eqNullSafe(F.col("__j_" + c))
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*["__j_" + c for c in cols])


def row_numbers(df: DataFrame, group: Sequence[str], order: Sequence[str], bucket: Column,
                name: str = "row_no") -> DataFrame:
    """Add ``name``, the 1-based position of each row within its group in ``order``.

    Rows are numbered per (group, bucket) and shifted by the row count of the group's earlier
    buckets (a partial aggregate, then a running sum over the group's buckets). ``bucket``
    must not decrease along ``order``.
    """
    g = list(group)
    b = "__bucket"
    x = df.withColumn(b, bucket)
    w = Window.partitionBy(*g, b).orderBy(*order)
    x = x.withColumn(name, F.row_number().over(w))
    sizes = df.withColumn(b, bucket).groupBy(*g, b).agg(F.count(F.lit(1)).alias("__size"))
    wb = Window.partitionBy(*g).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("__before", F.coalesce(F.sum("__size").over(wb), F.lit(0))).drop("__size")
    x = _nullsafe_join(x, sizes, g + [b], "left")
    return x.withColumn(name, F.col(name) + F.col("__before")).drop(b, "__before")


def with_previous(df: DataFrame, group: Sequence[str], order: Sequence[str], carry: Sequence[str],
                  bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each carried column: its value on the previous row of the group.

    Rows are ordered by ``order`` within ``group``; ``bucket`` must not decrease along that
    order (for example the day of the first order column). The first row of a group gets NULLs.
    """
    g = list(group)
    b = "__bucket"
    x = df.withColumn(b, bucket)
    w = Window.partitionBy(*g, b).orderBy(*order)
    for c in carry:
        x = x.withColumn(prefix + c, F.lag(c).over(w))
    x = x.withColumn("__first", F.row_number().over(w) == 1)
    # Last row of each bucket, as a partial aggregate, then the previous non-empty bucket's last row.
    last = x.groupBy(*g, b).agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("__last")
    )
    wb = Window.partitionBy(*g).orderBy(b)
    last = last.withColumn("__prev_last", F.lag("__last").over(wb)).drop("__last")
    x = _nullsafe_join(x, last, g + [b], "left")
    for c in carry:
        x = x.withColumn(prefix + c, F.when(F.col("__first"), F.col("__prev_last")[c]).otherwise(F.col(prefix + c)))
    return x.drop(b, "__first", "__prev_last")


def running_count_at(events: DataFrame, queries: DataFrame, group: Sequence[str], ts: str,
                     counters: dict[str, Column]) -> DataFrame:
    """For each query row, counters over events of its group at or before its position.

    ``queries`` share the ``group`` columns and ``ts`` with ``events`` and carry ``__qkind``:
    0 counts events strictly before ``ts``, 2 counts events at or before it. Each counter is a
    0/1 column evaluated on events. Returns the query rows plus one column per counter.
    """
    g = list(group)
    qcols = [c for c in queries.columns if c != "__qkind"]
    qtype = queries.select(F.struct(*qcols).alias("q")).schema["q"].dataType
    ev = events.select(*g, F.col(ts).alias("__ts"), F.lit(1).alias("__qkind"),
                       *[c.cast("long").alias(n) for n, c in counters.items()],
                       F.lit(None).cast(qtype).alias("__q"))
    qq = queries.select(*g, F.col(ts).alias("__ts"), "__qkind",
                        *[F.lit(0).cast("long").alias(n) for n in counters], F.struct(*qcols).alias("__q"))
    u = ev.unionByName(qq).withColumn("__bucket", day_bucket("__ts"))
    w = Window.partitionBy(*g, "__bucket").orderBy("__ts", "__qkind").rowsBetween(Window.unboundedPreceding, 0)
    for n in counters:
        u = u.withColumn("__in_" + n, F.sum(n).over(w))
    totals = u.groupBy(*g, "__bucket").agg(*[F.sum(n).alias("__tot_" + n) for n in counters])
    wb = Window.partitionBy(*g).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    for n in counters:
        totals = totals.withColumn("__before_" + n, F.coalesce(F.sum("__tot_" + n).over(wb), F.lit(0)))
    hits = _nullsafe_join(u.where(F.col("__q").isNotNull()), totals.drop(*["__tot_" + n for n in counters]),
                          g + ["__bucket"], "left")
    return hits.select(*[F.col("__q")[c].alias(c) for c in qcols],
                       *[(F.col("__in_" + n) + F.col("__before_" + n)).alias(n) for n in counters])


def last_at_or_before(events: DataFrame, queries: DataFrame, group: Sequence[str], ts: str,
                      tie: str, payload: Sequence[str]) -> DataFrame:
    """As-of join: for each query, the event of its group with the greatest (ts, tie) where ts <= query ts.

    Returns the query rows plus the payload columns (NULL when no event qualifies).
    """
    g = list(group)
    qcols = list(queries.columns)
    ev = events.select(*g, F.col(ts).alias("__ts"), F.col(tie).alias("__tie"), F.struct(*payload).alias("__ev")) \
        .withColumn("__bucket", day_bucket("__ts"))
    ev_type = ev.schema["__ev"].dataType
    tie_type = ev.schema["__tie"].dataType
    qq = queries.select(*g, F.col(ts).alias("__ts"), F.struct(*qcols).alias("__q")) \
        .withColumn("__bucket", day_bucket("__ts"))
    q_type = qq.schema["__q"].dataType

    # Within a bucket: the last event ordered before the query (events at the same ts first).
    u = ev.select(*g, "__bucket", "__ts", F.lit(0).alias("__kind"), "__tie", "__ev",
                  F.lit(None).cast(q_type).alias("__q")).unionByName(
        qq.select(*g, "__bucket", "__ts", F.lit(1).alias("__kind"), F.lit(None).cast(tie_type).alias("__tie"),
                  F.lit(None).cast(ev_type).alias("__ev"), "__q"))
    w = Window.partitionBy(*g, "__bucket").orderBy("__ts", "__kind", F.col("__tie").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    seen = u.withColumn("__seen", F.last("__ev", ignorenulls=True).over(w)).where(F.col("__q").isNotNull())

    # Across buckets: the last event of the latest earlier bucket that has events.
    blast = ev.groupBy(*g, "__bucket").agg(F.max_by("__ev", F.struct("__ts", "__tie")).alias("__blast"))
    marks = blast.select(*g, "__bucket", F.lit(1).alias("__k"), "__blast").unionByName(
        qq.select(*g, "__bucket").distinct().select(*g, "__bucket", F.lit(0).alias("__k"),
                                                    F.lit(None).cast(ev_type).alias("__blast")))
    wm = Window.partitionBy(*g).orderBy("__bucket", "__k").rowsBetween(Window.unboundedPreceding, -1)
    carry = marks.withColumn("__carry", F.last("__blast", ignorenulls=True).over(wm)) \
        .where(F.col("__k") == 0).select(*g, "__bucket", "__carry")

    hits = _nullsafe_join(seen, carry, g + ["__bucket"], "left") \
        .withColumn("__found", F.coalesce("__seen", "__carry"))
    return hits.select(*[F.col("__q")[c].alias(c) for c in qcols], *[F.col("__found")[p].alias(p) for p in payload])
