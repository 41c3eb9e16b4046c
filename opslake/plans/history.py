"""Write history of the job-runs table, computed declaratively from landed loads.

Loads are applied in order of ``started_at`` (ties by ``load_id``). Because every load
replaces whole rows by key, the table before a load is known without replaying files: a key
was present if it is in the prior table or arrived in an earlier load. That gives the audit
counts, the change feed, the version history and point-in-time states as ordinary joins and
aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opslake.operators.keys import latest_per_key
from opslake.operators.scalars import with_totals
from opslake.operators.sweep import _nullsafe_join, day_bucket, row_numbers, with_previous
from opslake.plans.replay import runs_after_loads
from opslake.specs import JOB_RUNS, RAW

KEY = list(JOB_RUNS.keys)


def load_order(loads: DataFrame) -> DataFrame:
    """job_runs loads numbered 1.. in application order (a window over the small loads table)."""
    w = Window.orderBy("started_at", "load_id")
    return loads.where(F.col("kind") == "job_runs").select("load_id", "started_at") \
        .withColumn("ord", F.row_number().over(w))


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def load_audit(loads: DataFrame, prior: DataFrame, records: DataFrame, rejected: DataFrame,
               accepted: DataFrame) -> DataFrame:
    """One row per job_runs load: received, rejected, distinct keys, inserted, updated, rows after.

    ``prior`` is the table before the loads.
    """
    stored = prior.groupBy(*KEY).agg(F.count(F.lit(1)).alias("m"))
    return applied_loads(loads, stored, prior.agg(F.count(F.lit(1)).alias("n_prior")), records, rejected, accepted)


def applied_loads(loads: DataFrame, stored: DataFrame, n_prior: DataFrame, records: DataFrame, rejected: DataFrame,
                  accepted: DataFrame) -> DataFrame:
    """The rows of ``load_audit`` from the number of stored rows and, for the keys that arrived, how
    many rows each had (``stored``: the key columns and ``m``)."""
    order = load_order(loads)
    received = records.groupBy("load_id").agg(F.count(F.lit(1)).alias("received"))
    rej = rejected.groupBy("load_id").agg(F.count(F.lit(1)).alias("rejected"))
    lk = accepted.select("load_id", *KEY).distinct().join(order.select("load_id", "ord"), "load_id")
    first = lk.groupBy(*KEY).agg(F.min("ord").alias("first_ord"))
    x = _nullsafe_join(_nullsafe_join(lk, first, KEY, "left"), stored, KEY, "left")
    is_first = F.col("ord") == F.col("first_ord")
    per = x.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.when(is_first & F.col("m").isNull(), 1)).alias("inserted"),
        # Rows removed when a key stored several times collapses to one.
        F.coalesce(F.sum(F.when(is_first & F.col("m").isNotNull(), F.col("m") - 1)), F.lit(0)).alias("collapsed"),
    )
    a = order.join(received, "load_id", "left").join(rej, "load_id", "left").join(per, "load_id", "left") \
        .transform(lambda d: with_totals(d, n_prior))
    a = a.select("load_id", "ord", "n_prior", *[_zero(c).alias(c) for c in ("received", "rejected", "distinct_keys",
                                                                         "inserted", "collapsed")])
    w = Window.orderBy("ord").rowsBetween(Window.unboundedPreceding, 0)
    a = a.withColumn("rows_after", F.col("n_prior") + F.sum(F.col("inserted") - F.col("collapsed")).over(w))
    return a.select("load_id", F.lit("UPSERT").alias("operation"), "received", "rejected", "distinct_keys",
                    "inserted", (F.col("distinct_keys") - F.col("inserted")).alias("updated"),
                    F.col("rows_after").cast("long"))


def run_change_feed(loads: DataFrame, prior: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per load and key: insert, update or same, with the changed non-raw columns sorted by name."""
    order = load_order(loads)
    cols = [c for c in JOB_RUNS.columns if c != RAW]
    per_load = latest_per_key(accepted.join(order.select("load_id", "ord"), "load_id"), ["load_id"] + KEY)
    w = Window.partitionBy(*KEY).orderBy("ord")
    prev = per_load.select("load_id", "ord", *KEY, *[F.col(c) for c in cols if c not in KEY],
                           *[F.lag(F.col(c)).over(w).alias("p_" + c) for c in cols if c not in KEY],
                           F.lag("ord").over(w).alias("p_ord"))
    # A key stored several times with different values is compared with its least row.
    q = [c for c in cols if c not in KEY]
    pr = prior.groupBy(*KEY).agg(F.min(F.struct(*q)).alias("__q")) \
        .select(*KEY, *[F.col("__q")[c].alias("q_" + c) for c in q])
    pr = pr.withColumn("in_prior", F.lit(True))
    x = _nullsafe_join(prev, pr, KEY, "left")
    has_prev = F.col("p_ord").isNotNull()
    before = {c: (F.when(has_prev, F.col("p_" + c)).otherwise(F.col("q_" + c)) if c not in KEY else F.col(c))
              for c in cols}
    present = has_prev | F.col("in_prior").isNotNull()
    diffs = [F.when(~F.col(c).eqNullSafe(before[c]), F.lit(c)) for c in sorted(cols)]
    changed = F.array_compact(F.array(*diffs))
    change = F.when(~present, F.lit("insert")).when(F.size(changed) == 0, F.lit("same")).otherwise(F.lit("update"))
    return x.select("load_id", *KEY, change.alias("change"),
                    F.when(change == "update", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"))


def runs_table_as_of(loads: DataFrame, prior: DataFrame, accepted: DataFrame, cut) -> DataFrame:
    """The job-runs table after applying only loads that started before ``cut``."""
    before = loads.where((F.col("kind") == "job_runs") & (F.col("started_at") < F.lit(cut))).select("load_id")
    return runs_after_loads(prior, accepted.join(before, "load_id", "left_semi"))


def finish_detection_lag(accepted: DataFrame) -> DataFrame:
    """Per run key: the first record seen finished, its lag after the run ended, and if it was seen running."""
    order = ["fetched_at", "request_no", "pos"]
    fin = F.col("end_time") > 0
    a = accepted.select(*KEY, *order, "end_time")
    first_fin = a.where(fin).groupBy(*KEY).agg(F.min_by(F.struct("end_time", *order), F.struct(*order)).alias("f"))
    x = _nullsafe_join(a, first_fin, KEY, "inner")
    earlier = F.struct(*order) < F.struct(*[F.col("f")[c] for c in order])
    g = x.groupBy(*KEY).agg(
        F.first("f").alias("f"),
        F.max(earlier & (F.coalesce("end_time", F.lit(0)) == 0)).alias("seen_unfinished"),
    )
    return g.select(*KEY, F.col("f.end_time").alias("end_time"), F.col("f.fetched_at").alias("first_seen"),
                    (F.unix_millis(F.col("f.fetched_at")) - F.col("f.end_time")).alias("lag_ms"),
                    F.coalesce("seen_unfinished", F.lit(False)).alias("seen_unfinished"))


def run_versions_history(prior: DataFrame, accepted: DataFrame) -> DataFrame:
    """Each distinct (start_time, end_time, run_duration) version of a run with its validity interval.

    A stored row is the first version (when a key is stored several times with different
    values, the least values in column order). Records follow in arrival order and open a new
    version when a value differs, NULL equal to NULL. The comparison with the previous record
    and the version numbers are computed per (key, UTC fetch day) with a small carry between
    days, so a key holding very many records (for example a NULL key) is not one task.
    """
    vals = ["start_time", "end_time", "run_duration"]
    order = ["src", "fetched_at", "request_no", "pos"]
    p = prior.groupBy(*KEY).agg(F.min(F.struct(*vals)).alias("__v")).select(
        *KEY, *[F.col("__v")[c].alias(c) for c in vals], F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(-1).alias("request_no"), F.lit(-1).alias("pos"), F.lit(0).alias("src"))
    a = accepted.select(*KEY, *vals, "fetched_at", "request_no", "pos", F.lit(1).alias("src"))
    u = p.unionByName(a).withColumn("__present", F.lit(True))
    bucket = F.when(F.col("src") == 0, F.lit(-1)).otherwise(day_bucket(F.unix_millis("fetched_at")))
    x = with_previous(u, KEY, order, vals + ["__present"], bucket)
    same = F.col("prev___present").isNotNull() & F.struct(*[F.col("prev_" + c) for c in vals]).eqNullSafe(
        F.struct(*vals))
    v = x.where(~same).select(*KEY, *vals, *order)
    v = row_numbers(v, KEY, order, F.when(F.col("src") == 0, F.lit(-1)).otherwise(
        day_bucket(F.unix_millis("fetched_at"))), "version")
    nxt = v.select(*KEY, (F.col("version") - 1).alias("version"), F.col("fetched_at").alias("valid_to"))
    out = _nullsafe_join(v, nxt, KEY + ["version"], "left")
    return out.select(*KEY, F.col("version").cast("int"), F.col("fetched_at").alias("valid_from"), "valid_to", *vals)