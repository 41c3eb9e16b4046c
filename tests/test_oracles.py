"""Each query with a DuckDB statement returns the same rows at sf0.01 and on the odd tables."""

import pytest

from opslake.plans import queries
from opslake.plans.oracles import ORACLES

from compare import assert_same


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_duckdb(spark, request, name, which):
    base = request.getfixturevalue(which)
    df = getattr(queries, name)(spark, base)
    assert_same(df, base, ORACLES[name])


def test_hourly_counts_statement_matches_batch_counts(spark, sf001):
    from pyspark.sql import functions as F

    from opslake.functions.epoch import hour_start
    from opslake.plans.oracles import HOURLY_EVENT_COUNTS_SQL

    ev = queries.export_all_cluster_events(spark, sf001).where(F.col("timestamp").isNotNull())
    counts = ev.groupBy(hour_start("timestamp").alias("window_start"), "type").agg(F.count(F.lit(1)).alias("n_events"))
    assert_same(counts, sf001, HOURLY_EVENT_COUNTS_SQL)
