"""Answers that must not depend on which query was built before."""

import datetime as dt

from opslake.operators.clusters import cluster_dimension, eligible_clusters

SETTING = "spark.sql.variant.allowDuplicateKeys"


def test_lookup_bodies_that_repeat_a_key(spark):
    """A made-up lookup whose body names its source twice counts with the last one, in any session."""
    day = dt.datetime(2026, 5, 1)
    loads = spark.createDataFrame([("l", "cluster_events", "https://w", day, True, ["c"])],
                                  "load_id string, kind string, host string, started_at timestamp, jobs_only boolean, cluster_ids array<string>")
    lookups = spark.createDataFrame([("l", "c", 0, day, 200, '{"cluster_source":"UI","cluster_source":"JOB"}')],
                                    "load_id string, cluster_id string, request_no int, fetched_at timestamp, status_code int, body string")
    for setting in ("false", "true"):
        spark.conf.set(SETTING, setting)
        assert eligible_clusters(loads, lookups).first()["cluster_source"] == "JOB"
        spark.conf.set(SETTING, setting)
        assert cluster_dimension(lookups, loads).first()["cluster_source"] == "JOB"
