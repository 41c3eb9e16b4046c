"""Fetchers against a made-up API inside the tasks: tokens, pages, retries, errors and times."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from opslake.operators.pages import run_records_v
from opslake.sources import rest
from opslake.sources.rest import RetryPolicy, fetch_cluster_events, fetch_run_pages, incomplete_lists

QUICK = RetryPolicy(retries=2, backoff_s=0)
TOKENS = {"https://a": "TOKEN_A", "https://b": "TOKEN_B"}


@pytest.fixture
def loads(spark):
    rows = [(w, k, f"https://{w[0]}/", dt.datetime(2026, 5, 1), 7, ids) for w, k, ids in (
        ("a", "job_runs", None), ("b", "job_runs", None), ("a-events", "cluster_events", [f"c{i}" for i in range(3000)]))]
    return spark.createDataFrame(rows, "load_id string, kind string, host string, started_at timestamp, last_n_days int, cluster_ids array<string>") \
        .withColumn("workspace_name", F.lit("w"))


@pytest.fixture
def api(spark, monkeypatch):
    """The made-up API, and made-up tokens in the environment of the tasks."""
    for name, token in (("TOKEN_A", "made-up-a"), ("TOKEN_B", "made-up-b")):
        monkeypatch.setitem(spark.sparkContext.environment, name, token)

    def answer(method, url, params, body, headers, context):
        """Two pages for each list. Each host takes its own token; b loses its connection on page two."""
        import json
        host = url.split("/")[2]
        if headers != {"Authorization": f"Bearer made-up-{host}"}:
            return 401, "{}"
        if method == "POST":
            more = {} if "at" in body else {"next_page": {"cluster_id": body["cluster_id"], "at": 1}}
            return 200, json.dumps({"events": [], **more})
        if host == "b" and params["offset"]:
            raise ConnectionError("made up for the test")
        return 200, '{"runs":[{"run_id":%d,"run_id":7}],"has_more":%s}' % (params["offset"], "false" if params["offset"] else "true")

    return answer


def test_run_lists(spark, loads, api):
    before = dt.datetime.now(dt.timezone.utc).timestamp()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        pages = fetch_run_pages(loads, api, QUICK, TOKENS).withColumn("at", F.unix_micros("fetched_at") / 1e6).checkpoint()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    found = sorted((r.load_id, r.request_no, r.status_code) for r in pages.collect())
    assert found == [("a", 0, 200), ("a", 1, 200), ("b", 0, 200), ("b", 1, 0), ("b", 2, 0), ("b", 3, 0)]
    assert all(before - 1 < r["at"] < before + 600 for r in pages.collect())
    assert [r.load_id for r in incomplete_lists(pages, "load_id").collect()] == ["b"]
    assert run_records_v(pages, loads).count() == 3  # although its objects repeat a key


def test_a_workspace_without_token_fails(loads, api):
    with pytest.raises(Exception, match="no token variable"):
        fetch_run_pages(loads, api, QUICK, {"https://a": "TOKEN_A"}).collect()


def test_events_of_many_clusters(loads, api):
    eligible = loads.where("kind = 'cluster_events'").select("load_id", F.explode("cluster_ids").alias("cluster_id"), F.lit(True).alias("eligible"))
    pages = fetch_cluster_events(eligible, loads, api, QUICK, TOKENS)
    assert {tuple(r) for r in pages.groupBy("request_no", "status_code").count().collect()} == {(0, 200, 3000), (1, 200, 3000)}


def test_waits_as_long_as_the_service_asks():
    policy = RetryPolicy(backoff_s=1)
    assert [policy.wait_s(2, h) for h in ("7", " 0 ", None, "soon", "")] == [7, 0, 4, 4, 4]
    later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(seconds=90)
    assert 80 < policy.wait_s(0, later.strftime("%a, %d %b %Y %H:%M:%S GMT")) <= 90
    assert policy.wait_s(0, "Thu, 01 Jan 2026 00:00:00 GMT") == 0


def test_small_event_pages_leave_a_task_together():
    clusters = pd.DataFrame({"load_id": "l", "url": "https://a", "cluster_id": [f"c{i}" for i in range(2000)]})
    fetch = rest._events_fetcher(lambda *request: (200, '{"events":[]}'), QUICK, None)
    assert [len(pages) for pages in fetch(iter([clusters]))] == [2000]


def test_run_pages_leave_a_task_in_bounded_batches():
    def answer(method, url, params, body, headers, context):
        return 200, '{"has_more":%s,"runs":[]%s}' % ("true" if params["offset"] < 975 else "false", " " * 1_000_000)

    load = pd.DataFrame({"load_id": ["l"], "url": "https://a", "last_n_days": 7, "started_ms": 0})
    pages = list(rest._runs_fetcher(answer, QUICK, None)(iter([load])))
    assert [len(p) for p in pages] == [4] * 10
    assert pd.concat(pages)["request_no"].tolist() == list(range(40))


def test_lookups_leave_a_task_in_bounded_batches():
    clusters = pd.DataFrame({"load_id": "l", "url": "https://a", "cluster_id": [f"c{i}" for i in range(1000)], "slot": range(1000)})
    found = list(rest._lookup_fetcher(lambda *request: (200, "x" * 10_000), QUICK, None, 3)(iter([clusters])))
    assert [len(f) for f in found] == [400, 400, 200]
    assert pd.concat(found)["request_no"].tolist() == list(range(0, 3000, 3))
