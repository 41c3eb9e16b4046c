"""One-call refreshes against a made-up API inside the tasks."""

import json

from opslake.plans.refresh import refresh_cluster_events, refresh_job_runs, refresh_workspaces
from opslake.sources.rest import RetryPolicy
from opslake.tables import fs

QUICK = RetryPolicy(retries=1, backoff_s=0)


def _api(spark, monkeypatch, runs_state, last_page=200):
    """Two pages of made-up runs; of the made-up clusters, 'a' is a job's, 'b' a user's and 'c' is gone."""
    monkeypatch.setitem(spark.sparkContext.environment, "MADE_UP_TOKEN", "made-up")

    def answer(method, url, params, body, headers, context):
        assert headers == {"Authorization": "Bearer made-up"}
        if url.endswith("runs/list"):
            second = params["offset"] > 0
            run = {"job_id": 1, "run_id": 20 + second, "start_time": 1772323200000, "state": {"result_state": runs_state}}
            return last_page if second else 200, json.dumps({"runs": [run], "has_more": not second})
        if url.endswith("clusters/get"):
            source = {"a": "JOB", "b": "UI"}.get(body["cluster_id"])
            return (200, json.dumps({"cluster_source": source})) if source else (404, "{}")
        return 200, json.dumps({"events": [{"cluster_id": body["cluster_id"], "timestamp": 5, "type": "RUNNING"}]})

    return answer


def test_refresh_job_runs(spark, monkeypatch):
    root = fs.scratch_dir(spark, "test-refresh")
    args = dict(name="w", token_env={"https://w": "MADE_UP_TOKEN"}, policy=QUICK)
    refresh_job_runs(spark, root, "https://w/", transport=_api(spark, monkeypatch, "RUNNING", last_page=500), **args)
    table = refresh_job_runs(spark, root, "https://w/", transport=_api(spark, monkeypatch, "SUCCESS"), **args)
    rows = table.read().collect()
    assert {(r.run_id, r._workspace_url, json.loads(r._raw_data)["state"]["result_state"]) for r in rows} \
        == {(20, "https://w", "SUCCESS"), (21, "https://w", "SUCCESS")} and len(rows) == 2
    loads = spark.read.parquet(f"{root}/export_loads").orderBy("started_at").collect()
    assert [r.status for r in loads] == ["FAILED", "SUCCEEDED"]
    assert spark.read.parquet(f"{root}/run_pages").count() == 5  # the failed page was tried twice


def test_refresh_cluster_events(spark, monkeypatch):
    root = fs.scratch_dir(spark, "test-refresh")
    table = refresh_cluster_events(spark, root, "https://w", ["a", "b", "c"], transport=_api(spark, monkeypatch, "SUCCESS"),
                                   token_env={"https://w": "MADE_UP_TOKEN"}, policy=QUICK, mark_missing=True)
    assert sorted((r.cluster_id, r.type) for r in table.read().collect()) == [("a", "RUNNING"), ("c", "MISSING_DATA")]
    assert [r.status for r in spark.read.parquet(f"{root}/export_loads").collect()] == ["SUCCEEDED"]


def test_events_of_clusters_from_a_table(spark, monkeypatch):
    root = fs.scratch_dir(spark, "test-refresh")
    clusters = spark.createDataFrame([("a", "https://w"), ("a", "https://w"), ("b", "https://other")], "cluster_id string, _workspace_url string")
    args = dict(transport=_api(spark, monkeypatch, "SUCCESS"), token_env={"https://w": "MADE_UP_TOKEN"}, policy=QUICK)
    table = refresh_cluster_events(spark, root, "https://w/", clusters, **args)
    assert [r.cluster_id for r in table.read().collect()] == ["a"]
    assert spark.read.parquet(f"{root}/export_loads").first().cluster_ids == ["a"]


def test_refresh_of_several_workspaces(spark, monkeypatch):
    """Made-up workspaces: one works, one has no token. Runs that used cluster 'a' lead to its events."""
    root, api = fs.scratch_dir(spark, "test-refresh"), _api(spark, monkeypatch, "SUCCESS")

    def answer(method, url, params, body, headers, context):
        status, text = api(method, url, params, body, headers, context)
        return status, text.replace('"run_id"', '"cluster_instance": {"cluster_id": "a"}, "run_id"')

    workspaces = spark.createDataFrame([("https://w/", "w"), ("https://v", None)], "host string, workspace_name string")
    outcome = refresh_workspaces(spark, root, workspaces, 0, {"https://w": "MADE_UP_TOKEN"}, answer, QUICK)
    assert outcome["https://w/"] == "" and "no token" in outcome["https://v"]
    assert [r.cluster_id for r in spark.read.parquet(f"{root}/cluster_events").collect()] == ["a"]
