"""Critical paths against a plain walk over every run's tasks."""

import json
from collections import Counter

from opslake.plans import queries


def _order(run):
    return tuple((v is not None, v if v is not None else 0) for v in run)


def test_critical_tasks(spark, odd, sf001):
    for base in (odd, sf001):
        runs = {}
        for r in queries.export_all_job_runs(spark, base).collect():
            key = (r.job_id, r.run_id, r._workspace_url)
            runs[key] = min(runs.get(key, r), r, key=_order)
        n_runs, n_critical, ms = Counter(), Counter(), Counter()
        for r in runs.values():
            if r.job_id is None or r.start_time is None or not (r.end_time or 0) > 0:
                continue
            tasks = {}
            for t in json.loads(r._raw_data).get("tasks") or []:
                if t.get("task_key") is None or t.get("start_time") is None or not (t.get("end_time") or 0) > 0:
                    continue
                other = tasks.setdefault(t["task_key"], t)
                if (-t["end_time"], t["start_time"]) < (-other["end_time"], other["start_time"]):
                    tasks[t["task_key"]] = t
            n_runs.update((r._workspace_url, r.job_id, k) for k in tasks)
            path, among = [], list(tasks)
            while among:
                at = min(among, key=lambda k: (-tasks[k]["end_time"], k))
                if at in path:
                    break
                path.append(at)
                among = [d["task_key"] for d in tasks[at].get("depends_on") or [] if d["task_key"] in tasks]
            for k in path:
                n_critical[r._workspace_url, r.job_id, k] += 1
                ms[r._workspace_url, r.job_id, k] += tasks[k]["end_time"] - tasks[k]["start_time"]
        found = {tuple(r)[:3]: tuple(r)[3:] for r in queries.job_critical_tasks(spark, base).collect()}
        assert found == {k: (n, n_critical[k], ms[k]) for k, n in n_runs.items()} and sum(n_critical.values())
