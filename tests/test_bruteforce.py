"""Order-dependent queries checked against straightforward Python loops over the same rows."""

import json
from collections import Counter, defaultdict

import pytest

from opslake.plans import queries

DAY = 86_400_000
AS_OF = 1780272000000


@pytest.fixture(scope="module")
def events(spark, sf001):
    return [r.asDict() for r in queries.export_all_cluster_events(spark, sf001).collect()]


@pytest.fixture(scope="module")
def runs(spark, sf001):
    return [r.asDict() for r in queries.export_all_job_runs(spark, sf001).collect()]


def _by_cluster(events):
    g = defaultdict(list)
    for e in events:
        if e["timestamp"] is not None:
            g[(e["_workspace_url"], e["cluster_id"])].append((e["timestamp"], e["type"]))
    for v in g.values():
        v.sort(key=lambda x: (x[0], x[1] or ""))
    return g


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_cluster_sessions(spark, sf001, events):
    exp = Counter()
    for (url, cid), evs in _by_cluster(events).items():
        n, open_at = 0, None
        for ts, typ in evs:
            if typ == "RUNNING" and open_at is None:
                open_at = ts
            elif typ == "TERMINATED" and open_at is not None:
                n += 1
                exp[(url, cid, n, open_at, ts, ts - open_at)] += 1
                open_at = None
        if open_at is not None:
            exp[(url, cid, n + 1, open_at, None, None)] += 1
    cols = ["_workspace_url", "cluster_id", "session_no", "started", "ended", "duration_ms"]
    assert _rows(queries.cluster_sessions(spark, sf001), cols) == exp


def test_cluster_event_gaps(spark, sf001, events):
    exp = Counter()
    for (url, cid), evs in _by_cluster(events).items():
        for (t0, ty0), (t1, _) in zip(evs, evs[1:]):
            if t1 - t0 > DAY:
                exp[(url, cid, t0, t1, ty0, t1 - t0)] += 1
    cols = ["_workspace_url", "cluster_id", "prev_ts", "next_ts", "prev_type", "gap_ms"]
    assert _rows(queries.cluster_event_gaps(spark, sf001), cols) == exp


def _state(r):
    return (json.loads(r["_raw_data"]).get("state") or {}).get("result_state")


def _distinct_finished(runs):
    seen = {}
    for r in runs:
        if r["job_id"] is not None and r["end_time"] is not None and r["end_time"] > 0 and r["start_time"] is not None:
            seen[(r["job_id"], r["run_id"], r["_workspace_url"])] = r
    return seen.values()


def test_consecutive_failure_streaks(spark, sf001, runs):
    per = defaultdict(list)
    for r in _distinct_finished(runs):
        per[(r["_workspace_url"], r["job_id"])].append((r["start_time"], r["run_id"], _state(r) == "FAILED"))
    exp = Counter()
    for k, v in per.items():
        v.sort()
        longest = cur = 0
        for _, _, f in v:
            cur = cur + 1 if f else 0
            longest = max(longest, cur)
        exp[(k[0], k[1], len(v), longest, cur)] += 1
    cols = ["_workspace_url", "job_id", "n_finished", "longest_streak", "current_streak"]
    assert _rows(queries.consecutive_failure_streaks(spark, sf001), cols) == exp


def test_job_start_intervals(spark, sf001, runs):
    per = defaultdict(set)
    for r in runs:
        if r["job_id"] is not None and r["start_time"] is not None:
            per[(r["_workspace_url"], r["job_id"])].add((r["start_time"], r["run_id"]))
    exp = Counter()
    for k, v in per.items():
        s = sorted(v)
        gaps = sorted(b[0] - a[0] for a, b in zip(s, s[1:]))
        if gaps:
            exp[(k[0], k[1], len(gaps), gaps[0], gaps[-1], gaps[(len(gaps) - 1) // 2])] += 1
    cols = ["_workspace_url", "job_id", "n_gaps", "min_gap_ms", "max_gap_ms", "median_gap_ms"]
    assert _rows(queries.job_start_intervals(spark, sf001), cols) == exp


def test_concurrent_runs_peak(spark, sf001, runs):
    ivs = defaultdict(set)
    for r in runs:
        s, e = r["start_time"], r["end_time"]
        if s is None:
            continue
        if e is not None and e > s:
            end = e
        elif e is None or e == 0:
            end = AS_OF
        else:
            continue
        if end > s:
            ivs[r["_workspace_url"]].add((r["job_id"], r["run_id"], s, end))
    exp = Counter()
    for url, v in ivs.items():
        days = set()
        for _, _, s, e in v:
            days.update(range(s // DAY, (e - 1) // DAY + 1))
        for d in days:
            lo, hi = d * DAY, (d + 1) * DAY
            points = {lo} | {s for _, _, s, _ in v if lo <= s < hi}
            peak = max(sum(1 for _, _, s, e in v if s <= p < e) for p in points)
            if peak >= 1:
                exp[(url, d, peak)] += 1
    got = Counter()
    for r in queries.concurrent_runs_peak(spark, sf001).collect():
        got[(r["_workspace_url"], (r["day"] - __import__("datetime").date(1970, 1, 1)).days, r["peak"])] += 1
    assert got == exp


def _pairs(spark, sf001):
    return [r.asDict() for r in queries.run_cluster_pairs(spark, sf001).collect()]


def test_cluster_state_at_run_start(spark, sf001, runs, events):
    starts = {(r["job_id"], r["run_id"], r["_workspace_url"]): r["start_time"] for r in runs}
    by = _by_cluster(events)
    exp = Counter()
    for p in _pairs(spark, sf001):
        st = starts[(p["job_id"], p["run_id"], p["_workspace_url"])]
        if st is None:
            continue
        before = [e for e in by.get((p["_workspace_url"], p["cluster_id"]), []) if e[0] <= st]
        last = max(before) if before else (None, None)
        exp[(p["job_id"], p["run_id"], p["_workspace_url"], p["cluster_id"], st, last[1], last[0])] += 1
    cols = ["job_id", "run_id", "_workspace_url", "cluster_id", "start_time", "last_type", "last_ts"]
    assert _rows(queries.cluster_state_at_run_start(spark, sf001), cols) == exp


def test_events_during_runs(spark, sf001, runs, events):
    times = {(r["job_id"], r["run_id"], r["_workspace_url"]): (r["start_time"], r["end_time"]) for r in runs}
    by = _by_cluster(events)
    exp = Counter()
    for p in _pairs(spark, sf001):
        s, e = times[(p["job_id"], p["run_id"], p["_workspace_url"])]
        if s is None or e is None or e <= 0:
            continue
        inside = [x for x in by.get((p["_workspace_url"], p["cluster_id"]), []) if s <= x[0] <= e]
        fails = sum(1 for x in inside if x[1] in ("NODES_LOST", "DRIVER_NOT_RESPONDING"))
        exp[(p["job_id"], p["run_id"], p["_workspace_url"], p["cluster_id"], len(inside), fails)] += 1
    cols = ["job_id", "run_id", "_workspace_url", "cluster_id", "n_events", "n_failures"]
    assert _rows(queries.events_during_runs(spark, sf001), cols) == exp


def test_task_dependency_depth(spark, sf001, runs):
    exp = Counter()
    seen = set()
    for r in runs:
        k = (r["job_id"], r["run_id"], r["_workspace_url"])
        if k in seen:
            continue
        seen.add(k)
        tasks = [t for t in (json.loads(r["_raw_data"]).get("tasks") or []) if t.get("task_key") is not None]
        if not tasks:
            continue
        keys = {t["task_key"] for t in tasks}
        deps = defaultdict(set)
        for t in tasks:
            deps[t["task_key"]].update(d["task_key"] for d in (t.get("depends_on") or []) if d.get("task_key") in keys)
        depth, changed = {}, True
        while changed:
            changed = False
            for n in keys:
                if n not in depth and all(d in depth for d in deps[n]):
                    depth[n] = 1 + max((depth[d] for d in deps[n]), default=0)
                    changed = True
        exp[(*k, len(tasks), max(depth.values()) if len(depth) == len(keys) else None)] += 1
    cols = ["job_id", "run_id", "_workspace_url", "n_tasks", "depth"]
    assert _rows(queries.task_dependency_depth(spark, sf001), cols) == exp


COLS14 = ["job_id", "run_id", "creator_user_name", "start_time", "setup_duration", "cleanup_duration", "end_time",
          "run_duration", "trigger", "run_name", "run_page_url", "attempt_number", "_workspace_name", "_workspace_url"]


def _apply_loads_in_order(spark, sf001):
    """Apply each job_runs load in started_at order to a list of rows, as one exporter run does."""
    from opslake.sources.landed import LandedTables
    t = LandedTables(spark, sf001)
    table = [r.asDict() for r in t.prior_runs.collect()]
    acc = [r.asDict() for r in queries.typed_runs(spark, sf001).collect()]
    recs = Counter(r["load_id"] for r in queries.run_records(spark, sf001).collect())
    rej = Counter(r["load_id"] for r in queries.rejected_run_records(spark, sf001).collect())
    loads = sorted((r["started_at"], r["load_id"]) for r in t.loads.where("kind = 'job_runs'").collect())
    audit, feed = Counter(), Counter()
    for _, lid in loads:
        latest = {}
        for a in sorted((a for a in acc if a["load_id"] == lid),
                        key=lambda a: (a["fetched_at"], a["request_no"], a["pos"])):
            latest[(a["job_id"], a["run_id"], a["_workspace_url"])] = a
        ins = upd = 0
        for k, a in latest.items():
            old = [r for r in table if (r["job_id"], r["run_id"], r["_workspace_url"]) == k]
            if old:
                upd += 1
                diff = sorted(c for c in COLS14 if old[0][c] != a[c])
                feed[(lid, *k, "update" if diff else "same", tuple(diff))] += 1
            else:
                ins += 1
                feed[(lid, *k, "insert", ())] += 1
            table = [r for r in table if (r["job_id"], r["run_id"], r["_workspace_url"]) != k] + [a]
        audit[(lid, "UPSERT", recs[lid], rej[lid], len(latest), ins, upd, len(table))] += 1
    return audit, feed


def test_load_audit_and_change_feed(spark, sf001):
    audit, feed = _apply_loads_in_order(spark, sf001)
    cols = ["load_id", "operation", "received", "rejected", "distinct_keys", "inserted", "updated", "rows_after"]
    assert _rows(queries.load_audit(spark, sf001), cols) == audit
    got = Counter((r["load_id"], r["job_id"], r["run_id"], r["_workspace_url"], r["change"],
                   tuple(r["changed_columns"])) for r in queries.run_change_feed(spark, sf001).collect())
    assert got == feed
