"""Fetch workspace API pages on executors and land every response unparsed.

* ``fetch_run_pages``: per job-runs load, GET ``/api/2.1/jobs/runs/list`` with ``limit=25``,
  ``expand_tasks=true`` and ``start_time_from`` (look-back of ``last_n_days``; none when <= 0),
  raising ``offset`` by 25 until ``has_more`` is false or absent.
* ``fetch_cluster_lookups``: GET ``/api/2.0/clusters/get`` once per distinct requested id
  and load.
* ``fetch_cluster_events``: POST ``/api/2.0/clusters/events`` with ``limit=50``,
  ``order=DESC``; the response's ``next_page`` becomes the next request body until absent.

Paging within one list is serial (offsets and cursors are sequential) but lists are spread
over tasks: one task per workspace load for runs, many clusters per task for events, with
``partitions`` capping concurrent requests against a workspace. A task takes its lists in order, so the
pages of one list land together. Throttling (429) and server
errors (5xx) are retried after the time that the service asks for in ``Retry-After``, or else with
exponential backoff; every attempt is landed with its status,
so the landing zone keeps the full request history. The bearer token is read on the executor
from the environment variable that ``token_env`` names for its workspace url, and never enters a column, a plan or a
landed page. The HTTP client is pluggable: anything callable like :class:`HttpTransport`.
"""

from __future__ import annotations

import sys

import json
import os
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime
from itertools import count

import pandas as pd
from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opslake.functions.epoch import DAY_MS, epoch_ms
from opslake.functions.hosts import workspace_url

# Functions of this module run inside tasks; ship them by value so executors need not
# have the package installed.
register_pickle_by_value(sys.modules[__name__])

RUNS_PAGE_SIZE = 25
EVENTS_PAGE_SIZE = 50
NO_RESPONSE = 0
# A task hands over the responses it got once they have this many characters or rows.
BATCH_CHARS = 4_000_000
BATCH_ROWS = 5_000
RETRY_STATUSES = (429, 500, 501, 502, 503, 504)

RUN_PAGES_DDL = ("load_id string, request_no int, request_offset bigint, fetched_at timestamp, "
                 "landed_at timestamp, status_code int, body string")
EVENT_PAGES_DDL = ("load_id string, cluster_id string, request_no int, request string, fetched_at timestamp, "
                   "landed_at timestamp, status_code int, body string")
LOOKUPS_DDL = "load_id string, cluster_id string, request_no int, fetched_at timestamp, status_code int, body string"

# (method, url, query params, json body, headers, context) -> (status, body text), and the
# Retry-After header or None if the client has it
Transport = Callable[[str, str, dict | None, dict | None, dict, dict], tuple[int, str] | tuple[int, str, str | None]]


class HttpTransport:
    """HTTP client over ``requests``; created lazily on each executor, one session per process."""

    _session = None

    def __init__(self, timeout_s: float = 60.0):
        self.timeout_s = timeout_s

    def __call__(self, method, url, params, body, headers, context):
        import requests
        if HttpTransport._session is None:
            HttpTransport._session = requests.Session()
        r = HttpTransport._session.request(method, url, params=params, json=body, headers=headers,
                                           timeout=self.timeout_s)
        return r.status_code, r.text, r.headers.get("Retry-After")


@dataclass(frozen=True)
class RetryPolicy:
    retries: int = 10
    backoff_s: float = 1.0
    statuses: tuple[int, ...] = RETRY_STATUSES

    def wait_s(self, attempt: int, retry_after: str | None = None) -> float:
        """Seconds before the next attempt: what the service asks for, or else a growing backoff."""
        asked = seconds_asked(retry_after)
        return min(self.backoff_s * (2 ** attempt), 120.0) if asked is None else asked


def seconds_asked(retry_after: str | None) -> float | None:
    """Seconds from now that a ``Retry-After`` header names as a number or a date; None if neither."""
    text = (retry_after or "").strip()
    if text.isdecimal():
        return float(text)
    try:
        return max(0.0, (parsedate_to_datetime(text) - _now()).total_seconds())
    except (TypeError, ValueError):  # no date, or one without a time zone
        return None


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _auth(token_env: Mapping[str, str] | None, url: str) -> dict:
    """The header for one workspace url, with that workspace's own token."""
    if not token_env:
        return {}
    if url not in token_env:
        raise RuntimeError(f"no token variable is named for {url}")
    token_env = token_env[url]
    token = os.environ.get(token_env)
    if token is None:
        raise RuntimeError(f"environment variable {token_env} is not set on this executor")
    return {"Authorization": f"Bearer {token}"}


def _call(transport, policy: RetryPolicy, method, url, params, body, headers, context, land):
    """Call with retries, landing every attempt; returns the final (status, text).

    A connection error or timeout lands with status 0 and is retried like an error response.
    """
    attempt = 0
    while True:
        try:
            status, text, *rest = transport(method, url, params, body, headers, context)
        except OSError as e:  # the HTTP client's errors are of this kind
            status, text, rest = NO_RESPONSE, str(e), []
        land(status, text)
        if (status == NO_RESPONSE or status in policy.statuses) and attempt < policy.retries:
            time.sleep(policy.wait_s(attempt, *rest))
            attempt += 1
            continue
        return status, text


class _Landed:
    """Responses on their way out of a task: many small ones leave together, large ones soon."""

    def __init__(self):
        self.rows: list[dict] = []
        self.chars = 0

    def add(self, **row) -> None:
        self.rows.append(row)
        self.chars += len(row["body"] or "")

    def full(self) -> bool:
        return self.chars >= BATCH_CHARS or len(self.rows) >= BATCH_ROWS

    def take(self) -> Iterator[pd.DataFrame]:
        if self.rows:
            yield pd.DataFrame(self.rows)
        self.rows, self.chars = [], 0


def _json_object(text: str):
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


# ------------------------------------------------------------------ job runs
def _runs_fetcher(transport: Transport, policy: RetryPolicy, token_env: Mapping[str, str] | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = _Landed()
        for b in batches:
            for row in b.itertuples(index=False):
                headers = _auth(token_env, row.url)
                numbers = count()
                api = f"{row.url}/api/2.1/jobs/runs/list"
                params = {"limit": RUNS_PAGE_SIZE, "expand_tasks": "true"}
                if row.last_n_days is not None and not pd.isna(row.last_n_days) and row.last_n_days > 0:
                    params["start_time_from"] = int(row.started_ms - int(row.last_n_days) * DAY_MS)
                offset = 0
                while True:
                    params["offset"] = offset

                    def land(status, text, _o=offset):
                        t = _now()
                        out.add(load_id=row.load_id, request_no=next(numbers), request_offset=_o,
                                fetched_at=t, landed_at=t, status_code=status, body=text)

                    status, text = _call(transport, policy, "GET", api, dict(params), None, headers,
                                         {"load_id": row.load_id, "offset": offset}, land)
                    if out.full():
                        yield from out.take()
                    page = _json_object(text) if 200 <= status <= 299 else None
                    if page is None or not page.get("has_more", False):
                        break
                    offset += RUNS_PAGE_SIZE
        yield from out.take()
    return run


def fetch_run_pages(loads: DataFrame, transport: Transport | None = None, policy: RetryPolicy = RetryPolicy(),
                    token_env: Mapping[str, str] | None = None, partitions: int | None = None) -> DataFrame:
    """Run-list responses of every job_runs load in ``loads`` (columns of the run_pages table)."""
    jr = loads.where(F.col("kind") == "job_runs").select(
        "load_id", workspace_url("host").alias("url"), "last_n_days", epoch_ms("started_at").alias("started_ms"))
    n = partitions or 8
    fn = _runs_fetcher(transport or HttpTransport(), policy, token_env)
    return jr.repartition(n, "load_id").sortWithinPartitions("load_id").mapInPandas(fn, RUN_PAGES_DDL)


# ------------------------------------------------------------------ cluster lookups
def _lookup_fetcher(transport: Transport, policy: RetryPolicy, token_env: Mapping[str, str] | None, retries_slot: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = _Landed()
        for b in batches:
            for row in b.itertuples(index=False):
                headers = _auth(token_env, row.url)
                numbers = count(int(row.slot) * retries_slot)

                def land(status, text, _numbers=numbers, _row=row):
                    out.add(load_id=_row.load_id, cluster_id=_row.cluster_id, request_no=next(_numbers),
                            fetched_at=_now(), status_code=status, body=text)

                _call(transport, policy, "GET", f"{row.url}/api/2.0/clusters/get", None,
                      {"cluster_id": row.cluster_id}, headers, {"load_id": row.load_id, "cluster_id": row.cluster_id},
                      land)
                if out.full():
                    yield from out.take()
        yield from out.take()
    return run


def requested_clusters(loads: DataFrame) -> DataFrame:
    """Distinct requested ids per cluster-events load with the load's workspace url."""
    ce = loads.where(F.col("kind") == "cluster_events")
    ids = ce.select("load_id", workspace_url("host").alias("url"), F.explode("cluster_ids").alias("cluster_id")) \
        .where(F.col("cluster_id").isNotNull()).dropDuplicates(["load_id", "cluster_id"])
    w = Window.partitionBy("load_id").orderBy("cluster_id")
    return ids.withColumn("slot", F.row_number().over(w) - 1)


def fetch_cluster_lookups(loads: DataFrame, transport: Transport | None = None,
                          policy: RetryPolicy = RetryPolicy(), token_env: Mapping[str, str] | None = None,
                          partitions: int = 8) -> DataFrame:
    """One lookup per distinct requested id and load, every attempt landed (cluster_lookups columns)."""
    ids = requested_clusters(loads)
    fn = _lookup_fetcher(transport or HttpTransport(), policy, token_env, policy.retries + 1)
    return ids.repartition(partitions, "load_id", "cluster_id").sortWithinPartitions("load_id", "cluster_id").mapInPandas(fn, LOOKUPS_DDL)


# ------------------------------------------------------------------ cluster events
def _events_fetcher(transport: Transport, policy: RetryPolicy, token_env: Mapping[str, str] | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = _Landed()
        for b in batches:
            for row in b.itertuples(index=False):
                headers = _auth(token_env, row.url)
                numbers = count()
                body = {"cluster_id": row.cluster_id, "limit": EVENTS_PAGE_SIZE, "order": "DESC"}
                while body is not None:
                    sent = json.dumps(body, separators=(",", ":"))

                    def land(status, text, _sent=sent):
                        t = _now()
                        out.add(load_id=row.load_id, cluster_id=row.cluster_id, request_no=next(numbers), request=_sent,
                                fetched_at=t, landed_at=t, status_code=status, body=text)

                    status, text = _call(transport, policy, "POST", f"{row.url}/api/2.0/clusters/events", None,
                                         body, headers, {"load_id": row.load_id, "cluster_id": row.cluster_id,
                                                         "request": sent}, land)
                    if out.full():
                        yield from out.take()
                    page = _json_object(text) if 200 <= status <= 299 else None
                    nxt = page.get("next_page") if page else None
                    body = nxt if isinstance(nxt, dict) else None
        yield from out.take()
    return run


def fetch_cluster_events(eligible: DataFrame, loads: DataFrame, transport: Transport | None = None,
                         policy: RetryPolicy = RetryPolicy(), token_env: Mapping[str, str] | None = None,
                         partitions: int = 8) -> DataFrame:
    """Event pages of every eligible (load, cluster), cursors followed on executors (event_pages columns).

    ``request_no`` counts the requests for one cluster in one load.

    ``eligible`` has ``load_id``, ``cluster_id`` and ``eligible``; ineligible ids are never fetched.
    """
    ids = requested_clusters(loads).join(
        eligible.where("eligible").select("load_id", "cluster_id"), ["load_id", "cluster_id"], "left_semi")
    fn = _events_fetcher(transport or HttpTransport(), policy, token_env)
    return ids.repartition(partitions, "load_id", "cluster_id").sortWithinPartitions("load_id", "cluster_id").mapInPandas(fn, EVENT_PAGES_DDL)


def incomplete_lists(pages: DataFrame, *keys: str) -> DataFrame:
    """Lists that ended with an error: ``keys`` name one list, as load_id (and cluster_id).

    Their landed pages are good but more records may exist, so the load should run again.
    """
    last = pages.groupBy(*keys).agg(F.max_by("status_code", "request_no").alias("status_code"))
    return last.where(~F.col("status_code").between(200, 299))


def land(pages: DataFrame, landing: str) -> None:
    """Append fetched pages to a landing folder as Parquet (the input of the page streams)."""
    pages.write.mode("append").parquet(landing)
