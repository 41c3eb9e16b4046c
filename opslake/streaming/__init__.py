"""Structured Streaming over a landing zone of page files.

Landed pages arrive as Parquet files (one row per API response). A file stream reads them in
arrival order, a bounded number of files per micro-batch, and ``foreachBatch`` applies each
batch to the stored table with the same last-writer-wins upsert the batch exports use. Batch
effects are idempotent, so a batch replayed after a restart changes nothing, and because the
stored row remembers its arrival, a page that lands late never overwrites a newer fetch.
"""

from opslake.streaming.pages import (
    EVENT_PAGE_SCHEMA,
    RUN_PAGE_SCHEMA,
    StreamResult,
    stream_cluster_events,
    stream_failure_alerts,
    stream_job_runs,
)

__all__ = ["EVENT_PAGE_SCHEMA", "RUN_PAGE_SCHEMA", "StreamResult", "stream_cluster_events", "stream_failure_alerts",
           "stream_job_runs"]
