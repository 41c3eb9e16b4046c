"""opslake: collect and query the operational metadata of compute workspaces on Spark.

Landed API responses (job-run lists, cluster lookups, cluster events) are unnested into
typed record tables that keep the raw JSON and the workspace they came from, merged by key
into stored Parquet tables (batch or Structured Streaming), compacted, audited and queried.

Subpackages:

* ``opslake.functions`` -- column expressions (JSON typing, hosts, epoch time).
* ``opslake.sources``   -- landed tables and executor-side REST fetchers.
* ``opslake.operators`` -- DataFrame -> DataFrame building blocks (unnest, type, dedupe, merge).
* ``opslake.tables``    -- stored keyed tables: create, upsert, compact, audit.
* ``opslake.plans``     -- end-to-end jobs and analytical queries.
* ``opslake.streaming`` -- micro-batch upserts and streaming aggregates over landed pages.
"""

__version__ = "0.1.0"
