"""Landed tables as an exporter writes them.

* ``workspaces`` -- configured workspaces (id, name, host).
* ``export_loads`` -- one row per exporter invocation (kind, host, look-back, requested ids).
* ``run_pages`` / ``event_pages`` / ``cluster_lookups`` -- one row per API request with the
  raw response body, unparsed.
* ``prior_runs`` -- the stored job-runs table as it stood before the landed loads.
* ``node_types`` -- price list of node types.

Each table is a Parquet dataset ``<base>/<name>.parquet``. Reads are lazy, so Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLES = ("workspaces", "export_loads", "run_pages", "event_pages", "cluster_lookups", "prior_runs", "node_types")


@dataclass(frozen=True)
class LandedTables:
    spark: SparkSession
    base: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.base.rstrip('/')}/{name}.parquet")

    @property
    def workspaces(self) -> DataFrame:
        return self.table("workspaces")

    @property
    def loads(self) -> DataFrame:
        return self.table("export_loads")

    @property
    def run_pages(self) -> DataFrame:
        return self.table("run_pages")

    @property
    def event_pages(self) -> DataFrame:
        return self.table("event_pages")

    @property
    def cluster_lookups(self) -> DataFrame:
        return self.table("cluster_lookups")

    @property
    def prior_runs(self) -> DataFrame:
        return self.table("prior_runs")

    @property
    def node_types(self) -> DataFrame:
        return self.table("node_types")
