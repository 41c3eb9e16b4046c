"""Stored keyed tables on plain Parquet: create, upsert by key, compact, audit."""

from opslake.tables.store import KeyedTable, UpsertResult
from opslake.tables.audit import AuditLog

__all__ = ["KeyedTable", "UpsertResult", "AuditLog"]
