"""Workspace identity: a host URL becomes a stable key by dropping trailing slashes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_WORKSPACE_NAME = "undefined"


def workspace_url(host: Column | str) -> Column:
    """Host with every trailing '/' removed; nothing else changes (case, other characters)."""
    return F.regexp_replace(F.col(host) if isinstance(host, str) else host, r"/+$", "")


def workspace_name(name: Column | str) -> Column:
    """Workspace name as passed to the exporter, 'undefined' when it was not given."""
    return F.coalesce(F.col(name) if isinstance(name, str) else name, F.lit(DEFAULT_WORKSPACE_NAME))
