"""Column expressions shared by operators and plans."""

from opslake.functions.hosts import workspace_name, workspace_url
from opslake.functions.jsonv import (
    json_type,
    parse_object,
    typed_int,
    typed_text,
)
from opslake.functions.epoch import epoch_ms, hour_start, lookback_cutoff, utc_day, week_monday

__all__ = [
    "workspace_name",
    "workspace_url",
    "json_type",
    "parse_object",
    "typed_int",
    "typed_text",
    "epoch_ms",
    "hour_start",
    "lookback_cutoff",
    "utc_day",
    "week_monday",
]
