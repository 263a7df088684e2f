"""Column expressions used by the operators; all are JVM built-ins (no Python UDFs)."""

from requestflow.functions.parsing import (
    parse_coordinate,
    parse_key,
    parse_timestamp,
    reject_reason,
    strip_ws,
)
from requestflow.functions.periods import period_end, period_name, period_start

__all__ = [
    "parse_coordinate",
    "parse_key",
    "parse_timestamp",
    "reject_reason",
    "strip_ws",
    "period_end",
    "period_name",
    "period_start",
]
