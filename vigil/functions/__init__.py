"""Column-level building blocks: verdict rules, filters, keys, JSON evidence."""

from vigil.functions.columns import (
    is_blank,
    key_struct,
    minutes_between,
    passes,
    rel_diff,
    severity,
    sla_floor,
    utc_date,
)

__all__ = [
    "is_blank",
    "key_struct",
    "minutes_between",
    "passes",
    "rel_diff",
    "severity",
    "sla_floor",
    "utc_date",
]
