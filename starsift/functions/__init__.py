"""Column expressions shared by the operators; all are built-in Spark functions."""

from starsift.functions.columns import (
    event_label,
    is_human_login,
    json_action,
    utc_date,
)
from starsift.functions.sets import sorted_set

__all__ = [
    "event_label",
    "is_human_login",
    "json_action",
    "sorted_set",
    "utc_date",
]
