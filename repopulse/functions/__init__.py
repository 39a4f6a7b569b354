"""Column-expression helpers shared by the operators (all JVM-side)."""

from repopulse.functions.timecols import (
    as_date,
    date_id,
    export_date,
    hours_between,
    month_start,
    utc_instant,
    week_start,
    weekday_sunday0,
)
from repopulse.functions.text import commit_type, first_line, normalise_label

__all__ = [
    "as_date",
    "commit_type",
    "date_id",
    "export_date",
    "first_line",
    "hours_between",
    "month_start",
    "normalise_label",
    "utc_instant",
    "week_start",
    "weekday_sunday0",
]
