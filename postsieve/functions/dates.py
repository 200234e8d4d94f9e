"""Column expressions for lookback windows and timestamps.

All timestamps are timezone-naive, and no result depends on the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported lookback windows for a run: one day and one week.
DAILY_HOURS = 24
WEEKLY_HOURS = 168
LOOKBACK_HOURS = (DAILY_HOURS, WEEKLY_HOURS)

# Timestamp format for batch labels, such as 2025-03-28_19-05.
TIMESTAMP_FORMAT = "%04d-%02d-%02d_%02d-%02d"


def moment(at: datetime | Column) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal. Columns are returned unchanged."""
    if isinstance(at, Column):
        return at
    return F.lit(at.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def hours_before(at: datetime | Column, hours: int | Column) -> Column:
    """Return the start of the lookback window of `hours` ending at `at`."""
    return moment(at) - F.make_dt_interval(hours=F.lit(hours))


def lookback_start_date(at: datetime | Column, hours: int | Column) -> Column:
    """Return the first date in a lookback window. Job boards give posting dates without times."""
    return hours_before(at, hours).cast("date")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the minutes from `start` to `end`, rounded down, so -30 seconds becomes -1."""
    return F.floor((end - start).cast("decimal(20, 6)") / 60).cast("long")


def run_label(label_type: str | Column, at: datetime | Column) -> Column:
    """Build a label such as `jobs_24h_2025-03-28_19-05` or `jobs_new_2025-03-28_19-05`."""
    at = moment(at)
    parts = (F.year(at), F.month(at), F.day(at), F.hour(at), F.minute(at))
    timestamp = F.when(at.isNotNull(), F.format_string(TIMESTAMP_FORMAT, *parts))
    return F.concat(F.lit("jobs_"), F.lit(label_type), F.lit("_"), timestamp)


def lookback_label(hours: int | Column) -> Column:
    """Format the lookback part of a label, such as `168h`."""
    return F.concat(F.lit(hours).cast("string"), F.lit("h"))


def report_label(batch_label: Column) -> Column:
    """Convert a batch label to the corresponding report label."""
    return F.regexp_replace(batch_label, r"\Ajobs_[0-9]+h_", "jobs_new_")
