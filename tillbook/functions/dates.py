"""Date, week and period helpers. All use UTC, regardless of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def utc_day_sql(column: str) -> str:
    """Return SQL for the UTC date of a timestamp column, for use in view definitions."""
    return f"date_from_unix_date(CAST(floor(unix_seconds(`{column}`) / 86400) AS INT))"


def utc_day(column: str = "invoice_ts") -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(utc_day_sql(column))


def utc_hour(column: str = "invoice_ts") -> Column:
    """Truncate a timestamp column to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(column) / 3600) * 3600)


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def as_instant(moment: date | datetime | str) -> datetime:
    """Convert to a UTC datetime, treating dates as midnight and naive datetimes as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time.min)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


@dataclass(frozen=True)
class Period:
    """A time range from ``start`` to ``end``, inclusive at both ends."""

    start: datetime
    end: datetime

    @classmethod
    def of(
        cls,
        start: date | datetime | str,
        end: date | datetime | str,
        whole_end_day: bool = False,
    ) -> "Period":
        """Create a period. A date-only ``end`` means 00:00 on that day unless ``whole_end_day``."""
        start_ts = as_instant(start)
        end_ts = as_instant(end)
        if whole_end_day:
            end_ts = datetime.combine(end_ts.date(), time.max, UTC)
        if end_ts < start_ts:
            raise ValueError(
                f"the period ends at {end_ts}, before its start at {start_ts}"
            )
        return cls(start_ts, end_ts)

    def holds(self, timestamp: Column) -> Column:
        """Check whether a timestamp falls within the period."""
        start, end = (
            F.expr(f"TIMESTAMP_LTZ '{bound}'") for bound in (self.start, self.end)
        )
        return timestamp.between(start, end)
