"""Weekly scheduling helpers. Each Monday run covers the previous seven days."""

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, next_day, unix_seconds

# Date range of the weekly schedule, and the default execution date for queries.
FIRST_SCHEDULED_DAY = "2022-05-01"
LAST_SCHEDULED_DAY = "2024-12-30"
DEFAULT_EXECUTION_DATE = "2024-07-08"

DAYS_PER_WEEK = 7
_SECONDS_PER_DAY = 24 * 60 * 60


def parse_date(text: str) -> date:
    """Parse a valid yyyy-MM-dd date, raising ValueError for anything else."""
    if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII) is None:
        raise ValueError(f"{text!r} is not a date written yyyy-MM-dd")
    return date.fromisoformat(text)


@dataclass(frozen=True, order=True)
class Week:
    """The seven-day data interval preceding an execution date."""

    execution_date: date

    @classmethod
    def before(cls, execution_date: str) -> "Week":
        """Return the week preceding a yyyy-MM-dd execution date."""
        return cls(parse_date(execution_date))

    @property
    def start(self) -> date:
        """The first day covered."""
        return self.execution_date - timedelta(days=DAYS_PER_WEEK)

    @property
    def end(self) -> date:
        """The last day covered."""
        return self.execution_date - timedelta(days=1)

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"


def get_scheduled_weeks(first_date: str, last_date: str) -> list[Week]:
    """Return the week for each Monday run from `first_date` to `last_date`, inclusive."""
    start = parse_date(first_date)
    end = parse_date(last_date)
    monday_offsets = range(
        -start.weekday() % DAYS_PER_WEEK, (end - start).days + 1, DAYS_PER_WEEK
    )
    return [Week(start + timedelta(days=offset)) for offset in monday_offsets]


def to_utc_date(timestamp_col: Column | str) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )


def get_execution_date(date_col: Column | str) -> Column:
    """Return the execution date that covers a date: the first Monday strictly after it."""
    return next_day(date_col, "Monday")
