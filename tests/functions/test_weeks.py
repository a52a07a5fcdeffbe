from datetime import date

import pytest

from moundline.functions.weeks import (
    Week,
    get_execution_date,
    get_scheduled_weeks,
    to_utc_date,
)
from tests.support.spark import evaluate_on_texts


def test_week_covers_seven_days_before_execution_date():
    week = Week.before("2024-03-04")
    assert (week.start, week.end) == (date(2024, 2, 26), date(2024, 3, 3))


@pytest.mark.parametrize(
    "text", ["2024-7-8", "20240708", "2024-02-30", "2024-W28-1", "../x", ""]
)
def test_rejects_invalid_dates(text):
    with pytest.raises(ValueError):
        Week.before(text)


def test_runs_are_scheduled_on_mondays_within_inclusive_range():
    mondays = [Week(date(2022, 5, 2)), Week(date(2022, 5, 9))]
    assert get_scheduled_weeks("2022-05-01", "2022-05-15") == mondays
    assert get_scheduled_weeks("2022-05-02", "2022-05-09") == mondays
    assert get_scheduled_weeks("2022-05-03", "2022-05-08") == []


def test_week_boundary_is_midnight_utc(spark):
    timestamps = [
        "2024-07-07T23:59:59Z",
        "2024-07-08T00:00:00Z",
        "1969-12-28T23:59:59Z",
    ]
    execution_dates = evaluate_on_texts(
        spark,
        lambda text: get_execution_date(to_utc_date(text.cast("timestamp"))),
        timestamps,
    )
    assert execution_dates == [date(2024, 7, 8), date(2024, 7, 15), date(1969, 12, 29)]
