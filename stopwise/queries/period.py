"""Reporting period for the named queries. The underlying functions accept arbitrary dates."""

from datetime import date, datetime

FIRST_DAY = date(2025, 3, 27)
LAST_COMPLETE_DAY = date(2025, 3, 30)
TODAY = date(2025, 3, 31)
TOMORROW = date(2025, 4, 1)
LAST_DAY = date(2025, 4, 2)

# All times are UTC.
EARLIER = datetime(2025, 3, 31, 7, 30)
NOW = datetime(2025, 3, 31, 8, 0)


def start_of_day(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)
