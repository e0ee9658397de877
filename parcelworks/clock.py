"""Current-time helpers and default date ranges for jobs. All datetimes are naive UTC."""

from datetime import date, datetime, time, timedelta, timezone

ONE_DAY = timedelta(days=1)


def now() -> datetime:
    return to_naive_utc(datetime.now(timezone.utc))


def today() -> date:
    return now().date()


def yesterday() -> date:
    return today() - ONE_DAY


def to_naive_utc(value: date | datetime) -> datetime:
    """Convert ``value`` to a naive UTC datetime. Dates are converted to midnight."""
    if not isinstance(value, datetime):
        return datetime.combine(value, time.min)
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def inclusive_date_range(first: date, last: date) -> list[date]:
    """Return all dates from ``first`` to ``last``, inclusive."""
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def previous_half_month_range(day: date) -> tuple[date, date]:
    """Return the first and last dates of the latest complete half month (1-15 or 16 to month end) before ``day``."""
    if day.day > 15:
        return day.replace(day=1), day.replace(day=15)
    month_end = day.replace(day=1) - ONE_DAY
    return month_end.replace(day=16), month_end


def previous_months_range(day: date, months: int) -> tuple[date, date]:
    """Return the first and last dates of the ``months`` full calendar months before the month containing ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return date(year, month + 1, 1), day.replace(day=1) - ONE_DAY
