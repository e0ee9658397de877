"""Job exceptions and validation helpers."""

from datetime import date


class JobError(RuntimeError):
    """Base exception for a job that cannot produce a reliable result."""


class InputError(JobError):
    """An input is missing, unreadable or does not match its schema, or the job settings conflict."""


class RowCountMismatchError(JobError):
    """Rows were dropped or duplicated between a job's input and output."""


class EmptyReportError(JobError):
    """A report that is expected to contain rows is empty."""


def validate_period(first: date, last: date) -> None:
    """Raise ``InputError`` for a reversed date range, which would otherwise look like a period with no data."""
    if last < first:
        raise InputError(
            f"the period from {first} through {last} ends before it begins"
        )


def validate_row_count(label: str, expected: int, actual: int) -> None:
    """Raise ``RowCountMismatchError`` if the expected and actual row counts differ."""
    if expected != actual:
        raise RowCountMismatchError(
            f"{label}: expected {expected} rows, found {actual}"
        )
