"""Load the reference SQL queries (DuckDB dialect) stored alongside the jobs.

Each file defines a job's expected output with its default settings, favoring simplicity over
scalability. Tests compare the Spark results against these queries.
"""

from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable


def _walk_files(directory: Traversable) -> Iterator[Traversable]:
    for entry in directory.iterdir():
        yield from _walk_files(entry) if entry.is_dir() else [entry]


@cache
def _sql_files() -> dict[str, Traversable]:
    return {
        file.name: file
        for file in _walk_files(files(__package__))
        if file.name.endswith(".sql")
    }


def load_reference_sql(result_name: str) -> str:
    """Return the reference SQL query for the named result."""
    return _sql_files()[f"{result_name}.sql"].read_text(encoding="utf-8")
