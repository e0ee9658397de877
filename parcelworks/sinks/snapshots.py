"""Atomic publishing of one or more tables as versioned snapshots.

Each run writes a new numbered directory, and readers use the latest one with a completion marker. Partial writes
are never visible, and earlier versions are retained so that a repair can be rolled back.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from parcelworks import storage


def _list_versions(spark: SparkSession, root: str) -> list[str]:
    return [
        name
        for name in storage.list_child_names(spark, root)
        if re.fullmatch(r"v[0-9]{8}-[0-9a-f]+", name)
    ]


def iter_published_versions(spark: SparkSession, root: str) -> Iterator[str]:
    """Iterate over the paths of published versions, newest first."""
    version_paths = (f"{root}/{name}" for name in reversed(_list_versions(spark, root)))
    return (path for path in version_paths if storage.is_complete(spark, path))


def get_current_version(spark: SparkSession, root: str) -> str | None:
    """Return the path of the latest published version, or None if nothing has been published."""
    return next(iter_published_versions(spark, root), None)


@contextmanager
def new_version(spark: SparkSession, root: str, **details: Any) -> Iterator[str]:
    """Yield a new version path to write to, then publish it with ``details`` as metadata if the block succeeds."""
    existing_versions = _list_versions(spark, root)
    version_number = int(existing_versions[-1][1:9]) + 1 if existing_versions else 1
    # The random suffix prevents concurrent runs from writing to the same directory.
    version_path = storage.allocate_owned_folder(root, f"v{version_number:08d}")
    yield version_path
    storage.mark_complete(spark, version_path, **details)


def publish_details(spark: SparkSession, root: str, **details: Any) -> None:
    """Publish a metadata-only version containing ``details``."""
    with new_version(spark, root, **details):
        pass
