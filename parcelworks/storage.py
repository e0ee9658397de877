"""Folder and completion marker utilities for any file system Spark is configured to use."""

import atexit
import json
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterable
from contextlib import closing
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

from parcelworks.errors import JobError

_COMPLETION_MARKER = "_COMPLETE"
_owned_folders: set[str] = set()
_scratch_roots: dict[str | None, str] = {}
_scratch_lock = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    (first_fs, first_path), (second_fs, second_path) = _resolve_hadoop_path(
        spark, first
    ), _resolve_hadoop_path(spark, second)
    return first_fs.makeQualified(first_path).equals(
        second_fs.makeQualified(second_path)
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def mark_complete(spark: SparkSession, folder: str, **details: Any) -> None:
    """Atomically create the marker that records ``folder`` as fully written."""
    temp_path = f"{folder}/{_COMPLETION_MARKER}.{uuid.uuid4().hex}"
    write_text(spark, temp_path, json.dumps(details, default=str))
    fs, marker_path = _resolve_hadoop_path(spark, f"{folder}/{_COMPLETION_MARKER}")
    if fs.exists(marker_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], marker_path
    ):
        raise JobError(f"{folder} was completed by another run")


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{_COMPLETION_MARKER}")


def read_completion_details(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the details that ``mark_complete`` stored for ``folder``."""
    return json.loads(read_text(spark, f"{folder}/{_COMPLETION_MARKER}"))


def allocate_owned_folder(parent: str, prefix: str) -> str:
    """Register and return a path owned by this process. A random suffix prevents collisions with other processes."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"
    _owned_folders.add(folder)
    return folder


def remove_owned_folders(spark: SparkSession, folders: Iterable[str]) -> None:
    """Remove only those ``folders`` that this process allocated with ``allocate_owned_folder``."""
    for folder in _owned_folders.intersection(folders):
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        _owned_folders.discard(folder)


def _new_scratch_root(checkpoint_dir: str | None) -> str:
    if checkpoint_dir:
        return allocate_owned_folder(checkpoint_dir.rstrip("/"), "parcelworks")
    temp_dir = tempfile.mkdtemp(prefix="parcelworks-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return allocate_owned_folder(temp_dir, "scratch")


def allocate_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``, where data outlives any executor.

    Only a local session may leave that setting out; it then gets a temporary folder that lasts as long as the process.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and spark.sparkContext.master.split("[")[0] != "local":
        raise JobError("set spark.checkpoint.dir to a folder that all executors share")
    with _scratch_lock:
        if checkpoint_dir not in _scratch_roots:
            _scratch_roots[checkpoint_dir] = _new_scratch_root(checkpoint_dir)
        return allocate_owned_folder(_scratch_roots[checkpoint_dir], prefix)


def remove_scratch_folders(spark: SparkSession) -> None:
    """Remove the scratch folders created by this process, invalidating any DataFrames that read from them."""
    with _scratch_lock:
        remove_owned_folders(spark, _scratch_roots.values())
        _scratch_roots.clear()


def resolve_job_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return the job's folder under ``output_dir``, or a scratch folder if ``output_dir`` is not set."""
    return (
        f"{output_dir.rstrip('/')}/{job_name}"
        if output_dir
        else allocate_scratch_folder(spark, job_name)
    )


def build_partition_path(**partition_values: Any) -> str:
    """A relative path such as ``day=2023-08-21/client=C1``. Values are escaped, so none can lead out of a folder."""
    return "/".join(
        f"{name}={quote(str(value), safe='')}"
        for name, value in partition_values.items()
    )
