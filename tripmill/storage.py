"""Utilities for marker files and scratch directories on any Hadoop-compatible file system."""

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_scratch_roots: dict[str, str] = {}
_scratch_lock = threading.Lock()
_scoped_scratch_paths: ContextVar[list[tuple[JavaObject, JavaObject]]] = ContextVar(
    "taken_in_scope"
)


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that equivalent paths compare equal."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_within(spark: SparkSession, path: str, directory: str) -> bool:
    """Check whether `path` is `directory` or one of its descendants."""
    return f"{qualify_path(spark, path)}/".startswith(
        qualify_path(spark, directory).rstrip("/") + "/"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """List the names of the files and subdirectories in `directory`, non-recursively."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the application's scratch directory in shared storage, which is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    with _scratch_lock:
        if app_id not in _scratch_roots:
            _scratch_roots[app_id] = _make_scratch_root(spark)
        return _scratch_roots[app_id]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the directory given by `get_scratch_root`."""
    path = f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    if (scoped_paths := _scoped_scratch_paths.get(None)) is not None:
        scoped_paths.append(get_fs_and_path(spark, path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch paths this thread allocated in the block or decorated function.

    Wrap work that writes out its results, so long-running applications don't accumulate scratch data.
    """
    scoped_paths = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for fs, hadoop_path in scoped_paths:
            fs.delete(hadoop_path, True)


def resolve_shared_folder(configured_dir: str | None, master: str) -> str:
    """Resolve the base scratch directory. Only local sessions fall back to the temp directory."""
    if configured_dir:
        return configured_dir
    if master.partition("[")[0] in ("local", "local-cluster"):
        return f"file:{os.path.realpath(tempfile.gettempdir())}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _make_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    root = f"{resolve_shared_folder(checkpoint_dir, sc.master)}/tripmill-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, root)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return qualify_path(spark, root)
