"""Run NumPy and Arrow code inside Spark tasks, on bounded-size chunks of rows."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

import tripmill
from tripmill.storage import get_fs_and_path, get_scratch_root

Item = TypeVar("Item")
Batches = Iterator[pa.RecordBatch]

ROWS_PER_BATCH = 256

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(tripmill.__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{get_scratch_root(spark)}/tripmill-modules.zip"
        fs, hadoop_path = get_fs_and_path(spark, path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema
) -> DataFrame:
    """Run `mapInArrow` with this package on the executors, calling `release_memory` after each task."""
    ship_library(df.sparkSession)
    return df.mapInArrow(partial(_run_task, function), schema)


def release_memory() -> None:
    """Release memory freed by NumPy and Arrow to the operating system.

    Spark reuses Python workers across tasks, and their allocators retain freed memory. An executor
    would otherwise hold one stage's peak memory through all later stages, even JVM-only ones.
    """
    # PyArrow only releases the active pool. NumPy allocates from the system pool.
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        pa.set_memory_pool(pool)
        pool.release_unused()


def to_utf8_bytes(column_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty.

    `bytes.split()` splits on exactly the six ASCII whitespace characters, which is how every
    operator here defines a word.
    """
    return coalesce(col(column_name), lit("")).cast("binary").alias(column_name)


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of `text` in bytes, which operators use to choose a task count."""
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as tuples of Python values."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, ROWS_PER_BATCH).columns
                )
            )


def chunk_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, yielding each once its size reaches `target_size`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by integer `keys` so that no group spans two batches.

    Yields each batch with an array of its group start offsets, followed by the batch length.
    """
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        starts = find_group_starts(*(pending[key].to_numpy() for key in keys))
        if len(starts) > 1:
            yield pending.slice(0, starts[-1]), starts
            pending = pending.slice(starts[-1])
    if pending is not None and pending.num_rows:
        yield pending, np.array([0, pending.num_rows])


def find_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the first row and of each row where any column changes value."""
    is_group_start = np.ones(len(columns[0]), bool)
    is_group_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_group_start)


def _run_task(function: Callable[[Batches], Batches], batches: Batches) -> Batches:
    yield from function(batches)
    release_memory()
