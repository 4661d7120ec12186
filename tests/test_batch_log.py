"""Test the streaming batch log: write amplification, crash recovery and idempotent replay."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal, get_data_file_mtimes
from tripmill.sinks import batch_log
from tripmill.sinks.batch_log import BatchLog
from tripmill.sinks.manifests import Manifest

SCHEMA = StructType().add("id", "long")


def test_batch_writes_only_new_rows_except_during_compaction(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    rows_written = []
    for batch_id in range(20):
        mtimes_before = get_data_file_mtimes(tmp_path)
        log.add(
            batch_id, spark.range(10 * batch_id, 10 * batch_id + 10, numPartitions=1)
        )
        new_files = get_data_file_mtimes(tmp_path).keys() - mtimes_before.keys()
        rows_written.append(
            sum(pq.read_metadata(tmp_path / file).num_rows for file in new_files)
        )
    assert rows_written == ([10] * 7 + [80]) * 2 + [10] * 4
    assert len(log.read().inputFiles()) == 6
    assert_rows_equal(log.read(), zip(range(200)))


def test_read_scans_only_requested_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_log, "FAN_IN", 2)
    log = BatchLog(spark, str(tmp_path), SCHEMA, folder_by=col("id") % 3)
    for batch_id, (start, stop) in enumerate([(0, 4), (4, 4), (4, 5), (5, 9), (9, 12)]):
        log.add(batch_id, spark.range(start, stop))
    assert_rows_equal(log.read([1, 7]), zip(range(1, 12, 3)))
    assert {Path(file).parent.name for file in log.read([1]).inputFiles()} == {
        "folder=1"
    }
    assert_rows_equal(log.read(), zip(range(12)))


def test_compaction_is_idempotent_after_crash_or_replay(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_log, "FAN_IN", 2)
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    log.add(0, spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Manifest, "publish", lambda *args: 1 / 0)
        log.add(1, spark.range(1, 2))
    assert_rows_equal(log.read(), [(0,)])
    for _ in range(2):
        log.add(1, spark.range(1, 2))
    assert_rows_equal(log.read(), [(0,), (1,)])
    with pytest.raises(ValueError, match="another checkpoint"):
        log.add(0, spark.range(1))
