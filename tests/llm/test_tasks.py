"""Test memory retention in Python workers, which Spark reuses across tasks."""

import os
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa

from tests.support import collect_rows
from tripmill.llm.tasks import map_batches


def test_idle_worker_releases_memory_freed_by_task(spark):
    def get_rss_bytes(pid: int) -> int:
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    def allocate_memory(batches):
        list(batches)
        blocks = [np.ones(32 << 10, np.uint8) for _ in range(6400)]
        # Fragment the heap by keeping a few blocks alive after the task, as a cache would.
        sys.kept_blocks = blocks[99::100]
        yield pa.record_batch(
            {"pid": [os.getpid()], "busy": [get_rss_bytes(os.getpid())]}
        )

    result_df = map_batches(
        spark.range(1, numPartitions=1), allocate_memory, "pid long, busy long"
    )
    ((pid, rss_during_task),) = collect_rows(result_df)
    assert rss_during_task - get_rss_bytes(pid) > 150 << 20
