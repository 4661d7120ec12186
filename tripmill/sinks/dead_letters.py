"""Dead-letter sink that stores rejected rows unchanged as Parquet for later inspection."""

import logging

from pyspark.sql import DataFrame

from tripmill.sinks.files import rebalance_for_write
from tripmill.sinks.runs import RunTable

log = logging.getLogger(__name__)


def quarantine(
    rows: DataFrame,
    path: str | None,
    run_id: str | None = None,
    count: int | None = None,
) -> None:
    """Write rejected rows to the dead-letter directory, if one is configured.

    Without `run_id`, non-empty input is appended, so a retried job writes duplicates. With
    `run_id`, that run's partition is overwritten. Do not mix the two modes in one directory.
    Pass `count` if the row count is already known to skip the `isEmpty` check.
    """
    if not path:
        return
    if run_id is not None:
        RunTable(rows.sparkSession, path).replace(run_id, rebalance_for_write(rows))
        log.info("Stored the dead letters of run %s in %s", run_id, path)
    elif count or count is None and not rows.isEmpty():
        rebalance_for_write(rows).write.mode("append").parquet(path)
        log.info("Appended dead letters to %s", path)
