"""SparkSession setup for the CLI, and helpers for running concurrent actions in one session.

Library functions use the session they are given and never modify its configuration.
"""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

JOB_SETTINGS = {
    # SQL in job files expects division by zero and invalid casts to return null rather than fail.
    "spark.sql.ansi.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

STREAM_SETTINGS = {
    # Keep state off-heap and upload only each micro-batch's changelog to the checkpoint.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No stream uses a watermark, so no-data micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(app_name: str) -> SparkSession:
    """Build a session with the Spark UI disabled. SQL configs from spark-submit take precedence."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    submit_conf = spark.sparkContext.getConf()
    for key, value in (JOB_SETTINGS | STREAM_SETTINGS).items():
        if not submit_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def create_child_session(
    spark: SparkSession, overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with isolated temp views, using the parent's config plus `overrides`."""
    child = spark.newSession()
    inherited_conf = child.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited_conf.get(key) != value:
            if child.conf.isModifiable(key) or key.startswith(
                ("spark.tripmill.", "spark.etl.")
            ):
                child.conf.set(key, value)
    return child


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action for each item concurrently, so that small jobs share the cluster.

    Waits for all actions to finish, then raises the first failure in the order of `items`, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
