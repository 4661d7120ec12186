"""Corrections that amend or void a trip. Only the latest correction per trip is applied."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from tripmill.operators.joins import lookup_join
from tripmill.operators.versions import get_latest_per_key

AMEND = "amend"
VOID = "void"
AMENDABLE_COLUMNS = ["trip_miles", "trip_time", "base_passenger_fare", "driver_pay"]
CHANGE_COLUMNS = [
    "trip_id",
    "correction_id",
    "issued_at",
    "change_kind",
    *AMENDABLE_COLUMNS,
]

# Corrections are ordered by issue time, with ties broken by the highest correction ID.
RECENCY_COLUMNS = ["issued_at", "correction_id"]


def filter_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Keep corrections with a non-null `trip_id` and a `change_kind` of exactly amend or void."""
    return corrections.filter(
        col("change_kind").isin(AMEND, VOID) & col("trip_id").isNotNull()
    )


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction for each trip."""
    return get_latest_per_key(
        filter_valid_corrections(corrections), ["trip_id"], RECENCY_COLUMNS
    )


def get_latest_changes(corrections: DataFrame) -> DataFrame:
    """Return `latest_corrections`, dropping free-text columns first to reduce shuffle size."""
    return latest_corrections(corrections.select(*CHANGE_COLUMNS))


def with_corrections(trips: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply each trip's correction to all its rows, and add `change_kind` and `correction_id`.

    A null in an amendment keeps the original value. Voided trips are flagged, not removed.
    """
    changes = latest_changes.select(
        "trip_id",
        "change_kind",
        "correction_id",
        struct(*AMENDABLE_COLUMNS).alias("_new"),
    )
    amendment = when(col("change_kind") == AMEND, col("_new"))
    return (
        lookup_join(trips, changes, ["trip_id"])
        .withColumns(
            {name: coalesce(amendment[name], name) for name in AMENDABLE_COLUMNS}
        )
        .drop("_new")
    )
