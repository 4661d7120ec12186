"""Correction reports: restatements of published metrics and the history of each corrected trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, when

from tripmill.catalog import query
from tripmill.corrections import (
    AMENDABLE_COLUMNS,
    CHANGE_COLUMNS,
    RECENCY_COLUMNS,
    VOID,
    get_latest_changes,
    filter_valid_corrections,
    with_corrections,
)
from tripmill.operators.ordering import with_lag
from tripmill.operators.sizing import materialize
from tripmill.sources.tables import load, load_tables
from tripmill.trips import TRIP_RULES, trip_date


def restate_days(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Compare reported and restated valid trips, fares and pay for each day with a corrected trip.

    An amendment can make a trip valid or invalid. Corrections with no matching trip are ignored.
    """
    valid_amounts = when(
        TRIP_RULES.verdict, struct("base_passenger_fare", "driver_pay")
    )
    reported = trips.select(
        "trip_id", trip_date(), *AMENDABLE_COLUMNS, valid_amounts.alias("reported")
    )
    return (
        with_corrections(reported, get_latest_changes(corrections))
        .withColumn(
            "restated", when(~col("change_kind").eqNullSafe(VOID), valid_amounts)
        )
        .groupBy("trip_date")
        .agg(
            count("change_kind").alias("corrected_trips"),
            count("reported").alias("reported_trips"),
            count("restated").alias("restated_trips"),
            F.sum("reported.base_passenger_fare").alias("reported_fare"),
            F.sum("restated.base_passenger_fare").alias("restated_fare"),
            F.sum("reported.driver_pay").alias("reported_pay"),
            F.sum("restated.driver_pay").alias("restated_pay"),
        )
        .filter(col("corrected_trips") > 0)
    )


def periods_in_force(corrections: DataFrame) -> DataFrame:
    """Deduplicate valid corrections and add each successor's ID and issue time, null if current."""
    deduped = materialize(
        filter_valid_corrections(corrections).select(*CHANGE_COLUMNS).distinct()
    )
    versioned = deduped.withColumn("stamp", struct(*RECENCY_COLUMNS))
    newest_first = [desc(name) for name in RECENCY_COLUMNS]
    return with_lag(
        versioned, ["trip_id"], newest_first, "stamp", 1, "successor"
    ).select(
        *CHANGE_COLUMNS,
        col("successor.correction_id").alias("replaced_by"),
        col("successor.issued_at").alias("replaced_at"),
    )


@query
def daily_kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily trips, fares and pay before and after corrections, for the affected days."""
    return restate_days(*load_tables(spark, data_dir, "trips", "trip_corrections"))


@query
def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of corrected trips, with each correction's effective period."""
    return periods_in_force(load(spark, data_dir, "trip_corrections"))
