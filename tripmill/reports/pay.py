"""Audit of driver pay against the minimum rates filed by operators."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, when

from tripmill.catalog import query
from tripmill.functions.numbers import is_finite
from tripmill.operators.joins import lookup_join
from tripmill.operators.versions import get_latest_per_key
from tripmill.sources.tables import load_tables
from tripmill.trips import pickup_month, trip_date, valid_trips

# Allowed shortfall below the minimum pay, to account for rounding.
PAY_TOLERANCE = 0.01


def build_rate_periods(rates: DataFrame) -> DataFrame:
    """Add an exclusive end date (`effective_until`) to each rate, null for an operator's latest.

    Rows containing nulls are dropped. Rates are deduplicated by operator and effective date,
    keeping the highest `rate_id`, so an operator's periods never overlap.
    """
    for column in rates.columns:
        rates = rates.filter(col(column).isNotNull())
    deduped_rates = get_latest_per_key(
        rates, ["license_num", "effective_from"], ["rate_id"]
    )
    window = Window.partitionBy("license_num").orderBy("effective_from")
    return deduped_rates.withColumn(
        "effective_until", lead("effective_from").over(window)
    )


def with_effective_rate(trips: DataFrame, rates: DataFrame) -> DataFrame:
    """Left join each trip to its operator's rate as of the pickup date."""
    pickup_date = trip_date()
    end_date = col("effective_until")
    is_effective = (pickup_date >= col("effective_from")) & (
        end_date.isNull() | (pickup_date < end_date)
    )
    return lookup_join(
        trips, build_rate_periods(rates), ["license_num"], condition=is_effective
    )


def audit_pay_floor(trips: DataFrame, rates: DataFrame) -> DataFrame:
    """Count trips paid below the minimum and sum their shortfall, per operator and month."""
    auditable_trips = valid_trips(trips, "pickup_datetime").filter(
        is_finite("trip_miles") & is_finite("driver_pay")
    )
    min_pay = (
        col("per_mile") * col("trip_miles") + col("per_minute") * col("trip_time") / 60
    )
    shortfall = min_pay - col("driver_pay")
    is_underpaid = shortfall > PAY_TOLERANCE
    return (
        with_effective_rate(auditable_trips, rates)
        .groupBy("license_num", pickup_month())
        .agg(
            count("*").alias("trip_count"),
            count_if(col("rate_id").isNull()).alias("unrated_trips"),
            count_if(is_underpaid).alias("underpaid_trips"),
            F.sum(when(is_underpaid, shortfall).otherwise(0.0)).alias(
                "total_shortfall"
            ),
        )
    )


@query
def driver_pay_floor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report driver pay below the effective minimum rate, per operator and month."""
    return audit_pay_floor(*load_tables(spark, data_dir, "trips", "pay_rates"))
