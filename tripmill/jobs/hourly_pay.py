"""Hourly driver pay, implemented as an example of a user-defined transform.

Job files can select it once this module is imported, for instance with `run --import`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tripmill.functions.numbers import or_nan, per_hour
from tripmill.plans.transforms import JobContext, TransformOutput, register_transform
from tripmill.trips import with_zones


@register_transform("hourly_driver_pay")
def hourly_driver_pay(trips: DataFrame, context: JobContext) -> TransformOutput:
    """Compute pay per hour driven for each service zone in the `zones` side source.

    Trips with negative pay are returned as dead letters.
    """
    pay = col("driver_pay")
    zone_totals = (
        trips.filter(or_nan(pay >= 0, pay) & (col("trip_time") > 0))
        .groupBy("PULocationID")
        .agg(
            count("*").alias("trips"),
            F.sum(pay).alias("pay"),
            F.sum(col("trip_time").cast("double")).alias("seconds"),
        )
    )
    hourly_rate = per_hour(F.sum("pay"), F.sum("seconds"))
    service_zone_pay = (
        with_zones(zone_totals, context.side_table("zones"))
        .groupBy("service_zone")
        .agg(F.sum("trips").alias("trip_count"), hourly_rate.alias("pay_per_hour"))
    )
    return TransformOutput(service_zone_pay, dead_letters=trips.filter(pay < 0))
