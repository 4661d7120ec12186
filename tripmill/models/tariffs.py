"""Estimate each operator's effective tariff from the fares it charged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, var_pop, when

from tripmill.catalog import query
from tripmill.functions.numbers import is_finite
from tripmill.sources.tables import load
from tripmill.trips import filter_plausible_speeds

# If less than this fraction of the variance in minutes is independent of miles, the two are
# collinear up to rounding error and their coefficients can't be estimated separately.
COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit each operator's base charge, price per mile and price per minute by least squares.

    With two predictors the fit has a closed form in means and covariances, so all operators are
    fitted in one aggregation. The estimates are null where there is no unique solution.
    """
    miles = col("trip_miles")
    minutes = col("trip_time") / 60
    fare = col("base_passenger_fare")
    moments = (
        filter_plausible_speeds(
            trips.filter((col("trip_time") > 0) & (fare > 0) & is_finite(fare))
        )
        .groupBy("license_num")
        .agg(
            count("*").alias("trip_count"),
            avg(miles).alias("mean_miles"),
            avg(minutes).alias("mean_minutes"),
            avg(fare).alias("mean_fare"),
            var_pop(miles).alias("miles_miles"),
            var_pop(minutes).alias("minutes_minutes"),
            var_pop(fare).alias("fare_fare"),
            covar_pop(miles, minutes).alias("miles_minutes"),
            covar_pop(miles, fare).alias("miles_fare"),
            covar_pop(minutes, fare).alias("minutes_fare"),
            ((F.min(miles) < F.max(miles)) & (F.min(minutes) < F.max(minutes))).alias(
                "both_vary"
            ),
        )
        .filter(col("trip_count") >= min_trips)
    )
    m = moments
    variance_product = m.miles_miles * m.minutes_minutes
    raw_determinant = variance_product - m.miles_minutes * m.miles_minutes
    determinant = when(
        m.both_vary & (raw_determinant > COLLINEARITY_TOLERANCE * variance_product),
        raw_determinant,
    )
    per_mile = (
        m.miles_fare * m.minutes_minutes - m.minutes_fare * m.miles_minutes
    ) / determinant
    per_minute = (
        m.minutes_fare * m.miles_miles - m.miles_fare * m.miles_minutes
    ) / determinant
    residual_variance = (
        m.fare_fare - per_mile * m.miles_fare - per_minute * m.minutes_fare
    )
    return moments.select(
        "license_num",
        "trip_count",
        (m.mean_fare - per_mile * m.mean_miles - per_minute * m.mean_minutes).alias(
            "base_charge"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        when(residual_variance < 0, 0.0)
        .otherwise(sqrt(residual_variance))
        .alias("rmse"),
    )


@query
def fare_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each operator's charge per trip, per mile and per minute."""
    return fit_tariffs(load(spark, data_dir, "trips"))
