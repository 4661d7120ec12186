"""Scorecards for operators and their dispatching bases, computed from valid trips."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, desc

from tripmill.catalog import query
from tripmill.sources.tables import load
from tripmill.trips import is_shared_request, pickup_month, valid_trips, was_matched


def _group_by_operator_month(spark: SparkSession, data_dir: str) -> GroupedData:
    return valid_trips(load(spark, data_dir, "trips")).groupBy(
        "license_num", pickup_month()
    )


@query
def operator_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per operator and month."""
    return _group_by_operator_month(spark, data_dir).agg(count("*").alias("trip_count"))


@query
def operator_trip_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average duration, fare and tip per operator and month."""
    return _group_by_operator_month(spark, data_dir).agg(
        avg("trip_time").alias("avg_trip_seconds"),
        avg("base_passenger_fare").alias("avg_fare"),
        avg("tips").alias("avg_tips"),
    )


@query
def operator_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum fares, tolls, tips and driver pay per operator and month."""
    return _group_by_operator_month(spark, data_dir).agg(
        F.sum("base_passenger_fare").alias("total_fare"),
        F.sum("tolls").alias("total_tolls"),
        F.sum("tips").alias("total_tips"),
        F.sum("driver_pay").alias("total_driver_pay"),
    )


@query
def operator_shared_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared-ride requests, matches and unrequested matches per operator and month."""
    return _group_by_operator_month(spark, data_dir).agg(
        count_if(is_shared_request()).alias("shared_requests"),
        count_if(is_shared_request() & was_matched()).alias("shared_matches"),
        count_if(~is_shared_request() & was_matched()).alias("unrequested_matches"),
    )


@query
def bases_by_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per dispatching base, sorted by count descending."""
    return (
        valid_trips(load(spark, data_dir, "trips"))
        .groupBy("dispatching_base_num")
        .agg(count("*").alias("trip_count"))
        .orderBy(desc("trip_count"), "dispatching_base_num")
    )
