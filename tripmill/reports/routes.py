"""Reports on zone-to-zone routes and the route graph."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    first,
    lag,
    lit,
    sqrt,
    struct,
    try_divide,
)

from tripmill.catalog import query
from tripmill.functions.numbers import is_finite
from tripmill.functions.times import month_index
from tripmill.operators.joins import lookup_join
from tripmill.operators.pagerank import page_rank
from tripmill.operators.paths import shortest_paths
from tripmill.operators.quantiles import exact_quantile
from tripmill.operators.ranking import top_k_per_key
from tripmill.operators.sizing import materialize
from tripmill.sources.tables import load, load_tables
from tripmill.trips import (
    MAX_SPEED_MPH,
    ROUTE_COLUMNS,
    pickup_month,
    speed_mph,
    valid_trips,
)


def busiest_routes(trips: DataFrame, zones: DataFrame, places: int = 10) -> DataFrame:
    """Return each pickup borough's top routes by trip count, grouped by zone name, with ties."""
    routes_df = (
        valid_trips(trips)
        .groupBy(*ROUTE_COLUMNS)
        .agg(count("*").alias("trips"), F.sum("base_passenger_fare").alias("fares"))
    )
    zone_names_df = zones.select("LocationID", "Borough", "Zone")
    for prefix, join_key in zip(("pickup", "dropoff"), ROUTE_COLUMNS):
        lookup_df = zone_names_df.toDF(join_key, f"{prefix}_borough", f"{prefix}_zone")
        routes_df = lookup_join(routes_df, lookup_df, [join_key], "inner")
    route_stats_df = routes_df.groupBy(
        "pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone"
    ).agg(
        F.sum("trips").alias("trip_count"),
        (F.sum("fares") / F.sum("trips")).alias("avg_fare"),
    )
    return top_k_per_key(
        route_stats_df, ["pickup_borough"], "trip_count", places, "route_rank"
    )


def filter_paid_trips(trips: DataFrame) -> DataFrame:
    """Return valid trips that have a route and a finite, positive fare."""
    fare = col("base_passenger_fare")
    return valid_trips(trips, *ROUTE_COLUMNS).filter((fare > 0) & is_finite(fare))


def overpriced_trips(
    trips: DataFrame, factor: float = 1.5, min_trips: int = 5
) -> DataFrame:
    """Return paid trips above `factor` times the median fare of routes with `min_trips` or more."""
    paid_df = filter_paid_trips(trips)
    fare = col("base_passenger_fare")
    medians_df = exact_quantile(
        paid_df, ROUTE_COLUMNS, "base_passenger_fare", 50, "median_fare", "route_trips"
    )
    return (
        lookup_join(
            paid_df,
            medians_df.filter(col("route_trips") >= min_trips),
            ROUTE_COLUMNS,
            "inner",
        )
        .filter(fare > factor * col("median_fare"))
        .select("trip_id", *ROUTE_COLUMNS, fare, "median_fare", "route_trips")
    )


def price_index(trips: DataFrame) -> DataFrame:
    """Compute each operator's monthly Fisher price index (previous month = 100).

    Only routes served in both months are compared. Unlike the mean fare, the index controls for
    shifts between long and short routes: it prices each month's trips at both months' mean fare
    per route.
    """
    route_window = Window.partitionBy("license_num", *ROUTE_COLUMNS).orderBy(
        month_index("pickup_month")
    )
    route_stats = struct(
        count("*").alias("trips"), avg("base_passenger_fare").alias("fare")
    )

    def weighted_price_ratio(weight_col: str) -> Column:
        current, previous = (
            F.sum(col(fare_col) * col(weight_col))
            for fare_col in ("now.fare", "before.fare")
        )
        return try_divide(current, previous)

    fisher_index = 100 * sqrt(
        weighted_price_ratio("before.trips") * weighted_price_ratio("now.trips")
    )
    return (
        filter_paid_trips(trips.filter(col("pickup_datetime").isNotNull()))
        .groupBy("license_num", *ROUTE_COLUMNS, pickup_month())
        .agg(route_stats.alias("now"))
        .withColumn("before", first("now").over(route_window.rangeBetween(-1, -1)))
        .filter(col("before").isNotNull())
        .groupBy("license_num", "pickup_month")
        .agg(
            count("*").alias("compared_routes"),
            F.sum("now.trips").alias("compared_trips"),
            fisher_index.alias("price_index"),
        )
    )


def monthly_churn(trips: DataFrame) -> DataFrame:
    """Count each operator's retained, new and lost routes against the previous calendar month."""
    month = month_index("pickup_month")
    route_window = Window.partitionBy("license_num", *ROUTE_COLUMNS).orderBy(month)
    prev_month_window = (
        Window.partitionBy("license_num").orderBy(month).rangeBetween(-1, -1)
    )
    prev_active_routes = coalesce(
        first("active_routes").over(prev_month_window), lit(0)
    )
    return (
        valid_trips(trips, *ROUTE_COLUMNS, "pickup_datetime")
        .select("license_num", pickup_month(), *ROUTE_COLUMNS)
        .distinct()
        .withColumn("kept", month - lag(month).over(route_window) == 1)
        .groupBy("license_num", "pickup_month")
        .agg(count("*").alias("active_routes"), count_if("kept").alias("kept_routes"))
        .withColumn("new_routes", col("active_routes") - col("kept_routes"))
        .withColumn("lost_routes", prev_active_routes - col("kept_routes"))
    )


def flow_rank(trips: DataFrame) -> DataFrame:
    """Compute the PageRank of each zone, using routes as edges weighted by trip count."""
    edges_df = (
        valid_trips(trips, *ROUTE_COLUMNS)
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .toDF("source", "target", "weight")
    )
    return page_rank(edges_df).withColumnRenamed("node", "location_id")


def travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute shortest-path and direct travel times for all connected zone pairs.

    Edges are routes with at least `min_trips` plausible trips, weighted by median trip time.
    """
    interzone_df = valid_trips(trips, *ROUTE_COLUMNS).filter(
        (speed_mph() < MAX_SPEED_MPH) & (col("PULocationID") != col("DOLocationID"))
    )
    edges_df = materialize(
        exact_quantile(interzone_df, ROUTE_COLUMNS, "trip_time", 50, "median", "trips")
        .filter(col("trips") >= min_trips)
        .select(*ROUTE_COLUMNS, "median")
        .toDF("source", "target", "weight")
    )
    travel_times_df = lookup_join(
        shortest_paths(edges_df), edges_df, ["source", "target"]
    )
    return travel_times_df.toDF(
        "from_location", "to_location", "travel_seconds", "direct_seconds"
    )


@query
def top_routes_per_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes for each pickup borough."""
    return busiest_routes(*load_tables(spark, data_dir, "trips", "zones"))


@query
def fares_above_route_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that cost more than 1.5 times their route's median fare."""
    return overpriced_trips(load(spark, data_dir, "trips"))


@query
def fare_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's month-over-month fare index on like-for-like routes."""
    return price_index(load(spark, data_dir, "trips"))


@query
def route_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month route churn per operator."""
    return monthly_churn(load(spark, data_dir, "trips"))


@query
def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank over the observed trip flows."""
    return flow_rank(load(spark, data_dir, "trips"))


@query
def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zone-to-zone travel times, including pairs with no direct trips."""
    return travel_times(load(spark, data_dir, "trips"))
