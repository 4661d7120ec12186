"""Data quality checks for the zone lookup table, and KPIs based on the cleaned lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    lower,
    mode,
    nullif,
    trim,
    when,
)

from tripmill.catalog import query
from tripmill.operators.joins import lookup_join
from tripmill.reports import kpis
from tripmill.sources.tables import load_tables


def audit_zone_lookup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips, lookup rows and extra rows from join fan-out for each zone ID."""
    trip_keys_df = trips.select(
        col("PULocationID").alias("location_id"), lit(True).alias("is_trip")
    )
    lookup_keys_df = zones.select("LocationID", lit(False)).filter(
        col("LocationID").isNotNull()
    )
    trip_count = col("trip_count")
    lookup_rows = col("lookup_rows")
    status = (
        when(lookup_rows == 0, "missing")
        .when(lookup_rows > 1, "repeated")
        .when(trip_count == 0, "unused")
        .otherwise("ok")
    )
    return (
        trip_keys_df.union(lookup_keys_df)
        .groupBy("location_id")
        .agg(
            count_if("is_trip").alias("trip_count"),
            count_if(~col("is_trip")).alias("lookup_rows"),
        )
        .withColumn("status", status)
        .withColumn("extra_rows", trip_count * greatest(lookup_rows - 1, lit(0)))
    )


def normalize_boroughs(zones: DataFrame) -> DataFrame:
    """Return one `Borough` per `LocationID`, normalized to its most frequent spelling.

    Names are trimmed and matched case-insensitively. Ties, and IDs listed in several boroughs,
    resolve to the first name in alphabetical order.
    """
    trimmed_df = zones.select(
        "LocationID", nullif(trim("Borough"), lit("")).alias("spelling")
    )
    keyed_df = trimmed_df.dropna().withColumn("name", lower("spelling"))
    canonical_names_df = keyed_df.groupBy("name").agg(
        mode("spelling", deterministic=True).alias("Borough")
    )
    normalized_df = lookup_join(keyed_df, canonical_names_df, ["name"])
    return normalized_df.groupBy("LocationID").agg(F.min("Borough").alias("Borough"))


@query
def zone_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, duplicate and unused IDs in the zone lookup table."""
    return audit_zone_lookup(*load_tables(spark, data_dir, "trips", "zones"))


@query
def repaired_borough_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute borough KPIs after deduplicating the zone lookup and normalizing borough names."""
    trips, zones = load_tables(spark, data_dir, "trips", "zones")
    return kpis.borough_overview(
        kpis.aggregate_trips_by_zone(trips, normalize_boroughs(zones))
    )
