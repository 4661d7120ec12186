"""Transforms for the two standard jobs: trip KPIs and year-over-year revenue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmill.operators.rules import summarize_validation, log_validation_summary
from tripmill.operators.sizing import materialize
from tripmill.plans.transforms import JobContext, Transform, TransformOutput
from tripmill.reports import kpis
from tripmill.reports.revenue import yoy_growth_by_row_lag
from tripmill.trips import TRIP_RULES, trip_date, parse_trip_timestamps, with_zones

# Name of the side source that provides the trip job's zone lookup.
ZONE_SOURCE = "dimension"
ZONE_NAME_COLUMNS = ["Borough", "Zone"]


def trip_kpis(trips: DataFrame, context: JobContext) -> TransformOutput:
    """Validate trips, route invalid rows to the dead-letter output and compute the five KPI tables.

    A single scan aggregates the trips by zone, day and validation status, which feeds the error
    rate and all five KPIs. Only the dead-letter output rescans the trips. Without a zone lookup,
    the trips must already have `Borough` and `Zone` columns.
    """
    zones_df = context.side_tables.get(ZONE_SOURCE)
    if zones_df is not None:
        zone_keys = ["PULocationID"]
        zones_df = zones_df.select("LocationID", *ZONE_NAME_COLUMNS)
    elif {name.lower() for name in ZONE_NAME_COLUMNS} <= {
        name.lower() for name in trips.columns
    }:
        zone_keys = ZONE_NAME_COLUMNS
    else:
        raise ValueError(
            f"trips without Borough and Zone need the side source {ZONE_SOURCE!r}"
        )

    parsed_df = parse_trip_timestamps(TRIP_RULES.checked(trips))
    aggregated_df = kpis.aggregate_trips(
        parsed_df, *zone_keys, trip_date(), TRIP_RULES.verdict.alias("verdict")
    )
    aggregated_df = materialize(with_zones(aggregated_df, zones_df))
    # A zone duplicated in the lookup counts twice in the KPIs, but only once in the error rate.
    deduplicated_df = aggregated_df.select(
        *zone_keys, "trip_date", "verdict", "trips"
    ).distinct()
    summary = summarize_validation(
        deduplicated_df, col("verdict"), col("trips")
    ).first()
    log_validation_summary(summary.asDict())

    if context.quarantine_unclassified:
        rejected_df = TRIP_RULES.not_valid(trips)
        rejected_count = summary.total_rows - summary.valid_rows
    else:
        rejected_df = TRIP_RULES.invalid(trips)
        rejected_count = summary.invalid_rows
    tables = kpis.kpi_tables(aggregated_df.filter("verdict"))
    return TransformOutput(
        result=tables["total_trips_by_zone"],
        kpi_tables=tables,
        dead_letters=rejected_df if rejected_count else rejected_df.limit(0),
        dead_letter_count=rejected_count,
    )


def revenue_growth(revenue: DataFrame, context: JobContext) -> DataFrame:
    """Compute each product's year-over-year revenue growth using a 12-row lag."""
    return yoy_growth_by_row_lag(revenue)


# Built-in transforms, keyed by the name used in job files.
BUILTIN_TRANSFORMS: dict[str, Transform] = {
    "tlc_hvfhv_kpi": trip_kpis,
    "revenue_yoy_growth": revenue_growth,
}
