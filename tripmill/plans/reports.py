"""Expose reports as transforms, so that a job file can run them with any source and sink.

A report's first DataFrame argument is the job's main source. Each additional one is the side source
with the same name as the parameter, such as `zones`.
"""

import inspect
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripmill import trips
from tripmill.operators.profiling import profile_columns
from tripmill.plans.transforms import SOURCE_VIEW, JobContext, Transform
from tripmill.reports import (
    deliveries,
    demand,
    kpis,
    pay,
    quality,
    restatements,
    revenue,
    routes,
    service,
    zones,
)

Report = Callable[..., DataFrame]

# Reports, keyed by the name of the query that runs them on the standard tables.
REPORTS: dict[str, Report] = {
    "arrival_lag_percentiles": deliveries.arrival_lags,
    "demand_surges": demand.surges,
    "peak_concurrent_trips": demand.fleet_peaks,
    "unserved_zones": demand.coverage_gaps,
    "weekly_demand_profile": demand.weekly_profile,
    "zone_demand_trend": demand.daily_trend,
    "zone_net_flow": demand.net_flow,
    "trip_kpi_rollup": kpis.roll_up_zones,
    "driver_pay_floor_audit": pay.audit_pay_floor,
    "base_error_rate_alerts": quality.error_rates_by_base,
    "dead_letter_reasons": quality.faults_by_operator,
    "outlier_cut_report": quality.outlier_cuts,
    "quality_error_rate": quality.check_error_rate,
    "unclassified_trips": quality.missing_measures,
    "correction_history": restatements.periods_in_force,
    "daily_kpi_restatement": restatements.restate_days,
    "revenue_series_gaps": revenue.series_gaps,
    "revenue_trailing_year": revenue.trailing_totals,
    "revenue_yoy_calendar": revenue.growth_over_calendar_year,
    "top_products_by_month": revenue.top_products,
    "fare_price_index": routes.price_index,
    "fares_above_route_norm": routes.overpriced_trips,
    "route_churn": routes.monthly_churn,
    "top_routes_per_borough": routes.busiest_routes,
    "zone_flow_rank": routes.flow_rank,
    "zone_travel_times": routes.travel_times,
    "approx_speed_percentiles": service.speed_percentiles,
    "missed_shared_matches": service.missed_matches,
    "sampled_wait_preview": service.preview_waits,
    "wait_time_percentiles": service.wait_percentiles,
    "zone_lookup_audit": zones.audit_zone_lookup,
    "enriched_trips": trips.enrich,
}


def as_transform(report: Report) -> Transform:
    """Adapt a function of one or more DataFrames to the job runner's transform interface."""
    parameters = inspect.signature(report).parameters.values()
    _, *side_source_names = [
        param.name for param in parameters if param.default is param.empty
    ]

    def transform(source: DataFrame, context: JobContext) -> DataFrame:
        return report(source, *map(context.side_table, side_source_names))

    return transform


def profile_sources(source: DataFrame, context: JobContext) -> DataFrame:
    """Profile every column of each of a job's sources, labeling the rows with `source_name`."""
    profiles = (
        profile_columns(df).select(lit(name).alias("source_name"), "*")
        for name, df in {SOURCE_VIEW: source, **context.side_tables}.items()
    )
    return reduce(DataFrame.union, profiles)


REPORT_TRANSFORMS = {
    **{name: as_transform(report) for name, report in REPORTS.items()},
    "profile_sources": profile_sources,
}
