"""Per-product monthly revenue forecasts, each based on the product's own history."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    exp,
    first,
    lit,
    log,
    median,
    pmod,
    posexplode_outer,
    when,
)

from tripmill.catalog import query
from tripmill.functions.numbers import clamp, is_finite
from tripmill.functions.times import month_index
from tripmill.reports.revenue import monthly_totals, product_month_window
from tripmill.sources.tables import load

# First month of the quarter forecast by the `revenue_forecast` query.
FIRST_FORECAST_MONTH = date(2022, 1, 1)

# Cap on log revenue, so that exp() doesn't overflow a double.
MAX_LOG_REVENUE = 700


def forecast_revenue(
    reports: DataFrame, first_month: date, months: int = 3, min_history: int = 24
) -> DataFrame:
    """Forecast revenue for `months` months starting at `first_month`, using only earlier reports.

    A product's growth rate is the median of its year-over-year rates. Past values for the same
    calendar month are projected at that rate, and their median is the forecast. Medians are robust
    to months that were reported twice. Months without positive revenue are excluded.
    """
    start_month = lit(first_month.replace(day=1))
    revenue = col("revenue")
    valid_reports = reports.filter(
        col("product").isNotNull()
        & is_finite(revenue)
        & (col("report_month") < start_month)
    )
    prior_year = first("log_revenue").over(
        product_month_window().rangeBetween(-12, -12)
    )
    monthly_growth = median("yearly_change").over(Window.partitionBy("product")) / 12
    history = (
        monthly_totals(valid_reports)
        .withColumn("offset", month_index("report_month") - month_index(start_month))
        .withColumn("log_revenue", when(is_finite(revenue), log(revenue)))
        .withColumn("yearly_change", col("log_revenue") - prior_year)
        .withColumn("growth", coalesce(monthly_growth, lit(0.0)))
        .withColumn("level", col("log_revenue") - col("growth") * col("offset"))
    )

    def forecast_step(step: int) -> Column:
        is_same_month = pmod(col("offset") - step, lit(12)) == 0
        level = coalesce(median(when(is_same_month, col("level"))), median("level"))
        log_forecast = clamp(
            level + first("growth") * step, -MAX_LOG_REVENUE, MAX_LOG_REVENUE
        )
        return coalesce(exp(log_forecast), lit(0.0))

    forecasts = array(*map(forecast_step, range(months)))
    return (
        history.groupBy("product")
        .agg(count("*").alias("history_months"), forecasts.alias("forecasts"))
        .filter(col("history_months") >= min_history)
        .select("*", posexplode_outer("forecasts").alias("step", "forecast_revenue"))
        .withColumn("forecast_month", add_months(start_month, "step"))
        .select("product", "forecast_month", "history_months", "forecast_revenue")
    )


@query
def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast Q1 2022 revenue for each product with enough history."""
    return forecast_revenue(
        load(spark, data_dir, "monthly_revenue"), FIRST_FORECAST_MONTH
    )
