"""Revenue growth, trend and ranking reports by `product` and `report_month`.

Unlike `yoy_growth_by_row_lag`, the other reports first aggregate to one row per product and
calendar month, so window sizes are bounded regardless of how often a product reports.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    greatest,
    lag,
    lit,
    when,
    year,
)

from tripmill.catalog import query
from tripmill.functions.numbers import growth_percent, percent, sum_counts
from tripmill.functions.times import month_index, month_start
from tripmill.operators.joins import lookup_join
from tripmill.operators.ordering import with_lag
from tripmill.operators.ranking import top_k_per_key
from tripmill.operators.sizing import materialize
from tripmill.sources.tables import load


def with_prev_year_revenue(reports: DataFrame) -> DataFrame:
    """Add `prev_year_revenue`, the product's revenue lagged by 12 rows.

    Ties within a month are broken by revenue to keep the result deterministic.
    """
    order_cols = ["report_month", "revenue"]
    return with_lag(
        reports, ["product"], order_cols, "revenue", 12, "prev_year_revenue"
    )


def yoy_growth_by_row_lag(reports: DataFrame) -> DataFrame:
    """Compute year-over-year growth with a 12-row lag, keeping all input columns.

    Assumes one report per month: a missing or duplicate month shifts the comparison. Use
    `series_gaps` to detect such series, or `growth_over_calendar_year`, which is unaffected.
    """
    growth_pct = F.round(growth_percent("revenue", "prev_year_revenue"), 2)
    lagged_df = with_prev_year_revenue(reports).filter(
        col("prev_year_revenue").isNotNull()
    )
    return lagged_df.withColumn("yoy_growth_pct", growth_pct)


def monthly_totals(reports: DataFrame) -> DataFrame:
    """Sum revenue per product and calendar month, excluding rows with a null date or revenue."""
    return (
        reports.filter(col("report_month").isNotNull() & col("revenue").isNotNull())
        .groupBy("product", month_start("report_month").alias("report_month"))
        .agg(F.sum("revenue").alias("revenue"))
    )


def product_month_window() -> WindowSpec:
    """Return a per-product window ordered by month index, so range frames count calendar months."""
    return Window.partitionBy("product").orderBy(month_index("report_month"))


def growth_over_calendar_year(reports: DataFrame) -> DataFrame:
    """Compute revenue growth against the same month of the previous year, where available."""
    prev_year_revenue = first("revenue").over(
        product_month_window().rangeBetween(-12, -12)
    )
    monthly_df = monthly_totals(reports).withColumn(
        "prev_year_revenue", prev_year_revenue
    )
    return monthly_df.withColumn(
        "yoy_growth_pct", growth_percent("revenue", "prev_year_revenue")
    )


def trailing_totals(reports: DataFrame) -> DataFrame:
    """Compute trailing 12-month and year-to-date revenue for each reported month."""
    trailing_window = product_month_window().rangeBetween(-11, 0)
    ytd_window = Window.partitionBy("product", year("report_month")).orderBy(
        "report_month"
    )
    return monthly_totals(reports).withColumns(
        {
            "trailing_revenue": F.sum("revenue").over(trailing_window),
            "months_present": count("*").over(trailing_window),
            "year_to_date": F.sum("revenue").over(ytd_window),
        }
    )


def series_gaps(reports: DataFrame) -> DataFrame:
    """Count missing months, duplicate months and rows with a null date for each product."""
    month = col("report_month")
    row_count = col("count")
    gap_months = (
        month_index(month) - lag(month_index(month)).over(product_month_window()) - 1
    )
    product_stats_df = (
        reports.groupBy("product", month_start(month).alias("report_month"))
        .count()
        .withColumn("gap", coalesce(gap_months.cast("long"), lit(0)))
        .groupBy("product")
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_counts(when(month.isNull(), row_count)).alias("undated_rows"),
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            F.sum("gap").alias("missing_months"),
            F.max("gap").alias("longest_gap"),
            count_if(month.isNotNull() & (row_count > 1)).alias("repeated_months"),
        )
    )
    max_issue_count = greatest("undated_rows", "missing_months", "repeated_months")
    return product_stats_df.withColumn("is_regular", max_issue_count == 0)


def top_products(reports: DataFrame, places: int = 10) -> DataFrame:
    """Return each month's top products by revenue, including ties, with their revenue share."""
    monthly_df = materialize(
        monthly_totals(reports).withColumn("revenue", F.round("revenue", 2))
    )
    # Round the total too, so that offsetting amounts sum to exactly zero.
    totals_df = monthly_df.groupBy("report_month").agg(
        F.round(F.sum("revenue"), 2).alias("total")
    )
    top_df = top_k_per_key(
        monthly_df, ["report_month"], "revenue", places, "revenue_rank"
    )
    share_pct = percent("revenue", "total").alias("share_pct")
    return lookup_join(top_df, totals_df, ["report_month"], null_safe=True).select(
        "report_month", "product", "revenue", "revenue_rank", share_pct
    )


@query
def revenue_with_earlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each revenue report with the lagged revenue used by the year-over-year job."""
    return with_prev_year_revenue(load(spark, data_dir, "monthly_revenue"))


@query
def revenue_yoy_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year revenue growth by calendar month."""
    return growth_over_calendar_year(load(spark, data_dir, "monthly_revenue"))


@query
def revenue_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 12-month and year-to-date revenue per product."""
    return trailing_totals(load(spark, data_dir, "monthly_revenue"))


@query
def revenue_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag irregular product series that would make a row-based lag inaccurate."""
    return series_gaps(load(spark, data_dir, "monthly_revenue"))


@query
def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each month."""
    return top_products(load(spark, data_dir, "monthly_revenue"))
