"""Test year-over-year growth and related revenue reports against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal, table
from tripmill.reports import revenue
from tripmill.sources.tables import SCHEMAS


def month(offset: int) -> date:
    return date(2020 + offset // 12, offset % 12 + 1, 1)


@pytest.fixture
def reports(spark):
    revenue_overrides = {
        0: 100.0,
        1: 0.0,
        2: None,
        3: -50.0,
        12: 110.0,
        15: -25.0,
        16: None,
    }
    complete_series = [
        ("A", month(n), revenue_overrides.get(n, 10.0)) for n in range(17)
    ]
    series_with_gap = [("B", month(n), 100.0 + n) for n in range(14) if n != 5]
    short_series = [("C", month(n), 100.0 + n) for n in range(12)]
    return table(
        spark,
        SCHEMAS["monthly_revenue"],
        complete_series + series_with_gap + short_series,
    )


def test_yoy_growth_lags_by_row_and_preserves_extra_columns(reports, either_size):
    assert_rows_equal(
        revenue.yoy_growth_by_row_lag(reports.withColumn("note", lit("kept"))),
        [
            ("A", month(12), 110.0, "kept", 100.0, 10.0),
            ("A", month(13), 10.0, "kept", 0.0, None),
            ("A", month(15), -25.0, "kept", -50.0, -50.0),
            ("A", month(16), None, "kept", 10.0, None),
            ("B", month(13), 113.0, "kept", 100.0, 13.0),
        ],
    )


def test_calendar_growth_is_not_shifted_by_missing_month(reports):
    growth_df = (
        revenue.growth_over_calendar_year(reports).filter("product = 'B'").dropna()
    )
    assert_rows_equal(
        growth_df.select("report_month", "prev_year_revenue"),
        [(month(12), 100.0), (month(13), 101.0)],
    )


def test_series_gaps_detects_missing_months(reports):
    assert_rows_equal(
        revenue.series_gaps(reports).select("product", "missing_months", "is_regular"),
        [("A", 0, True), ("B", 1, False), ("C", 0, True)],
    )


def test_revenue_share_is_null_when_monthly_total_is_zero(spark):
    rows = [
        (product, month(0), amount) for product, amount in zip("abc", (0.1, 0.2, -0.3))
    ]
    top_df = revenue.top_products(
        table(spark, SCHEMAS["monthly_revenue"], rows), places=2
    )
    assert_rows_equal(
        top_df.drop("report_month", "revenue"), [("b", 1, None), ("a", 2, None)]
    )
