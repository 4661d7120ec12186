"""Row validation using three-valued logic.

A row is valid if it passes every rule and invalid if it fails at least one. A null neither
passes nor fails a rule, so a row with a null and no failed rule is unclassified.
"""

import logging
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tripmill.functions.numbers import or_nan, percent, sum_counts

log = logging.getLogger(__name__)

ALERT_THRESHOLD_PCT = 1


@dataclass(frozen=True)
class Rule:
    """A constraint on one numeric column, such as `Rule("bad_fare", "fare", ">= 0")`."""

    fault: str
    column: str
    requirement: str

    @property
    def holds(self) -> Column:
        """Whether the row passes the rule, or null if the column is null."""
        return expr(f"`{self.column}` {self.requirement}")

    def selects(self, df: DataFrame, outcome: bool) -> Column:
        """Build a predicate for rows where `holds` equals `outcome`, without losing NaNs in Parquet."""
        comparison = self.holds if outcome else ~self.holds
        if not isinstance(
            df.select(self.column).schema[0].dataType, FloatType | DoubleType
        ):
            return comparison
        nan_is_selected = expr(f"double('NaN') {self.requirement}") == outcome
        return when(nan_is_selected, or_nan(comparison, self.column)).otherwise(
            comparison
        )


class RuleSet:
    """Rules evaluated together. Those that statistics can resolve are pushed down to the scan."""

    def __init__(self, *rules: Rule) -> None:
        self.rules = rules

    @property
    def columns(self) -> list[str]:
        """The distinct columns referenced by the rules."""
        return list(dict.fromkeys(rule.column for rule in self.rules))

    @property
    def verdict(self) -> Column:
        """True for a valid row, false for an invalid one and null for an unclassified one."""
        return reduce(operator.and_, (rule.holds for rule in self.rules))

    @property
    def faults(self) -> list[Column]:
        """One non-null flag per rule, named after its `fault`, that is true if the row fails it."""
        return [rule.holds.eqNullSafe(False).alias(rule.fault) for rule in self.rules]

    def valid(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every rule."""
        pass_conditions = (rule.selects(df, True) for rule in self.rules)
        return self.checked(df).filter(reduce(operator.and_, pass_conditions))

    def invalid(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail at least one rule."""
        fail_conditions = (rule.selects(df, False) for rule in self.rules)
        return self.checked(df).filter(reduce(operator.or_, fail_conditions))

    def unclassified(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail no rule but have a null in a validated column."""
        return self.checked(df).filter(self.verdict.isNull())

    def not_valid(self, df: DataFrame) -> DataFrame:
        """Return both the invalid and the unclassified rows."""
        return self.checked(df).filter(~self.verdict.eqNullSafe(True))

    def checked(self, df: DataFrame) -> DataFrame:
        """Return `df` unchanged, or raise `TypeError` if a validated column is not numeric.

        In a string column, '0.5' would not compare as greater than 0.
        """
        for field in df.select(*self.columns).schema:
            if not isinstance(field.dataType, NumericType):
                raise TypeError(
                    f"{field.name} must be numeric but is {field.dataType.simpleString()}; "
                    "give the source a schema or set its inferSchema option"
                )
        return df


def error_rate_columns() -> dict[str, Column]:
    """Build the `error_rate_pct` and `alert` columns from `invalid_rows` and `total_rows`."""
    return {
        "error_rate_pct": coalesce(percent("invalid_rows", "total_rows"), lit(0.0)),
        # Compare as integers so that rounding never triggers an alert at exactly 1%.
        "alert": col("invalid_rows") * 100 > col("total_rows") * ALERT_THRESHOLD_PCT,
    }


def summarize_validation(df: DataFrame, is_valid: Column, weight: Column) -> DataFrame:
    """Return one row with the row count per validation status, the error rate and the alert flag."""
    return df.agg(
        sum_counts(weight).alias("total_rows"),
        sum_counts(when(is_valid, weight)).alias("valid_rows"),
        sum_counts(when(~is_valid, weight)).alias("invalid_rows"),
        sum_counts(when(is_valid.isNull(), weight)).alias("unclassified_rows"),
    ).withColumns(error_rate_columns())


def log_validation_summary(summary: dict[str, float]) -> None:
    """Log the result of `summarize_validation`. An alert logs a warning and never fails the job."""
    log.info(
        "%(invalid_rows)d of %(total_rows)d rows are invalid (%(error_rate_pct).2f %%), "
        "%(unclassified_rows)d unclassified",
        summary,
    )
    if summary["alert"]:
        log.warning(
            "Error rate %.2f %% is above %d %%",
            summary["error_rate_pct"],
            ALERT_THRESHOLD_PCT,
        )
