"""Rule-based row validation, outlier clipping and missing value imputation."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, takewhile
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from permitscape.functions.numeric import clip_upper, finite_or_null
from permitscape.operators.quantiles import column_quantiles

MAX_REPORTED_VALUES = 20


class InvalidValuesError(ValueError):
    """Raised when a column contains invalid values."""


@dataclass(frozen=True)
class RowValidator:
    """Validate typed rows against ordered, named rules. A null result counts as a failure."""

    rows: DataFrame
    rules: Mapping[str, Column]

    def passed(self) -> DataFrame:
        """Return the rows that pass every rule."""
        return self.rows.filter(reduce(and_, self.rules.values()))

    def stopped_by(self, rule_name: str) -> DataFrame:
        """Return the rows whose first failing rule is ``rule_name``."""
        prior_rules = [
            self.rules[name]
            for name in takewhile(lambda name: name != rule_name, self.rules)
        ]
        return self.rows.filter(
            reduce(and_, prior_rules, ~self.rules[rule_name].eqNullSafe(True))
        )

    def audit(self) -> DataFrame:
        """Count the rows before and after each rule in a single scan."""
        counts = [
            count_if(condition) for condition in accumulate(self.rules.values(), and_)
        ]
        return build_audit_table(self.rows.agg(count("*"), *counts), self.rules)


def build_audit_table(counts_df: DataFrame, rule_names: Iterable[str]) -> DataFrame:
    """Expand a single row of counts (the total, then the count after each rule) to one row per rule."""
    counts_df = counts_df.toDF(
        *[f"after_{i}" for i in range(len(counts_df.columns))]
    ).fillna(0)
    rule_structs = [
        struct(
            lit(rule_no).alias("rule_no"),
            lit(name).alias("rule_name"),
            col(f"after_{rule_no - 1}").alias("rows_before"),
            col(f"after_{rule_no}").alias("rows_after"),
        )
        for rule_no, name in enumerate(rule_names, 1)
    ]
    return counts_df.select(inline(array(*rule_structs))).selectExpr(
        "*",
        "rows_before - rows_after AS rows_dropped",
        "coalesce(try_divide(100 * (rows_before - rows_after), rows_before), 0) AS pct_dropped",
    )


def raise_on_violations(violations: DataFrame, column: str, description: str) -> None:
    """Raise ``InvalidValuesError`` listing the values of ``column`` if there are any violations."""
    invalid_rows = (
        violations.select(column)
        .distinct()
        .orderBy(column)
        .take(MAX_REPORTED_VALUES + 1)
    )
    if invalid_rows:
        values_text = ", ".join(
            repr(value) for (value,) in invalid_rows[:MAX_REPORTED_VALUES]
        )
        suffix = " and more" if len(invalid_rows) > MAX_REPORTED_VALUES else ""
        raise InvalidValuesError(f"invalid {description}: {values_text}{suffix}")


def clip_columns(df: DataFrame, upper_bounds: Mapping[str, float | None]) -> DataFrame:
    """Clip each column to its upper bound."""
    return df.withColumns(
        {name: clip_upper(col(name), bound) for name, bound in upper_bounds.items()}
    )


def finite_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the exact median of each column's finite values."""
    return column_quantiles(
        df.withColumns({name: finite_or_null(name) for name in columns}), columns, 0.5
    )


def imputation_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Compute ``finite_medians`` only for columns that contain null or non-finite values."""
    n_rows, *finite_counts = df.agg(
        count("*"), *[count(finite_or_null(name)) for name in columns]
    ).first()
    cols_to_impute = [
        name for name, n_finite in zip(columns, finite_counts) if n_finite < n_rows
    ]
    return finite_medians(df, cols_to_impute) if cols_to_impute else {}


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace null and non-finite values, preserving each column's type.

    If a column's fill value is ``None``, these values are set to null.
    """
    finite_df = df.withColumns({name: finite_or_null(name) for name in fill_values})
    non_null_fills = {
        name: value for name, value in fill_values.items() if value is not None
    }
    return finite_df.fillna(non_null_fills) if non_null_fills else finite_df


def impute_medians(
    df: DataFrame, columns: Sequence[str], default: float | None = None
) -> DataFrame:
    """Impute missing values with the column median, or ``default`` if it has no finite values."""
    medians = imputation_medians(df, columns)
    return fill_missing(
        df,
        {
            name: default if median is None else median
            for name, median in medians.items()
        },
    )
