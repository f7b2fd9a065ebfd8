"""Numeric expressions that safely handle nulls, NaN, infinities and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycast.functions.names import quote_identifier


def _is_finite_sql(name: str) -> str:
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return f"abs(double({quote_identifier(name)})) < double('inf')"


def is_finite(name: str) -> Column:
    """Return true for finite values and false (never null) for null, NaN and infinities."""
    return F.expr(f"coalesce({_is_finite_sql(name)}, false)")


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null."""
    return F.expr(f"if({_is_finite_sql(name)}, double({quote_identifier(name)}), NULL)")


def finite_or_zero(name: str) -> Column:
    """Cast the column to double, replacing null, NaN and infinities with 0."""
    return F.expr(f"if({_is_finite_sql(name)}, double({quote_identifier(name)}), 0)")


def total(values: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def ratio_or_zero(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning 0 if the divisor is zero or either operand is null."""
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def f1_score(tp: Column, fp: Column, fn: Column) -> Column:
    """Compute the F1 score for one class from its confusion matrix counts."""
    return ratio_or_zero(2 * tp, 2 * tp + fp + fn)
