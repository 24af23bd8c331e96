"""Ratio features derived from other columns in the same row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_columns() -> dict[str, Column]:
    """Return percent change and z-score columns. Each is 0 unless its denominator is positive."""
    return {
        "rows_pct_change": _safe_divide("rows_delta", "rows_lag1") * 100,
        "z_score": _safe_divide("rows_updated - rolling_mean_30d", "rolling_std_30d"),
    }


def _safe_divide(numerator: str, denominator: str) -> Column:
    return F.expr(
        f"CASE WHEN {denominator} > 0 THEN ({numerator}) / {denominator} ELSE 0D END"
    )
