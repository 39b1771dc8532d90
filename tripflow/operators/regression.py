"""Grouped least-squares line fits computed with mergeable moment aggregates.

``regr_slope``, ``regr_intercept`` and ``regr_r2`` keep running means and
co-moments that merge across tasks, so a fit over billions of rows is one
partially aggregated pass, numerically stable, with no rows gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grouped_line_fit(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Per group: rows, slope, intercept and r2 of y = intercept + slope * x.

    Rows with NULL x or y are left out.  Slope and intercept are NULL when the
    group has fewer than two distinct x values; r2 also when y is constant.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    yy, xx = F.col(y), F.col(x)
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.regr_slope(yy, xx).alias("slope"),
        F.regr_intercept(yy, xx).alias("intercept"),
        F.when(F.var_pop(yy) > 0, F.regr_r2(yy, xx)).alias("r2"),
    )
