"""Least-squares lines fitted per series, as Spark aggregates.

Each key's fit is a pair of windowed aggregates over its points (means,
co-moments), so thousands of keys are fitted in one shuffle by key and the
residual pass reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epilake.operators.metrics import r2_column


def _whole(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def with_fit(df: DataFrame, x: str, y: str, keys: Sequence[str]) -> DataFrame:
    """Attach each key's ``slope``, ``intercept`` and ``fitted`` value to its points.

    slope = cov(x, y) / var(x), intercept = mean(y) - slope * mean(x); when
    every x of a key is equal the slope is 0 and the intercept mean(y).
    """
    w = _whole(keys)
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    stats = df.withColumns({
        "_mx": F.avg(xd).over(w), "_my": F.avg(yd).over(w),
        "_vx": F.var_pop(xd).over(w), "_cxy": F.covar_pop(xd, yd).over(w)})
    slope = F.when(F.col("_vx") == 0, F.lit(0.0)).otherwise(F.col("_cxy") / F.col("_vx"))
    fitted = stats.withColumn("slope", slope).withColumn(
        "intercept", F.col("_my") - F.col("slope") * F.col("_mx"))
    return fitted.withColumn("fitted", F.col("intercept") + F.col("slope") * xd)


def linear_fit(df: DataFrame, x: str, y: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per key: ``n, slope, intercept, rmse, r2`` of the in-sample fit.

    RMSE and R² come from the residuals themselves, not from a closed form,
    so they stay accurate when the fit is nearly exact.
    """
    fitted = with_fit(df, x, y, keys)
    yd = F.col(y).cast("double")
    agg = fitted.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("slope").alias("slope"), F.first("intercept").alias("intercept"),
        F.sum(F.pow(yd - F.col("fitted"), 2)).alias("_sse"),
        F.sum(F.pow(yd - F.col("_my"), 2)).alias("_sst"))
    return agg.select(*keys, F.col("n").cast("bigint").alias("n"), "slope", "intercept",
                      F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
                      r2_column(F.col("_sse"), F.col("_sst")).alias("r2"))


def linear_predict(df: DataFrame, models: DataFrame, x: str, keys: Sequence[str],
                   out: str = "fitted") -> DataFrame:
    """Apply fitted lines to rows: ``intercept + slope * x``."""
    if not keys:
        raise ValueError("linear_predict needs the keys that match rows to their model")
    joined = df.join(models.select(*keys, "slope", "intercept"), on=list(keys))
    return joined.withColumn(out, F.col("intercept") + F.col("slope") * F.col(x).cast("double"))
