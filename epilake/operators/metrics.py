"""Error metrics and table-quality aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T



def mse(df: DataFrame, actual: str, predicted: str, keys: Sequence[str]) -> DataFrame:
    """Mean squared error per key, in doubles."""
    err = F.pow(F.col(actual).cast("double") - F.col(predicted).cast("double"), 2)
    return df.groupBy(*keys).agg(F.avg(err).alias("mse"), F.count(F.lit(1)).alias("n_pairs"))


def rmse_column(mse_col: Column | str, digits: int | None = None) -> Column:
    """Root of an MSE column, rounded half-even when ``digits`` is given."""
    c = F.col(mse_col) if isinstance(mse_col, str) else mse_col
    root = F.sqrt(c)
    return F.bround(root, digits) if digits is not None else root


def rmse(df: DataFrame, actual: str, predicted: str, keys: Sequence[str],
         digits: int | None = None) -> DataFrame:
    """MSE and its root per key."""
    return mse(df, actual, predicted, keys).withColumn("rmse", rmse_column("mse", digits))


def r2_column(sse: Column, sst: Column) -> Column:
    """``1 - SSE/SST``; a constant target gives 1 for a perfect fit, else 0."""
    return F.when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0))) \
        .otherwise(F.lit(1.0) - sse / sst)


def r2(df: DataFrame, actual: str, predicted: str, keys: Sequence[str]) -> DataFrame:
    """Coefficient of determination per key, from residuals."""
    from pyspark.sql import Window
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    y = F.col(actual).cast("double")
    centred = df.withColumn("_my", F.avg(y).over(w))
    agg = centred.groupBy(*keys).agg(
        F.sum(F.pow(y - F.col(predicted), 2)).alias("_sse"),
        F.sum(F.pow(y - F.col("_my"), 2)).alias("_sst"))
    return agg.select(*keys, r2_column(F.col("_sse"), F.col("_sst")).alias("r2"))


def null_counts(df: DataFrame) -> DataFrame:
    """NULL cells per column, as ``(column_name, null_count)``, in one pass."""
    from epilake.operators.cleaning import ident, sql_string
    names = df.columns
    wide = df.selectExpr(*[f"count_if({ident(c)} IS NULL) AS c{i}" for i, c in enumerate(names)])
    pairs = ", ".join(f"{sql_string(c)}, CAST(c{i} AS BIGINT)" for i, c in enumerate(names))
    return wide.selectExpr(f"stack({len(names)}, {pairs}) AS (column_name, null_count)")


def missing_sql(field: T.StructField) -> str:
    """SQL text that is true where a cell is missing: NULL, or NaN in a floating column."""
    from epilake.operators.cleaning import ident
    c = ident(field.name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return f"({c} IS NULL OR isnan({c}))"
    return f"{c} IS NULL"


def has_missing(df: DataFrame) -> DataFrame:
    """One row: whether any cell is missing; false for an empty table."""
    any_cell = " OR ".join(missing_sql(f) for f in df.schema.fields) or "false"
    return df.selectExpr(f"coalesce(bool_or({any_cell}), false) AS has_missing")


def tables_with_missing(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``has_missing`` for each table, stacked with its name."""
    frames = [has_missing(df).select(F.lit(name).alias("table_name"), "has_missing")
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
