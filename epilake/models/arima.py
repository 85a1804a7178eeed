"""ARIMA(1,1,1) over many series at once, as Spark jobs.

Fitting runs per partition: the series frame is hash-partitioned by its
keys with an explicit count (so adaptive execution does not merge the small
shuffle into one fitting task), each partition holds a bounded number of
whole series of at most one row per day, and the series of a partition are
fitted together, vectorised in NumPy, on one executor core. The fitted
models are a small frame of coefficients; forecasting and scoring are
native expressions and joins over it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epilake.functions.dates import forecast_calendar
from epilake.models import arima_kernel
from epilake.operators.metrics import rmse_column
from epilake.operators.series import compare_to_tail
from epilake.session import checkpoint_dir

cloudpickle.register_pickle_by_value(arima_kernel)

MODEL_FIELDS = [
    T.StructField("n_obs", T.IntegerType()), T.StructField("phi", T.DoubleType()),
    T.StructField("theta", T.DoubleType()), T.StructField("sigma2", T.DoubleType()),
    T.StructField("last_date", T.DateType()), T.StructField("last_value", T.LongType()),
    T.StructField("next_diff", T.DoubleType()), T.StructField("status", T.StringType()),
]


def arima_fit(series: DataFrame, keys: Sequence[str], value_col: str = "value",
              date_col: str = "date", partitions: int | None = None) -> DataFrame:
    """One model row per series: ``(*keys, n_obs, phi, theta, sigma2, last_date,
    last_value, next_diff, status)``.

    ``series`` holds one row per key and date with a non-NULL value. Status is
    'short' under four points and 'constant' when all differences are equal;
    the coefficients are NULL unless it is 'ok'. Unless ``partitions`` is
    given, the series are checkpointed first, so counting them to size the
    fitting stage does not recompute the aggregation that produced them.
    """
    keys = list(keys)
    spark = series.sparkSession
    schema = T.StructType([series.schema[k] for k in keys] + MODEL_FIELDS)
    rows = series.select(*keys, date_col, value_col)
    if partitions is None:
        rows = freeze(rows)
        partitions = bucket_count(rows, keys)
    n = partitions
    fitter = arima_kernel.make_partition_fitter(keys, date_col, value_col)
    return rows.repartition(n, *keys).mapInPandas(fitter, schema)


def bucket_count(series: DataFrame, keys: Sequence[str], per_bucket: int = 256,
                 per_core: int = 1) -> int:
    """Fitting partitions: ``per_core`` per core, and about ``per_bucket`` series at most each.

    The series of a partition are fitted together (vectorised across them),
    so the count grows with the number of series and no task's share grows
    without bound.
    """
    n_series = series.select(*keys).distinct().count()
    parallel = max(series.sparkSession.sparkContext.defaultParallelism, 1)
    return max(per_core * parallel, -(-n_series // per_bucket))


def arima_forecast(models: DataFrame, keys: Sequence[str], steps: int = 30,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Point forecasts ``(*keys, step, date, forecast, *carry)`` of every 'ok' model.

    Step h is ``last_value + next_diff * (1 - phi^h) / (1 - phi)``, dated h
    days after the last observation. ``carry`` names model columns to keep.
    """
    ok = models.filter(F.col("status") == "ok")
    cal = ok.select(*keys, *carry, "phi", "next_diff", "last_value",
                    F.explode(forecast_calendar("last_date", steps)).alias("_c"))
    h = F.col("_c.step")
    phi = F.col("phi")
    growth = F.when(phi == 1.0, h.cast("double")).otherwise((1.0 - F.pow(phi, h)) / (1.0 - phi))
    return cal.select(*keys, h.cast("int").alias("step"), F.col("_c.date").alias("date"),
                      (F.col("last_value") + F.col("next_diff") * growth).alias("forecast"),
                      *carry)


def standard_errors(steps: int) -> Column:
    """An array with the standard error of a model's forecast at each step from 1.

    Forecast h misses the last h innovations, each weighted by how far it has
    moved the total since: ``1 + (phi + theta) (1 - phi^j) / (1 - phi)`` after j days.
    """
    phi, theta = F.col("phi"), F.col("theta")

    def moved(j: Column) -> Column:
        days = F.when(phi == 1.0, j.cast("double")).otherwise((1.0 - F.pow(phi, j)) / (1.0 - phi))
        return F.pow(1.0 + (phi + theta) * days, 2)

    return F.transform(F.sequence(F.lit(1), F.lit(steps)), lambda h: F.sqrt(F.col("sigma2") * F.aggregate(
        F.sequence(F.lit(0), h - 1), F.lit(0.0), lambda total, j: total + moved(j))))


def forecast_ranges(series: DataFrame, keys: Sequence[str], steps: int, width: float = 1.959964) -> DataFrame:
    """``(*keys, step, date, forecast, std_error, lower, upper)`` of every series that can be fitted.

    The bounds lie ``width`` standard errors from the forecast: 95 % of values by default.
    """
    models = arima_fit(series, keys).withColumn("errors", standard_errors(steps))
    made = arima_forecast(models, keys, steps, carry=["errors"]) \
        .withColumn("std_error", F.element_at("errors", F.col("step"))).drop("errors")
    return made.withColumns({"lower": F.col("forecast") - width * F.col("std_error"),
                             "upper": F.col("forecast") + width * F.col("std_error")})


def freeze(df: DataFrame) -> DataFrame:
    """Materialise a small, expensive frame (such as fitted models) once.

    A reliable checkpoint in the session's shared checkpoint folder: later
    uses read it back instead of refitting, and a lost executor does not
    send the job back to the raw data.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tail_error(series: DataFrame, forecast: DataFrame, keys: Sequence[str], horizon: int,
               digits: int = 2) -> DataFrame:
    """MSE and rounded RMSE of forecast step k against observation n - horizon + k."""
    pairs = compare_to_tail(series, forecast, keys, horizon)
    err = F.pow(F.col("actual") - F.col("predicted"), 2)
    return pairs.groupBy(*keys).agg(F.avg(err).alias("mse")).withColumn(
        "rmse", rmse_column("mse", digits))


def split_holdout(series: DataFrame, keys: Sequence[str], horizon: int,
                  min_points: int, date_col: str = "date") -> DataFrame:
    """Mark each point 'train' or 'holdout' (the last ``horizon``), with ``n`` and ``step``.

    Series shorter than ``min_points`` are left out.
    """
    w = Window.partitionBy(*keys)
    ordered = Window.partitionBy(*keys).orderBy(date_col)
    marked = series.withColumns({"_n": F.count(F.lit(1)).over(w),
                                 "_pos": F.row_number().over(ordered)})
    marked = marked.filter(F.col("_n") >= min_points)
    return marked.withColumns({
        "part": F.when(F.col("_pos") <= F.col("_n") - horizon, F.lit("train"))
                 .otherwise(F.lit("holdout")),
        "step": (F.col("_pos") - (F.col("_n") - horizon)).cast("int")})


def holdout_error(series: DataFrame, keys: Sequence[str], horizon: int = 30,
                  min_points: int = 40, digits: int = 2,
                  value_col: str = "value") -> DataFrame:
    """Fit without the last ``horizon`` points, forecast them and score the forecast."""
    marked = freeze(split_holdout(series, keys, horizon, min_points))
    train = marked.filter(F.col("part") == "train").drop("part", "step", "_n", "_pos")
    models = arima_fit(train, keys, value_col)
    fc = arima_forecast(models, keys, horizon, carry=["n_obs"])
    held = marked.filter(F.col("part") == "holdout").select(
        *keys, "step", F.col(value_col).cast("double").alias("actual"))
    pairs = held.join(fc.select(*keys, "step", "forecast", "n_obs"), on=[*keys, "step"])
    err = F.pow(F.col("actual") - F.col("forecast"), 2)
    scored = pairs.groupBy(*keys).agg(F.first("n_obs").alias("n_train"), F.avg(err).alias("mse"))
    return scored.select(*keys, F.col("n_train").cast("int").alias("n_train"), "mse",
                         rmse_column("mse", digits).alias("rmse"))
