"""LSTM training, scoring and rolling forecasts over many series, as Spark jobs.

Inputs are the scaled lag windows of ``operators.series`` (one row per
series and position, with a 'train' or 'test' mark). Training runs per
partition: windows are range-partitioned by series key, so that every task gets
about as many of them, with an explicit partition count that grows with the
number of series. The series of a partition train together on one executor
core, each with its own seed, batches and optimiser state. The fitted weights form
a model frame with one row per series; scoring and forecasting co-group
that frame with the windows or the series tail by key, so weights never
pass through the driver.

Training is by far the dearest step, so ``saved_models`` keeps every model in a
table, named by a digest of the series and settings that made it, and trains
only what that table lacks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epilake.models import lstm_kernel
from epilake.models.arima import bucket_count, freeze
from epilake.operators.metrics import rmse_column
from epilake.session import path_exists

cloudpickle.register_pickle_by_value(lstm_kernel)

UNITS = lstm_kernel.UNITS
EPOCHS = lstm_kernel.EPOCHS
#: Part of every digest. Raise it when training changes, so that saved models are not taken for new ones.
TRAINING_VERSION = 1
MODEL_FIELDS = [T.StructField("head", T.StringType()), T.StructField("n_train", T.IntegerType()),
                T.StructField("weights", T.ArrayType(T.DoubleType())),
                T.StructField("loss", T.DoubleType()), T.StructField("status", T.StringType())]


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def lstm_fit(windows: DataFrame, keys: Sequence[str], head: Column | str = "relu",
             units: int = UNITS, epochs: int = EPOCHS, seed: int = 0,
             partitions: int | None = None) -> DataFrame:
    """Train one LSTM per series on its 'train' windows.

    ``head`` is 'relu' or 'linear', or a column choosing it per row. Gives
    ``(*keys, head, n_train, weights array<double>, loss, status)``; status is
    'ok', 'dead_head' (a ReLU head that outputs only zeros), 'diverged' or
    'no_training_windows'. Each series' seed derives from ``seed`` and a
    stable hash of its key, so a rerun gives the same weights.
    """
    keys = list(keys)
    head_col = head if isinstance(head, Column) else F.lit(head)
    rows = windows.select(*keys, "position", "features", "label", "split",
                          head_col.alias("_head"))
    schema = T.StructType(_key_fields(windows, keys) + MODEL_FIELDS)
    n = partitions or bucket_count(rows, keys, per_bucket=16, per_core=2)
    trainer = lstm_kernel.make_partition_trainer(keys, "_head", seed, units, epochs)
    return rows.repartitionByRange(n, *keys).mapInPandas(trainer, schema)


def training_digests(windows: DataFrame, keys: Sequence[str], head: Column | str, units: int,
                     epochs: int, seed: int) -> DataFrame:
    """``(*keys, digest)``: equal where key, head, settings and all 'train' windows are equal."""
    head_col = head if isinstance(head, Column) else F.lit(head)
    window = F.struct("position", "label", F.xxhash64("features").alias("features"))
    held = F.array_sort(F.collect_list(F.when(F.col("split") == "train", window)))
    settings = F.lit(f"{TRAINING_VERSION} {units} {epochs} {seed}")
    return windows.withColumn("_head", head_col).groupBy(*keys, "_head").agg(held.alias("_held")).select(
        *keys, F.sha2(F.to_json(F.struct(settings.alias("_settings"), *keys, "_head", "_held")), 256).alias("digest"))


def saved_models(windows: DataFrame, keys: Sequence[str], store: str, head: Column | str = "relu",
                 units: int = UNITS, epochs: int = EPOCHS, seed: int = 0) -> DataFrame:
    """What ``lstm_fit`` gives, with models of the table at ``store`` where it has them.

    Only series that the table lacks are trained, and their models are appended
    to it. A series that gained, lost or changed a training window is another
    series. Jobs that train the same series at the same time may both append
    it; either row serves.
    """
    keys = list(keys)
    spark = windows.sparkSession
    schema = T.StructType([T.StructField("digest", T.StringType()), *MODEL_FIELDS])
    wanted = freeze(training_digests(windows, keys, head, units, epochs, seed))

    def stored() -> DataFrame:
        return spark.read.schema(schema).parquet(store) if path_exists(spark, store) \
            else spark.createDataFrame([], schema)

    missing = wanted.join(stored().select("digest"), on="digest", how="left_anti")
    if not missing.isEmpty():
        fitted = lstm_fit(windows.join(missing, on=keys, how="left_semi"), keys, head, units, epochs, seed)
        fitted.join(wanted, on=keys).select(*schema.names).write.mode("append").parquet(store)
    # New names, since keys that come from the windows could not be co-grouped with them.
    return wanted.join(stored().dropDuplicates(["digest"]), on="digest").select(
        *[F.col(k).alias(k) for k in keys], *[f.name for f in MODEL_FIELDS])


def lstm_evaluate(models: DataFrame, windows: DataFrame, keys: Sequence[str],
                  units: int = UNITS, digits: int = 5) -> DataFrame:
    """One-step predictions on each series' 'test' windows, scored in scaled units.

    Gives ``(*keys, n_test, mse, rmse)``; a series without test windows gets
    NULL scores.
    """
    keys = list(keys)
    schema = T.StructType(_key_fields(models, keys) + [
        T.StructField("n_test", T.IntegerType()), T.StructField("mse", T.DoubleType())])
    evaluator = lstm_kernel.make_evaluator(keys, units)
    m = models.select(*keys, "head", "weights").groupBy(*keys)
    w = windows.select(*keys, "features", "label", "split").groupBy(*keys)
    scored = m.cogroup(w).applyInPandas(evaluator, schema)
    return scored.withColumn("rmse", rmse_column("mse", digits))


def lstm_forecast(models: DataFrame, scaled: DataFrame, keys: Sequence[str],
                  horizon: Column | int, units: int = UNITS, n_steps: int = 18) -> DataFrame:
    """Roll each model forward from the last ``n_steps`` scaled values of its series.

    ``scaled`` holds ``(*keys, date, scaled, series_min, series_max)``. Every
    step is returned, unscaled with the series bounds and dated from the
    series' last date: ``(*keys, step, date, scaled_forecast, forecast)``.
    """
    from epilake.operators.series import series_tail
    keys = list(keys)
    hz = horizon if isinstance(horizon, Column) else F.lit(horizon)
    tail = series_tail(scaled, n_steps, keys).select(*keys, "date", "scaled")
    schema = T.StructType(_key_fields(models, keys) + [
        T.StructField("step", T.IntegerType()), T.StructField("scaled_forecast", T.DoubleType())])
    forecaster = lstm_kernel.make_forecaster(keys, units, n_steps)
    m = models.select(*keys, "head", "weights", hz.cast("int").alias("horizon")).groupBy(*keys)
    steps = m.cogroup(tail.groupBy(*keys)).applyInPandas(forecaster, schema)
    bounds = scaled.groupBy(*keys).agg(F.max("date").alias("last_date"),
                                       F.first("series_min").alias("series_min"),
                                       F.first("series_max").alias("series_max"))
    out = steps.join(bounds, on=keys)
    value = F.col("scaled_forecast") * (F.col("series_max") - F.col("series_min")) \
        + F.col("series_min")
    return out.select(*keys, "step", F.date_add("last_date", F.col("step")).alias("date"),
                      "scaled_forecast", value.cast("double").alias("forecast"))
