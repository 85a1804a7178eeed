"""Daily series operators: totals, positions, scaling, lag windows, tails.

A series is a long frame ``(*keys, date, value...)`` with one row per key
and date. Every window here is partitioned by the series keys, so series
are processed in parallel and no window crosses a key. An empty key list is
allowed only after ``daily_totals``, where the single series has one row
per day and so stays small however large the input grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.functions.codes import COUNTY_FIPS_RANGE, in_range, zero_pad
from epilake.functions.dates import forecast_calendar, parse_iso_date

N_STEPS = 18


def _window(keys: Sequence[str], order: str | Column = "date"):
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(order)


def _whole(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy()


def daily_totals(df: DataFrame, measures: Sequence[str], keys: Sequence[str] = (),
                 date_col: str = "date") -> DataFrame:
    """Sum measures per key and date; NULL dates dropped, all-NULL sums give 0.

    Aggregation is partial before the shuffle, so a key holding most of the
    rows still sends one row per map task and date.
    """
    kept = df.filter(F.col(date_col).isNotNull())
    aggs = [F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in measures]
    return kept.groupBy(*keys, date_col).agg(*aggs)


def county_rows(df: DataFrame) -> DataFrame:
    """County case rows with a valid code, as ``(county_fips, date, cases, deaths)``.

    The range test is on the stored number, so it is pushed into the scan.
    """
    low, high = COUNTY_FIPS_RANGE
    kept = df.filter(in_range(F.col("fips"), low, high))
    return kept.select(zero_pad("fips", 5).alias("county_fips"),
                       parse_iso_date("date").alias("date"), "cases", "deaths")


def county_series(df: DataFrame) -> DataFrame:
    """One row per county and date: the largest non-NULL cases and deaths.

    Exact repeats cannot change a maximum, so they need no separate pass.
    """
    rows = county_rows(df).filter(F.col("date").isNotNull())
    return rows.groupBy("county_fips", "date").agg(
        F.max("cases").alias("cases"), F.max("deaths").alias("deaths"))


def national_series(df: DataFrame) -> DataFrame:
    """National daily totals of cases and deaths over every county row."""
    dated = df.select(parse_iso_date("date").alias("date"), "cases", "deaths")
    return daily_totals(dated, ["cases", "deaths"])


def state_series(df: DataFrame) -> DataFrame:
    """Daily totals per state text (exact) over every county row."""
    dated = df.select("state", parse_iso_date("date").alias("date"), "cases", "deaths")
    return daily_totals(dated, ["cases", "deaths"], keys=["state"])


def to_long(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
            date_col: str = "date") -> DataFrame:
    """Wide measures to ``(*keys, measure, date, value)``."""
    return df.unpivot([*keys, date_col], list(measures), "measure", "value")


def index_series(df: DataFrame, keys: Sequence[str], date_col: str = "date",
                 name: str = "position") -> DataFrame:
    """Number each series' rows from 0 in date order."""
    return df.withColumn(name, (F.row_number().over(_window(keys, date_col)) - 1).cast("int"))


def minmax_scale(df: DataFrame, col: str, keys: Sequence[str], out: str = "scaled") -> DataFrame:
    """Scale each series to [0, 1], keeping its bounds as ``series_min``/``series_max``.

    A constant series scales to 0.0.
    """
    w = _whole(keys)
    lo, hi = F.min(col).over(w), F.max(col).over(w)
    scaled = df.withColumns({"series_min": lo, "series_max": hi})
    span = F.col("series_max") - F.col("series_min")
    return scaled.withColumn(out, F.when(span == 0, F.lit(0.0)).otherwise(
        (F.col(col) - F.col("series_min")).cast("double") / span.cast("double")))


def minmax_unscale(df: DataFrame, bounds: DataFrame, col: str, keys: Sequence[str],
                   out: str | None = None) -> DataFrame:
    """``x * (max - min) + min`` with each series' bounds; no clipping."""
    if not keys:
        raise ValueError("minmax_unscale needs the series keys to find each series' bounds")
    joined = df.join(bounds.select(*keys, "series_min", "series_max"), on=list(keys))
    value = F.col(col) * (F.col("series_max") - F.col("series_min")) + F.col("series_min")
    return joined.withColumn(out or col, value)


def lag_windows(df: DataFrame, col: str, keys: Sequence[str], n_steps: int = N_STEPS,
                date_col: str = "date") -> DataFrame:
    """The previous ``n_steps`` values (oldest first) and the current one as label.

    Built from lag expressions over one keyed window, so NULL values keep
    their slots. Rows at positions below ``n_steps`` are dropped.
    """
    w = _window(keys, date_col)
    feats = F.array(*[F.lag(col, k).over(w) for k in range(n_steps, 0, -1)])
    pos = (F.row_number().over(w) - 1).cast("int")
    out = df.withColumns({"position": pos, "features": feats, "label": F.col(col)})
    return out.filter(F.col("position") >= n_steps)


def chronological_split(windows: DataFrame, keys: Sequence[str], n_col: str = "n",
                        fraction: float = 0.8, n_steps: int = N_STEPS) -> DataFrame:
    """Mark the first ``floor(fraction * n)`` windows 'train', the rest 'test'.

    ``n`` is the series length (a column), not the number of windows, so a
    short series may have no test window at all.
    """
    k = F.col("position") - n_steps
    cut = F.floor(F.lit(fraction) * F.col(n_col))
    return windows.withColumn("split", F.when(k < cut, F.lit("train")).otherwise(F.lit("test")))


def series_tail(df: DataFrame, n: int, keys: Sequence[str], date_col: str = "date") -> DataFrame:
    """The last ``n`` rows of each series, with ``recency`` 1 for the latest."""
    w = Window.partitionBy(*keys).orderBy(F.col(date_col).desc()) if keys else \
        Window.partitionBy().orderBy(F.col(date_col).desc())
    ranked = df.withColumn("recency", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("recency") <= n)


def last_observation(df: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                     date_col: str = "date") -> DataFrame:
    """Per series: first and last date, number of dates and the values on the last."""
    last = F.max_by(F.struct(*value_cols), F.col(date_col))
    agg = df.groupBy(*keys).agg(F.min(date_col).alias("first_date"),
                                F.max(date_col).alias("last_date"),
                                F.count(date_col).alias("n_dates"), last.alias("_last"))
    return agg.select(*keys, "first_date", "last_date", "n_dates",
                      *[F.col(f"_last.{c}").alias(c) for c in value_cols])


def daily_increments(df: DataFrame, cols: Sequence[str], keys: Sequence[str],
                     date_col: str = "date", prefix: str = "new_") -> DataFrame:
    """Change of each column from the previous present date of its series."""
    w = _window(keys, date_col)
    return df.withColumns({f"{prefix}{c}": F.col(c) - F.lag(c, 1).over(w) for c in cols})


def date_gaps(df: DataFrame, keys: Sequence[str], date_col: str = "date") -> DataFrame:
    """Calendar days missing strictly inside each series: ``(*keys, missing_date)``.

    Each gap between consecutive present dates is expanded on its own, so
    the output is exactly as large as the number of missing days.
    """
    w = _window(keys, date_col)
    prev = df.select(*keys, F.col(date_col).alias("_d"), F.lag(date_col, 1).over(w).alias("_p"))
    gaps = prev.filter(F.datediff("_d", "_p") > 1)
    return gaps.select(*keys, F.explode(F.sequence(F.date_add("_p", 1), F.date_sub("_d", 1),
                                                   F.expr("INTERVAL 1 DAY"))).alias("missing_date"))


def compare_to_tail(series: DataFrame, forecast: DataFrame, keys: Sequence[str], horizon: int,
                    value_col: str = "value", forecast_col: str = "forecast",
                    date_col: str = "date") -> DataFrame:
    """Pair forecast step k with observation n - horizon + k of its series.

    Gives ``(*keys, step, date, actual, predicted)`` for the last ``horizon``
    observed days: the tail comparison used to score forecasts.
    """
    tail = series_tail(series, horizon, keys, date_col)
    tail = tail.select(*keys, (F.lit(horizon + 1) - F.col("recency")).cast("int").alias("step"),
                       F.col(date_col).alias("date"), F.col(value_col).cast("double").alias("actual"))
    fc = forecast.select(*keys, "step", F.col(forecast_col).alias("predicted"))
    return tail.join(fc, on=[*keys, "step"])


def align_series(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 date_col: str = "date") -> DataFrame:
    """Pair two series on key and date."""
    return left.join(right, on=[*keys, date_col], how="inner")


def history_with_forecast(series: DataFrame, forecast: DataFrame, keys: Sequence[str],
                          value_col: str = "value", forecast_col: str = "forecast",
                          date_col: str = "date") -> DataFrame:
    """Observed and forecast values on one timeline, tagged by ``kind``."""
    actual = series.select(*keys, F.col(date_col).alias("date"),
                           F.col(value_col).cast("double").alias("value"),
                           F.lit("actual").alias("kind"))
    fc = forecast.select(*keys, "date", F.col(forecast_col).cast("double").alias("value"),
                         F.lit("forecast").alias("kind"))
    return actual.unionByName(fc)


__all__ = [
    "N_STEPS", "daily_totals", "county_rows", "county_series", "national_series",
    "state_series", "to_long", "index_series", "minmax_scale", "minmax_unscale",
    "lag_windows", "chronological_split", "series_tail", "last_observation",
    "daily_increments", "date_gaps", "compare_to_tail", "align_series",
    "history_with_forecast", "forecast_calendar",
]
