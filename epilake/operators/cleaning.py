"""Cleaning operators: projections, code normalisation, fills and repairs.

Each operator is a DataFrame-to-DataFrame function built from native
expressions, so a chain of them collapses into one projection and filter
inside whole-stage code generation, with no shuffle and no Python worker.
Only the header repair collects anything to the driver: the places of the
stray rows and one row of names.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epilake.functions.codes import (COUNTY_FIPS_RANGE, STATE_FIPS_RANGE, in_range,
                                     text_code_to_int, zero_pad)
from epilake.functions.dates import compact_to_iso_text
from epilake.sources.files import FILE_COLUMN, ROW_COLUMN, leading_positions, leading_rows

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def q(name: str) -> Column:
    """A column by its stored name, whatever characters the name holds."""
    return F.col("`" + name.replace("`", "``") + "`")


# Projections and filters

def select_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Keep the named columns, in the order given."""
    return df.select(*[q(c) for c in cols])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place; names not in the frame are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Remove columns; names not in the frame are ignored."""
    present = set(df.columns)
    return df.drop(*[c for c in cols if c in present])


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add computed columns at the end, or replace existing ones in place."""
    return df.withColumns(dict(exprs))


def filter_digits(df: DataFrame, col: str, width: int) -> DataFrame:
    """Keep rows whose value is exactly ``width`` decimal digits."""
    return df.filter(q(col).cast("string").rlike(f"^[0-9]{{{width}}}$"))


def filter_range(df: DataFrame, col: str, low, high) -> DataFrame:
    """Keep rows whose value lies in ``low..high`` inclusive."""
    return df.filter(q(col).between(low, high))


def filter_nulls(df: DataFrame, col: str) -> DataFrame:
    """Keep the rows where ``col`` is NULL."""
    return df.filter(q(col).isNull())


def preview(df: DataFrame, n: int = 5, order_by: str | list[str] | None = None) -> DataFrame:
    """The first ``n`` rows: by ``order_by`` when given (a bounded top-n), else any ``n``."""
    if order_by is None:
        return df.limit(n)
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*[q(c) for c in cols]).limit(n)


# Codes

def _code_value(df: DataFrame, source: str) -> Column:
    dtype = df.schema[source].dataType
    if isinstance(dtype, T.StringType):
        return text_code_to_int(q(source))
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return q(source).try_cast("bigint")
    return q(source).cast("bigint")


def normalize_code(df: DataFrame, source: str, target: str, low: int, high: int,
                   width: int) -> DataFrame:
    """Keep rows whose code lies in ``low..high``; replace it by padded text.

    The range test runs on the integer value, before any formatting, so that
    for a numeric source it reaches the file scan as a pushed filter. The
    source column is dropped and ``target`` appended last.
    """
    value = _code_value(df, source)
    kept = df.filter(in_range(value, low, high))
    out = kept.withColumn(target, zero_pad(value, width))
    return out.drop(source) if source != target else out


def normalize_county_fips(df: DataFrame, source: str = "fips") -> DataFrame:
    """Valid county codes only (1000..56045), as five-digit ``county_fips``."""
    low, high = COUNTY_FIPS_RANGE
    return normalize_code(df, source, "county_fips", low, high, 5)


def normalize_state_fips(df: DataFrame, source: str = "fips") -> DataFrame:
    """Valid state codes only (1..56), as two-digit ``state_fips``."""
    low, high = STATE_FIPS_RANGE
    return normalize_code(df, source, "state_fips", low, high, 2)


def normalize_zip(df: DataFrame, col: str = "hq_zip_code") -> DataFrame:
    """Pad ZIP codes to five digits and move the column last; drops no row.

    Text that is not a number ('n/a', '02139-4307') becomes NULL; digits too
    many for an integer stay as they are.
    """
    text = q(col).cast("string")
    padded = F.when(text.rlike("^[0-9]{18,}$"), text).otherwise(zero_pad(_code_value(df, col), 5))
    return df.withColumn("__zip", padded).drop(col).withColumnRenamed("__zip", col)


def normalize_date(df: DataFrame, col: str = "date") -> DataFrame:
    """A ``yyyyMMdd`` column becomes ``yyyy-MM-dd`` text in place; bad dates NULL."""
    return df.withColumn(col, compact_to_iso_text(q(col)))


# Missing values and quotes

def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, _NUMERIC)


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A string literal for SQL text."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def fill_sql(field: T.StructField, value=0) -> str:
    """SQL text of one column's filled form, or of the column itself.

    Numbers get ``value`` (NaN too, in floating columns); text gets its
    string form. Other types are left alone.
    """
    c = ident(field.name)
    dtype = field.dataType
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        expr = f"CASE WHEN {c} IS NULL OR isnan({c}) THEN {value!r} ELSE {c} END"
    elif _is_numeric(dtype):
        expr = f"coalesce({c}, {value!r})"
    elif isinstance(dtype, T.StringType):
        expr = f"coalesce({c}, {sql_string(str(value))})"
    else:
        return c
    return f"CAST({expr} AS {dtype.simpleString()}) AS {c}"


def fill_null_columns(df: DataFrame, value=0) -> DataFrame:
    """Fill every NULL (and NaN) of numeric and text columns in one projection."""
    return df.selectExpr(*[fill_sql(f, value) for f in df.schema.fields])


def fill_missing_tables(tables: Mapping[str, DataFrame], value=0) -> dict[str, DataFrame]:
    """``fill_null_columns`` applied to every table."""
    return {name: fill_null_columns(df, value) for name, df in tables.items()}


def strip_quotes(df: DataFrame) -> DataFrame:
    """Delete every double-quote character from every text cell.

    Other types and the column names are untouched.
    """
    cols = []
    for f in df.schema.fields:
        c = ident(f.name)
        cols.append(f"replace({c}, '\"', '') AS {c}" if isinstance(f.dataType, T.StringType) else c)
    return df.selectExpr(*cols)


# Stray header rows

def drop_leading_rows(df: DataFrame, n: int = 1) -> DataFrame:
    """Remove the first ``n`` rows in storage order, whatever they hold.

    ``df`` must carry the storage-order columns. The places of the first rows
    are looked up and filtered out, so an equal row elsewhere stays. The order
    columns are kept; ``without_order`` removes them.
    """
    if n <= 0:
        return df
    for path, row in leading_positions(df, n):
        df = df.filter((F.col(FILE_COLUMN) != path) | (F.col(ROW_COLUMN) != row))
    return df


def without_order(df: DataFrame) -> DataFrame:
    """Drop the storage-order columns."""
    return df.drop(FILE_COLUMN, ROW_COLUMN)


def promote_header(df: DataFrame, skip: int = 0) -> DataFrame:
    """Use a row's values as column names, removing it and the rows before it.

    The row at position ``skip`` in storage order (0-based) gives the names;
    rows ``0..skip`` are removed. A NULL or repeated name fails the job.
    """
    data_cols = [c for c in df.columns if c not in (FILE_COLUMN, ROW_COLUMN)]
    head = leading_rows(df, skip + 1).collect()
    if len(head) <= skip:
        raise ValueError("the table has no header row to promote")
    names = [head[skip][c] for c in data_cols]
    if any(n is None for n in names):
        raise ValueError(f"promoted header holds a NULL name: {names}")
    if len(set(names)) != len(names):
        raise ValueError(f"promoted header repeats a name: {names}")
    body = without_order(drop_leading_rows(df, skip + 1))
    return body.select(*[q(c).alias(n) for c, n in zip(data_cols, names)])


def repair_table(df: DataFrame, drop_first: int = 0, header_row: bool = False) -> DataFrame:
    """The repair chain for one table: stray rows, header, fill, quotes.

    ``df`` must carry storage-order columns when rows are dropped or a
    header is promoted.
    """
    if header_row:
        out = promote_header(df, skip=drop_first)
    elif drop_first:
        out = without_order(drop_leading_rows(df, drop_first))
    else:
        out = without_order(df) if FILE_COLUMN in df.columns else df
    return strip_quotes(fill_null_columns(out))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
