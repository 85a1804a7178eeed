"""File sources and sinks: Parquet tables, storage order, and CSV folders.

CSV is the exchange format between the jobs, so the reader and writer here
are set up to round-trip exactly: quotes are escaped by doubling, no white
space is trimmed, values may span lines, NULL is written as an empty field
and an empty string as a quoted empty field (the reader tells them apart).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epilake.schemas import TABLES
from epilake.session import table_path

FILE_COLUMN = "_file_path"
ROW_COLUMN = "_row_index"

# Stands for a quoted empty field while reading; a text cell holding exactly
# this character would read back as the empty string.
_EMPTY_MARK = "\u0000"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_parquet_table(spark: SparkSession, sf_dir: str, table: str,
                       schema: T.StructType | None = None) -> DataFrame:
    """Read ``<sf_dir>/<table>.parquet`` with its declared schema."""
    schema = schema if schema is not None else TABLES.get(table)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(sf_dir, table))


def with_storage_order(df: DataFrame) -> DataFrame:
    """Attach each row's file path and row position within the file.

    Together they give the order in which rows are stored: files by path,
    then position. Must be applied directly to a Parquet scan.
    """
    return df.select("*", F.col("_metadata.file_path").alias(FILE_COLUMN),
                     F.col("_metadata.row_index").alias(ROW_COLUMN))


def leading_rows(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of a storage-ordered frame (a bounded top-n)."""
    return df.orderBy(F.col(FILE_COLUMN), F.col(ROW_COLUMN)).limit(n)


def leading_positions(df: DataFrame, n: int) -> list[tuple[str, int]]:
    """File path and row position of the first ``n`` rows of a storage-ordered frame.

    They mostly begin the first file, so that file is read alone, and only
    until they are found; the others are read only if it has too few rows.
    """
    order = df.select(FILE_COLUMN, ROW_COLUMN)
    files, found = df.inputFiles(), []
    if files:
        first = min(files)  # local files are listed as file:///a, but rows carry file:/a
        in_first = F.col(FILE_COLUMN).isin(first, first.replace("file:///", "file:/", 1))
        found = order.filter(in_first & (F.col(ROW_COLUMN) < n)).limit(n).collect()  # at most n, so unsorted
    if len(found) < n:
        found = leading_rows(order, n).collect()
    return [(r[FILE_COLUMN], r[ROW_COLUMN]) for r in found]


def _string_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def write_csv(df: DataFrame, path: str, sep: str = ",", partition_by: Iterable[str] = (),
              single_file: bool = False, mode: str = "errorifexists",
              max_records_per_file: int | None = 1_000_000) -> None:
    """Write a CSV folder with a header row.

    Output is written in parallel, one file per task, unless ``single_file``
    is asked for. Spark's committer only makes files visible when the job
    commits, so a stopped run leaves no partial copy behind. An existing
    folder is an error unless ``mode`` says otherwise; the jobs pass
    'overwrite' for the folders they own under the output root, so that a
    rerun replaces their earlier output.
    """
    if single_file:
        df, max_records_per_file = df.repartition(1), None
    writer = df.write.mode(mode).options(**_CSV_OPTIONS).option("sep", sep)
    writer = writer.option("nullValue", "").option("emptyValue", '""')
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    partition_by = list(partition_by)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             sep: str = ",") -> DataFrame:
    """Read a CSV folder with a header row.

    With ``schema`` nothing is inferred and text such as '01001' or 'NA'
    stays as it is; an empty quoted field reads back as '' and an empty
    unquoted field as NULL. Without one, types are inferred.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("sep", sep).option("multiLine", "true")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    reader = reader.schema(schema).option("nullValue", "").option("emptyValue", _EMPTY_MARK)
    df = reader.csv(path)
    text = set(_string_columns(schema))
    cols: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in text:
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def write_csv_folders(outputs: dict[str, tuple[DataFrame, str]], workers: int = 4,
                      single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write several CSV folders, submitting the write jobs concurrently.

    Small tables then share the cluster instead of waiting for each other;
    a large table's job still spreads over every executor. The first
    failure is raised once the other writes have finished.
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(outputs)))) as pool:
        futures = [pool.submit(write_csv, df, path, single_file=single_file, mode=mode)
                   for df, path in outputs.values()]
    for f in futures:
        f.result()


def export_tables(tables: dict[str, DataFrame], root: str, suffix: str = "_results",
                  mode: str = "errorifexists") -> dict[str, str]:
    """Write one ``<name>_results`` CSV folder per table; returns the paths."""
    paths = {name: f"{root.rstrip('/')}/{name}{suffix}" for name in tables}
    write_csv_folders({name: (df, paths[name]) for name, df in tables.items()}, mode=mode)
    return paths
