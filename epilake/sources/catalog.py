"""The surveillance database as Spark catalog tables.

Tables are registered as external tables over their files, so the catalog
holds only metadata: listing, scanning and querying them goes through the
ordinary catalog and SQL paths, with pruning and pushdown intact.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from epilake.schemas import TABLE_NAMES, TABLES
from epilake.session import output_root, path_exists, source_tag, table_path

DEFAULT_DATABASE = "surveillance"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_database(spark: SparkSession, sf_dir: str, database: str | None = None,
                      tables: tuple[str, ...] = TABLE_NAMES) -> str:
    """Register the tables that lie under ``sf_dir`` as external tables; returns the database's name.

    The database is named after the folder unless ``database`` names one.
    Nothing is ever dropped: a table that is there already stays if it reads
    the same files, and is an error if it doesn't.
    """
    database = database or f"{DEFAULT_DATABASE}_{source_tag(sf_dir)}"
    location = f"{output_root(spark)}/catalog/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION '{location}'")
    for name in tables:
        path = table_path(sf_dir, name)
        if not path_exists(spark, path):
            continue
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet", schema=TABLES[name])
        elif _location(spark, database, name) != _plain(path):
            raise ValueError(f"table {database}.{name} exists and does not read {path}")
    return database


def _plain(path: str) -> str:
    return re.sub(r"^file:/+", "/", path).rstrip("/")


def _location(spark: SparkSession, database: str, table: str) -> str:
    """Where a table's files lie; empty for a view."""
    shown = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(database)}.{_quote(table)}")
    rows = shown.where("col_name = 'Location'").collect()
    return _plain(rows[0]["data_type"]) if rows else ""


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Scan a catalog table."""
    return spark.table(f"{_quote(database)}.{_quote(table)}")


def list_tables_frame(spark: SparkSession, database: str) -> DataFrame:
    """The permanent tables of ``database`` as a frame of ``table_name``.

    ``SHOW TABLES`` also lists temporary views, so they are filtered out.
    """
    shown = spark.sql(f"SHOW TABLES IN {_quote(database)}")
    return shown.filter(~shown.isTemporary).selectExpr("lower(tableName) AS table_name")


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the permanent tables of ``database``, sorted."""
    return sorted(r.table_name for r in list_tables_frame(spark, database).collect())


def query_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """``SELECT *`` of one named table, with the name bound as a parameter."""
    return spark.sql("SELECT * FROM IDENTIFIER(:t)", args={"t": f"{database}.{table}"})


def load_database(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Every permanent table of ``database``, keyed by name; each scan is lazy."""
    return {name: query_table(spark, database, name) for name in list_tables(spark, database)}
