"""Shared pieces of the jobs: loading tables and naming output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epilake.schemas import TABLES
from epilake.session import output_root, source_tag
from epilake.sources.files import read_parquet_table, with_storage_order

COUNTY_MEASURES = ("cases", "deaths")


def load(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """A raw table from ``sf_dir``, read with its declared schema."""
    return read_parquet_table(spark, sf_dir, table, TABLES[table])


def load_ordered(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """A raw table with its storage-order columns, for header repairs."""
    return with_storage_order(load(spark, sf_dir, table))


def output_path(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's output root."""
    return "/".join([output_root(spark), *parts])


def source_output(spark: SparkSession, sf_dir: str, job: str, *parts: str) -> str:
    """A job's output folder for one source folder: ``<root>/<job>/<source tag>/...``.

    Runs over different source folders never share an output folder, so a
    result read lazily from one is never replaced by the other.
    """
    return output_path(spark, job, source_tag(sf_dir), *parts)
