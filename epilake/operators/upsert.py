"""Keyed updates of stored tables that a stop at any moment leaves whole.

A table keyed by, say, state and date is stored in parts, such as months. An
update reads the parts that its rows touch, merges them with the new rows and
writes them to a folder of its own. Only then does a small file, the new
version, say which folder holds each part now. Readers follow the newest
version, so they see the table before an update or after it, never between,
and an update that was cut short can simply be run again.

Work is proportional to the parts touched, not to the table. Folders of older
versions stay where they are; readers that began before an update still need them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epilake.session import child_names, read_text, write_text

PART = "_part"


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(n) for n in child_names(spark, f"{path}/versions") if n.isdigit())


def stored_parts(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of each part of the table, by the part's name; empty where there is no table."""
    versions = _versions(spark, path)
    if not versions:
        # Tables written before there were versions keep their parts side by side.
        return {n: n for n in child_names(spark, path) if n.startswith(f"{PART}=")}
    return json.loads(read_text(spark, f"{path}/versions/{versions[-1]}"))


def part_names(rows: DataFrame, partition: Column) -> list[str]:
    """The parts that rows belong to: months, say, so a list that the calendar bounds."""
    return [f"{PART}={r[0]}" for r in rows.select(_part(partition)).distinct().collect()]


def _part(partition: Column) -> Column:
    """A name without signs that folder names would change. Values that get the same one share a part."""
    return F.coalesce(F.regexp_replace(partition.cast("string"), "[^A-Za-z0-9-]", "_"), F.lit("none")).alias(PART)


def read_parts(spark: SparkSession, path: str, schema: T.StructType, names: Sequence[str] | None = None) -> DataFrame:
    """The stored rows of the named parts, or of all; no rows where there is no table."""
    parts = stored_parts(spark, path)
    folders = [f"{path}/{folder}" for name, folder in sorted(parts.items()) if names is None or name in names]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _replace_parts(spark: SparkSession, path: str, rows: DataFrame, partition: Column) -> None:
    """Writes whole parts to a new folder, then makes them the current ones."""
    folder = f"data/{uuid.uuid4().hex}"
    rows.select("*", _part(partition)).write.partitionBy(PART).parquet(f"{path}/{folder}")
    new = {n: f"{folder}/{n}" for n in child_names(spark, f"{path}/{folder}") if n.startswith(f"{PART}=")}
    if new:
        parts = stored_parts(spark, path) | new
        write_text(spark, f"{path}/versions/{max(_versions(spark, path), default=0) + 1}", json.dumps(parts))


def _touched(spark: SparkSession, path: str, updates: DataFrame, schema: T.StructType, partition: Column) -> DataFrame:
    """The stored rows of the parts that ``updates`` belong to. A new table has none, so nothing is looked up."""
    names = part_names(updates, partition) if stored_parts(spark, path) else []
    return read_parts(spark, path, schema, names)


def upsert_latest(spark: SparkSession, path: str, updates: DataFrame, schema: T.StructType,
                  keys: Sequence[str], order: Sequence[Column | str],
                  partition: Column | None = None) -> DataFrame:
    """Keep, per key, the row greatest in ``order`` among stored and new rows.

    ``updates`` may hold any number of rows per key: they are merged among
    themselves and with the stored ones in one aggregation. ``order`` holds
    expressions or names of columns; rows equal in it are told apart by their
    other columns. ``partition`` is an expression over the key columns (such
    as the month of a date) that splits the table into parts. Re-applying rows
    older than the stored ones changes nothing. Returns the whole table as
    stored afterwards.
    """
    partition = F.lit("all") if partition is None else partition
    cols = schema.fieldNames()
    updates = updates.select(*cols)
    rows = _touched(spark, path, updates, schema, partition).unionByName(updates)
    # Each column is carried once: keys by the grouping, the others in the order or after it.
    ranks = [F.col(o) if isinstance(o, str) else o.alias(f"_order{i}") for i, o in enumerate(order)]
    rest = [c for c in cols if c not in keys and c not in [o for o in order if isinstance(o, str)]]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*ranks, *rest)).alias("_b"))
    _replace_parts(spark, path, best.select(*[c if c in keys else F.col(f"_b.{c}").alias(c) for c in cols]), partition)
    return read_parts(spark, path, schema)


def upsert_replace(spark: SparkSession, path: str, updates: DataFrame, schema: T.StructType,
                   keys: Sequence[str], partition: Column | None = None) -> DataFrame:
    """New rows replace stored rows with the same key; other rows stay.

    Where ``updates`` holds several rows of a key, such as all rows of a day,
    they replace the stored ones together.
    """
    partition = F.lit("all") if partition is None else partition
    updates = updates.select(*schema.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = _touched(spark, path, updates, schema, partition) \
            .join(updates.select(*keys).distinct(), on=list(keys), how="left_anti")
        # Small partitions are joined first, since each writes a file of its own to every part it has rows of.
        _replace_parts(spark, path, kept.unionByName(updates).hint("rebalance"), partition)
    finally:
        updates.unpersist()
    return read_parts(spark, path, schema)
