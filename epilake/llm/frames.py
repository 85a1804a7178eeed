"""Shared DataFrame steps: reading a table, cutting lineage, mapping texts.

``map_texts`` is how the operators written in Python see a table: rows travel
as one struct beside the result struct, so no column of the input can clash
with a column of the result.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epilake.session import checkpoint_dir

#: Bytes of text that one call of a mapped function gets; one longer text comes alone.
SLICE_BYTES = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def release(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of steps whose results are settled.

    It does so when the driver's garbage is collected, which small results put
    off for long while files pile up on the executors.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def column(name: str) -> Column:
    """A column by its exact name, dots and spaces included."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_of(df: DataFrame, keep: list[str] | None = None) -> Column:
    """The kept columns, by default all, as one struct; without any, a struct that says nothing."""
    keep = df.columns if keep is None else keep
    return F.struct(*[column(c) for c in keep]) if keep else F.struct(F.lit(0).alias("none"))


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, length) of runs of rows that hold about ``size`` bytes each."""
    start, held = 0, 0
    for i, n in enumerate(pc.binary_length(texts).to_pylist()):
        if held and held + (n or 0) > size:
            yield start, i - start
            start, held = i, 0
        held += n or 0
    if start < len(texts):
        yield start, len(texts) - start


def map_texts(df: DataFrame, fn: Callable[[pa.Array], list], fields: list[T.StructField],
              text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Columns ``row`` and ``result``: the kept columns, and what ``fn`` makes of the text.

    ``fn`` gets an Arrow array of texts (null texts are empty) and returns one
    array or list per field. ``keep`` defaults to every column.
    """
    packed = df.select(row_of(df, keep).alias("row"),
                       F.coalesce(column(text).cast("string"), F.lit("")).alias("text"))
    result = T.StructType(fields)
    schema = T.StructType([packed.schema["row"], T.StructField("result", result)])

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type
        kind = to_arrow_type(result)
        for batch in batches:
            rows, texts = batch.column(0), batch.column(1)
            for start, n in text_slices(texts):
                made = fn(texts.slice(start, n))
                arrays = [a if isinstance(a, pa.Array) and a.type == f.type else pa.array(a, f.type)
                          for a, f in zip(made, kind)]
                yield pa.RecordBatch.from_arrays(
                    [rows.slice(start, n), pa.StructArray.from_arrays(arrays, fields=list(kind))],
                    names=["row", "result"])

    return packed.mapInArrow(run, schema)
