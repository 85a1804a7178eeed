"""Streaming versions of the cleaning, totals and latest-revision jobs.

Each job reads a folder of appended Parquet files with the table's declared
schema (never inferred), keeps its progress beside its output table,
so that a later application resumes it, and maintains that table:

* cleaning appends to a file sink, which commits each batch exactly once;
* national totals keep running sums in Spark's state store (one entry per
  day, no watermark, so late rows still count) and store all days per batch;
* latest-revision tables merge each batch into a table keyed by place-day
  or state-day, stored by month, rewriting only the months a batch touches.

A merge keeps, per key, the row greatest in the feed's revision order, so
replaying a batch after a failure, or receiving an old revision late, never
changes the result. A batch that stops midway leaves the table as it was. Runs use an available-now trigger: everything present
is processed, in as many batches as the source limit gives, then the job
returns the output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epilake.functions.dates import check_month, parse_check_time, parse_iso_date
from epilake.operators.upsert import read_parts, stored_parts, upsert_latest, upsert_replace
from epilake.plans.common import output_path, source_tag
from epilake.plans.feeds import COUNT_COLUMNS, country_totals, typed_place_reports
from epilake.plans.standardize import clean_county_cases
from epilake.schemas import COUNTY_CASES, PLACE_REPORTS, STATE_TESTING
from epilake.session import child_names, table_path

NATIONAL_SCHEMA = T.StructType([T.StructField("date", T.DateType()),
                                T.StructField("cases", T.LongType()),
                                T.StructField("deaths", T.LongType())])
LATEST_PLACE_SCHEMA = T.StructType([
    T.StructField("combined_key", T.StringType()), T.StructField("report_date", T.DateType()),
    T.StructField("country_region", T.StringType()),
    T.StructField("last_update", T.TimestampType()),
    *[T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]])
COUNTRY_SCHEMA = T.StructType([
    T.StructField("country_region", T.StringType()), T.StructField("report_date", T.DateType()),
    T.StructField("places", T.LongType()), T.StructField("confirmed", T.LongType()),
    T.StructField("deaths", T.LongType())])
PLACE_ORDER = ("last_update", *COUNT_COLUMNS, "country_region")


def read_stream(spark: SparkSession, folder: str, schema: T.StructType,
                glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """New Parquet files of ``folder`` (matching ``glob``) as a stream, with ``schema``."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


class StreamPaths:
    """Checkpoint and output folders of one stream job over one source."""

    def __init__(self, spark: SparkSession, name: str, source: str):
        tag = source_tag(source)
        self.checkpoint = output_path(spark, "streams", name, f"{tag}_progress")
        self.table = output_path(spark, "streams", name, tag)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Jobs over a source folder

def standardize_county_cases_stream(spark: SparkSession, source: str, glob: str | None = None,
                                    max_files: int | None = None) -> DataFrame:
    """Append cleaned county rows (valid codes, padded ``county_fips``) to a file sink."""
    paths = StreamPaths(spark, "standardize_county_cases", source)
    cleaned = clean_county_cases(read_stream(spark, source, COUNTY_CASES, glob, max_files))
    _run(cleaned.writeStream.format("parquet").outputMode("append")
         .option("path", paths.table).option("checkpointLocation", paths.checkpoint))
    return spark.read.schema(cleaned.schema).parquet(paths.table).select(*cleaned.columns)


def national_daily_totals_stream(spark: SparkSession, source: str, glob: str | None = None,
                                 max_files: int | None = None) -> DataFrame:
    """Running national totals per day, stored anew with every batch."""
    paths = StreamPaths(spark, "national_daily_totals", source)
    rows = read_stream(spark, source, COUNTY_CASES, glob, max_files)
    totals = rows.select(parse_iso_date("date").alias("date"), "cases", "deaths") \
        .filter(F.col("date").isNotNull()) \
        .groupBy("date").agg(F.coalesce(F.sum("cases"), F.lit(0)).cast("bigint").alias("cases"),
                             F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("deaths"))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{paths.table}/{batch_id}")

    _run(totals.writeStream.outputMode("complete").foreachBatch(store)
         .option("checkpointLocation", paths.checkpoint))
    # The table is one row per day, so every batch writes it whole, to a folder of its
    # own. A write that fails leaves the one before it as the newest complete table.
    whole = [int(n) for n in child_names(spark, paths.table)
             if n.isdigit() and "_SUCCESS" in child_names(spark, f"{paths.table}/{n}")]
    return spark.read.schema(NATIONAL_SCHEMA).parquet(f"{paths.table}/{max(whole)}") if whole \
        else spark.createDataFrame([], NATIONAL_SCHEMA)


def state_testing_latest_stream(spark: SparkSession, source: str, glob: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """The latest check per state and day, merged batch by batch."""
    paths = StreamPaths(spark, "state_testing_latest", source)
    rows = read_stream(spark, source, STATE_TESTING, glob, max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, paths.table, batch.filter(F.col("date").isNotNull()), STATE_TESTING,
                      keys=["state", "date"],
                      order=[parse_check_time("datechecked"), F.col("hash")],
                      partition=check_month("date"))

    _run(rows.writeStream.foreachBatch(merge).option("checkpointLocation", paths.checkpoint))
    return read_parts(spark, paths.table, STATE_TESTING)


def _month(c: str):
    """The storage partition of a day-keyed table: its calendar month."""
    return F.date_format(F.col(c), "yyyy-MM")


def _merge_places(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    dated = typed_place_reports(batch).withColumn("report_date", F.to_date("last_update"))
    return upsert_latest(spark, table, dated, LATEST_PLACE_SCHEMA,
                         keys=["combined_key", "report_date"],
                         order=PLACE_ORDER, partition=_month("report_date"))


def place_reports_latest_stream(spark: SparkSession, source: str, glob: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """One current row per place and report day, merged batch by batch."""
    paths = StreamPaths(spark, "place_reports_latest", source)
    rows = read_stream(spark, source, PLACE_REPORTS, glob, max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        _merge_places(batch.sparkSession, paths.table, batch)

    _run(rows.writeStream.foreachBatch(merge).option("checkpointLocation", paths.checkpoint))
    return read_parts(spark, paths.table, LATEST_PLACE_SCHEMA)


def country_daily_totals_stream(spark: SparkSession, source: str, glob: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """Country-day totals kept current as places publish and revise reports.

    Each batch first merges into the place-day table. The country totals of
    the months that this rewrote are then recomputed from that table, and
    replace the stored ones day by day, so a revision replaces its place's
    earlier contribution, also where it names another country.
    """
    paths = StreamPaths(spark, "country_daily_totals", source)
    places = paths.table + "_places"
    rows = read_stream(spark, source, PLACE_REPORTS, glob, max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = stored_parts(session, places)
        _merge_places(session, places, batch)
        months = [name for name, folder in stored_parts(session, places).items() if before.get(name) != folder]
        touched = read_parts(session, places, LATEST_PLACE_SCHEMA, months)
        upsert_replace(session, paths.table, country_totals(touched), COUNTRY_SCHEMA,
                       ["report_date"], _month("report_date"))

    _run(rows.writeStream.foreachBatch(merge).option("checkpointLocation", paths.checkpoint))
    return read_parts(spark, paths.table, COUNTRY_SCHEMA)


# Jobs over the tables of a folder

def _table_source(spark: SparkSession, sf_dir: str, table: str) -> tuple[str, str | None]:
    """Folder and file pattern of a table, which is one file or a folder of part files."""
    path = table_path(sf_dir, table)
    return (path, None) if child_names(spark, path) else (sf_dir, f"{table}.parquet")


def stream_standardize_county_cases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream-cleaned county case rows, appended to the cleaned table."""
    return standardize_county_cases_stream(spark, *_table_source(spark, sf_dir, "county_cases"))


def stream_national_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """National daily totals maintained from the county rows as a stream."""
    return national_daily_totals_stream(spark, *_table_source(spark, sf_dir, "county_cases"))


def stream_state_testing_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The state testing feed upserted as it streams in."""
    return state_testing_latest_stream(spark, *_table_source(spark, sf_dir, "state_testing"))


def stream_place_reports_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place feed merged into one current row per place and day as it streams in."""
    return place_reports_latest_stream(spark, *_table_source(spark, sf_dir, "place_reports"))


def stream_country_daily_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Country-day totals maintained from the place feed as a stream."""
    return country_daily_totals_stream(spark, *_table_source(spark, sf_dir, "place_reports"))
