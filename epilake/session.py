"""Session helpers: building a session and locating shared working folders.

Jobs that write tables or cut lineage need a folder every executor can
reach. On a cluster that folder is ``spark.checkpoint.dir``; it is read from
the session and never invented. Only a local-mode session without the
setting gets a private folder of its own, which is what tests and laptops use.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.epilake.outputDir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "epilake", warehouse_dir: str | None = None) -> SparkSession:
    """A session tuned for small local runs: AQE on, UI off, UTC clock.

    ``warehouse_dir`` places Spark's catalog folder; without it Spark uses
    ``spark-warehouse`` in the working directory.
    """
    builder = SparkSession.builder
    if warehouse_dir:
        builder = builder.config("spark.sql.warehouse.dir", warehouse_dir)
    return (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.files.openCostInBytes", "1m")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context). A local session without one gets a fresh private folder; a
    cluster session without one is an error, since a machine-local folder
    would not be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that write or checkpoint")
    local = tempfile.mkdtemp(prefix="epilake-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_root(spark: SparkSession) -> str:
    """Root folder under which jobs write their tables.

    ``spark.epilake.outputDir`` when set, else a folder inside the one that
    ``spark.checkpoint.dir`` names. Both stay the same across applications, so a
    rerun replaces earlier output and a stream resumes where it stopped.
    """
    try:
        configured = spark.conf.get(OUTPUT_DIR_KEY)
    except Exception:
        configured = None
    if configured:
        return configured.rstrip("/")
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return shared.rstrip("/") + "/epilake-output"


def _place(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    fs, place = _place(spark, path)
    return fs.exists(place)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none for a file or where nothing is."""
    fs, place = _place(spark, path)
    if not fs.exists(place) or not fs.getFileStatus(place).isDirectory():
        return []
    return [s.getPath().getName() for s in fs.listStatus(place)]


def read_text(spark: SparkSession, path: str) -> str:
    """The text of one small file."""
    fs, place = _place(spark, path)
    stream = fs.open(place)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """A new small file that is there whole or not at all: written aside, then renamed.

    Fails if the file exists, as it does when another writer came first.
    """
    fs, place = _place(spark, path)
    aside = place.suffix(f".{uuid.uuid4().hex}.new")
    stream = fs.create(aside, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    if fs.exists(place) or not fs.rename(aside, place):
        raise FileExistsError(path)


def source_tag(sf_dir: str) -> str:
    """A short stable name for a source folder.

    Tables that accumulate across runs (upsert targets, stream progress) and
    catalog databases are named with it, so different folders never mix.
    """
    return hashlib.sha1(os.path.abspath(sf_dir).encode()).hexdigest()[:12]


def table_path(sf_dir: str, table: str) -> str:
    """Path of a table stored as ``<dir>/<table>.parquet``."""
    return os.path.join(sf_dir, f"{table}.parquet")
