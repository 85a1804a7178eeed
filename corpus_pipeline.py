"""A pipeline that turns raw documents into packed training sequences.

Toxic documents go, one document of each group of near-duplicates stays,
documents that hold benchmark items go, secrets are blotted out, and what is
left is packed into sequences of token ids. Each stage's result is written as
Parquet and read again by the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.llm import decontamination, near_duplicates, packing, secret_scan, toxicity
from epilake.llm.frames import read_table
from epilake.llm.pieces import tokenizer_path
from epilake.session import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score, learned from the table of labels, is below 0.5."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_texts(docs, model).where("result.score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    found = decontamination.find_items(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("found") == 0).select("row.*")


def blot_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the name of its kind in place of each secret, and ``n_chars`` to match."""
    found = secret_scan.scan_secrets(docs, secret_scan.new_ledger(spark))
    text = secret_scan.blotted(F.col("row.text"), F.col("findings"))
    rows = found.select("row", F.when(F.size("findings") > 0, text).otherwise(F.col("row.text")).alias("new"),
                        (F.size("findings") > 0).alias("changed"))
    replaced = {"text": F.col("new"),
                "n_chars": F.when(F.col("changed"), F.length("new").cast("long")).otherwise(F.col("row.n_chars"))}
    return rows.select(*[replaced.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_path(packing.VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", blot_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents; results lie under the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    root = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{n}")
        docs = spark.read.parquet(f"{root}/{n}")
    return docs
