"""Secret scans over a ledger of text versions.

Every version of a text is addressed by the SHA-256 of its content. A ledger
keeps, for each content and version of the rules, what the scan found. A run
scans only contents that the ledger lacks, each of them once however many
paths hold it, appends the findings, and joins them back to all paths.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.llm.frames import column, read_table
from epilake.session import checkpoint_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret: texts with none of the ``hints`` (lower case) are passed over.

    ``group`` has at least ``shortest`` characters; ``span`` is the group whose place is reported.
    """
    kind: str
    pattern: str
    hints: tuple[str, ...] = ()
    group: int = 0
    shortest: int = 0
    span: int = 0


ASSIGNED = r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: From the first line of a key over its body to the last line. Without a last line, over the lines of
#: base64 that follow, whether they are quoted, indented or joined by escaped line ends; the last may be short.
GAP = r"(?:\\[nrt]|[^A-Za-z0-9-])*+"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z0-9 ]*PRIVATE KEY-----"
    rf"|(?:{GAP}(?:Proc-Type|DEK-Info):(?:(?!\\[nr])[^\r\n])*+)*+"
    rf"(?:(?:{GAP}[A-Za-z0-9+/=]{{16,}}+)++(?:(?:[\r\n]|\\[nr]){GAP}[A-Za-z0-9+/=]{{1,15}}+(?![^\s\"'\\,;]|[\x20\t]+\w))?)?)")
RULES = (
    Rule("assign", ASSIGNED, ("passw", "secret", "token", "apikey", "api_key"), 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", ("akia",), 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY, ("private key-----",)),
    # These two try a run of letters once, from its start, and report the group behind what can't begin them.
    Rule("url_login", r"(?<![A-Za-z0-9+.-])[0-9+.-]*+([A-Za-z][A-Za-z0-9+.-]*+://[^\s:/@]++:[^\s:/@]++@)", ("://",), span=1),
    Rule("web_token", r"(?<![A-Za-z0-9_-])(?:(?!eyJ)[A-Za-z0-9_-])*+"
                      r"(eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++)", ("eyj",), span=1),
    Rule("host_token", r"gh[opsru]_[A-Za-z0-9]{36,}", ("gho_", "ghp_", "ghs_", "ghr_", "ghu_")),
    Rule("chat_token", r"xox[abeoprs]-[A-Za-z0-9-]{10,}", ("xox",)),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}", ("aiza",)),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}", ("k_live_",)),
)
BASE_KINDS = ("assign", "access", "hex")
FINDINGS = "array<struct<kind:string,start:int,end:int>>"


def rules_version(rules: tuple[Rule, ...]) -> str:
    """Changes whenever a rule does, so that the ledger's older findings no longer count."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def finder(rules: tuple[Rule, ...]) -> Callable[[str], list[dict]]:
    """A function from a text to its findings, by start and then by the rules' order."""
    compiled = [(n, r, re.compile(r.pattern)) for n, r in enumerate(rules)]

    def find(text: str) -> list[dict]:
        low, found = text.lower(), []
        for n, rule, pattern in compiled:
            if not rule.hints or any(h in low for h in rule.hints):
                found += [(m.start(rule.span), n, m.end(rule.span)) for m in pattern.finditer(text)
                          if m.end(rule.group) - m.start(rule.group) >= rule.shortest]
        return [{"kind": rules[n].kind, "start": start, "end": end} for start, n, end in sorted(found)]

    return find


def _contents(df: DataFrame, text: str) -> DataFrame:
    """Contents to scan, compressed; each partition names a content once, so copies stay behind."""
    value = F.coalesce(column(text).cast("string"), F.lit(""))

    def run(batches):
        import zstandard
        pack, seen = zstandard.ZstdCompressor(level=3).compress, set()
        for batch in batches:
            blobs, packed = [], []
            for blob, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                if blob not in seen:
                    seen.add(blob)
                    blobs.append(blob)
                    packed.append(pack(content.as_buffer()))
            yield pa.RecordBatch.from_arrays([pa.array(blobs, pa.binary()), pa.array(packed, pa.binary())],
                                             names=["blob", "content"])

    return df.select(F.unhex(F.sha2(value, 256)).alias("blob"), value.alias("content")) \
        .mapInArrow(run, "blob binary, content binary")


def _scan(contents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Findings of each content, where equal contents share a partition."""
    find = finder(rules)

    def run(batches):
        import zstandard
        unpack, seen = zstandard.ZstdDecompressor().decompress, set()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            blobs, found = [], []
            for blob, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if blob not in seen:
                    seen.add(blob)
                    blobs.append(blob)
                    found.append(find(unpack(content).decode()))
            yield pa.RecordBatch.from_arrays([pa.array(blobs, pa.binary()), pa.array(found, kind)],
                                             names=["blob", "findings"])

    return contents.mapInArrow(run, f"blob binary, findings {FINDINGS}")


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def scan_secrets(df: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``row`` (all columns of ``df``) and ``findings``: kind, start and end in code points.

    ``ledger`` is a folder that all executors share. It is created at the first
    run; later runs add to it and scan only contents, or contents under rules,
    that it lacks. Findings of one kind don't overlap. Null texts count as
    empty, repeated rows each get their findings, an empty table gives an empty
    result.
    """
    spark, version = df.sparkSession, rules_version(rules)
    contents = _contents(df, text)
    if _exists(spark, ledger):
        known = spark.read.parquet(ledger).where(F.col("rules") == version).select("blob")
        contents = contents.join(known, "blob", "left_anti")
    _scan(contents.repartition("blob"), rules).withColumn("rules", F.lit(version)) \
        .write.mode("append").parquet(ledger)
    found = spark.read.parquet(ledger).where((F.col("rules") == version) & (F.size("findings") > 0)) \
        .dropDuplicates(["blob"]).select("blob", "findings")
    paths = df.select(F.struct(*[column(c) for c in df.columns]).alias("row"),
                      F.unhex(F.sha2(F.coalesce(column(text).cast("string"), F.lit("")), 256)).alias("blob"))
    return paths.join(found, "blob", "left").select("row", F.coalesce("findings", F.array().cast(FINDINGS))
                                                    .alias("findings"))


def blotted(text: Column, findings: Column) -> Column:
    """The text with ``[kind]`` in place of its findings; of overlapping ones the first names the place."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(state, f):
        fresh = F.concat(state["done"], F.substr(text, state["at"] + 1, f["start"] - state["at"]), F.lit("["), f["kind"], F.lit("]"))
        return F.struct(F.greatest(state["at"], f["end"]).alias("at"),
                        F.when(f["start"] >= state["at"], fresh).otherwise(state["done"]).alias("done"))

    return F.aggregate(findings, start, step, lambda s: F.concat(s["done"], F.substr(text, s["at"] + 1, F.length(text))))


def new_ledger(spark: SparkSession) -> str:
    """An unused ledger folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/secret-ledger-{uuid.uuid4().hex}"


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, and all spans as kind:start:end.

    ``base_sha256`` is a digest of the spans of assignments, access keys and
    long hexadecimal strings. Each run scans afresh, with a ledger of its own.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = scan_secrets(documents, new_ledger(spark))
    base = F.filter("findings", lambda f: f["kind"].isin(*BASE_KINDS))

    def spans(findings):
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def count(kind):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind))

    return found.select(
        "row.doc_id",
        *[count(k).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(spans(base), 256).alias("base_sha256"), spans(F.col("findings")).alias("spans"))
