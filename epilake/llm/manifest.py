"""A Merkle tree over the rows of a table, with a proof for each row.

Each group of rows has a tree of its own, and the trees' tops have one above
them. A row's place in its group, written with digits of base 8, says where it
hangs. Within a block of 512 rows one digit after the other is grouped away:
up to eight nodes become one that nests them, so a block ends as a single row,
out of which one transform writes the proofs of all its leaves. Blocks are the
leaves of the next level, so no row ever nests more than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from epilake.llm.frames import column, read_table, row_of, settle

WIDTH, DIGITS = 8, 3
SPAN = WIDTH ** DIGITS
STEP = "array<struct<before: string, after: string>>"


def digest(*columns: Column) -> Column:
    """SHA-256 of values, each written as its length in bytes, a colon and its text; a null is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _numbered(rows: DataFrame) -> DataFrame:
    """``rank``, from 0, of each row in its ``tree`` by ``place``, and the ``total`` of the tree's rows.

    Rows are dealt out in order, so a tree with most of the rows spreads over
    many tasks; only the number of rows of each part is summed up per tree.
    """
    dealt = settle(rows.repartitionByRange("tree", "place", "digest").withColumn("part", F.spark_partition_id()))
    tree = W.partitionBy("tree")
    parts = dealt.groupBy("tree", "part").agg(F.count("*").alias("size")).select(
        "tree", "part", F.sum("size").over(tree).alias("total"),
        (F.sum("size").over(tree.orderBy("part")) - F.col("size")).alias("before"))
    inside = F.row_number().over(W.partitionBy("tree", "part").orderBy("place", "digest"))
    return dealt.withColumn("inside", inside).join(parts, ["tree", "part"]) \
        .select("tree", "total", (F.col("before") + F.col("inside") - 1).alias("rank"), "digest", "row")


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """One row per ``block`` of a tree: its digest, and ``nodes``, its leaves nested by digits of their rank."""
    digits = [f"digit{k}" for k in range(DIGITS)]
    made = nodes.select("tree", "total", F.floor(F.col("rank") / SPAN).alias("block"), "digest", F.col("row").alias("nodes"), *[
        (F.floor(F.col("rank") / WIDTH ** k) % WIDTH).alias(d) for k, d in enumerate(digits)]).repartition("tree", "block")
    for k, digit in enumerate(digits):
        made = made.groupBy("tree", "total", "block", *digits[k + 1:]).agg(F.array_sort(
            F.collect_list(F.struct(digit, "digest", "nodes")), lambda a, b: (a[digit] - b[digit]).cast("int")).alias("nodes"))
        joined = F.array_join(F.transform("nodes", lambda n: n["digest"]), "")
        made = made.withColumn("digest", F.when(F.col("total") > WIDTH ** k, F.sha2(joined, 256))
                               .otherwise(F.get("nodes", F.lit(0))["digest"]))
    return made


def _leaves(nodes: Column, level: int, above: Column) -> Column:
    """Row, digest and steps to the root of each leaf under ``nodes``."""
    def opened(node, i):
        digests = F.transform(nodes, lambda n: n["digest"])
        step = F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
                        F.array_join(F.slice(digests, i + 2, F.lit(WIDTH)), "").alias("after"))
        steps = F.concat(F.when(F.col("total") > WIDTH ** level, F.array(step)).otherwise(F.array().cast(STEP)), above)
        if level:
            return _leaves(node["nodes"], level - 1, steps)
        return F.struct(node["nodes"].alias("row"), node["digest"].alias("digest"), steps.alias("steps"))

    made = F.transform(nodes, opened)
    return F.flatten(made) if level else made


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of leaves, blocks of these blocks, and so on, until every tree is a single block."""
    levels = []
    while not levels or not levels[-1].where(F.col("total") > SPAN).isEmpty():
        levels.append(settle(_rolled_up(nodes)))
        nodes = levels[-1].select("tree", F.col("block").alias("rank"), F.ceil(F.col("total") / SPAN).alias("total"),
                                  "digest", F.struct("block").alias("row"))
    return levels


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """All leaves with their steps, given each tree's ``steps`` from its top to the root, and its ``top``."""
    above = tops.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(levels):
        leaf = F.explode(_leaves(F.col("nodes"), DIGITS - 1, F.col("steps"))).alias("leaf")
        found = blocks.join(above, ["tree", "block"]).select("tree", "top", leaf).select("tree", "top", "leaf.*")
        above = found.select("tree", "top", "steps", F.col("row")["block"].alias("block")) if blocks is not levels[0] else found
    return above


def prove_rows(df: DataFrame, fields: list[str], tree: str, place: str, keep: list[str] | None = None) -> DataFrame:
    """``row``, the kept columns, with ``leaf``, ``subroot``, ``root`` and ``steps``, the proof, for each row.

    A leaf is the digest of the row's ``fields``. Rows of equal ``tree`` hang in
    one tree, by ascending ``place``; the trees' tops, the subroots, hang in
    another by ascending ``tree``. Nulls are values like others and come first.
    Rows of equal place are ordered by their leaves, so the root does not depend
    on how rows are stored; repeated rows are leaves of their own. Each step of a
    proof has what stands ``before`` and ``after`` the digest so far in the next
    input. Texts are read once and only as digests from then on, whatever their
    length. An empty table has no rows, and no root.
    """
    leaves = df.select(F.struct(column(tree).alias("of")).alias("tree"), column(place).alias("place"),
                       digest(*map(column, fields)).alias("digest"), row_of(df, keep).alias("row"))
    levels = _climb(_numbered(leaves))
    whole = F.struct(F.lit(0).alias("of"))
    tops = levels[-1].select(whole.alias("tree"), F.col("tree").alias("place"), "digest",
                             F.struct(F.col("tree"), F.col("digest").alias("subroot")).alias("row"))
    over = _climb(_numbered(tops))
    root = over[-1].select("tree", F.struct(F.col("digest").alias("root")).alias("top"), F.array().cast(STEP).alias("steps"))
    subroots = _descend(over, root).select(
        "row.tree", F.struct("row.subroot", "top.root").alias("top"), "steps")
    return _descend(levels, subroots).select("row", F.col("digest").alias("leaf"), "top.*", "steps")


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda made, s: F.sha2(F.concat(s["before"], made, s["after"]), 256))


def siblings(steps: Column) -> Column:
    """All digests of a proof in one string, from the leaf's neighbours up."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), "")


FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf, roots and proof of every document, in one tree per language."""
    return prove_rows(read_table(spark, folder, "documents"), FIELDS, "lang", "doc_id", keep=["doc_id"]) \
        .select("row.doc_id", "leaf", "subroot", "root", "steps")
