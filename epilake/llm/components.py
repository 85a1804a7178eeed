"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epilake.llm.frames import release, settle


def _stars(links: DataFrame, both: bool) -> DataFrame:
    """Moves links to the least neighbour: of all neighbours, or of the smaller ones."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.unionByName(turned) if both else links
    least = around.groupBy("a").agg(F.min("b").alias("m")) \
        .select("a", F.least("a", "m").alias("m"))
    moved = around.join(least, "a")
    if both:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where(F.col("a") > F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that links ``a``-``b`` reach from it.

    Only nodes other than the least of their component have a row. Links to
    the least neighbour replace each other until every component is a star,
    after a number of rounds that grows with the logarithm of its size. Nothing
    but a count and a checksum of the links reaches the driver.
    """
    def state(df):
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where(F.col("a") > F.col("b")).distinct())
    now, before = state(links), None
    while now != before:
        links = settle(_stars(_stars(links, both=True), both=False))
        before, now = now, state(links)
        release(links.sparkSession)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
