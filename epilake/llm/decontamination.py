"""Search for short test items inside long documents.

An item is in a document when the document holds at least 80 % of the item's
five-word shingles. Long documents share almost nothing with a short item as
wholes, so MinHash would miss it. Items are therefore partitioned by size, and
for each partition documents are read in blocks half as long as its largest
item. The shingle that gives an item its minimum lies in one block, and is that
block's minimum too with a known probability, so few hash functions find every
contained item. Exact containment in the whole document decides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epilake.llm.frames import column, map_texts, read_table, row_of, settle
from epilake.llm.shingles import SHINGLE_WORDS, mix, shingles

CONTAINMENT = 0.8
#: A contained item shares its minimum with a block with a probability of at least a
#: quarter, so 40 hash functions all miss it with one of 0.75 ** 40, or 1 in 100,000.
FUNCTIONS = 40
#: Items sent to the executors at once; a larger set is searched for block by block.
BLOCK_ITEMS = 20_000
SMALLEST = 8
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def word_shingles(text: str, size: int = SHINGLE_WORDS) -> set[tuple[str, ...]]:
    """The distinct shingles of a text as words; a shorter text has none."""
    words = WORD.findall(text.lower())
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


class ItemIndex:
    """MinHash signatures of items by size partition, and their exact shingles."""

    def __init__(self, texts: list[str]):
        self.sizes = [min(SHINGLE_WORDS, len(WORD.findall(t.lower()))) for t in texts]
        self.exact = [word_shingles(t, n) if n else set() for t, n in zip(texts, self.sizes)]
        rng = np.random.default_rng(7)
        self.factors = rng.integers(0, 1 << 62, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        hashes, offsets = shingles(pa.array(texts, pa.string()))
        groups = defaultdict(lambda: [defaultdict(list) for _ in range(FUNCTIONS)])
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for i, size in enumerate(self.sizes):
            own = hashes[offsets[i]:offsets[i + 1]]
            if 0 < size < SHINGLE_WORDS:
                plain, _ = shingles(pa.array([texts[i]], pa.string()), size)
                self.short[size][int(plain[0])].append(i)
            elif size:
                for k, factor in enumerate(self.factors):
                    groups[self.level(len(own))][k][int((own * factor).min())].append(i)
        self.groups = {level: [(self._marks(g), g) for g in made] for level, made in groups.items()}

    @staticmethod
    def level(size: int) -> int:
        """Partition 0 holds items of up to SMALLEST shingles, each further one up to twice as many."""
        return max(0, int(np.ceil(np.log2(size / SMALLEST))))

    @staticmethod
    def _marks(values: dict[int, list[int]]) -> np.ndarray:
        """Which 16-bit prefixes of scrambled values occur: a quick test before the exact one."""
        marks = np.zeros(1 << 16, bool)
        marks[(mix(np.array(list(values), np.uint64)) >> np.uint64(48)).astype(np.int64)] = True
        return marks

    def candidates(self, texts: pa.Array) -> set[tuple[int, int]]:
        """(text, item) pairs of which a block and the item share a minimum."""
        found = set()
        for size, items in self.short.items():
            hashes, offsets = shingles(texts, size)
            wanted = np.array(list(items), np.uint64)
            for at in np.flatnonzero(np.isin(hashes, wanted)):
                doc = int(np.searchsorted(offsets, at, side="right")) - 1
                found.update((doc, i) for i in items[int(hashes[at])])
        hashes, offsets = shingles(texts)
        if not self.groups or not len(hashes):
            return found
        half, counts = SMALLEST // 2, np.diff(offsets)
        blocks = -(-counts // half)
        firsts = np.concatenate([[0], np.cumsum(blocks)])
        doc_of = np.repeat(np.arange(len(counts)), blocks)
        starts = offsets[:-1][doc_of] + half * (np.arange(firsts[-1]) - firsts[:-1][doc_of])
        for k, factor in enumerate(self.factors):
            least, owner = np.minimum.reduceat(hashes * factor, starts), doc_of
            for level in range(max(self.groups) + 1):
                if level:
                    least, owner = self._halve(least, owner)
                if level in self.groups:
                    marks, values = self.groups[level][k]
                    for at in np.flatnonzero(marks[(mix(least) >> np.uint64(48)).astype(np.int64)]):
                        found.update((int(owner[at]), i) for i in values.get(int(least[at]), ()))
        return found

    @staticmethod
    def _halve(least: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Minima of pairs of neighbouring blocks of the same text."""
        begins = np.concatenate([[True], owner[1:] != owner[:-1]])
        place = np.arange(len(owner)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]
        keep = np.flatnonzero(place % 2 == 0)
        return np.minimum.reduceat(least, keep), owner[keep]

    def search(self, texts: pa.Array) -> list[list[tuple[int, float]]]:
        """For each text the items it contains, with the contained share of their shingles."""
        made: list[list[tuple[int, float]]] = [[] for _ in range(len(texts))]
        held: dict[tuple[int, int], set] = {}
        for doc, item in sorted(self.candidates(texts)):
            key = doc, self.sizes[item]
            if key not in held:
                held = {key: word_shingles(texts[doc].as_py(), key[1])}
            share = len(self.exact[item] & held[key]) / len(self.exact[item])
            if share >= CONTAINMENT:
                made[doc].append((item, share))
        return made


def find_items(df: DataFrame, items: DataFrame, item_id: str = "item_id", item_text: str = "text",
               text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the kept columns) and ``found``: item_id and containment of all items in the text.

    Items of fewer than five words must occur as a whole; items and texts
    without words, nulls included, match nothing. Equal items are found each.
    The items pass through the driver in blocks of at most about 20,000; every
    row comes once, with what all blocks found in its text.
    """
    spark = df.sparkSession
    items = items.select(column(item_id).alias("item_id"), F.coalesce(column(item_text), F.lit("")).alias("text"))
    found_type = T.ArrayType(T.StructType([
        T.StructField("item_id", items.schema["item_id"].dataType), T.StructField("containment", T.DoubleType())]))
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))

    def search(docs: DataFrame, n: int, text: str, keep: list[str] | None) -> DataFrame:
        rows = items.where(block == n).collect()
        sent = spark.sparkContext.broadcast(([r["item_id"] for r in rows], [r["text"] for r in rows]))
        index: list[ItemIndex] = []

        def run(texts):
            ids, values = sent.value
            if not index:
                index.append(ItemIndex(values))
            return [[[{"item_id": ids[i], "containment": c} for i, c in found] for found in index[0].search(texts)]]

        return map_texts(docs, run, [T.StructField("found", found_type)], text, keep).select("row", "result.found")

    if blocks == 1:
        return search(df, 0, text, keep)
    # What a block finds depends on the text alone, so only contents with items are kept and joined back.
    value = F.coalesce(column(text).cast("string"), F.lit(""))
    content = F.unhex(F.sha2(value, 256))
    named = df.select(content.alias("content"), value.alias("text"))
    parts = [settle(search(named, n, "text", ["content"]).where(F.size("found") > 0)
                    .select("row.content", "found").dropDuplicates(["content"])) for n in range(blocks)]
    found = reduce(DataFrame.unionByName, parts).groupBy("content").agg(F.flatten(F.collect_list("found")).alias("found"))
    return df.select(row_of(df, keep).alias("row"), content.alias("content")).join(found, "content", "left") \
        .select("row", F.coalesce("found", F.array().cast(found_type)).alias("found"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each benchmark item that a document contains."""
    found = find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select("row.doc_id", F.explode("found").alias("item")).select("doc_id", "item.*")
