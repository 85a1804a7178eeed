"""Near-duplicate documents by ProbMinHash signatures of their shingles.

Each distinct shingle sends out arrivals at random times to random places of
the signature; a place keeps its first arrival. Generation stops when no place
can change any more. Two texts agree in a place with a probability that is
their probability Jaccard similarity. All shingles weigh the same, however
often a text repeats them, so this is the Jaccard similarity of the sets of
shingles: the same measure that decides about links.

Bands of places give candidates. Texts in a band's bucket are compared with
one leader first, then only with texts that no verified link has joined to
them yet, so a large group of copies costs about one comparison per copy. The
second comparison happens where the texts' shingles lie side by side and gives
links alone, so no table of pairs is ever written. A link holds where the sets of five-word shingles have a Jaccard similarity of
0.8 or more.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epilake.llm.components import components
from epilake.llm.frames import column, map_texts, read_table, release, settle
from epilake.llm.shingles import mix, shingles, words

SIMILARITY = 0.8
BANDS, PLACES = 40, 8
#: A pair of similarity 0.8 shares a band in 99.9 % of cases, one of 0.4 in 3 %.
SIZE = BANDS * PLACES
#: Members of a bucket that travel in one row when blocks of it are compared.
BLOCK = 64
#: Share of places in which signatures must agree before shingles are compared: 3.6
#: standard deviations below what a pair of similarity 0.8 has.
LIKELY = 0.72


def digests(texts: pa.Array) -> list[bytes]:
    """Equal for texts with the same words in the same order; texts without words must be equal."""
    hashes, offsets = words(texts)
    place = np.arange(len(hashes), dtype=np.uint64) - np.repeat(offsets[:-1], np.diff(offsets)).astype(np.uint64)
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ mix(place + np.uint64(seed))), dtype=np.uint64)])
            for seed in (1 << 40, 1 << 50)]
    both = np.stack([s[offsets[1:]] - s[offsets[:-1]] for s in sums], 1)
    return [hashlib.md5(texts[i].as_py().encode()).digest() if offsets[i] == offsets[i + 1] else both[i].tobytes()
            for i in range(len(texts))]


def distinct(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle) of the distinct shingles of each text."""
    texts = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    keys = np.sort(texts << np.uint64(44) | hashes >> np.uint64(20))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool))
    return (keys[first] >> np.uint64(44)).astype(np.int64), keys[first] & np.uint64((1 << 44) - 1)


def signatures(texts: np.ndarray, items: np.ndarray, count: int, size: int = SIZE) -> np.ndarray:
    """ProbMinHash signatures, a row of ``size`` shingles for each of ``count`` texts."""
    times, winners = np.full(count * size, np.inf), np.zeros(count * size, np.uint64)
    clock, step, draws = np.zeros(len(items)), 0, 1
    while len(items):
        number = np.arange(step, step + draws, dtype=np.uint64)
        random = mix(mix(items)[:, None] + number * np.uint64(0x9E3779B97F4A7C15))
        gaps = -np.log(((random >> np.uint64(20)) + np.uint64(1)).astype(float) * 2.0 ** -44)
        arrival = clock[:, None] + np.cumsum(gaps, 1)
        place = texts[:, None] * size + ((random & np.uint64(0xFFFFF)) * np.uint64(size) >> np.uint64(20)).astype(np.int64)
        np.minimum.at(times, place.ravel(), arrival.ravel())
        won = arrival == times[place]
        winners[place[won]] = np.broadcast_to(items[:, None], won.shape)[won]
        latest = times.reshape(count, size).max(1)
        on = arrival[:, -1] < latest[texts]
        texts, items, clock = texts[on], items[on], arrival[on, -1]
        step, draws = step + draws, max(1, step + draws)
    return winners.reshape(count, size)


def band_keys(made: np.ndarray) -> np.ndarray:
    """One bucket number per band and text."""
    keys = np.zeros((len(made), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(PLACES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + made.reshape(-1, BANDS, PLACES)[:, :, k])
    return keys.view(np.int64)


def _signed(texts: pa.Array) -> list:
    hashes, offsets = shingles(texts)
    made = signatures(*distinct(hashes, offsets), len(texts))
    return [digests(texts), [k if n else [] for k, n in zip(band_keys(made).tolist(), np.diff(offsets))],
            [row.tobytes() for row in made.astype(np.uint8)]]


SIGNED = [T.StructField("node", T.BinaryType()), T.StructField("buckets", T.ArrayType(T.LongType())),
          T.StructField("sketch", T.BinaryType())]


def _content(text: str) -> Column:
    """Tells texts of rows that repeat an id apart."""
    return F.xxhash64(F.coalesce(column(text).cast("string"), F.lit("")))


def _packed_texts(df: DataFrame, wanted: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``node`` and its compressed text, from the one document that ``wanted`` names for it."""
    source = df.select(column(doc_id).alias("id"), F.coalesce(column(text).cast("string"), F.lit("")).alias("text"),
                       _content(text).alias("content"))
    found = source.join(wanted, source["id"].eqNullSafe(wanted["doc_id"]) & (source["content"] == wanted["content"])) \
        .select("node", "text")

    def run(batches):
        import zstandard
        pack, seen = zstandard.ZstdCompressor(level=3).compress, set()
        for batch in batches:
            nodes = batch.column(0).to_pylist()
            new = [i for i, n in enumerate(nodes) if not (n in seen or seen.add(n))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([nodes[i] for i in new], pa.binary()),
                 pa.array([pack(batch.column(1)[i].as_buffer()) for i in new], pa.binary())],
                names=["node", "packed"])

    return found.mapInArrow(run, "node binary, packed binary")


def similar(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted sets of shingles have a Jaccard similarity of at least ``SIMILARITY``."""
    if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
        return False
    both = np.sort(np.concatenate([x, y]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return shared >= SIMILARITY * (len(x) + len(y) - shared)


def _shingle_sets(packed: list[bytes]) -> list[np.ndarray]:
    import zstandard
    unpack = zstandard.ZstdDecompressor().decompress
    hashes, offsets = shingles(pa.array([unpack(t).decode() for t in packed], pa.string()))
    return [np.unique(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``-``b`` whose shingle sets are similar enough."""
    sides = [texts.select(F.col("node").alias(c), F.col("packed").alias(f"text_{c}")) for c in "ab"]
    joined = pairs.join(sides[1], "b").join(sides[0], "a").select("a", "b", "text_a", "text_b")

    def run(batches):
        for batch in batches:
            good = []
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                own = {}
                for c in (0, 1):
                    own.update(zip(part.column(c).to_pylist(), part.column(c + 2).to_pylist()))
                sets = dict(zip(own, _shingle_sets(list(own.values()))))
                good += [similar(sets[a], sets[b]) for a, b in zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]) \
                .filter(pa.array(good, pa.bool_()))

    return joined.mapInArrow(run, "a binary, b binary")


def _outside(rest: DataFrame) -> DataFrame:
    """Members of buckets that links have not joined yet; ``main`` is the bucket's largest component.

    The two members of a bucket of two have been compared already.
    """
    parts = rest.groupBy("bucket", "own").agg(F.count("*").alias("n"))
    apart = parts.groupBy("bucket").agg(F.max(F.struct("n", "own")).alias("main"), F.sum("n").alias("n")) \
        .where("n > main.n and n > 2").select("bucket", F.col("main.own").alias("main"), "n", F.expr("n - main.n").alias("outside"))
    return rest.join(apart, "bucket")


def _with_shingles(texts: DataFrame) -> DataFrame:
    """``node`` and its set of shingles, as sorted 32-bit integers: no more are needed to tell those of two texts apart."""
    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                sets = [np.unique((s >> np.uint64(32)).astype(np.uint32)) for s in _shingle_sets(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "shingles"])

    return texts.select("node", "packed").mapInArrow(run, "node binary, shingles binary")


def _blocks(members: DataFrame, count: str, side: str) -> DataFrame:
    """Members of each bucket in blocks of about ``BLOCK``."""
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col(count) / BLOCK))
    return members.groupBy("bucket", block.alias(f"block_{side}")) \
        .agg(F.collect_list(F.struct("node", "own", "sketch", "shingles")).alias(side))


def _links_between(blocks: DataFrame) -> DataFrame:
    """Links ``a``-``b`` that join what two blocks hold apart, as many as joining takes.

    Signatures choose the pairs whose shingles are compared, the likeliest
    first. Pairs that links found so far have joined are passed over.
    """
    least = SIZE * (LIKELY + (1 - LIKELY) / 256)

    def members(array):
        flat = array.values.slice(array.offsets[0].as_py(), array.offsets[-1].as_py() - array.offsets[0].as_py())
        nodes, own, sketches, held = (flat.field(i).to_pylist() for i in range(4))
        return nodes, own, np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, SIZE), held, \
            array.offsets.to_numpy() - array.offsets[0].as_py()

    def run(batches):
        joined = {}

        def top(own):
            while own in joined:
                own = joined[own]
            return own

        for batch in batches:
            links = []
            if len(batch):
                (nodes_x, own_x, x, held_x, at_x), (nodes_y, own_y, y, held_y, at_y) = map(members, batch.columns)
                for i in range(len(batch)):
                    a, b = slice(at_x[i], at_x[i + 1]), slice(at_y[i], at_y[i + 1])
                    agree = (x[a, None] == y[None, b]).sum(2)
                    pairs = np.argwhere(agree >= least)
                    for k, m in pairs[np.argsort(-agree[pairs[:, 0], pairs[:, 1]], kind="stable")].tolist():
                        k, m = k + a.start, m + b.start
                        one, other = top(own_x[k]), top(own_y[m])
                        if one != other and similar(np.frombuffer(held_x[k], np.uint32), np.frombuffer(held_y[m], np.uint32)):
                            joined[max(one, other)] = min(one, other)
                            links.append((max(nodes_x[k], nodes_y[m]), min(nodes_x[k], nodes_y[m])))
            yield pa.RecordBatch.from_arrays([pa.array([p[c] for p in links], pa.binary()) for c in (0, 1)], names=["a", "b"])

    return blocks.select("x", "y").mapInArrow(run, "a binary, b binary")


def joined_nodes(members: DataFrame, texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the nodes that verified links join to a smaller node.

    First each bucket's members are compared with the one that has most bucket
    mates, which joins most copies. Members outside a bucket's largest component
    are then compared, block by block, with all that are still apart from them.
    So a group of copies is never written out as pairs, and no pair of a bucket is left out.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    degree = members.join(sizes, "bucket").groupBy("node").agg(F.sum("size").alias("degree"))
    members = settle(members.join(degree, "node"))
    leaders = members.groupBy("bucket").agg(F.max(F.struct("degree", "node")).alias("top")) \
        .select("bucket", F.col("top.node").alias("leader"))
    first = members.join(leaders, "bucket").where("node <> leader") \
        .select(F.greatest("node", "leader").alias("a"), F.least("node", "leader").alias("b")).distinct()
    joined = components(_verify(first, texts))
    rest = members.select("bucket", "node").join(joined, "node", "left") \
        .select("bucket", "node", F.coalesce("component", "node").alias("own"))
    rest = settle(_outside(rest))
    if rest.isEmpty():
        return joined
    shingled = _with_shingles(texts.join(rest.select("node").distinct(), "node", "left_semi"))
    rest = rest.join(settle(shingled.join(sketches, "node")), "node")
    blocks = _blocks(rest.where("own <> main"), "outside", "x").join(_blocks(rest, "n", "y"), "bucket")
    more = settle(_links_between(blocks))
    # The components found so far take far fewer links than all that were verified.
    return joined if more.isEmpty() else components(
        joined.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``content`` and ``class``, which near-duplicates share, for every row.

    Near-duplicates are texts that links of similarity 0.8 or more join,
    directly or through others. Texts with the same words, whatever the case
    and the signs between them, are near-duplicates; texts without words, null
    and empty ones included, only if they are equal. Texts are compared whole,
    however long. An empty table has no classes. ``content`` is a number
    made from the text, for tables that repeat an id. Other columns play no
    part.
    """
    named = df.select(column(doc_id).alias("doc_id"), _content(text).alias("content"), column(text).alias("text"))
    signed = settle(map_texts(named, _signed, SIGNED, "text", ["doc_id", "content"]).select("row.*", "result.*"))
    members = signed.select("node", F.explode("buckets").alias("bucket"))
    number = F.xxhash64("node")
    shared = members.groupBy("bucket").agg(F.min(number).alias("lo"), F.max(number).alias("hi")) \
        .where("lo < hi").select("bucket")
    members = settle(members.join(shared, "bucket", "left_semi").distinct())
    wanted = signed.join(members.select("node").distinct(), "node", "left_semi") \
        .groupBy("node").agg(F.min(F.struct("doc_id", "content")).alias("first")).select("node", "first.*")
    sketches = signed.select(F.struct("doc_id", "content").alias("key"), "node", "sketch") \
        .join(wanted.select("node", F.struct("doc_id", "content").alias("key")), ["node", "key"]) \
        .dropDuplicates(["node"]).select("node", "sketch")
    texts, sketches = settle(_packed_texts(df, wanted, doc_id, text)), settle(sketches)
    release(df.sparkSession)
    joined = joined_nodes(members, texts, sketches)
    release(df.sparkSession)
    return signed.join(joined, "node", "left") \
        .select("doc_id", "content", F.coalesce("component", "node").alias("class"))


def one_of_each(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with one row of each class of near-duplicates: the least id, null first."""
    first = near_duplicates(df, doc_id, text).groupBy("class").agg(F.min(F.struct("doc_id", "content")).alias("first")) \
        .select(F.struct(F.col("first.doc_id").alias("id"), F.col("first.content").alias("content")).alias("key"))
    rows = df.select(F.struct(*[column(c) for c in df.columns]).alias("row"),
                     F.struct(column(doc_id).alias("id"), _content(text).alias("content")).alias("key"))
    nth = F.row_number().over(W.partitionBy("key").orderBy(F.lit(0)))
    return rows.join(first, rows["key"].eqNullSafe(first["key"]), "left_semi") \
        .withColumn("nth", nth).where("nth = 1").select("row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of every document, named by its least doc_id, and its size."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    classes = found.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return found.join(classes, "class").select("doc_id", "class_id", "class_size")
