"""Packing of token sequences into training sequences of one length.

Documents become runs of token ids with an end id. Runs longer than a
sequence are cut into full sequences and a rest. The rests are packed by the
histogram of their lengths: going from the longest length to the shortest, all
pieces of a length go into the packs that are shortest so far, and only counts
of packing patterns change. The patterns depend on at most ``capacity``
numbers, whatever the size of the corpus. Each piece then finds its place by
its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from epilake.llm.byte_pairs import encoder
from epilake.llm.frames import column, read_table, settle, text_slices
from epilake.llm.pieces import tokenizer_path

VOCABULARY = "byte_bpe_50k.json"
CAPACITY = 1024
END_ID = 0

PIECES = ("doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, "
          "part int, nth long")
PLACES = "doc_id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(count, lengths) of packing patterns that hold every piece of the histogram once.

    Shortest pack first: a length goes into the packs with most room. A group
    of like packs is split when fewer pieces are left than it has packs.
    """
    by_room: dict[int, list[tuple[int, tuple]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            room = max((r for r, packs in by_room.items() if packs), default=0)
            if room < length:
                by_room[capacity - length].append((left, (length, None)))
                break
            count, pattern = by_room[room].pop()
            taken = min(count, left)
            if count > taken:
                by_room[room].append((count - taken, pattern))
            by_room[room - length].append((taken, (length, pattern)))
            left -= taken
    made = []
    for packs in by_room.values():
        for count, pattern in packs:
            lengths = []
            while pattern:
                lengths.append(pattern[0])
                pattern = pattern[1]
            made.append((count, tuple(reversed(lengths))))
    return sorted(made, reverse=True)


def slots(patterns: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: which ranks of a length go where."""
    used, rows, sequence = Counter(), [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _cut(df: DataFrame, vocabulary: str, capacity: int, doc_id: str, text: str) -> DataFrame:
    """The pieces of every document, numbered by length within their partition."""
    source = df.select(column(doc_id).alias("doc_id"),
                       F.coalesce(column(text).cast("string"), F.lit("")).alias("text"))

    def run(batches):
        from pyspark import TaskContext
        part, seen = TaskContext.get().partitionId(), Counter()
        end, encode = np.array([END_ID], "<u4").tobytes(), encoder(vocabulary).ids
        for batch in batches:
            rows = []
            for start, n in text_slices(batch.column(1)):
                ids = batch.column(0).slice(start, n).to_pylist()
                for key, held in zip(ids, batch.column(1).slice(start, n).to_pylist()):
                    raw = encode(held).tobytes() + end
                    for at in range(0, len(raw), 4 * capacity):
                        piece = raw[at:at + 4 * capacity]
                        length = len(piece) >> 2
                        rows.append((key, at >> 2, length, zlib.crc32(piece), len(raw) >> 2, part, seen[length]))
                        seen[length] += 1
            kinds = [batch.schema.field(0).type, *[pa.int64()] * 4, pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "nth"])

    return source.mapInArrow(run, PIECES.format(id=source.schema["doc_id"].dataType.simpleString()))


def pack_documents(df: DataFrame, vocabulary: str, capacity: int = CAPACITY,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece with its sequence and its offset there.

    ``vocabulary`` is the path of a byte-level vocabulary file. Every document
    ends with id 0; a null or empty text is that id alone. ``ids_crc32`` is the
    checksum of the piece's ids as little-endian 32-bit integers. Sequences are
    filled from offset 0 without gaps. Repeated rows are packed each, and long
    texts are cut into as many pieces as they need. An empty table packs nothing.
    Columns other than the two named ones play no part.
    """
    pieces = settle(_cut(df, vocabulary, capacity, doc_id, text))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    # At most one row per length reaches the driver.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    table = slots(pack_histogram(histogram, capacity))
    before = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(firsts, ["length", "part"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("first") + F.col("nth")).alias("rank"))

    def place(batches):
        wide = np.int64(1) << 44
        keys = table[:, 0] * wide + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 5))
            slot = table[np.searchsorted(keys, length * wide + rank, side="right") - 1]
            made = [pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *made],
                                             names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return ranked.mapInArrow(place, PLACES.format(id=ranked.schema["doc_id"].dataType.simpleString()))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path(VOCABULARY))
