"""Log-probabilities of texts by a weighted backoff automaton of n-grams.

States of the automaton are the n-grams that a next word can continue. An arc
reads a word and bears the smoothed log-probability of the n-gram it completes.
A state without an arc for a word has a failure arc to the state of its longest
proper suffix, at the price of a backoff weight. A text is read once from left
to right: each word adds the weights of the arcs taken and leaves a state.

An n-gram's probability is ``(c + strength * p) / (C + strength)``, where ``c``
counts the n-gram, ``C`` its first words, and ``p`` is the probability of the
n-gram without its first word. The one of a single word is
``(c + 0.5) / (N + 0.5 * (V + 1))``.

The automaton of a large corpus fits no single machine. Texts are therefore
kept in blocks, and each block gets the part of the automaton that its own
texts can reach: it sends the hashes of its n-grams to the shards that count
them, and gets the counts of the whole corpus back in the same order.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epilake.llm.frames import column, read_table, row_of, settle, text_slices
from epilake.llm.shingles import BASE, mix
from epilake.llm.shingles import _powers as powers

ORDER = 2
#: How many words' worth of evidence the shorter context counts for.
STRENGTH = 500.0
#: Bytes of text in a block, and of the corpus for each shard of the counts.
BLOCK_BYTES, SHARD_BYTES = 8_000_000, 32_000_000
#: Ends every text. No UTF-8 text holds this byte, so no word can be equal to it.
END = b"\xff"
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Bytes of text that are hashed at once.
SLICE = 1 << 20
#: Bytes of its hash that name an n-gram within a shard; the lowest bits hold its length.
KEY_BYTES, LENGTH_BITS = 6, 3
#: Stands for the weight of an arc that is not there; logarithms of probabilities are never above 0.
NO_ARC = 1.0


def word_hashes(texts: list[bytes]) -> np.ndarray:
    """Hashes of all words in order. An end comes before and after each text."""
    data = np.frombuffer((b" " + END + b" ").join([b"", *texts, b""]).lower(), np.uint8)
    space = SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    stops = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    made = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), SLICE)), len(starts)))
    for i, j in zip(cuts, cuts[1:]):
        first, last = starts[i], stops[j - 1]
        up, down = powers(max(2 * SLICE, 1 << int(last - first).bit_length()))
        sums = np.concatenate([[np.uint64(0)], np.cumsum((data[first:last] + np.uint64(1)) * up[:last - first])])
        made[i:j] = (sums[stops[i:j] - first] - sums[starts[i:j] - first]) * down[starts[i:j] - first]
    return mix(made)


class Grams:
    """The distinct n-grams of some texts, numbered from the single words up.

    ``at[k]`` holds, for each word of all texts, the number of the n-gram of
    ``k + 1`` words that ends there, or -1. ``head``, ``tail`` and ``word`` give
    an n-gram's number without its last word, without its first, and its last word.
    """

    def __init__(self, texts: list[bytes], order: int):
        words, hashes = pd.factorize(word_hashes(texts))
        first, size = words[1:], len(hashes)
        self.ends = np.flatnonzero(first == 0) + 1
        self.at, self.head, self.tail = [first], np.full(size, -1), np.full(size, -1)
        lengths = [size]
        for k in range(1, order):
            before = words[:-1] if k == 1 else np.concatenate([[-1], self.at[-1][:-1]])
            if k > 1:
                before[self.ends[:-1]] = -1
            on = np.flatnonzero(before >= 0)
            number, pairs = pd.factorize(before[on] * size + first[on])
            tail, place = np.zeros(len(pairs), np.int64), np.full(len(first), -1)
            tail[number] = self.at[-1][on]
            place[on] = number + len(hashes)
            self.at.append(place)
            self.head, self.tail = np.append(self.head, pairs // size), np.append(self.tail, tail)
            hashes = np.append(hashes, mix(hashes[pairs // size] * BASE + hashes[pairs % size]))
            lengths.append(len(pairs))
        self.length = np.repeat(np.arange(order), lengths)
        low = np.uint64((1 << LENGTH_BITS) - 1)
        self.hash = hashes & ~low | self.length.astype(np.uint64)

    def counts(self, learned: np.ndarray) -> np.ndarray:
        """How often each n-gram occurs in the texts that ``learned`` marks."""
        weights = np.repeat(learned, np.diff(self.ends, prepend=0))
        return sum(np.bincount(at[weights & (at >= 0)], minlength=len(self.hash)) for at in self.at)

    def by_shard(self, shards: int) -> tuple[np.ndarray, np.ndarray]:
        """N-grams in order of their hashes, and where each shard's begin in it."""
        order = np.argsort(self.hash)
        shard = (self.hash[order] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
        return order, np.searchsorted(shard, np.arange(shards + 1))


class Automaton:
    """States, arcs and failure arcs for the n-grams that a corpus holds ``counts`` times.

    An n-gram that occurs is an arc from its head, which reads its last word,
    and ``weight`` is what it adds. ``backoff`` is the price of leaving a state
    by its failure arc. An n-gram that never occurs is no arc and costs nothing to leave.
    """

    def __init__(self, grams: Grams, counts: np.ndarray, tokens: int, words: int, strength: float = STRENGTH):
        chance = (counts + 0.5) / (tokens + 0.5 * (words + 1))
        for k in range(1, len(grams.at)):
            of = np.flatnonzero(grams.length == k)
            chance[of] = (counts[of] + strength * chance[grams.tail[of]]) / (counts[grams.head[of]] + strength)
        self.grams = grams
        self.weight = np.log10(chance)
        self.arc = (counts > 0) | (grams.length == 0)
        self.backoff = np.log10(strength / (counts + strength))

    def read(self) -> list[float]:
        """The log10 probability of each text, read once from left to right.

        The state is known by how many of the last words it holds, as ``at``
        says which n-gram these make. The end of a text leads to the state that
        every text begins in.
        """
        at, head = self.grams.at, self.grams.head
        arcs = [np.where((a >= 0) & self.arc[a], self.weight[a], NO_ARC).tolist() for a in at]
        backoff = [None, *[np.where(a >= 0, self.backoff[head[a]], 0.0).tolist() for a in at[1:]]]
        longest, made, begin = len(at) - 1, [], 0
        for end in self.grams.ends.tolist():
            total, state = 0.0, min(1, longest)
            for i in range(begin, end):
                while (weight := arcs[state][i]) == NO_ARC:
                    total += backoff[state][i]
                    state -= 1
                total += weight
                if state < longest:
                    state += 1
            made.append(total)
            begin = end
        return made


def _squeeze(numbers: np.ndarray) -> bytes:
    import zstandard
    return zstandard.ZstdCompressor(level=1).compress(numbers.astype("<i8").tobytes())


def _numbers(squeezed: bytes) -> np.ndarray:
    import zstandard
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(squeezed), "<i8")


def _texts(batch: pa.RecordBatch | pa.Table) -> list[bytes]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _blocks(df: DataFrame, learned: Column, text: str, keep: list[str] | None) -> DataFrame:
    """Rows of ``df`` in compressed blocks of about ``BLOCK_BYTES`` of text."""
    packed = df.select(row_of(df, keep).alias("row"), F.coalesce(learned, F.lit(False)).alias("learned"),
                       F.coalesce(column(text).cast("string"), F.lit("")).alias("text"))

    def sealed(pieces: list[pa.RecordBatch]) -> bytes:
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, pieces[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(pa.Table.from_batches(pieces).combine_chunks())
        return out.getvalue().to_pybytes()

    def run(batches):
        from pyspark import TaskContext
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def block():
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([size], pa.int64()),
                                               pa.array([sealed(held)], pa.binary())], names=["block", "size", "data"])

        for batch in batches:
            for start, n in text_slices(batch.column(2), BLOCK_BYTES // 8):
                held.append(batch.slice(start, n))
                size += held[-1].column(2).nbytes
                if size >= BLOCK_BYTES:
                    yield block()
                    number, held, size = number + 1, [], 0
        if held:
            yield block()

    return packed.mapInArrow(run, "block long, size long, data binary"), packed.schema["row"]


def _asked(blocks: DataFrame, order: int, shards: int) -> DataFrame:
    """What each block asks each shard: keys of n-grams, and how often its own learned texts hold them."""
    def run(batches):
        for batch in batches:
            for number, data in zip(batch.column("block").to_pylist(), batch.column("data")):
                held = pa.ipc.open_stream(data.as_buffer()).read_all()
                grams = Grams(_texts(held), order)
                counts = grams.counts(held.column("learned").to_numpy())
                ranked, begin = grams.by_shard(shards)
                keys = grams.hash[ranked].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
                cuts = [(s, slice(begin[s], begin[s + 1])) for s in range(shards) if begin[s] < begin[s + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * len(cuts), pa.int64()), pa.array([s for s, _ in cuts], pa.int64()),
                     pa.array([keys[c].tobytes() for _, c in cuts], pa.binary()),
                     pa.array([_squeeze(counts[ranked[c]]) for _, c in cuts], pa.binary())],
                    names=["block", "shard", "keys", "counts"])

    return blocks.select("block", "data").mapInArrow(run, "block long, shard long, keys binary, counts binary")


def _answer(asked: pa.Table) -> pa.Table:
    """Counts over all blocks for what each block asked one shard; the first row says what the shard holds."""
    held = [np.frombuffer(k, np.uint8).reshape(-1, KEY_BYTES) for k in asked.column("keys").to_pylist()]
    keys = np.zeros((sum(map(len, held)), 8), np.uint8)
    keys[:, :KEY_BYTES] = np.concatenate(held)
    own = np.concatenate([_numbers(c) for c in asked.column("counts").to_pylist()])
    distinct, number = np.unique(keys.view("<u8")[:, 0], return_inverse=True)
    counts = np.bincount(number, own, len(distinct)).astype(np.int64)
    single = counts[distinct & np.uint64((1 << LENGTH_BITS) - 1) == 0]
    ends = np.cumsum([len(h) for h in held])
    rest = [0] * (len(held) - 1)
    return pa.table({"block": asked.column("block"), "shard": asked.column("shard"),
                     "counts": pa.array([_squeeze(counts[number[a:b]]) for a, b in zip([0, *ends], ends)], pa.binary()),
                     "tokens": pa.array([int(single.sum()), *rest], pa.int64()),
                     "words": pa.array([int((single > 0).sum()), *rest], pa.int64())})


def score_texts(df: DataFrame, learned: Column, text: str = "text", keep: list[str] | None = None,
                order: int = ORDER, strength: float = STRENGTH) -> DataFrame:
    """``row`` and ``result``: the kept columns, and what a model of the texts that ``learned`` marks says.

    ``result`` has ``n_tokens``, the words and one end, ``n_known``, how many of
    them the model has seen, ``train_tokens``, all it has seen, ``base_score``,
    the log10 probability by single words alone, and ``score``, the one of the
    automaton. Words lie between ASCII spaces and are alike whatever the case
    of A to Z. Null texts are empty and have one token, the end. Texts whose
    ``learned`` is null are scored, not learned. Repeated rows count each time.
    Texts of any length are read whole; a very long one is a block of its own.
    Without learned texts every word is as likely as any other; an empty table
    has no scores.
    """
    if not 1 <= order < 1 << LENGTH_BITS:
        raise ValueError(f"order must lie between 1 and {(1 << LENGTH_BITS) - 1}")
    blocks, row = _blocks(df, learned, text, keep)
    blocks = settle(blocks)
    shards = max(1, math.ceil((blocks.agg(F.sum("size")).first()[0] or 0) / SHARD_BYTES))
    answers = settle(_asked(blocks, order, shards).groupBy("shard").applyInArrow(
        _answer, "block long, shard long, counts binary, tokens long, words long"))
    tokens, words = (n or 0 for n in answers.agg(F.sum("tokens"), F.sum("words")).first())
    result = T.StructType([T.StructField(n, T.LongType()) for n in ("n_tokens", "n_known", "train_tokens")]
                          + [T.StructField(n, T.DoubleType()) for n in ("base_score", "score")])
    schema = T.StructType([row, T.StructField("result", result)])

    def run(block: pa.Table, answered: pa.Table) -> pa.Table:
        from pyspark.sql.pandas.types import to_arrow_schema
        held = pa.ipc.open_stream(block.column("data")[0].as_buffer()).read_all()
        grams = Grams(_texts(held), order)
        counts = np.zeros(len(grams.hash), np.int64)
        parts = sorted(zip(answered.column("shard").to_pylist(), answered.column("counts").to_pylist()))
        counts[grams.by_shard(shards)[0]] = np.concatenate([_numbers(c) for _, c in parts])
        automaton = Automaton(grams, counts, tokens, words, strength)
        read, begin = grams.at[0], np.concatenate([[0], grams.ends[:-1]])
        alone = automaton.weight[read]
        columns = [np.diff(grams.ends, prepend=0), np.add.reduceat((counts[read] > 0).astype(np.int64), begin),
                   np.full(len(begin), tokens), np.add.reduceat(alone, begin),
                   automaton.read()]
        kind = to_arrow_schema(schema)
        made = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kind.field("result").type)],
                                          fields=list(kind.field("result").type))
        return pa.table([held.column("row").combine_chunks(), made], schema=kind)

    return blocks.select("block", "data").groupBy("block").cogroup(
        answers.select("block", "shard", "counts").groupBy("block")).applyInArrow(run, schema)


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a model that has seen four fifths of them, chosen by id."""
    documents = read_table(spark, folder, "documents")
    documents = documents.select("doc_id", "text", F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False)).alias("held_out"))
    scored = score_texts(documents, ~F.col("held_out"), keep=["doc_id", "held_out"])
    return scored.select("row.*", "result.*")
