"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over all words and beginnings of words that the two
labels use differently beyond chance, however many there are; the clearer the
difference, the more a word weighs. The nearest examples by cosine vote,
weighted by similarity, and a logistic curve fitted to the examples' own votes turns votes into
probabilities. The search is exact: for each feature an inverted index holds
the greatest weight in each block of examples, which bounds every similarity
in the block, and blocks that cannot reach the nearest found so far are passed
over.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epilake.llm.frames import column, map_texts, read_table, text_slices
from epilake.llm.shingles import mix, words

#: Labelled rows that an index is fitted on, at most about; they are chosen by a hash of their id.
EXAMPLES = 20_000
#: Least chi-squared statistic of a feature: far beyond chance, whatever the number tested.
EVIDENCE = 25.0
NEIGHBOURS = 10
BLOCK = 64
FIRST_BLOCKS = 4
#: Words count whole, by their first four bytes and by their first six.
CUTS = (None, 4, 6)
#: Weight of the prior beside the neighbours' similarities.
PRIOR_WEIGHT = 0.5


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    n = ends - starts
    return np.arange(n.sum()) + np.repeat(starts - np.cumsum(n) + n, n)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every word and every beginning."""
    made = [words(texts, cut) for cut in CUTS]
    owner = np.repeat(np.arange(len(texts)), np.diff(made[0][1]))
    return np.tile(owner, len(CUTS)), np.concatenate([h + np.uint64(i) for i, (h, _) in enumerate(made)])


@dataclass
class Vocabulary:
    """Feature hashes, sorted, and their weights: inverse document frequency times difference between labels."""
    hashes: np.ndarray
    weights: np.ndarray

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, feature number, count) of the features that occur, by text."""
        owner, found = text_features(texts)
        if not len(self.hashes) or not len(found):
            return tuple(np.zeros(0, np.int64) for _ in range(3))
        # Most words are no feature: a table of 16-bit prefixes passes over them.
        marks = np.zeros(1 << 16, bool)
        marks[(self.hashes >> np.uint64(48)).astype(np.int64)] = True
        likely = marks[(found >> np.uint64(48)).astype(np.int64)]
        owner, found = owner[likely], found[likely]
        at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
        hit = self.hashes[at] == found
        keys, n = np.unique(owner[hit] * len(self.hashes) + at[hit], return_counts=True)
        return keys // len(self.hashes), keys % len(self.hashes), n

    def vectors(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Feature numbers and weights of unit length of each text."""
        owner, feature, n = self.counts(texts)
        weight = (1 + np.log(np.maximum(n, 1))) * self.weights[feature]
        norm = np.sqrt(np.bincount(owner, weight ** 2, len(texts)))
        ends = np.searchsorted(owner, np.arange(len(texts) + 1))
        weight = weight / norm[owner]
        return [(feature[a:b], weight[a:b]) for a, b in zip(ends[:-1], ends[1:])]


class NearestExamples:
    """A block-max inverted index of labelled vectors."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], labels: list[int], ids: list, size: int):
        toxic = np.array(labels, float)
        held = [i for i, (f, _) in enumerate(vectors) if len(f)]
        bare = [toxic[i] for i, (f, _) in enumerate(vectors) if not len(f)]
        #: Examples with like strongest features share blocks, which keeps the bounds tight.
        held.sort(key=lambda i: (int(vectors[i][0][np.argmax(vectors[i][1])]), i))
        self.ids, self.labels = [ids[i] for i in held], toxic[held]
        self.known = bool(labels)
        self.prior = (sum(bare) + 0.5) / (len(bare) + 1)
        self.blocks = -(-len(held) // BLOCK)
        none = np.zeros(0)
        feature = np.concatenate([none, *[vectors[i][0] for i in held]]).astype(np.int64)
        row = np.repeat(np.arange(len(held)), [len(vectors[i][0]) for i in held])
        order = np.lexsort((row, feature))
        #: Examples that hold a feature and its weight in them, by feature and then by example.
        self.rows = row[order].astype(np.int32)
        self.weights = np.concatenate([none, *[vectors[i][1] for i in held]])[order].astype(np.float32)
        place = feature[order] * max(1, self.blocks) + self.rows // BLOCK
        first = np.flatnonzero(np.diff(place, prepend=-1))
        #: Parts of these lists that lie in one block: where they begin, their block and greatest weight.
        self.parts = np.append(first, len(place))
        self.block = (place[first] % max(1, self.blocks)).astype(np.int32)
        self.greatest = np.maximum.reduceat(self.weights, first) if len(first) else self.weights
        #: Where the parts of each feature begin.
        self.features = np.searchsorted(place[first], np.arange(size + 1) * max(1, self.blocks))
        self.slope, self.shift = 1.0, 0.0
        self._calibrate([vectors[i] for i in held], bare)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Similarities and rows of the nearest examples, by falling similarity and then by row."""
        best, rows = np.zeros(0), np.zeros(0, np.int64)
        if not len(terms) or not self.blocks:
            return best, rows
        starts, ends = self.features[terms], self.features[terms + 1]
        parts, weights = ranges(starts, ends), np.repeat(weights, ends - starts)
        bounds = np.bincount(self.block[parts], weights * self.greatest[parts], self.blocks)
        order = np.argsort(-bounds, kind="stable")
        # A few promising blocks set the mark that the bounds of all others must reach.
        for blocks in (order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]):
            least = best[-1] * (1 - 1e-5) if len(best) == NEIGHBOURS else 0
            chosen = np.zeros(self.blocks, bool)
            chosen[blocks[(bounds[blocks] > 0) & (bounds[blocks] >= least)]] = True
            used = chosen[self.block[parts]]
            begin, end = self.parts[parts[used]], self.parts[parts[used] + 1]
            at = ranges(begin, end)
            found = np.bincount(self.rows[at], np.repeat(weights[used], end - begin) * self.weights[at])
            own = np.flatnonzero(found > 0)
            own = own[own != skip]
            best, rows = np.concatenate([best, found[own]]), np.concatenate([rows, own])
            top = np.lexsort((rows, -best))[:NEIGHBOURS]
            best, rows = best[top], rows[top]
        return best, rows

    def _vote(self, best: np.ndarray, rows: np.ndarray) -> float:
        share = (best @ self.labels[rows] + PRIOR_WEIGHT * self.prior) / (best.sum() + PRIOR_WEIGHT)
        return float(np.log(share / (1 - share)))

    def _calibrate(self, vectors: list, bare: list) -> None:
        """Fits the logistic curve to votes in which no example takes part for itself."""
        votes = [self._vote(*self.nearest(*v, skip=i)) for i, v in enumerate(vectors)]
        x = np.array(votes + [self._vote(np.zeros(0), np.zeros(0, np.int64))] * len(bare))
        y = np.concatenate([self.labels, bare])
        if not len(y) or y.min() == y.max():
            return
        #: Targets just inside 0 and 1 keep the curve finite when votes separate the labels.
        target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
        inputs, fit = np.stack([x, np.ones(len(x))], 1), np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(inputs @ fit, -30, 30)))
            step = np.linalg.solve(inputs.T @ (inputs * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2),
                                   inputs.T @ (p - target))
            fit = fit - step
            if abs(step).max() < 1e-9:
                break
        if np.isfinite(fit).all() and fit[0] > 0:
            self.slope, self.shift = fit

    def score(self, terms: np.ndarray, weights: np.ndarray) -> tuple[float, list]:
        """Probability of label 1, and the ids of the examples that voted. Without examples nothing speaks for label 1."""
        if not self.known:
            return 0.0, []
        best, rows = self.nearest(terms, weights)
        odds = self.slope * self._vote(best, rows) + self.shift
        return float(1 / (1 + np.exp(-np.clip(odds, -500, 500)))), [self.ids[r] for r in rows]


def _count_features(df: DataFrame) -> DataFrame:
    """Of each feature: how many of the examples with either label have it."""
    def run(batches):
        for batch in batches:
            for start, n in text_slices(batch.column(0)):
                owner, found = text_features(batch.column(0).slice(start, n))
                label = batch.column(1).slice(start, n).to_numpy(zero_copy_only=False)
                _, once = np.unique(found ^ mix(owner.astype(np.uint64)), return_index=True)
                features, at = np.unique(found[once], return_inverse=True)
                ones = np.bincount(at, label[owner[once]], len(features)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(features.view(np.int64)), pa.array(ones),
                     pa.array(np.bincount(at, minlength=len(features)) - ones)], names=["feature", "ones", "zeros"])

    counted = df.select("text", "toxic").mapInArrow(run, "feature long, ones long, zeros long")
    return counted.groupBy("feature").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))


def fit(df: DataFrame, labelled: DataFrame, doc_id: str = "doc_id", text: str = "text") -> tuple[Vocabulary, NearestExamples]:
    """An index of at most about 20,000 labelled texts, with document frequencies of the whole of ``df``.

    ``labelled`` has ``doc_id`` and ``toxic`` (0 or 1). Rows without a label or
    a text in ``df`` are passed over; without any example all scores are 0.
    """
    named = df.select(column(doc_id).alias("doc_id"), F.coalesce(column(text).cast("string"), F.lit("")).alias("text"))
    labelled = labelled.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    share = max(1, -(-labelled.count() // EXAMPLES))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    examples = named.join(F.broadcast(chosen), "doc_id").persist()
    n = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    ones, zeros = n.get(1, 0), n.get(0, 0)
    a, b = F.col("ones").cast("double"), F.col("zeros").cast("double")
    total, c, d = float(ones + zeros), F.lit(float(ones)) - a, F.lit(float(zeros)) - b
    chi = total * F.pow(a * d - b * c, 2) / ((a + b) * (c + d) * float(max(1, ones)) * float(max(1, zeros)))
    telling = _count_features(examples).where((a + b >= 3) & (c + d > 0)).select("feature", chi.alias("chi")) \
        .where(F.col("chi") >= EVIDENCE).collect()
    hashes = np.array([r["feature"] for r in telling], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    hashes, difference = hashes[order], np.array([r["chi"] for r in telling])[order] / max(1.0, total)
    plain = Vocabulary(hashes, np.ones(len(hashes)))

    def frequencies(texts):
        _, feature, _ = plain.counts(texts)
        return [[np.bincount(feature, minlength=len(hashes)).tolist()] + [[]] * (len(texts) - 1), [1] * len(texts)]

    counted = map_texts(named, frequencies, [T.StructField("n", T.ArrayType(T.LongType())), T.StructField("one", T.LongType())],
                        keep=[]).select("result.*")
    documents = counted.select(F.posexplode("n").alias("feature", "n")).where("n > 0") \
        .groupBy("feature").agg(F.sum("n").alias("n")).collect()
    frequency = np.ones(len(hashes))
    for r in documents:
        frequency[r["feature"]] = r["n"]
    vocabulary = Vocabulary(hashes, np.log1p(df.count() / frequency) * np.sqrt(difference))
    rows = examples.select("doc_id", "toxic", "text")

    def vectors(texts):
        made = vocabulary.vectors(texts)
        return [[f.tolist() for f, _ in made], [w.tolist() for _, w in made]]

    fields = [T.StructField("terms", T.ArrayType(T.LongType())), T.StructField("weights", T.ArrayType(T.DoubleType()))]
    made = map_texts(rows, vectors, fields, keep=["doc_id", "toxic"]).select("row.*", "result.*").collect()
    examples.unpersist()
    made.sort(key=lambda r: (r["doc_id"], r["toxic"], r["terms"]))
    index = NearestExamples([(np.array(r["terms"], np.int64), np.array(r["weights"])) for r in made],
                            [r["toxic"] for r in made], [r["doc_id"] for r in made], len(hashes))
    return vocabulary, index


def score_texts(df: DataFrame, model: tuple[Vocabulary, NearestExamples], text: str = "text",
                keep: list[str] | None = None) -> DataFrame:
    """``row`` (the kept columns) and ``result``: score from 0 to 1, and evidence, the nearest examples' ids.

    Texts without any known feature, null and empty ones included, get the
    share of label 1 among such examples.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)
    kind = df.schema["doc_id"].dataType if "doc_id" in df.columns else T.LongType()

    def run(texts):
        vocabulary, index = sent.value
        made = [index.score(*v) for v in vocabulary.vectors(texts)]
        return [[s for s, _ in made], [e for _, e in made]]

    return map_texts(df, run, [T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(kind))], text, keep)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth, by a checksum of the id, that no model sees.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(documents, read_table(spark, folder, "labels").where(~held_out))
    scored = score_texts(documents, model, keep=["doc_id"]).select("row.doc_id", "result.*")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
