"""Language-model scores against a plain recursive model over dictionaries."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from epilake.llm import language_model

rng = random.Random(3)
WORDS = ["de", "la", "The", "the", "ÉTÉ", "été", "a b", "x\x1cy", "1,", "end"]
TEXTS = [None, "", " \n\t", "the", "THE the The", "w" * 50_000,
         *(" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(40)), *["the same text of a copy"] * 5]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, learned boolean, result string, row int"


def tokens(text: str | None) -> list:
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None]


def expected(texts: list, learned: list, order: int, strength: float) -> list[tuple]:
    """Scores by the definition: every text begins in the state that an end leads to."""
    counts = Counter()
    for text, learn in zip(texts, learned):
        line = [None, *tokens(text)]
        counts.update(tuple(line[max(i, 0):j]) for j in range(2, len(line) + 1) for i in range(j - order, j)
                      if learn and i >= 0)
    seen = {g: n for g, n in counts.items() if len(g) == 1}
    total = sum(seen.values())

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] + 0.5) / (total + 0.5 * (len(seen) + 1))
        return (counts[gram] + strength * chance(gram[1:])) / (counts[gram[:-1]] + strength)

    made = []
    for text in texts:
        line = [None, *tokens(text)]
        made.append((len(line) - 1, sum((w,) in seen for w in line[1:]), total, sum(math.log10(chance((w,))) for w in line[1:]),
                     sum(math.log10(chance(tuple(line[max(0, j - order):j]))) for j in range(2, len(line) + 1))))
    return made


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_the_definition(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 800)
    monkeypatch.setattr(language_model, "SHARD_BYTES", 10_000)
    learned = [i % 4 != 1 for i in range(len(TEXTS))]
    rows = [(i, t, k or None, "x", 1) for i, (t, k) in enumerate(zip(TEXTS, learned))]
    made = language_model.score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("learned"),
                                      order=order, strength=2.0).collect()
    want = expected(TEXTS, learned, order, 2.0)
    assert sorted(r["row"]["doc_id"] for r in made) == list(range(len(TEXTS)))
    for r in made:
        assert tuple(r["row"]) == rows[r["row"]["doc_id"]]
        assert tuple(r["result"]) == pytest.approx(want[r["row"]["doc_id"]], rel=1e-9)


def test_chances_of_all_next_words_add_up_to_one():
    seen = [b"a b a c", b"a b b", b"c a"]
    grams = language_model.Grams([*seen, b"a a", b"a c", b"a new"], 2)
    counts = grams.counts(np.array([True] * 3 + [False] * 3))
    automaton = language_model.Automaton(grams, counts, int(counts[grams.length == 0].sum()), 4)
    after_a = np.flatnonzero(grams.head == grams.at[0][0])
    assert len(after_a) == 5 and (10 ** automaton.weight[after_a]).sum() == pytest.approx(1)


def test_tables_without_rows_or_without_learned_texts(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert language_model.score_texts(none, F.col("learned")).count() == 0
    made = language_model.score_texts(spark.createDataFrame([("a b",)], "text string"), F.lit(False)).first()["result"]
    assert tuple(made) == (3, 0, 0, 0.0, 0.0)


def test_texts_like_the_learned_ones_score_higher(spark):
    def line(n):
        return " ".join(f"{a} {a}{a}" for a in rng.choices("abcdefgh", k=n))
    texts = [line(30) for _ in range(300)]
    shuffled = [" ".join(rng.sample(t.split(), 60)) for t in texts[:50]]
    rows = [(t, i >= 50, "own") for i, t in enumerate(texts)] + [(t, False, "shuffled") for t in shuffled]
    made = language_model.score_texts(spark.createDataFrame(rows, "text string, learned boolean, kind string"), F.col("learned")) \
        .where("not row.learned").groupBy("row.kind").agg(F.avg("result.score").alias("score"), F.avg("result.base_score").alias("base"))
    by_kind = {r["kind"]: r for r in made.collect()}
    assert by_kind["own"]["score"] > by_kind["shuffled"]["score"] + 10
    assert by_kind["own"]["score"] > by_kind["own"]["base"]
