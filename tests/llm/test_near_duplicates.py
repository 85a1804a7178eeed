"""Classes of near-duplicates against all pairs compared by their words."""

from __future__ import annotations

import random
import re

from epilake.llm import near_duplicates

rng = random.Random(11)
WORDS = ["".join(rng.choices("abcdefghijk", k=rng.randint(2, 7))) for _ in range(400)]


def changed(text: str, share: float) -> str:
    return " ".join(rng.choice(WORDS) if rng.random() < share else w for w in text.split())


def shingles(text: str) -> set:
    words = re.findall(r"[^\x00-/:-@\[-`{-\x7f]+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_classes_equal_all_pairs(spark):
    # One group whose copies are near the limit, so that many lie apart, and smaller ones.
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(5, 200))) for _ in range(60)]
    for size, share, length in ((150, 0.018, 150), (40, 0.03, 80), (30, 0.0, 50)):
        original = " ".join(rng.choices(WORDS, k=length))
        texts += [changed(original, share) for _ in range(size)]
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    linked = 0
    for i, x in enumerate(sets):
        for j in range(i):
            if len(x & sets[j]) >= 0.8 * len(x | sets[j]):
                linked += 1
                parent[max(top(i), top(j))] = min(top(i), top(j))
    made = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))
    classes = {}
    for r in made.collect():
        classes.setdefault(bytes(r["class"]), []).append(r["doc_id"])
    expected = {}
    for i in range(len(texts)):
        expected.setdefault(top(i), []).append(i)
    assert linked > 3000 and len(expected) > 65
    assert sorted(map(sorted, classes.values())) == sorted(expected.values())
