"""Fill-in-the-middle texts against plain string handling, and the boundary set against a list."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from epilake.llm import infilling
from epilake.llm.infilling import ArrayContainer, BitmapContainer, BoundarySet, RunContainer

rng = random.Random(7)
ODD = [None, "", "a", "é", "\U0001f600\U0001f600 ok", "a<S>b", "<P", ">S>", "x" * 70_000, "1" * 70_000, "ab " * 50_000]
SCHEMA = "doc_id long, text string, n int, result string"


@pytest.mark.parametrize(("positions", "kind"), [
    (range(0, 60_000, 30), ArrayContainer), (range(0, 60_000, 3), BitmapContainer), (range(7, 65_536), RunContainer),
    ([5], ArrayContainer), ([*range(10, 900), *range(5000, 5400)], RunContainer)])
def test_each_container_selects_like_a_list(positions, kind):
    held = list(positions)
    made = infilling.container(np.array(held))
    assert type(made) is kind
    assert [made.select(k) for k in range(len(held))] == held


def test_sets_over_many_containers():
    held = sorted({*range(3, 70_000, 2), *range(200_000, 290_000), *rng.sample(range(400_000, 900_000), 3000)})
    made = BoundarySet(np.array(held))
    assert len(made) == len(held) and len(BoundarySet(np.zeros(0, np.int64))) == 0
    assert {type(c) for c in made.containers} == {ArrayContainer, BitmapContainer, RunContainer}
    for k in [0, len(held) - 1, *rng.sample(range(len(held)), 3000)]:
        assert made.select(k) == held[k]


def by_hand(text: str, key: str) -> tuple:
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    drawn = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(drawn[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_as_by_hand_and_restored(spark):
    texts = [*ODD, *("".join(rng.choices("abc XYZ.<>PSM\né\n", k=rng.randint(1, 80))) for _ in range(300))]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(None, "no id", 0, "x"), (20, texts[20], 0, "x")]
    made = infilling.rearrange_texts(spark.createDataFrame(rows, SCHEMA).repartition(3))
    made = made.withColumn("back", infilling.restored(made["result.output"], made["result.form"])).collect()
    assert len(made) == len(rows) and {r["result"]["form"] for r in made} == {"plain", "psm", "spm"}
    for r in made:
        text, key = r["row"]["text"] or "", r["row"]["doc_id"]
        assert tuple(r["result"]) == by_hand(text, "" if key is None else str(key)) and r["back"] == text
    assert infilling.rearrange_texts(spark.createDataFrame([], SCHEMA)).count() == 0
