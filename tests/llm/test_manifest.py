"""The manifest against a tree built by hand, with blocks small enough for several levels."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from epilake.llm import manifest

SCHEMA = "id long, name string, lang string, digest string, tree string, total int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def by_hand(leaves: list[str]) -> tuple[str, list[str]]:
    """The top over some leaves, and for each leaf all digests beside its way up, in one string."""
    beside, level = [""] * len(leaves), [(d, [i]) for i, d in enumerate(leaves)]
    while len(level) > 1:
        above = []
        for run in (level[i:i + 8] for i in range(0, len(level), 8)):
            for k, (_, below) in enumerate(run):
                for i in below:
                    beside[i] += "".join(d for j, (d, _) in enumerate(run) if j != k)
            above.append((sha("".join(d for d, _ in run)), [i for _, below in run for i in below]))
        level = above
    return level[0][0], beside


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("digits", [1, 2, 3])
def test_proofs_equal_a_tree_built_by_hand(spark, monkeypatch, digits):
    monkeypatch.setattr(manifest, "DIGITS", digits)
    monkeypatch.setattr(manifest, "SPAN", 8 ** digits)
    sizes = {None: 9, "": 1, "de": 8, "en": 600, "fr": 65, "￿": 2, "\U0001f600": 1}
    rows = [(n * 3, f"né{n}" if n % 7 else None, lang, "x", "y", n) for lang, size in sizes.items() for n in range(size)]
    rows += [(None, "", "en", None, None, None)] * 2 + [(0, "tie", "en", None, None, None)]
    made = manifest.prove_rows(spark.createDataFrame(rows, SCHEMA).repartition(5), ["id", "name", "lang"], "lang", "id")
    made = made.withColumn("beside", manifest.siblings(F.col("steps"))) \
        .withColumn("folded", manifest.fold(F.col("leaf"), F.col("steps"))) \
        .withColumn("forged", manifest.fold(F.sha2(F.lit("other"), 256), F.col("steps"))).collect()
    assert len(made) == len(rows)
    langs = sorted(sizes, key=lambda k: (k is not None, (k or "").encode()))
    trees = {k: sorted((r[0] is not None, r[0] or 0, leaf(*r[:3])) for r in rows if r[2] == k) for k in langs}
    tops = {k: by_hand([d for _, _, d in t]) for k, t in trees.items()}
    root, over = by_hand([tops[k][0] for k in langs])
    want = sorted((d, tops[k][0], root, beside + above) for k, above in zip(langs, over)
                  for (_, _, d), beside in zip(trees[k], tops[k][1]))
    assert sorted((r["leaf"], r["subroot"], r["root"], r["beside"]) for r in made) == want
    assert all(r["folded"] == root and r["forged"] != root for r in made)
    assert all(r["leaf"] == leaf(*r["row"][:3]) for r in made)


def test_tables_of_no_and_of_one_row(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert manifest.prove_rows(none, ["id"], "lang", "id").count() == 0
    only = manifest.prove_rows(spark.createDataFrame([(4, "a" * 100_000, "en", "", "", 1)], SCHEMA), ["id", "name"], "lang", "id").first()
    assert only["leaf"] == only["subroot"] == only["root"] == leaf(4, "a" * 100_000) and only["steps"] == []
