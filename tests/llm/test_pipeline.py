"""The corpus pipeline stage by stage, over odd rows, without labels and without rows.

The credential and the insults in these texts are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

rng = random.Random(21)
WORDS = ["".join(rng.choices("lmnopqrstu", k=rng.randint(2, 7))) for _ in range(500)]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def prose(n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def written(spark, folder, documents, labels, items):
    for name, rows, schema in (("documents", documents, DOCUMENTS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", items, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def stages(spark, folder):
    """The documents after each stage, and the packed pieces."""
    docs, made = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        made[name] = stage(spark, docs, folder).persist()
        if name != "packing":
            assert made[name].columns == docs.columns
        docs = made[name]
    return {name: {r["doc_id"]: r for r in df.collect()} for name, df in made.items()}


@pytest.mark.parametrize("labelled", [True, False])
def test_stages_drop_what_they_should_and_nothing_else(spark, tmp_path, labelled):
    item, copied = prose(30), prose(100)
    plain = {i: prose(60) for i in range(200)}
    toxic = {i: prose(30) + " vilenastyword " + prose(20) for i in range(200, 260)}
    texts = plain | toxic | {300: copied, 301: copied.upper(), 302: f"{prose(90)} {item} {prose(40)}",
                             303: f"{prose(20)} password = hunter2hunter2 {prose(20)}", 304: None, 305: "", 306: "x" * 100_000}
    rows = [(i, t, "en", None, None if t is None else len(t), "clash") for i, t in texts.items()]
    labels = [(i, 1, int(i >= 200)) for i in range(260) if i % 5] if labelled else []
    found = stages(spark, written(spark, tmp_path, rows, labels, [(1, item), (2, None)]))
    kept = set(texts) - (set(toxic) if labelled else set())
    assert set(found["toxicity"]) == kept
    unique = kept - {301, 305}
    assert set(found["near duplicates"]) == unique
    assert set(found["benchmark decontamination"]) == unique - {302}
    clean = found["secret scans"]
    assert set(clean) == unique - {302} == set(found["packing"])
    assert "hunter2" not in clean[303]["text"] and clean[303]["n_chars"] == len(clean[303]["text"])
    assert all(clean[i]["text"] == texts[i] and clean[i]["row"] == "clash" for i in clean if i != 303)


def test_an_empty_corpus_passes_through(spark, tmp_path):
    folder = written(spark, tmp_path, [], [], [])
    assert not any(stages(spark, folder).values()) and corpus_pipeline.run(spark, folder).count() == 0
