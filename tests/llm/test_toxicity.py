"""The nearest examples by the index, against a comparison with all examples."""

from __future__ import annotations

import numpy as np

from epilake.llm import toxicity

SIZE = 400


def vectors(rng, n: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sparse vectors of unit length; some are empty, some repeat, and a few features are very frequent."""
    made = []
    for _ in range(n):
        terms = np.unique((rng.random(rng.integers(0, 30)) ** 3 * SIZE).astype(np.int64))
        weights = rng.random(len(terms)) + 0.01
        made.append((terms, weights / max(1e-9, np.sqrt((weights ** 2).sum()))))
    return made + made[:20] * 3


def test_nearest_examples_equal_a_full_scan():
    rng = np.random.default_rng(4)
    examples = vectors(rng, 700)
    labels = [int(i % 7 == 0) for i in range(len(examples))]
    index = toxicity.NearestExamples(examples, labels, list(range(len(examples))), SIZE)
    dense = np.zeros((len(index.ids), SIZE))
    for row, i in enumerate(index.ids):
        dense[row, examples[i][0]] = examples[i][1]
    for terms, weights in vectors(rng, 200):
        best, rows = index.nearest(terms, weights)
        similarity = dense[:, terms] @ weights
        most = np.sort(similarity[similarity > 0])[::-1][:toxicity.NEIGHBOURS]
        np.testing.assert_allclose(best, most, atol=1e-5)
        np.testing.assert_allclose(similarity[rows], best, atol=1e-5)
        assert len(set(rows)) == len(rows)


def test_an_index_without_examples_or_features():
    empty = np.zeros(0, np.int64), np.zeros(0)
    assert toxicity.NearestExamples([], [], [], 0).score(*empty) == (0.0, [])
    score, evidence = toxicity.NearestExamples([empty, empty], [0, 0], [1, 2], 0).score(*empty)
    assert score < 0.5 and not evidence
