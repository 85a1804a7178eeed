"""LSTM: exact gradients, falling loss, fixed seeds, and the Spark jobs' shapes."""

import datetime as dt
import tracemalloc

import numpy as np
import pytest

from pyspark.sql import functions as F

from epilake.models import lstm as M
from epilake.models import lstm_kernel as L
from epilake.plans import neural as N


def _numeric_grad(p, x, y, relu, units, stride=5, eps=1e-6):
    w = L.pack(p)
    idx = np.arange(0, w.size, stride)
    num = np.empty(idx.size)
    for n, j in enumerate(idx):
        wp, wm = w.copy(), w.copy()
        wp[j] += eps
        wm[j] -= eps
        lp = np.mean((L.forward(L.unpack(wp, units), x, relu)[0] - y) ** 2)
        lm = np.mean((L.forward(L.unpack(wm, units), x, relu)[0] - y) ** 2)
        num[n] = (lp - lm) / (2 * eps)
    return idx, num


@pytest.mark.parametrize("relu", [False, True])
def test_gradients_match_finite_differences(relu):
    rng = np.random.default_rng(4)
    p = L.init_params(rng, 5)
    p["bd"][:] = 0.3
    x = rng.uniform(0, 1, (6, 18))
    y = rng.uniform(0, 1, 6)
    _, g = L.gradients(p, x, y, relu)
    idx, num = _numeric_grad(p, x, y, relu, 5)
    analytic = L.pack({k: g[k] for k in p})[idx]
    assert np.max(np.abs(analytic - num)) < 1e-7


def test_weight_count_and_round_trip():
    assert L.n_weights(50) == 10_451
    p = L.init_params(np.random.default_rng(0), 50)
    w = L.pack(p)
    back = L.unpack(w, 50)
    assert all(np.array_equal(back[k], p[k]) for k in p)


def test_training_lowers_loss_and_is_seeded():
    t = np.linspace(0, 1, 200)
    s = t ** 2
    x = np.stack([s[i - 18:i] for i in range(18, 200)])
    y = s[18:]
    w1, loss1, st1 = L.train(x, y, False, seed=7, units=8, epochs=30)
    w2, loss2, _ = L.train(x, y, False, seed=7, units=8, epochs=30)
    _, loss0, _ = L.train(x, y, False, seed=7, units=8, epochs=1)
    assert st1 == "ok" and loss1 < loss0
    assert np.array_equal(w1, w2) and loss1 == loss2


def test_roll_forward_feeds_predictions_back():
    p = L.init_params(np.random.default_rng(1), 4)
    w = L.pack(p)
    last = np.linspace(0, 1, 18)
    out = L.roll_forward(w, last, 3, False, 4)
    first = L.forward(p, last[None, :], False)[0][0]
    second = L.forward(p, np.concatenate([last[1:], [first]])[None, :], False)[0][0]
    assert out[0] == pytest.approx(first) and out[1] == pytest.approx(second)


def _toy_long(spark, n=120):
    day = dt.date(2020, 3, 1)
    rows = []
    for k, scale in (("a", 1.0), ("b", 3.0)):
        for m in ("cases", "deaths"):
            for i in range(n):
                rows.append((k, m, day + dt.timedelta(i), int(scale * i * i + (5 if m == "cases" else 1) * i)))
    return spark.createDataFrame(rows, "state string, measure string, date date, value bigint")


def test_spark_fit_evaluate_forecast(spark):
    keys = ["state", "measure"]
    scaled, windows = N.scaled_and_windows(_toy_long(spark), keys)
    models = M.lstm_fit(windows, keys, N.head_for(), units=6, epochs=3).checkpoint()
    got = models.collect()
    assert len(got) == 4
    assert all(len(r.weights) == L.n_weights(6) for r in got)
    assert all(r.n_train == int(0.8 * 120) for r in got)
    scores = {(r.state, r.measure): r for r in M.lstm_evaluate(models, windows, keys, 6).collect()}
    assert all(r.n_test == 120 - 18 - int(0.8 * 120) for r in scores.values())
    fc = M.lstm_forecast(models, scaled, keys, N.horizon_for(), 6).collect()
    per = {}
    for r in fc:
        per.setdefault((r.state, r.measure), []).append(r)
    assert {k: len(v) for k, v in per.items()} == {
        ("a", "cases"): 15, ("a", "deaths"): 18, ("b", "cases"): 15, ("b", "deaths"): 18}
    first = min(per[("a", "cases")], key=lambda r: r.step)
    assert first.date == dt.date(2020, 3, 1) + dt.timedelta(120)


def test_report_runs_on_the_national_series(spark, sf0001):
    out = N.lstm_report(spark, sf0001, units=4, epochs=1).collect()
    assert {r.measure for r in out} == {"cases", "deaths"}
    assert len(out) == 15 + 18


def test_training_together_equals_training_alone():
    rng = np.random.default_rng(3)
    xs, ys, relus, seeds = [], [], [], []
    for i in range(4):
        n = int(rng.integers(60, 120))
        s = np.cumsum(rng.poisson(4, n)).astype(float)
        s = (s - s.min()) / (s.max() - s.min())
        xs.append(np.stack([s[j - 18:j] for j in range(18, n)]))
        ys.append(s[18:])
        relus.append(i % 2 == 0)
        seeds.append(50 + i)
    alone = [L.train(x, y, r, sd, units=6, epochs=3) for x, y, r, sd in zip(xs, ys, relus, seeds)]
    together = L.train_many(xs, ys, relus, seeds, units=6, epochs=3)
    for (w1, l1, s1), (w2, l2, s2) in zip(alone, together):
        assert s1 == s2
        assert np.allclose(w1, w2, atol=1e-6)
        assert l1 == pytest.approx(l2, rel=1e-5)


def test_scoring_and_forecast_with_fixed_weights(spark):
    keys = ["state", "measure"]
    scaled, windows = N.scaled_and_windows(_toy_long(spark), keys)
    weights = np.zeros(L.n_weights(4))
    weights[-1] = 0.5  # output bias only: every prediction is 0.5
    models = spark.createDataFrame(
        [(s, m, "linear", 1, weights.tolist(), 0.0, "ok") for s in ("a", "b")
         for m in ("cases", "deaths")],
        "state string, measure string, head string, n_train int, weights array<double>, "
        "loss double, status string")
    scores = {(r.state, r.measure): r for r in M.lstm_evaluate(models, windows, keys, 4).collect()}
    test = windows.filter("split = 'test'").collect()
    for key in scores:
        labels = [r.label for r in test if (r.state, r.measure) == key]
        want = sum((0.5 - y) ** 2 for y in labels) / len(labels)
        assert scores[key].mse == pytest.approx(want)
        assert scores[key].rmse == round(want ** 0.5, 5)
    fc = M.lstm_forecast(models, scaled, keys, 3, 4).collect()
    bounds = {(r.state, r.measure): (r.series_min, r.series_max) for r in scaled.collect()}
    for r in fc:
        lo, hi = bounds[(r.state, r.measure)]
        assert r.scaled_forecast == pytest.approx(0.5)
        assert r.forecast == pytest.approx(0.5 * (hi - lo) + lo)
    assert len(fc) == 4 * 3


def test_every_task_trains_about_as_many_series(spark):
    rows = [(f"state {i}", k, [0.1 * k] * 3, 0.5, "train") for i in range(40) for k in range(3, 23)]
    windows = spark.createDataFrame(rows, "state string, position int, features array<double>, label double, "
                                          "split string")
    models = M.lstm_fit(windows, ["state"], "linear", units=2, epochs=1, partitions=10)
    sizes = [r["count"] for r in models.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40 and max(sizes) <= 5


def _toy_windows(n, k):
    s = (np.arange(n) / n) ** k
    return np.stack([s[i - 18:i] for i in range(18, n)]), s[18:]


def test_a_batch_allocates_next_to_nothing():
    xs, ys = (np.stack(v).astype(L.DTYPE) for v in zip(*[_toy_windows(50, k) for k in range(1, 5)]))
    weights = np.stack([L.pack(L.init_params(np.random.default_rng(k), 50)) for k in range(4)]).astype(L.DTYPE)
    p, grads = L._views(weights, 50), L._views(np.zeros_like(weights), 50)
    space = L._workspace(4, 32, 18, 50)
    tracemalloc.start()
    L._gradients_many(p, grads, xs, ys, np.ones_like(ys), np.zeros(4, dtype=bool), space)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < sum(a.nbytes for a in space.values()) / 20
    for i in range(4):
        alone = L.gradients({k: v[i] for k, v in p.items()}, xs[i], ys[i], False)[1]
        assert all(np.allclose(grads[k][i], alone[k], rtol=1e-3, atol=1e-5) for k in alone)


def test_a_diverging_series_leaves_the_others_alone():
    x, y = _toy_windows(120, 2)
    alone = L.train(x, y, False, 5, units=4, epochs=3)
    bad, good, short = L.train_many([x, x, x[:40]], [np.full_like(y, np.nan), y, y[:40]], [False] * 3, [1, 5, 6],
                                    units=4, epochs=3)
    assert bad[2] == "diverged" and good[2] == short[2] == "ok"
    assert np.allclose(good[0], alone[0], atol=1e-6) and np.isfinite(short[0]).all()
