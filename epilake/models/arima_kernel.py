"""ARIMA(1,1,1) fitting in NumPy for many series at once, run inside Spark tasks.

The model of the differences ``d[t] = y[t] - y[t-1]`` is the zero-mean
ARMA(1,1) process ``d[t] = phi*d[t-1] + e[t] + theta*e[t-1]``. Its exact
Gaussian likelihood comes from the innovations recursion (Brockwell and
Davis): with ``r`` the scaled one-step prediction variance and ``p`` the
one-step prediction,

    start   p = 0, r = (1 + 2*phi*theta + theta^2) / (1 - phi^2)
    each d  e = d - p; S += e^2/r; L += ln r; p = phi*d + theta*e/r;
            r = 1 + theta^2 - theta^2/r

and ``m*ln(S/m) + L`` is minus twice the log-likelihood with sigma^2
concentrated out (sigma^2 = S/m). The recursion is evaluated for many
(phi, theta) candidates at once, as NumPy vectors, first on a coarse grid
and then in a shrinking pattern search; the parameters live in
``tanh``-space so the search stays inside |phi|, |theta| < 1.

Many series are fitted together: their differences are stacked as rows of
a matrix (left-aligned, masked past each series' end), so one pass of the
time loop advances every series and every candidate of each at once.

This module imports only NumPy and pandas so that it can be shipped to
Python workers by value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

LIMIT = 7.6          # |atanh| bound of the search: |phi|, |theta| <= 0.9999995
COARSE = 41          # coarse grid points per parameter
STARTS = 3           # best coarse points refined
TOLERANCE = 1e-8     # final step of the pattern search, in tanh-space
MIN_POINTS = 4
CHUNK = 64           # series advanced together by one time loop


def innovations(d: np.ndarray, phi: np.ndarray, theta: np.ndarray):
    """Sum of scaled squared innovations, sum of log variances, final prediction.

    Vectorised over candidate parameter pairs (``phi`` and ``theta`` of
    equal shape); the loop runs over time only.
    """
    th2 = theta * theta
    r = (1.0 + 2.0 * phi * theta + th2) / (1.0 - phi * phi)
    p = np.zeros_like(phi)
    s = np.zeros_like(phi)
    log_r = np.zeros_like(phi)
    prod = np.ones_like(phi)
    for t, dt in enumerate(d):
        inv = 1.0 / r
        e = dt - p
        ie = e * inv
        s += e * ie
        prod *= r
        if t % 64 == 63:
            log_r += np.log(prod)
            prod[:] = 1.0
        p = phi * dt + theta * ie
        r = 1.0 + th2 - th2 * inv
    log_r += np.log(prod)
    return s, log_r, p


def objective(d: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Minus twice the concentrated log-likelihood at ``phi=tanh(u), theta=tanh(v)``."""
    m = d.size
    s, log_r, _ = innovations(d, np.tanh(u), np.tanh(v))
    s = np.maximum(s, np.finfo(float).tiny)
    return m * np.log(s / m) + log_r


def _distinct_starts(f: np.ndarray, u: np.ndarray, v: np.ndarray, k: int, gap: float):
    chosen: list[int] = []
    for i in np.argsort(f, kind="stable"):
        if all(abs(u[i] - u[j]) > gap or abs(v[i] - v[j]) > gap for j in chosen):
            chosen.append(int(i))
        if len(chosen) == k:
            break
    return chosen


def maximise(d: np.ndarray) -> tuple[float, float]:
    """(phi, theta) maximising the exact likelihood of the differences ``d``."""
    axis = np.linspace(-LIMIT, LIMIT, COARSE)
    uu, vv = (a.ravel() for a in np.meshgrid(axis, axis, indexing="ij"))
    f = objective(d, uu, vv)
    spacing = axis[1] - axis[0]
    starts = _distinct_starts(f, uu, vv, STARTS, 1.5 * spacing)
    cu, cv, cf = uu[starts].copy(), vv[starts].copy(), f[starts].copy()
    step = np.full(len(starts), spacing / 2.0)
    offsets = np.array([-1.0, -0.5, 0.0, 0.5, 1.0])
    du, dv = (a.ravel() for a in np.meshgrid(offsets, offsets, indexing="ij"))
    while (step > TOLERANCE).any():
        active = step > TOLERANCE
        idx = np.flatnonzero(active)
        pu = np.clip(cu[idx, None] + step[idx, None] * du[None, :], -LIMIT, LIMIT)
        pv = np.clip(cv[idx, None] + step[idx, None] * dv[None, :], -LIMIT, LIMIT)
        pf = objective(d, pu.ravel(), pv.ravel()).reshape(pu.shape)
        best = np.argmin(pf, axis=1)
        for row, j in enumerate(idx):
            b = best[row]
            if pf[row, b] < cf[j] - 1e-13 * max(1.0, abs(cf[j])):
                cu[j], cv[j], cf[j] = pu[row, b], pv[row, b], pf[row, b]
                step[j] = min(step[j] * 2.0, spacing)
            else:
                step[j] *= 0.25
    win = int(np.argmin(cf))
    return float(np.tanh(cu[win])), float(np.tanh(cv[win]))


def fit_values(y: np.ndarray) -> dict:
    """Fit ARIMA(1,1,1) to one series in date order.

    Returns status ('short', 'constant' or 'ok'), and for 'ok' the
    coefficients, sigma^2 and the predicted next difference.
    """
    y = np.asarray(y, dtype=float)
    out = {"n_obs": int(y.size), "phi": None, "theta": None, "sigma2": None,
           "next_diff": None, "status": "ok"}
    if y.size < MIN_POINTS:
        out["status"] = "short"
        return out
    d = np.diff(y)
    if np.all(d == d[0]):
        out["status"] = "constant"
        return out
    scale = float(np.max(np.abs(d)))
    ds = d / scale
    phi, theta = maximise(ds)
    s, _, p = innovations(ds, np.array([phi]), np.array([theta]))
    out.update(phi=phi, theta=theta, sigma2=float(s[0]) / ds.size * scale * scale,
               next_diff=float(p[0]) * scale)
    return out


def innovations_many(d: np.ndarray, last: np.ndarray, phi: np.ndarray, theta: np.ndarray):
    """``innovations`` for many series at once.

    ``d`` is (series, time), left-aligned and zero-padded; ``last`` is each
    series' final index; ``phi`` and ``theta`` are (series, candidates). The
    sums and the prediction of a series are taken at its own final index.
    """
    th2 = theta * theta
    one_th2 = 1.0 + th2
    r = (one_th2 + 2.0 * phi * theta) / (1.0 - phi * phi)
    p = np.zeros_like(phi)
    s = np.zeros_like(phi)
    log_r = np.zeros_like(phi)
    prod = np.ones_like(phi)
    inv, e, ie, tmp = (np.empty_like(phi) for _ in range(4))
    out_s, out_log, out_p = np.empty_like(phi), np.empty_like(phi), np.empty_like(phi)
    ends: dict[int, list[int]] = {}
    for i, t in enumerate(last):
        ends.setdefault(int(t), []).append(i)
    for t in range(d.shape[1]):
        dt = d[:, t:t + 1]
        np.divide(1.0, r, out=inv)
        np.subtract(dt, p, out=e)
        np.multiply(e, inv, out=ie)
        np.multiply(e, ie, out=tmp)
        s += tmp
        prod *= r
        if t % 64 == 63:
            log_r += np.log(prod)
            prod.fill(1.0)
        np.multiply(phi, dt, out=p)
        np.multiply(theta, ie, out=tmp)
        p += tmp
        np.multiply(th2, inv, out=tmp)
        np.subtract(one_th2, tmp, out=r)
        rows = ends.get(t)
        if rows is not None:
            out_s[rows] = s[rows]
            out_log[rows] = log_r[rows] + np.log(prod[rows])
            out_p[rows] = p[rows]
    return out_s, out_log, out_p


def _objective_many(d, last, m, u, v):
    s, log_r, _ = innovations_many(d, last, np.tanh(u), np.tanh(v))
    s = np.maximum(s, np.finfo(float).tiny)
    return m[:, None] * np.log(s / m[:, None]) + log_r


def maximise_many(ds: list[np.ndarray]) -> list[tuple[float, float]]:
    """``maximise`` for a list of difference series, advanced together."""
    n = len(ds)
    width = max(x.size for x in ds)
    d = np.zeros((n, width))
    for i, x in enumerate(ds):
        d[i, :x.size] = x
    m = np.array([x.size for x in ds], dtype=float)
    last = m.astype(int) - 1
    axis = np.linspace(-LIMIT, LIMIT, COARSE)
    gu, gv = (a.ravel() for a in np.meshgrid(axis, axis, indexing="ij"))
    # The coarse pass only ranks starting points, so single precision suffices;
    # every refinement step below is in double precision.
    f = _objective_many(d.astype(np.float32), last, m.astype(np.float32),
                        np.broadcast_to(gu, (n, gu.size)).astype(np.float32),
                        np.broadcast_to(gv, (n, gv.size)).astype(np.float32)).astype(float)
    spacing = axis[1] - axis[0]
    starts = [_distinct_starts(f[i], gu, gv, STARTS, 1.5 * spacing) for i in range(n)]
    k = max(len(x) for x in starts)
    starts = [x + [x[0]] * (k - len(x)) for x in starts]
    cu = np.array([gu[x] for x in starts])
    cv = np.array([gv[x] for x in starts])
    cf = _objective_many(d, last, m, cu, cv)
    step = np.full((n, k), spacing / 2.0)
    offsets = np.array([-1.0, -0.5, 0.0, 0.5, 1.0])
    du, dv = (a.ravel() for a in np.meshgrid(offsets, offsets, indexing="ij"))
    g = du.size
    while (step > TOLERANCE).any():
        rows = np.flatnonzero((step > TOLERANCE).any(axis=1))
        pu = np.clip(cu[rows, :, None] + step[rows, :, None] * du, -LIMIT, LIMIT)
        pv = np.clip(cv[rows, :, None] + step[rows, :, None] * dv, -LIMIT, LIMIT)
        pf = _objective_many(d[rows], last[rows], m[rows],
                             pu.reshape(rows.size, k * g), pv.reshape(rows.size, k * g))
        pf = pf.reshape(rows.size, k, g)
        best = np.argmin(pf, axis=2)
        bf = np.take_along_axis(pf, best[:, :, None], axis=2)[:, :, 0]
        bu = np.take_along_axis(pu, best[:, :, None], axis=2)[:, :, 0]
        bv = np.take_along_axis(pv, best[:, :, None], axis=2)[:, :, 0]
        cur = cf[rows]
        better = (bf < cur - 1e-13 * np.maximum(1.0, np.abs(cur))) & (step[rows] > TOLERANCE)
        cu[rows] = np.where(better, bu, cu[rows])
        cv[rows] = np.where(better, bv, cv[rows])
        cf[rows] = np.where(better, bf, cur)
        step[rows] = np.where(better, np.minimum(step[rows] * 2.0, spacing), step[rows] * 0.25)
    win = np.argmin(cf, axis=1)
    return [(float(np.tanh(cu[i, w])), float(np.tanh(cv[i, w]))) for i, w in enumerate(win)]


def fit_many(ys: list[np.ndarray]) -> list[dict]:
    """``fit_values`` for many series, fitting the fittable ones together."""
    results: list[dict] = []
    todo: list[tuple[int, np.ndarray, float]] = []
    for i, y in enumerate(ys):
        y = np.asarray(y, dtype=float)
        out = {"n_obs": int(y.size), "phi": None, "theta": None, "sigma2": None,
               "next_diff": None, "status": "ok"}
        results.append(out)
        if y.size < MIN_POINTS:
            out["status"] = "short"
            continue
        d = np.diff(y)
        if np.all(d == d[0]):
            out["status"] = "constant"
            continue
        scale = float(np.max(np.abs(d)))
        todo.append((i, d / scale, scale))
    for lo in range(0, len(todo), CHUNK):
        part = todo[lo:lo + CHUNK]
        fits = maximise_many([x[1] for x in part])
        for (i, ds, scale), (phi, theta) in zip(part, fits):
            s, _, p = innovations(ds, np.array([phi]), np.array([theta]))
            results[i].update(phi=phi, theta=theta, sigma2=float(s[0]) / ds.size * scale * scale,
                              next_diff=float(p[0]) * scale)
    return results


MODEL_COLUMNS = ("n_obs", "phi", "theta", "sigma2", "last_date", "last_value", "next_diff",
                 "status")


def make_bucket_fitter(keys: list[str], date_col: str, value_col: str):
    """A grouped-map function over a bucket of series: one model row per series."""
    def fit_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values([*keys, date_col], kind="stable")
        groups = list(pdf.groupby(keys, sort=False, dropna=False))
        fits = fit_many([g[value_col].to_numpy(dtype=float) for _, g in groups])
        rows = []
        for (_, g), res in zip(groups, fits):
            row = {k: g[k].iloc[0] for k in keys}
            row.update(res)
            row["last_date"] = g[date_col].iloc[-1]
            row["last_value"] = int(g[value_col].iloc[-1])
            rows.append(row)
        return pd.DataFrame(rows, columns=[*keys, *MODEL_COLUMNS])
    return fit_bucket


def make_partition_fitter(keys: list[str], date_col: str, value_col: str):
    """A map-in-pandas function: a partition of whole series in, their models out."""
    fit_bucket = make_bucket_fitter(keys, date_col, value_col)

    def fit_partition(batches):
        frames = [b for b in batches if len(b)]
        if frames:
            yield fit_bucket(pd.concat(frames, ignore_index=True))
    return fit_partition
