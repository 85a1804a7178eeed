"""A one-layer LSTM regressor in NumPy, trained for many series inside Spark tasks.

The network reads a window of 18 scaled values and predicts the next one:
an LSTM of ``units`` cells with sigmoid gates and ReLU in place of tanh on
both the candidate and the cell output, followed by one dense output that
is ReLU (for cases) or linear (for deaths). Weights start as Glorot-uniform
input kernels, an orthogonal recurrent kernel and a forget-gate bias of 1;
training is Adam on mean squared error over shuffled batches of 32.
Gradients are exact backpropagation through time.

Only NumPy and pandas are imported, so the module ships to Python workers
by value.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd

UNITS = 50
EPOCHS = 100
BATCH = 32
LEARNING_RATE = 1e-3
BETA1, BETA2, EPSILON = 0.9, 0.999, 1e-7
DTYPE = np.float32   # training precision, as in common deep-learning frameworks


def n_weights(units: int = UNITS) -> int:
    """Parameter count: four gates over input, state and bias, plus the head."""
    return 4 * units * (1 + units + 1) + units + 1


def key_seed(seed: int, key: str) -> int:
    """A per-series seed from the run seed and a stable hash of the key."""
    return (int(seed) * 1_000_003 + zlib.crc32(key.encode("utf-8"))) % (2 ** 32)


def init_params(rng: np.random.Generator, units: int = UNITS) -> dict[str, np.ndarray]:
    h = units
    lim_x = np.sqrt(6.0 / (1 + 4 * h))
    wx = rng.uniform(-lim_x, lim_x, size=(1, 4 * h))
    a = rng.normal(size=(4 * h, h))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    wh = q.T.copy()
    b = np.zeros(4 * h)
    b[h:2 * h] = 1.0
    lim_d = np.sqrt(6.0 / (h + 1))
    wd = rng.uniform(-lim_d, lim_d, size=(h, 1))
    return {"wx": wx, "wh": wh, "b": b, "wd": wd, "bd": np.zeros(1)}


def pack(p: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([p["wx"].ravel(), p["wh"].ravel(), p["b"], p["wd"].ravel(), p["bd"]])


def unpack(w: np.ndarray, units: int = UNITS) -> dict[str, np.ndarray]:
    h = units
    sizes = [("wx", (1, 4 * h)), ("wh", (h, 4 * h)), ("b", (4 * h,)), ("wd", (h, 1)), ("bd", (1,))]
    out, i = {}, 0
    for name, shape in sizes:
        n = int(np.prod(shape))
        out[name] = np.asarray(w[i:i + n], dtype=float).reshape(shape)
        i += n
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def forward(p: dict[str, np.ndarray], x: np.ndarray, relu_head: bool, keep: bool = False):
    """Predictions for windows ``x`` of shape (batch, steps); optionally the tape."""
    n, steps = x.shape
    h_units = p["wh"].shape[0]
    h = np.zeros((n, h_units), dtype=p["wh"].dtype)
    c = np.zeros((n, h_units), dtype=p["wh"].dtype)
    xz = x[:, :, None] * p["wx"][0][None, None, :] + p["b"][None, None, :]
    tape = []
    for t in range(steps):
        z = xz[:, t, :] + h @ p["wh"]
        i = _sigmoid(z[:, :h_units])
        f = _sigmoid(z[:, h_units:2 * h_units])
        zg = z[:, 2 * h_units:3 * h_units]
        g = np.maximum(zg, 0.0)
        o = _sigmoid(z[:, 3 * h_units:])
        c_prev = c
        c = f * c_prev + i * g
        hc = np.maximum(c, 0.0)
        h_prev = h
        h = o * hc
        if keep:
            tape.append((i, f, g, zg > 0, o, c_prev, c > 0, hc, h_prev))
    out = h @ p["wd"] + p["bd"]
    pred = np.maximum(out, 0.0) if relu_head else out
    return pred[:, 0], (tape, h, out)


def gradients(p: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray, relu_head: bool):
    """Mean squared error of a batch and its gradient for every parameter."""
    pred, (tape, h_last, out) = forward(p, x, relu_head, keep=True)
    n = x.shape[0]
    h_units = p["wh"].shape[0]
    err = pred - y
    loss = float(np.mean(err * err))
    dout = (2.0 / n) * err[:, None]
    if relu_head:
        dout = dout * (out > 0)
    grads = {"wd": h_last.T @ dout, "bd": dout.sum(axis=0),
             "wx": np.zeros_like(p["wx"]), "wh": np.zeros_like(p["wh"]),
             "b": np.zeros_like(p["b"])}
    dh = dout @ p["wd"].T
    dc = np.zeros((n, h_units), dtype=x.dtype)
    steps = x.shape[1]
    dz_all = np.empty((steps, n, 4 * h_units), dtype=x.dtype)
    h_prev_all = np.empty((steps, n, h_units), dtype=x.dtype)
    wh_t = p["wh"].T
    for t in range(steps - 1, -1, -1):
        i, f, g, g_on, o, c_prev, c_on, hc, h_prev = tape[t]
        dz = dz_all[t]
        dc = dc + dh * o * c_on
        dz[:, :h_units] = dc * g * i * (1.0 - i)
        dz[:, h_units:2 * h_units] = dc * c_prev * f * (1.0 - f)
        dz[:, 2 * h_units:3 * h_units] = dc * i * g_on
        dz[:, 3 * h_units:] = dh * hc * o * (1.0 - o)
        dc = dc * f
        h_prev_all[t] = h_prev
        dh = dz @ wh_t
    flat_dz = dz_all.reshape(steps * n, 4 * h_units)
    grads["wh"] = h_prev_all.reshape(steps * n, h_units).T @ flat_dz
    grads["wx"] = x.T.reshape(1, steps * n) @ flat_dz
    grads["b"] = flat_dz.sum(axis=0)
    return loss, grads


def train(x: np.ndarray, y: np.ndarray, relu_head: bool, seed: int, units: int = UNITS,
          epochs: int = EPOCHS, batch: int = BATCH, lr: float = LEARNING_RATE):
    """Train on windows ``x`` and labels ``y``; returns (weights, final loss, status)."""
    rng = np.random.default_rng(seed)
    p = {k: v.astype(DTYPE) for k, v in init_params(rng, units).items()}
    x = np.asarray(x, dtype=DTYPE)
    y = np.asarray(y, dtype=DTYPE)
    m = {k: np.zeros_like(v) for k, v in p.items()}
    v = {k: np.zeros_like(v) for k, v in p.items()}
    step = 0
    loss = float("nan")
    for _ in range(epochs):
        order = rng.permutation(x.shape[0])
        total = 0.0
        for s in range(0, x.shape[0], batch):
            idx = order[s:s + batch]
            bl, g = gradients(p, x[idx], y[idx], relu_head)
            total += bl * idx.size
            step += 1
            scale = float(lr * np.sqrt(1.0 - BETA2 ** step) / (1.0 - BETA1 ** step))
            for k in p:
                m[k] = BETA1 * m[k] + (1.0 - BETA1) * g[k]
                v[k] = BETA2 * v[k] + (1.0 - BETA2) * g[k] * g[k]
                p[k] -= scale * m[k] / (np.sqrt(v[k]) + EPSILON)
        loss = total / x.shape[0]
        if not np.isfinite(loss):
            return pack(p).astype(np.float64), loss, "diverged"
    pred, _ = forward(p, x, relu_head)
    status = "dead_head" if relu_head and np.all(pred == 0.0) else "ok"
    return pack(p).astype(np.float64), float(loss), status


def roll_forward(w: np.ndarray, last: np.ndarray, steps: int, relu_head: bool,
                 units: int = UNITS) -> np.ndarray:
    """Predict, drop the oldest value, append the prediction, ``steps`` times."""
    p = unpack(w, units)
    buf = np.asarray(last, dtype=float).copy()
    out = np.empty(steps)
    for s in range(steps):
        out[s] = forward(p, buf[None, :], relu_head)[0][0]
        buf = np.concatenate([buf[1:], out[s:s + 1]])
    return out


# Many series at once: parameters stacked along a leading series axis

def _views(stack: np.ndarray, units: int) -> dict[str, np.ndarray]:
    """The parameters of every row of ``stack`` (packed weights) by name, sharing its memory."""
    h, n = units, stack.shape[0]
    out, i = {}, 0
    for name, shape in (("wx", (1, 4 * h)), ("wh", (h, 4 * h)), ("b", (4 * h,)), ("wd", (h, 1)), ("bd", (1,))):
        size = int(np.prod(shape))
        out[name] = stack[:, i:i + size].reshape(n, *shape)
        i += size
    return out


def _workspace(n_series: int, n: int, steps: int, units: int) -> dict[str, np.ndarray]:
    """Arrays that every batch is worked out in, so that training allocates next to nothing.

    Values of one gate lie together here, apart from ``z`` and ``dz``, which the
    matrix products need as rows of all four gates: unbroken memory is several
    times faster for the element-wise steps. ``h`` and ``c`` begin with the zero state.
    """
    one, all_four = (n, units), (n, 4 * units)
    shapes = {"z": all_four, "dz": (steps, *all_four), "bias": all_four,
              "sig": (steps, 3, *one), "g": (steps, *one), "c": (steps + 1, *one), "hc": (steps, *one),
              "h": (steps + 1, *one), "g_on": (steps, *one), "c_on": (steps, *one),
              "dh": one, "dc": one, "s": (3, *one), "t": (3, *one), "zero": one}
    space = {name: np.zeros((n_series, *shape), dtype=DTYPE) for name, shape in shapes.items()}
    return space | {"on": np.zeros((n_series, steps, *one), dtype=bool)}


def _gradients_many(p, grads, x, y, weight, relu, space):
    """Per-series batch MSE; fills ``grads``. ``weight`` is 0 for padded samples, else 1.

    Computes what ``gradients`` does, operation by operation, for a stack of
    series: ``x`` is (series, batch, steps).
    """
    n_series, n, steps = x.shape
    hu = p["wh"].shape[1]
    z, dz_all, h, c, hc, sig, g = (space[k] for k in ("z", "dz", "h", "c", "hc", "sig", "g"))
    s, t3, zero, dh, dc = (space[k] for k in ("s", "t", "zero", "dh", "dc"))
    x = np.ascontiguousarray(np.swapaxes(x, 1, 2))
    xz = dz_all   # the input's share of each step, read before the way back overwrites it
    np.multiply(x[..., None], p["wx"][:, None, :, :], out=xz)
    np.copyto(space["bias"], p["b"][:, None, :])
    xz += space["bias"][:, None]
    gates = z.reshape(n_series, n, 4, hu).swapaxes(1, 2)   # input, forget, candidate, output
    for t in range(steps):
        np.matmul(h[:, t], p["wh"], out=z)
        np.add(xz[:, t], z, out=z)
        ifo, cand, cell, out = sig[:, t], g[:, t], c[:, t + 1], hc[:, t]
        np.copyto(ifo[:, :2], gates[:, :2])
        np.copyto(ifo[:, 2], gates[:, 3])
        np.copyto(cand, gates[:, 2])
        ifo *= 0.5
        np.tanh(ifo, out=ifo)
        ifo += 1.0
        ifo *= 0.5
        np.maximum(cand, zero, out=cand)
        np.multiply(ifo[:, 1], c[:, t], out=cell)
        np.multiply(ifo[:, 0], cand, out=dh)
        cell += dh
        np.maximum(cell, zero, out=out)
        np.multiply(ifo[:, 2], out, out=h[:, t + 1])
    for values, on in ((g, "g_on"), (hc, "c_on")):
        np.copyto(space[on], np.greater(values, 0.0, out=space["on"]))

    h_last = h[:, steps]
    out = h_last @ p["wd"] + p["bd"][:, None, :]
    pred = np.where(relu[:, None, None], np.maximum(out, 0.0), out)[..., 0]
    n_real = weight.sum(axis=1)
    err = (pred - y) * weight
    loss = (err * err).sum(axis=1) / n_real
    dout = (2.0 / n_real)[:, None, None] * err[..., None]
    dout = np.where(relu[:, None, None], dout * (out > 0), dout)
    grads["wd"][...] = np.swapaxes(h_last, 1, 2) @ dout
    grads["bd"][...] = dout.sum(axis=1)

    np.matmul(dout, np.swapaxes(p["wd"], 1, 2), out=dh)
    dc[...] = 0.0
    wh_t = np.swapaxes(p["wh"], 1, 2)
    for t in range(steps - 1, -1, -1):
        ifo = sig[:, t]
        np.multiply(dh, ifo[:, 2], out=s[:, 0])
        s[:, 0] *= space["c_on"][:, t]
        dc += s[:, 0]
        np.multiply(dc, g[:, t], out=t3[:, 0])
        np.multiply(dc, c[:, t], out=t3[:, 1])
        np.multiply(dh, hc[:, t], out=t3[:, 2])
        t3 *= ifo
        np.subtract(1.0, ifo, out=s)
        t3 *= s
        np.multiply(dc, ifo[:, 0], out=s[:, 0])
        s[:, 0] *= space["g_on"][:, t]
        dz = dz_all[:, t]
        by_gate = dz.reshape(n_series, n, 4, hu).swapaxes(1, 2)
        np.copyto(by_gate[:, :2], t3[:, :2])
        np.copyto(by_gate[:, 2], s[:, 0])
        np.copyto(by_gate[:, 3], t3[:, 2])
        dc *= ifo[:, 1]
        np.matmul(dz, wh_t, out=dh)
    flat_dz = dz_all.reshape(n_series, steps * n, 4 * hu)
    flat_h = h[:, :steps].reshape(n_series, steps * n, hu)
    np.matmul(np.swapaxes(flat_h, 1, 2), flat_dz, out=grads["wh"])
    np.matmul(x.reshape(n_series, 1, steps * n), flat_dz, out=grads["wx"])
    np.sum(flat_dz, axis=1, out=grads["b"])
    return loss


def train_many(xs, ys, relus, seeds, units: int = UNITS, epochs: int = EPOCHS,
               batch: int = BATCH, lr: float = LEARNING_RATE):
    """``train`` for several series at once, each with its own seed, batches and Adam state.

    Every series sees exactly the batches and updates it would see alone;
    they only share the array operations. Returns a list of
    (weights, final loss, status).
    """
    # Longest first: the series that still have a k-th batch are then the first rows of every array.
    order = sorted(range(len(xs)), key=lambda i: -xs[i].shape[0])
    n_series, steps_in = len(xs), xs[0].shape[1]
    rngs = [np.random.default_rng(seeds[i]) for i in order]
    relu = np.asarray([relus[i] for i in order], dtype=bool)
    sizes = np.array([xs[i].shape[0] for i in order])
    n_batches = -(-sizes // batch)
    slots = int(n_batches[0]) * batch
    big_x = np.zeros((n_series, slots, steps_in), dtype=DTYPE)
    big_y = np.zeros((n_series, slots), dtype=DTYPE)
    weight = (np.arange(slots) < sizes[:, None]).astype(DTYPE)
    p = np.stack([pack(init_params(r, units)) for r in rngs]).astype(DTYPE)
    g, m, v, a, b = (np.zeros_like(p) for _ in range(5))
    space = _workspace(n_series, batch, steps_in, units)
    active = [int((n_batches > k).sum()) for k in range(int(n_batches[0]))]
    parts = {n: (_views(p[:n], units), _views(g[:n], units), {k: w[:n] for k, w in space.items()})
             for n in set(active)}
    counts = np.zeros(n_series)
    out: list[tuple | None] = [None] * n_series
    for _ in range(epochs):
        for i, (at, r) in enumerate(zip(order, rngs)):
            shuffled = r.permutation(sizes[i])
            big_x[i, :sizes[i]] = xs[at][shuffled]
            big_y[i, :sizes[i]] = ys[at][shuffled]
        total = np.zeros(n_series)
        for k, n in enumerate(active):
            now = slice(k * batch, (k + 1) * batch)
            params, grads, room = parts[n]
            loss = _gradients_many(params, grads, big_x[:n, now], big_y[:n, now], weight[:n, now], relu[:n], room)
            total[:n] += loss * weight[:n, now].sum(axis=1)
            counts[:n] += 1
            scale = (lr * np.sqrt(1.0 - BETA2 ** counts[:n]) / (1.0 - BETA1 ** counts[:n])).astype(DTYPE)
            _adam(p[:n], g[:n], m[:n], v[:n], scale[:, None], a[:n], b[:n])
        epoch_loss = total / sizes
        for i in np.flatnonzero(~np.isfinite(epoch_loss)):
            if out[order[i]] is None:
                out[order[i]] = (p[i].astype(np.float64), float(epoch_loss[i]), "diverged")
    for i, at in enumerate(order):
        if out[at] is None:
            dead = relu[i] and np.all(forward({k: w[i] for k, w in _views(p, units).items()},
                                              np.asarray(xs[at], dtype=DTYPE), True)[0] == 0.0)
            out[at] = (p[i].astype(np.float64), float(epoch_loss[i]), "dead_head" if dead else "ok")
    return out


def _adam(p, g, m, v, scale, a, b) -> None:
    """One Adam update of the weights ``p`` and moments ``m`` and ``v`` in place; ``a`` and ``b`` are scratch."""
    m *= BETA1
    m += np.multiply(g, 1.0 - BETA1, out=a)
    v *= BETA2
    np.multiply(g, 1.0 - BETA2, out=a)
    a *= g
    v += a
    np.multiply(m, scale, out=a)
    np.sqrt(v, out=b)
    b += EPSILON
    a /= b
    p -= a


def make_partition_trainer(keys: list[str], head_col: str, seed: int, units: int,
                           epochs: int, chunk: int = 32):
    """A map-in-pandas function: a partition of whole series in, one model row each out.

    The series of a partition are trained together, ``chunk`` at a time.
    """
    def fit_partition(batches):
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True).sort_values([*keys, "position"],
                                                              kind="stable")
        rows, todo = [], []
        for _, g in pdf.groupby(keys, sort=False, dropna=False):
            row = {k: g[k].iloc[0] for k in keys}
            relu = str(g[head_col].iloc[0]) == "relu"
            tr = g[g["split"] == "train"]
            row.update(head="relu" if relu else "linear", n_train=int(len(tr)),
                       weights=None, loss=None, status="no_training_windows")
            rows.append(row)
            if len(tr):
                x = np.stack(tr["features"].to_numpy()).astype(float)
                y = tr["label"].to_numpy(dtype=float)
                key = "|".join(str(row[k]) for k in keys)
                todo.append((row, x, y, relu, key_seed(seed, key)))
        for lo in range(0, len(todo), chunk):
            part = todo[lo:lo + chunk]
            fits = train_many([t[1] for t in part], [t[2] for t in part], [t[3] for t in part],
                              [t[4] for t in part], units, epochs)
            for (row, *_), (w, loss, status) in zip(part, fits):
                row.update(weights=w.tolist(), loss=loss, status=status)
        yield pd.DataFrame(rows, columns=[*keys, "head", "n_train", "weights", "loss", "status"])
    return fit_partition


# Grouped-map functions

def make_evaluator(keys: list[str], units: int):
    """Per series: one-step predictions on its 'test' windows, MSE in scaled units."""
    def eval_group(models: pd.DataFrame, windows: pd.DataFrame) -> pd.DataFrame:
        if models.empty or windows.empty:
            return pd.DataFrame(columns=[*keys, "n_test", "mse"])
        mrow = models.iloc[0]
        test = windows[windows["split"] == "test"]
        row = {k: mrow[k] for k in keys}
        row["n_test"] = int(len(test))
        if len(test) == 0 or mrow["weights"] is None:
            row["mse"] = None
        else:
            p = unpack(np.asarray(mrow["weights"], dtype=float), units)
            x = np.stack(test["features"].to_numpy()).astype(float)
            pred = forward(p, x, mrow["head"] == "relu")[0]
            row["mse"] = float(np.mean((pred - test["label"].to_numpy(dtype=float)) ** 2))
        return pd.DataFrame([row])
    return eval_group


def make_forecaster(keys: list[str], units: int, n_steps: int):
    """Per series: roll the model forward from its last ``n_steps`` scaled values."""
    def forecast_group(models: pd.DataFrame, tail: pd.DataFrame) -> pd.DataFrame:
        cols = [*keys, "step", "scaled_forecast"]
        if models.empty or tail.empty or models.iloc[0]["weights"] is None:
            return pd.DataFrame(columns=cols)
        mrow = models.iloc[0]
        tail = tail.sort_values("date", kind="stable")
        if len(tail) < n_steps:
            return pd.DataFrame(columns=cols)
        steps = int(mrow["horizon"])
        out = roll_forward(np.asarray(mrow["weights"], dtype=float),
                           tail["scaled"].to_numpy(dtype=float)[-n_steps:], steps,
                           mrow["head"] == "relu", units)
        res = pd.DataFrame({"step": np.arange(1, steps + 1, dtype=np.int32),
                            "scaled_forecast": out})
        for k in keys:
            res[k] = mrow[k]
        return res[cols]
    return forecast_group
