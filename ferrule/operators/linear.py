"""Linear models from distributed sufficient statistics.

One aggregation gives n, Σx, Σy, XᵀX, Xᵀy and yᵀy (optionally per group, e.g.
per fold). Every fit, penalty value, fold and gradient step afterwards is
O(d²)–O(d³) on those sums, so 1,000 steps or 200 cross-validation fits cost one
pass over the data instead of one pass each.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Gram:
    """Sufficient statistics of a least-squares problem."""

    n: float
    sx: np.ndarray
    sy: float
    xx: np.ndarray
    xy: np.ndarray
    yy: float

    def __sub__(self, other: "Gram") -> "Gram":
        return Gram(self.n - other.n, self.sx - other.sx, self.sy - other.sy, self.xx - other.xx,
                    self.xy - other.xy, self.yy - other.yy)

    def centered(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """(x mean, centred XᵀX, centred Xᵀy, y mean)."""
        mx = self.sx / self.n
        my = self.sy / self.n
        cxx = self.xx - self.n * np.outer(mx, mx)
        cxy = self.xy - self.n * mx * my
        return mx, cxx, cxy, my

    def __add__(self, other: "Gram") -> "Gram":
        return Gram(self.n + other.n, self.sx + other.sx, self.sy + other.sy, self.xx + other.xx,
                    self.xy + other.xy, self.yy + other.yy)

    def rescaled(self, low: np.ndarray, scale: np.ndarray) -> "Gram":
        """The statistics of ``(x - low) * scale`` in place of x."""
        sx, cross = self.sx - self.n * low, np.outer(self.sx, low)
        xx = self.xx - cross - cross.T + self.n * np.outer(low, low)
        return Gram(self.n, sx * scale, self.sy, xx * np.outer(scale, scale), (self.xy - self.sy * low) * scale, self.yy)

    def sse(self, w: np.ndarray, b: float = 0.0) -> float:
        """Σ (y - b - x·w)² from the sums."""
        v = (self.yy - 2 * b * self.sy - 2 * w @ self.xy + self.n * b * b + 2 * b * (w @ self.sx)
             + w @ self.xx @ w)
        return max(float(v), 0.0)


def gram_aggs(xcols: Sequence[str], ycol: str) -> list[Column]:
    d = len(xcols)
    x = [F.col(c).cast("double") for c in xcols]
    y = F.col(ycol).cast("double")
    aggs = [F.count(F.lit(1)).cast("double").alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("yy")]
    aggs += [F.sum(x[j]).alias(f"sx{j}") for j in range(d)]
    aggs += [F.sum(x[j] * y).alias(f"xy{j}") for j in range(d)]
    aggs += [F.sum(x[j] * x[k]).alias(f"xx{j}_{k}") for j in range(d) for k in range(j, d)]
    return aggs


def _to_gram(row, d: int) -> Gram:
    xx = np.zeros((d, d))
    for j in range(d):
        for k in range(j, d):
            xx[j, k] = xx[k, j] = row[f"xx{j}_{k}"] or 0.0
    return Gram(row["n"] or 0.0, np.array([row[f"sx{j}"] or 0.0 for j in range(d)]), row["sy"] or 0.0, xx,
                np.array([row[f"xy{j}"] or 0.0 for j in range(d)]), row["yy"] or 0.0)


def gram(df: DataFrame, xcols: Sequence[str], ycol: str) -> Gram:
    return _to_gram(df.agg(*gram_aggs(xcols, ycol)).first(), len(xcols))


def grams_by(df: DataFrame, group: str, xcols: Sequence[str], ycol: str) -> dict:
    """Statistics per group value in one pass (the result holds one small row per group)."""
    return {r[group]: _to_gram(r, len(xcols)) for r in df.groupBy(group).agg(*gram_aggs(xcols, ycol)).collect()}


def ridge_solve(g: Gram, alpha: float) -> tuple[np.ndarray, float]:
    """Minimise Σe² + α‖w‖² with a free intercept. Returns (w, b)."""
    mx, cxx, cxy, my = g.centered()
    w = np.linalg.solve(cxx + alpha * np.eye(len(mx)), cxy)
    return w, float(my - mx @ w)


def lasso_solve(g: Gram, alpha: float, tol: float = 1e-13, max_sweeps: int = 200000) -> tuple[np.ndarray, float]:
    """Minimise Σe²/(2n) + α‖w‖₁ with a free intercept, by cyclic coordinate descent on covariances."""
    mx, cxx, cxy, my = g.centered()
    c, r = cxx / g.n, cxy / g.n
    d = len(mx)
    w = np.zeros(d)
    for _ in range(max_sweeps):
        delta = 0.0
        for j in range(d):
            if c[j, j] <= 0:
                continue
            rho = r[j] - c[j] @ w + c[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / c[j, j]
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta < tol:
            break
    return w, float(my - mx @ w)


def ridge_objective_terms(df: DataFrame, xcols: Sequence[str], ycol: str, theta: Sequence[float]) -> DataFrame:
    """One row (n, sse, g_0..g_{d-1}) with the residual e = Xθ - y: sse = Σe², g_j = Σ e·x_j."""
    e = sum((F.col(c).cast("double") * F.lit(float(t)) for c, t in zip(xcols, theta)), F.lit(0.0)) - F.col(ycol)
    return df.select(e.alias("__e"), *[F.col(c).cast("double").alias(c) for c in xcols]).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("__e") * F.col("__e")).alias("sse"),
        *[F.sum(F.col("__e") * F.col(c)).alias(f"g_{j}") for j, c in enumerate(xcols)])


def ridge_loss(df: DataFrame, xcols: Sequence[str], ycol: str, theta: Sequence[float], lam: float) -> DataFrame:
    """(n, loss, loss_sq): ‖Xθ-y‖/n + λ‖θ‖ with plain norms, and ‖Xθ-y‖²/n + λ‖θ‖²."""
    t2 = float(np.dot(theta, theta))
    terms = ridge_objective_terms(df, xcols, ycol, theta)
    return terms.select(F.col("n"), (F.sqrt("sse") / F.col("n") + F.lit(lam * np.sqrt(t2))).alias("loss"),
                        (F.col("sse") / F.col("n") + F.lit(lam * t2)).alias("loss_sq"))


def ridge_gradient(df: DataFrame, xcols: Sequence[str], ycol: str, theta: Sequence[float], lam: float) -> DataFrame:
    """(index, gradient): 2Xᵀ(Xθ - y)/n + 2λθ, one row per weight."""
    terms = ridge_objective_terms(df, xcols, ycol, theta)
    grads = F.array(*[F.lit(2.0) * F.col(f"g_{j}") / F.col("n") + F.lit(2.0 * lam * float(t))
                      for j, t in enumerate(theta)])
    return terms.select(F.posexplode(grads).alias("index", "gradient")).select(
        F.col("index").cast("int"), "gradient")


def loss_pair(g: Gram, theta: np.ndarray, lam: float) -> tuple[float, float]:
    sse = g.sse(theta)
    return float(np.sqrt(sse) / g.n + lam * np.linalg.norm(theta)), float(sse / g.n + lam * theta @ theta)


def batch_gradient_descent(g: Gram, lam: float, alpha: float = 0.1, iterations: int = 1000) -> list[tuple]:
    """Full-batch descent on ‖Xθ-y‖²/n + λ‖θ‖² from θ = 0: rows (iteration, θ, loss, loss_sq)."""
    theta = np.zeros(len(g.sx))
    out = []
    for t in range(1, iterations + 1):
        grad = 2 * (g.xx @ theta - g.xy) / g.n + 2 * lam * theta
        theta = theta - alpha * grad
        loss, loss_sq = loss_pair(g, theta, lam)
        out.append((t, [float(v) for v in theta], loss, loss_sq))
    return out


def step_size(schedule: str, t: int) -> float:
    if schedule == "constant":
        return 0.1
    if schedule == "inv_sqrt":
        return 0.05 / np.sqrt(t)
    if schedule == "inv":
        return 0.05 / t
    raise ValueError(f"unknown schedule {schedule!r}")


def minibatch_descent(batches: dict[int, tuple[np.ndarray, np.ndarray]], train: Gram, test: Gram | None,
                      lam: float, schedule: str, steps: int) -> list[tuple]:
    """Ridge minibatch descent given each step's rows: (step, θ, loss_sq on train, ‖X_test θ - y_test‖)."""
    theta = np.zeros(len(train.sx))
    out = []
    for t in range(1, steps + 1):
        xb, yb = batches[t]
        grad = 2 * xb.T @ (xb @ theta - yb) / len(yb) + 2 * lam * theta
        theta = theta - step_size(schedule, t) * grad
        loss_sq = train.sse(theta) / train.n + lam * theta @ theta
        test_err = float(np.sqrt(test.sse(theta))) if test is not None else None
        out.append((t, [float(v) for v in theta], float(loss_sq), test_err))
    return out


def sigmoid(z: np.ndarray) -> np.ndarray:
    out = np.empty_like(z, dtype=float)
    pos = z >= 0
    out[pos] = 1.0 / (1.0 + np.exp(-z[pos]))
    ez = np.exp(z[~pos])
    out[~pos] = ez / (1.0 + ez)
    return out


def logistic_minibatch_descent(batches: dict[int, tuple[np.ndarray, np.ndarray]], d: int, alpha: float,
                               steps: int) -> np.ndarray:
    """θ -= α Xbᵀ(σ(Xb θ) - yb), a sum over the batch; no intercept, no penalty."""
    theta = np.zeros(d)
    for t in range(steps):
        xb, yb = batches[t]
        theta = theta - alpha * xb.T @ (sigmoid(xb @ theta) - yb)
    return theta


def linear_score(xcols: Sequence[str], w: Sequence[float], b: float = 0.0) -> Column:
    return sum((F.col(c).cast("double") * F.lit(float(v)) for c, v in zip(xcols, w)), F.lit(float(b)))


def ridge_intervals(g: Gram, alpha: float, inputs: Sequence[Column]) -> tuple[Column, Column]:
    """Prediction of a ridge fit and its standard deviation, as columns.

    The penalty is a normal prior on the weights, the intercept's is flat; noise is the mean squared training residual.
    """
    w, b = ridge_solve(g, alpha)
    theta, d = np.append(w, b), len(w)
    xx = np.block([[g.xx, g.sx[:, None]], [g.sx[None, :], np.array([[g.n]])]])
    noise = g.sse(w, b) / g.n
    inverse = np.linalg.inv(xx + alpha * np.diag([1.0] * d + [0.0]))
    x = [*inputs, F.lit(1.0)]
    predicted = sum((c * F.lit(float(t)) for c, t in zip(x, theta)), F.lit(0.0))
    spread = sum((a * c * F.lit(float(inverse[i, j])) for i, a in enumerate(x) for j, c in enumerate(x)), F.lit(1.0))
    return predicted, F.sqrt(F.lit(noise) * spread)
