"""Scores, errors and value-learning comparisons against plain NumPy and step-by-step calculations."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from ferrule.plans import episodes, points, scoring
from ferrule.plans.common import FEATURES
from ferrule.session import read_table


def network(spark, folder, version):
    """Logits of the stored network for a matrix of complete rows."""
    params = read_table(spark, folder, "model_params").toPandas().drop_duplicates()
    params = params[params.model_version == version]

    def logits(x):
        for layer in sorted(params.layer.unique()):
            w = params[params.layer == layer].pivot(index="out_index", columns="in_index", values="weight").to_numpy()
            x = x @ w[:, 1:].T + w[:, 0]  # column -1, the bias, sorts first
            if layer < params.layer.max():
                x = np.maximum(x, 0)
        return x
    return logits


@pytest.mark.parametrize("version", ["v1", "v2"])
def test_sample_scores_and_cross_entropy(spark, small_dir, version):
    rows = read_table(spark, small_dir, "tabular_samples").toPandas().dropna(subset=FEATURES)
    z = network(spark, small_dir, version)(rows[FEATURES].to_numpy(float))
    log_p = z - np.logaddexp.reduce(z, axis=1, keepdims=True)
    p = np.exp(log_p)
    labelled = rows.target.notna().to_numpy()
    y = rows.target[labelled].astype(int).to_numpy()
    got = scoring.cross_entropy(spark, small_dir).where(f"model_version = '{version}'").first()
    assert got.n == len(y)
    assert math.isclose(got.loss, -log_p[labelled][np.arange(len(y)), y].mean(), rel_tol=1e-9)
    assert math.isclose(got.accuracy, (z[labelled].argmax(axis=1) == y).mean())
    if version == "v2":  # the version that scores by default
        scored = scoring.logits_to_prediction(spark, small_dir).toPandas().set_index("sample_id").loc[rows.sample_id]
        assert np.allclose(np.stack(scored.probabilities), p) and np.allclose(scored.confidence, p.max(axis=1))
        assert (scored.prediction.to_numpy() == z.argmax(axis=1)).all()


def test_errors_of_tree_predictions(spark, small_dir):
    table = read_table(spark, small_dir, "toy_points").select("point_id", "y").toPandas()
    cls = points.classification_tree(spark, small_dir).select("point_id", "sheet", "prediction").toPandas().merge(table)
    reg = points.regression_tree(spark, small_dir).select("point_id", "sheet", "prediction").toPandas().merge(table)
    right = {s: (len(g), int((g.y == g.prediction).sum())) for s, g in cls.groupby("sheet")}
    assert {r.sheet: (r.n, r.n_correct) for r in points.accuracy(spark, small_dir).collect()} == right
    cells = {(r.sheet, r.true_class, r.predicted_class): r["count"] for r in points.confusion_matrix(spark, small_dir).collect()}
    assert cells == {(s, t, p): int(((g.y == t) & (g.prediction == p)).sum()) for s, g in cls.groupby("sheet")
                     for t in {*g.y, *g.prediction} for p in {*g.y, *g.prediction}}
    squared = {r.sheet: r for r in points.mean_squared_error(spark, small_dir).collect()}
    relative = {r.sheet: r for r in points.relative_l2_error(spark, small_dir).collect()}
    for sheet, g in reg.groupby("sheet"):
        e, y = (g.y - g.prediction).to_numpy(), g.y.to_numpy()
        assert squared[sheet].n == len(g) and math.isclose(squared[sheet].mse, (e ** 2).mean(), rel_tol=1e-9)
        assert math.isclose(relative[sheet].relative_l2, np.linalg.norm(e) / np.linalg.norm(y), rel_tol=1e-9)
        assert math.isclose(relative[sheet].relative_l2_sq, np.linalg.norm(e ** 2) / np.linalg.norm(y ** 2), rel_tol=1e-9)


@pytest.mark.parametrize("loss", ["gini", "entropy"])
def test_best_split_is_the_best_of_all(spark, small_dir, loss):
    data = read_table(spark, small_dir, "toy_points").where("dataset = 'cls' and sheet = 'train'").toPandas()
    y = data.y.to_numpy()

    def impurity(part):
        p = np.unique(part, return_counts=True)[1] / len(part)
        return 1 - (p ** 2).sum() if loss == "gini" else -(p * np.log2(p)).sum()

    best = min((((data[f] <= v).sum() * impurity(y[data[f] <= v]) + (data[f] > v).sum() * impurity(y[data[f] > v])) / len(y))
               for f in ("x0", "x1") for v in np.unique(data[f])[:-1])
    got = points.best_split(spark, small_dir, loss).first()
    left = data[got.feature] <= got.threshold
    assert math.isclose(got.impurity, best, rel_tol=1e-9) and (got.n_left, got.n_right) == (left.sum(), (~left).sum())
    assert math.isclose(got.gain, impurity(y) - best, rel_tol=1e-9)


def test_learning_rate_sweep_equals_step_by_step_replays(spark, small_dir):
    steps = episodes.taxi_steps(spark, small_dir).select(
        "agent_id", "episode_id", "step", "state", "action", "reward", "done", "step_ts").toPandas()
    steps = steps.assign(start=steps.groupby("episode_id").step_ts.transform("min")).sort_values(
        ["agent_id", "start", "episode_id", "step"])
    log = list(steps[["agent_id", "episode_id", "step", "state", "action", "reward", "done"]].itertuples(index=False))
    got = {(r.method, r.lr): r for r in episodes.td_learning_rate_sweep(spark, small_dir).collect()}
    assert len(got) == 7
    for (method, lr), result in got.items():
        q, errors = defaultdict(lambda: np.zeros(6)), []
        updated = set()
        for now, after in zip(log, log[1:] + [None]):
            follows = after is not None and after.episode_id == now.episode_id and after.step == now.step + 1
            if pd.isna(now.reward) or not (follows or now.done):
                continue
            ahead = 0.0
            if follows:
                nxt = q[now.agent_id, after.state]
                ahead = nxt.max() if method == "q_learning" else nxt[after.action]
            error = now.reward + 0.95 * ahead - q[now.agent_id, now.state][now.action]
            q[now.agent_id, now.state][now.action] += lr * error
            updated.add((now.agent_id, now.state))
            errors.append(abs(error))
        assert result.n_updates == len(errors) and math.isclose(result.mean_abs_td, np.mean(errors), rel_tol=1e-9)
        assert math.isclose(result.greedy_value, np.mean([q[k].max() for k in updated]), rel_tol=1e-9, abs_tol=1e-12)


def test_assigned_actions_follow_the_draws(spark, small_dir):
    def u(seed, key):
        return (int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32

    index = {r.episode_id: r.episode_index for r in episodes.episode_rewards(spark, small_dir).collect()}
    greedy = {(r.agent_id, r.state): r.action for r in episodes.greedy_policy(spark, small_dir).collect()}
    rows = episodes.epsilon_greedy_assign(spark, small_dir).collect()
    assert len(rows) == episodes.taxi_steps(spark, small_dir).count()
    for r in rows:
        key, epsilon = f"{r.episode_id}:{r.step}", 0.99 ** math.ceil(index[r.episode_id] / 10)
        assert math.isclose(r.epsilon, epsilon) and r.explored == (u(1, key) <= epsilon)
        assert r.assigned_action == (math.floor(6 * u(2, key)) if r.explored else greedy.get((r.agent_id, r.state), 0))
