"""Reports on batches, features, model versions, prices and decisions, against independent NumPy and pandas calculations."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pytest

from ferrule.operators import accumulation, decisions, evaluation, sampling
from ferrule.plans import episodes, features, house, runs, scoring, splits
from ferrule.plans.common import FEATURES, HOUSE_FEATURES, metrics


def uniform(seed, key) -> float:
    return (int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32


def table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def judged(small_dir):
    """Complete samples in sample_id order, and the logits of both stored networks."""
    rows = table(small_dir, "tabular_samples").dropna(subset=[*FEATURES, "target"])
    rows = rows[rows.target.isin([0, 1])].sort_values("sample_id")
    params = table(small_dir, "model_params")

    def logits(x, version):
        for layer in (0, 1):
            w = params[(params.model_version == version) & (params.layer == layer)].pivot(
                index="out_index", columns="in_index", values="weight")
            x = x @ w.drop(columns=-1).to_numpy().T + w[-1].to_numpy()
            x = np.maximum(x, 0) if layer == 0 else x
        return x

    return rows, logits


def test_versions_are_ranked_as_by_all_pairs(spark, small_dir, judged):
    rows, logits = judged
    y = rows.target.to_numpy().astype(int)
    score = {v: np.diff(logits(rows[FEATURES].to_numpy(), v))[:, 0] for v in ("v1", "v2")}
    got = {r.model_version: r for r in scoring.model_version_comparison(spark, small_dir).collect()}
    assert set(got) == {"v1", "v2"}
    for v, other in (("v1", "v2"), ("v2", "v1")):
        s, p = score[v], 1 / (1 + np.exp(-score[v]))
        pairs = s[y == 1][:, None] - s[y == 0][None, :]
        bins = np.minimum(np.floor(10 * p), 9)
        gap = sum(abs((p - y)[bins == b].sum()) for b in range(10)) / len(y)
        expected = ((pairs > 0).mean() + (pairs == 0).mean() / 2, ((p - y)**2).mean(), gap)
        assert np.allclose((got[v].auc, got[v].brier, got[v].calibration_error), expected)
        assert (got[v].n, got[v].n_right_alone) == (len(y), (((s > 0) == y) & ((score[other] > 0) != y)).sum())


def test_equal_scores_count_half_and_a_missing_class_gives_null(spark):
    df = spark.createDataFrame([("a", 1.0, 1), ("a", 1.0, 0), ("a", 0.0, 0), ("b", 2.0, 1)], "g string, s double, y int")
    assert {r.g: r.auc for r in evaluation.ranking_quality(df, "g", "s", "y").collect()} == {"a": 0.75, "b": None}


def test_permuted_features_match_a_shuffle_by_position(spark, small_dir, judged):
    rows, logits = judged
    x, y = rows[FEATURES].to_numpy(), rows.target.to_numpy().astype(int)

    def loss(x):
        z = logits(x, "v2")
        return (np.logaddexp(z[:, 0], z[:, 1]) - z[np.arange(len(y)), y]).mean(), (z.argmax(1) == y).mean()

    got = {r.feature: r for r in scoring.permutation_importance(spark, small_dir).collect()}
    assert set(got) == set(FEATURES)
    for j, name in enumerate(FEATURES):
        moved = x.copy()
        moved[:, j] = x[np.argsort([uniform(j, k) for k in rows.sample_id], kind="stable"), j]
        assert np.allclose((got[name].loss, got[name].permuted_loss, got[name].permuted_accuracy), (loss(x)[0], *loss(moved)))


def drift(rows: pd.DataFrame, feature: str, batch: str, baseline: str):
    sides = [rows.loc[rows.source_file == b, feature] for b in (batch, baseline)]
    own, base = (np.sort(s.dropna().to_numpy()) for s in sides)
    missing = [s.isna().mean() if len(s) else None for s in sides]
    if not len(own) or not len(base):
        return (*missing, None, None, None)
    at = np.union1d(own, base)
    ks = np.abs(np.searchsorted(own, at, "right") / len(own) - np.searchsorted(base, at, "right") / len(base)).max()
    (a1, a2, a3), (b1, b2, b3) = ([s[math.floor((len(s) - 1) * q + 0.5)] for q in (0.25, 0.5, 0.75)] for s in (own, base))
    return (*missing, ks, *(((a2 - b2) / (b3 - b1), (a3 - a1) / (b3 - b1)) if b3 != b1 else (None, None)))


def same(got, expected) -> bool:
    return all((g is None) == (e is None) and (g is None or math.isclose(g, e, abs_tol=1e-9)) for g, e in zip(got, expected))


def test_drift_of_stored_batches(spark, small_dir):
    rows = table(small_dir, "tabular_samples")
    got = features.feature_drift_report(spark, small_dir).collect()
    assert len(got) == 20 * (rows.source_file.nunique() - 1)
    for r in got:
        assert r.n_rows == (rows.source_file == r.source_file).sum()
        assert same(r[3:], drift(rows, r.feature, r.source_file, "batch_a")), r


def test_drift_with_missing_constant_and_equal_batches(spark):
    rows = [("old", v, 1.0) for v in (1.0, 2.0, 2.0, None, 5.0)] + [("equal", v, 1.0) for v in (5.0, 2.0, None, 1.0, 2.0)]
    rows += [("far", 9.0, 1.0), ("far", float("nan"), 2.0), ("none", None, None)]
    df = spark.createDataFrame(rows, "b string, x double, c double")
    got = {(r.feature, r.b): r[3:] for r in evaluation.distribution_shift(df, ["x", "c"], "b", "old").collect()}
    plain = df.toPandas().rename(columns={"b": "source_file"})
    assert len(got) == 6 and got["x", "equal"][2] == 0
    assert all(same(v, drift(plain, f, b, "old")) for (f, b), v in got.items())


def test_price_intervals(spark, small_dir):
    rows = table(small_dir, "house_sales")
    train = rows[rows.sheet == "train"]
    low, high = train[HOUSE_FEATURES].min(), train[HOUSE_FEATURES].max()
    rows = rows.dropna(subset=["house_age"])
    x = np.column_stack([(rows[HOUSE_FEATURES] - low) / (high - low), np.ones(len(rows))])
    y, fit = rows.unit_price.to_numpy(), (rows.sheet == "train").to_numpy()
    inverse = np.linalg.inv(x[fit].T @ x[fit] + np.diag([1.0] * 5 + [0]))
    w = inverse @ x[fit].T @ y[fit]
    noise = ((y - x @ w)[fit]**2).mean()
    expected = {k: (p, s) for k, p, s in zip(rows.sale_no[~fit], x[~fit] @ w, np.sqrt(noise * (1 + np.einsum(
        "ij,jk,ik->i", x[~fit], inverse, x[~fit]))))}
    got = house.house_price_intervals(spark, small_dir).collect()
    assert {r.sale_no for r in got} == set(expected)
    for r in got:
        assert np.allclose((r.predicted, r.sd), expected[r.sale_no])
        assert r.inside == (abs(r.unit_price - r.predicted) <= 1.96 * r.sd)


def test_decision_process_matches_value_iteration(spark, small_dir):
    rows = [r for r in episodes.episode_transitions(spark, small_dir).collect()
            if r.reward is not None and (r.done or r.next_state is not None)]
    pairs, value = {}, {}
    for r in rows:
        pairs.setdefault(r.state, {}).setdefault(r.action, []).append((r.reward, None if r.done else r.next_state))
    for _ in range(700):
        worth = {s: {a: sum(w + 0.95 * value.get(t, 0.0) for w, t in seen) / len(seen) for a, seen in acts.items()}
                 for s, acts in pairs.items()}
        value = {s: max(q.values()) for s, q in worth.items()}
    got = {r.state: r for r in episodes.taxi_mdp_solution(spark, small_dir).collect()}
    assert set(got) == set(pairs)
    for s, r in got.items():
        assert math.isclose(r.value, value[s], abs_tol=1e-7) and (r.n_actions, r.n_transitions) == (
            len(pairs[s]), sum(map(len, pairs[s].values())))
        assert worth[s][r.action] >= value[s] - 1e-7


def test_decisions_prefer_the_lowest_of_equal_actions(spark):
    steps = [(1, 3, 1.0, 2, False), (1, 2, 1.0, 2, False), (1, 0, 0.0, 9, False), (2, 1, None, 1, False), (2, 4, 5.0, None, True),
             (2, 5, 7.0, None, False)]
    df = spark.createDataFrame(steps, "state int, action int, reward double, next_state int, done boolean")
    got = [tuple(r) for r in decisions.solve_decisions(decisions.transition_model(df)).orderBy("state").collect()]
    assert got == [(1, 5.75, 2, 3, 3), (2, 5.0, 4, 1, 1)]
    assert decisions.solve_decisions(decisions.transition_model(df.limit(0))).isEmpty()


def test_first_visit_values(spark, small_dir):
    seen = {}
    steps = episodes.taxi_steps(spark, small_dir).toPandas().sort_values("step")
    for _, e in steps.groupby("episode_id"):
        if not (e.done | e.truncated).any():
            continue
        g, first = 0.0, {}
        for s, a, r in reversed(list(zip(e.state, e.action, e.reward.fillna(0.0)))):
            g = r + 0.95 * g
            first[s, a] = g
        for pair, value in first.items():
            seen.setdefault(pair, []).append(value)
    got = {(r.state, r.action): r for r in episodes.monte_carlo_values(spark, small_dir).collect()}
    assert set(got) == set(seen)
    for pair, g in seen.items():
        assert got[pair].n_episodes == len(g)
        assert np.allclose((got[pair].q, got[pair].lowest, got[pair].highest), (np.mean(g), min(g), max(g)))


def test_a_stopped_run_continues_as_an_unbroken_one(spark, tmp_path):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(60, 2)) * 3
    rows = [(i, "val" if i % 5 == 0 else "train", *map(float, v), int(v[0] > v[1])) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "id long, split string, a double, b double, y int")
    path = f"file://{tmp_path}/run"
    accumulation.train_logistic(df, "id", ["a", "b"], "y", path, epochs=3, stop_after=2)
    got = accumulation.train_logistic(df, "id", ["a", "b"], "y", path, epochs=3).orderBy("epoch").collect()
    w, design = np.zeros(3), np.column_stack([x, np.ones(60)])
    y, fit = np.array([r[4] for r in rows]), np.arange(60) % 5 > 0
    assert len(got) == 3
    for epoch, r in enumerate(got):
        batch = np.array([math.floor(16 * uniform(42, f"{epoch}:{i}")) for i in range(60)])
        for first in range(0, 16, 4):
            g = np.zeros(3)
            for b in range(first, first + 4):
                rows_ = fit & (batch == b)
                if rows_.any():
                    g += ((1 / (1 + np.exp(-design[rows_] @ w)) - y[rows_])[:, None] * design[rows_]).mean(0) / 4
            w = w - 0.1 * g / max(1, np.linalg.norm(g))
        p = 1 / (1 + np.exp(-design @ w))
        loss = -np.log(np.where(y == 1, p, 1 - p))
        assert r.n_updates == 4 * (epoch + 1) and np.allclose(r.weights, w)
        assert np.allclose((r.train_loss, r.val_loss, r.val_accuracy), (loss[fit].mean(), loss[~fit].mean(), ((p > 0.5) == y)[~fit].mean()))


def test_three_way_split(spark, small_dir):
    keys = table(small_dir, "house_sales").sale_no.tolist()
    order = sorted(keys, key=lambda k: (uniform(42, k), k))
    n_test = math.ceil(0.1 * len(keys))
    n_val = math.ceil(0.1 / (0.8 + 0.1) * (len(keys) - n_test))
    got = {r.sale_no: r.split for r in splits.three_way_house_split(spark, small_dir).collect()}
    assert got == {k: "test" if i < n_test else "val" if i < n_test + n_val else "train" for i, k in enumerate(order)}
    with pytest.raises(ValueError):
        sampling.three_way_split(spark.range(3), "id", 0.8, 0.1, 0.2)


def test_service_totals_cover_every_request(spark, small_dir):
    raw = table(small_dir, "score_requests").sort_values(["received_at", "client"])
    first = raw.drop_duplicates("request_id")
    got = scoring.scoring_service_metrics(spark, small_dir).toPandas()
    assert got.requests_total.sum() + got.retries_total.sum() == len(raw)
    expected = first.groupby([first.received_at.dt.date, "client"]).size()
    assert {(r.day, r.client): r.requests_total for r in got.itertuples()} == expected.to_dict()
    scored = scoring.batch_scoring(spark, small_dir).toPandas()
    assert got.errors_total.sum() == scored.error.notna().sum() and got.predictions_total.sum() == scored.error.isna().sum()
    assert math.isclose((got.class_1_share * got.predictions_total).sum(), scored.prediction.sum())


def test_stopping_report_matches_a_loop_over_epochs(spark, small_dir):
    rows = metrics(spark, small_dir).where("value is not null").toPandas().sort_values("epoch")
    expected = {}
    for (run, metric), g in rows[rows.metric.isin(["val_loss", "val_acc"])].groupby(["run_id", "metric"]):
        sign, values = (1 if metric == "val_loss" else -1), list(zip(g.epoch, g.value))
        (best_epoch, best), misses, stop = values[0], 0, None
        for epoch, v in values[1:]:
            if sign * v < sign * best:
                best_epoch, best, misses = epoch, v, 0
            else:
                misses += 1
                if misses == 10:
                    stop = epoch
                    break
        after = [v for e, v in values if stop is not None and e > stop]
        known = [sign * v for v in after if v == v]
        expected[run, metric] = (stop, best_epoch, repr(float(best)), len(after), sign * min(known) if known else None)
    got = runs.stopping_criteria_report(spark, small_dir).collect()
    assert {(r.run_id, r.metric): (r.stop_epoch, r.best_epoch, repr(r.best_value), r.n_after, r.best_after) for r in got} == expected
