"""Backtests, replays and held-out judgements, against plain calculations over the same rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd

from ferrule.operators.neighbours import nearest_earlier
from ferrule.plans import episodes, house, runs
from ferrule.plans.common import HOUSE_FEATURES, metrics


def uniform(seed, key) -> float:
    return (int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32


def test_pruned_sweep_matches_a_loop_over_rungs(spark, small_dir):
    rows = metrics(spark, small_dir).where("metric = 'val_loss'").toPandas().sort_values("epoch")
    racing = {run: [math.inf if v is None or v != v else v for v in g.value] for run, g in rows.groupby("run_id")}
    expected = []
    for rung in (1, 3, 9, 27, 81):
        ranked = sorted((min(v[:rung]), run) for run, v in racing.items() if len(v) >= rung)
        if not ranked:
            break
        kept = ranked[:-(-len(ranked) // 3)]
        missed = [x for _, run in ranked[len(kept):] for x in racing[run][rung:]]
        racing = {run: racing[run] for _, run in kept}
        values = kept[-1][0], min(missed, default=math.inf), min(min(v) for v in racing.values())
        expected.append((rung, len(ranked), len(kept), len(missed), *(None if v == math.inf else v for v in values)))
    got = runs.sweep_pruning_replay(spark, small_dir).collect()
    assert [(r.rung, r.n_runs, r.n_kept, r.epochs_saved, r.cutoff, r.best_missed, r.best_kept) for r in got] == expected
    assert len(expected) > 2


def test_backtest_fits_each_month_on_earlier_sales_only(spark, sf_dir):
    rows = pd.read_parquet(f"{sf_dir}/house_sales.parquet").dropna(subset=["house_age"])
    thousandths = (rows.transaction_date * 1000).round().astype(int)
    year, part = thousandths // 1000, thousandths % 1000
    days = np.where((year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0)), 366, 365)
    dates = pd.to_datetime(year.astype(str) + "-01-01") + pd.to_timedelta(part * days // 1000, unit="D")
    month = dates.dt.to_period("M").dt.to_timestamp().dt.date
    got = {r.month: r[1:] for r in house.price_model_backtest(spark, sf_dir).collect()}
    assert set(got) == set(month) - {month.min()}
    for when, values in got.items():
        train, test = rows[month < when], rows[month == when]
        low, high = train[HOUSE_FEATURES].min(), train[HOUSE_FEATURES].max()
        scale = (high - low).where(high > low, np.inf)
        x, x_test = (((r[HOUSE_FEATURES] - low) / scale).to_numpy() for r in (train, test))
        w = np.linalg.solve((x - x.mean(0)).T @ (x - x.mean(0)) + np.eye(5), (x - x.mean(0)).T @ train.unit_price)
        error = (x_test - x.mean(0)) @ w + train.unit_price.mean() - test.unit_price
        plain = train.unit_price.mean() - test.unit_price
        expected = (len(train), len(test), (error**2).mean()**0.5, error.abs().median(), error.mean(), (plain**2).mean()**0.5)
        assert np.allclose(values, expected, rtol=1e-6, atol=1e-6), when


def test_policies_are_judged_by_the_other_half_of_the_log(spark, small_dir):
    moves = episodes.episode_transitions(spark, small_dir).toPandas().astype(object)
    moves = moves.where(moves.notna(), None)
    teaches = moves.episode_id.map(lambda e: uniform(42, e) < 0.5).astype(bool)

    def used(rows):
        table = {}
        for r in rows.itertuples():
            if r.reward is not None and (r.done or r.next_state is not None):
                table.setdefault(r.state, {}).setdefault(r.action, []).append(r)
        return table

    def learn(table, on_policy):
        q = {(s, a): 0.0 for s in table for a in table[s]}
        for _ in range(10):
            def target(r):
                if r.next_state is None:
                    return r.reward
                if on_policy:
                    return r.reward + 0.95 * q.get((r.next_state, r.next_action), 0.0)
                return r.reward + 0.95 * max(q.get((r.next_state, a), 0.0) for a in range(6))
            q = {(s, a): v + 0.1 * (np.mean([target(r) for r in table[s][a]]) - v) for (s, a), v in q.items()}
        best = {s: max(q[s, a] for a in table[s]) for s in table}
        return {s: min(a for a in table[s] if q[s, a] >= best[s] - 1e-9) for s in table}

    taught, judging = used(moves[teaches]), used(moves[~teaches])
    starts = moves[~teaches & (moves.step == 0)].state
    got = {r.policy: r for r in episodes.offline_policy_evaluation(spark, small_dir).collect()}
    assert set(got) == {"logged", "q_learning", "sarsa"}
    for name, choice in (("logged", {}), ("q_learning", learn(taught, False)), ("sarsa", learn(taught, True))):
        stood = {s for s in judging if choice.get(s) in judging[s]}
        value = dict.fromkeys(judging, 0.0)
        for _ in range(600):
            value = {s: np.mean([np.mean([r.reward + (0 if r.done else 0.95 * value.get(r.next_state, 0.0)) for r in judging[s][choice[s]]])])
                     if s in stood else np.mean([r.reward + (0 if r.done else 0.95 * value.get(r.next_state, 0.0))
                                                 for rows in judging[s].values() for r in rows]) for s in judging}
        assert got[name].n_episodes == len(starts)
        assert math.isclose(got[name].value, np.mean([value.get(s, 0.0) for s in starts]), rel_tol=1e-6)
        assert math.isclose(got[name].covered, 1.0 if name == "logged" else len(stood) / len(judging))


def nearest_by_all_pairs(rows: pd.DataFrame, k: int = 5) -> dict:
    out = {}
    for r in rows.itertuples():
        c = rows[(rows.date < r.date) & rows.latitude.notna() & rows.longitude.notna()]
        lat, lon, here = np.radians(c.latitude), np.radians(c.longitude), np.radians([r.latitude, r.longitude])
        h = np.sin((lat - here[0]) / 2)**2 + np.cos(lat) * np.cos(here[0]) * np.sin((lon - here[1]) / 2)**2
        c = c.assign(m=(2 * 6371000 * np.arcsin(np.sqrt(np.minimum(h, 1)))).round()).dropna(subset="m")
        c = c.sort_values(["m", "date", "id"], ascending=[True, False, True]).head(k)
        out[r.id] = [(int(m), i) for m, i in zip(c.m, c.id)]
    return out


def test_comparable_sales_match_all_pairs(spark, sf_dir):
    rows = pd.read_parquet(f"{sf_dir}/house_sales.parquet")
    expected = nearest_by_all_pairs(rows.rename(columns={"sale_no": "id", "transaction_date": "date"}))
    price = dict(zip(rows.sale_no, rows.unit_price))
    got = house.comparable_sales(spark, sf_dir).collect()
    assert len(got) == len(rows)
    for r in got:
        near = expected[r.sale_no]
        assert r.comparables == [i for _, i in near] and r.unit_price == price[r.sale_no]
        assert r.furthest_m == (near[-1][0] if near else None)
        assert r.estimate is None if not near else math.isclose(r.estimate, np.median([price[i] for _, i in near]))


def test_nearest_rows_across_the_date_line_poles_and_shared_places(spark):
    rng = np.random.default_rng(5)
    places = [(0.0, 179.9999), (0.0, -179.9999), (89.9, 10.0), (89.9, -170.0), (-90.0, 0.0), (math.nan, 5.0)]
    places += [(52.5, 13.4)] * 3 + [(float(a), float(b)) for a, b in zip(rng.uniform(-80, 80, 20), rng.uniform(-180, 180, 20))]
    rows = [(i, float(rng.integers(0, 12)), *places[int(rng.integers(len(places)))], float(i)) for i in range(250)]
    rows.append((250, math.nan, 52.5, 13.4, 1.0))
    df = spark.createDataFrame(rows, "id long, date double, latitude double, longitude double, value double")
    expected = nearest_by_all_pairs(df.toPandas())
    got = {r.id: [(x.metres, x.id) for x in r.nearest] for r in nearest_earlier(df).collect()}
    assert got == expected
    assert nearest_earlier(df.limit(0)).count() == 0
