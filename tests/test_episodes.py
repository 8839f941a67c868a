"""Episode jobs: DuckDB statements, a brute-force replay and long-episode returns."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ferrule.operators import episodes as ep
from ferrule.plans import episodes as pe
from tests.conftest import assert_same_rows, rows_of

CASES = [
    (pe.episode_transitions, pe.TRANSITIONS_SQL),
    (pe.episode_rewards, pe.EPISODE_REWARDS_SQL),
    (pe.discounted_returns, pe.DISCOUNTED_RETURNS_SQL),
    (pe.normalized_returns, pe.NORMALIZED_RETURNS_SQL),
    (pe.reinforce_loss, pe.REINFORCE_LOSS_SQL),
    (pe.policy_reward_report, pe.POLICY_REWARD_REPORT_SQL),
    (pe.learning_curve_blocks, pe.LEARNING_CURVE_SQL),
    (pe.state_visit_counts, pe.STATE_VISIT_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf_dir, job, sql):
    assert_same_rows(rows_of(job(spark, sf_dir)), duck.execute(sql).fetchall())


def _brute_replay(duck, method, lr=0.1, gamma=0.95):
    tr = duck.execute(pe.TRANSITIONS_SQL).df()
    order = duck.execute(pe.EPISODE_REWARDS_SQL).df()[["episode_id", "episode_index"]]
    tr = tr.merge(order, on="episode_id").sort_values(["agent_id", "episode_index", "step"])
    out = {}
    for agent, rows in tr.groupby("agent_id", sort=False):
        q = np.zeros((500, 6))
        n = np.zeros((500, 6), dtype=int)
        for r in rows.itertuples():
            if pd.isna(r.reward):
                continue
            if not pd.isna(r.next_state):
                b = q[int(r.next_state)].max() if method == "q_learning" else q[int(r.next_state), int(r.next_action)]
            elif r.done:
                b = 0.0
            else:
                continue
            q[r.state, r.action] += lr * (r.reward + gamma * b - q[r.state, r.action])
            n[r.state, r.action] += 1
        for s, a in zip(*np.nonzero(n)):
            out[(agent, s, a)] = (q[s, a], n[s, a])
    return out


@pytest.mark.parametrize("method,job", [("q_learning", pe.q_learning_replay), ("sarsa", pe.sarsa_replay)])
def test_replay_matches_brute_force(spark, duck, sf_dir, method, job):
    want = _brute_replay(duck, method)
    got = {(r.agent_id, r.state, r.action): (r.q, r.n_updates) for r in job(spark, sf_dir).collect()}
    assert set(got) == set(want)
    for k, (q, n) in want.items():
        assert got[k][1] == n and np.isclose(got[k][0], q, atol=1e-9)


def test_batch_q_iteration_matches_numpy(spark, duck, sf_dir):
    tr = duck.execute(pe.TRANSITIONS_SQL).df()
    tr = tr[tr.reward.notna() & (tr.next_state.notna() | tr.done)]
    keys = sorted(set(zip(tr.state, tr.action)))
    q = {k: 0.0 for k in keys}
    for _ in range(10):
        v = np.zeros(500)
        table = np.zeros((500, 6))
        for (s, a), val in q.items():
            table[s, a] = val
        v = table.max(axis=1)
        new = {}
        for (s, a), grp in tr.groupby(["state", "action"]):
            boot = np.where(grp.next_state.notna(), v[grp.next_state.fillna(0).astype(int)], 0.0)
            new[(s, a)] = q[(s, a)] + 0.1 * ((grp.reward + 0.95 * boot).mean() - q[(s, a)])
        q = new
    got = {(r.state, r.action): r.q for r in pe.batch_q_iteration(spark, sf_dir).collect()}
    assert set(got) == set(q)
    for k in q:
        assert np.isclose(got[k], q[k], atol=1e-9)


def test_returns_for_long_episodes(spark):
    n = 20000
    rows = [(1, i, 1.0 if i % 7 else -2.0) for i in range(n)] + [(2, 0, 5.0)]
    df = spark.createDataFrame(rows, "episode_id long, step int, reward double")
    for gamma in (0.95, 0.5, 1.0, 0.0):
        got = ep.discounted_returns(df, gamma).where(F.col("episode_id") == 1).orderBy("step").toPandas()
        g = np.zeros(n)
        acc = 0.0
        for i in range(n - 1, -1, -1):
            acc = rows[i][2] + gamma * acc
            g[i] = acc
        np.testing.assert_allclose(got.g.to_numpy(), g, rtol=1e-9)
    single = ep.discounted_returns(df, 0.9).where(F.col("episode_id") == 2).first()
    assert single.g == 5.0


def test_transitions_ignore_arrival_order(spark, sf_dir):
    s = pe.taxi_steps(spark, sf_dir)
    a = ep.transitions(s.repartition(1))
    b = ep.transitions(s.repartition(5, "step"))
    assert sorted(rows_of(a)) == sorted(rows_of(b))


def test_greedy_policy_ties_and_missing_actions(spark):
    q = spark.createDataFrame([(1, 0, 2, 1.0), (1, 0, 4, 1.0), (1, 1, 0, -1.0)],
                              "agent_id long, state int, action int, q double")
    got = {(r.agent_id, r.state): (r.action, r.q) for r in ep.greedy_policy(q).collect()}
    assert got == {(1, 0): (2, 1.0), (1, 1): (1, 0.0)}


def test_episode_index_and_replay_do_not_depend_on_partitioning(spark, sf_dir):
    s = pe.taxi_steps(spark, sf_dir)
    one, seven = s.repartition(1), s.repartition(7, "step")
    a = ep.episode_summary(one).select("episode_id", "episode_index")
    b = ep.episode_summary(seven).select("episode_id", "episode_index")
    assert sorted(rows_of(a)) == sorted(rows_of(b))
    qa = ep.replay(ep.ordered_transitions(one), [("q_learning", 0.1)])
    qb = ep.replay(ep.ordered_transitions(seven), [("q_learning", 0.1)])
    assert sorted(rows_of(qa)) == sorted(rows_of(qb))
