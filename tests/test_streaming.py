"""Streams of many small batches: late and repeated rows, restarts, and state that stays small."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest

from ferrule.session import fresh_path
from ferrule.streaming.scoring import read_scored, start_request_scoring

STEPS = ("agent_id long, episode_id long, step int, env string, policy string, state int, obs array<float>, action int, "
         "reward double, done boolean, truncated boolean, step_ts timestamp, logged_at timestamp")
BEGIN = datetime(2026, 1, 1)


def step(episode, number, hours, late=0.0, done=False, reward=1.0, agent=1):
    made = BEGIN + timedelta(hours=hours, seconds=number)
    return (agent, episode, number, "taxi", "eps_greedy", (episode + number) % 5, None, number % 2, reward, done, False, made,
            made + timedelta(hours=late))


def feed(spark, schema, batches, start):
    """Add one file at a time and restart the query for each, so that every file is a batch of its own."""
    live = fresh_path(spark, "live")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(live)
        start(spark.readStream.schema(schema).parquet(live)).awaitTermination()


def replayed(episodes, gamma=0.95, lr=0.1):
    """Q-learning over whole episodes, each a list of (state, action, reward), the last step being final."""
    q, n = np.zeros((5, 6)), np.zeros((5, 6), int)
    for steps in episodes:
        for i, (s, a, r) in enumerate(steps):
            ahead = q[steps[i + 1][0]].max() if i + 1 < len(steps) else 0.0
            q[s, a] += lr * (r + gamma * ahead - q[s, a])
            n[s, a] += 1
    return {(int(s), int(a)): (round(q[s, a], 9), int(n[s, a])) for s, a in zip(*np.nonzero(n))}


@pytest.fixture
def log():
    """Six episodes of three steps, one every 30 hours; the middle step of the second is logged 70 hours late."""
    rows = [step(e, i, 30 * e, late=70 if (e, i) == (1, 1) else 0, done=i == 2) for e in range(6) for i in range(3)]
    return sorted(rows, key=lambda r: r[-1])


def test_a_retry_in_a_later_batch_is_not_answered_again(spark):
    schema = "request_id long, received_at timestamp, client string, payload string"

    def ask(number, seconds):
        return number, BEGIN + timedelta(seconds=seconds), "app", '{"features": [1.0, 2.0]}'

    table, checkpoint = fresh_path(spark, "answers"), fresh_path(spark, "answers_state")
    layers = [(np.eye(2), np.zeros(2))]
    batches = [[ask(1, 0), ask(2, 10)], [ask(3, 30)], [ask(1, 100), ask(4, 110)], [ask(5, 900)]]
    feed(spark, schema, batches, lambda s: start_request_scoring(s, table, checkpoint, layers, "v"))
    got = read_scored(spark, table)
    assert sorted((r.request_id, r.received_at) for r in got.collect()) == [
        (n, BEGIN + timedelta(seconds=t)) for n, t in [(1, 0), (2, 10), (3, 30), (4, 110), (5, 900)]]
    assert spark.read.parquet(f"{table}_answered/batch_id=3").count() == 1
