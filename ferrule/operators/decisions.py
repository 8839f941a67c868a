"""Values of states and actions from whole logs: an estimated decision process, and first-visit averages."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrule.operators.episodes import EPISODE
from ferrule.session import cut_lineage

TIE = 1e-9


def transition_model(transitions: DataFrame) -> DataFrame:
    """Used rows, mean reward and the shares that lead to each next state, per state and action.

    A row is used if its reward is known and it is done or has a next state; a done step leads nowhere.
    """
    used = transitions.where(F.col("reward").isNotNull() & (F.col("done") | F.col("next_state").isNotNull()))
    leads_to = F.when(~F.col("done"), F.col("next_state")).alias("next_state")
    counts = used.groupBy("state", "action", leads_to).agg(F.count(F.lit(1)).alias("n"), F.sum("reward").alias("reward"))
    n = F.sum("n")
    return counts.groupBy("state", "action").agg(
        n.alias("n"), (F.sum("reward") / n).alias("reward"),
        F.collect_list(F.when(F.col("next_state").isNotNull(), F.struct("next_state", "n"))).alias("next"))


def solve_decisions(model: DataFrame, gamma: float = 0.95) -> DataFrame:
    """Value and best action of every state of a ``transition_model``, by policy iteration.

    Spark reduces the log to the model, which is bounded by the environment's states and actions; the
    driver then solves one linear system of that size for every policy tried. States outside the model are worth 0.
    Of actions within TIE of the best, the lowest is chosen.
    """
    rows = model.orderBy("state", "action").collect()
    schema = "state int, value double, action int, n_actions int, n_transitions long"
    if not rows:
        return model.sparkSession.createDataFrame([], schema)
    states, at, n_actions = np.unique([r["state"] for r in rows], return_inverse=True, return_counts=True)
    index, reward = {s: i for i, s in enumerate(states.tolist())}, np.array([r["reward"] for r in rows])
    leads = np.array([(i, index[t["next_state"]], t["n"] / r["n"]) for i, r in enumerate(rows) for t in r["next"]
                      if t["next_state"] in index]).reshape(-1, 3)
    source, target, share = leads[:, 0].astype(int), leads[:, 1].astype(int), leads[:, 2]
    first = np.searchsorted(at, np.arange(len(states)))
    chosen = first.copy()
    while True:
        followed = np.isin(source, chosen)
        system = np.eye(len(states))
        np.subtract.at(system, (at[source[followed]], target[followed]), gamma * share[followed])
        value = np.linalg.solve(system, reward[chosen])
        worth = reward + gamma * np.bincount(source, share * value[target], len(rows))
        best = np.maximum.reduceat(worth, first)
        better = best > worth[chosen] + TIE / 100
        if not better.any():
            break
        top = np.flatnonzero(worth == best[at])
        chosen[better] = top[np.searchsorted(at[top], np.flatnonzero(better))]
    near = np.flatnonzero(worth >= best[at] - TIE)
    lowest = near[np.searchsorted(at[near], np.arange(len(states)))]
    totals = np.bincount(at, [r["n"] for r in rows]).astype(int)
    return model.sparkSession.createDataFrame(
        [(int(s), float(v), int(rows[i]["action"]), int(k), int(n))
         for s, v, i, k, n in zip(states, value, lowest, n_actions, totals)], schema)


def first_visit_values(steps: DataFrame, returns: DataFrame) -> DataFrame:
    """Mean, least and greatest return after the first time an episode takes an action in a state.

    Only episodes that ended count, as an open one has no final return. ``returns`` holds g per episode and step.
    """
    ended = steps.groupBy(EPISODE).agg(F.max(F.col("done") | F.col("truncated")).alias("ended")).where("ended").select(EPISODE)
    visits = steps.select(EPISODE, "step", "state", "action").join(returns.select(EPISODE, "step", "g"), [EPISODE, "step"])
    firsts = visits.join(ended, EPISODE, "left_semi").groupBy(EPISODE, "state", "action").agg(F.min_by("g", "step").alias("g"))
    return firsts.groupBy("state", "action").agg(F.count(F.lit(1)).alias("n_episodes"), F.avg("g").alias("q"),
                                                 F.min("g").alias("lowest"), F.max("g").alias("highest"))


def greedy_choices(qtable: DataFrame) -> DataFrame:
    """Per state the lowest action whose q is within TIE of the largest; actions without a q are no choice."""
    states = qtable.groupBy("state").agg(F.max("q").alias("best"), F.collect_list(F.struct("action", "q")).alias("known"))
    near = F.filter("known", lambda a: a["q"] >= F.col("best") - TIE)
    return states.select("state", F.array_min(F.transform(near, lambda a: a["action"])).alias("action"))


def policy_values(model: DataFrame, policy: DataFrame, gamma: float = 0.95) -> DataFrame:
    """Value of every state of a ``transition_model`` when each action is taken with its ``share`` in ``policy``.

    The model is bounded by the environment's states and actions; the driver solves one linear system of that size.
    """
    rows = model.join(policy, ["state", "action"]).select("state", "share", "reward", "n", "next").collect()
    index = {s: i for i, s in enumerate(sorted({r["state"] for r in rows}))}
    system, reward = np.eye(len(index)), np.zeros(len(index))
    for r in rows:
        at = index[r["state"]]
        reward[at] += r["share"] * r["reward"]
        for t in r["next"]:
            if t["next_state"] in index:
                system[at, index[t["next_state"]]] -= gamma * r["share"] * t["n"] / r["n"]
    values = np.linalg.solve(system, reward).tolist() if rows else []
    return model.sparkSession.createDataFrame(list(zip(index, values)), "state int, value double")


def compare_policies(transitions: DataFrame, choices: Mapping[str, DataFrame], gamma: float = 0.95) -> DataFrame:
    """What each policy would earn from the first states of the logged episodes, beside the logged behaviour.

    ``choices`` maps a name to one action per state. Where the log never shows a state's choice, the logged mix of
    actions takes its place; ``covered`` is the share of states whose choice stood.
    """
    model = cut_lineage(transition_model(transitions))
    logged = model.select("state", "action", (F.col("n") / F.sum("n").over(Window.partitionBy("state"))).alias("share"))
    starts = transitions.where(F.col("step") == 0).groupBy("state").agg(F.count(F.lit(1)).alias("episodes")).persist()
    n_states = F.lit(model.select("state").distinct().count())
    reports = []
    for name, chosen in {"logged": None, **choices}.items():
        policy, covered = logged, F.lit(1.0)
        if chosen is not None:
            stood = cut_lineage(model.select("state", "action").join(chosen, ["state", "action"]).withColumn("share", F.lit(1.0)))
            policy = stood.unionByName(logged.join(stood, "state", "left_anti"))
            covered = F.try_divide(F.lit(stood.count()), n_states)
        worth = starts.join(policy_values(model, policy, gamma), "state", "left")
        earned = F.sum(F.col("episodes") * F.coalesce("value", F.lit(0.0)))
        reports.append(worth.agg(F.lit(name).alias("policy"), F.coalesce(F.sum("episodes"), F.lit(0)).alias("n_episodes"),
                                 F.try_divide(earned, F.sum("episodes")).alias("value"), covered.alias("covered")))
    return reduce(DataFrame.unionByName, reports)
