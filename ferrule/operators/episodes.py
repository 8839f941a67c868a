"""Learning from logged episodes: transitions, returns, losses and action values.

Windows are partitioned by episode (bounded by the environment's step limit),
never by agent, because one agent may log a large share of all rows. Ordering
an agent's episodes uses ``row_rank``, which splits a hot agent into buckets.
Tabular replay is sequential within an agent by definition; it streams sorted
rows through a partition and keeps only each agent's action-value table in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrule.functions.hashing import uniform
from ferrule.functions.ranking import row_rank

EPISODE = "episode_id"


def transitions(steps: DataFrame) -> DataFrame:
    """Each step with the state and action of the step one higher in its episode (null when absent)."""
    w = Window.partitionBy(EPISODE).orderBy("step")
    nxt_step = F.lead("step").over(w)
    adjacent = nxt_step == F.col("step") + 1
    return steps.select(
        "agent_id", EPISODE, "step", "state", "action", "reward",
        F.when(adjacent, F.lead("state").over(w)).alias("next_state"),
        F.when(adjacent, F.lead("action").over(w)).alias("next_action"),
        "done", "truncated")


def episode_summary(steps: DataFrame) -> DataFrame:
    """One row per episode: totals, how it ended, its start and its index among the agent's episodes."""
    per = steps.groupBy(EPISODE).agg(
        F.min("agent_id").alias("agent_id"), F.min("env").alias("env"),
        F.min("step_ts").alias("start_ts"), F.count(F.lit(1)).alias("n_steps"),
        F.count_if(F.col("reward").isNull()).alias("n_null_reward"),
        F.sum("reward").alias("total_reward"),
        F.max(F.col("done").cast("int")).alias("__done"), F.max(F.col("truncated").cast("int")).alias("__trunc"))
    per = per.withColumn("ended", F.when(F.col("__done") == 1, "done").when(F.col("__trunc") == 1, "truncated")
                         .otherwise("open")).drop("__done", "__trunc")
    ranked = row_rank(per, ["start_ts", EPISODE], ["agent_id"], name="__r")
    return ranked.withColumn("episode_index", F.col("__r") - 1).drop("__r").select(
        EPISODE, "agent_id", "env", "episode_index", "start_ts", "n_steps", "n_null_reward", "total_reward", "ended")


def _block_length(gamma: float) -> int:
    """Steps per block so that gamma ** block stays far above the smallest double."""
    if gamma <= 0.0 or gamma >= 1.0:
        return 1 << 30
    return max(1, int(100.0 / -math.log10(gamma)))


def discounted_returns(steps: DataFrame, gamma: float = 0.95) -> DataFrame:
    """G at each present step: its reward plus gamma times G at the next present step (null reward = 0).

    Within blocks of L steps the return is a reverse running sum of r·γ^offset
    divided by γ^offset, where L keeps γ^L ≥ 1e-100; a block's tail adds
    γ^(L - offset) times the next block's head value, taken from a small table of
    block heads. No power of γ underflows, however long the episode.
    """
    if not 0.0 <= gamma <= 1.0:
        raise ValueError("gamma must lie in [0, 1]")
    r = F.coalesce(F.col("reward"), F.lit(0.0))
    base = steps.select(EPISODE, "step", "reward", r.alias("__r"))
    if gamma == 0.0:
        return base.select(EPISODE, "step", "reward", F.col("__r").alias("g"))
    L = _block_length(gamma)
    w_pos = Window.partitionBy(EPISODE).orderBy("step")
    pos = base.withColumn("__k", F.row_number().over(w_pos) - 1)
    pos = pos.withColumn("__b", F.floor(F.col("__k") / F.lit(L))).withColumn("__o", F.col("__k") - F.col("__b") * L)
    w_rev = Window.partitionBy(EPISODE, "__b").orderBy(F.col("__k").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    g = F.lit(gamma)
    local = F.sum(F.col("__r") * F.pow(g, F.col("__o"))).over(w_rev) / F.pow(g, F.col("__o"))
    pos = pos.withColumn("__local", local)
    heads = pos.where(F.col("__o") == 0).select(EPISODE, "__b", F.col("__local").alias("__h"))
    wl = Window.partitionBy(EPISODE).orderBy("__b")
    gl = gamma ** L
    nxt = F.lit(0.0)
    for j in range(3, 0, -1):
        nxt = F.coalesce(F.lead("__h", j).over(wl), F.lit(0.0)) * F.lit(gl ** (j - 1)) + nxt
    heads = heads.select(EPISODE, "__b", nxt.alias("__next"))
    out = pos.join(heads, [EPISODE, "__b"])
    gval = F.col("__local") + F.pow(g, F.lit(L) - F.col("__o")) * F.col("__next")
    return out.select(EPISODE, "step", "reward", gval.alias("g"))


def normalized_returns(returns: DataFrame) -> DataFrame:
    """(G - mean)/sample std within each episode; null for one row or zero spread."""
    w = Window.partitionBy(EPISODE)
    sd = F.stddev_samp("g").over(w)
    norm = F.when(sd.isNull() | (sd == 0), F.lit(None).cast("double")).otherwise((F.col("g") - F.avg("g").over(w)) / sd)
    return returns.select(EPISODE, "step", "g", norm.alias("g_norm"))


def reinforce_losses(steps: DataFrame, normalized: DataFrame) -> DataFrame:
    """Per episode: Σ -ln(p)·ĝ and the literal Σ -p·ĝ, p the logged probability of the taken action."""
    p = F.coalesce(F.element_at(F.col("action_probs"), F.col("action") + 1), F.col("action_prob"))
    joined = steps.select("agent_id", EPISODE, "step", p.alias("p")).join(normalized, [EPISODE, "step"])
    used = F.col("p").isNotNull() & F.col("g_norm").isNotNull() & (F.col("p") > 0)
    return joined.groupBy(EPISODE).agg(
        F.min("agent_id").alias("agent_id"), F.count(F.lit(1)).alias("n_steps"),
        F.count_if(~F.coalesce(used, F.lit(False))).alias("n_skipped"),
        F.sum(F.when(used, -F.log(F.col("p")) * F.col("g_norm"))).alias("loss"),
        F.sum(F.when(used, -F.col("p") * F.col("g_norm"))).alias("loss_literal"))


# Tabular value learning ---------------------------------------------------------------

N_STATES = 500
N_ACTIONS = 6


def ordered_transitions(steps: DataFrame) -> DataFrame:
    """Transitions with the agent's episode order: (agent_id, episode_index, step, s, a, r, s', a', done)."""
    tr = transitions(steps)
    order = episode_summary(steps).select(EPISODE, "episode_index")
    return tr.join(order, EPISODE)


def update_table(q: list[list[float]], n: list[list[int]], steps: Iterable[tuple[int, int, float, int, int]],
                 method: str, lr: float, gamma: float) -> float:
    """Apply (state, action, reward, next state, next action) steps in order to ``q`` and the counts ``n``, in place.

    A next state or action of -1 is absent and worth 0. Returns the summed absolute errors. Plain lists are several
    times faster here than arrays, since each step reads only one row of six values.
    """
    total = 0.0
    for s, a, r, s2, a2 in steps:
        if s2 < 0:
            ahead = 0.0
        elif method == "q_learning":
            ahead = max(q[s2])
        else:
            ahead = q[s2][a2] if a2 >= 0 else 0.0
        error = r + gamma * ahead - q[s][a]
        q[s][a] += lr * error
        n[s][a] += 1
        total += abs(error)
    return total


def table_rows(agent: int, q, n) -> pd.DataFrame:
    """The updated entries of one agent's table: agent_id, state, action, q, n_updates."""
    q, n = np.asarray(q), np.asarray(n)
    state, action = np.nonzero(n)
    return pd.DataFrame({"agent_id": agent, "state": state.astype("int32"), "action": action.astype("int32"),
                         "q": q[state, action], "n_updates": n[state, action].astype("int64")})


def _replay_partition(batches: Iterator[pd.DataFrame], settings: list[tuple[str, float]], gamma: float,
                      n_states: int, n_actions: int, with_td: bool) -> Iterator[pd.DataFrame]:
    """Sequential TD replay over rows sorted by (agent, episode order, step) within a partition."""
    def finished(agent, tables, counts, td):
        for (method, lr), q, n, errors in zip(settings, tables, counts, td):
            if with_td:
                seen = np.asarray(n).sum(axis=1) > 0
                yield pd.DataFrame({"method": [method], "lr": [lr], "agent_id": [agent], "n_updates": [int(np.sum(n))],
                                    "sum_abs_td": [errors], "sum_greedy": [float(np.asarray(q)[seen].max(axis=1).sum())],
                                    "n_states": [int(seen.sum())]})
            else:
                yield table_rows(agent, q, n)

    current = None
    tables, counts, td = [], [], []
    for pdf in batches:
        for agent, rows in pdf.groupby("agent_id", sort=False):
            if agent != current:
                if current is not None:
                    yield from finished(current, tables, counts, td)
                current, td = agent, [0.0] * len(settings)
                tables = [[[0.0] * n_actions for _ in range(n_states)] for _ in settings]
                counts = [[[0] * n_actions for _ in range(n_states)] for _ in settings]
            steps = [rows[c].tolist() for c in ("state", "action", "reward", "next_state", "next_action")]
            for i, (method, lr) in enumerate(settings):
                td[i] += update_table(tables[i], counts[i], zip(*steps), method, lr, gamma)
    if current is not None:
        yield from finished(current, tables, counts, td)


def replay(ordered: DataFrame, settings: Sequence[tuple[str, float]], gamma: float = 0.95,
           with_td: bool = False) -> DataFrame:
    """Replay each agent's transitions in order for every (method, lr) setting in one pass.

    Rows are hash-partitioned by agent and sorted (agent, episode_index, step); each
    partition streams through its Arrow batches, so memory holds one agent's
    tables, not its rows. One agent's replay is inherently sequential. Steps without a reward
    or an action, and last steps that are not done, update nothing and are left out before the shuffle.
    """
    settings = list(settings)
    parts = int(ordered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    usable = ordered.where("agent_id is not null and reward is not null and action is not null "
                           "and (next_state is not null or done)")
    rows = usable.select("agent_id", "episode_index", "step", "state", "action", F.col("reward").cast("double").alias("reward"),
                         *[F.coalesce(c, F.lit(-1)).alias(c) for c in ("next_state", "next_action")])
    sorted_rows = rows.repartition(parts, "agent_id").sortWithinPartitions("agent_id", "episode_index", "step")
    if with_td:
        schema = ("method string, lr double, agent_id bigint, n_updates bigint, sum_abs_td double, "
                  "sum_greedy double, n_states bigint")
    else:
        schema = "agent_id bigint, state int, action int, q double, n_updates bigint"

    def fn(batches):
        return _replay_partition(batches, settings, gamma, N_STATES, N_ACTIONS, with_td)

    return sorted_rows.mapInPandas(fn, schema)


def greedy_policy(qtable: DataFrame, group: Sequence[str] = ("agent_id",), n_actions: int = N_ACTIONS) -> DataFrame:
    """Per group and state: the action with the largest q (missing actions count 0), lowest action on ties."""
    group = list(group)
    by_state = qtable.groupBy(*group, "state").agg(F.map_from_entries(F.collect_list(F.struct("action", "q"))).alias("m"))
    qs = F.transform(F.sequence(F.lit(0), F.lit(n_actions - 1)), lambda a: F.coalesce(F.element_at(F.col("m"), a), F.lit(0.0)))
    with_q = by_state.select(*group, "state", qs.alias("qs"))
    best = F.array_max("qs")
    return with_q.select(*group, "state", (F.array_position("qs", best) - 1).cast("int").alias("action"),
                         best.alias("q"))


def batch_q_iteration(tr: DataFrame, target: str = "max", gamma: float = 0.95, lr: float = 0.1, sweeps: int = 10,
                      n_actions: int = N_ACTIONS, checkpoint_every: int = 3) -> DataFrame:
    """Synchronous sweeps: Q ← Q + lr·(mean TD target − Q) over all pooled transitions.

    Transitions are aggregated once to (s, a) and (s, a, s'[, a']) counts; each
    sweep joins those with the previous sweep's values, so the work per sweep is
    bounded by the state-action space, not by the log.
    """
    used = tr.where(F.col("reward").isNotNull() & (F.col("next_state").isNotNull() | F.col("done")))
    has_next = F.col("next_state").isNotNull()
    base = used.groupBy("state", "action").agg(F.count(F.lit(1)).alias("n_transitions"),
                                                F.sum("reward").alias("sum_r")).persist()
    nxt_keys = ["state", "action", "next_state"] + (["next_action"] if target == "sarsa" else [])
    nxt = used.where(has_next).groupBy(*nxt_keys).agg(F.count(F.lit(1)).alias("c")).persist()
    q = base.select("state", "action", F.lit(0.0).alias("q"))
    prev = None
    for sweep in range(1, sweeps + 1):
        if target == "max":
            v = q.groupBy("state").agg(F.max("q").alias("vmax"), F.count(F.lit(1)).alias("na"))
            v = v.select(F.col("state").alias("next_state"),
                         F.when(F.col("na") < n_actions, F.greatest(F.col("vmax"), F.lit(0.0))).otherwise(F.col("vmax"))
                         .alias("v"))
            boot = nxt.join(v, "next_state", "left")
        else:
            v = q.select(F.col("state").alias("next_state"), F.col("action").alias("next_action"), F.col("q").alias("v"))
            boot = nxt.join(v, ["next_state", "next_action"], "left")
        sums = boot.groupBy("state", "action").agg(F.sum(F.col("c") * F.coalesce(F.col("v"), F.lit(0.0))).alias("sb"))
        step = base.join(sums, ["state", "action"], "left").join(q, ["state", "action"])
        mean_target = (F.col("sum_r") + F.lit(gamma) * F.coalesce(F.col("sb"), F.lit(0.0))) / F.col("n_transitions")
        nxt_q = step.select("state", "action", (F.col("q") + F.lit(lr) * (mean_target - F.col("q"))).alias("q"))
        # The table is bounded by the state-action space: materialise it so each sweep is one small job.
        nxt_q = nxt_q.checkpoint(eager=True) if sweep % checkpoint_every == 0 else nxt_q.persist()
        nxt_q.count()
        if prev is not None:
            prev.unpersist()
        prev = q = nxt_q
    return q.join(base.select("state", "action", "n_transitions"), ["state", "action"]).select(
        F.col("state").cast("int"), F.col("action").cast("int"), "q", "n_transitions")


def epsilon_greedy(steps: DataFrame, episodes: DataFrame, policy: DataFrame, e: float = 1.0, decay: float = 0.99,
                   n_actions: int = N_ACTIONS) -> DataFrame:
    """Per step: ε = e·decay^ceil(index/10); explore with a repeatable draw when u(1, 'episode:step') ≤ ε."""
    key = F.concat_ws(":", F.col(EPISODE).cast("string"), F.col("step").cast("string"))
    eps = F.lit(e) * F.pow(F.lit(decay), F.ceil(F.col("episode_index") / F.lit(10)))
    joined = steps.select(EPISODE, "step", "agent_id", "state").join(
        episodes.select(EPISODE, "episode_index"), EPISODE).join(
        policy.select("agent_id", "state", F.col("action").alias("greedy")), ["agent_id", "state"], "left")
    explored = uniform(1, key) <= eps
    action = F.when(explored, F.floor(F.lit(float(n_actions)) * uniform(2, key))).otherwise(
        F.coalesce(F.col("greedy"), F.lit(0)))
    return joined.select(EPISODE, "step", "agent_id", "state", eps.alias("epsilon"), explored.alias("explored"),
                         action.cast("int").alias("assigned_action"))


def episode_policy(steps: DataFrame) -> DataFrame:
    """Each episode's logging policy: its most frequent cleaned value, ties to the smallest."""
    counts = steps.groupBy(EPISODE, "policy").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(EPISODE).agg(F.min_by("policy", F.struct(-F.col("n"), F.col("policy"))).alias("policy"))


def policy_report(episodes: DataFrame, policies: DataFrame) -> DataFrame:
    j = episodes.join(policies, EPISODE)
    return j.groupBy("env", "policy").agg(
        F.count(F.lit(1)).alias("n_episodes"), F.sum("total_reward").alias("total_reward"),
        F.avg("total_reward").alias("mean_reward"), F.avg("n_steps").alias("mean_steps"),
        F.avg((F.col("ended") == "done").cast("double")).alias("done_share"))


def learning_curve(episodes: DataFrame, block: int = 10) -> DataFrame:
    b = F.floor(F.col("episode_index") / F.lit(block)).cast("long")
    return episodes.groupBy("agent_id", b.alias("block")).agg(
        F.count(F.lit(1)).alias("n_episodes"), F.avg("total_reward").alias("mean_reward"),
        F.min("total_reward").alias("min_reward"), F.max("total_reward").alias("max_reward"))


