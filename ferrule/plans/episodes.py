"""Jobs over the logged agent steps: learning curves, returns, losses and action values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions.hashing import uniform
from ferrule.operators import decisions
from ferrule.operators import episodes as ep
from ferrule.plans.common import steps

GOOD_STEPS_SQL = """
SELECT agent_id, episode_id, step, env, lower(trim(policy)) AS policy, state, obs, action, action_prob, action_probs,
       reward, done, truncated, step_ts, logged_at
FROM (SELECT DISTINCT * FROM episode_steps)
WHERE (env = 'taxi' AND state IS NOT NULL AND state BETWEEN 0 AND 499 AND action BETWEEN 0 AND 5)
   OR (env = 'cartpole' AND obs IS NOT NULL AND len(obs) = 4 AND action BETWEEN 0 AND 1)
"""

TRANSITIONS_SQL = f"""
WITH s AS (SELECT * FROM ({GOOD_STEPS_SQL}) WHERE env = 'taxi')
SELECT a.agent_id, a.episode_id, a.step, a.state, a.action, a.reward, b.state AS next_state, b.action AS next_action,
       a.done, a.truncated
FROM s a LEFT JOIN s b ON a.episode_id = b.episode_id AND b.step = a.step + 1
"""

EPISODE_REWARDS_SQL = f"""
WITH e AS (
  SELECT episode_id, min(agent_id) AS agent_id, min(env) AS env, min(step_ts) AS start_ts, count(*) AS n_steps,
         count(*) - count(reward) AS n_null_reward, sum(reward) AS total_reward,
         CASE WHEN bool_or(done) THEN 'done' WHEN bool_or(truncated) THEN 'truncated' ELSE 'open' END AS ended
  FROM ({GOOD_STEPS_SQL}) GROUP BY episode_id)
SELECT episode_id, agent_id, env,
       row_number() OVER (PARTITION BY agent_id ORDER BY start_ts, episode_id) - 1 AS episode_index,
       start_ts, n_steps, n_null_reward, total_reward, ended
FROM e
"""

DISCOUNTED_RETURNS_SQL = f"""
WITH s AS (SELECT episode_id, step, reward, coalesce(reward, 0.0) AS r,
                  row_number() OVER (PARTITION BY episode_id ORDER BY step) - 1 AS k FROM ({GOOD_STEPS_SQL}))
SELECT episode_id, step, reward,
       sum(r * pow(0.95, k)) OVER (PARTITION BY episode_id ORDER BY k DESC ROWS UNBOUNDED PRECEDING) / pow(0.95, k) AS g
FROM s
"""

NORMALIZED_RETURNS_SQL = f"""
WITH g AS ({DISCOUNTED_RETURNS_SQL})
SELECT episode_id, step, g,
       CASE WHEN stddev_samp(g) OVER w IS NULL OR stddev_samp(g) OVER w = 0 THEN NULL
            ELSE (g - avg(g) OVER w) / stddev_samp(g) OVER w END AS g_norm
FROM g WINDOW w AS (PARTITION BY episode_id)
"""

REINFORCE_LOSS_SQL = f"""
WITH s AS (SELECT * FROM ({GOOD_STEPS_SQL}) WHERE env = 'cartpole'),
n AS ({NORMALIZED_RETURNS_SQL}),
j AS (SELECT s.agent_id, s.episode_id, coalesce(s.action_probs[s.action + 1], s.action_prob) AS p, n.g_norm
      FROM s JOIN n USING (episode_id, step))
SELECT episode_id, min(agent_id) AS agent_id, count(*) AS n_steps,
       count(*) FILTER (WHERE NOT (p IS NOT NULL AND g_norm IS NOT NULL AND p > 0)) AS n_skipped,
       sum(CASE WHEN p IS NOT NULL AND g_norm IS NOT NULL AND p > 0 THEN -ln(p) * g_norm END) AS loss,
       sum(CASE WHEN p IS NOT NULL AND g_norm IS NOT NULL AND p > 0 THEN -p * g_norm END) AS loss_literal
FROM j GROUP BY episode_id
"""

POLICY_REWARD_REPORT_SQL = f"""
WITH e AS ({EPISODE_REWARDS_SQL}),
pc AS (SELECT episode_id, policy, count(*) AS n FROM ({GOOD_STEPS_SQL}) GROUP BY episode_id, policy),
p AS (SELECT episode_id, policy FROM (
        SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY n DESC, policy) AS rn FROM pc) WHERE rn = 1)
SELECT env, policy, count(*) AS n_episodes, sum(total_reward) AS total_reward, avg(total_reward) AS mean_reward,
       avg(n_steps) AS mean_steps, avg(CASE WHEN ended = 'done' THEN 1.0 ELSE 0.0 END) AS done_share
FROM e JOIN p USING (episode_id) GROUP BY env, policy
"""

LEARNING_CURVE_SQL = f"""
SELECT agent_id, CAST(floor(episode_index / 10) AS BIGINT) AS block, count(*) AS n_episodes,
       avg(total_reward) AS mean_reward, min(total_reward) AS min_reward, max(total_reward) AS max_reward
FROM ({EPISODE_REWARDS_SQL}) GROUP BY 1, 2
"""


def taxi_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps(spark, data_dir).where(F.col("env") == "taxi")


def cartpole_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps(spark, data_dir).where(F.col("env") == "cartpole")


def episode_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ep.transitions(taxi_steps(spark, data_dir))


def episode_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    return ep.episode_summary(steps(spark, data_dir))


def discounted_returns(spark: SparkSession, data_dir: str, gamma: float = 0.95) -> DataFrame:
    return ep.discounted_returns(steps(spark, data_dir), gamma)


def normalized_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ep.normalized_returns(ep.discounted_returns(steps(spark, data_dir), 0.95))


def reinforce_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    cart = cartpole_steps(spark, data_dir)
    norm = ep.normalized_returns(ep.discounted_returns(cart, 0.95))
    return ep.reinforce_losses(cart, norm)


def q_learning_replay(spark: SparkSession, data_dir: str, gamma: float = 0.95, lr: float = 0.1) -> DataFrame:
    return ep.replay(ep.ordered_transitions(taxi_steps(spark, data_dir)), [("q_learning", lr)], gamma)


def sarsa_replay(spark: SparkSession, data_dir: str, gamma: float = 0.95, lr: float = 0.1) -> DataFrame:
    return ep.replay(ep.ordered_transitions(taxi_steps(spark, data_dir)), [("sarsa", lr)], gamma)


def batch_q_iteration(spark: SparkSession, data_dir: str, target: str = "max") -> DataFrame:
    return ep.batch_q_iteration(ep.transitions(taxi_steps(spark, data_dir)), target)


def greedy_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ep.greedy_policy(q_learning_replay(spark, data_dir))


def epsilon_greedy_assign(spark: SparkSession, data_dir: str, e: float = 1.0, decay: float = 0.99) -> DataFrame:
    taxi = taxi_steps(spark, data_dir)
    policy = ep.greedy_policy(ep.replay(ep.ordered_transitions(taxi), [("q_learning", 0.1)]))
    return ep.epsilon_greedy(taxi, ep.episode_summary(steps(spark, data_dir)), policy, e, decay)


def policy_reward_report(spark: SparkSession, data_dir: str) -> DataFrame:
    s = steps(spark, data_dir)
    return ep.policy_report(ep.episode_summary(s), ep.episode_policy(s))


def learning_curve_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ep.learning_curve(ep.episode_summary(steps(spark, data_dir)))


TD_SWEEP_SETTINGS = [("q_learning", 0.1), ("q_learning", 0.2), ("q_learning", 0.5), ("q_learning", 1.0),
                     ("sarsa", 0.1), ("sarsa", 0.2), ("sarsa", 0.5)]


def td_learning_rate_sweep(spark: SparkSession, data_dir: str, gamma: float = 0.95) -> DataFrame:
    """All seven replays in one pass over the sorted log; TD error and greedy value per setting."""
    per_agent = ep.replay(ep.ordered_transitions(taxi_steps(spark, data_dir)), TD_SWEEP_SETTINGS, gamma, with_td=True)
    return per_agent.groupBy("method", "lr").agg(
        F.sum("n_updates").alias("n_updates"),
        (F.sum("sum_abs_td") / F.sum("n_updates")).alias("mean_abs_td"),
        (F.sum("sum_greedy") / F.sum("n_states")).alias("greedy_value"))


STATE_VISIT_COUNTS_SQL = f"""
WITH s AS (SELECT * FROM ({GOOD_STEPS_SQL}) WHERE env = 'taxi'),
v AS (SELECT agent_id, state, count(*) AS visits, count(DISTINCT action) AS n_actions,
             count(DISTINCT episode_id) AS n_episodes FROM s GROUP BY agent_id, state)
SELECT agent_id, state, visits, n_actions, n_episodes, visits / sum(visits) OVER (PARTITION BY agent_id) AS share
FROM v
"""


def state_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per agent and taxi state: steps, distinct actions tried, episodes, and share of the agent's steps.

    Shows how heavy-tailed exploration is and which states a learned table saw too
    rarely to trust. The share window runs over the aggregated (agent, state) table,
    at most 500 rows per agent.
    """
    from pyspark.sql import Window
    v = taxi_steps(spark, data_dir).groupBy("agent_id", "state").agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("action").alias("n_actions"),
        F.countDistinct("episode_id").alias("n_episodes"))
    return v.withColumn("share", F.col("visits") / F.sum("visits").over(Window.partitionBy("agent_id")))


def taxi_mdp_solution(spark: SparkSession, data_dir: str, gamma: float = 0.95) -> DataFrame:
    """Best value and action of every taxi state, from the decision process that the whole log shows."""
    return decisions.solve_decisions(decisions.transition_model(episode_transitions(spark, data_dir)), gamma)


def monte_carlo_values(spark: SparkSession, data_dir: str, gamma: float = 0.95) -> DataFrame:
    """Returns that whole taxi episodes earned after first taking each action in each state."""
    steps_ = taxi_steps(spark, data_dir)
    return decisions.first_visit_values(steps_, ep.discounted_returns(steps_, gamma))


def offline_policy_evaluation(spark: SparkSession, data_dir: str, gamma: float = 0.95) -> DataFrame:
    """What policies learned from half of the taxi episodes would earn, judged by the other half."""
    moves = episode_transitions(spark, data_dir)
    teaches = uniform(42, F.col("episode_id")) < 0.5
    choices = {name: decisions.greedy_choices(ep.batch_q_iteration(moves.where(teaches), target, gamma))
               for name, target in (("q_learning", "max"), ("sarsa", "sarsa"))}
    return decisions.compare_policies(moves.where(~teaches), choices, gamma)
