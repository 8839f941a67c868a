"""Quality scores from a sparse rule ensemble over text statistics.

Boosted shallow trees on a bounded sample of labelled texts supply candidate rules: each path
from a root to a node is a conjunction of thresholds. An L1-penalised logistic fit keeps few of them,
and the kept rules become one Spark column expression, so scoring needs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.llm.words import WORD_PATTERN

STATISTICS = ["words", "word_length", "capitals", "digits", "signs", "distinct_words", "repeats"]
Rule = tuple[tuple[int, float, bool], ...]  # (statistic, threshold, above), all of which must hold


def text_statistics(text: Column) -> Column:
    """Array of the numbers in STATISTICS for a whole text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.char_length(text), F.lit(1))
    words = F.regexp_count(text, F.lit(WORD_PATTERN))
    some = F.greatest(words, F.lit(1))
    return F.array(*[c.cast("double") for c in (
        words, chars / some,
        F.regexp_count(text, F.lit(r"\p{Lu}")) / chars,
        F.regexp_count(text, F.lit(r"[0-9]")) / chars,
        F.regexp_count(text, F.lit(r"[^\s\p{L}\p{N}.,;:?'\"()-]")) / chars,
        F.size(F.array_distinct(F.split(text, r"[\x20\x09-\x0D]+"))) / some,
        F.regexp_count(text, F.lit(r"(?<!\S)(\S+)\s+\1(?!\S)")) / some)])


@dataclass
class RuleModel:
    rules: list[Rule]
    weights: list[float]
    intercept: float

    def score(self, statistics: Column) -> Column:
        """Probability of label 1 as a column expression over a statistics array."""
        total = F.lit(float(self.intercept))
        for rule, weight in zip(self.rules, self.weights):
            holds = F.lit(True)
            for i, threshold, above in rule:
                value = F.get(statistics, F.lit(i))
                holds = holds & (value > threshold if above else value <= threshold)
            total = total + F.when(holds, F.lit(float(weight))).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    out = np.ones(len(x), bool)
    for i, threshold, above in rule:
        out &= (x[:, i] > threshold) == above
    return out


def tree_rules(x: np.ndarray, residual: np.ndarray, depth: int, bins: int = 32,
               path: Rule = ()) -> tuple[list[Rule], np.ndarray]:
    """Grow a least-squares tree; return the rule of every node below the root, and the fit."""
    fit = np.full(len(x), residual.mean() if len(x) else 0.0)
    if depth == 0 or len(x) < 10:
        return [], fit
    best = (1e-9, 0, 0.0)
    for i in range(x.shape[1]):
        for threshold in np.unique(np.quantile(x[:, i], np.linspace(0, 1, bins + 1)[1:-1], method="lower")):
            left = x[:, i] <= threshold
            n = left.sum()
            if 5 <= n <= len(x) - 5:
                gain = n * (len(x) - n) / len(x) * (residual[left].mean() - residual[~left].mean()) ** 2
                best = max(best, (gain, i, float(threshold)))
    if best[0] <= 1e-9:
        return [], fit
    _, i, threshold = best
    rules: list[Rule] = []
    for above in (False, True):
        side, own = (x[:, i] > threshold) == above, (*path, (i, threshold, above))
        below, fit[side] = tree_rules(x[side], residual[side], depth - 1, bins, own)
        rules += [own, *below]
    return rules, fit


def lasso_logistic(z: np.ndarray, y: np.ndarray, penalty: float, steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and intercept of an L1-penalised logistic fit by accelerated proximal steps."""
    a = np.column_stack([np.ones(len(z)), z]).astype(float)
    step = 4 * len(a) / max(np.linalg.norm(a, 2) ** 2, 1e-9)
    w = ahead = np.zeros(a.shape[1])
    for k in range(steps):
        move = ahead - step * a.T @ (1 / (1 + np.exp(-a @ ahead)) - y) / len(a)
        new = np.sign(move) * np.maximum(np.abs(move) - step * penalty, 0)
        new[0] = move[0]
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[1:], float(w[0])


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 12, depth: int = 3, penalty: float = 5e-4) -> RuleModel:
    """Fit the ensemble; with a single class every text gets that class's smoothed share."""
    share = (y.sum() + 1) / (len(y) + 2)
    if len(np.unique(y)) < 2:
        return RuleModel([], [], float(np.log(share / (1 - share))))
    total, rules = np.full(len(y), np.log(share / (1 - share))), {}
    for _ in range(trees):
        found, fit = tree_rules(x, y - 1 / (1 + np.exp(-total)), depth)
        total += 4 * fit
        rules |= dict.fromkeys(found)
    rules = list(rules)
    weights, intercept = lasso_logistic(np.column_stack([holds(r, x) for r in rules]), y, penalty)
    kept = np.flatnonzero(np.abs(weights) > 1e-6)
    return RuleModel([rules[i] for i in kept], weights[kept].tolist(), intercept)


def held_out(doc_id: Column) -> Column:
    """One document in five, chosen by a checksum of its id, is never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 8000, seed: int = 5) -> RuleModel:
    """Learn from at most ``sample`` labelled documents per label that are not held out.

    The sample takes the smallest seeded hashes of doc_id, so reruns agree. Null labels and
    ids are left out.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("y")).where("doc_id is not null and y in (0, 1)")
    known = known.where(~held_out(F.col("doc_id"))).withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
    parts = [known.where(F.col("y") == y).orderBy("draw", "doc_id").limit(sample) for y in (0, 1)]
    chosen = F.broadcast(parts[0].unionAll(parts[1]).select("doc_id", "y"))  # at most 2 * sample rows
    rows = (docs.select("doc_id", "text").join(chosen, "doc_id")
            .select("doc_id", "y", text_statistics(F.col("text")).alias("x")).collect())
    rows.sort(key=lambda r: (r["doc_id"], r["y"], r["x"]))
    x = np.array([r["x"] for r in rows], float).reshape(-1, len(STATISTICS))
    return fit_rules(x, np.array([r["y"] for r in rows], float))


def quality_scores(docs: DataFrame, model: RuleModel, threshold: float = 0.3) -> DataFrame:
    """Score every row of ``docs`` from its whole text alone: doc_id, held_out, score, predicted.

    ``predicted`` is 1 from ``threshold`` on. Null and empty texts are scored as empty texts, repeated rows each.
    """
    scored = docs.select("doc_id", text_statistics(F.col("text")).alias("statistics"))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         model.score(F.col("statistics")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(docs: DataFrame, model: RuleModel, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns, whose score reaches ``threshold``."""
    # Spark would move a plain condition into a filter, which computes the statistics anew for every rule;
    # it leaves a column with a random part, here always 0, where it is
    score = model.score(text_statistics(docs["text"])) + F.rand(0) * 0
    return docs.withColumn("__score", score).where(F.col("__score") >= threshold).drop("__score")
