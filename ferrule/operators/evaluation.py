"""Judge scores, batches and features: ranking quality and calibration, distribution shift, permuted features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.functions.hashing import uniform
from ferrule.functions.quantiles import long_format, nearest_rank_quantiles
from ferrule.functions.ranking import join_on_keys, row_rank, running_sums


def ranking_quality(scored: DataFrame, group: str, score: str, label: str) -> DataFrame:
    """Per group, the share of all pairs of a label 1 and a label 0 that ``score`` puts in order; ties count half.

    Equal scores are counted first, so that pairs come from running counts and are never listed. The share is
    null where a label is absent.
    """
    ones, zeros = F.sum(F.col(label)), F.sum(1 - F.col(label))
    counts = scored.groupBy(group, F.col(score).alias("__s")).agg(ones.alias("__ones"), zeros.alias("__zeros"))
    below = running_sums(counts, [group], ["__s"], {"__below": F.col("__zeros")})
    pairs = F.sum(F.col("__ones") * (F.col("__below") - F.col("__zeros") / 2))
    return below.groupBy(group).agg((pairs / F.nullif(F.sum("__ones") * F.sum("__zeros"), F.lit(0))).alias("auc"))


def calibration(scored: DataFrame, group: str, probability: str, label: str, bins: int = 10) -> DataFrame:
    """Rows, Brier score and calibration error per group, over ``bins`` equal ranges of the probability."""
    p, y = F.col(probability), F.col(label)
    per_bin = scored.groupBy(group, F.least(F.floor(p * bins), F.lit(bins - 1)).alias("__bin")).agg(
        F.count(F.lit(1)).alias("__n"), F.sum((p - y) * (p - y)).alias("__squares"), F.sum(p - y).alias("__excess"))
    n = F.sum("__n")
    return per_bin.groupBy(group).agg(n.alias("n"), (F.sum("__squares") / n).alias("brier"),
                                      (F.sum(F.abs("__excess")) / n).alias("calibration_error"))


def distribution_shift(df: DataFrame, features: Sequence[str], batch: str, baseline: str) -> DataFrame:
    """Compare every feature of every other ``batch`` with the batch named ``baseline``.

    Null and NaN are missing values. ``ks`` is the largest distance between the two running shares. It is reached at a
    value of the later batch or just below one, so one pass over the sorted value counts serves all batches.
    """
    values = long_format(df, features, [batch], "feature")
    present = F.when(~F.isnan("value"), F.col("value"))
    sizes = values.groupBy("feature", batch).agg(F.count(F.lit(1)).alias("n_rows"), F.count(present).alias("n"))
    counts = values.where(present.isNotNull()).groupBy("feature", "value", batch).agg(F.count(F.lit(1)).alias("c"))
    by_value = counts.groupBy("feature", "value").agg(
        F.sum(F.when(F.col(batch) == baseline, F.col("c")).otherwise(0)).alias("base"),
        F.collect_list(F.when(F.col(batch) != baseline, F.struct(F.col(batch), "c"))).alias("later"))
    merged = running_sums(by_value, ["feature"], ["value"], {"base_to": F.col("base")}).select(
        "feature", "value", "base", "base_to", F.inline("later"))
    merged = running_sums(merged, ["feature", batch], ["value"], {"own_to": F.col("c")})
    quartiles = nearest_rank_quantiles(values, ["feature", batch], "value", {"q1": 0.25, "q2": 0.5, "q3": 0.75}).drop("n")
    known = join_on_keys(sizes, quartiles, ["feature", batch], "left")
    base = known.where(F.col(batch) == baseline).drop(batch)
    base = base.select("feature", *[F.col(c).alias(f"base_{c}") for c in base.columns if c != "feature"])
    far = F.greatest(F.abs(F.col("own_to") / F.col("n") - F.col("base_to") / F.col("base_n")),
                     F.abs((F.col("own_to") - F.col("c")) / F.col("n") - (F.col("base_to") - F.col("base")) / F.col("base_n")))
    sides = known.where(F.col(batch) != baseline).join(base, "feature", "left")
    ks = merged.join(sides.where("n > 0 AND base_n > 0").select("feature", batch, "n", "base_n"), ["feature", batch]).groupBy(
        "feature", batch).agg(F.max(far).alias("ks"))
    spread = F.nullif(F.col("base_q3") - F.col("base_q1"), F.lit(0.0))
    return sides.join(ks, ["feature", batch], "left").select(
        "feature", batch, "n_rows", (1 - F.col("n") / F.col("n_rows")).alias("missing_share"),
        (1 - F.col("base_n") / F.col("base_n_rows")).alias("baseline_missing_share"), "ks",
        ((F.col("q2") - F.col("base_q2")) / spread).alias("median_shift"), ((F.col("q3") - F.col("q1")) / spread).alias("scale_ratio"))


def permuted_features(df: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """One row per row of ``df`` and feature, in which that feature comes from another row.

    The i-th row in ``key`` order takes feature j from the i-th row in order of the repeatable draw u(j, key). Rows
    are joined by position; ``feature`` names the permuted one.
    """
    numbered = row_rank(df, [key], name="__at")
    orders = df.select(key, F.posexplode(F.array(*[F.col(c).cast("double") for c in features])).alias("__j", "__v"))
    orders = row_rank(orders.withColumn("__u", uniform(F.col("__j"), F.col(key))), ["__u", key], ["__j"], "__at")
    moved = numbered.join(orders.select("__at", "__j", "__v"), "__at")

    def value(j: int, name: str) -> Column:
        return F.when(F.col("__j") == j, F.col("__v")).otherwise(F.col(name)).alias(name)

    names = F.array(*[F.lit(c) for c in features])
    kept = [c for c in df.columns if c not in features]
    return moved.select(*kept, *[value(j, c) for j, c in enumerate(features)], names[F.col("__j")].alias("feature"))
