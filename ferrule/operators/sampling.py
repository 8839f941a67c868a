"""Repeatable splits, folds, minibatches and augmentation.

Row membership depends only on ``u(seed, key)`` and the key, never on how the
data is partitioned. Orders over a whole table use ``row_rank``, so no step
funnels a table through one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.functions.hashing import uniform
from ferrule.functions.ranking import row_rank


def holdout_split(df: DataFrame, key: str, test_size: int | float = 100, seed: int = 10) -> DataFrame:
    """Add ``split``: the first test-size rows by (u(seed, key), key) are 'test', the rest 'train'.

    An integer is a row count; a fraction q gives ceil(q·n) test rows.
    """
    if isinstance(test_size, float) and 0 < test_size < 1:
        n_test = math.ceil(test_size * df.count())
    else:
        n_test = int(test_size)
    ranked = row_rank(df.withColumn("__u", uniform(seed, F.col(key))), ["__u", key], name="__r")
    return ranked.withColumn("split", F.when(F.col("__r") <= n_test, "test").otherwise("train")).drop("__u", "__r")


def three_way_split(df: DataFrame, key: str, train: float = 0.8, val: float = 0.1, test: float = 0.1,
                    seed: int = 42) -> DataFrame:
    """Add ``split`` ('train', 'val', 'test') at random and repeatably, for targets without classes.

    In order of (u(seed, key), key) the first ceil(test·n) rows are for testing and the next
    ceil(val/(train+val)·m) of the m left for validation.
    """
    if abs(train + val + test - 1.0) > 1e-6:
        raise ValueError("ratios must sum to 1")
    n = df.count()
    n_test = math.ceil(test * n)
    n_val = math.ceil(val / (train + val) * (n - n_test)) if train + val > 0 else 0
    ranked = row_rank(df.withColumn("__u", uniform(seed, F.col(key))), ["__u", key], name="__r")
    return ranked.withColumn("split", F.when(F.col("__r") <= n_test, "test").when(F.col("__r") <= n_test + n_val, "val")
                             .otherwise("train")).drop("__u", "__r")


def largest_remainder(total: int, sizes: dict, order_key=None) -> dict:
    """Share ``total`` among classes in proportion to ``sizes``; remainders by size, ties to the smaller class."""
    n = sum(sizes.values())
    if n == 0:
        return {c: 0 for c in sizes}
    base = {c: (total * s) // n for c, s in sizes.items()}
    rem = {c: (total * s) % n for c, s in sizes.items()}
    left = total - sum(base.values())
    for c in sorted(sizes, key=lambda c: (-rem[c], c if order_key is None else order_key(c)))[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, key: str, label: str, train: float = 0.8, val: float = 0.1,
                     test: float = 0.1, seed: int = 42) -> DataFrame:
    """Add ``split`` ('train', 'val', 'test') keeping class shares.

    Test takes ceil(test·n) rows, validation ceil(val/(train+val)·m) of the m
    left; each count is shared among classes by largest remainder. Within a
    class, rows in (u(seed, key), key) order fill test, then validation.
    Rows with a null label are left out.
    """
    if abs(train + val + test - 1.0) > 1e-6:
        raise ValueError("ratios must sum to 1")
    kept = df.where(F.col(label).isNotNull())
    sizes = {r[0]: r[1] for r in kept.groupBy(label).count().collect()}
    n = sum(sizes.values())
    n_test = math.ceil(test * n)
    test_q = largest_remainder(n_test, sizes)
    rest = {c: sizes[c] - test_q[c] for c in sizes}
    m = n - n_test
    n_val = math.ceil(val / (train + val) * m) if m else 0
    val_q = largest_remainder(n_val, rest)
    quotas = F.create_map(*[x for c in sizes for x in (F.lit(c), F.array(F.lit(test_q[c]), F.lit(val_q[c])))])
    ranked = row_rank(kept.withColumn("__u", uniform(seed, F.col(key))), ["__u", key], [label], name="__r")
    q = F.element_at(quotas, F.col(label))
    t, v = q[0], q[1]
    split = F.when(F.col("__r") <= t, "test").when(F.col("__r") <= t + v, "val").otherwise("train")
    return ranked.withColumn("split", split).drop("__u", "__r")


def ordered_split(df: DataFrame, key: str, train_fraction: float = 0.8) -> DataFrame:
    """Add ``split``: the first floor(fraction·n) rows in key order are 'train'."""
    n_train = math.floor(train_fraction * df.count())
    ranked = row_rank(df, [key], name="__r")
    return ranked.withColumn("split", F.when(F.col("__r") <= n_train, "train").otherwise("test")).drop("__r")


def fold_of(rank0: Column, n: int, k: int) -> Column:
    """Fold of a 0-based position when n rows are cut into k contiguous folds, the first n mod k larger."""
    q, rem = divmod(n, k)
    big = (q + 1) * rem
    return F.when(rank0 < big, F.floor(rank0 / F.lit(q + 1))).otherwise(
        F.lit(rem) + F.floor((rank0 - F.lit(big)) / F.lit(max(q, 1)))).cast("int")


def kfold_assign(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Add ``fold`` 0..k-1: contiguous, unshuffled folds in key order."""
    n = df.count()
    ranked = row_rank(df, [key], name="__r")
    return ranked.withColumn("fold", fold_of(F.col("__r") - 1, n, k)).drop("__r")


def minibatch_sample(df: DataFrame, key: str, batch_size: int = 100, steps: int = 1000, seed: int = 0,
                     rank_col: str | None = None, first_step: int = 0) -> DataFrame:
    """(step, key[, rank]): for each step t the ``batch_size`` rows with the smallest u(seed, 't:key').

    Steps run from ``first_step`` to ``first_step + steps - 1``.
    Every (row, step) value is computed in one scan, but only values under a
    threshold that the batch almost surely stays below leave the scan. Steps that
    keep fewer than the batch size are recomputed without the threshold, so the
    result is exact.
    """
    n = df.count()
    want = min(batch_size, n)
    if want == 0:
        return df.sparkSession.createDataFrame([], f"step int, {key} long")
    margin = batch_size + 8 * math.sqrt(batch_size) + 16
    threshold = min(1.0, margin / n)
    base = df.select(key)

    def candidates(step_filter: Column | None, thr: float) -> DataFrame:
        pairs = base.select(F.col(key), F.explode(F.sequence(F.lit(first_step), F.lit(first_step + steps - 1))).alias("step"))
        if step_filter is not None:
            pairs = pairs.where(step_filter)
        pairs = pairs.withColumn("__u", uniform(seed, F.col("step"), F.col(key)))
        return pairs.where(F.col("__u") < F.lit(thr)) if thr < 1.0 else pairs

    cand = candidates(None, threshold)
    if threshold < 1.0:
        cand = cand.persist()
        full = {r[0] for r in cand.groupBy("step").count().where(F.col("count") >= want)
                .select("step").collect()}
        missing = [t for t in range(first_step, first_step + steps) if t not in full]
        if missing:
            cand = cand.where(~F.col("step").isin(missing)).unionByName(
                candidates(F.col("step").isin(missing), 1.0))
    ranked = row_rank(cand, ["__u", key], ["step"], name="__r")
    out = ranked.where(F.col("__r") <= want)
    cols = [F.col("step").cast("int"), F.col(key)]
    if rank_col:
        cols.append(F.col("__r").alias(rank_col))
    return out.select(*cols)


def epoch_batches(df: DataFrame, key: str, split_col: str = "split", batch_size: int = 32, epochs: int = 3,
                  seed: int = 42, train_value: str = "train") -> DataFrame:
    """(epoch, split, key, batch, position): train reshuffled each epoch by u(seed, 'e:key'); others in key order."""
    rows = df.select(F.col(split_col).alias("split"), F.col(key)).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))).alias("epoch"))
    order = F.when(F.col("split") == train_value, uniform(seed, F.col("epoch"), F.col(key))).otherwise(
        F.col(key).cast("double"))
    ranked = row_rank(rows.withColumn("__o", order), ["__o", key], ["epoch", "split"], name="__r")
    pos = F.col("__r") - 1
    return ranked.select(F.col("epoch").cast("int"), "split", F.col(key),
                         F.floor(pos / F.lit(batch_size)).cast("long").alias("batch"), pos.cast("long").alias("position"))


def standard_normal(seed, *key_parts) -> Column:
    """A repeatable N(0, 1) draw per key, by Box-Muller on two uniform numbers."""
    u1 = uniform(seed, *key_parts, "a")
    u2 = uniform(seed, *key_parts, "b")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def gaussian_noise(df: DataFrame, key: str, columns: Sequence[str], level: float = 0.01, seed: int = 7) -> DataFrame:
    """Add N(0, (level · sample std)^2) noise to each non-null value of the columns present."""
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return df
    stds = df.agg(*[F.stddev_samp(c).alias(c) for c in cols]).first()
    out = []
    for name in df.columns:
        if name in cols and stds[name] is not None:
            noise = standard_normal(seed, F.lit(name), F.col(key)) * F.lit(level * stds[name])
            out.append(F.when(F.col(name).isNull(), F.col(name)).otherwise(F.col(name) + noise).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)
