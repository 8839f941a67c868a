"""Logistic regression by accumulated gradients, saved after every epoch so that a stopped run can go on."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.functions.hashing import uniform
from ferrule.session import path_exists

STATE = "epoch int, n_updates long, weights array<double>, train_loss double, val_loss double, val_accuracy double"


def _logit(weights: np.ndarray, inputs: Sequence[Column]) -> Column:
    return sum((x * F.lit(float(w)) for w, x in zip(weights[:-1], inputs)), F.lit(float(weights[-1])))


def train_logistic(rows: DataFrame, key: str, features: Sequence[str], label: str, run_path: str, epochs: int = 20,
                   batches: int = 16, accumulate: int = 4, rate: float = 0.1, clip: float = 1.0, seed: int = 42,
                   stop_after: int | None = None) -> DataFrame:
    """Train on the rows whose ``split`` is train; one row per epoch with its weights (intercept last) and losses.

    Each epoch deals the rows anew over ``batches``. The mean gradients of ``accumulate`` batches are averaged, shortened to
    norm ``clip`` and applied as one update. One Spark job finds them all, so an epoch takes batches / accumulate + 2 jobs
    whatever the number of rows. Epochs are appended to ``run_path``; a run that finds some there continues after the last one.
    ``stop_after`` ends the run after that many new epochs.
    """
    spark = rows.sparkSession
    saved = spark.read.schema(STATE).parquet(run_path) if path_exists(spark, run_path + "/_SUCCESS") else None
    last = saved.orderBy(F.desc("epoch")).first() if saved is not None else None
    weights = np.array(last["weights"]) if last else np.zeros(len(features) + 1)
    start = last["epoch"] + 1 if last else 0
    inputs, y = [F.col(c).cast("double") for c in features], F.col(label)
    rows = rows.where(F.col("split").isin("train", "val")).select(key, "split", label, *features).persist()
    for epoch in range(start, epochs if stop_after is None else min(epochs, start + stop_after)):
        batch = F.floor(uniform(seed, epoch, F.col(key)) * batches)
        dealt = rows.where(F.col("split") == "train").withColumn("__batch", batch)
        for first in range(0, batches, accumulate):
            error = 1 / (1 + F.exp(-_logit(weights, inputs))) - y
            part = dealt.where(F.col("__batch").between(first, first + accumulate - 1)).withColumn("__error", error)
            means = part.groupBy("__batch").agg(F.array(*[F.avg(F.col("__error") * x) for x in [*inputs, F.lit(1.0)]]).alias("g"))
            gradient = np.sum([np.zeros_like(weights), *(r["g"] for r in means.orderBy("__batch").collect())], axis=0) / accumulate
            weights = weights - rate * gradient / max(1.0, float(np.linalg.norm(gradient)) / clip)
        z = F.col("__z")
        loss = F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z)))
        judged = {r["split"]: r for r in rows.withColumn("__z", _logit(weights, inputs)).groupBy("split").agg(
            F.avg(loss).alias("loss"), F.avg(((z > 0).cast("int") == y).cast("double")).alias("accuracy")).collect()}
        train, val = judged.get("train"), judged.get("val")
        state = (epoch, (epoch + 1) * -(-batches // accumulate), weights.tolist(), train and train["loss"],
                 val and val["loss"], val and val["accuracy"])
        spark.createDataFrame([state], STATE).coalesce(1).write.mode("append").parquet(run_path)
    rows.unpersist()
    return spark.read.schema(STATE).parquet(run_path)
