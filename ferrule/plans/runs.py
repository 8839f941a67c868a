"""Training-run jobs over per-epoch metric logs, and class counts of the image table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule.functions.ranking import row_rank
from ferrule.plans.common import metrics
from ferrule.plans.tables import RUN_METRICS_CURRENT_SQL
from ferrule.session import cut_lineage, read_table
from ferrule.sources.loaders import normalize_metric_rows

BEST_EPOCH_SQL = f"""
WITH m AS ({RUN_METRICS_CURRENT_SQL}),
v AS (SELECT run_id, epoch, value FROM m WHERE metric = 'val_loss' AND value IS NOT NULL AND NOT isnan(value)),
b AS (SELECT run_id, min(value) AS val_loss, arg_min(epoch, (value, epoch)) AS best_epoch FROM v GROUP BY run_id)
SELECT b.run_id, b.best_epoch, b.val_loss, a.value AS val_acc
FROM b LEFT JOIN m a ON a.run_id = b.run_id AND a.epoch = b.best_epoch AND a.metric = 'val_acc'
"""

CLASS_COUNTS_SQL = """
SELECT split, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM digit_images GROUP BY split, label
"""


def early_stop_state(values: Column, patience: int, min_delta: float, mode: str = "min") -> Column:
    """Fold a run's (epoch, value) array, in epoch order, into its early-stopping outcome.

    ``mode`` says whether smaller ("min") or larger ("max") values are better.
    """
    if mode not in ("min", "max"):
        raise ValueError(f"mode must be min or max, not {mode!r}")
    gain = (lambda old, new: old - new) if mode == "min" else (lambda old, new: new - old)
    init = F.struct(F.lit(None).cast("double").alias("best"), F.lit(None).cast("int").alias("best_epoch"),
                    F.lit(0).alias("misses"), F.lit(None).cast("int").alias("stop_epoch"), F.lit(0).alias("n"))

    def step(acc, x):
        stopped = acc["stop_epoch"].isNotNull()
        first = acc["n"] == 0
        v = x["value"]
        improves = (~F.isnan(v)) & (~F.isnan(acc["best"])) & (gain(acc["best"], v) > F.lit(min_delta))
        misses = F.when(first | improves, F.lit(0)).otherwise(acc["misses"] + 1)
        new = F.struct(
            F.when(first | improves, v).otherwise(acc["best"]).alias("best"),
            F.when(first | improves, x["epoch"]).otherwise(acc["best_epoch"]).alias("best_epoch"),
            misses.alias("misses"),
            F.when(misses >= F.lit(patience), x["epoch"]).alias("stop_epoch"),
            (acc["n"] + 1).alias("n"))
        return F.when(stopped, acc).otherwise(new)

    return F.aggregate(values, init, step)


def early_stopping(spark: SparkSession, data_dir: str, patience: int = 10, min_delta: float = 0.0,
                   metric: str = "val_loss", mode: str = "min") -> DataFrame:
    """Stop epoch per run under patience-based early stopping on ``metric``, which should fall or (mode max) rise.

    Each run's values form one array (bounded by its epoch count); the fold is
    exact for any ``min_delta``, which a running minimum is not.
    """
    v = metrics(spark, data_dir).where((F.col("metric") == metric) & F.col("value").isNotNull())
    per_run = v.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("epoch", "value"))).alias("vals"))
    st = per_run.select("run_id", early_stop_state(F.col("vals"), patience, min_delta, mode).alias("s"))
    return st.select("run_id", F.col("s.stop_epoch").alias("stop_epoch"), F.col("s.best_epoch").alias("best_epoch"),
                     F.col("s.best").alias("best_value"), F.col("s.n").alias("n_epochs"))


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    m = metrics(spark, data_dir)
    v = m.where((F.col("metric") == "val_loss") & F.col("value").isNotNull() & ~F.isnan("value"))
    b = v.groupBy("run_id").agg(F.min("value").alias("val_loss"),
                                F.min_by("epoch", F.struct("value", "epoch")).alias("best_epoch"))
    acc = m.where(F.col("metric") == "val_acc").select("run_id", F.col("epoch").alias("best_epoch"),
                                                        F.col("value").alias("val_acc"))
    return b.join(acc, ["run_id", "best_epoch"], "left").select("run_id", "best_epoch", "val_loss", "val_acc")


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epochs, resumes, divergence and final metrics per run."""
    raw = normalize_metric_rows(read_table(spark, data_dir, "run_metrics"))
    resumed = raw.groupBy("run_id", "epoch", "metric").agg(F.countDistinct("logged_at").alias("k")) \
        .groupBy("run_id").agg(F.max(F.col("k") >= 2).alias("resumed"))
    m = metrics(spark, data_dir)
    last = m.groupBy("run_id").agg(F.max("epoch").alias("__last"))
    j = m.join(last, "run_id")
    at_last = F.col("epoch") == F.col("__last")
    per = j.groupBy("run_id").agg(
        F.countDistinct("epoch").cast("int").alias("n_epochs"),
        F.coalesce(F.max(F.col("metric").isin("train_loss", "val_loss") & F.isnan("value")), F.lit(False))
        .alias("diverged"),
        F.max(F.when(at_last & (F.col("metric") == "val_loss"), F.col("value"))).alias("final_val_loss"),
        F.max(F.when(at_last & (F.col("metric") == "lr"), F.col("value"))).alias("final_lr"))
    return per.join(resumed, "run_id", "left").select(
        "run_id", "n_epochs", F.coalesce(F.col("resumed"), F.lit(False)).alias("resumed"), "diverged",
        "final_val_loss", "final_lr")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and label (null a class of its own) with the share of the split."""
    counts = read_table(spark, data_dir, "digit_images").groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    # One row per (split, label): the window runs over this small table only.
    w = Window.partitionBy("split")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def stopping_criteria_report(spark: SparkSession, data_dir: str, patience: int = 10) -> DataFrame:
    """Where each run stops on falling validation loss and on rising accuracy, and the best value that came later."""
    known = metrics(spark, data_dir).where(F.col("value").isNotNull())
    reports = []
    for metric, mode in (("val_loss", "min"), ("val_acc", "max")):
        runs = known.where(F.col("metric") == metric).groupBy("run_id").agg(
            F.array_sort(F.collect_list(F.struct("epoch", "value"))).alias("values"))
        runs = runs.withColumn("s", early_stop_state(F.col("values"), patience, 0.0, mode))
        runs = runs.withColumn("after", F.filter("values", lambda x: F.coalesce(x["epoch"] > F.col("s.stop_epoch"), F.lit(False))))
        later = F.filter(F.transform("after", lambda x: x["value"]), lambda v: ~F.isnan(v))
        reports.append(runs.select(
            "run_id", F.lit(metric).alias("metric"), F.lit(mode).alias("mode"), "s.stop_epoch", "s.best_epoch",
            F.col("s.best").alias("best_value"), F.size("after").cast("long").alias("n_after"),
            (F.array_min if mode == "min" else F.array_max)(later).alias("best_after")))
    return reports[0].union(reports[1])


RUNGS = (1, 3, 9, 27, 81)


def sweep_pruning_replay(spark: SparkSession, data_dir: str, rungs: Sequence[int] = RUNGS) -> DataFrame:
    """Replay the logged runs as a sweep that keeps the better third at each rung of epochs.

    Says how many epochs dropping the others saves, and whether a good run is lost. Null and NaN losses rank last.
    """
    losses = metrics(spark, data_dir).where(F.col("metric") == "val_loss")
    number = F.when(~F.isnan("value"), F.col("value"))
    per_run = losses.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("epoch", number.alias("value")))).alias("v"))
    racing = per_run.select("run_id", F.transform("v", lambda x: x["value"]).alias("v"))
    reports = []
    for rung in rungs:
        ranked = racing.where(F.size("v") >= rung).withColumn("score", F.array_min(F.slice("v", 1, rung)))
        ranked = cut_lineage(row_rank(ranked, [F.col("score").isNull(), "score", "run_id"]))
        n = ranked.count()
        if not n:
            break
        kept = F.col("rank") <= -(-n // 3)
        later = F.slice("v", rung + 1, F.greatest(F.size("v") - rung, F.lit(0)))
        reports.append(ranked.agg(
            F.lit(rung).alias("rung"), F.count(F.lit(1)).alias("n_runs"), F.count_if(kept).alias("n_kept"),
            F.max_by("score", F.when(kept, F.col("rank"))).alias("cutoff"),
            F.coalesce(F.sum(F.when(~kept, F.size("v") - rung)), F.lit(0)).cast("long").alias("epochs_saved"),
            F.min(F.when(~kept, F.array_min(later))).alias("best_missed"),
            F.min(F.when(kept, F.array_min("v"))).alias("best_kept")))
        racing = ranked.where(kept).select("run_id", "v")
    schema = ("rung int, n_runs long, n_kept long, cutoff double, epochs_saved long, best_missed double, best_kept double")
    return reduce(DataFrame.unionByName, reports) if reports else spark.createDataFrame([], schema)
