"""Splits, folds and minibatches: DuckDB statements, invariants and partition independence."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ferrule.operators import sampling
from ferrule.plans import splits as sp
from ferrule.plans.common import FEATURES
from tests.conftest import assert_same_rows, rows_of

CASES = [
    (sp.holdout_calls, sp.HOLDOUT_SPLIT_SQL),
    (sp.ordered_house_split, sp.ORDERED_SPLIT_SQL),
    (sp.house_folds, sp.KFOLD_ASSIGN_SQL),
    (sp.sample_minibatches, sp.MINIBATCH_SAMPLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf_dir, job, sql):
    assert_same_rows(rows_of(job(spark, sf_dir)), duck.execute(sql).fetchall())


def test_stratified_split_counts(spark, sf_dir):
    out = sp.stratified_samples(spark, sf_dir).toPandas()
    n = len(out)
    n_test = math.ceil(0.1 * n)
    assert (out.split == "test").sum() == n_test
    m = n - n_test
    assert (out.split == "val").sum() == math.ceil(0.1 / 0.9 * m)
    assert out.sample_id.is_unique
    shares = out.groupby("split").target.mean()
    assert abs(shares["test"] - shares["train"]) < 0.02
    again = sp.stratified_samples(spark, sf_dir).toPandas()
    assert again.sort_values("sample_id").split.tolist() == out.sort_values("sample_id").split.tolist()


def test_split_does_not_depend_on_partitioning(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/tabular_samples.parquet")
    a = sampling.stratified_split(df.repartition(1), "sample_id", "target").select("sample_id", "split")
    b = sampling.stratified_split(df.repartition(7), "sample_id", "target").select("sample_id", "split")
    assert sorted(rows_of(a)) == sorted(rows_of(b))


def test_largest_remainder_ties_to_smaller_class():
    assert sampling.largest_remainder(3, {0: 5, 1: 5}) == {0: 2, 1: 1}
    assert sampling.largest_remainder(10, {0: 1, 1: 99}) == {0: 0, 1: 10}


def test_epoch_batches_shuffle_train_only(spark, sf_dir):
    out = sp.sample_epoch_batches(spark, sf_dir).toPandas()
    train = out[out.split == "train"]
    orders = [train[train.epoch == e].sort_values("position").sample_id.tolist() for e in range(3)]
    assert orders[0] != orders[1] and sorted(orders[0]) == sorted(orders[1])
    val = out[out.split == "val"]
    for e in range(3):
        v = val[val.epoch == e].sort_values("position").sample_id.tolist()
        assert v == sorted(v)
    assert (out.batch == out.position // 32).all()


def test_gaussian_noise_scale(spark):
    df = spark.range(20000).select(F.col("id").alias("k"), (F.col("id") % 1000).cast("double").alias("x"))
    std = df.agg(F.stddev_samp("x")).first()[0]
    noisy = sampling.gaussian_noise(df, "k", ["x", "absent"], level=0.01)
    z = noisy.join(df.withColumnRenamed("x", "x0"), "k").select(((F.col("x") - F.col("x0")) / (0.01 * std)).alias("z"))
    stats = z.agg(F.avg("z"), F.stddev_samp("z")).first()
    assert abs(stats[0]) < 0.05 and abs(stats[1] - 1) < 0.05


def test_minibatch_small_table_gives_all_rows(spark):
    df = spark.range(5).withColumnRenamed("id", "k")
    out = sampling.minibatch_sample(df, "k", batch_size=10, steps=3, seed=1)
    assert out.count() == 15


def test_row_rank_with_many_buckets(spark):
    from ferrule.functions.hashing import uniform
    from ferrule.functions.ranking import row_rank, running_sums
    df = spark.range(3000).select(F.col("id").alias("k"), F.when(F.col("id") % 3 == 0, None)
                                  .otherwise(F.col("id") % 2).alias("g")).withColumn("u", uniform(1, F.col("k")))
    for groups in ([], ["g"]):
        got = row_rank(df, ["u", "k"], groups, rows_per_bucket=97).toPandas()
        want = df.toPandas()
        keys = ["g"] if groups else []
        want["rank"] = (want.assign(_g=want.g.fillna(-1)).sort_values(["u", "k"]).groupby(["_g"] if keys else
                        (lambda _: 0)).cumcount() + 1)
        merged = got.merge(want[["k", "rank"]], on="k", suffixes=("", "_want"))
        assert (merged["rank"] == merged["rank_want"]).all()
    sums = running_sums(df.withColumn("v", F.col("k") * 2), [], ["k"], {"s": F.col("v")}, rows_per_bucket=50)
    pdf = sums.toPandas().sort_values("k")
    assert (pdf.s.to_numpy() == (pdf.k * 2).cumsum().to_numpy()).all()
