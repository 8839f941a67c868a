"""Split, fold, minibatch and augmentation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators import sampling
from ferrule.plans.common import FEATURES, bank, houses, samples
from ferrule.plans.tables import BANK_CLEAN_SQL


def duck_uniform(seed_expr: str, key_expr: str) -> str:
    """u(seed, key) in DuckDB: the first 8 hex digits of md5('seed:key') as an unsigned number."""
    return (f"((('0x' || substr(md5(CAST({seed_expr} AS VARCHAR) || ':' || CAST({key_expr} AS VARCHAR)), 1, 8))"
            f"::BIGINT + 0.5) / 4294967296.0)")


HOLDOUT_SPLIT_SQL = f"""
SELECT call_id, CASE WHEN row_number() OVER (ORDER BY {duck_uniform('10', 'call_id')}, call_id) <= 100
                     THEN 'test' ELSE 'train' END AS split
FROM ({BANK_CLEAN_SQL})
"""

ORDERED_SPLIT_SQL = """
SELECT sale_no, CASE WHEN row_number() OVER (ORDER BY sale_no) <= floor(0.8 * count(*) OVER ()) THEN 'train'
                     ELSE 'test' END AS split
FROM house_sales
"""

KFOLD_ASSIGN_SQL = """
WITH t AS (SELECT sale_no, row_number() OVER (ORDER BY sale_no) - 1 AS r, count(*) OVER () AS n
           FROM house_sales WHERE sheet = 'train'),
s AS (SELECT *, n // 10 AS q, n % 10 AS rem FROM t)
SELECT sale_no, CAST(CASE WHEN r < (q + 1) * rem THEN r // (q + 1) ELSE rem + (r - (q + 1) * rem) // q END AS INTEGER)
  AS fold FROM s
"""

MINIBATCH_SAMPLE_SQL = f"""
WITH pairs AS (
  SELECT CAST(t.step AS INTEGER) AS step, s.sample_id,
         {duck_uniform("0", "CAST(t.step AS VARCHAR) || ':' || CAST(s.sample_id AS VARCHAR)")} AS u
  FROM tabular_samples s, range(1000) t(step))
SELECT step, sample_id FROM (
  SELECT *, row_number() OVER (PARTITION BY step ORDER BY u, sample_id) AS r FROM pairs) WHERE r <= 100
"""


def holdout_calls(spark: SparkSession, data_dir: str, test_size: int | float = 100, seed: int = 10) -> DataFrame:
    return sampling.holdout_split(bank(spark, data_dir), "call_id", test_size, seed).select("call_id", "split")


def stratified_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_split(samples(spark, data_dir), "sample_id", "target").select(
        "sample_id", "target", "split")


def ordered_house_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.ordered_split(houses(spark, data_dir), "sale_no").select("sale_no", "split")


def house_folds(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    train = houses(spark, data_dir).where(F.col("sheet") == "train")
    return sampling.kfold_assign(train, "sale_no", k).select("sale_no", "fold")


def sample_minibatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.minibatch_sample(samples(spark, data_dir), "sample_id", 100, 1000, 0)


def sample_epoch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    split = sampling.stratified_split(samples(spark, data_dir), "sample_id", "target")
    return sampling.epoch_batches(split, "sample_id", "split", 32, 3, 42)


def sample_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    df = samples(spark, data_dir)
    return sampling.gaussian_noise(df, "sample_id", FEATURES, 0.01).select("sample_id", *FEATURES)


def three_way_house_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation and test sales at random, as prices have no classes to keep in proportion."""
    return sampling.three_way_split(houses(spark, data_dir), "sale_no").select("sale_no", "split")
