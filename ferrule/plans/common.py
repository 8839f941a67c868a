"""Shared inputs of the named jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.session import read_table
from ferrule.sources.loaders import clean_bank_calls, clean_census, clean_run_metrics, good_steps

FEATURES = [f"feature_{i}" for i in range(20)]
HOUSE_FEATURES = ["house_age", "station_distance", "store_count", "latitude", "longitude"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tabular_samples")


def census(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_census(read_table(spark, data_dir, "census_people"))


def bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bank_calls(read_table(spark, data_dir, "bank_calls"))


def steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return good_steps(read_table(spark, data_dir, "episode_steps"))


def metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_run_metrics(read_table(spark, data_dir, "run_metrics"))


def houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "house_sales")


def points(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return read_table(spark, data_dir, "toy_points").where(F.col("dataset") == dataset)
