"""Training states, models of the user's own, early stopping and reports kept beside results."""

from __future__ import annotations

import json
import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferrule.functions.quantiles import exact_medians
from ferrule.functions.ranking import running_sums
from ferrule.plans import runs


def test_running_sums_with_clustered_keys(spark):
    rng = np.random.default_rng(1)
    values = np.where(rng.random(4000) < 0.01, 1e4, 1.0) * rng.random(4000)
    df = spark.createDataFrame([(i, i % 2, float(v)) for i, v in enumerate(values)], "k long, g int, v double")
    got = running_sums(df, ["g"], ["v", "k"], {"r": F.lit(1)}, rows_per_bucket=100).toPandas()
    assert (got["r"] == got.groupby("g")["v"].rank(method="first")).all()
    assert exact_medians(df, ["g"], "v").count() == 2


LOAD = """
import json, sys
from pyspark.sql import SparkSession
from ferrule.plans.training import load_and_score
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
rows = spark.read.parquet(sys.argv[3])
scored = load_and_score(spark, sys.argv[1], spark.read.parquet(sys.argv[2]), rows)
print("scored", json.dumps({r.sample_id: r.logits for r in scored.collect()}))
"""


def test_early_stopping_of_rising_metrics(spark):
    values = F.expr("array(struct(0, 0.5D), struct(1, 0.7D), struct(2, 0.6D), struct(3, 0.7D), struct(4, 0.9D))").cast(
        "array<struct<epoch:int,value:double>>")
    out = spark.range(1).select(runs.early_stop_state(values, 2, 0.0, "max").alias("up"),
                                runs.early_stop_state(values, 2, 0.0).alias("down")).first()
    assert (out.up.best_epoch, out.up.stop_epoch, out.up.best) == (1, 3, 0.7)
    assert (out.down.best_epoch, out.down.stop_epoch) == (0, 2)
