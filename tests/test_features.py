"""Cleaning and feature jobs compared with DuckDB statements of the same results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ferrule.plans import features as fp
from tests.conftest import assert_same_rows, rows_of


def test_impute_mode_fills_most_frequent(spark, duck, sf_dir):
    got = fp.impute_mode(spark, sf_dir)
    assert got.where(F.col("job").isNull() | F.col("education").isNull() | F.col("balance").isNull()).count() == 0
    assert_same_rows(rows_of(got), duck.execute(fp.IMPUTE_MODE_SQL).fetchall())


def test_clip_iqr_approx_within_exact_fences(spark, sf_dir):
    exact = {r[0]: r for r in rows_of(fp.clip_iqr(spark, sf_dir))}
    approx = rows_of(fp.clip_iqr_approx(spark, sf_dir))
    assert len(exact) == len(approx)
    same = sum(1 for r in approx if r == exact[r[0]])
    assert same >= 0.99 * len(approx)


def test_small_fixtures(spark):
    from ferrule.functions.quantiles import exact_medians, long_format, nearest_rank_quantiles
    from ferrule.operators.features import Imputer, OutlierClipper
    df = spark.createDataFrame([(1.0, None), (2.0, 2.0), (None, 3.0), (4.0, 4.0)], "a double, b double")
    filled = Imputer(inputCols=["a", "b"]).fit(df).transform(df).collect()
    assert [r.a for r in filled] == [1.0, 2.0, 2.0, 4.0]
    assert [r.b for r in filled] == [3.0, 2.0, 3.0, 4.0]
    out = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (100.0,), (float("nan"),), (None,)], "a double")
    model = OutlierClipper(inputCols=["a"]).fit(out)
    assert model.state()["a"] == [0.5, 4.5]
    vals = [r.a for r in model.transform(out).collect()]
    assert vals[:4] == [1.0, 2.0, 3.0, 4.5] and vals[4] != vals[4] and vals[5] is None
    q = nearest_rank_quantiles(long_format(out, ["a"]), ["column_name"], "value", {"q1": 0.25, "q3": 0.75}).first()
    assert (q.q1, q.q3) == (2.0, 3.0)
    m = exact_medians(long_format(df, ["a", "b"]), ["column_name"], "value").collect()
    assert {r.column_name: r.median for r in m} == {"a": 2.0, "b": 3.0}
