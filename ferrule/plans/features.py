"""Cleaning and feature jobs over the sample, census, bank and house tables."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators import cleaning, features
from ferrule.operators.evaluation import distribution_shift
from ferrule.operators.features import (
    Imputer,
    MinMaxScaler,
    OutlierClipper,
    correlation_ranking,
    minmax_expr,
)
from ferrule.operators.sampling import stratified_split
from ferrule.plans.tables import BANK_CLEAN_SQL, CENSUS_CLEAN_SQL, source_folder
from ferrule.plans.common import FEATURES, HOUSE_FEATURES, bank, census, houses, points, samples
from ferrule.session import cut_lineage, read_table


def _cols(names: list[str]) -> str:
    return ", ".join(names)


# Reference SQL ---------------------------------------------------------------------

SELECT_COLUMNS_SQL = f"SELECT sample_id, {_cols(FEATURES)}, target FROM tabular_samples"
DROP_NULL_TARGET_SQL = "SELECT * FROM tabular_samples WHERE target IS NOT NULL"
ASSEMBLE_FEATURES_SQL = (
    f"SELECT sample_id, [{_cols([f'CAST({c} AS DOUBLE)' for c in FEATURES])}] AS features, target AS label "
    "FROM tabular_samples")
BINARIZE_LABEL_SQL = """
SELECT point_id, y, CASE WHEN y IS NULL THEN NULL WHEN y > 0 THEN 1 ELSE 0 END AS label,
       CAST(sign(y) AS INTEGER) AS sign_class
FROM toy_points
"""
IMPUTE_MEAN_SQL = "SELECT sample_id, " + ", ".join(
    f"coalesce({c}, avg({c}) OVER ()) AS {c}" for c in FEATURES) + " FROM tabular_samples"
IMPUTE_MEDIAN_SQL = "SELECT sample_id, " + ", ".join(
    f"coalesce({c}, median({c}) OVER ()) AS {c}" for c in FEATURES) + " FROM tabular_samples"
IMPUTE_CONSTANT_SQL = "SELECT sample_id, " + ", ".join(
    f"coalesce({c}, 0.0) AS {c}" for c in FEATURES) + " FROM tabular_samples"
MISSING_INDICATOR_SQL = "SELECT sample_id, " + ", ".join(
    f"CAST({c} IS NULL AS INTEGER) AS {c}_was_missing" for c in FEATURES) + " FROM tabular_samples"
PAIRWISE_COLUMNS = ["feature_0", "feature_1", "feature_2", "feature_3"]
PAIRWISE_INTERACTIONS_SQL = "SELECT sample_id, " + _cols(PAIRWISE_COLUMNS) + ", " + ", ".join(
    f"{a} * {b} AS {a}_x_{b}" for i, a in enumerate(PAIRWISE_COLUMNS) for b in PAIRWISE_COLUMNS[i + 1:]
) + " FROM tabular_samples"
POWER_COLUMNS = ["feature_0", "feature_7"]
POWER_FEATURES_SQL = "SELECT sample_id, feature_0, feature_7, " + ", ".join(
    f"pow({c}, {d}) AS {c}_pow{d}" for c in POWER_COLUMNS for d in (2, 3)) + " FROM tabular_samples"
SELECT_BY_VARIANCE_SQL = """
SELECT column_name, variance, coalesce(variance > 0.01, false) AS kept FROM (
  UNPIVOT (SELECT {vars} FROM tabular_samples) ON {names} INTO NAME column_name VALUE variance)
""".format(vars=", ".join(f"var_samp({c}) AS {c}" for c in FEATURES), names=_cols(FEATURES))

NEAREST_RANK_SQL = """
WITH long AS (
  SELECT column_name, value FROM (UNPIVOT (SELECT {cols} FROM tabular_samples) ON {cols}
                                  INTO NAME column_name VALUE value)
  WHERE NOT isnan(value)),
ranked AS (
  SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS k,
         count(*) OVER (PARTITION BY column_name) AS n FROM long),
bounds AS (
  SELECT column_name,
    max(CASE WHEN k = floor((n - 1) * {lo} + 0.5) THEN value END) AS qlo,
    max(CASE WHEN k = floor((n - 1) * {hi} + 0.5) THEN value END) AS qhi
  FROM ranked GROUP BY column_name),
fences AS (SELECT column_name, {lo_fence} AS lo, {hi_fence} AS hi FROM bounds)
SELECT sample_id, {clipped} FROM tabular_samples
"""


def _clip_sql(lo: float, hi: float, iqr: bool) -> str:
    lo_fence = "qlo - 1.5 * (qhi - qlo)" if iqr else "qlo"
    hi_fence = "qhi + 1.5 * (qhi - qlo)" if iqr else "qhi"
    clipped = ", ".join(
        f"CASE WHEN {c} IS NULL OR isnan({c}) THEN {c} "
        f"WHEN {c} < (SELECT lo FROM fences WHERE column_name = '{c}') THEN (SELECT lo FROM fences WHERE column_name = '{c}') "
        f"WHEN {c} > (SELECT hi FROM fences WHERE column_name = '{c}') THEN (SELECT hi FROM fences WHERE column_name = '{c}') "
        f"ELSE {c} END AS {c}" for c in FEATURES)
    return NEAREST_RANK_SQL.format(cols=_cols(FEATURES), lo=lo, hi=hi, lo_fence=lo_fence, hi_fence=hi_fence,
                                   clipped=clipped)


CLIP_IQR_SQL = _clip_sql(0.25, 0.75, True)
CLIP_PERCENTILE_SQL = _clip_sql(0.01, 0.99, False)

DROP_INCOMPLETE_ROWS_SQL = """
SELECT call_id, age, job, education, balance, label FROM ({bank}) b
WHERE job IS NOT NULL AND education IS NOT NULL AND balance IS NOT NULL AND marital IS NOT NULL
  AND in_default IS NOT NULL AND housing IS NOT NULL AND loan IS NOT NULL AND contact IS NOT NULL
  AND month IS NOT NULL AND poutcome IS NOT NULL AND age IS NOT NULL AND day IS NOT NULL
  AND duration IS NOT NULL AND campaign IS NOT NULL AND pdays IS NOT NULL AND previous IS NOT NULL
""".format(bank=BANK_CLEAN_SQL)

TARGET_ENCODE_SQL = """
WITH b AS ({bank}), g AS (SELECT avg(label) AS g FROM b)
SELECT call_id,
  (sum(label) OVER (PARTITION BY job) + (SELECT g FROM g)) / (count(*) OVER (PARTITION BY job) + 1.0) AS job_encoded,
  (sum(label) OVER (PARTITION BY education) + (SELECT g FROM g)) / (count(*) OVER (PARTITION BY education) + 1.0) AS education_encoded,
  (sum(label) OVER (PARTITION BY month) + (SELECT g FROM g)) / (count(*) OVER (PARTITION BY month) + 1.0) AS month_encoded
FROM b
""".format(bank=BANK_CLEAN_SQL)

IMPUTE_MODE_SQL = """
WITH b AS ({bank}),
jm AS (SELECT job FROM b WHERE job IS NOT NULL GROUP BY job ORDER BY count(*) DESC, job LIMIT 1),
em AS (SELECT education FROM b WHERE education IS NOT NULL GROUP BY education ORDER BY count(*) DESC, education LIMIT 1),
bm AS (SELECT balance FROM b WHERE balance IS NOT NULL GROUP BY balance ORDER BY count(*) DESC, CAST(balance AS VARCHAR) LIMIT 1)
SELECT call_id, coalesce(job, (SELECT job FROM jm)) AS job, coalesce(education, (SELECT education FROM em)) AS education,
       coalesce(balance, (SELECT balance FROM bm)) AS balance FROM b
""".format(bank=BANK_CLEAN_SQL)

CENSUS_STRING_COLUMNS = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex",
                         "native_country"]
LABEL_ENCODE_SQL = "WITH c AS ({census}) SELECT person_id, " + ", ".join(
    f"CAST(CASE WHEN {c} IS NULL THEN NULL ELSE dense_rank() OVER (PARTITION BY {c} IS NULL ORDER BY {c}) - 1 END AS INTEGER) AS {c}"
    for c in CENSUS_STRING_COLUMNS).replace("{", "{{").replace("}", "}}") + " FROM c"
LABEL_ENCODE_SQL = LABEL_ENCODE_SQL.format(census=CENSUS_CLEAN_SQL)

DOWNCAST_INTEGERS_SQL = """
WITH s AS (
  SELECT 'person_id' AS column_name, min(person_id) AS lo, max(person_id) AS hi, 'bigint' AS t FROM census_people
  UNION ALL SELECT 'age', min(age), max(age), 'int' FROM census_people
  UNION ALL SELECT 'fnlwgt', min(fnlwgt), max(fnlwgt), 'bigint' FROM census_people
  UNION ALL SELECT 'education_num', min(education_num), max(education_num), 'int' FROM census_people
  UNION ALL SELECT 'capital_gain', min(capital_gain), max(capital_gain), 'int' FROM census_people
  UNION ALL SELECT 'capital_loss', min(capital_loss), max(capital_loss), 'int' FROM census_people
  UNION ALL SELECT 'hours_per_week', min(hours_per_week), max(hours_per_week), 'int' FROM census_people)
SELECT column_name, CAST(lo AS BIGINT) AS min_value, CAST(hi AS BIGINT) AS max_value,
  CASE WHEN lo >= 0 THEN CASE WHEN hi < 256 THEN 'ubyte' WHEN hi < 65536 THEN 'ushort' ELSE t END
       WHEN lo >= -128 AND hi < 127 THEN 'byte' WHEN lo >= -32768 AND hi < 32767 THEN 'short' ELSE t END AS chosen_type
FROM s
"""

MINMAX_SCALE_SQL = """
WITH b AS (SELECT {bounds} FROM house_sales WHERE sheet = 'train')
SELECT sale_no, sheet, {scaled}, unit_price FROM house_sales, b
""".format(
    bounds=", ".join(f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in HOUSE_FEATURES),
    scaled=", ".join(f"CASE WHEN {c} IS NULL THEN NULL WHEN {c}_hi = {c}_lo THEN 0.0 "
                     f"ELSE ({c} - {c}_lo) / ({c}_hi - {c}_lo) END AS {c}" for c in HOUSE_FEATURES))

MINMAX_PER_SPLIT_SQL = """
WITH b AS (SELECT sheet AS s, {bounds} FROM house_sales GROUP BY sheet)
SELECT sale_no, sheet, {scaled} FROM house_sales JOIN b ON sheet = s
""".format(
    bounds=", ".join(f"min({c}) AS {c}_lo, max({c}) AS {c}_hi" for c in HOUSE_FEATURES + ["unit_price"]),
    scaled=", ".join(f"CASE WHEN {c} IS NULL THEN NULL WHEN {c}_hi = {c}_lo THEN 0.0 "
                     f"ELSE ({c} - {c}_lo) / ({c}_hi - {c}_lo) END AS {c}" for c in HOUSE_FEATURES + ["unit_price"]))

DECIMAL_YEAR_SQL = """
SELECT sale_no, transaction_date,
  CAST(make_date(CAST(floor(round(transaction_date * 1000) / 1000) AS INTEGER), 1, 1)
       + CAST(floor((round(transaction_date * 1000) - floor(round(transaction_date * 1000) / 1000) * 1000)
         * (CASE WHEN (CAST(floor(round(transaction_date * 1000) / 1000) AS INTEGER) % 4 = 0
                     AND CAST(floor(round(transaction_date * 1000) / 1000) AS INTEGER) % 100 <> 0)
                   OR CAST(floor(round(transaction_date * 1000) / 1000) AS INTEGER) % 400 = 0 THEN 366 ELSE 365 END)
         / 1000) AS INTEGER) AS DATE) AS sale_date
FROM house_sales
"""

DATE_PARTS_SQL = """
SELECT sale_no, sale_date, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(day(sale_date) AS INTEGER) AS day FROM ({decimal_year})
""".format(decimal_year=DECIMAL_YEAR_SQL)

IMAGE_NORMALIZE_SQL = """
SELECT image_id, list_transform(pixels, lambda p: (p / 255.0 - 0.1307) / 0.3081) AS pixels FROM digit_images
"""

POLYNOMIAL_BASIS_SQL = """
SELECT point_id, [1.0, x0, x1, x0 * x0, x0 * x1, x1 * x1, x0 * x0 * x0, x0 * x0 * x1, x0 * x1 * x1, x1 * x1 * x1]
  AS basis FROM toy_points WHERE dataset = 'cls'
"""


# Jobs ----------------------------------------------------------------------------

def select_sample_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.select_columns(samples(spark, data_dir), "sample_id", FEATURES, "target")


def drop_null_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_null_target(samples(spark, data_dir), "target")


def drop_incomplete_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_incomplete_rows(bank(spark, data_dir)).select(
        "call_id", "age", "job", "education", "balance", "label")


def assemble_sample_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.assemble_features(samples(spark, data_dir), "sample_id", FEATURES, "target")


def binarize_point_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_table(spark, data_dir, "toy_points")
    return t.select("point_id", "y", cleaning.binarize(F.col("y")).alias("label"),
                    cleaning.sign_class(F.col("y")).alias("sign_class"))


def downcast_census_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.downcast_plan(read_table(spark, data_dir, "census_people"))


def _impute(spark: SparkSession, data_dir: str, strategy: str, **kw) -> DataFrame:
    df = samples(spark, data_dir)
    model = Imputer(inputCols=FEATURES, strategy=strategy, **kw).fit(df)
    return model.transform(df).select("sample_id", *FEATURES)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impute(spark, data_dir, "mean")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return _impute(spark, data_dir, "median")


def impute_constant(spark: SparkSession, data_dir: str, fill_value: float = 0.0) -> DataFrame:
    return _impute(spark, data_dir, "constant", fillValue=fill_value)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    df = bank(spark, data_dir)
    model = Imputer(inputCols=["job", "education", "balance"], strategy="mode").fit(df)
    return model.transform(df).select("call_id", "job", "education", "balance")


def missing_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    df = samples(spark, data_dir)
    model = Imputer(inputCols=FEATURES, strategy="constant", addIndicator=True).fit(df)  # no statistic is needed
    return model.transform(df).select("sample_id", *[f"{c}_was_missing" for c in FEATURES])


def _clip(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    df = samples(spark, data_dir)
    return OutlierClipper(inputCols=FEATURES, **kw).fit(df).transform(df).select("sample_id", *FEATURES)


def clip_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clip(spark, data_dir, method="iqr", multiplier=1.5)


def clip_iqr_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clip(spark, data_dir, method="iqr", multiplier=1.5, relativeError=1e-4)


def clip_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clip(spark, data_dir, method="percentile", lower=0.01, upper=0.99)


def sample_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    df = samples(spark, data_dir).select("sample_id", *PAIRWISE_COLUMNS)
    return features.pairwise_interactions(df, PAIRWISE_COLUMNS, 2)


def sample_powers(spark: SparkSession, data_dir: str) -> DataFrame:
    df = samples(spark, data_dir).select("sample_id", *POWER_COLUMNS)
    return features.power_features(df, POWER_COLUMNS, 3)


def point_polynomial_basis(spark: SparkSession, data_dir: str, degree: int = 3) -> DataFrame:
    p = points(spark, data_dir, "cls")
    return p.select("point_id", features.polynomial_terms(F.col("x0"), F.col("x1"), degree).alias("basis"))


def target_encode_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    df = bank(spark, data_dir)
    cols = ["job", "education", "month"]
    model = features.fit_target_encoder(df, cols, "label", 1.0)
    return model.transform(df).select("call_id", *[f"{c}_encoded" for c in cols])


def label_encode_census(spark: SparkSession, data_dir: str) -> DataFrame:
    df = census(spark, data_dir)
    model = features.fit_label_encoder(df, CENSUS_STRING_COLUMNS)
    return model.transform(df.select("person_id", *CENSUS_STRING_COLUMNS)).select(
        "person_id", *CENSUS_STRING_COLUMNS)


def house_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    df = houses(spark, data_dir)
    model = MinMaxScaler(inputCols=HOUSE_FEATURES).fit(df.where(F.col("sheet") == "train"))
    return model.transform(df).select("sale_no", "sheet", *[F.col(c).cast("double") for c in HOUSE_FEATURES],
                                      "unit_price")


def house_minmax_per_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sheet scaled by its own bounds, label included (the literal per-split behaviour)."""
    df = houses(spark, data_dir)
    cols = HOUSE_FEATURES + ["unit_price"]
    bounds = df.groupBy("sheet").agg(*[F.min(c).alias(f"{c}__lo") for c in cols],
                                     *[F.max(c).alias(f"{c}__hi") for c in cols])
    joined = df.join(bounds, "sheet")
    return joined.select("sale_no", "sheet", *[
        minmax_expr(F.col(c), F.col(f"{c}__lo").cast("double"), F.col(f"{c}__hi").cast("double")).alias(c)
        for c in cols])


def sample_variance_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.select_by_variance(samples(spark, data_dir), FEATURES, 0.01)


def sample_correlation_selection(spark: SparkSession, data_dir: str, k: int | None = None) -> DataFrame:
    return correlation_ranking(samples(spark, data_dir), FEATURES, "target", k)


def house_sale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    df = houses(spark, data_dir)
    return df.select("sale_no", "transaction_date",
                     features.decimal_year_to_date(F.col("transaction_date")).alias("sale_date"))


def house_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = house_sale_dates(spark, data_dir)
    return d.select("sale_no", "sale_date", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"),
                    F.dayofmonth("sale_date").alias("day"))


def digit_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "digit_images")
    return df.select("image_id", features.normalize_pixels(F.col("pixels")).alias("pixels"))


def valid_image(p: int | None = None):
    ok = F.col("pixels").isNotNull() & (F.size("pixels") == F.col("height") * F.col("width"))
    if p:
        ok = ok & (F.col("height") % p == 0) & (F.col("width") % p == 0)
    return ok


def digit_patches(spark: SparkSession, data_dir: str, p: int = 7) -> DataFrame:
    """The p×p patches of every valid image; how many images were skipped is written as a report of its own."""
    df = read_table(spark, data_dir, "digit_images")
    skipped_images(df, p).write.mode("overwrite").parquet(source_folder(spark, "digit_patches_report", data_dir))
    good = df.where(valid_image(p))
    return good.select("image_id", F.posexplode(features.image_patches(
        F.col("pixels"), F.col("height"), F.col("width"), p)).alias("patch_index", "pixels")).select(
        "image_id", F.col("patch_index").cast("int"), "pixels")


def skipped_images(images: DataFrame, p: int = 7) -> DataFrame:
    """One row, n_skipped: images that cannot be cut into patches (null or wrong pixel count)."""
    return images.agg(F.count_if(~F.coalesce(valid_image(p), F.lit(False))).alias("n_skipped"))


def sample_transform_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median imputation, IQR clipping and min-max scaling fitted on train, applied to every split.

    The fitted chain is saved as a PipelineModel in the source's folder ``sample_transform_model``, for new rows.
    """
    split = cut_lineage(stratified_split(samples(spark, data_dir), "sample_id", "target"))
    chain = Pipeline(stages=[Imputer(inputCols=FEATURES, strategy="median"),
                             OutlierClipper(inputCols=FEATURES, method="iqr", multiplier=1.5),
                             MinMaxScaler(inputCols=FEATURES)])
    model = chain.fit(split.where(F.col("split") == "train"))
    model.write().overwrite().save(source_folder(spark, "sample_transform_model", data_dir))
    return model.transform(split).select("sample_id", "split", *FEATURES, "target")



def feature_drift_report(spark: SparkSession, data_dir: str, baseline: str = "batch_a") -> DataFrame:
    """How far every feature of the later export batches has moved from the batch that served for training."""
    return distribution_shift(samples(spark, data_dir), FEATURES, "source_file", baseline)
