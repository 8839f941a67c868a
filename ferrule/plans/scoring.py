"""Scoring jobs: stored networks over sample rows and received requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators import evaluation, neural
from ferrule.plans.common import FEATURES, samples
from ferrule.plans.tables import source_folder
from ferrule.session import read_table

N_INPUTS = 20
PAYLOAD_SCHEMA = "struct<features: array<string>, batch: array<array<string>>>"


def complete_rows(df: DataFrame) -> DataFrame:
    ok = F.lit(True)
    for c in FEATURES:
        ok = ok & F.col(c).isNotNull()
    return df.where(ok)


def score_samples(spark: SparkSession, data_dir: str, version: str = "v2") -> DataFrame:
    """Logits of the stored two-layer network for every sample row without a missing feature."""
    layers = neural.load_dense_layers(read_table(spark, data_dir, "model_params"), version)
    rows = complete_rows(samples(spark, data_dir))
    return rows.select("sample_id", neural.dense_logits([F.col(c) for c in FEATURES], layers).alias("logits"),
                       "target")


def logits_to_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    s = score_samples(spark, data_dir)
    p = neural.softmax(F.col("logits"))
    return s.select("sample_id", p.alias("probabilities"), neural.argmax(F.col("logits")).alias("prediction"),
                    F.array_max(p).alias("confidence"))


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy over rows (not over batch means) and accuracy, per stored version."""
    out = None
    for version in ("v1", "v2"):
        s = score_samples(spark, data_dir, version).where(F.col("target").isNotNull())
        agg = s.agg(F.lit(version).alias("model_version"), F.count(F.lit(1)).alias("n"),
                    F.avg(-neural.log_softmax_at(F.col("logits"), F.col("target"))).alias("loss"),
                    F.avg((neural.argmax(F.col("logits")) == F.col("target")).cast("double")).alias("accuracy"))
        out = agg if out is None else out.unionByName(agg)
    return out


def judged_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete samples with a target of 0 or 1."""
    rows = complete_rows(samples(spark, data_dir)).where(F.col("target").isin(0, 1))
    return rows.where(~F.exists(F.array(*[F.col(c) for c in FEATURES]), F.isnan))


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking quality and calibration of every stored network version on the labelled samples."""
    params = read_table(spark, data_dir, "model_params")
    versions = [r[0] for r in params.select("model_version").distinct().orderBy("model_version").collect()]
    scores = []
    for version in versions:
        logits = neural.dense_logits([F.col(c) for c in FEATURES], neural.load_dense_layers(params, version))
        scores.append(F.struct(F.lit(version).alias("model_version"),
                               F.aggregate(logits, F.lit(0.0), lambda before, z: z - before).alias("score")))
    rows = judged_samples(spark, data_dir).select("target", F.array(*scores).alias("scores"))
    right = F.filter("scores", lambda s: (s["score"] > 0).cast("int") == F.col("target"))
    rows = rows.withColumn("right", right).select("target", F.when(F.size("right") == 1, F.col("right")[0]["model_version"]).alias(
        "alone"), F.inline("scores")).withColumn("p", 1 / (1 + F.exp(-F.col("score")))).persist()
    alone = rows.groupBy("model_version").agg(F.count_if(F.col("alone") == F.col("model_version")).alias("n_right_alone"))
    return evaluation.calibration(rows, "model_version", "p", "target").join(
        evaluation.ranking_quality(rows, "model_version", "score", "target"), "model_version").join(alone, "model_version").select(
        "model_version", "n", "auc", "brier", "calibration_error", "n_right_alone")


def permutation_importance(spark: SparkSession, data_dir: str, version: str = "v2") -> DataFrame:
    """Loss and accuracy of a stored network after each feature's values are shuffled among the samples."""
    layers = neural.load_dense_layers(read_table(spark, data_dir, "model_params"), version)
    rows = judged_samples(spark, data_dir).select("sample_id", "target", *FEATURES)

    def judged(df: DataFrame) -> DataFrame:
        scored = df.withColumn("logits", neural.dense_logits([F.col(c) for c in FEATURES], layers))
        return scored.withColumns({"loss": -neural.log_softmax_at(F.col("logits"), F.col("target")),
                                   "right": (neural.argmax(F.col("logits")) == F.col("target")).cast("double")})

    shuffled = judged(evaluation.permuted_features(rows, "sample_id", FEATURES)).groupBy("feature").agg(
        F.avg("loss").alias("permuted_loss"), F.avg("right").alias("permuted_accuracy"))
    loss = judged(rows).agg(F.avg("loss")).first()[0]
    return shuffled.select("feature", F.lit(loss).cast("double").alias("loss"), "permuted_loss", "permuted_accuracy")


# Requests --------------------------------------------------------------------------

def earliest_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: the earliest received copy."""
    best = F.min(F.struct("received_at", "client", "payload")).alias("b")
    return requests.groupBy("request_id").agg(best).select("request_id", "b.received_at", "b.client", "b.payload")


def _numbers(values: Column) -> Column:
    return F.transform(values, lambda v: v.try_cast("double"))


def _vector_error(values: Column, what: str) -> Column:
    nums = _numbers(values)
    return (F.when(values.isNull(), F.lit(f"{what} is missing or not a list"))
            .when(F.size(values) != N_INPUTS, F.lit(f"{what} must hold exactly {N_INPUTS} numbers"))
            .when(~F.forall(nums, lambda v: v.isNotNull()), F.lit(f"{what} must hold only numbers")))


def request_items(requests: DataFrame) -> DataFrame:
    """(request_id, received_at, client, item, x, error): item 0 is features, item i the i-th batch list."""
    parsed = requests.withColumn("__j", F.from_json("payload", PAYLOAD_SCHEMA))
    raw_batch = F.get_json_object("payload", "$.batch")
    payload_error = (F.when(F.col("payload").isNull(), F.lit("payload is null"))
                     .when(F.trim("payload") == "", F.lit("payload is empty"))
                     .when(F.get_json_object("payload", "$").isNull() | F.col("__j").isNull(),
                           F.lit("payload is not valid JSON"))
                     .otherwise(_vector_error(F.col("__j.features"), "features")))
    items = F.concat(
        F.array(F.struct(F.col("__j.features").alias("v"), F.lit(None).cast("string").alias("bad"))),
        F.when(raw_batch.isNotNull() & F.col("__j.batch").isNull(),
               F.array(F.struct(F.lit(None).cast("array<string>").alias("v"),
                                F.lit("batch is not a list of lists").alias("bad"))))
        .otherwise(F.transform(F.coalesce(F.col("__j.batch"), F.array().cast("array<array<string>>")),
                               lambda v: F.struct(v.alias("v"), F.lit(None).cast("string").alias("bad")))))
    base = parsed.select("request_id", "received_at", "client", payload_error.alias("__perr"), items.alias("__items"))
    exploded = base.select("request_id", "received_at", "client", "__perr",
                           F.posexplode("__items").alias("item", "__it"))
    exploded = exploded.where(F.col("__perr").isNull() | (F.col("item") == 0))
    err = F.when(F.col("__perr").isNotNull(), F.col("__perr")).when(F.col("__it.bad").isNotNull(), F.col("__it.bad")) \
        .otherwise(_vector_error(F.col("__it.v"), "features"))
    err = F.when(F.col("item") > 0, F.regexp_replace(err, "^features", "batch item")).otherwise(err)
    return exploded.select("request_id", F.col("item").cast("int"), "received_at", "client",
                           _numbers(F.col("__it.v")).alias("x"), err.alias("error"))


def score_items(items: DataFrame, layers, version: str) -> DataFrame:
    logits = neural.dense_logits(F.col("x"), layers)
    ok = F.col("error").isNull()
    probs = neural.softmax(F.col("__logits"))
    scored = items.withColumn("__logits", F.when(ok, logits))
    return scored.select(
        "request_id", "item", "received_at", "client",
        F.when(ok, neural.argmax(F.col("__logits"))).alias("prediction"),
        F.when(ok, probs).alias("probabilities"),
        F.when(ok, F.array_max(probs)).alias("confidence"),
        F.lit(version).alias("model_version"), "error")


def score_requests(requests: DataFrame, layers, version: str) -> DataFrame:
    return score_items(request_items(earliest_requests(requests)), layers, version)


def batch_scoring(spark: SparkSession, data_dir: str, version: str = "v2") -> DataFrame:
    """Score every received request (or give its error) and write the scored table."""
    layers = neural.load_dense_layers(read_table(spark, data_dir, "model_params"), version)
    scored = score_requests(read_table(spark, data_dir, "score_requests"), layers, version)
    out = source_folder(spark, "scored_requests", data_dir)
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def scoring_service_metrics(spark: SparkSession, data_dir: str, version: str = "v2") -> DataFrame:
    """Requests, predictions, errors and retries of the scoring service per UTC day and client."""
    requests = read_table(spark, data_dir, "score_requests")
    scored = score_requests(requests, neural.load_dense_layers(read_table(spark, data_dir, "model_params"), version), version)
    right = F.col("error").isNull()
    per_request = scored.groupBy("request_id").agg(
        F.min("received_at").alias("received_at"), F.min("client").alias("client"), F.count_if(right).alias("n"),
        F.count_if(~right).alias("errors"), F.sum("prediction").alias("ones"), F.sum("confidence").alias("confidence"))
    received = requests.groupBy("request_id").agg(F.count(F.lit(1)).alias("received"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int")).alias("day")
    n = F.nullif(F.sum("n"), F.lit(0))
    return per_request.join(received, "request_id").groupBy(day, "client").agg(
        F.count(F.lit(1)).alias("requests_total"), F.sum("n").alias("predictions_total"), F.sum("errors").alias("errors_total"),
        F.sum(F.col("received") - 1).alias("retries_total"), (F.sum("ones") / n).alias("class_1_share"),
        (F.sum("confidence") / n).alias("mean_confidence"))
