"""Loaders that turn raw exported tables into clean, typed, deduplicated ones.

Each ``clean_*`` function is a pure DataFrame transform; each ``load_*`` function
reads a source, cleans it, writes the result and returns the written table
together with a small report DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@dataclass
class LoadResult:
    """A written table and the report describing how it was made."""

    table: DataFrame
    report: DataFrame
    path: str


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def null_report(df: DataFrame, rows_read: Column | int | None = None) -> DataFrame:
    """One aggregation giving rows kept and nulls per column, as (column_name, n_null, rows_kept)."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(c) for c in df.columns
    ]
    wide = df.agg(*aggs)
    long = wide.unpivot(["__rows"], df.columns, "column_name", "n_null")
    return long.select("column_name", "n_null", F.col("__rows").alias("rows_kept"))


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


# Census records -------------------------------------------------------------

def clean_census(raw: DataFrame) -> DataFrame:
    """Trim strings, turn the '?' token into null, unify the income spelling, add over_50k.

    Exact repeated rows are kept once. Numeric columns pass unchanged.
    """
    distinct = raw.dropDuplicates()
    strings = set(_string_columns(raw))
    cols = []
    for c in raw.columns:
        if c in strings:
            t = F.trim(F.col(c))
            t = F.when(t == "?", F.lit(None).cast("string")).otherwise(t)
            if c == "income":
                t = F.regexp_replace(t, r"\.$", "")
            cols.append(t.alias(c))
        else:
            cols.append(F.col(c))
    out = distinct.select(*cols)
    return out.withColumn("over_50k", (F.col("income") == ">50K").cast("int"))


def load_census(spark: SparkSession, source: str, output: str) -> LoadResult:
    raw = spark.read.parquet(source)
    table = _write(clean_census(raw), output)
    report = null_report(table).withColumn("rows_read", F.lit(raw.count()))
    return LoadResult(table, report, output)


# Marketing calls --------------------------------------------------------------

def clean_bank_calls(raw: DataFrame) -> DataFrame:
    """Keep each call once, trim and lower-case every string, and turn y into a 0/1 label."""
    distinct = raw.dropDuplicates()
    strings = set(_string_columns(raw))
    cols = [F.lower(F.trim(F.col(c))).alias(c) if c in strings else F.col(c) for c in raw.columns]
    out = distinct.select(*cols)
    return out.withColumn("label", (F.col("y") == "yes").cast("int")).drop("y")


def load_bank_calls(spark: SparkSession, source: str, output: str) -> LoadResult:
    raw = spark.read.parquet(source)
    table = _write(clean_bank_calls(raw), output)
    return LoadResult(table, null_report(table), output)


# Logged agent steps ---------------------------------------------------------------

TAXI_STATES = 500
TAXI_ACTIONS = 6
CARTPOLE_OBS = 4
CARTPOLE_ACTIONS = 2


def step_violation(env: Column | None = None) -> Column:
    """Reason a logged step breaks its environment's rules, or null when it is good."""
    env = F.col("env") if env is None else env
    state, action, obs = F.col("state"), F.col("action"), F.col("obs")
    taxi = env == "taxi"
    cart = env == "cartpole"
    return (
        F.when(taxi & state.isNull(), F.lit("taxi state is null"))
        .when(taxi & ((state < 0) | (state >= TAXI_STATES)), F.lit("taxi state out of range"))
        .when(taxi & ((action < 0) | (action >= TAXI_ACTIONS)), F.lit("taxi action out of range"))
        .when(cart & (obs.isNull() | (F.size(obs) != CARTPOLE_OBS)), F.lit("cartpole obs must hold 4 values"))
        .when(cart & ((action < 0) | (action >= CARTPOLE_ACTIONS)), F.lit("cartpole action out of range"))
        .when(~(taxi | cart), F.lit("unknown env"))
    )


def clean_policy(col: Column) -> Column:
    return F.lower(F.trim(col))


STEP_KEY = ["episode_id", "step"]


def dedup_steps(raw: DataFrame) -> DataFrame:
    """Exact copies of a logged step are kept once; the policy name is trimmed and lower-cased.

    Retried log lines are exact copies sharing (episode_id, step), so deduplicating
    on that key keeps the same rows as a full-row distinct while hashing two
    columns instead of every column (arrays included).
    """
    return raw.dropDuplicates(STEP_KEY).withColumn("policy", clean_policy(F.col("policy")))


def split_steps(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good steps, quarantined steps with a ``reason`` column)."""
    checked = dedup_steps(raw).withColumn("reason", step_violation())
    good = checked.where(F.col("reason").isNull()).drop("reason")
    bad = checked.where(F.col("reason").isNotNull())
    return good, bad


def good_steps(raw: DataFrame) -> DataFrame:
    return split_steps(raw)[0]


def load_episode_steps(spark: SparkSession, source: str, output: str, quarantine: str) -> LoadResult:
    raw = spark.read.parquet(source)
    checked = dedup_steps(raw).withColumn("reason", step_violation())
    good = _write(checked.where(F.col("reason").isNull()).drop("reason"), output)
    bad = _write(checked.where(F.col("reason").isNotNull()), quarantine)
    counts = (raw.select(F.lit("rows_read").alias("item"))
              .unionByName(good.select(F.lit("rows_good").alias("item")))
              .unionByName(bad.select(F.lit("rows_quarantined").alias("item"))))
    report = counts.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    totals = {r["item"]: r["n"] for r in report.collect()}
    removed = totals.get("rows_read", 0) - totals.get("rows_good", 0) - totals.get("rows_quarantined", 0)
    report = report.unionByName(spark.createDataFrame([("copies_removed", removed)], "item string, n long"))
    return LoadResult(good, report, output)


# Run metrics --------------------------------------------------------------------

RUN_METRIC_KEY = ["run_id", "epoch", "metric"]


def normalize_metric_rows(raw: DataFrame) -> DataFrame:
    """Metric names trimmed and lower-cased first, then exact copies kept once."""
    return raw.withColumn("metric", F.lower(F.trim(F.col("metric")))).dropDuplicates()


def latest_per_key(rows: DataFrame, key: list[str], time_col: str = "logged_at") -> DataFrame:
    """One row per key: the one with the latest ``time_col`` (ties by the remaining columns)."""
    rest = [c for c in rows.columns if c not in key and c != time_col]
    best = F.max(F.struct(F.col(time_col), *[F.col(c) for c in rest])).alias("__best")
    return rows.groupBy(*key).agg(best).select(
        *key, *[F.col(f"__best.{c}").alias(c) for c in rest], F.col(f"__best.{time_col}").alias(time_col)
    )


def clean_run_metrics(raw: DataFrame) -> DataFrame:
    """One current row per (run_id, epoch, metric); a resumed run's latest log wins."""
    cur = latest_per_key(normalize_metric_rows(raw), RUN_METRIC_KEY)
    return cur.select("run_id", "epoch", "metric", "step", "value", "logged_at")


def upsert_run_metrics(new_rows: DataFrame, table_path: str) -> DataFrame:
    """Append normalised rows to the metric table; reading it resolves the latest per key.

    Appends are cheap and idempotent to re-read: the current value of a key is the
    row with the latest ``logged_at`` among all appended rows (merge on read).
    """
    normalize_metric_rows(new_rows).write.mode("append").parquet(table_path)
    return read_run_metrics(new_rows.sparkSession, table_path)


def read_run_metrics(spark: SparkSession, table_path: str) -> DataFrame:
    return clean_run_metrics(spark.read.parquet(table_path))
