"""Projections, filters, validation and type narrowing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def select_columns(df: DataFrame, key: str, feature_columns: Sequence[str] | None = None,
                   target: str = "target", drop: Sequence[str] | None = None) -> DataFrame:
    """Keep ``key``, the features in the given order and the target, or drop named columns.

    Naming a column the table lacks raises ``ValueError``.
    """
    have = set(df.columns)
    if drop is not None:
        missing = [c for c in drop if c not in have]
        if missing:
            raise ValueError(f"columns not in table: {missing}")
        return df.drop(*drop)
    if feature_columns is None:
        feature_columns = [c for c in df.columns if c.startswith("feature_")]
    wanted = [key, *feature_columns, target]
    missing = [c for c in wanted if c not in have]
    if missing:
        raise ValueError(f"columns not in table: {missing}")
    return df.select(*wanted)


def drop_null_target(df: DataFrame, target: str) -> DataFrame:
    """Rows whose target is present; NaN features are kept."""
    return df.where(F.col(target).isNotNull())


def drop_incomplete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows without a null in any (or any listed) column."""
    return df.na.drop("any", subset=list(subset) if subset else None)


def assemble_features(df: DataFrame, key: str, features: Sequence[str], label: str,
                      add_bias: bool = False) -> DataFrame:
    """(key, features array<double>, label): values in order, 1.0 first when ``add_bias``; nulls stay."""
    vals = [F.col(c).cast("double") for c in features]
    if add_bias:
        vals = [F.lit(1.0)] + vals
    return df.select(F.col(key), F.array(*vals).alias("features"), F.col(label).alias("label"))


def binarize(y) -> "F.Column":
    """1 when y > 0, else 0; null stays null."""
    return F.when(y.isNull(), F.lit(None).cast("int")).when(y > 0, F.lit(1)).otherwise(F.lit(0))


def sign_class(y) -> "F.Column":
    return F.signum(y).cast("int")


def downcast_plan(df: DataFrame) -> DataFrame:
    """(column_name, min_value, max_value, chosen_type) for every integer column, from one aggregation.

    Non-negative columns become 'ubyte' (max < 256) or 'ushort' (max < 65536);
    signed ones 'byte' within [-128, 127) or 'short' within [-32768, 32767);
    otherwise the type is kept.
    """
    ints = [f for f in df.schema.fields if isinstance(f.dataType, IntegralType)]
    aggs = []
    for f in ints:
        aggs.append(F.struct(F.lit(f.name).alias("column_name"),
                             F.min(f.name).cast("long").alias("min_value"),
                             F.max(f.name).cast("long").alias("max_value"),
                             F.lit(f.dataType.simpleString()).alias("type")).alias(f.name))
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[F.col(f.name) for f in ints])).alias("c")).select("c.*")
    lo, hi = F.col("min_value"), F.col("max_value")
    unchanged = F.when(F.col("type") == "bigint", F.lit("bigint")).otherwise(F.col("type"))
    chosen = (F.when(lo.isNull(), unchanged)
              .when(lo >= 0, F.when(hi < 256, F.lit("ubyte")).when(hi < 65536, F.lit("ushort")).otherwise(unchanged))
              .when((lo >= -128) & (hi < 127), F.lit("byte"))
              .when((lo >= -32768) & (hi < 32767), F.lit("short"))
              .otherwise(unchanged))
    return long.select("column_name", "min_value", "max_value", chosen.alias("chosen_type"))


SPARK_TYPE_FOR = {"ubyte": "smallint", "ushort": "int", "byte": "tinyint", "short": "smallint"}


def apply_downcast(df: DataFrame, plan: dict[str, str]) -> DataFrame:
    """Cast columns to the narrowest signed Spark type holding the chosen range.

    Spark has no unsigned types, so 'ubyte' maps to smallint and 'ushort' to int.
    """
    return df.select(*[F.col(c).cast(SPARK_TYPE_FOR[plan[c]]).alias(c) if plan.get(c) in SPARK_TYPE_FOR
                       else F.col(c) for c in df.columns])


def validate_table(df: DataFrame) -> DataFrame:
    """(column_name, n_rows, n_null, ok) from one aggregation; ok is false for every column of an empty table."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    long = wide.unpivot(["__rows"], df.columns, "column_name", "n_null")
    return long.select("column_name", F.col("__rows").alias("n_rows"), F.col("n_null").cast("long").alias("n_null"),
                       (F.col("__rows") > 0).alias("ok"))


class EmptyTableError(ValueError):
    """Raised when a table that must hold rows is empty."""


def require_rows(report: DataFrame) -> DataFrame:
    """Fail on an empty table, given ``validate_table``'s report (one small action)."""
    row = report.agg(F.max("n_rows").alias("n")).first()
    if not row or not row["n"]:
        raise EmptyTableError("table is empty")
    return report
