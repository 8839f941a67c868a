"""Exact order statistics that scale: count values first, then locate positions.

Counting ``(group, value)`` pairs collapses repeated values (a hot value costs
one row), running counts come from ``running_sums``, and each requested
position is found by a range test against the running count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.functions.ranking import join_on_keys, running_sums


def long_format(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (),
                name_col: str = "column_name", value_col: str = "value") -> DataFrame:
    """One row per input row and column: ``ids``, the column name and its value as double."""
    cast = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in columns])
    return cast.unpivot(list(ids), list(columns), name_col, value_col)


def order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    positions: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Values at 0-based positions of each group's sorted non-null, non-NaN values.

    ``positions`` maps an output name to a function of the group's count ``n``
    giving the position. Returns ``group_cols``, ``n`` and one column per name.
    Groups without any usable value are absent.
    """
    group_cols = list(group_cols)
    v = F.col(value_col)
    clean = df.select(*group_cols, v.alias("__v")).where(v.isNotNull() & ~F.isnan(v))
    counts = clean.groupBy(*group_cols, "__v").agg(F.count(F.lit(1)).alias("__c"))
    cum = running_sums(counts, group_cols, ["__v"], {"__cum": F.col("__c")})
    before = F.col("__cum") - F.col("__c")
    if not group_cols:
        # One group: its size is a single number, so positions become literals and no join is needed.
        n = counts.agg(F.sum("__c")).first()[0]
        if not n:
            return counts.sparkSession.createDataFrame([], "n long, " + ", ".join(f"`{k}` double" for k in positions))
        spark_n = F.lit(n)
        ks = {name: fn(spark_n).cast("long") for name, fn in positions.items()}
        return cum.agg(F.lit(n).cast("long").alias("n"), *[
            F.max(F.when((before <= k) & (k < F.col("__cum")), F.col("__v"))).alias(name) for name, k in ks.items()])
    sizes = counts.groupBy(*group_cols).agg(F.sum("__c").alias("n"))
    targets = sizes.select(
        *group_cols,
        "n",
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("__name"), fn(F.col("n")).cast("long").alias("__k"))
                      for name, fn in positions.items()])
        ).alias("__t"),
    ).select(*group_cols, "n", "__t.__name", "__t.__k")
    hit = join_on_keys(cum, targets, group_cols).where((before <= F.col("__k")) & (F.col("__k") < F.col("__cum")))
    return hit.groupBy(*group_cols).agg(
        F.max("n").alias("n"),
        *[F.max(F.when(F.col("__name") == name, F.col("__v"))).alias(name) for name in positions],
    )


def nearest_rank_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                           levels: Mapping[str, float]) -> DataFrame:
    """Nearest-rank quantiles: element ``floor((n - 1) q + 0.5)`` of the sorted values."""
    positions = {name: (lambda n, q=q: F.floor((n - 1) * F.lit(q) + F.lit(0.5)))
                 for name, q in levels.items()}
    return order_statistics(df, group_cols, value_col, positions)


def exact_medians(df: DataFrame, group_cols: Sequence[str], value_col: str,
                  name: str = "median") -> DataFrame:
    """Median per group: the middle value, or the mean of the two middle values."""
    stats = order_statistics(df, group_cols, value_col, {
        "__lo": lambda n: F.floor((n - 1) / F.lit(2)),
        "__hi": lambda n: F.ceil((n - 1) / F.lit(2)),
    })
    return stats.select(*group_cols, "n", ((F.col("__lo") + F.col("__hi")) / 2).alias(name))
