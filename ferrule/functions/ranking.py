"""Running totals and row ranks without a single-partition window.

A window ordered over a whole table (or over a few large groups) runs in one task. Here Spark deals the rows
over ranges of (group, order), however large a group is; every range is summed on its own, and a range that goes on
with a group of an earlier one adds that group's total so far. There is at most one such total per range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrule.session import cut_lineage


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null, keeping one copy of each key column."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_jk_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_jk_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_jk_{k}" for k in keys])


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    values: Mapping[str, Column],
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Add inclusive running sums of ``values`` within each group, in ascending ``order_cols`` order.

    Order columns should make the order total. Spark chooses the number of ranges, unless
    ``rows_per_bucket`` asks for ranges of about that many rows, which costs a count.
    """
    groups, order = list(group_cols), [F.col(c) if isinstance(c, str) else c for c in order_cols]
    rows = df.withColumns({f"_rs_v_{name}": expr for name, expr in values.items()})
    ranges = [] if rows_per_bucket is None else [max(1, -(-df.count() // rows_per_bucket))]
    # Range bounds are drawn from a sample, so the ranges are written once and read by both uses below.
    rows = cut_lineage(rows.repartitionByRange(*ranges, *groups, *order).withColumn("_rs_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*(groups or [F.lit(0)])).orderBy("_rs_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_rs_range", *groups).agg(*[F.sum(f"_rs_v_{name}").alias(f"_rs_t_{name}") for name in values])
    carried = totals.select("_rs_range", *groups, F.count(F.lit(1)).over(earlier).alias("_rs_n"), *[
        F.sum(f"_rs_t_{name}").over(earlier).alias(f"_rs_o_{name}") for name in values]).where("_rs_n > 0")
    rows = join_on_keys(rows, F.broadcast(carried), ["_rs_range", *groups], "left")
    inside = Window.partitionBy("_rs_range", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {name: F.sum(f"_rs_v_{name}").over(inside) + F.coalesce(f"_rs_o_{name}", F.lit(0)) for name in values}
    rows = rows.withColumns(sums)
    return rows.drop(*[c for c in rows.columns if c.startswith("_rs_")])


def row_rank(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    group_cols: Sequence[str] = (),
    name: str = "rank",
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group in ``order_cols`` order."""
    return running_sums(df, group_cols, order_cols, {name: F.lit(1).cast("long")}, rows_per_bucket)


def join_null_safe(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` treating null as a value of its own (null matches null)."""
    return join_on_keys(left, right, [key], how)
