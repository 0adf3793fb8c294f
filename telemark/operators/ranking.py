"""Running totals and positions within groups, without one task per group.

A window ``PARTITION BY group ORDER BY ...`` sends every row of a group to
one task.  For a category dictionary that is one task per column, and a
high-cardinality column (balances, free-text junk) can hold most of the
rows.  Here the rows are range-partitioned on (group, order) instead, so a
group may span many balanced partitions:

1. each partition computes running totals of its own slice of each group;
2. a small table of per-(partition, group) totals, at most
   ``partitions x groups`` rows, gives every slice the totals of the slices
   before it (a broadcast of proven size);
3. adding the two gives the exact running total.

The range-partitioned rows are checkpointed with their partition number
before the two branches read them: range bounds come from sampling, and
a recomputed exchange could draw other bounds, so both branches must see
one materialised assignment (which also survives lost executors).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.session import cut_lineage

_PID = "_rt_pid"


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    sums: dict[str, str | Column],
    partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running sums within each group, in ``order_cols`` order.

    ``sums`` maps each output column to the column (or expression) summed.
    Rows should be unique on group and order columns; rows that tie get
    distinct, arbitrary places among themselves.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    orders = [_as_col(c) for c in order_cols]
    staged = df
    value_names = {}
    for i, (out, src) in enumerate(sums.items()):
        name = f"_rt_v{i}"
        staged = staged.withColumn(name, _as_col(src))
        value_names[out] = name
    ranged = cut_lineage(
        staged.repartitionByRange(n, *[F.col(g) for g in group_cols], *orders).withColumn(
            _PID, F.spark_partition_id()
        )
    )

    local = Window.partitionBy(_PID, *group_cols).orderBy(*orders).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_local = ranged
    for out, name in value_names.items():
        with_local = with_local.withColumn(f"{name}_local", F.sum(name).over(local))

    totals = ranged.groupBy(_PID, *group_cols).agg(
        *[F.sum(name).alias(f"{name}_slice") for name in value_names.values()]
    )
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID,
        *group_cols,
        *[
            F.coalesce(F.sum(f"{name}_slice").over(before), F.lit(0)).alias(f"{name}_offset")
            for name in value_names.values()
        ],
    )
    joined = with_local.join(F.broadcast(offsets), [_PID, *group_cols])
    for out, name in value_names.items():
        joined = joined.withColumn(out, F.col(f"{name}_local") + F.col(f"{name}_offset"))
    drop = [_PID] + [c for name in value_names.values() for c in (name, f"{name}_local", f"{name}_offset")]
    return joined.drop(*drop)


def position_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row within its group, in order."""
    ranked = running_totals(df, group_cols, order_cols, {out: F.lit(1)}, partitions)
    return ranked.withColumn(out, (F.col(out) - 1).cast("int"))
