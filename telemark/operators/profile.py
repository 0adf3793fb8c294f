"""Column profiles computed in one aggregation pass each.

Each profile is a single ``agg`` over the table (map-side partial
aggregates, no shuffle of rows), whose one wide result row is turned into
one row per column with ``explode``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# White space removed from both ends before testing for blank or 'unknown'.
WHITE_SPACE = " \t\n\r\f\u000b"


def _strip(c: Column) -> Column:
    return F.btrim(c, F.lit(WHITE_SPACE))


def _rows(wide: DataFrame, structs: list[Column]) -> DataFrame:
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def null_profile(df: DataFrame) -> DataFrame:
    """``(col_name, n_rows, n_null, n_blank, n_unknown)`` for every column.

    Blank: a text value that is empty once surrounding white space is
    removed.  Unknown: a text value equal to ``'unknown'`` after trimming,
    ignoring case.  Both are 0 for non-text columns.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.sum(c.isNull().cast("long")).alias(f"{f.name}__null"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.sum((c.isNotNull() & (_strip(c) == "")).cast("long")).alias(f"{f.name}__blank"))
            aggs.append(F.sum((F.lower(_strip(c)) == "unknown").cast("long")).alias(f"{f.name}__unknown"))
    wide = df.agg(*aggs)
    structs = []
    for f in df.schema.fields:
        text = isinstance(f.dataType, T.StringType)
        structs.append(F.struct(
            F.lit(f.name).alias("col_name"),
            F.col("_n").cast("bigint").alias("n_rows"),
            F.coalesce(F.col(f"{f.name}__null"), F.lit(0)).cast("bigint").alias("n_null"),
            (F.coalesce(F.col(f"{f.name}__blank"), F.lit(0)) if text else F.lit(0)).cast("bigint").alias("n_blank"),
            (F.coalesce(F.col(f"{f.name}__unknown"), F.lit(0)) if text else F.lit(0)).cast("bigint").alias("n_unknown"),
        ))
    return _rows(wide, structs)


def numeric_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(col_name, n, n_null, min, max, mean, stddev)``; stddev is the sample one."""
    aggs = []
    for c in cols:
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"{c}__n"), F.sum(v.isNull().cast("long")).alias(f"{c}__null"),
            F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
            F.avg(v.cast("double")).alias(f"{c}__mean"), F.stddev_samp(v.cast("double")).alias(f"{c}__sd"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("col_name"),
            F.col(f"{c}__n").cast("bigint").alias("n"),
            F.coalesce(F.col(f"{c}__null"), F.lit(0)).cast("bigint").alias("n_null"),
            F.col(f"{c}__min").cast("bigint").alias("min"),
            F.col(f"{c}__max").cast("bigint").alias("max"),
            F.col(f"{c}__mean").alias("mean"),
            F.when(F.col(f"{c}__n") < 2, F.lit(None).cast("double")).otherwise(F.col(f"{c}__sd")).alias("stddev"),
        )
        for c in cols
    ]
    return _rows(wide, structs)


def approx_quantiles(df: DataFrame, cols: Sequence[str], probabilities: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """``(col_name, q, value)`` from one pass of mergeable quantile sketches.

    The rank error is at most ``n / accuracy``.
    """
    qs = F.array(*[F.lit(float(q)) for q in probabilities])
    wide = df.agg(*[F.percentile_approx(F.col(c), qs, accuracy).alias(c) for c in cols])
    structs = [
        F.struct(F.lit(c).alias("col_name"), F.lit(float(q)).alias("q"), F.col(c)[i].cast("bigint").alias("value"))
        for c in cols
        for i, q in enumerate(probabilities)
    ]
    return _rows(wide, structs).where(F.col("value").isNotNull())


def approx_distinct(df: DataFrame, log_size: int = 14) -> DataFrame:
    """``(col_name, approx_distinct)`` for every column, from one sketch each.

    Values are compared through their exact text form; a column without values
    gives 0.  A sketch of ``2 ** log_size`` cells errs by about 1% at 14.
    """
    # Sketches pass over empty strings, so every value gets a character in front.
    value = lambda name: F.concat(F.lit("="), F.col(f"`{name}`").cast("string"))
    wide = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(value(c), log_size)).alias(f"n{i}") for i, c in enumerate(df.columns)])
    return _rows(wide, [
        F.struct(F.lit(c).alias("col_name"), F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("bigint").alias("approx_distinct"))
        for i, c in enumerate(df.columns)
    ])
