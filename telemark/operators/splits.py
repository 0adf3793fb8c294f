"""Exact split statistics of numeric features for a binary label.

For every feature the distinct values are counted (with their positive
labels) in one aggregation over an exploded (feature, value) view.  Running
totals over the sorted distinct values -- computed without one task per
feature, see :mod:`telemark.operators.ranking` -- give, for the boundary
after each value, the rows and positives on its left.  The midpoint to the
next distinct value is the threshold of that boundary (left holds
``value <= threshold``).  The work and the data moved grow with the number
of distinct values, not with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.operators.ranking import running_totals


def value_label_counts(df: DataFrame, features: dict[str, Column], label: Column) -> DataFrame:
    """``(feature, value, cnt, pos)`` over rows where the feature is not NULL."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(name).alias("feature"), expr.cast("double").alias("value")) for name, expr in features.items()])
    ).alias("_p")
    long = df.select(label.cast("double").alias("_label"), pairs).select("_label", "_p.feature", "_p.value")
    return long.where(F.col("value").isNotNull()).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("_label").alias("pos")
    )


def boundaries(counts: DataFrame) -> DataFrame:
    """One row per boundary between consecutive distinct values of a feature.

    Columns: feature, threshold (midpoint), left_n, left_pos, n, pos,
    n_values (distinct values of the feature).
    """
    cum = running_totals(counts, ["feature"], ["value"], {"left_n": "cnt", "left_pos": "pos", "ord": F.lit(1)})
    # Totals come from the materialised running totals, not from a second scan.
    totals = cum.groupBy("feature").agg(
        F.sum("cnt").alias("n"), F.sum("pos").alias("pos_total"), F.count(F.lit(1)).alias("n_values")
    )
    nxt = cum.select("feature", (F.col("ord") - 1).alias("ord"), F.col("value").alias("next_value"))
    joined = cum.join(nxt, ["feature", "ord"]).join(F.broadcast(totals), "feature")
    return joined.select(
        "feature",
        ((F.col("value") + F.col("next_value")) / 2.0).alias("threshold"),
        F.col("left_n").cast("bigint").alias("left_n"),
        F.col("left_pos").cast("double").alias("left_pos"),
        F.col("n").cast("bigint").alias("n"),
        F.col("pos_total").cast("double").alias("pos"),
        "n_values",
    )


def _gini(pos: Column, n: Column) -> Column:
    p = pos / n
    return F.lit(1.0) - p * p - (F.lit(1.0) - p) * (F.lit(1.0) - p)


def with_gini_gain(bounds: DataFrame) -> DataFrame:
    """Add ``right_n``, ``right_pos`` and the Gini ``gain`` of each boundary."""
    right_n = F.col("n") - F.col("left_n")
    right_pos = F.col("pos") - F.col("left_pos")
    gain = (
        _gini(F.col("pos"), F.col("n"))
        - (F.col("left_n") / F.col("n")) * _gini(F.col("left_pos"), F.col("left_n"))
        - (right_n / F.col("n")) * _gini(right_pos, right_n)
    )
    return bounds.withColumn("right_n", right_n).withColumn("right_pos", right_pos).withColumn("gain", gain)


def best_splits(bounds: DataFrame) -> DataFrame:
    """Per feature, the boundary of largest gain; ties go to the smallest threshold."""
    scored = with_gini_gain(bounds)
    best = scored.groupBy("feature").agg(
        F.max_by(F.struct(*[c for c in scored.columns if c != "feature"]), F.struct(F.col("gain"), -F.col("threshold"))).alias("b")
    )
    return best.select("feature", "b.*")


def quantile_boundaries(bounds: DataFrame, max_bins: int = 32) -> DataFrame:
    """Split candidates of a tree: at most ``max_bins - 1`` per feature.

    A feature with at most ``max_bins`` distinct values keeps every
    midpoint.  Otherwise target k takes the boundary whose left count is
    nearest ``k * n / max_bins`` (k = 1 .. max_bins - 1), kept when within
    ``n / (2 * max_bins)`` of it.  Columns: feature, threshold_no, threshold.
    """
    step = F.col("n") / F.lit(max_bins)
    k = F.round(F.col("left_n") / step).cast("int")
    few = bounds.where(F.col("n_values") <= max_bins).select("feature", "threshold")
    many = (
        bounds.where(F.col("n_values") > max_bins)
        .withColumn("k", k)
        .withColumn("dist", F.abs(F.col("left_n") - F.col("k") * step))
        .where((F.col("k") >= 1) & (F.col("k") <= max_bins - 1) & (F.col("dist") <= step / 2.0))
        .groupBy("feature", "k")
        .agg(F.min_by("threshold", F.struct("dist", "threshold")).alias("threshold"))
        .select("feature", "threshold")
    )
    # At most max_bins - 1 rows per feature, so numbering them is a bounded window.
    w = Window.partitionBy("feature").orderBy("threshold")
    return few.unionByName(many).distinct().select(
        "feature", F.row_number().over(w).cast("int").alias("threshold_no"), "threshold"
    )
