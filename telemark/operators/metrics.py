"""Evaluation of (label, prediction) pairs as DataFrame aggregates.

Every metric is a grouped aggregation with map-side partial counts, so the
shuffle carries one small row per partition and class pair, however many
rows are scored and however skewed the classes are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / den.cast("double"))


def confusion_matrix(
    df: DataFrame,
    label: str,
    prediction: str,
    classes: Sequence[float] | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """``(*group_cols, actual, predicted, n)`` with every cell present.

    ``classes`` fixes the class grid; without it the grid is the union of
    classes seen as label or prediction (per group), so a class that is
    predicted but never true keeps its cells and no row is lost.

    One pass: the pair counts are gathered per group (at most one entry
    per class pair) and the grid is expanded from them, so the input is
    read once and never joined with itself.
    """
    pairs = df.groupBy(*group_cols, F.col(label).alias("actual"), F.col(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    cells = pairs.groupBy(*group_cols).agg(F.collect_list(F.struct("actual", "predicted", "n")).alias("_cells"))
    if classes is not None:
        grid_classes = F.array(*[F.lit(float(c)) for c in classes])
    else:
        grid_classes = F.array_sort(F.array_distinct(F.concat(
            F.transform("_cells", lambda c: c["actual"]), F.transform("_cells", lambda c: c["predicted"])
        )))
    counts = F.map_from_entries(F.transform(
        "_cells", lambda c: F.struct(F.struct(c["actual"].alias("a"), c["predicted"].alias("p")), c["n"])
    ))
    grid = cells.select(*group_cols, counts.alias("_m"), grid_classes.alias("_cs"))
    grid = grid.select(*group_cols, "_m", "_cs", F.explode("_cs").alias("actual"))
    grid = grid.select(*group_cols, "_m", "actual", F.explode("_cs").alias("predicted"))
    n = F.coalesce(F.element_at(F.col("_m"), F.struct(F.col("actual").alias("a"), F.col("predicted").alias("p"))), F.lit(0))
    return grid.select(
        *group_cols,
        F.col("actual").cast("double").alias("actual"),
        F.col("predicted").cast("double").alias("predicted"),
        n.cast("bigint").alias("n"),
    )


def accuracy(df: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(*group_cols, n, n_correct, accuracy)``; accuracy NULL when n is 0."""
    hit = (F.col(label) == F.col(prediction)).cast("long")
    agg = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(hit), F.lit(0)).alias("n_correct"))
    return agg.select(*group_cols, F.col("n").cast("bigint"), F.col("n_correct").cast("bigint"),
                      _ratio(F.col("n_correct"), F.col("n")).alias("accuracy"))


def error_rate(df: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(*group_cols, n, n_wrong, error_rate)``; error_rate NULL when n is 0."""
    miss = (F.col(label) != F.col(prediction)).cast("long")
    agg = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(miss), F.lit(0)).alias("n_wrong"))
    return agg.select(*group_cols, F.col("n").cast("bigint"), F.col("n_wrong").cast("bigint"),
                      _ratio(F.col("n_wrong"), F.col("n")).alias("error_rate"))


def accuracy_with_majority(df: DataFrame, label: str, prediction: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Accuracy plus ``majority_share``: the share of the most frequent label."""
    per_label = df.groupBy(*group_cols, F.col(label).alias("_lab")).agg(
        F.count(F.lit(1)).alias("_m"),
        F.sum((F.col(label) == F.col(prediction)).cast("long")).alias("_c"),
    )
    agg = per_label.groupBy(*group_cols).agg(
        F.sum("_m").alias("n"), F.sum("_c").alias("n_correct"), F.max("_m").alias("_top")
    )
    return agg.select(
        *group_cols,
        F.col("n").cast("bigint"),
        F.col("n_correct").cast("bigint"),
        _ratio(F.col("n_correct"), F.col("n")).alias("accuracy"),
        _ratio(F.col("_top"), F.col("n")).alias("majority_share"),
    )


def precision_recall(
    df: DataFrame, label: str, prediction: str, classes: Sequence[float], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Per group and class: ``tp``, ``precision``, ``recall``, ``f1``.

    A ratio with a zero denominator is NULL; f1 is NULL when either part is
    NULL or both are 0.
    """
    cls = F.explode(F.array(*[F.lit(float(c)) for c in classes])).alias("class")
    per_class = df.select(*group_cols, label, prediction, cls)
    agg = per_class.groupBy(*group_cols, "class").agg(
        F.sum(((F.col(label) == F.col("class")) & (F.col(prediction) == F.col("class"))).cast("long")).alias("tp"),
        F.sum((F.col(prediction) == F.col("class")).cast("long")).alias("_pred"),
        F.sum((F.col(label) == F.col("class")).cast("long")).alias("_act"),
    )
    p = _ratio(F.col("tp"), F.col("_pred"))
    r = _ratio(F.col("tp"), F.col("_act"))
    out = agg.select(*group_cols, F.col("class").cast("double").alias("class"), F.col("tp").cast("bigint"),
                     p.alias("precision"), r.alias("recall"))
    f1 = F.when(
        F.col("precision").isNull() | F.col("recall").isNull() | ((F.col("precision") + F.col("recall")) == 0),
        F.lit(None).cast("double"),
    ).otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1)


def area_under_roc(df: DataFrame, label: str, score: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Area under the ROC curve of ``score`` for a 0/1 ``label``, per group.

    Computed exactly from ranks: the share of (positive, negative) pairs
    whose positive scores higher, ties counting one half.  Rows are first
    counted per distinct score (map-side), then a running total of
    negatives below each score is taken over the sorted distinct scores
    without sending a group to one task.  Columns: ``n_pos``, ``n_neg``,
    ``auc`` (NULL when a class is missing).
    """
    from telemark.operators.ranking import running_totals

    per_score = df.where(F.col(score).isNotNull()).groupBy(*group_cols, F.col(score).alias("_s")).agg(
        F.sum((F.col(label) == 1.0).cast("long")).alias("_pos"),
        F.sum((F.col(label) != 1.0).cast("long")).alias("_neg"),
    )
    keys = list(group_cols) if group_cols else ["_g"]
    staged = per_score if group_cols else per_score.withColumn("_g", F.lit(0))
    cum = running_totals(staged, keys, ["_s"], {"_neg_upto": "_neg"})
    wins = F.col("_pos") * (F.col("_neg_upto") - F.col("_neg") + F.col("_neg") * 0.5)
    agg = cum.groupBy(*keys).agg(
        F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"), F.sum(wins).alias("_wins")
    )
    out = agg.select(
        *group_cols,
        F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"),
        F.when((F.col("n_pos") == 0) | (F.col("n_neg") == 0), F.lit(None).cast("double"))
        .otherwise(F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
    )
    return out
