"""Shared row sets: rule-based predictions, known outcomes, kept log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.functions.labels import contains_label

# The rule used to evaluate the metrics themselves: a call longer than this
# many seconds is predicted to subscribe.
RULE_DURATION_SECONDS = 800


def rule_predictions(calls: DataFrame) -> DataFrame:
    """Calls with a known duration, labelled and predicted by the duration rule."""
    return calls.where(F.col("duration").isNotNull()).select(
        contains_label(F.col("y")).alias("actual"),
        F.when(F.col("duration") > RULE_DURATION_SECONDS, F.lit(1.0)).otherwise(F.lit(0.0)).alias("predicted"),
    )


def known_outcomes(calls: DataFrame) -> DataFrame:
    """One row per record_id whose answer is known: ``(record_id, actual)``.

    Re-delivered calls are exact copies, so dropping duplicate record ids
    keeps every record once.  The aggregation leaves the rows hash
    partitioned by record_id, which a following join on record_id reuses.
    """
    return (
        calls.where(F.col("y").isNotNull())
        .select("record_id", contains_label(F.col("y")).alias("actual"))
        .dropDuplicates(["record_id"])
    )


def distinct_log(log: DataFrame) -> DataFrame:
    """Each logged prediction once (repeated log rows are copies).

    The de-duplication aggregates map-side first, so however many copies a
    single prediction has, each task ships at most one of them.  Copies
    share their record_id, so keying on (record_id, prediction_id) equals
    keying on prediction_id alone.
    """
    return log.dropDuplicates(["record_id", "prediction_id"])


def kept_predictions(log: DataFrame, calls: DataFrame) -> DataFrame:
    """Logged predictions with a non-null prediction whose call outcome is known.

    Columns: prediction_id, record_id, model_id, scored_ts, prediction,
    score, actual.
    """
    preds = distinct_log(log.where(F.col("prediction").isNotNull()))
    return preds.join(known_outcomes(calls), "record_id", "inner")
