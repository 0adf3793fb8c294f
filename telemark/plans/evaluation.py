"""Evaluation reports: rule-based metrics and deployed models' logged scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.functions.dates import utc_month_start
from telemark.functions.labels import contains_label
from telemark.functions.split import hash_bucket, split_side
from telemark.operators import metrics
from telemark.plans.outcomes import kept_predictions, rule_predictions, distinct_log, known_outcomes
from telemark.plans.recipes import LINEAR
from telemark.sources import tables

BINARY = (0.0, 1.0)


def rule_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix of the duration rule against the subscription label."""
    return metrics.confusion_matrix(rule_predictions(tables.calls(spark, tables_dir)), "actual", "predicted")


def rule_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of calls the duration rule classifies correctly."""
    return metrics.accuracy(rule_predictions(tables.calls(spark, tables_dir)), "actual", "predicted")


def rule_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of calls the duration rule gets wrong (test error)."""
    return metrics.error_rate(rule_predictions(tables.calls(spark, tables_dir)), "actual", "predicted")


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kept_predictions(tables.prediction_log(spark, tables_dir), tables.calls(spark, tables_dir))


def logged_confusion_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix per deployed model over logged predictions with known outcomes."""
    return metrics.confusion_matrix(_kept(spark, tables_dir), "actual", "prediction", BINARY, ["model_id"])


def logged_accuracy_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and majority-class share per deployed model."""
    return metrics.accuracy_with_majority(_kept(spark, tables_dir), "actual", "prediction", ["model_id"])


def precision_recall_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 per deployed model."""
    return metrics.precision_recall(_kept(spark, tables_dir), "actual", "prediction", BINARY, ["model_id"])


def accuracy_by_model_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly (UTC, by scoring time) accuracy of each deployed model."""
    kept = _kept(spark, tables_dir).withColumn("month", utc_month_start(F.col("scored_ts")))
    return metrics.accuracy(kept, "actual", "prediction", ["model_id", "month"])


def score_calibration_bins(spark: SparkSession, tables_dir: str, model_id: str = "lr-2026-03") -> DataFrame:
    """Logged probabilities of a logistic model against observed rates, in ten bins."""
    log = tables.prediction_log(spark, tables_dir).where(
        (F.col("model_id") == model_id) & F.col("score").between(0.0, 1.0)
    )
    rows = distinct_log(log).join(known_outcomes(tables.calls(spark, tables_dir)), "record_id")
    binned = rows.withColumn("bin", F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int"))
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg("actual").alias("positive_rate"),
    )


def majority_class_baseline(spark: SparkSession, tables_dir: str, seed: int = 12345, train_share: float = 0.7) -> DataFrame:
    """Test accuracy of always predicting the most common training label.

    One pass: the four (side, label) counts come out of a single
    aggregation, and the majority decision is an expression over them.
    """
    calls = tables.calls(spark, tables_dir).dropna(subset=list(LINEAR.required))
    side = split_side(hash_bucket(F.col("record_id"), seed), train_share)
    lab = contains_label(F.col("y"))
    counts = calls.select(side.alias("side"), lab.alias("label")).agg(
        F.sum(((F.col("side") == "train") & (F.col("label") == 1.0)).cast("long")).alias("train_pos"),
        F.sum(((F.col("side") == "train") & (F.col("label") == 0.0)).cast("long")).alias("train_neg"),
        F.sum(((F.col("side") == "test") & (F.col("label") == 1.0)).cast("long")).alias("test_pos"),
        F.sum((F.col("side") == "test").cast("long")).alias("test_n"),
    )
    majority = F.when(F.coalesce(F.col("train_pos"), F.lit(0)) > F.coalesce(F.col("train_neg"), F.lit(0)), F.lit(1.0)).otherwise(F.lit(0.0))
    n = F.coalesce(F.col("test_n"), F.lit(0))
    pos = F.coalesce(F.col("test_pos"), F.lit(0))
    correct = F.when(majority == 1.0, pos).otherwise(n - pos)
    return counts.select(
        majority.alias("majority_label"),
        n.cast("bigint").alias("n"),
        correct.cast("bigint").alias("n_correct"),
        F.when(n == 0, F.lit(None).cast("double")).otherwise(correct / n).alias("accuracy"),
    )


# DuckDB statements of the expected results, over views named after the tables.

_LABEL = "CAST(CASE WHEN contains(y, 'yes') THEN 1 ELSE 0 END AS DOUBLE)"
_RULE_ROWS = f"""
  SELECT {_LABEL} AS actual,
         CAST(CASE WHEN duration > 800 THEN 1 ELSE 0 END AS DOUBLE) AS predicted
  FROM bank_contacts WHERE duration IS NOT NULL"""
_KEPT = f"""
  p AS (SELECT DISTINCT prediction_id, record_id, model_id, scored_ts, prediction, score
        FROM prediction_log WHERE prediction IS NOT NULL),
  o AS (SELECT DISTINCT record_id, {_LABEL} AS actual FROM bank_contacts WHERE y IS NOT NULL),
  k AS (SELECT p.*, o.actual FROM p JOIN o USING (record_id))"""

RULE_CONFUSION_MATRIX_SQL = f"""
WITH r AS ({_RULE_ROWS}),
  c AS (SELECT actual AS cls FROM r UNION SELECT predicted FROM r),
  cnt AS (SELECT actual, predicted, count(*) AS n FROM r GROUP BY actual, predicted)
SELECT a.cls AS actual, b.cls AS predicted, CAST(coalesce(cnt.n, 0) AS BIGINT) AS n
FROM c a CROSS JOIN c b LEFT JOIN cnt ON cnt.actual = a.cls AND cnt.predicted = b.cls
"""

RULE_ACCURACY_SQL = f"""
WITH r AS ({_RULE_ROWS})
SELECT CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE actual = predicted) AS BIGINT) AS n_correct,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE actual = predicted) AS DOUBLE) / count(*) END AS accuracy
FROM r
"""

RULE_ERROR_RATE_SQL = f"""
WITH r AS ({_RULE_ROWS})
SELECT CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE actual <> predicted) AS BIGINT) AS n_wrong,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE actual <> predicted) AS DOUBLE) / count(*) END AS error_rate
FROM r
"""

LOGGED_CONFUSION_BY_MODEL_SQL = f"""
WITH {_KEPT},
  g AS (SELECT m.model_id, a.c AS actual, b.c AS predicted
        FROM (SELECT DISTINCT model_id FROM k) m,
             (VALUES (CAST(0 AS DOUBLE)), (CAST(1 AS DOUBLE))) a(c),
             (VALUES (CAST(0 AS DOUBLE)), (CAST(1 AS DOUBLE))) b(c)),
  cnt AS (SELECT model_id, actual, prediction AS predicted, count(*) AS n FROM k GROUP BY ALL)
SELECT g.model_id, g.actual, g.predicted, CAST(coalesce(cnt.n, 0) AS BIGINT) AS n
FROM g LEFT JOIN cnt USING (model_id, actual, predicted)
"""

LOGGED_ACCURACY_BY_MODEL_SQL = f"""
WITH {_KEPT}
SELECT model_id, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE prediction = actual) AS BIGINT) AS n_correct,
       CAST(count(*) FILTER (WHERE prediction = actual) AS DOUBLE) / count(*) AS accuracy,
       CAST(greatest(count(*) FILTER (WHERE actual = 1), count(*) FILTER (WHERE actual = 0)) AS DOUBLE)
         / count(*) AS majority_share
FROM k GROUP BY model_id
"""

PRECISION_RECALL_BY_MODEL_SQL = f"""
WITH {_KEPT},
  s AS (SELECT m.model_id, v.cls,
               count(*) FILTER (WHERE k.actual = v.cls AND k.prediction = v.cls) AS tp,
               count(*) FILTER (WHERE k.prediction = v.cls) AS pp,
               count(*) FILTER (WHERE k.actual = v.cls) AS ap
        FROM (SELECT DISTINCT model_id FROM k) m
        CROSS JOIN (VALUES (CAST(0 AS DOUBLE)), (CAST(1 AS DOUBLE))) v(cls)
        JOIN k ON k.model_id = m.model_id
        GROUP BY m.model_id, v.cls),
  pr AS (SELECT model_id, cls, tp,
                CASE WHEN pp = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / pp END AS precision,
                CASE WHEN ap = 0 THEN NULL ELSE CAST(tp AS DOUBLE) / ap END AS recall FROM s)
SELECT model_id, cls AS class, CAST(tp AS BIGINT) AS tp, precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL OR precision + recall = 0 THEN NULL
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr
"""

ACCURACY_BY_MODEL_MONTH_SQL = f"""
WITH {_KEPT}
SELECT model_id, CAST(date_trunc('month', scored_ts AT TIME ZONE 'UTC') AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE prediction = actual) AS BIGINT) AS n_correct,
       CAST(count(*) FILTER (WHERE prediction = actual) AS DOUBLE) / count(*) AS accuracy
FROM k GROUP BY ALL
"""

SCORE_CALIBRATION_BINS_SQL = f"""
WITH p AS (SELECT DISTINCT prediction_id, record_id, score FROM prediction_log
           WHERE model_id = 'lr-2026-03' AND score IS NOT NULL AND score BETWEEN 0 AND 1),
  o AS (SELECT DISTINCT record_id, {_LABEL} AS actual FROM bank_contacts WHERE y IS NOT NULL)
SELECT CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, CAST(count(*) AS BIGINT) AS n,
       avg(score) AS mean_score, avg(actual) AS positive_rate
FROM p JOIN o USING (record_id) GROUP BY 1
"""

_BUCKET = "CAST(('0x' || substr(md5('{seed}:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000"

MAJORITY_CLASS_BASELINE_SQL = f"""
WITH r AS (SELECT {_LABEL} AS label, {_BUCKET.format(seed=12345)} AS bucket FROM bank_contacts
           WHERE age IS NOT NULL AND duration IS NOT NULL AND balance IS NOT NULL AND day IS NOT NULL
             AND campaign IS NOT NULL AND previous IS NOT NULL AND job IS NOT NULL AND marital IS NOT NULL
             AND education IS NOT NULL AND in_default IS NOT NULL AND housing IS NOT NULL AND loan IS NOT NULL
             AND contact IS NOT NULL AND month IS NOT NULL),
  m AS (SELECT CASE WHEN count(*) FILTER (WHERE bucket < 7000 AND label = 1)
                       > count(*) FILTER (WHERE bucket < 7000 AND label = 0)
                    THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END AS majority_label FROM r)
SELECT m.majority_label, CAST(count(r.label) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE r.label = m.majority_label) AS BIGINT) AS n_correct,
       CASE WHEN count(r.label) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE r.label = m.majority_label) AS DOUBLE) / count(r.label) END AS accuracy
FROM m LEFT JOIN r ON r.bucket >= 7000 GROUP BY m.majority_label
"""


def logged_score_auc_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of each deployed model's logged scores.

    Uses the kept predictions (each prediction once, known outcome) that
    carry a score -- probabilities for logistic models, margins for SVMs;
    models that log no score are absent.
    """
    kept = _kept(spark, tables_dir).where(F.col("score").isNotNull())
    return metrics.area_under_roc(kept, "actual", "score", ["model_id"])


LOGGED_SCORE_AUC_BY_MODEL_SQL = f"""
WITH {_KEPT},
  s AS (SELECT model_id, score, actual FROM k WHERE score IS NOT NULL),
  r AS (SELECT model_id, actual, rank() OVER (PARTITION BY model_id ORDER BY score) AS lo,
               count(*) OVER (PARTITION BY model_id, score) AS ties FROM s),
  g AS (SELECT model_id, count(*) FILTER (WHERE actual = 1) AS n_pos, count(*) FILTER (WHERE actual <> 1) AS n_neg,
               sum(CASE WHEN actual = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rank_sum FROM r GROUP BY model_id)
SELECT model_id, CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg,
       CASE WHEN n_pos = 0 OR n_neg = 0 THEN NULL
            ELSE (rank_sum - n_pos * (n_pos + 1) / 2.0) / (CAST(n_pos AS DOUBLE) * n_neg) END AS auc
FROM g
"""
