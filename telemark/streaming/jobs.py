"""The streaming jobs: ingest, scoring, running counts and accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.functions.dates import utc_date
from telemark.operators.dictionary import long_values, rank_counts
from telemark.operators.scoring import linear_terms_of
from telemark.plans.evaluation import LOGGED_ACCURACY_BY_MODEL_SQL
from telemark.plans.given import LOGISTIC_MODEL, LOGISTIC_SCORE_GIVEN_SQL, logistic_scores
from telemark.plans.outcomes import known_outcomes
from telemark.session import cut_lineage, new_work_dir
from telemark.sources import csv_lines, tables
from telemark.streaming.runner import append_files, landing_stream, latest_values, run_available, update_log

# Short texts first: up to 8 bytes all take the same room in a row, so the next text starts at the same place in most rows,
# and shuffled rows compress better.
DICTIONARY_COLUMNS = ["in_default", "housing", "loan", "y", "month", "marital", "poutcome", "contact", "education", "job"]
LATE_ARRIVAL = "61 days"
# Landed files that one micro-batch takes at most, so a backlog is worked off in steps.
FILES_A_BATCH = 1000


def _glob(tables_dir: str, name: str) -> str:
    # Landing files of one table: the table itself and any later deliveries
    # named after it.
    return f"{tables_dir.rstrip('/')}/{name}*.parquet"


# ---------------------------------------------------------------- ingest

def csv_ingest_stream(lines: DataFrame, out_dir: str, available_now: bool = True) -> list:
    """Start the two sinks of the export-line ingest: valid rows and quarantine."""
    judged = csv_lines.judge_lines(lines)
    return [
        append_files(csv_lines.valid_rows(judged), f"{out_dir}/valid", f"{out_dir}/_checkpoints/valid", available_now),
        append_files(csv_lines.quarantined(judged), f"{out_dir}/quarantine", f"{out_dir}/_checkpoints/quarantine", available_now),
    ]


def streaming_csv_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_a_batch: int = FILES_A_BATCH) -> DataFrame:
    """Ingest export lines as they land; returns the valid typed rows so far."""
    out_dir = out_dir or new_work_dir(spark, "streaming_csv_ingest")
    schema = tables.csv_lines(spark, tables_dir).schema
    for q in csv_ingest_stream(landing_stream(spark, _glob(tables_dir, "contact_csv_lines"), schema, files_a_batch), out_dir):
        run_available(q)
    return spark.read.parquet(f"{out_dir}/valid")


# ---------------------------------------------------------------- scoring

def logistic_scoring_stream(calls: DataFrame, terms, out_dir: str, available_now: bool = True):
    """Score each record once, whatever its re-deliveries; append the scores.

    Seen record ids live in the streaming de-duplication state, kept in the
    checkpoint and spread over the shuffle partitions by record id.
    """
    once = calls.dropDuplicates(["record_id"])
    return append_files(logistic_scores(once, terms), f"{out_dir}/scores", f"{out_dir}/_checkpoints/scores", available_now)


def streaming_logistic_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_a_batch: int = FILES_A_BATCH) -> DataFrame:
    """Score landed calls with the given logistic model, once per record; returns the scores."""
    out_dir = out_dir or new_work_dir(spark, "streaming_logistic_scoring")
    terms = linear_terms_of(tables.model_coefficients(spark, tables_dir), LOGISTIC_MODEL)
    schema = tables.calls(spark, tables_dir).schema
    run_available(logistic_scoring_stream(landing_stream(spark, _glob(tables_dir, "bank_contacts"), schema, files_a_batch), terms, out_dir))
    return spark.read.parquet(f"{out_dir}/scores")


# ---------------------------------------------------------------- running counts

def category_counts_stream(calls: DataFrame, out_dir: str, available_now: bool = True):
    """Running value counts of the text columns over distinct records, logged per batch."""
    once = calls.select("record_id", *DICTIONARY_COLUMNS).dropDuplicates(["record_id"])
    counts = long_values(once, DICTIONARY_COLUMNS).groupBy("col_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return update_log(counts, f"{out_dir}/counts", f"{out_dir}/_checkpoints/counts", available_now)


def category_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts with their frequency ranks: the live category dictionary."""
    counts = latest_values(spark, f"{out_dir}/counts", ["col_name", "value"])
    return rank_counts(counts).select("col_name", "value", F.col("n").cast("bigint"), F.col("idx").cast("int"))


def streaming_category_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_a_batch: int = FILES_A_BATCH) -> DataFrame:
    """Keep value counts of every text column as calls land; returns the ranked counts."""
    out_dir = out_dir or new_work_dir(spark, "streaming_category_counts")
    schema = tables.calls(spark, tables_dir).schema
    run_available(category_counts_stream(landing_stream(spark, _glob(tables_dir, "bank_contacts"), schema, files_a_batch), out_dir))
    return category_counts_result(spark, out_dir)


# ---------------------------------------------------------------- model accuracy

def model_accuracy_stream(log: DataFrame, calls: DataFrame, out_dir: str, available_now: bool = True):
    """Running accuracy per model; each prediction_id counts once.

    The calls' known outcomes are a static lookup: they are de-duplicated
    once and checkpointed, so a micro-batch joins against that table
    instead of re-reading the whole call table.
    """
    once = log.dropDuplicates(["prediction_id"]).where(F.col("prediction").isNotNull())
    joined = once.join(cut_lineage(known_outcomes(calls)), "record_id")
    agg = joined.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("prediction") == F.col("actual")).cast("long")).alias("n_correct")
    )
    return update_log(agg, f"{out_dir}/accuracy", f"{out_dir}/_checkpoints/accuracy", available_now)


def model_accuracy_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current n, n_correct and accuracy per model."""
    cur = latest_values(spark, f"{out_dir}/accuracy", ["model_id"])
    return cur.select(
        "model_id", F.col("n").cast("bigint"), F.col("n_correct").cast("bigint"),
        (F.col("n_correct") / F.col("n")).alias("accuracy"),
    )


def streaming_model_accuracy(spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_a_batch: int = FILES_A_BATCH) -> DataFrame:
    """Keep each deployed model's accuracy as log rows land; returns the current figures."""
    out_dir = out_dir or new_work_dir(spark, "streaming_model_accuracy")
    schema = tables.prediction_log(spark, tables_dir).schema
    stream = landing_stream(spark, _glob(tables_dir, "prediction_log"), schema, files_a_batch)
    run_available(model_accuracy_stream(stream, tables.calls(spark, tables_dir), out_dir))
    return model_accuracy_result(spark, out_dir)


# ---------------------------------------------------------------- daily outcomes

def daily_outcomes_stream(calls: DataFrame, out_dir: str, lateness: str = LATE_ARRIVAL, available_now: bool = True):
    """Calls and outcomes per UTC call date, accepting rows ``lateness`` late.

    The watermark on call time bounds both states: a record id is
    remembered, and a day kept open, until the watermark passes its call
    time; later copies of it are then dropped as late.
    """
    once = calls.withWatermark("call_ts", lateness).dropDuplicates(["record_id", "call_ts"])
    agg = once.groupBy(F.window("call_ts", "1 day").alias("day")).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count("y").alias("n_known"),
        F.sum(F.when(F.col("y").contains("yes"), 1).otherwise(0)).alias("n_yes"),
    )
    rows = agg.select(F.col("day.start").alias("day_start"), "n_calls", "n_known", "n_yes")
    return update_log(rows, f"{out_dir}/daily", f"{out_dir}/_checkpoints/daily", available_now)


def daily_outcomes_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current calls, known outcomes and subscriptions per UTC call date."""
    cur = latest_values(spark, f"{out_dir}/daily", ["day_start"])
    return cur.select(
        utc_date(F.col("day_start")).alias("call_date"),
        F.col("n_calls").cast("bigint"), F.col("n_known").cast("bigint"), F.col("n_yes").cast("bigint"),
    )


def streaming_daily_outcomes(spark: SparkSession, tables_dir: str, out_dir: str | None = None, files_a_batch: int = FILES_A_BATCH) -> DataFrame:
    """Count calls and outcomes per call date as rows land, late rows included."""
    out_dir = out_dir or new_work_dir(spark, "streaming_daily_outcomes")
    schema = tables.calls(spark, tables_dir).schema
    run_available(daily_outcomes_stream(landing_stream(spark, _glob(tables_dir, "bank_contacts"), schema, files_a_batch), out_dir))
    return daily_outcomes_result(spark, out_dir)


# DuckDB statements of the final results, over views named after the tables.

_DISTINCT_CALLS = "(SELECT DISTINCT * FROM bank_contacts) AS calls"

STREAMING_LOGISTIC_SCORING_SQL = (
    "SELECT record_id, min(margin) AS margin, min(probability) AS probability, min(prediction) AS prediction "
    f"FROM ({LOGISTIC_SCORE_GIVEN_SQL}) GROUP BY record_id"
)

STREAMING_CATEGORY_COUNTS_SQL = (
    "SELECT col_name, value, CAST(count(*) AS BIGINT) AS n, "
    "CAST(row_number() OVER (PARTITION BY col_name ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS idx FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS col_name, {c} AS value FROM {_DISTINCT_CALLS}" for c in DICTIONARY_COLUMNS)
    + ") u WHERE value IS NOT NULL GROUP BY col_name, value"
)

STREAMING_MODEL_ACCURACY_SQL = (
    f"SELECT model_id, n, n_correct, accuracy FROM ({LOGGED_ACCURACY_BY_MODEL_SQL})"
)

STREAMING_DAILY_OUTCOMES_SQL = f"""
SELECT CAST(call_ts AT TIME ZONE 'UTC' AS DATE) AS call_date, CAST(count(*) AS BIGINT) AS n_calls,
       CAST(count(y) AS BIGINT) AS n_known, CAST(count(*) FILTER (WHERE contains(y, 'yes')) AS BIGINT) AS n_yes
FROM {_DISTINCT_CALLS} GROUP BY 1
"""
