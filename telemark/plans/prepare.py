"""Preparation reports over the call table: projection, cleaning, labels, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.functions.labels import contains_label, equals_label
from telemark.functions.split import hash_bucket, split_side
from telemark.operators.cleaning import drop_null_rows, preview_rows, project_columns
from telemark.sources import tables
from telemark.sources.tables import CALL_FIELDS

# Names requested by the case-insensitive projection report.
REQUESTED_COLUMNS = ["RECORD_ID", "Y", "Duration", "JOB", "poutcome"]


def select_columns_any_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns requested in mixed case, returned under their stored names."""
    return project_columns(tables.calls(spark, tables_dir), REQUESTED_COLUMNS)


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls with no NULL among the seventeen exported fields."""
    return drop_null_rows(tables.calls(spark, tables_dir), CALL_FIELDS)


def label_from_substring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1.0 when y contains 'yes' (case-sensitive), else 0.0."""
    calls = tables.calls(spark, tables_dir)
    return calls.select("record_id", "y", contains_label(F.col("y")).alias("label"))


def label_one_two(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 for an exact 'yes', otherwise 2."""
    calls = tables.calls(spark, tables_dir)
    return calls.select("record_id", "y", equals_label(F.col("y")).alias("label"))


def preview_first_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` calls by record_id."""
    return preview_rows(tables.calls(spark, tables_dir), n, ["record_id"])


def keyed_train_test_split(spark: SparkSession, tables_dir: str, seed: int = 12345, train_share: float = 0.7) -> DataFrame:
    """Side of every call from a hash of its record id."""
    bucket = hash_bucket(F.col("record_id"), seed)
    return tables.calls(spark, tables_dir).select(
        "record_id", bucket.alias("bucket"), split_side(bucket, train_share).alias("side")
    )


def random_train_test_split(spark: SparkSession, tables_dir: str, seed: int = 12345, train_share: float = 0.7) -> DataFrame:
    """Side of every call drawn independently at random.

    One seeded uniform draw per row in a single projection: unlike
    ``randomSplit`` it needs no per-partition sort and no second scan.
    Sides repeat for the same seed, input and partitioning only; use the
    keyed split when they must repeat across layouts.
    """
    side = F.when(F.rand(seed) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
    return tables.calls(spark, tables_dir).select("record_id", side.alias("side"))


# DuckDB statements of the expected results, over views named after the tables.

_FIELDS_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in CALL_FIELDS)

SELECT_COLUMNS_ANY_CASE_SQL = "SELECT record_id, y, duration, job, poutcome FROM bank_contacts"
DROP_INCOMPLETE_ROWS_SQL = f"SELECT * FROM bank_contacts WHERE {_FIELDS_PRESENT}"
LABEL_FROM_SUBSTRING_SQL = (
    "SELECT record_id, y, CAST(CASE WHEN contains(y, 'yes') THEN 1 ELSE 0 END AS DOUBLE) AS label FROM bank_contacts"
)
LABEL_ONE_TWO_SQL = "SELECT record_id, y, CASE WHEN y = 'yes' THEN 1 ELSE 2 END AS label FROM bank_contacts"
PREVIEW_FIRST_ROWS_SQL = "SELECT * FROM bank_contacts ORDER BY record_id LIMIT 20"
KEYED_TRAIN_TEST_SPLIT_SQL = (
    "WITH b AS (SELECT record_id, CAST(CAST(('0x' || substr(md5('12345:' || CAST(record_id AS VARCHAR)), 1, 8)) "
    "AS BIGINT) % 10000 AS INTEGER) AS bucket FROM bank_contacts) "
    "SELECT record_id, bucket, CASE WHEN bucket < 7000 THEN 'train' ELSE 'test' END AS side FROM b"
)
