"""Validation and statistics reports over the call table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemark.functions.labels import contains_label
from telemark.functions.split import hash_bucket, split_side
from telemark.operators import profile, splits
from telemark.operators.dictionary import long_values
from telemark.sources import tables
from telemark.sources.tables import NUMERIC_FIELDS, TEXT_PREDICTORS

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
TREE_CONTINUOUS = ["duration", "age", "balance", "day", "campaign", "pdays", "previous"]


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, blank and 'unknown' counts of every call column."""
    return profile.null_profile(tables.calls(spark, tables_dir))


def numeric_column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, range, mean and sample deviation of each numeric field."""
    return profile.numeric_summary(tables.calls(spark, tables_dir), NUMERIC_FIELDS)


def approx_numeric_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of each numeric field in one pass."""
    return profile.approx_quantiles(tables.calls(spark, tables_dir), NUMERIC_FIELDS, QUANTILES)


def approx_distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct non-null values of every call column."""
    return profile.approx_distinct(tables.calls(spark, tables_dir))


def subscription_rate_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription rate of every value (NULL included) of every text predictor."""
    calls = tables.calls(spark, tables_dir).where(F.col("y").isNotNull())
    long = long_values(calls, TEXT_PREDICTORS, keep_nulls=True, extra=[contains_label(F.col("y")).alias("label")])
    agg = long.groupBy("col_name", "value").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("yes"))
    return agg.select(
        "col_name", "value", F.col("n").cast("bigint"), F.col("yes").cast("bigint").alias("n_yes"),
        (F.col("yes") / F.col("n")).alias("rate"),
    )


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw answer values with their counts, shares and numeric labels."""
    counts = tables.calls(spark, tables_dir).groupBy("y").agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct answer: the total is a window over that small table.
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.select(
        "y", F.col("n").cast("bigint"), (F.col("n") / total).alias("share"), contains_label(F.col("y")).alias("label")
    )


def unseen_test_categories(spark: SparkSession, tables_dir: str, seed: int = 12345, train_share: float = 0.7) -> DataFrame:
    """Text values present in test rows and absent from every train row."""
    side = split_side(hash_bucket(F.col("record_id"), seed), train_share)
    long = long_values(tables.calls(spark, tables_dir), TEXT_PREDICTORS, extra=[side.alias("side")])
    agg = long.groupBy("col_name", "value").agg(
        F.sum((F.col("side") == "train").cast("long")).alias("n_train"),
        F.sum((F.col("side") == "test").cast("long")).alias("n_test"),
    )
    return agg.where((F.col("n_train") == 0) & (F.col("n_test") > 0)).select(
        "col_name", "value", F.col("n_test").cast("bigint")
    )


def best_split_per_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact best Gini threshold of each numeric field for the subscription label."""
    calls = tables.calls(spark, tables_dir)
    counts = splits.value_label_counts(calls, {c: F.col(c) for c in NUMERIC_FIELDS}, contains_label(F.col("y")))
    best = splits.best_splits(splits.boundaries(counts))
    return best.select("feature", "threshold", "gain", "left_n", "right_n")


def tree_stump_best_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best single split of duration buckets among previously successful clients."""
    calls = tables.calls(spark, tables_dir).where((F.col("poutcome") == "success") & F.col("duration").isNotNull())
    bucket = F.least(F.floor(F.col("duration") / 100), F.lit(20))
    counts = splits.value_label_counts(calls, {"b": bucket}, contains_label(F.col("y")))
    best = splits.best_splits(splits.boundaries(counts))
    return best.select(
        "threshold", "gain", "left_n", F.col("right_n").cast("bigint"),
        (F.col("left_pos") / F.col("left_n")).alias("left_rate"),
        (F.col("right_pos") / F.col("right_n")).alias("right_rate"),
    )


def tree_bin_candidates(spark: SparkSession, tables_dir: str, max_bins: int = 32) -> DataFrame:
    """Split candidates of the tree's continuous features, at most 31 each."""
    calls = tables.calls(spark, tables_dir)
    counts = splits.value_label_counts(calls, {c: F.col(c) for c in TREE_CONTINUOUS}, F.lit(0.0))
    return splits.quantile_boundaries(splits.boundaries(counts), max_bins)


# DuckDB statements of the expected results, over views named after the tables.

_CALL_COLUMNS = [
    ("record_id", False), ("client_id", False), ("call_ts", False), ("loaded_ts", False), ("source_file", True),
    ("age", False), ("job", True), ("marital", True), ("education", True), ("in_default", True),
    ("balance", False), ("housing", True), ("loan", True), ("contact", True), ("day", False), ("month", True),
    ("duration", False), ("campaign", False), ("pdays", False), ("previous", False), ("poutcome", True), ("y", True),
]
_LABEL = "CAST(CASE WHEN contains(y, 'yes') THEN 1 ELSE 0 END AS DOUBLE)"
_STRIP = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS col_name, CAST(count(*) AS BIGINT) AS n_rows, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS n_null, "
    + (
        f"CAST(count(*) FILTER (WHERE {_STRIP.format(c=c)} = '') AS BIGINT) AS n_blank, "
        f"CAST(count(*) FILTER (WHERE lower({_STRIP.format(c=c)}) = 'unknown') AS BIGINT) AS n_unknown "
        if text else "CAST(0 AS BIGINT) AS n_blank, CAST(0 AS BIGINT) AS n_unknown "
    )
    + "FROM bank_contacts"
    for c, text in _CALL_COLUMNS
)

NUMERIC_COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS col_name, CAST(count({c}) AS BIGINT) AS n, CAST(count(*) - count({c}) AS BIGINT) AS n_null, "
    f"CAST(min({c}) AS BIGINT) AS min, CAST(max({c}) AS BIGINT) AS max, avg({c}) AS mean, "
    f"CASE WHEN count({c}) < 2 THEN NULL ELSE stddev_samp({c}) END AS stddev FROM bank_contacts"
    for c in NUMERIC_FIELDS
)

SUBSCRIPTION_RATE_BY_VALUE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS col_name, {c} AS value, CAST(count(*) AS BIGINT) AS n, CAST(sum({_LABEL}) AS BIGINT) AS n_yes, "
    f"sum({_LABEL}) / count(*) AS rate FROM bank_contacts WHERE y IS NOT NULL GROUP BY {c}"
    for c in TEXT_PREDICTORS
)

CLASS_BALANCE_SQL = f"""
SELECT y, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER () AS share, {_LABEL} AS label
FROM bank_contacts GROUP BY y
"""

_SIDE = "CASE WHEN CAST(('0x' || substr(md5('12345:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 < 7000 THEN 'train' ELSE 'test' END"

UNSEEN_TEST_CATEGORIES_SQL = (
    "WITH l AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS col_name, {c} AS value, {_SIDE} AS side FROM bank_contacts WHERE {c} IS NOT NULL"
        for c in TEXT_PREDICTORS
    )
    + ") SELECT col_name, value, CAST(count(*) FILTER (WHERE side = 'test') AS BIGINT) AS n_test FROM l "
    "GROUP BY col_name, value HAVING count(*) FILTER (WHERE side = 'train') = 0"
)


def _best_split_sql(values: str, label: str, source: str, where: str, feature_names: list[str] | None = None) -> str:
    """Exact best Gini split per feature, written with window functions."""
    return f"""
WITH v AS ({values}),
  c AS (SELECT feature, value, count(*) AS cnt, sum(label) AS pos FROM v WHERE value IS NOT NULL GROUP BY ALL),
  w AS (SELECT feature, value, cnt, pos,
               sum(cnt) OVER (PARTITION BY feature ORDER BY value) AS left_n,
               sum(pos) OVER (PARTITION BY feature ORDER BY value) AS left_pos,
               sum(cnt) OVER (PARTITION BY feature) AS n,
               sum(pos) OVER (PARTITION BY feature) AS p,
               lead(value) OVER (PARTITION BY feature ORDER BY value) AS next_value FROM c),
  g AS (SELECT feature, (value + next_value) / 2.0 AS threshold, left_n, n - left_n AS right_n,
               left_pos, p - left_pos AS right_pos,
               (1 - (p / n) * (p / n) - (1 - p / n) * (1 - p / n))
               - (left_n / n) * (1 - (left_pos / left_n) * (left_pos / left_n) - (1 - left_pos / left_n) * (1 - left_pos / left_n))
               - ((n - left_n) / n) * (1 - ((p - left_pos) / (n - left_n)) * ((p - left_pos) / (n - left_n))
                   - (1 - (p - left_pos) / (n - left_n)) * (1 - (p - left_pos) / (n - left_n))) AS gain
        FROM w WHERE next_value IS NOT NULL)
SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY feature ORDER BY gain DESC, threshold) = 1
"""


BEST_SPLIT_PER_FEATURE_SQL = (
    "SELECT feature, threshold, gain, CAST(left_n AS BIGINT) AS left_n, CAST(right_n AS BIGINT) AS right_n FROM ("
    + _best_split_sql(
        " UNION ALL ".join(
            f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS value, {_LABEL} AS label FROM bank_contacts"
            for c in NUMERIC_FIELDS
        ),
        _LABEL, "bank_contacts", "TRUE",
    )
    + ")"
)

TREE_STUMP_BEST_SPLIT_SQL = (
    "SELECT threshold, gain, CAST(left_n AS BIGINT) AS left_n, CAST(right_n AS BIGINT) AS right_n, "
    "left_pos / left_n AS left_rate, right_pos / right_n AS right_rate FROM ("
    + _best_split_sql(
        f"SELECT 'b' AS feature, CAST(least(floor(duration / 100), 20) AS DOUBLE) AS value, {_LABEL} AS label "
        "FROM bank_contacts WHERE poutcome = 'success' AND duration IS NOT NULL",
        _LABEL, "bank_contacts", "TRUE",
    )
    + ")"
)
