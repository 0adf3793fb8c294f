"""Feature-encoding reports over the call table: dictionaries, indices, blocks."""

from __future__ import annotations

from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.operators.dictionary import apply_dictionary, decode_index, fit_dictionary
from telemark.operators.encoding import assemble, column_moments, l1_normalize_columns, one_hot_array, one_hot_widths, standardized
from telemark.sources import tables
from telemark.sources.tables import NUMERIC_FIELDS, TEXT_PREDICTORS

DICTIONARY_COLUMNS = TEXT_PREDICTORS + ["y"]
ONE_HOT_COLUMNS = ["job", "marital", "education", "in_default", "housing", "loan", "contact", "month"]
SCALED_COLUMNS = ["age", "duration", "balance", "day", "campaign", "previous"]
NORMALIZED_VECTOR = ["balance", "day", "duration", "pdays", "previous", "age", "campaign"]
SLOT_VECTOR_RANKED = ["education", "job", "contact", "in_default"]
SLOT_VECTOR_RAW = ["campaign"]


def category_dictionary_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency-ranked dictionary of every text column of the call table."""
    return fit_dictionary(tables.calls(spark, tables_dir), DICTIONARY_COLUMNS).table


def _indexed(spark: SparkSession, tables_dir: str, cols: list[str]) -> DataFrame:
    calls = tables.calls(spark, tables_dir).select("record_id", *cols)
    dictionary = fit_dictionary(calls, cols)
    out = apply_dictionary(calls, dictionary, cols)
    return out.select("record_id", *[f"{c}_idx" for c in cols])


def index_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text predictor replaced by its frequency rank (double)."""
    return _indexed(spark, tables_dir, TEXT_PREDICTORS)


def index_numeric_as_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each numeric field replaced by the frequency rank of its decimal text."""
    return _indexed(spark, tables_dir, NUMERIC_FIELDS)


def index_label_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer ``y`` encoded by frequency; the most common answer is 0.0."""
    calls = tables.calls(spark, tables_dir).select("record_id", "y")
    dictionary = fit_dictionary(calls, ["y"])
    return apply_dictionary(calls, dictionary, ["y"], suffix="_label").select(
        "record_id", "y", F.col("y_label").alias("label")
    )


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator blocks of k-1 slots per text predictor; the rarest value is all zeros."""
    calls = tables.calls(spark, tables_dir).select("record_id", *ONE_HOT_COLUMNS)
    dictionary = fit_dictionary(calls, ONE_HOT_COLUMNS)
    widths = one_hot_widths(dictionary.sizes, ONE_HOT_COLUMNS, drop_last=True)
    indexed = apply_dictionary(calls, dictionary, ONE_HOT_COLUMNS)
    return indexed.select(
        "record_id", *[one_hot_array(F.col(f"{c}_idx"), widths[c]).alias(f"{c}_vec") for c in ONE_HOT_COLUMNS]
    )


def l1_normalize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric vector per row divided by the sum of its absolute values."""
    calls = tables.calls(spark, tables_dir).dropna(subset=NORMALIZED_VECTOR)
    return calls.select("record_id", l1_normalize_columns(NORMALIZED_VECTOR).alias("features"))


def standardize_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linear recipe's numbers scaled to zero mean and unit sample deviation."""
    calls = tables.calls(spark, tables_dir)
    moments = column_moments(calls, SCALED_COLUMNS)
    return calls.select(
        "record_id", *[standardized(F.col(c), *moments[c]).alias(f"{c}_z") for c in SCALED_COLUMNS]
    )


def index_vector_slots(spark: SparkSession, tables_dir: str, max_categories: int = 4) -> DataFrame:
    """Slots with at most ``max_categories`` values re-coded as categories.

    ``VectorIndexer`` finds each slot's distinct values in one distributed
    pass, keeping at most ``max_categories + 1`` per slot, so its state is
    bounded whatever the row count.
    """
    cols = SLOT_VECTOR_RANKED + SLOT_VECTOR_RAW
    calls = tables.calls(spark, tables_dir).select("record_id", *cols)
    # Ranks come from all rows; rows with a missing slot are left out afterwards.
    dictionary = fit_dictionary(calls, SLOT_VECTOR_RANKED)
    indexed = apply_dictionary(calls.dropna(subset=cols), dictionary, SLOT_VECTOR_RANKED)
    vectors = indexed.select(
        "record_id", array_to_vector(assemble([f"{c}_idx" for c in SLOT_VECTOR_RANKED] + SLOT_VECTOR_RAW)).alias("raw")
    )
    model = VectorIndexer(inputCol="raw", outputCol="indexed", maxCategories=max_categories).fit(vectors)
    categorical = sorted(int(k) for k in model.categoryMaps.keys())
    return model.transform(vectors).select(
        "record_id",
        vector_to_array("indexed").alias("features"),
        F.array(*[F.lit(i) for i in categorical]).cast("array<int>").alias("categorical"),
    )


def decode_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged class indices mapped back to answer strings through the y dictionary."""
    dictionary = fit_dictionary(tables.calls(spark, tables_dir).select("y"), ["y"])
    log = tables.prediction_log(spark, tables_dir).select("prediction_id", "prediction")
    return decode_index(log, "prediction", dictionary, "y", "predicted_y").select(
        "prediction_id", "prediction", "predicted_y"
    )


# DuckDB statements of the expected results, over views named after the tables.

def _dictionary_sql(cols: list[str], source: str = "bank_contacts") -> str:
    union = " UNION ALL ".join(f"SELECT '{c}' AS col_name, CAST({c} AS VARCHAR) AS value FROM {source}" for c in cols)
    return (
        "SELECT col_name, value, CAST(count(*) AS BIGINT) AS n, "
        "CAST(row_number() OVER (PARTITION BY col_name ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS idx "
        f"FROM ({union}) u WHERE value IS NOT NULL GROUP BY col_name, value"
    )


def _index_sql(cols: list[str], suffix: str = "_idx", source: str = "bank_contacts", keep: str = "record_id") -> str:
    joins = " ".join(
        f"LEFT JOIN d AS d_{c} ON d_{c}.col_name = '{c}' AND d_{c}.value = CAST(t.{c} AS VARCHAR)" for c in cols
    )
    picks = ", ".join(f"CAST(d_{c}.idx AS DOUBLE) AS {c}{suffix}" for c in cols)
    return f"WITH d AS ({_dictionary_sql(cols, source)}) SELECT {keep}, {picks} FROM {source} t {joins}"


def _one_hot_sql(c: str, width: str, null_as_zeros: bool = False) -> str:
    block = f"list_transform(range({width}), lambda i: CASE WHEN i = d_{c}.idx THEN 1.0 ELSE 0.0 END)"
    if null_as_zeros:
        return f"CAST(CASE WHEN d_{c}.idx IS NULL THEN list_transform(range({width}), lambda i: 0.0) ELSE {block} END AS DOUBLE[])"
    return f"CAST(CASE WHEN d_{c}.idx IS NULL THEN NULL ELSE {block} END AS DOUBLE[])"


CATEGORY_DICTIONARY_SQL = _dictionary_sql(DICTIONARY_COLUMNS)
INDEX_CATEGORIES_SQL = _index_sql(TEXT_PREDICTORS)
INDEX_NUMERIC_AS_CATEGORY_SQL = _index_sql(NUMERIC_FIELDS)
INDEX_LABEL_BY_FREQUENCY_SQL = (
    f"WITH d AS ({_dictionary_sql(['y'])}) SELECT t.record_id, t.y, CAST(d.idx AS DOUBLE) AS label "
    "FROM bank_contacts t LEFT JOIN d ON d.value = t.y"
)
ONE_HOT_ENCODE_SQL = (
    f"WITH d AS ({_dictionary_sql(ONE_HOT_COLUMNS)}), k AS (SELECT col_name, count(*) AS k FROM d GROUP BY col_name) "
    "SELECT t.record_id, "
    + ", ".join(
        _one_hot_sql(c, f"(SELECT k - 1 FROM k WHERE col_name = '{c}')") + f" AS {c}_vec" for c in ONE_HOT_COLUMNS
    )
    + " FROM bank_contacts t "
    + " ".join(f"LEFT JOIN d AS d_{c} ON d_{c}.col_name = '{c}' AND d_{c}.value = t.{c}" for c in ONE_HOT_COLUMNS)
)
L1_NORMALIZE_FEATURES_SQL = (
    "WITH r AS (SELECT record_id, CAST([" + ", ".join(NORMALIZED_VECTOR) + "] AS DOUBLE[]) AS v FROM bank_contacts WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in NORMALIZED_VECTOR)
    + "), s AS (SELECT record_id, v, list_sum(list_transform(v, lambda x: abs(x))) AS norm FROM r) "
    "SELECT record_id, CASE WHEN norm = 0 THEN v ELSE list_transform(v, lambda x: x / norm) END AS features FROM s"
)
STANDARDIZE_NUMERIC_SQL = (
    "WITH s AS (SELECT " + ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in SCALED_COLUMNS)
    + " FROM bank_contacts) SELECT record_id, "
    + ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 "
        f"ELSE ({c} - m_{c}) / s_{c} END AS {c}_z" for c in SCALED_COLUMNS
    )
    + " FROM bank_contacts, s"
)
DECODE_LABEL_INDEX_SQL = (
    f"WITH d AS ({_dictionary_sql(['y'])}) SELECT p.prediction_id, p.prediction, d.value AS predicted_y "
    "FROM prediction_log p LEFT JOIN d ON CAST(d.idx AS DOUBLE) = p.prediction"
)

_SLOT_COLUMNS = SLOT_VECTOR_RANKED + SLOT_VECTOR_RAW
INDEX_VECTOR_SLOTS_SQL = (
    f"WITH d AS ({_dictionary_sql(SLOT_VECTOR_RANKED)}), "
    "k AS (SELECT row_number() OVER () AS rid, t.record_id, ["
    + ", ".join([f"CAST(d_{c}.idx AS DOUBLE)" for c in SLOT_VECTOR_RANKED] + [f"CAST(t.{c} AS DOUBLE)" for c in SLOT_VECTOR_RAW])
    + "] AS v FROM bank_contacts t "
    + " ".join(f"LEFT JOIN d AS d_{c} ON d_{c}.col_name = '{c}' AND d_{c}.value = t.{c}" for c in SLOT_VECTOR_RANKED)
    + " WHERE " + " AND ".join(f"t.{c} IS NOT NULL" for c in _SLOT_COLUMNS) + "), "
    f"e AS (SELECT rid, record_id, unnest(range({len(_SLOT_COLUMNS)})) AS pos, unnest(v) AS val FROM k), "
    "s AS (SELECT pos, count(DISTINCT val) AS nd FROM e GROUP BY pos), "
    "dv AS (SELECT pos, val, row_number() OVER (PARTITION BY pos ORDER BY (val <> 0), val) - 1 AS code "
    "FROM (SELECT DISTINCT pos, val FROM e)), "
    "c AS (SELECT e.rid, e.record_id, e.pos, CASE WHEN s.nd <= 4 THEN CAST(dv.code AS DOUBLE) ELSE e.val END AS code "
    "FROM e JOIN s USING (pos) JOIN dv USING (pos, val)) "
    "SELECT record_id, list(code ORDER BY pos) AS features, "
    "(SELECT coalesce(list(pos ORDER BY pos), []) FROM s WHERE nd <= 4) AS categorical FROM c GROUP BY rid, record_id"
)
