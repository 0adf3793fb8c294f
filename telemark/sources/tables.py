"""Loading the call tables and the names of their columns.

Every table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder.  Reads are lazy, so Catalyst prunes columns and pushes filters into
the scan of whatever the caller selects afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The seventeen fields of a call as exported by the bank, in export order;
# the export's ``default`` is stored as ``in_default``.
CALL_FIELDS = [
    "age", "job", "marital", "education", "in_default", "balance", "housing",
    "loan", "contact", "day", "month", "duration", "campaign", "pdays",
    "previous", "poutcome", "y",
]

# Integer-valued fields of a call.
NUMERIC_FIELDS = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]

# Text-valued predictors of a call (the answer ``y`` is not among them).
TEXT_PREDICTORS = [
    "job", "marital", "education", "in_default", "housing", "loan", "contact",
    "month", "poutcome",
]

# All columns of the landed call table, in stored order.
CALL_COLUMNS = ["record_id", "client_id", "call_ts", "loaded_ts", "source_file"] + CALL_FIELDS


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed call table ``bank_contacts`` (re-deliveries included)."""
    return read_table(spark, tables_dir, "bank_contacts")


def prediction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores logged by deployed models (repeated log rows included)."""
    return read_table(spark, tables_dir, "prediction_log")


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of the landed semicolon export files, with file name and line number."""
    return read_table(spark, tables_dir, "contact_csv_lines")


def model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms and weights of given linear models."""
    return read_table(spark, tables_dir, "model_coefficients")


def tree_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes of given classification trees."""
    return read_table(spark, tables_dir, "tree_nodes")


def mlp_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights and biases of given feed-forward networks."""
    return read_table(spark, tables_dir, "mlp_weights")
