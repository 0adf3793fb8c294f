"""Landing jobs: typed ingest of export lines and the keyed call table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.functions.dates import utc_date
from telemark.session import add_new_rows, new_work_dir, path_exists
from telemark.sources import csv_lines, tables
from telemark.sources.tables import CALL_COLUMNS

LINE_KEY = ["file_name", "line_no"]
#: Folder inside a merged table that records its batches; readers of the table skip names with an underscore.
MERGED = "_merged"
MERGED_SCHEMA = "batch string, n long, checksum string"


def csv_parse_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines as seventeen text columns, without type inference."""
    return csv_lines.text_rows(tables.csv_lines(spark, tables_dir))


def csv_schema_infer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type of each exported field inferred from all data lines."""
    return csv_lines.infer_types(tables.csv_lines(spark, tables_dir))


def csv_bad_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines failing the fixed schema, counted per file and reason."""
    judged = csv_lines.judge_lines(tables.csv_lines(spark, tables_dir))
    bad = judged.where(F.col("reason").isNotNull())
    return bad.groupBy("file_name", "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"), F.min("line_no").cast("bigint").alias("first_line_no")
    )


def ingest_lines(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Add valid typed rows and quarantined lines to two Parquet tables.

    Lines that a table already holds, by file name and line number, are left
    out, so new files can be added to the same folder and a stopped run can be
    repeated.  Returns (valid path, quarantine path).
    """
    judged = csv_lines.judge_lines(lines)
    valid_path, quarantine_path = f"{out_dir}/valid", f"{out_dir}/quarantine"
    add_new_rows(csv_lines.valid_rows(judged), valid_path, LINE_KEY)
    add_new_rows(csv_lines.quarantined(judged), quarantine_path, LINE_KEY)
    return valid_path, quarantine_path


def contact_csv_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed call rows of the valid export lines (quarantine written alongside).

    ``out_dir`` names the tables to add to; without it new ones are begun.
    """
    valid_path, _ = ingest_lines(tables.csv_lines(spark, tables_dir), out_dir or new_work_dir(spark, "contact_csv_ingest"))
    return spark.read.parquet(valid_path)


def load_batch_key(loaded_ts) -> F.Column:
    """Batch of a delivered row: the UTC month it landed in, as 'yyyy-MM'."""
    return F.date_format(utc_date(loaded_ts), "yyyy-MM")


def merge_batches(spark: SparkSession, calls: DataFrame, target_dir: str, batches_per_job: int | None = None) -> list[str]:
    """Merge delivered calls into a table keyed by record_id, in landing order.

    A batch is a landing month.  Batches that are due are merged in one pass:
    repeats are dropped and the records that the target doesn't hold yet are
    added.  ``batches_per_job`` splits a long backlog into several passes, so
    that a stopped run loses less work.

    The target keeps a record of the batches it has merged, by number of rows
    and a checksum of their ids.  A restart goes on at the first batch that
    isn't recorded, and one that arrives with other rows is merged again, which
    adds the new ones only.
    Copies of a record are exact, so the order of merging does not change the
    table.  Returns the batch keys merged.
    """
    keyed = calls.withColumn("batch", load_batch_key(F.col("loaded_ts")))
    checksum = F.sum(F.xxhash64("record_id").cast("decimal(38,0)")).cast("string")
    delivered = {r["batch"]: tuple(r) for r in keyed.groupBy("batch").agg(F.count("*").alias("n"), checksum.alias("checksum")).collect()}
    record = f"{target_dir}/{MERGED}"
    merged = {tuple(r) for r in spark.read.schema(MERGED_SCHEMA).parquet(record).collect()} if path_exists(spark, record) else set()
    due = sorted(batch for batch, content in delivered.items() if content not in merged)
    step = batches_per_job or max(len(due), 1)
    for i in range(0, len(due), step):
        batches = due[i : i + step]
        rows = keyed if len(batches) == len(delivered) else keyed.where(F.col("batch").isin(batches))
        add_new_rows(rows.distinct(), target_dir, ["record_id"], ["batch"])
        done = spark.createDataFrame([delivered[batch] for batch in batches], MERGED_SCHEMA)
        done.coalesce(1).write.mode("append").parquet(record)
    return due


def read_merged(spark: SparkSession, target_dir: str) -> DataFrame:
    """The merged call table (its batch partitions, without the batch column)."""
    return spark.read.option("basePath", target_dir).parquet(f"{target_dir}/batch=*").select(*CALL_COLUMNS)


def contact_table_upsert(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """The call table merged into one row per record_id.

    ``target_dir`` names the table to merge into; without it a new one is begun.
    """
    target = target_dir or new_work_dir(spark, "contact_table")
    merge_batches(spark, tables.calls(spark, tables_dir), target)
    return read_merged(spark, target)


# DuckDB statement of the merged table, over a view named after the table.

CONTACT_TABLE_UPSERT_SQL = "SELECT DISTINCT * FROM bank_contacts"
