"""Reading semicolon export files from storage.

Exports are read line by line, so a quote that is never closed can't swallow
the lines after it, and judged by the same rules as landed lines
(:mod:`telemark.sources.csv_lines`).  Every row keeps the name of its file.
Spark's own CSV reader is offered beside it for other delimited files.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemark.sources.csv_lines import EXPORT_HEADER, infer_types, text_rows
from telemark.sources.tables import NUMERIC_FIELDS

# The export's seventeen fields under the fixed schema (header names).
EXPORT_SCHEMA = T.StructType([
    T.StructField(name, T.IntegerType() if name in NUMERIC_FIELDS else T.StringType()) for name in EXPORT_HEADER
])


def _name_below(spark: SparkSession, folder: str) -> Column:
    """The path of a row's file below ``folder``; the bare file name if it is that file."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    # Local paths come with one slash or three.
    root = re.sub("^file:/+", "file:/", fs.makeQualified(jpath).toUri().toString().rstrip("/") + "/")
    path = F.regexp_replace("_metadata.file_path", "^file:/+", "file:/")
    below = F.when(path.startswith(root), F.substring(path, F.lit(len(root) + 1), F.length(path))).otherwise(F.element_at(F.split(path, "/"), -1))
    # Paths come URL-encoded, except that a plus sign stands for itself.
    return F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line`` for every line of the files in ``folder`` and the folders below.

    ``file_name`` is the path below ``folder``.  Lines end at line feeds only.
    Large files are split over tasks like any other text.
    """
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(folder)
    return files.select(_name_below(spark, folder).alias("file_name"), F.col("value").alias("line"))


def scan_exports(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name`` and the seventeen call fields as text for every data line of the export files.

    Blank lines and headers give no row wherever they stand, and a file
    without a header loses none.  Empty and missing fields are NULL, fields
    beyond the last are ignored.
    """
    return text_rows(export_lines(spark, folder), keys=["file_name"])


def infer_export_types(spark: SparkSession, folder: str) -> DataFrame:
    """``position, name, type`` of the fields over all data lines of the export files, in one pass."""
    return infer_types(export_lines(spark, folder))


def csv_scan(spark: SparkSession, path: str, sep: str = ";", header: bool = True,
             schema: T.StructType | None = EXPORT_SCHEMA) -> DataFrame:
    """Read delimited files with a header row.

    Quoted fields may hold the separator; empty fields, quoted or not, are
    NULL; short rows are padded with NULLs.  With ``schema=None`` every
    column is read as text.
    """
    reader = spark.read.option("sep", sep).option("header", header).option("quote", '"').option("mode", "PERMISSIVE")
    reader = reader.option("emptyValue", None).option("nullValue", "")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_infer_schema(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """``(position, name, type)`` of the columns Spark infers from the files.

    Inference scans the data once; only the resulting schema (one row per
    column) is returned.
    """
    inferred = spark.read.option("sep", sep).option("header", True).option("inferSchema", True).csv(path).schema
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(inferred.fields)]
    schema = T.StructType([
        T.StructField("position", T.IntegerType()), T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)
