"""Parsing landed semicolon export lines, one row per physical line.

Exports arrive as text lines with their file name and line number.  Each
line is judged on its own with built-in string functions (one projection,
no Python), so parsing scales with the cluster and keeps the line's
identity for quarantine reports:

* a leading byte-order mark and a trailing carriage return are removed;
* empty lines are *blank*; lines whose fields are the export's seventeen
  names (quoted or not) are *headers*; the rest are *data*;
* fields are split on ``;``; a field wrapped in double quotes may contain
  ``;`` and loses its quotes; an empty field, quoted or not, is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.sources.tables import CALL_FIELDS, NUMERIC_FIELDS

# Field names of the export header, in order (the export says ``default``).
EXPORT_HEADER = [
    "age", "job", "marital", "education", "default", "balance", "housing", "loan", "contact",
    "day", "month", "duration", "campaign", "pdays", "previous", "poutcome", "y",
]

# One field after its ';' (the line gets a leading ';' first, so every match
# consumes a separator and none is empty): a double-quoted run that ends
# the field (it may hold ';'), or else a run without ';'.  All patterns end in
# \z, as $ would also match before a line terminator at the end.
_FIELD = r';("[^"]*"(?=;|\z)|[^;]*)'
_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def clean_text(line: Column) -> Column:
    """The line without a leading byte-order mark or trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), r"\r\z", "")


def _unquote(field: Column) -> Column:
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(quoted, F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(field)


def split_fields(text: Column) -> Column:
    """``array<string>`` of unquoted fields; empty fields are NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(";"), text), F.lit(_FIELD), 1)
    return F.transform(raw, lambda f: F.nullif(_unquote(f), F.lit("")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``text``, ``fields``, ``n_fields`` and ``kind`` (blank/header/data)."""
    text = clean_text(F.col("line"))
    staged = lines.withColumn("text", text).withColumn("fields", split_fields(F.col("text")))
    header = F.array(*[F.lit(h) for h in EXPORT_HEADER])
    kind = (
        F.when(F.col("text") == "", F.lit("blank"))
        .when(F.col("fields") == header, F.lit("header"))
        .otherwise(F.lit("data"))
    )
    return staged.withColumn("n_fields", F.size("fields")).withColumn("kind", kind)


def field_columns(fields: Column) -> list[Column]:
    """The seventeen call fields as text columns; missing trailing fields are NULL."""
    return [F.get(fields, i).alias(name) for i, name in enumerate(CALL_FIELDS)]


def text_rows(lines: DataFrame, keys: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """Data lines as seventeen text columns after the ``keys`` that name a line."""
    parsed = parse_lines(lines).where(F.col("kind") == "data")
    return parsed.select(*keys, *field_columns(F.col("fields")))


def bad_reason(fields: Column, n_fields: Column) -> Column:
    """NULL for a line that fits the fixed schema, else the first failing reason."""
    bad_int = F.lit(False)
    for name in NUMERIC_FIELDS:
        v = F.get(fields, CALL_FIELDS.index(name))
        bad_int = bad_int | (v.isNotNull() & ~v.rlike(_INTEGER))
    return (
        F.when(n_fields != len(CALL_FIELDS), F.lit("field_count"))
        .when(bad_int, F.lit("bad_integer"))
        .otherwise(F.lit(None).cast("string"))
    )


def typed_columns(fields: Column) -> list[Column]:
    """The seventeen fields under the fixed schema (integers as int)."""
    out = []
    for i, name in enumerate(CALL_FIELDS):
        v = F.get(fields, i)
        out.append(v.try_cast("int").alias(name) if name in NUMERIC_FIELDS else v.alias(name))
    return out


def judge_lines(lines: DataFrame) -> DataFrame:
    """Data lines with their ``reason`` (NULL when the line is valid)."""
    parsed = parse_lines(lines).where(F.col("kind") == "data")
    return parsed.withColumn("reason", bad_reason(F.col("fields"), F.col("n_fields")))


def valid_rows(judged: DataFrame) -> DataFrame:
    """Typed call rows of the valid lines, keyed by file_name and line_no."""
    return judged.where(F.col("reason").isNull()).select("file_name", "line_no", *typed_columns(F.col("fields")))


def quarantined(judged: DataFrame) -> DataFrame:
    """Invalid lines with their original text and reason."""
    return judged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def infer_types(lines: DataFrame) -> DataFrame:
    """``(position, name, type)`` of the seventeen fields over all data lines.

    A position is ``int`` when every non-null value is an optional '-' and
    digits within 32 bits, ``bigint`` within 64 bits, ``double`` when every
    value is a decimal number, else ``string`` (also when it has no value).
    One aggregation pass over the lines.
    """
    parsed = parse_lines(lines)
    data = parsed.where(F.col("kind") == "data")
    aggs = []
    for i in range(len(EXPORT_HEADER)):
        v = F.get(F.col("fields"), i)
        is_int = v.rlike(_INTEGER)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.sum((is_int & v.try_cast("int").isNotNull()).cast("long")).alias(f"i{i}"),
            F.sum((is_int & v.try_cast("bigint").isNotNull()).cast("long")).alias(f"l{i}"),
            F.sum(v.rlike(_DECIMAL).cast("long")).alias(f"d{i}"),
        ]
    wide = data.agg(*aggs)
    structs = []
    for i in range(len(EXPORT_HEADER)):
        n = F.coalesce(F.col(f"n{i}"), F.lit(0))
        kind = (
            F.when(n == 0, F.lit("string"))
            .when(F.col(f"i{i}") == n, F.lit("int"))
            .when(F.col(f"l{i}") == n, F.lit("bigint"))
            .when(F.col(f"d{i}") == n, F.lit("double"))
            .otherwise(F.lit("string"))
        )
        structs.append(F.struct(F.lit(i + 1).alias("position"), F.lit(EXPORT_HEADER[i]).alias("name"), kind.alias("type")))
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")
