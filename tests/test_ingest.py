import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

import brute
from oracle import normalise, spark_rows
from telemark.plans import ingest
from telemark.sources import csv_lines, tables
from telemark.streaming import jobs

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Made-up export lines covering the dirty shapes an export may carry.
ODD_LINES = [
    "﻿age;job;marital;education;default;balance;housing;loan;contact;day;month;duration;campaign;pdays;previous;poutcome;y",
    '"age";"job";"marital";"education";"default";"balance";"housing";"loan";"contact";"day";"month";"duration";"campaign";"pdays";"previous";"poutcome";"y"',
    "",
    "\r",
    '41;"admin;part-time";married;"";no;100;yes;no;cellular;5;may;200;1;-1;0;unknown;no\r',
    "42;admin;single",
    "43;admin;single;secondary;no;1,234;yes;no;cellular;5;may;200;1;-1;0;unknown;yes",
    "44;admin;single;secondary;no;7;yes;no;cellular;5;may;200;1;-1;0;unknown;yes;extra",
    "n/a;admin;single;secondary;no;7;yes;no;cellular;5;may;200;1;-1;0;unknown; yes",
    ";admin;single;secondary;no;7;yes;no;cellular;5;may;200;1;-1;0;unknown;no",
    ";;;;;;;;;;;;;;;;;;",
    "45; admin ;single;secondary;no;-7;yes;no;cellular;5;may;200;1;-1;0;unknown;",
    "46;admin;single;secondary;no;99999999999;yes;no;cellular;5;may;200;1;-1;0;unknown;no",
    '"unterminated;admin;x',
    '"a"b;admin;single;secondary;no;7;yes;no;cellular;5;may;200;1;-1;0;unknown;no',
    ";;;;;;;;;;;;;;;;",
    "#### junk line " + "lorem " * 500,
]


def odd_lines(spark):
    return spark.createDataFrame([("odd.csv", i + 1, l) for i, l in enumerate(ODD_LINES)], LINE_SCHEMA)


def expected(lines):
    data = [(f, n, brute.split(brute.clean(l))) for f, n, l in lines if brute.kind(l) == "data"]
    return data


def test_parse_matches_brute_force(spark, tables_dir):
    real = [tuple(r) for r in tables.csv_lines(spark, tables_dir).collect()]
    for df, lines in [(odd_lines(spark), [("odd.csv", i + 1, l) for i, l in enumerate(ODD_LINES)]),
                      (tables.csv_lines(spark, tables_dir), real)]:
        got = {(r.file_name, r.line_no): list(r)[2:] for r in csv_lines.text_rows(df).collect()}
        want = {(f, n): (fields + [None] * 17)[:17] for f, n, fields in expected(lines)}
        assert got == want
        judged = {(r.file_name, r.line_no): r.reason for r in csv_lines.judge_lines(df).collect()}
        assert judged == {(f, n): brute.reason(fields) for f, n, fields in expected(lines)}
        valid = {(r.file_name, r.line_no): list(r)[2:] for r in csv_lines.valid_rows(csv_lines.judge_lines(df)).collect()}
        assert valid == {(f, n): brute.typed(fields) for f, n, fields in expected(lines) if brute.reason(fields) is None}


def test_odd_line_kinds(spark):
    kinds = {r.line_no: r.kind for r in csv_lines.parse_lines(odd_lines(spark)).collect()}
    assert kinds[1] == "header" and kinds[2] == "header" and kinds[3] == "blank" and kinds[4] == "blank"
    row = {r.line_no: r for r in csv_lines.text_rows(odd_lines(spark)).collect()}[5]
    assert row.job == "admin;part-time" and row.education is None and row.y == "no"


def test_ingest_accounts_for_every_line(spark, tables_dir):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = tables.csv_lines(spark, tables_dir)
    valid_path, quarantine_path = ingest.ingest_lines(lines, out)
    parsed = csv_lines.parse_lines(lines)
    skipped = parsed.where(F.col("kind") != "data").count()
    n_valid = spark.read.parquet(valid_path).count()
    n_bad = spark.read.parquet(quarantine_path).count()
    assert n_valid + n_bad + skipped == lines.count()
    # A rerun neither loses nor repeats lines.
    ingest.ingest_lines(lines, out)
    assert spark.read.parquet(valid_path).count() == n_valid
    # Nor does a run over one file, then half of another, then all of them.
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first, second = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").limit(2).collect()]
    for part in (lines.where(F.col("file_name") == first), lines.where((F.col("file_name") == second) & (F.col("line_no") % 2 == 0)), lines):
        valid_path, quarantine_path = ingest.ingest_lines(part, out)
    for path, n in ((valid_path, n_valid), (quarantine_path, n_bad)):
        written = spark.read.parquet(path)
        assert written.count() == written.select("file_name", "line_no").distinct().count() == n


def test_line_terminators_inside_fields_are_not_integers(spark):
    # Ages followed by a terminator, made up to test the end of the patterns.
    rest = ";a;b;c;no;1;no;no;d;5;may;1;1;-1;0;unknown;no"
    lines = spark.createDataFrame([("f", i, age + rest) for i, age in enumerate(("41", "41\r", "41\u2028", "41\n"))], "file_name string, line_no long, line string")
    assert [r.reason for r in csv_lines.judge_lines(lines).orderBy("line_no").collect()] == [None] + ["bad_integer"] * 3


def test_bad_line_report_and_schema(spark, tables_dir):
    lines = [tuple(r) for r in tables.csv_lines(spark, tables_dir).collect()]
    want = {}
    for f, n, fields in expected(lines):
        why = brute.reason(fields)
        if why:
            cnt, first = want.get((f, why), (0, n))
            want[(f, why)] = (cnt + 1, min(first, n))
    got = {(r.file_name, r.reason): (r.n, r.first_line_no) for r in ingest.csv_bad_line_report(spark, tables_dir).collect()}
    assert got == want
    schema = {r.position: (r.name, r.type) for r in ingest.csv_schema_infer(spark, tables_dir).collect()}
    assert [schema[i][0] for i in range(1, 18)] == brute.HEADER
    for i in range(17):
        values = [fields[i] for _, _, fields in expected(lines) if i < len(fields) and fields[i] is not None]
        def fits(v, bits):
            return brute.re.fullmatch(r"-?[0-9]+", v) and -(2 ** (bits - 1)) <= int(v) < 2 ** (bits - 1)
        if not values:
            kind = "string"
        elif all(fits(v, 32) for v in values):
            kind = "int"
        elif all(fits(v, 64) for v in values):
            kind = "bigint"
        elif all(brute.re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", v) for v in values):
            kind = "double"
        else:
            kind = "string"
        assert schema[i + 1][1] == kind, (i, schema[i + 1])


def test_streaming_ingest_survives_restart(spark, tables_dir):
    land = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = tables.csv_lines(spark, tables_dir)
    by_file = [r.file_name for r in lines.select("file_name").distinct().collect()]
    pattern = os.path.join(land, "contact_csv_lines*.parquet")
    for i, name in enumerate(by_file):
        lines.where(F.col("file_name") == name).write.parquet(os.path.join(land, f"contact_csv_lines-{i}.parquet"))
        stream = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(pattern)
        for q in jobs.csv_ingest_stream(stream, out):
            jobs.run_available(q)
    # One more run with nothing new must not repeat anything.
    stream = spark.readStream.schema(LINE_SCHEMA).parquet(pattern)
    for q in jobs.csv_ingest_stream(stream, out):
        jobs.run_available(q)
    got = spark.read.parquet(os.path.join(out, "valid"))
    batch = ingest.contact_csv_ingest(spark, tables_dir)
    assert normalise(spark_rows(got)) == normalise(spark_rows(batch))
