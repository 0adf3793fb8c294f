import os
import tempfile

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import functions as F

from telemark.operators.models import pipeline_fit_apply
from telemark.sources.csv_files import csv_infer_schema, csv_scan, infer_export_types, scan_exports

# A made-up export file with a quoted separator, empty fields and a short row.
EXPORT = (
    "age;job;marital;education;default;balance;housing;loan;contact;day;month;duration;campaign;pdays;previous;poutcome;y\n"
    '30;"a;b";single;"";no;10;yes;no;cellular;5;may;100;1;-1;0;unknown;no\n'
    "31;admin;married;secondary;no;20;no;no;cellular;6;jun;200;2;-1;0;unknown;yes\n"
    "32;admin;married\n"
)


def _write(text):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "export.csv"), "w") as fh:
        fh.write(text)
    return folder


def test_csv_scan_and_schema(spark):
    folder = _write(EXPORT)
    rows = csv_scan(spark, folder).collect()
    assert rows[0].job == "a;b" and rows[0].education is None and rows[0].age == 30
    assert rows[2].marital == "married" and rows[2].y is None
    schema = {r.name: r.type for r in csv_infer_schema(spark, folder).collect()}
    assert schema["age"] == "int" and schema["job"] == "string" and schema["balance"] == "int"


def test_pipeline_fit_apply(spark):
    train = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("a", 3.0)], "c string, x double")
    test = spark.createDataFrame([("b", 5.0)], "c string, x double")
    fitted = StringIndexer(inputCol="c", outputCol="ci").fit(train)
    out = pipeline_fit_apply([fitted, VectorAssembler(inputCols=["ci", "x"], outputCol="v")], train, test).first()
    assert list(out.v) == [1.0, 5.0]


def test_export_files_keep_names_and_lines(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up exports: an open quote, a header inside, a byte-order mark, a file without a header, carriage returns.
    header = EXPORT.split("\n")[0]
    files = {
        "dt=2026-01-02/a b+c%20d.csv": "﻿" + header + '\r\n1;"open;single\r\n\r\n2;"x;y";single\n' + header + "\n",
        "dt=2026-01-03/ü.csv": "3; admin ;;no;no;1;no;no;no;1;may;1;1;1;1;no;yes;extra;more",
        "empty.csv": "",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    rows = {r.age: r for r in scan_exports(spark, folder).collect()}
    first, second = list(files)[:2]
    assert {a: r.file_name for a, r in rows.items()} == {"1": first, "2": first, "3": second}
    assert (rows["1"].job, rows["1"].marital, rows["1"].education) == ('"open', "single", None)
    assert (rows["2"].job, rows["2"].marital) == ("x;y", "single")
    assert (rows["3"].job, rows["3"].marital, rows["3"].y) == (" admin ", None, "yes")
    assert {r.file_name for r in scan_exports(spark, os.path.join(folder, second)).collect()} == {"ü.csv"}
    assert {r.name: r.type for r in infer_export_types(spark, folder).collect()}["age"] == "int"
