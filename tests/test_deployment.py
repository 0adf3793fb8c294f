"""Saved chains and models: sparse encoding, loading in another session, scoring exports."""

import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from telemark.operators import models
from telemark.operators.chains import apply_chain, chain_slots, fit_encoding_chain, save_chain
from telemark.plans import deployment, linear
from telemark.plans.recipes import LINEAR
from telemark.sources import csv_lines, tables

PREDICTORS = [*LINEAR.raw, *LINEAR.one_hot]


def test_wide_column_takes_only_its_filled_slots(spark):
    rows = spark.range(120_000).select((F.col("id") % 100_000).cast("string").alias("city"), F.lit("same").alias("constant"), (F.col("id") % 7).alias("x"),
                                       F.when(F.col("id") % 2 == 0, 1.0).otherwise(0.0).alias("label"))
    chain = save_chain(fit_encoding_chain(rows, ["x"], ["city", "constant"]), os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "chain"))
    encoded = apply_chain(chain, rows)
    assert encoded.columns == [*rows.columns, models.VECTOR]
    vectors = encoded.where("city in ('5', '99999')").select("city", models.VECTOR).distinct().collect()
    assert all(isinstance(v, SparseVector) and v.size == 100_000 and len(v.indices) <= 2 for _, v in vectors)
    # The values that come once rank by name, so the last one has no slot.
    assert {city: any(i > 0 for i in v.indices) for city, v in vectors} == {"5": True, "99999": False}
    fitted = models.fit_logistic(encoded.select("label", models.VECTOR), max_iter=1)
    assert len(fitted.coefficients) == 100_000 == len(chain_slots(chain))


def test_unknown_and_missing_values_set_no_slot(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], "c string, x int")
    chain = fit_encoding_chain(rows, ["x"], ["c"], drop_last=False)
    other = spark.createDataFrame([("b", 1), ("z", 2), (None, 3), ("", None)], "c string, x int")
    got = [r[0] for r in apply_chain(chain, other).select(vector_to_array(models.VECTOR)).collect()]
    assert chain_slots(chain) == ["x", "c=a", "c=b", "c=c"]
    assert got[:3] == [[1, 0, 1, 0], [2, 0, 0, 0], [3, 0, 0, 0]] and got[3][0] != got[3][0]


def test_sparse_and_dense_examples_give_equal_weights(spark, tables_dir):
    prep = linear.prepare_linear(tables.calls(spark, tables_dir))
    dense = models.fit_logistic(models.with_vector(prep.rows.where("side = 'train'")))
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "model")
    deployment.save_logistic_model(tables.calls(spark, tables_dir), path)
    from pyspark.ml import PipelineModel

    saved = PipelineModel.load(path)
    assert chain_slots(saved) == prep.slot_names
    assert saved.stages[-1].coefficients.toArray() == pytest.approx(dense.coefficients.toArray(), rel=1e-6, abs=1e-9)
    assert saved.stages[-1].intercept == pytest.approx(dense.intercept, rel=1e-6)


def test_exports_are_scored_with_the_saved_model(spark, tables_dir, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "model")
    rows = deployment.export_scoring_job(spark, tables_dir, path).collect()
    valid = {(r.file_name, r.line_no): r for r in csv_lines.valid_rows(csv_lines.judge_lines(tables.csv_lines(spark, tables_dir))).collect()}
    assert {(r.file_name, r.line_no) for r in rows} == set(valid) and len(rows) == len(valid)
    by_input = {}
    for r in rows:
        line = valid[r.file_name, r.line_no]
        inputs = tuple(line[c] for c in PREDICTORS)
        assert r.y == line.y and (r.probability is None) == (r.prediction is None) == (None in inputs)
        assert by_input.setdefault(inputs, r.probability) == r.probability
        assert r.prediction is None or r.prediction == float(r.probability > 0.5)
    known = [(r.prediction, float("yes" in r.y)) for r in rows if r.prediction is not None and r.y is not None]
    positive = sum(y for _, y in known) / len(known)
    assert sum(p == y for p, y in known) / len(known) >= max(positive, 1 - positive) - 0.02

    # A session of its own loads the model and gives the same scores without fitting.
    script = (
        "import sys\nfrom pyspark.sql import SparkSession\nfrom telemark.plans import deployment\n"
        "def fail(*a): raise AssertionError('fitted again')\ndeployment.save_logistic_model = fail\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').config('spark.sql.shuffle.partitions', '2').getOrCreate()\n"
        "spark.sparkContext.setCheckpointDir(sys.argv[3])\n"
        "deployment.export_scoring_job(spark, sys.argv[1], sys.argv[2]).write.parquet(sys.argv[3] + '/scores')\n"
    )
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(deployment.__file__)))
    env = os.environ | {"PYTHONPATH": os.path.dirname(repo)}
    subprocess.run([sys.executable, "-c", script, tables_dir, path, folder], check=True, timeout=300, env=env)
    assert sorted(map(tuple, spark.read.parquet(f"{folder}/scores").collect()), key=repr) == sorted(map(tuple, rows), key=repr)
