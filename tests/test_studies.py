import math

import pytest
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.sql import functions as F

from telemark.operators import models
from telemark.plans import linear, studies
from telemark.sources import tables


def test_clients_are_ranked_once_and_by_chance(spark, tables_dir):
    rows = sorted(studies.client_call_ranking_job(spark, tables_dir).collect())
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    order = [(-r.probability, r.client_id) for r in rows]
    assert order == sorted(order) and len({r.client_id for r in rows}) == len(rows)
    calls = tables.calls(spark, tables_dir)
    kept = calls.dropna(subset=studies.NUMBERS_BEFORE_CALL + studies.TEXTS_BEFORE_CALL).where("client_id <> 1")
    latest: dict = {}
    for r in kept.select("client_id", "call_ts", "record_id", "y").collect():
        latest[r.client_id] = max(latest.get(r.client_id, r), r, key=lambda x: (x.call_ts, x.record_id))
    assert {r.client_id: r.record_id for r in rows} == {c: r.record_id for c, r in latest.items()}
    chances: dict = {True: [], False: []}
    for r in rows:
        if latest[r.client_id].y is not None:
            chances["yes" in latest[r.client_id].y].append(r.probability)
    assert sum(chances[True]) / len(chances[True]) > sum(chances[False]) / len(chances[False])


def test_contribution_of_each_predictor(spark, small_tables_dir):
    rows = {r.left_out: r for r in studies.predictor_contribution_job(spark, small_tables_dir).collect()}
    job = linear.logistic_campaign_job(spark, small_tables_dir).collect()
    assert len(rows) == 15 and {r.n for r in rows.values()} == {sum(r.n for r in job)}
    assert rows["none"].accuracy == pytest.approx(job[0].accuracy) and rows["none"].log_loss_change == 0
    assert all(math.isfinite(r.log_loss) for r in rows.values()) and rows["duration"].log_loss_change > 0


def test_contribution_fits_read_only_slots_that_are_set(spark, small_tables_dir, monkeypatch):
    seen = []
    monkeypatch.setattr(studies, "_test_figures", lambda examples, features: seen.append(examples.first()[features]) or (1, 1, 0.5))
    studies.predictor_contribution_job(spark, small_tables_dir)
    assert len(seen) == 15 and all(isinstance(v, SparseVector) and v.indices.size <= 14 for v in seen)


def test_compressed_vectors_give_the_same_fit(spark):
    rows = [(float(i % 3 == 0), [float(i % 7), *[float(i % 11 == k) for k in range(12)]]) for i in range(200)] + [(1.0, [1.0] * 13)]
    dense = models.with_vector(spark.createDataFrame(rows, "label double, features array<double>").coalesce(1))
    packed = models.compress_vectors(dense, 13)
    found = [r[models.VECTOR] for r in packed.collect()]
    assert [v.toArray().tolist() for v in found] == [v for _, v in rows]
    assert isinstance(found[0], SparseVector) and isinstance(found[-1], DenseVector)
    a, b = models.fit_logistic(dense), models.fit_logistic(packed)
    assert a.intercept == b.intercept and a.coefficients.toArray().tolist() == b.coefficients.toArray().tolist()


def test_converged_fit_reproduces_label_totals(spark, tables_dir):
    rows = {r.term: r for r in studies.logistic_fit_converged(spark, tables_dir).collect()}
    short = {r.term: r.weight for r in linear.logistic_fit(spark, tables_dir).collect()}
    assert rows.keys() == short.keys() and all(math.isfinite(x) for r in rows.values() for x in r[1:])
    prep = linear.prepare_linear(tables.calls(spark, tables_dir))
    train = prep.rows.where("side = 'train'")
    size = train.agg(*[F.sum(F.abs(F.col("features")[i])) for i in range(len(prep.slot_names))]).first()
    for name, total in zip(["intercept", *prep.slot_names], [train.count(), *size]):
        assert abs(rows[name].fitted_total - rows[name].label_total) <= max(0.001 * total, 0.1)
