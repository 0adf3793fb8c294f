"""Operator behaviour on small, hand-built rows (odd cases included)."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemark.functions.labels import contains_label, equals_label
from telemark.functions.split import hash_bucket
from telemark.operators import metrics, ranking
from telemark.operators.cleaning import drop_null_rows, project_columns
from telemark.operators.dictionary import apply_dictionary, category_dictionary, decode_index, fit_dictionary
from telemark.operators.encoding import l1_normalize, l1_normalize_columns, one_hot_array, one_hot_widths
from telemark.operators.splits import best_splits, boundaries, value_label_counts


def test_labels(spark):
    df = spark.createDataFrame([("yes",), ("YES",), ("eyes",), ("no",), (None,), (" yes",)], "y string")
    rows = df.select(contains_label(F.col("y")).alias("a"), equals_label(F.col("y")).alias("b")).collect()
    assert [r.a for r in rows] == [1.0, 0.0, 1.0, 0.0, 0.0, 1.0]
    assert [r.b for r in rows] == [1, 2, 2, 2, 2, 2]


def test_hash_bucket_is_stable_and_in_range(spark):
    df = spark.range(1000).select(F.col("id").alias("k"))
    one = {r.k: r.b for r in df.select("k", hash_bucket(F.col("k"), 12345).alias("b")).collect()}
    two = {r.k: r.b for r in df.repartition(7).select("k", hash_bucket(F.col("k"), 12345).alias("b")).collect()}
    assert one == two and all(0 <= b < 10000 for b in one.values())
    import hashlib
    assert one[42] == int(hashlib.md5(b"12345:42").hexdigest()[:8], 16) % 10000


def test_dictionary_ties_numbers_and_nulls(spark):
    df = spark.createDataFrame([(9,), (10,), (2,), (2,), (-1,), (None,)], "v int")
    d = fit_dictionary(df, ["v"])
    assert d.values["v"] == ["2", "-1", "10", "9"]
    out = {r.v: r.v_idx for r in apply_dictionary(df, d, ["v"]).collect()}
    assert out == {9: 3.0, 10: 2.0, 2: 0.0, -1: 1.0, None: None}


def test_distributed_ranking_matches_local(spark):
    # Made-up values with many ties, spread over several partitions.
    rows = [(f"c{i % 3}", f"v{(i * 7) % 50}") for i in range(3000)]
    df = spark.createDataFrame(rows, "c string, v string").repartition(5)
    local = fit_dictionary(df.withColumnRenamed("v", "val").select(F.col("val").alias("v"), "c"), ["v", "c"])
    big = fit_dictionary(df.select("v", "c"), ["v", "c"], lookup_entries=0)
    assert big.values == {}
    a = sorted(tuple(r) for r in local.table.collect())
    b = sorted(tuple(r) for r in big.table.collect())
    assert a == b
    spread = sorted(tuple(r) for r in category_dictionary(df, ["v", "c"]).collect())
    assert spread == a
    # The join route gives the same indices as the lookup route.
    j = apply_dictionary(df, big, ["v"]).select("v", "v_idx").distinct().collect()
    assert {r.v: r.v_idx for r in j} == {v: float(i) for i, v in enumerate(local.values["v"])}


def test_each_column_takes_its_own_dictionary_route(spark):
    df = spark.createDataFrame([(f"v{i}", f"c{i % 2}") for i in range(40)], "wide string, narrow string")
    d = fit_dictionary(df, ["wide", "narrow"], lookup_entries=10)
    assert list(d.values) == ["narrow"] and d.sizes == {"wide": 40, "narrow": 2}
    shuffled = apply_dictionary(df, d, ["wide", "narrow"], broadcast_bytes=0)
    assert shuffled._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
    looked_up = apply_dictionary(df, fit_dictionary(df, ["wide", "narrow"]), ["wide", "narrow"])
    assert sorted(shuffled.collect()) == sorted(looked_up.collect())


def test_running_totals_across_partitions(spark):
    df = spark.createDataFrame([("g", i, i % 4) for i in range(200)] + [("h", i, 1) for i in range(17)],
                               "g string, o int, x int").repartition(6)
    out = ranking.running_totals(df, ["g"], ["o"], {"s": "x"}, partitions=4).collect()
    want = {}
    for g, top in (("g", 200), ("h", 17)):
        acc = 0
        for i in range(top):
            acc += (i % 4) if g == "g" else 1
            want[(g, i)] = acc
    assert {(r.g, r.o): r.s for r in out} == want


def test_decode_index(spark):
    df = spark.createDataFrame([("no",), ("no",), ("yes",)], "y string")
    d = fit_dictionary(df, ["y"])
    preds = spark.createDataFrame([(0.0,), (1.0,), (0.5,), (2.0,), (None,), (-1.0,)], "p double")
    got = [r.out for r in decode_index(preds, "p", d, "y", "out").collect()]
    assert got == ["no", "yes", None, None, None, None]


def test_one_hot(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "v string")
    d = fit_dictionary(df, ["v"])
    w = one_hot_widths(d.sizes, ["v"])["v"]
    out = apply_dictionary(df, d, ["v"]).select("v", one_hot_array(F.col("v_idx"), w).alias("h")).collect()
    assert {r.v: r.h for r in out} == {"a": [1.0, 0.0], "b": [0.0, 1.0], "c": [0.0, 0.0], None: None}
    with pytest.raises(ValueError):
        one_hot_widths({"v": 1}, ["v"])
    wide = df.select(one_hot_array(F.lit(600.0), 700).alias("h")).first().h
    assert len(wide) == 700 and wide[600] == 1.0 and sum(wide) == 1.0


def test_l1_normalize(spark):
    df = spark.createDataFrame([(-1.0, 3.0), (0.0, 0.0)], "a double, b double")
    got = [r.v for r in df.select(l1_normalize_columns(["a", "b"]).alias("v")).collect()]
    assert got == [[-0.25, 0.75], [0.0, 0.0]]
    got2 = [r.v for r in df.select(l1_normalize(F.array("a", "b")).alias("v")).collect()]
    assert got2 == got


def test_confusion_keeps_predicted_only_classes(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (0.0, 1.0), (1.0, 1.0), (1.0, 2.0)], "label double, pred double")
    cells = {(r.actual, r.predicted): r.n for r in metrics.confusion_matrix(df, "label", "pred").collect()}
    assert len(cells) == 9 and sum(cells.values()) == 5 and cells[(1.0, 2.0)] == 1 and cells[(2.0, 2.0)] == 0
    acc = metrics.accuracy(df, "label", "pred").first()
    assert (acc.n, acc.n_correct, acc.accuracy) == (5, 2, 0.4)
    empty = metrics.accuracy(df.where("false"), "label", "pred").first()
    assert empty.n == 0 and empty.accuracy is None


def test_precision_recall_zero_denominators(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0)], "label double, pred double")
    rows = {r["class"]: r for r in metrics.precision_recall(df, "label", "pred", (0.0, 1.0)).collect()}
    assert rows[0.0].precision == 1.0 and rows[0.0].f1 == 1.0
    assert rows[1.0].precision is None and rows[1.0].recall is None and rows[1.0].f1 is None


def test_best_split_closed_form(spark):
    rows = [(1.0, 0.0)] * 4 + [(2.0, 0.0)] * 4 + [(3.0, 1.0)] * 4 + [(4.0, 1.0)] * 2 + [(4.0, 0.0)] * 2
    df = spark.createDataFrame(rows, "x double, y double")
    best = best_splits(boundaries(value_label_counts(df, {"x": F.col("x")}, F.col("y")))).first()
    assert best.threshold == 2.5 and best.left_n == 8 and best.right_n == 8
    g = lambda p: 1 - p * p - (1 - p) * (1 - p)
    assert math.isclose(best.gain, g(6 / 16) - 0.5 * g(0.0) - 0.5 * g(6 / 8))


def test_project_and_drop(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "", "unknown"), (3, None, "x")], "Id int, job string, y string")
    assert project_columns(df, ["ID", "Y"]).columns == ["Id", "y"]
    with pytest.raises(ValueError):
        project_columns(df, ["nope"])
    kept = drop_null_rows(df).collect()
    assert [r.Id for r in kept] == [2]
    nan = spark.createDataFrame([(float("nan"), "a"), (1.0, "b")], "v double, s string")
    assert [r.s for r in drop_null_rows(nan).collect()] == ["b"]


def test_decode_index_join_route(spark):
    df = spark.createDataFrame([("no",), ("no",), ("yes",)], "y string")
    d = fit_dictionary(df, ["y"], lookup_entries=0)
    assert d.values == {}
    preds = spark.createDataFrame([(0.0,), (1.0,), (0.5,), (None,)], "p double")
    got = sorted((r.p, r.out) for r in decode_index(preds, "p", d, "y", "out").collect() if r.p is not None)
    assert got == [(0.0, "no"), (0.5, None), (1.0, "yes")]


def test_hot_record_is_collapsed_before_the_shuffle(spark):
    from telemark.plans.outcomes import distinct_log, known_outcomes

    # Made-up log: one prediction repeated as a third of all rows.
    rows = [(1, 7, "m", 1.0)] * 300 + [(i, i, "m", 0.0) for i in range(2, 602)]
    log = spark.createDataFrame(rows, "prediction_id long, record_id long, model_id string, prediction double")
    out = distinct_log(log)
    assert out.count() == 601
    plan = out._jdf.queryExecution().executedPlan().toString()
    # A partial aggregate runs before the exchange, so the copies never travel together.
    assert plan.index("partial_") > plan.index("Exchange")
    calls = spark.createDataFrame([(7, "yes")] * 300 + [(8, "no")], "record_id long, y string")
    assert sorted(tuple(r) for r in known_outcomes(calls).collect()) == [(7, 1.0), (8, 0.0)]


def test_train_test_split(spark):
    from telemark.functions.split import train_test_split

    df = spark.range(5000).select(F.col("id").alias("k"))
    train, test = train_test_split(df, [0.7, 0.3], 12345, key="k")
    a, b = {r.k for r in train.collect()}, {r.k for r in test.collect()}
    assert not a & b and len(a | b) == 5000 and abs(len(a) - 3500) < 200
    again = {r.k for r in train_test_split(df.repartition(3), [0.7, 0.3], 12345, key="k")[0].collect()}
    assert again == a
    parts = train_test_split(df, [0.6, 0.2, 0.2], 7)
    sizes = [p.count() for p in parts]
    assert sum(sizes) == 5000 and abs(sizes[0] - 3000) < 200
