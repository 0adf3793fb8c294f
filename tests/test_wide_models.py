"""Models with too many values, terms or weights for one expression."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from telemark.operators import scoring
from telemark.plans import tree


def test_tree_splits_a_column_of_500_values(spark):
    draw = random.Random(3)
    # Made-up calls: the answer depends on the city, of which one is very common.
    rate = {f"city {i}": draw.random() for i in range(500)}
    rows = []
    for i in range(12_000):
        city = "city 0" if i % 3 == 0 else f"city {draw.randrange(500)}"
        rows.append((city, draw.randint(18, 90), "yes" if draw.random() < rate[city] ** 3 else "no"))
    calls = spark.createDataFrame(rows, "job string, age int, y string")
    nodes = [r.asDict() for r in tree.fit_field_tree(calls, ["age"], ["job"]).collect()]
    by_id = {n["node_id"]: n for n in nodes}
    assert by_id[0]["n"] == len(rows) and by_id[0]["feature"] == "job" and len(by_id[0]["categories"]) > 32
    leaf, prediction = scoring.tree_leaf(nodes)
    reached = {}
    for r in calls.select("y", leaf.alias("leaf"), prediction.alias("p")).collect():
        reached.setdefault(r.leaf, []).append((r.y == "yes", r.p))
    for n in nodes:
        children = [c for c in nodes if c["parent_id"] == n["node_id"]]
        if children:
            assert sum(c["n"] for c in children) == n["n"] and len({c["prediction"] for c in children} - {None}) + sum(c["prediction"] is None for c in children) == 2
        else:
            answers = reached[n["node_id"]]
            yes = sum(y for y, _ in answers)
            assert n["n"] == len(answers) and (2 * yes == len(answers) or n["prediction"] == float(2 * yes > len(answers)))
    # Cities left of the root say yes less or more often than those right of it, groups being cut by rate.
    seen = {}
    for city, _, y in rows:
        seen.setdefault(city, []).append(y == "yes")
    left = [np.mean(v) for c, v in seen.items() if c in by_id[0]["categories"]]
    right = [np.mean(v) for c, v in seen.items() if c not in by_id[0]["categories"]]
    assert max(left) <= min(right) or max(right) <= min(left)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_joined_terms_score_like_the_expression(spark, broadcast_bytes):
    rows = spark.createDataFrame([(1, 2, "a=b", "x"), (2, None, "a=b", "y"), (3, 4, None, "x"), (4, 5, "new\nline", None), (4, 5, "new\nline", None)], "id int, age int, job string, month string")
    terms = [("intercept", 0.5), ("age", 0.25), ("job=a=b", 1.0), ("job=a=b", 0.5), ("job=new\nline", -2.0), ("month=x", 4.0), ("month=", 9.0)]
    joined = scoring.joined_margin(rows, spark.createDataFrame(terms, "term string, weight double"), broadcast_bytes=broadcast_bytes)
    want = rows.withColumn("margin", scoring.linear_margin(terms))
    assert joined.columns == want.columns
    assert sorted(map(tuple, joined.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_model_of_200_000_terms(spark):
    values = spark.range(200_000).select(F.lit("big").alias("model_id"), F.concat(F.lit("job="), "id").alias("term"), F.col("id").cast("double").alias("weight"))
    rows = spark.createDataFrame([("7",), ("199999",), ("none",), (None,)], "job string")
    assert sorted(r.margin for r in scoring.add_linear_margin(rows, values, "big").collect()) == [0.0, 0.0, 7.0, 199999.0]


def test_wide_network(spark):
    draw = np.random.default_rng(2)
    sizes = [784, 100, 10]
    weights = [draw.normal(size=(a, b)) / np.sqrt(a) for a, b in zip(sizes, sizes[1:])]
    bias = [draw.normal(size=b) for b in sizes[1:]]
    layers = [[(j, dict(enumerate(w[:, j].tolist())), float(b[j])) for j in range(len(b))] for w, b in zip(weights, bias)]
    rows = spark.range(50).select("id", F.transform(F.sequence(F.lit(1), F.lit(784)), lambda i: F.sin(i * F.col("id"))).alias("x"))
    rows = rows.withColumn("x", F.when(F.col("id") == 9, F.transform("x", lambda v, i: F.when(i != 3, v))).otherwise(F.col("x")))
    scored, names = scoring.apply_network(rows, [F.col("x")[i] for i in range(784)], layers)
    assert scored.columns == ["id", "x", *names]
    for r in scored.collect():
        if r.id == 9:
            assert all(r[n] is None for n in names)
            continue
        hidden = 1 / (1 + np.exp(-(np.array(r.x) @ weights[0] + bias[0])))
        z = np.exp(hidden @ weights[1] + bias[1])
        assert [r[n] for n in names] == pytest.approx(z / z.sum(), rel=1e-12)


def test_both_forms_of_a_small_network_agree(spark):
    layers = [[(0, {0: 0.5, 1: -1.0}, 0.25), (1, {1: 2.0}, 0.0)], [(0, {0: 1.0, 1: 1.0}, 0.0), (1, {0: -3.0}, 1.0)]]
    rows = spark.createDataFrame([(1.0, 2.0), (0.0, -900.0), (None, 1.0)], "a double, b double")
    forms = [scoring.apply_network(rows, [F.col("a"), F.col("b")], layers, expression_weights=n) for n in (0, 100)]
    wide, written = [[r[-2:] for r in map(tuple, df.select(*names).collect())] for df, names in forms]
    assert wide[:2] == [pytest.approx(w) for w in written[:2]] and wide[2] == written[2] == (None, None)


def test_network_is_short_enough_to_be_compiled(spark):
    layers = [[(j, {i: (i - j) / 900 for i in range(30)}, 0.5) for j in range(4)], [(j, dict.fromkeys(range(4), j / 2), 0.0) for j in range(3)]]
    rows = spark.range(4).select("id", *[F.when(F.col("id") != 2, F.col("id") * i).alias(f"x{i}") for i in range(30)])
    scored, names = scoring.apply_network(rows, [F.col(f"x{i}") for i in range(30)], layers)
    found = scored.select("id", *names)
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(found._jdf.queryExecution().executedPlan())
    # The JVM only interprets methods of more than 8,000 bytes.
    assert 0 < max(stages.apply(k)._3().maxMethodCodeSize() for k in range(stages.size())) <= 8000
    for r in found.collect():
        if r.id == 2:
            assert all(r[n] is None for n in names)
            continue
        hidden = [1 / (1 + np.exp(-(0.5 + sum((i - j) / 900 * r.id * i for i in range(30))))) for j in range(4)]
        z = np.exp([sum(hidden) * j / 2 for j in range(3)])
        assert [r[n] for n in names] == pytest.approx(z / z.sum(), rel=1e-12)
