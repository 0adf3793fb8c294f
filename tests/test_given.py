import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from telemark.operators import models, scoring
from telemark.plans import given, linear, network, tree
from telemark.plans.recipes import LINEAR
from telemark.sources import tables

from oracle import assert_same, duck


def test_linear_scorers_match_sql(spark, tables_dir):
    assert_same(given.logistic_score_given(spark, tables_dir), given.LOGISTIC_SCORE_GIVEN_SQL, tables_dir)
    assert_same(given.svm_score_given(spark, tables_dir), given.SVM_SCORE_GIVEN_SQL, tables_dir)


def test_tree_scorer_matches_sql(spark, tables_dir):
    assert_same(given.tree_score_given(spark, tables_dir), given.TREE_SCORE_GIVEN_SQL, tables_dir)
    rules = given.tree_leaf_rules(spark, tables_dir)
    assert_same(rules.select("leaf_id", "prediction", "n"), given.TREE_LEAF_RULES_COUNTS_SQL, tables_dir)
    reached = given.tree_score_given(spark, tables_dir).where(F.col("leaf_id").isNotNull()).count()
    assert sum(r.n for r in rules.collect()) == reached


def _network_numpy(rows, x):
    names, layers = scoring.network_outputs(rows)
    a = np.asarray(x, dtype=float)
    for depth, units in enumerate(layers, start=1):
        z = np.array([b + sum(w[i] * a[i] for i in w) for _, w, b in units])
        a = 1 / (1 + np.exp(-z)) if depth < len(layers) else z
    e = np.exp(a - a.max())
    return e / e.sum()


def test_raw_network_scorer_matches_numpy(spark, tables_dir):
    rows = scoring.network_rows_of(tables.mlp_weights(spark, tables_dir), given.RAW_NETWORK_MODEL)
    names, _ = scoring.network_outputs(rows)
    got = {r.record_id: r for r in given.mlp_score_given(spark, tables_dir).collect()}
    calls = tables.calls(spark, tables_dir).select("record_id", *names).limit(500).collect()
    checked = 0
    for c in calls:
        x = [c[n] for n in names]
        g = got[c.record_id]
        if any(v is None for v in x):
            assert g.prob_0 is None and g.prediction is None
            continue
        p = _network_numpy(rows, x)
        assert abs(g.prob_0 - p[0]) < 1e-9 and abs(g.prob_1 - p[1]) < 1e-9
        assert g.prediction == float(np.argmax(p))
        checked += 1
    assert checked > 100


def test_index_network_probabilities(spark, tables_dir):
    out = given.mlp_index_score_given(spark, tables_dir).collect()
    assert out and all(abs(sum(r.probabilities) - 1.0) < 1e-9 and len(r.probabilities) == 5 for r in out[:200])
    assert all(r.prediction == float(np.argmax(r.probabilities)) for r in out[:200])


def test_expression_scorer_agrees_with_fitted_logistic(spark, small_tables_dir):
    prep = linear.prepare_linear(tables.calls(spark, small_tables_dir), LINEAR)
    train = models.with_vector(prep.rows.where(F.col("side") == "train"))
    model = models.fit_logistic(train)
    terms = [(r.term, r.weight) for r in models.linear_terms(spark, model, prep.slot_names).collect()]
    ours = prep.rows.select("record_id", "features").withColumn("i", F.monotonically_increasing_id())
    scored = model.transform(models.with_vector(ours)).select("i", vector_to_array("probability")[1].alias("p"))
    # Score the same rows from the slot values with the compiled expression.
    slots = ours.select("i", *[F.col("features")[j].alias(f"s{j}") for j in range(len(prep.slot_names))])
    renamed = [(f"s{prep.slot_names.index(t)}" if t != "intercept" else t, w) for t, w in terms]
    expr = scoring.sigmoid(scoring.linear_margin(renamed))
    mine = slots.select("i", expr.alias("q"))
    diffs = mine.join(scored, "i").select(F.max(F.abs(F.col("p") - F.col("q"))).alias("d")).first().d
    assert diffs < 1e-9


def test_fitted_tree_nodes_score_like_mllib(spark, tables_dir):
    nodes = tree.tree_fit(spark, tables_dir)
    rows = [r.asDict() for r in nodes.collect()]
    assert rows[0]["parent_id"] is None and rows[0]["n"] == sum(r["n"] for r in rows if r["parent_id"] == 0)
    for r in rows:
        kids = [k for k in rows if k["parent_id"] == r["node_id"]]
        if kids:
            assert sum(k["n"] for k in kids) == r["n"]
            leaf_preds = [k["prediction"] for k in kids if k["prediction"] is not None]
            assert not (len(leaf_preds) == 2 and leaf_preds[0] == leaf_preds[1])
    leaf, pred = scoring.tree_leaf(rows)
    needed = tree.FIELD_TREE_CONTINUOUS + tree.FIELD_TREE_CATEGORICAL
    reached = tables.calls(spark, tables_dir).dropna(subset=needed).select(leaf.alias("leaf"))
    counts = {r.leaf: r["count"] for r in reached.groupBy("leaf").count().collect()}
    for r in rows:
        if r["prediction"] is not None:
            assert counts.get(r["node_id"], 0) == r["n"]


def test_index_network_matches_numpy(spark, tables_dir):
    rows = scoring.network_rows_of(tables.mlp_weights(spark, tables_dir), given.INDEX_NETWORK_MODEL)
    names, _ = scoring.network_outputs(rows)
    con = duck(tables_dir)
    kept_where = " AND ".join(f"{n} IS NOT NULL" for n in dict.fromkeys(names))
    ranks = {}
    for n in dict.fromkeys(names):
        q = (f"SELECT CAST({n} AS VARCHAR) AS v, row_number() OVER (ORDER BY count(*) DESC, CAST({n} AS VARCHAR)) - 1 "
             f"FROM bank_contacts WHERE {kept_where} GROUP BY 1")
        ranks[n] = dict(con.execute(q).fetchall())
    sample = con.execute(f"SELECT record_id, {', '.join(dict.fromkeys(names))} FROM bank_contacts WHERE {kept_where} LIMIT 300").fetchall()
    cols = list(dict.fromkeys(names))
    got = {r.record_id: r for r in given.mlp_index_score_given(spark, tables_dir).collect()}
    for row in sample:
        values = dict(zip(cols, row[1:]))
        x = [ranks[n][str(values[n])] for n in names]
        p = _network_numpy(rows, x)
        g = got[row[0]]
        assert max(abs(a - b) for a, b in zip(g.probabilities, p)) < 1e-9
        assert g.prediction == float(np.argmax(p))
