"""Scoring calls with given (deployed) model parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemark.functions.labels import contains_label
from telemark.functions.split import hash_bucket, split_side
from telemark.operators import metrics, scoring
from telemark.operators.dictionary import apply_dictionary, fit_dictionary
from telemark.sources import tables

LOGISTIC_MODEL = "lr-2026-03"
SVM_MODEL = "svm-2026-03"
TREE_MODEL = "tree-2026-04"
RAW_NETWORK_MODEL = "mlp-raw-2026-04"
INDEX_NETWORK_MODEL = "mlp-2026-04"


def logistic_scores(calls: DataFrame, terms) -> DataFrame:
    return logistic_outputs(calls.withColumn("margin", scoring.linear_margin(terms)))


def logistic_outputs(rows: DataFrame) -> DataFrame:
    """Probability and class of rows with a logistic ``margin``."""
    prob = scoring.sigmoid(F.col("margin"))
    return (
        rows.select("record_id", "margin")
        .withColumn("probability", prob)
        .withColumn("prediction", F.when(F.col("probability").isNull(), F.lit(None).cast("double"))
                    .when(F.col("probability") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)))
    )


def svm_scores(calls: DataFrame, terms) -> DataFrame:
    margin = scoring.linear_margin(terms)
    return calls.select("record_id", margin.alias("margin")).withColumn(
        "prediction", F.when(F.col("margin").isNull(), F.lit(None).cast("double"))
        .when(F.col("margin") > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    )


def logistic_score_given(spark: SparkSession, tables_dir: str, model_id: str = LOGISTIC_MODEL) -> DataFrame:
    """Margin, probability and class of every call under a given logistic model."""
    return logistic_outputs(scoring.add_linear_margin(tables.calls(spark, tables_dir), tables.model_coefficients(spark, tables_dir), model_id))


def svm_score_given(spark: SparkSession, tables_dir: str, model_id: str = SVM_MODEL) -> DataFrame:
    """Margin and class of every call under a given linear SVM."""
    terms = scoring.linear_terms_of(tables.model_coefficients(spark, tables_dir), model_id)
    return svm_scores(tables.calls(spark, tables_dir), terms)


def tree_score_given(spark: SparkSession, tables_dir: str, model_id: str = TREE_MODEL) -> DataFrame:
    """Leaf reached and class of every call under a given decision tree."""
    nodes = scoring.tree_rows_of(tables.tree_nodes(spark, tables_dir), model_id)
    leaf, pred = scoring.tree_leaf(nodes)
    return tables.calls(spark, tables_dir).select("record_id", leaf.alias("leaf_id"), pred.alias("prediction"))


def tree_leaf_rules(spark: SparkSession, tables_dir: str, model_id: str = TREE_MODEL) -> DataFrame:
    """One row per leaf of a given tree: path rule, class and calls reaching it."""
    nodes = scoring.tree_rows_of(tables.tree_nodes(spark, tables_dir), model_id)
    leaf, _ = scoring.tree_leaf(nodes)
    reached = (
        tables.calls(spark, tables_dir).select(leaf.alias("leaf_id")).where(F.col("leaf_id").isNotNull())
        .groupBy("leaf_id").agg(F.count(F.lit(1)).alias("n"))
    )
    schema = T.StructType([
        T.StructField("leaf_id", T.IntegerType()), T.StructField("depth", T.IntegerType()),
        T.StructField("rule", T.StringType()), T.StructField("prediction", T.DoubleType()),
    ])
    # One row per leaf of the given tree: bounded by the parameter limit.
    leaves = spark.createDataFrame(scoring.tree_rules(nodes), schema)
    return F.broadcast(leaves).join(reached, "leaf_id", "left").select(
        "leaf_id", "depth", "rule", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def network_scores(df: DataFrame, weight_rows, input_exprs=None) -> tuple[DataFrame, list[str]]:
    names, layers = scoring.network_outputs(weight_rows)
    inputs = input_exprs if input_exprs is not None else [F.col(n) for n in names]
    return scoring.apply_network(df, inputs, layers)


def mlp_score_given(spark: SparkSession, tables_dir: str, model_id: str = RAW_NETWORK_MODEL) -> DataFrame:
    """Class probabilities and class of every call under a given network over raw numbers."""
    rows = scoring.network_rows_of(tables.mlp_weights(spark, tables_dir), model_id)
    scored, probs = network_scores(tables.calls(spark, tables_dir), rows)
    return scored.select(
        "record_id", *[F.col(p).alias(f"prob_{j}") for j, p in enumerate(probs)],
        scoring.arg_max(probs).alias("prediction"),
    )


def mlp_index_score_given(spark: SparkSession, tables_dir: str, model_id: str = INDEX_NETWORK_MODEL) -> DataFrame:
    """A given network over frequency ranks of its inputs, ranked over complete rows."""
    rows = scoring.network_rows_of(tables.mlp_weights(spark, tables_dir), model_id)
    names, _ = scoring.network_outputs(rows)
    kept = tables.calls(spark, tables_dir).select("record_id", *dict.fromkeys(names)).dropna(subset=names)
    dictionary = fit_dictionary(kept, list(dict.fromkeys(names)))
    indexed = apply_dictionary(kept, dictionary, list(dict.fromkeys(names)))
    scored, probs = network_scores(indexed, rows, [F.col(f"{n}_idx") for n in names])
    return scored.select(
        "record_id", F.array(*[F.col(p) for p in probs]).alias("probabilities"), scoring.arg_max(probs).alias("prediction")
    )


def given_models_test_accuracy(spark: SparkSession, tables_dir: str, seed: int = 12345, train_share: float = 0.7) -> DataFrame:
    """Test accuracy of every given model, side by side.

    All four models score the test rows in one projection; the per-model
    predictions are then exploded into (model_id, prediction) pairs and
    counted in one aggregation.
    """
    calls = tables.calls(spark, tables_dir)
    side = split_side(hash_bucket(F.col("record_id"), seed), train_share)
    test = calls.where((side == "test") & F.col("y").isNotNull()).withColumn("actual", contains_label(F.col("y")))

    coefs = tables.model_coefficients(spark, tables_dir)
    lr = scoring.linear_margin(scoring.linear_terms_of(coefs, LOGISTIC_MODEL))
    svm = scoring.linear_margin(scoring.linear_terms_of(coefs, SVM_MODEL))
    _, tree_pred = scoring.tree_leaf(scoring.tree_rows_of(tables.tree_nodes(spark, tables_dir), TREE_MODEL))
    net_rows = scoring.network_rows_of(tables.mlp_weights(spark, tables_dir), RAW_NETWORK_MODEL)
    scored, probs = network_scores(test, net_rows)

    def cls(score, cut):
        return F.when(score.isNull(), F.lit(None).cast("double")).when(score > cut, F.lit(1.0)).otherwise(F.lit(0.0))

    preds = F.array(
        F.struct(F.lit(LOGISTIC_MODEL).alias("model_id"), cls(scoring.sigmoid(lr), 0.5).alias("prediction")),
        F.struct(F.lit(SVM_MODEL).alias("model_id"), cls(svm, 0.0).alias("prediction")),
        F.struct(F.lit(TREE_MODEL).alias("model_id"), tree_pred.alias("prediction")),
        F.struct(F.lit(RAW_NETWORK_MODEL).alias("model_id"), scoring.arg_max(probs).alias("prediction")),
    )
    long = scored.select("actual", F.explode(preds).alias("_m")).select("actual", "_m.model_id", "_m.prediction")
    return metrics.accuracy(long.where(F.col("prediction").isNotNull()), "actual", "prediction", ["model_id"])


# DuckDB statements of the expected results, over views named after the tables.

_NUMERIC = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]
_TEXT = ["job", "marital", "education", "in_default", "housing", "loan", "contact", "month", "poutcome", "y"]
_NUM_OF = "CASE {name} " + " ".join(f"WHEN '{c}' THEN CAST(t.{c} AS DOUBLE)" for c in _NUMERIC) + " END"
_TEXT_OF = "CASE {name} " + " ".join(f"WHEN '{c}' THEN t.{c}" for c in _TEXT) + " END"


def _linear_margin_sql(model_id: str) -> str:
    return f"""
  t AS (SELECT row_number() OVER () AS rid, * FROM bank_contacts),
  c AS (SELECT term, weight FROM model_coefficients WHERE model_id = '{model_id}'),
  ic AS (SELECT coalesce(sum(weight) FILTER (WHERE term = 'intercept'), 0) AS b FROM c),
  num AS (SELECT term, weight FROM c WHERE term <> 'intercept' AND NOT contains(term, '=')),
  cat AS (SELECT split_part(term, '=', 1) AS col, substr(term, strpos(term, '=') + 1) AS val, weight
          FROM c WHERE contains(term, '=')),
  nx AS (SELECT t.rid, num.weight * {_NUM_OF.format(name='num.term')} AS x FROM t CROSS JOIN num),
  ns AS (SELECT rid, sum(x) AS s, count(*) - count(x) AS nulls FROM nx GROUP BY rid),
  cx AS (SELECT t.rid, sum(cat.weight) AS s FROM t JOIN cat ON {_TEXT_OF.format(name='cat.col')} = cat.val GROUP BY t.rid),
  m AS (SELECT t.rid, t.record_id,
               CASE WHEN coalesce(ns.nulls, 0) > 0 THEN NULL
                    ELSE ic.b + coalesce(ns.s, 0) + coalesce(cx.s, 0) END AS margin
        FROM t CROSS JOIN ic LEFT JOIN ns USING (rid) LEFT JOIN cx USING (rid))"""


LOGISTIC_SCORE_GIVEN_SQL = f"""
WITH {_linear_margin_sql(LOGISTIC_MODEL)}
SELECT record_id, margin, 1 / (1 + exp(-margin)) AS probability,
       CAST(CASE WHEN margin IS NULL THEN NULL WHEN 1 / (1 + exp(-margin)) > 0.5 THEN 1 ELSE 0 END AS DOUBLE) AS prediction
FROM m
"""

SVM_SCORE_GIVEN_SQL = f"""
WITH {_linear_margin_sql(SVM_MODEL)}
SELECT record_id, margin, CAST(CASE WHEN margin IS NULL THEN NULL WHEN margin > 0 THEN 1 ELSE 0 END AS DOUBLE) AS prediction
FROM m
"""

TREE_SCORE_GIVEN_SQL = f"""
WITH RECURSIVE
  t AS (SELECT row_number() OVER () AS rid, * FROM bank_contacts),
  n AS (SELECT * FROM tree_nodes WHERE model_id = '{TREE_MODEL}'),
  walk(rid, node_id, blocked) AS (
    SELECT t.rid, n.node_id, false FROM t CROSS JOIN n WHERE n.parent_id IS NULL
    UNION ALL
    SELECT w.rid, ch.node_id,
           (CASE WHEN p.threshold IS NOT NULL THEN {_NUM_OF.format(name='p.feature')} IS NULL
                 ELSE {_TEXT_OF.format(name='p.feature')} IS NULL END) AS blocked
    FROM walk w JOIN t ON t.rid = w.rid JOIN n p ON p.node_id = w.node_id
    JOIN n ch ON ch.parent_id = p.node_id AND ch.side = CASE
        WHEN p.threshold IS NOT NULL AND {_NUM_OF.format(name='p.feature')} <= p.threshold THEN 'left'
        WHEN p.threshold IS NULL AND list_contains(p.categories, {_TEXT_OF.format(name='p.feature')}) THEN 'left'
        ELSE 'right' END
    WHERE NOT w.blocked AND p.prediction IS NULL),
  ends AS (SELECT w.rid, bool_or(w.blocked) AS blocked,
                  max(CASE WHEN n.prediction IS NOT NULL AND NOT w.blocked THEN w.node_id END) AS leaf_id
           FROM walk w JOIN n USING (node_id) GROUP BY w.rid)
SELECT t.record_id, CASE WHEN e.blocked THEN NULL ELSE e.leaf_id END AS leaf_id,
       CASE WHEN e.blocked THEN NULL ELSE n.prediction END AS prediction
FROM t JOIN ends e USING (rid) LEFT JOIN n ON n.node_id = e.leaf_id
"""

TREE_LEAF_RULES_COUNTS_SQL = f"""
WITH s AS ({TREE_SCORE_GIVEN_SQL}),
  leaves AS (SELECT node_id AS leaf_id, prediction FROM tree_nodes
             WHERE model_id = '{TREE_MODEL}' AND prediction IS NOT NULL)
SELECT l.leaf_id, l.prediction, CAST(count(s.leaf_id) AS BIGINT) AS n
FROM leaves l LEFT JOIN s ON s.leaf_id = l.leaf_id GROUP BY l.leaf_id, l.prediction
"""

MLP_SCORE_GIVEN_SQL = """
WITH t AS (SELECT row_number() OVER () AS rid, * FROM bank_contacts),
  w AS (SELECT * FROM mlp_weights WHERE model_id = '{model}'),
  x AS (SELECT t.rid, w.to_unit, w.weight * {inputs} AS p
        FROM t JOIN w ON w.layer = 1 AND w.from_unit >= 0),
  h AS (SELECT x.rid, x.to_unit AS unit,
               CASE WHEN count(*) > count(x.p) THEN NULL
                    ELSE 1 / (1 + exp(-(b.weight + sum(x.p)))) END AS a
        FROM x JOIN w b ON b.layer = 1 AND b.from_unit = -1 AND b.to_unit = x.to_unit
        GROUP BY x.rid, x.to_unit, b.weight),
  z AS (SELECT h.rid, w.to_unit AS unit,
               CASE WHEN count(*) > count(h.a) THEN NULL ELSE sum(w.weight * h.a) END AS s
        FROM h JOIN w ON w.layer = 2 AND w.from_unit = h.unit GROUP BY h.rid, w.to_unit),
  zb AS (SELECT z.rid, z.unit, z.s + b.weight AS z
         FROM z JOIN w b ON b.layer = 2 AND b.from_unit = -1 AND b.to_unit = z.unit),
  m AS (SELECT rid, CASE WHEN count(*) > count(z) THEN NULL ELSE max(z) END AS mz FROM zb GROUP BY rid),
  e AS (SELECT zb.rid, zb.unit, exp(zb.z - m.mz) AS e FROM zb JOIN m USING (rid)),
  p AS (SELECT rid, max(e) FILTER (WHERE unit = 0) / sum(e) AS prob_0,
               max(e) FILTER (WHERE unit = 1) / sum(e) AS prob_1 FROM e GROUP BY rid)
SELECT t.record_id, p.prob_0, p.prob_1,
       CAST(CASE WHEN p.prob_0 IS NULL THEN NULL WHEN p.prob_1 > p.prob_0 THEN 1 ELSE 0 END AS DOUBLE) AS prediction
FROM t LEFT JOIN p USING (rid)
""".replace("{model}", RAW_NETWORK_MODEL).replace("{inputs}", _NUM_OF.format(name="w.input_name"))

_TEST_ROWS = (
    "SELECT record_id, CAST(CASE WHEN contains(y, 'yes') THEN 1 ELSE 0 END AS DOUBLE) AS actual FROM bank_contacts "
    "WHERE y IS NOT NULL AND CAST(('0x' || substr(md5('12345:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT) "
    "% 10000 >= 7000"
)


def _per_record(sql: str) -> str:
    return f"SELECT record_id, min(prediction) AS p FROM ({sql}) GROUP BY record_id"


GIVEN_MODELS_TEST_ACCURACY_SQL = (
    f"WITH test AS ({_TEST_ROWS}), "
    f"lr AS ({_per_record(LOGISTIC_SCORE_GIVEN_SQL)}), svm AS ({_per_record(SVM_SCORE_GIVEN_SQL)}), "
    f"tr AS ({_per_record(TREE_SCORE_GIVEN_SQL)}), nn AS ({_per_record(MLP_SCORE_GIVEN_SQL)}), "
    "scored AS ("
    + " UNION ALL ".join(
        f"SELECT '{m}' AS model_id, test.actual, s.p FROM test JOIN {alias} s USING (record_id)"
        for m, alias in ((LOGISTIC_MODEL, "lr"), (SVM_MODEL, "svm"), (TREE_MODEL, "tr"), (RAW_NETWORK_MODEL, "nn"))
    )
    + ") SELECT model_id, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE p = actual) AS BIGINT) AS n_correct, "
    "CAST(count(*) FILTER (WHERE p = actual) AS DOUBLE) / count(*) AS accuracy FROM scored WHERE p IS NOT NULL GROUP BY model_id"
)
