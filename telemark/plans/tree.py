"""Decision trees: the campaign tree recipe and a tree over named call fields."""

from __future__ import annotations

from pyspark.ml.feature import VectorIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemark.functions.labels import contains_label
from telemark.operators import metrics, models, scoring
from telemark.operators.dictionary import apply_dictionary, fit_dictionary, group_by_label_rate, ranked_values
from telemark.operators.encoding import assemble, l1_normalize_columns
from telemark.plans.ranked import prepare_ranked
from telemark.plans.recipes import TREE
from telemark.session import cut_lineage, new_work_dir
from telemark.sources import tables

MAX_SLOT_CATEGORIES = 4
FIELD_TREE_CONTINUOUS = ["duration", "age", "balance", "day", "campaign", "pdays", "previous"]
FIELD_TREE_CATEGORICAL = ["housing", "loan", "contact", "poutcome", "marital", "education"]


def tree_slot_names() -> list[str]:
    """Names of the campaign tree's vector slots, in order."""
    return list(TREE.raw) + [f"{c}_rank" for c in TREE.ranked]


def _campaign_tree(spark: SparkSession, tables_dir: str):
    """Prepare, split, index slots and fit the campaign tree on train rows.

    Returns (prepared examples, persisted examples with indexed vectors,
    fitted tree).  The caller unpersists the examples.
    """
    prep = prepare_ranked(tables.calls(spark, tables_dir), TREE)
    vector = l1_normalize_columns([*TREE.raw, *[f"{c}_idx" for c in TREE.ranked]])
    rows = prep.rows.select(TREE.key, "y", "label", vector.alias("features"), "side")
    examples = models.persist_for_fit(models.with_vector(rows, out="raw_vec"))
    train = examples.where(F.col("side") == "train")
    slots = VectorIndexer(inputCol="raw_vec", outputCol=models.VECTOR, maxCategories=MAX_SLOT_CATEGORIES,
                          handleInvalid="keep").fit(train)
    indexed = slots.transform(examples)
    model = models.fit_tree(indexed.where(F.col("side") == "train"))
    return prep, examples, indexed, model


def _decode(labels: list[str]):
    from pyspark.ml.feature import IndexToString

    return IndexToString(inputCol="prediction", outputCol="predicted_y", labels=labels)


def tree_test_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign tree on test rows: ``(n, n_correct, accuracy, majority_share)``.

    Predictions are decoded back to answer strings and compared with the
    stored answers; the summary is checkpointed before the cached examples
    are released.
    """
    prep, examples, indexed, model = _campaign_tree(spark, tables_dir)
    try:
        scored = _decode(prep.label_values).transform(model.transform(indexed.where(F.col("side") == "test")))
        return cut_lineage(metrics.accuracy_with_majority(scored, "y", "predicted_y"))
    finally:
        examples.unpersist()


def tree_campaign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign tree: held-out error, predictions decoded back to answers."""
    summary = tree_test_summary(spark, tables_dir)
    return summary.select(
        "n", (F.col("n") - F.col("n_correct")).cast("bigint").alias("n_wrong"),
        (F.lit(1.0) - F.col("accuracy")).alias("error_rate"),
    )


def tree_campaign_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaves of the campaign tree: rule over vector slots, answer, train rows."""
    prep, examples, _, model = _campaign_tree(spark, tables_dir)
    examples.unpersist()
    nodes = models.tree_nodes(model)
    names = tree_slot_names()
    paths = models.leaf_paths(nodes)
    rows = []
    for position, leaf in enumerate(n for n in nodes if n.is_leaf):
        tests = []
        for parent, side in paths[leaf.node_id]:
            slot = f"slot{parent.feature}:{names[parent.feature]}"
            if parent.threshold is not None:
                tests.append(f"{slot} {'<=' if side == 'left' else '>'} {parent.threshold:.6g}")
            else:
                cats = ", ".join(f"{c:g}" for c in parent.categories)
                tests.append(f"{slot} {'in' if side == 'left' else 'not in'} {{{cats}}}")
        rule = " and ".join(tests) if tests else "true"
        rows.append((position, len(tests), rule, prep.label_values[int(leaf.prediction)], leaf.n))
    schema = T.StructType([
        T.StructField("leaf", T.IntegerType()), T.StructField("depth", T.IntegerType()),
        T.StructField("rule", T.StringType()), T.StructField("prediction", T.StringType()),
        T.StructField("n", T.LongType()),
    ])
    return spark.createDataFrame(rows, schema)


def tree_fit(spark: SparkSession, tables_dir: str, max_bins: int = 32) -> DataFrame:
    """Depth-5 Gini tree on named call fields, returned as node rows."""
    return fit_field_tree(tables.calls(spark, tables_dir), FIELD_TREE_CONTINUOUS, FIELD_TREE_CATEGORICAL, max_bins)


def fit_field_tree(calls: DataFrame, continuous: list[str], categorical: list[str], max_bins: int = 32) -> DataFrame:
    """Depth-5 Gini tree that tells whether ``y`` contains 'yes', as node rows.

    Continuous fields enter raw; text fields are indexed and marked nominal
    so the tree splits them by value sets.  A field with more than ``max_bins``
    values enters in groups of values whose label rates are next to each
    other; a node lists the values of its groups.  The node rows have the
    layout of a given tree (leaf-only predictions) plus ``n``, the training
    rows reaching each node, so a fitted tree can be scored like a given one.
    """
    needed = [*continuous, *categorical]
    rows = calls.dropna(subset=needed).select(*needed, contains_label(F.col("y")).alias("label"))
    dictionary = fit_dictionary(rows, categorical)
    wide = [c for c in categorical if dictionary.size(c) > max_bins]
    groups = group_by_label_rate(rows, wide, "label", max_bins) if wide else None
    sizes = dictionary.sizes | (groups.sizes if groups else {})
    indexed = apply_dictionary(rows, dictionary, [c for c in categorical if c not in wide])
    if groups:
        indexed = apply_dictionary(indexed, groups, wide)
    features = assemble([*continuous, *[f"{c}_idx" for c in categorical]])
    examples = models.with_vector(indexed.select("label", features.alias("features")))
    nominal = {len(continuous) + j: max(sizes[c], 2) for j, c in enumerate(categorical)}
    examples = models.with_nominal_metadata(examples, models.VECTOR, needed, nominal)
    examples = models.persist_for_fit(examples)
    try:
        model = models.fit_tree(examples, max_bins=max_bins)
    finally:
        examples.unpersist()

    nodes = models.tree_nodes(model)
    split = {needed[n.feature] for n in nodes if n.categories is not None}
    # Category values per index: those of the columns that the tree splits, which its nodes list anyway.
    values = {(c, i): [v] for c in split - set(wide) for i, v in enumerate(ranked_values(dictionary, c))}
    for c in split & set(wide):
        for r in groups.table.where(F.col("col_name") == c).orderBy("value").collect():
            values.setdefault((c, r["idx"]), []).append(r["value"])
    out = []
    for n in nodes:
        feature = needed[n.feature] if n.feature is not None else None
        cats = None
        if n.categories is not None:
            cats = [v for c in n.categories for v in values.get((feature, int(c)), [])]
        out.append((n.node_id, n.parent_id, n.side, feature, n.threshold, cats,
                    n.prediction if n.is_leaf else None, n.n))
    schema = T.StructType([
        T.StructField("node_id", T.IntegerType()), T.StructField("parent_id", T.IntegerType()),
        T.StructField("side", T.StringType()), T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()), T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("prediction", T.DoubleType()), T.StructField("n", T.LongType()),
    ])
    return calls.sparkSession.createDataFrame(out, schema)


def fitted_tree_score(spark: SparkSession, tables_dir: str, nodes_path: str | None = None) -> DataFrame:
    """Fit the field tree and classify every call with its node table.

    The node table (at most 63 rows at depth 5) is written to ``nodes_path``, or
    to a new folder, and read back, so what scores the calls is what can be
    deployed.  Pending calls are scored too, with label 0.0.
    """
    path = nodes_path or new_work_dir(spark, "fitted_tree")
    tree_fit(spark, tables_dir).write.parquet(path)
    nodes = [r.asDict() for r in spark.read.parquet(path).orderBy("node_id").collect()]
    leaf, prediction = scoring.tree_leaf(nodes)
    label = F.coalesce(contains_label(F.col("y")), F.lit(0.0))
    return tables.calls(spark, tables_dir).select("record_id", label.alias("label"), leaf.alias("leaf_id"), prediction.alias("prediction"))
