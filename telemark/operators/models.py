"""Fitting MLlib classifiers and reading their parameters back as rows.

The fits are stock ``pyspark.ml`` estimators: the optimisation runs as
distributed aggregations (one tree-aggregate of gradients per iteration,
one histogram pass per tree level).  Fitted parameters -- at most a few
hundred numbers here -- are the only thing the driver holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VECTOR = "features_vec"


def with_vector(df: DataFrame, features: str = "features", out: str = VECTOR) -> DataFrame:
    """Replace an ``array<double>`` column by an MLlib dense vector column."""
    return df.withColumn(out, array_to_vector(F.col(features))).drop(features)


def compress_vectors(df: DataFrame, size: int, features: str = VECTOR) -> DataFrame:
    """Keep only the non-zero slots of vectors with ``size`` slots where that takes less room.

    A fit reads every stored slot several times.  Most slots of one-hot blocks
    are zero; leaving them out changes neither the vectors nor the fit.
    """
    sized = VectorSizeHint(inputCol=features, size=size, handleInvalid="optimistic").transform(df)
    packed = VectorAssembler(inputCols=[features], outputCol=f"{features}_packed", handleInvalid="keep").transform(sized)
    return packed.drop(features).withColumnRenamed(f"{features}_packed", features)


def fit_logistic(train: DataFrame, label: str = "label", features: str = VECTOR, max_iter: int = 10,
                 tol: float = 1e-6, reg_param: float = 0.0):
    """Binary logistic regression with intercept and standardisation."""
    est = LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter, tol=tol,
                             regParam=reg_param, elasticNetParam=0.0, fitIntercept=True,
                             standardization=True, family="binomial")
    return est.fit(train)


def fit_linear_svm(train: DataFrame, label: str = "label", features: str = VECTOR, max_iter: int = 10,
                   reg_param: float = 0.0):
    """Linear SVM (hinge loss) with intercept and standardisation."""
    est = LinearSVC(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg_param,
                    fitIntercept=True, standardization=True)
    return est.fit(train)


def fit_tree(train: DataFrame, label: str = "label", features: str = VECTOR, max_depth: int = 5,
             max_bins: int = 32, min_instances: int = 1, seed: int = 1234):
    """Gini classification tree; categorical slots come from vector metadata."""
    est = DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=max_depth, maxBins=max_bins,
                                 minInstancesPerNode=min_instances, impurity="gini", seed=seed)
    return est.fit(train)


def fit_network(train: DataFrame, layers: Sequence[int], label: str = "label", features: str = VECTOR,
                seed: int = 1234, block_size: int = 128, max_iter: int = 100):
    """Feed-forward network: sigmoid hidden layers, softmax output, L-BFGS."""
    est = MultilayerPerceptronClassifier(featuresCol=features, labelCol=label, layers=list(layers), seed=seed,
                                         blockSize=block_size, maxIter=max_iter, solver="l-bfgs")
    return est.fit(train)


def linear_terms(spark: SparkSession, model, slot_names: Sequence[str]) -> DataFrame:
    """``(term, weight)`` rows: ``'intercept'`` then one row per feature slot."""
    coefs = model.coefficients.toArray().tolist()
    if len(coefs) != len(slot_names):
        raise ValueError(f"model has {len(coefs)} coefficients for {len(slot_names)} named slots")
    rows = [("intercept", float(model.intercept))] + [(n, float(w)) for n, w in zip(slot_names, coefs)]
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("weight", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def network_weights(spark: SparkSession, model, layers: Sequence[int]) -> DataFrame:
    """``(layer, from_unit, to_unit, weight)`` rows; from_unit -1 is the bias.

    MLlib stores each layer as ``n_in x n_out`` weights (input-major) followed
    by ``n_out`` biases.
    """
    w = model.weights.toArray().tolist()
    rows, pos = [], 0
    for layer, (n_in, n_out) in enumerate(zip(layers[:-1], layers[1:]), start=1):
        for i in range(n_in):
            for j in range(n_out):
                rows.append((layer, i, j, float(w[pos + i * n_out + j])))
        pos += n_in * n_out
        for j in range(n_out):
            rows.append((layer, -1, j, float(w[pos + j])))
        pos += n_out
    schema = T.StructType([
        T.StructField("layer", T.IntegerType()), T.StructField("from_unit", T.IntegerType()),
        T.StructField("to_unit", T.IntegerType()), T.StructField("weight", T.DoubleType()),
    ])
    return spark.createDataFrame(rows, schema)


@dataclass
class TreeNode:
    node_id: int
    parent_id: int | None
    side: str | None
    depth: int
    feature: int | None
    threshold: float | None
    categories: list[float] | None
    prediction: float
    n: int
    is_leaf: bool


def tree_nodes(model) -> list[TreeNode]:
    """The fitted tree in pre-order (root 0), read from the JVM model.

    ``n`` is the number of training rows that reached the node, as counted
    by the fit itself.
    """
    out: list[TreeNode] = []

    def walk(node, parent, side, depth):
        node_id = len(out)
        kind = node.getClass().getSimpleName()
        stats = node.impurityStats()
        n = int(round(float(stats.count())))
        pred = float(node.prediction())
        if kind == "InternalNode":
            split = node.split()
            skind = split.getClass().getSimpleName()
            feat = int(split.featureIndex())
            thr = float(split.threshold()) if skind == "ContinuousSplit" else None
            cats = sorted(float(c) for c in split.leftCategories()) if skind == "CategoricalSplit" else None
            out.append(TreeNode(node_id, parent, side, depth, feat, thr, cats, pred, n, False))
            walk(node.leftChild(), node_id, "left", depth + 1)
            walk(node.rightChild(), node_id, "right", depth + 1)
        else:
            out.append(TreeNode(node_id, parent, side, depth, None, None, None, pred, n, True))

    walk(model._java_obj.rootNode(), None, None, 0)
    return out


def leaf_paths(nodes: Sequence[TreeNode]) -> dict[int, list[tuple[TreeNode, str]]]:
    """For each leaf's node_id, the (ancestor, side taken) pairs from the root."""
    by_id = {n.node_id: n for n in nodes}
    paths = {}
    for n in nodes:
        if not n.is_leaf:
            continue
        path, cur = [], n
        while cur.parent_id is not None:
            parent = by_id[cur.parent_id]
            path.append((parent, cur.side))
            cur = parent
        paths[n.node_id] = list(reversed(path))
    return paths


def persist_for_fit(df: DataFrame) -> DataFrame:
    """Persist a fit's examples, spread over at least the default parallelism.

    Iterative fits scan their input once per iteration; an input read from
    a single large row group would otherwise keep every iteration on one
    core.  The rows are persisted before their partitions are counted, so
    the count plans the cached relation once and the later actions reuse
    it instead of recomputing upstream stages.  Inputs that are already
    spread out are kept as they are; thin ones are re-spread round-robin
    and the first copy is released.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    want = df.sparkSession.sparkContext.defaultParallelism
    if cached.rdd.getNumPartitions() >= want:
        return cached
    spread = cached.repartition(want).persist(StorageLevel.MEMORY_AND_DISK)
    spread.count()
    cached.unpersist()
    return spread


def with_nominal_metadata(df: DataFrame, col: str, names: Sequence[str], nominal: dict[int, int]) -> DataFrame:
    """Attach ML attribute metadata to a vector column.

    ``nominal`` maps a slot to its number of categories; other slots are
    numeric.  Trees read this to split categorical slots by value sets.
    """
    numeric_attrs = [{"idx": i, "name": n} for i, n in enumerate(names) if i not in nominal]
    nominal_attrs = [{"idx": i, "name": names[i], "num_vals": int(k)} for i, k in sorted(nominal.items())]
    attrs = {}
    if numeric_attrs:
        attrs["numeric"] = numeric_attrs
    if nominal_attrs:
        attrs["nominal"] = nominal_attrs
    meta = {"ml_attr": {"attrs": attrs, "num_attrs": len(names)}}
    return df.withColumn(col, F.col(col).alias(col, metadata=meta))


def pipeline_fit_apply(stages: Sequence, train: DataFrame, test: DataFrame) -> DataFrame:
    """Fit the estimator stages in order on ``train`` and apply the chain to ``test``.

    Stages that are already fitted pass through unchanged, so a chain can
    mix fitted dictionaries with estimators still to fit.
    """
    from pyspark.ml import Pipeline

    return Pipeline(stages=list(stages)).fit(train).transform(test)
