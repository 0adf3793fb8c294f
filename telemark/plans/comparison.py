"""Side-by-side test accuracy of the four campaign classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.plans.linear import linear_test_summary
from telemark.plans.network import ranked_examples, network_layers, network_test_summary
from telemark.plans.tree import tree_test_summary


def model_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per model: test n, n_correct, accuracy and majority share.

    Each model keeps its own recipe, split and label; logistic and SVM share
    one preparation.
    """
    linear = linear_test_summary(spark, tables_dir)
    prep, rows = ranked_examples(spark, tables_dir)
    layers = network_layers(prep.n_classes)
    mlp = network_test_summary(rows, layers).select(F.lit("mlp").alias("model"), "*")
    tree = tree_test_summary(spark, tables_dir).select(F.lit("tree").alias("model"), "*")
    return linear.unionByName(mlp).unionByName(tree)
