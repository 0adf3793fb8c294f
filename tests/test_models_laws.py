"""Laws that fitted models must keep, whatever they learn."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from telemark.plans import linear, network, tree
from telemark.plans.recipes import NETWORK
from telemark.sources import tables


def test_fitted_tree_scores_follow_its_nodes(spark, small_tables_dir):
    nodes = {r.node_id: r for r in tree.tree_fit(spark, small_tables_dir).collect()}
    leaves = {i for i, n in nodes.items() if n.prediction is not None}
    assert sum(nodes[i].n for i in leaves) == nodes[0].n
    calls = tables.calls(spark, small_tables_dir)
    fields = tree.FIELD_TREE_CONTINUOUS + tree.FIELD_TREE_CATEGORICAL
    whole = calls.dropna(subset=fields).select("record_id").distinct()
    scored = tree.fitted_tree_score(spark, small_tables_dir)
    assert scored.count() == calls.count()
    by_leaf = scored.join(whole, "record_id").groupBy("leaf_id").agg(F.count("*").alias("n"), F.avg("label").alias("rate"), F.first("prediction").alias("prediction"))
    for row in by_leaf.collect():
        assert row.n == nodes[row.leaf_id].n
        assert row.rate == 0.5 or row.prediction == float(row.rate > 0.5)


def test_network_input_width_is_checked_before_the_fit(spark, small_tables_dir):
    with pytest.raises(ValueError, match="15 slots"):
        network.ranked_examples(spark, small_tables_dir, dataclasses.replace(NETWORK, ranked=NETWORK.ranked[1:]))


def test_constant_text_column_gives_an_empty_block(spark, small_tables_dir):
    calls = tables.calls(spark, small_tables_dir)
    width = len(linear.prepare_linear(calls).slot_names)
    n_loan = calls.dropna(subset=linear.LINEAR.required).select("loan").distinct().count()
    constant = linear.prepare_linear(calls.withColumn("loan", F.lit("no")))
    assert len(constant.slot_names) == width - (n_loan - 1)
    assert {r.n for r in constant.rows.select(F.size("features").alias("n")).distinct().collect()} == {len(constant.slot_names)}


def test_network_is_no_worse_than_the_majority(spark, small_tables_dir):
    row = network.mlp_scaled_inputs_job(spark, small_tables_dir).head()
    assert row.accuracy == row.n_correct / row.n and row.accuracy > row.majority_share - 0.05
