"""End-to-end jobs: laws that hold whatever the fitted parameters are."""

import math

from pyspark.sql import functions as F

from telemark.plans import comparison, evaluation, features, linear, network, prepare, tree
from telemark.plans.recipes import LINEAR
from telemark.sources import tables

from oracle import duck


def _test_label_counts(spark, tables_dir):
    prep = linear.prepare_linear(tables.calls(spark, tables_dir))
    rows = prep.rows.where(F.col("side") == "test").groupBy("label").count().collect()
    return {r.label: r["count"] for r in rows}


def test_linear_jobs(spark, tables_dir):
    counts = _test_label_counts(spark, tables_dir)
    both = linear.logistic_and_svm_job(spark, tables_dir).collect()
    for model in ("logistic", "svm"):
        cells = [r for r in both if r.model == model]
        assert len(cells) == 4
        for actual, n in counts.items():
            assert sum(r.n for r in cells if r.actual == actual) == n
        acc = sum(r.n for r in cells if r.actual == r.predicted) / sum(r.n for r in cells)
        assert all(math.isclose(r.accuracy, acc) for r in cells)
    majority = max(counts.values()) / sum(counts.values())
    assert [r for r in both if r.model == "logistic"][0].accuracy >= majority - 0.005
    solo = linear.logistic_campaign_job(spark, tables_dir).collect()
    assert sorted((r.actual, r.predicted, r.n) for r in solo) == sorted(
        (r.actual, r.predicted, r.n) for r in both if r.model == "logistic")
    train_only = linear.logistic_train_only_dictionaries_job(spark, tables_dir).collect()
    assert sum(r.n for r in train_only) == sum(counts.values())


def test_linear_fits_and_features(spark, small_tables_dir):
    lr = {r.term: r.weight for r in linear.logistic_fit(spark, small_tables_dir).collect()}
    svm = {r.term: r.weight for r in linear.svm_fit(spark, small_tables_dir).collect()}
    assert set(lr) == set(svm) and "intercept" in lr and all(math.isfinite(w) for w in lr.values())
    feats = linear.assemble_feature_vector(spark, small_tables_dir).collect()
    assert len({len(r.features) for r in feats}) == 1 and len(feats[0].features) == len(lr) - 1
    chain = linear.fit_apply_feature_chain(spark, small_tables_dir).collect()
    widths = {len(r.features) for r in chain}
    assert len(widths) == 1
    table = linear.feature_table_build(spark, small_tables_dir)
    assert table.count() == len(feats) and set(r.side for r in table.select("side").distinct().collect()) == {"train", "test"}


def test_group_rates(spark, small_tables_dir):
    for r in linear.logistic_fit_group_rates(spark, small_tables_dir).collect():
        if 0.0 < r.positive_rate < 1.0:
            assert abs(r.fitted_probability - r.positive_rate) <= 1e-3 * r.positive_rate
        else:
            assert abs(r.fitted_probability - r.positive_rate) <= 1e-3


def test_network_jobs(spark, small_tables_dir):
    w = network.mlp_fit(spark, small_tables_dir).collect()
    k = max(5, tables.calls(spark, small_tables_dir).dropna(subset=list(network.NETWORK.required)).select("y").distinct().count())
    assert len(w) == 16 * 2 + 2 + 2 * 2 + 2 + 2 * k + k and all(math.isfinite(r.weight) for r in w)
    job = network.mlp_campaign_job(spark, small_tables_dir).first()
    assert 0 <= job.n_correct <= job.n
    scaled = network.mlp_scaled_inputs_job(spark, small_tables_dir).first()
    assert scaled.n == job.n and 0.0 < scaled.majority_share <= 1.0


def test_tree_jobs(spark, small_tables_dir):
    job = tree.tree_campaign_job(spark, small_tables_dir).first()
    assert job.n > 0 and math.isclose(job.error_rate, job.n_wrong / job.n)
    rules = tree.tree_campaign_rules(spark, small_tables_dir).collect()
    assert rules and all(r.n >= 1 for r in rules)
    assert [r.leaf for r in rules] == list(range(len(rules)))


def test_model_comparison(spark, small_tables_dir):
    rows = {r.model: r for r in comparison.model_comparison_job(spark, small_tables_dir).collect()}
    assert set(rows) == {"logistic", "svm", "mlp", "tree"}
    assert rows["logistic"].n == rows["svm"].n
    baseline = evaluation.majority_class_baseline(spark, small_tables_dir).first()
    assert rows["logistic"].n == baseline.n


def test_slots_and_random_split(spark, tables_dir):
    slots = features.index_vector_slots(spark, tables_dir).collect()
    cats = slots[0].categorical
    assert all(r.categorical == cats for r in slots[:100])
    for i in cats:
        values = {r.features[i] for r in slots}
        assert values <= {0.0, 1.0, 2.0, 3.0}
    split = prepare.random_train_test_split(spark, tables_dir)
    n = split.count()
    train = split.where("side = 'train'").count()
    assert abs(train - 0.7 * n) <= 4 * math.sqrt(0.21 * n)
    again = prepare.random_train_test_split(spark, tables_dir).where("side = 'train'").count()
    assert again == train


def test_odd_tables_run(spark, odd_tables_dir):
    # The odd tables carry nulls, repeated rows and repeated keys.
    evaluation.logged_confusion_by_model(spark, odd_tables_dir).collect()
    features.index_categories(spark, odd_tables_dir).collect()
    assert linear.logistic_campaign_job(spark, odd_tables_dir).count() == 4
