from telemark.plans import evaluation as ev
from telemark.sources import tables

from oracle import assert_same


def test_rule_confusion_matrix(spark, tables_dir):
    df = ev.rule_confusion_matrix(spark, tables_dir)
    assert_same(df, ev.RULE_CONFUSION_MATRIX_SQL, tables_dir)
    rows = df.collect()
    assert sum(r.n for r in rows) == ev.rule_predictions(tables.calls(spark, tables_dir)).count()


def test_rule_accuracy_and_error(spark, tables_dir):
    acc = ev.rule_accuracy(spark, tables_dir)
    err = ev.rule_error_rate(spark, tables_dir)
    assert_same(acc, ev.RULE_ACCURACY_SQL, tables_dir)
    assert_same(err, ev.RULE_ERROR_RATE_SQL, tables_dir)
    assert abs(acc.first().accuracy + err.first().error_rate - 1.0) < 1e-12


def test_logged_reports(spark, tables_dir):
    assert_same(ev.logged_confusion_by_model(spark, tables_dir), ev.LOGGED_CONFUSION_BY_MODEL_SQL, tables_dir)
    assert_same(ev.logged_accuracy_by_model(spark, tables_dir), ev.LOGGED_ACCURACY_BY_MODEL_SQL, tables_dir)
    assert_same(ev.precision_recall_by_model(spark, tables_dir), ev.PRECISION_RECALL_BY_MODEL_SQL, tables_dir)
    assert_same(ev.accuracy_by_model_month(spark, tables_dir), ev.ACCURACY_BY_MODEL_MONTH_SQL, tables_dir)
    assert_same(ev.score_calibration_bins(spark, tables_dir), ev.SCORE_CALIBRATION_BINS_SQL, tables_dir)


def test_majority_class_baseline(spark, tables_dir):
    assert_same(ev.majority_class_baseline(spark, tables_dir), ev.MAJORITY_CLASS_BASELINE_SQL, tables_dir)


def test_logged_score_auc(spark, tables_dir):
    assert_same(ev.logged_score_auc_by_model(spark, tables_dir), ev.LOGGED_SCORE_AUC_BY_MODEL_SQL, tables_dir)


def test_auc_closed_form(spark):
    from telemark.operators.metrics import area_under_roc

    # Made-up scores: positives above negatives except one tie and one swap.
    rows = [(1.0, 0.9), (1.0, 0.8), (1.0, 0.5), (0.0, 0.5), (0.0, 0.85), (0.0, 0.1)]
    df = spark.createDataFrame(rows, "y double, s double")
    r = area_under_roc(df, "y", "s").first()
    pairs = [(p, n) for p in rows if p[0] == 1.0 for n in rows if n[0] == 0.0]
    want = sum(1.0 if p[1] > n[1] else 0.5 if p[1] == n[1] else 0.0 for p, n in pairs) / len(pairs)
    assert (r.n_pos, r.n_neg) == (3, 3) and abs(r.auc - want) < 1e-12
