import math

import duckdb

from telemark.plans import profiles as pf

from oracle import assert_same, duck


def test_exact_profiles(spark, tables_dir):
    assert_same(pf.column_null_profile(spark, tables_dir), pf.COLUMN_NULL_PROFILE_SQL, tables_dir)
    assert_same(pf.numeric_column_summary(spark, tables_dir), pf.NUMERIC_COLUMN_SUMMARY_SQL, tables_dir)
    assert_same(pf.subscription_rate_by_value(spark, tables_dir), pf.SUBSCRIPTION_RATE_BY_VALUE_SQL, tables_dir)
    assert_same(pf.class_balance(spark, tables_dir), pf.CLASS_BALANCE_SQL, tables_dir)
    assert_same(pf.unseen_test_categories(spark, tables_dir), pf.UNSEEN_TEST_CATEGORIES_SQL, tables_dir)


def test_best_splits(spark, tables_dir):
    assert_same(pf.best_split_per_feature(spark, tables_dir), pf.BEST_SPLIT_PER_FEATURE_SQL, tables_dir)
    assert_same(pf.tree_stump_best_split(spark, tables_dir), pf.TREE_STUMP_BEST_SPLIT_SQL, tables_dir)


def _sorted_values(con, col):
    return [r[0] for r in con.execute(f"SELECT {col} FROM bank_contacts WHERE {col} IS NOT NULL ORDER BY 1").fetchall()]


def test_approx_quantiles_within_rank_error(spark, tables_dir):
    con = duck(tables_dir)
    got = pf.approx_numeric_quantiles(spark, tables_dir).collect()
    assert len(got) == len(pf.QUANTILES) * 7
    by_col = {}
    for r in got:
        by_col.setdefault(r.col_name, []).append((r.q, r.value))
    for col, pairs in by_col.items():
        vals = _sorted_values(con, col)
        n = len(vals)
        last = None
        for q, value in sorted(pairs):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks, (col, q, value)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (col, q, value)
            assert last is None or value >= last
            last = value


def test_approx_distinct_within_five_percent(spark, tables_dir):
    con = duck(tables_dir)
    for r in pf.approx_distinct_values(spark, tables_dir).collect():
        exact = con.execute(f"SELECT count(DISTINCT {r.col_name}) FROM bank_contacts").fetchone()[0]
        assert abs(r.approx_distinct - exact) <= 0.05 * exact, (r.col_name, r.approx_distinct, exact)


def test_tree_bin_candidates(spark, tables_dir):
    con = duck(tables_dir)
    rows = pf.tree_bin_candidates(spark, tables_dir).collect()
    by_feature = {}
    for r in rows:
        by_feature.setdefault(r.feature, []).append((r.threshold_no, r.threshold))
    assert set(by_feature) == set(pf.TREE_CONTINUOUS)
    for feature, pairs in by_feature.items():
        pairs.sort()
        assert [p[0] for p in pairs] == list(range(1, len(pairs) + 1))
        ths = [p[1] for p in pairs]
        assert ths == sorted(set(ths)) and len(ths) <= 31
        vals = _sorted_values(con, feature)
        n, distinct = len(vals), sorted(set(vals))
        if len(distinct) <= 32:
            assert ths == [(a + b) / 2 for a, b in zip(distinct, distinct[1:])]
        else:
            for t in ths:
                rank = sum(1 for v in vals if v <= t)
                k = round(rank * 32 / n)
                assert 1 <= k <= 31 and abs(rank - k * n / 32) <= n / 64, (feature, t)
