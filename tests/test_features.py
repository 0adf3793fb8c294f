from telemark.plans import features as fe
from telemark.plans import prepare as pr

from oracle import assert_same


def test_dictionary_and_indices(spark, tables_dir):
    assert_same(fe.category_dictionary_table(spark, tables_dir), fe.CATEGORY_DICTIONARY_SQL, tables_dir)
    assert_same(fe.index_categories(spark, tables_dir), fe.INDEX_CATEGORIES_SQL, tables_dir)
    assert_same(fe.index_numeric_as_category(spark, tables_dir), fe.INDEX_NUMERIC_AS_CATEGORY_SQL, tables_dir)
    assert_same(fe.index_label_by_frequency(spark, tables_dir), fe.INDEX_LABEL_BY_FREQUENCY_SQL, tables_dir)
    assert_same(fe.decode_label_index(spark, tables_dir), fe.DECODE_LABEL_INDEX_SQL, tables_dir)


def test_blocks_and_scaling(spark, tables_dir):
    assert_same(fe.one_hot_encode(spark, tables_dir), fe.ONE_HOT_ENCODE_SQL, tables_dir)
    assert_same(fe.l1_normalize_features(spark, tables_dir), fe.L1_NORMALIZE_FEATURES_SQL, tables_dir)
    assert_same(fe.standardize_numeric(spark, tables_dir), fe.STANDARDIZE_NUMERIC_SQL, tables_dir)


def test_preparation(spark, tables_dir):
    assert_same(pr.select_columns_any_case(spark, tables_dir), pr.SELECT_COLUMNS_ANY_CASE_SQL, tables_dir)
    assert_same(pr.drop_incomplete_rows(spark, tables_dir), pr.DROP_INCOMPLETE_ROWS_SQL, tables_dir)
    assert_same(pr.label_from_substring(spark, tables_dir), pr.LABEL_FROM_SUBSTRING_SQL, tables_dir)
    assert_same(pr.label_one_two(spark, tables_dir), pr.LABEL_ONE_TWO_SQL, tables_dir)
    assert_same(pr.preview_first_rows(spark, tables_dir), pr.PREVIEW_FIRST_ROWS_SQL, tables_dir)
    assert_same(pr.keyed_train_test_split(spark, tables_dir), pr.KEYED_TRAIN_TEST_SPLIT_SQL, tables_dir)


def test_linear_feature_arrays(spark, tables_dir):
    from telemark.plans import linear

    assert_same(linear.assemble_feature_vector(spark, tables_dir), linear.ASSEMBLE_FEATURE_VECTOR_SQL, tables_dir)
    assert_same(linear.fit_apply_feature_chain(spark, tables_dir), linear.FIT_APPLY_FEATURE_CHAIN_SQL, tables_dir)
