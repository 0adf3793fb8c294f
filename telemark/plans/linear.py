"""The linear recipe: one-hot features, logistic regression and linear SVM.

Preparation (shared by both models): drop rows with a null predictor,
label by substring, fit category dictionaries, expand the one-hot blocks,
assemble ``[age, duration, balance, day, campaign, previous, blocks...]``
and assign each row to a side by the keyed hash split.  The prepared rows
are persisted once and read by both fits and both scorings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemark.functions.labels import contains_label
from telemark.functions.split import hash_bucket, split_side
from telemark.operators import metrics, models
from telemark.operators.chains import apply_chain, fit_encoding_chain, save_chain
from telemark.operators.dictionary import Dictionary, apply_dictionary, fit_dictionary, ranked_values
from telemark.operators.encoding import assemble, one_hot_array, one_hot_widths
from telemark.plans.recipes import LINEAR, Recipe
from telemark.session import cut_lineage, new_work_dir
from telemark.sources import tables

BINARY = (0.0, 1.0)


@dataclass
class PreparedExamples:
    rows: DataFrame            # key, label, features array<double>, side
    dictionary: Dictionary
    slot_names: list[str]      # one name per feature slot


def prepare_linear(calls: DataFrame, recipe: Recipe = LINEAR, train_only_dictionaries: bool = False) -> PreparedExamples:
    """Labelled, encoded and split examples of the linear recipe.

    By default the dictionaries are fitted on all kept rows and each block
    drops its last-ranked value (k-1 slots).  With
    ``train_only_dictionaries`` they are fitted on train rows only, every
    train value gets a slot (k slots) and a value unseen in train sets none.
    """
    side = split_side(hash_bucket(F.col(recipe.key), recipe.seed), recipe.train_share)
    kept = calls.dropna(subset=list(recipe.required)).select(
        recipe.key,
        contains_label(F.col(recipe.label_source)).alias("label"),
        *recipe.raw,
        *recipe.one_hot,
        side.alias("side"),
    )
    fit_rows = kept.where(F.col("side") == "train") if train_only_dictionaries else kept
    dictionary = fit_dictionary(fit_rows, recipe.one_hot)
    widths = one_hot_widths(dictionary.sizes, recipe.one_hot, drop_last=not train_only_dictionaries, allow_constant=True)
    indexed = apply_dictionary(kept, dictionary, recipe.one_hot)
    blocks = [one_hot_array(F.col(f"{c}_idx"), widths[c], null_as_zeros=train_only_dictionaries) for c in recipe.one_hot]
    rows = indexed.select(recipe.key, "label", assemble(recipe.raw, blocks).alias("features"), "side")
    return PreparedExamples(rows, dictionary, slot_names(dictionary, recipe, widths))


def slot_names(dictionary: Dictionary, recipe: Recipe, widths: dict[str, int]) -> list[str]:
    """Names of the feature slots: raw column names, then ``col=value``.

    Only the values that own a slot are fetched, so this is exactly as
    large as the fitted model.
    """
    names = list(recipe.raw)
    for c in recipe.one_hot:
        names += [f"{c}={v}" for v in ranked_values(dictionary, c, widths[c])]
    return names


def _with_accuracy(cm: DataFrame, group_cols: list[str]) -> DataFrame:
    # The confusion table has at most (classes^2 x groups) rows.
    w = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    correct = F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).over(w)
    total = F.sum("n").over(w)
    return cm.withColumn("accuracy", F.when(total == 0, F.lit(None).cast("double")).otherwise(correct / total))


def linear_test_confusion(prep: PreparedExamples, kinds: list[str]) -> DataFrame:
    """Fit each linear model on train rows; test confusion cells with accuracy.

    The prepared examples are persisted once for all fits and scorings; the
    small result is checkpointed before they are released.
    """
    examples = models.persist_for_fit(models.with_vector(prep.rows))
    try:
        train = examples.where(F.col("side") == "train")
        test = examples.where(F.col("side") == "test")
        parts = []
        for kind in kinds:
            model = models.fit_logistic(train) if kind == "logistic" else models.fit_linear_svm(train)
            scored = model.transform(test).select(F.lit(kind).alias("model"), "label", "prediction")
            parts.append(scored)
        scored_all = parts[0]
        for p in parts[1:]:
            scored_all = scored_all.unionByName(p)
        cm = metrics.confusion_matrix(scored_all, "label", "prediction", BINARY, ["model"])
        return cut_lineage(_with_accuracy(cm, ["model"]))
    finally:
        examples.unpersist()


def logistic_campaign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression on the linear recipe: test confusion matrix and accuracy."""
    out = linear_test_confusion(prepare_linear(tables.calls(spark, tables_dir)), ["logistic"])
    return out.drop("model")


def svm_campaign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM on the linear recipe: test confusion matrix and accuracy."""
    out = linear_test_confusion(prepare_linear(tables.calls(spark, tables_dir)), ["svm"])
    return out.drop("model")


def logistic_and_svm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both linear models on one shared preparation and split."""
    return linear_test_confusion(prepare_linear(tables.calls(spark, tables_dir)), ["logistic", "svm"])


def logistic_train_only_dictionaries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logistic job with dictionaries fitted on train rows only."""
    prep = prepare_linear(tables.calls(spark, tables_dir), train_only_dictionaries=True)
    return linear_test_confusion(prep, ["logistic"]).drop("model")


def _fit_terms(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    prep = prepare_linear(tables.calls(spark, tables_dir))
    train = models.persist_for_fit(models.with_vector(prep.rows.where(F.col("side") == "train")))
    try:
        model = models.fit_logistic(train) if kind == "logistic" else models.fit_linear_svm(train)
    finally:
        train.unpersist()
    return models.linear_terms(spark, model, prep.slot_names)


def logistic_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the linear recipe's logistic regression, in raw units."""
    return _fit_terms(spark, tables_dir, "logistic")


def svm_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the linear recipe's SVM, in raw units."""
    return _fit_terms(spark, tables_dir, "svm")


def fit_apply_feature_chain(spark: SparkSession, tables_dir: str, chain_path: str | None = None) -> DataFrame:
    """Encode test rows with a chain that was fitted on train rows only.

    The chain is saved at ``chain_path``, or in a new folder, and what is
    applied is the chain as loaded from there.
    """
    recipe = LINEAR
    side = split_side(hash_bucket(F.col(recipe.key), recipe.seed), recipe.train_share)
    kept = tables.calls(spark, tables_dir).dropna(subset=list(recipe.required)).select(recipe.key, *recipe.raw, *recipe.one_hot, side.alias("side"))
    chain = fit_encoding_chain(kept.where(F.col("side") == "train"), recipe.raw, recipe.one_hot, drop_last=False)
    chain = save_chain(chain, chain_path or new_work_dir(spark, "feature_chain"))
    encoded = apply_chain(chain, kept.where(F.col("side") == "test"))
    return encoded.select(recipe.key, vector_to_array(models.VECTOR).alias("features"))


def assemble_feature_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linear recipe's feature array for every kept row."""
    return prepare_linear(tables.calls(spark, tables_dir)).rows.select("record_id", "features")


def write_feature_table(prep: PreparedExamples, out_dir: str) -> tuple[str, str]:
    """Write prepared examples and their dictionaries as two Parquet tables.

    The folder must be new: a table that is already there raises, so examples
    of another input are never taken for these.  Returns their paths.
    """
    examples_path, dictionary_path = f"{out_dir}/examples", f"{out_dir}/dictionary"
    prep.rows.write.parquet(examples_path)
    prep.dictionary.table.write.parquet(dictionary_path)
    return examples_path, dictionary_path


def feature_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the linear recipe's examples (with side) for reuse; return the table."""
    prep = prepare_linear(tables.calls(spark, tables_dir))
    examples_path, _ = write_feature_table(prep, new_work_dir(spark, "feature_table"))
    return spark.read.parquet(examples_path).select("record_id", "label", "features", "side")


def logistic_fit_group_rates(spark: SparkSession, tables_dir: str, column: str = "poutcome") -> DataFrame:
    """Converged logistic fit on one one-hot column against each group's rate.

    With a single one-hot predictor the unpenalised optimum reproduces every
    group's positive rate, which checks the fitter in closed form.  The
    fitted probabilities are read by scoring one row per group value.
    """
    rows = tables.calls(spark, tables_dir).where(F.col(column).isNotNull()).select(
        column, contains_label(F.col("y")).alias("label")
    )
    dictionary = fit_dictionary(rows, [column])
    width = one_hot_widths(dictionary.sizes, [column], drop_last=True)[column]

    def encode(df: DataFrame) -> DataFrame:
        indexed = apply_dictionary(df, dictionary, [column])
        return indexed.withColumn("features", one_hot_array(F.col(f"{column}_idx"), width))

    train = models.persist_for_fit(models.with_vector(encode(rows)))
    try:
        model = models.fit_logistic(train, max_iter=100, tol=1e-12)
    finally:
        train.unpersist()
    groups = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("positive_rate"))
    scored = model.transform(models.with_vector(encode(groups)))
    return scored.select(
        F.col(column), F.col("n").cast("bigint"), "positive_rate",
        vector_to_array("probability")[1].alias("fitted_probability"),
    )


def summary_from_confusion(cm: DataFrame) -> DataFrame:
    """``(model, n, n_correct, accuracy, majority_share)`` from confusion cells."""
    per_actual = cm.groupBy("model", "actual").agg(F.sum("n").alias("m"))
    agg = cm.groupBy("model").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("c")
    ).join(per_actual.groupBy("model").agg(F.max("m").alias("top")), "model")
    return agg.select(
        "model", F.col("n").cast("bigint"), F.col("c").cast("bigint").alias("n_correct"),
        F.when(F.col("n") == 0, F.lit(None).cast("double")).otherwise(F.col("c") / F.col("n")).alias("accuracy"),
        F.when(F.col("n") == 0, F.lit(None).cast("double")).otherwise(F.col("top") / F.col("n")).alias("majority_share"),
    )


def linear_test_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic and SVM test summaries from one shared preparation."""
    cm = linear_test_confusion(prepare_linear(tables.calls(spark, tables_dir)), ["logistic", "svm"])
    return summary_from_confusion(cm)


# DuckDB statements of the expected results, over views named after the tables.

def _linear_features_sql(train_only: bool, with_label_and_side: bool = False) -> str:
    raw, blocks = list(LINEAR.raw), list(LINEAR.one_hot)
    kept = " AND ".join(f"{c} IS NOT NULL" for c in LINEAR.required)
    bucket = "CAST(('0x' || substr(md5('12345:' || CAST(record_id AS VARCHAR)), 1, 8)) AS BIGINT) % 10000"
    source = "k WHERE bucket < 7000" if train_only else "k"
    union = " UNION ALL ".join(f"SELECT '{c}' AS col_name, {c} AS value FROM {source}" for c in blocks)
    width = "k" if train_only else "k - 1"
    pieces = []
    for c in blocks:
        block = (f"list_transform(range((SELECT {width} FROM sizes WHERE col_name = '{c}')), "
                 f"lambda i: CASE WHEN i = d_{c}.idx THEN 1.0 ELSE 0.0 END)")
        pieces.append(block)
    joins = " ".join(f"LEFT JOIN d AS d_{c} ON d_{c}.col_name = '{c}' AND d_{c}.value = k.{c}" for c in blocks)
    features = "CAST(list_concat([" + ", ".join(f"CAST({c} AS DOUBLE)" for c in raw) + "], " + ", ".join(pieces) + ") AS DOUBLE[])"
    where = "WHERE k.bucket >= 7000" if train_only else ""
    extra = ""
    if with_label_and_side:
        extra = (", CAST(CASE WHEN contains(k.y, 'yes') THEN 1 ELSE 0 END AS DOUBLE) AS label, "
                 "CASE WHEN k.bucket < 7000 THEN 'train' ELSE 'test' END AS side")
    return (
        f"WITH k AS (SELECT *, {bucket} AS bucket FROM bank_contacts WHERE {kept}), "
        f"d AS (SELECT col_name, value, row_number() OVER (PARTITION BY col_name ORDER BY count(*) DESC, value) - 1 AS idx "
        f"FROM ({union}) u GROUP BY col_name, value), "
        "sizes AS (SELECT col_name, count(*) AS k FROM d GROUP BY col_name) "
        f"SELECT k.record_id, {features} AS features{extra} FROM k {joins} {where}"
    )


ASSEMBLE_FEATURE_VECTOR_SQL = _linear_features_sql(train_only=False)
FIT_APPLY_FEATURE_CHAIN_SQL = _linear_features_sql(train_only=True)
FEATURE_TABLE_BUILD_SQL = (
    "SELECT record_id, label, features, side FROM (" + _linear_features_sql(False, with_label_and_side=True) + ")"
)
