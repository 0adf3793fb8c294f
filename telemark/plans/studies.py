"""Uses of the logistic fit beyond the campaign job: ranking, ablation, convergence."""

from __future__ import annotations

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.functions.labels import contains_label
from telemark.operators import models
from telemark.operators.dictionary import apply_dictionary, fit_dictionary
from telemark.operators.encoding import assemble, one_hot_array, one_hot_widths
from telemark.operators.ranking import position_within
from telemark.plans.linear import prepare_linear
from telemark.plans.recipes import LINEAR
from telemark.sources import tables

#: What is known of a client before the next call.
NUMBERS_BEFORE_CALL = ["age", "balance", "pdays", "previous"]
TEXTS_BEFORE_CALL = ["job", "marital", "education", "in_default", "housing", "loan", "poutcome"]
#: The client_id of calls whose client wasn't identified.
UNIDENTIFIED = 1


def client_call_ranking_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identified clients by their chance of subscribing, likeliest first.

    The model is fitted on calls with a known outcome, from fields known before
    a call; every client is ranked by the latest of its calls.
    """
    known = NUMBERS_BEFORE_CALL + TEXTS_BEFORE_CALL
    calls = tables.calls(spark, tables_dir).dropna(subset=known).select("record_id", "client_id", "call_ts", "y", *known)
    dictionary = fit_dictionary(calls, TEXTS_BEFORE_CALL)
    widths = one_hot_widths(dictionary.sizes, TEXTS_BEFORE_CALL, allow_constant=True)

    def encode(rows: DataFrame) -> DataFrame:
        blocks = [one_hot_array(F.col(f"{c}_idx"), widths[c]) for c in TEXTS_BEFORE_CALL]
        indexed = apply_dictionary(rows, dictionary, TEXTS_BEFORE_CALL)
        return models.with_vector(indexed.withColumn("features", assemble(NUMBERS_BEFORE_CALL, blocks)))

    answered = encode(calls.where(F.col("y").isNotNull())).select(contains_label(F.col("y")).alias("label"), models.VECTOR)
    train = models.persist_for_fit(answered)
    try:
        model = models.fit_logistic(train)
    finally:
        train.unpersist()
    identified = calls.where(F.col("client_id").isNotNull() & (F.col("client_id") != UNIDENTIFIED))
    latest = identified.groupBy("client_id").agg(F.max(F.struct("call_ts", "record_id", *known)).alias("call")).select("client_id", "call.*")
    chance = vector_to_array("probability")[1].alias("probability")
    scored = model.transform(encode(latest)).select("client_id", "record_id", chance, F.lit("all").alias("list"))
    ranked = position_within(scored, ["list"], [F.desc("probability"), F.asc("client_id")], "place")
    return ranked.select((F.col("place") + 1).cast("bigint").alias("rank"), F.col("client_id").cast("bigint"), F.col("record_id").cast("bigint"), "probability")


def _test_figures(examples: DataFrame, features: str) -> tuple[int, int, float | None]:
    """Test rows, correct ones and mean log loss of a fit on the train rows."""
    model = models.fit_logistic(examples.where(F.col("side") == "train"), features=features)
    margin = vector_to_array("rawPrediction")[1] * F.when(F.col("label") == 1.0, 1.0).otherwise(-1.0)
    # -ln(1 / (1 + exp(-margin))), in a form that stays finite for any margin.
    loss = F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))
    correct = F.coalesce(F.sum((F.col("prediction") == F.col("label")).cast("long")), F.lit(0))
    return tuple(model.transform(examples.where(F.col("side") == "test")).agg(F.count(F.lit(1)), correct, F.avg(loss)).first())


def predictor_contribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the logistic model loses without each of its predictors.

    All fits share one set of encoded rows; a predictor is left out by leaving
    its slots out of the vector.
    """
    prep = prepare_linear(tables.calls(spark, tables_dir))
    vectors = models.with_vector(prep.rows.drop(LINEAR.key))
    examples = models.persist_for_fit(models.compress_vectors(vectors, len(prep.slot_names)))
    rows = []
    try:
        base = _test_figures(examples, models.VECTOR)
        rows.append(("none", *base))
        for left_out in LINEAR.raw + LINEAR.one_hot:
            slots = [i for i, name in enumerate(prep.slot_names) if name != left_out and not name.startswith(f"{left_out}=")]
            sliced = VectorSlicer(inputCol=models.VECTOR, outputCol="kept", indices=slots).transform(examples)
            rows.append((left_out, *_test_figures(sliced, "kept")))
    finally:
        examples.unpersist()
    figures = spark.createDataFrame(rows, "left_out string, n bigint, n_correct bigint, log_loss double")
    accuracy = F.when(F.col("n") > 0, F.col("n_correct") / F.col("n")).alias("accuracy")
    return figures.select("left_out", "n", "n_correct", accuracy, "log_loss", (F.col("log_loss") - F.lit(base[2])).alias("log_loss_change"))


def logistic_fit_converged(spark: SparkSession, tables_dir: str, max_iter: int = 500) -> DataFrame:
    """The campaign model's weights after 10 iterations and at convergence.

    At the optimum each term's total over the train rows is the same for labels
    and fitted probabilities; both are returned to show how near the fit came.
    """
    prep = prepare_linear(tables.calls(spark, tables_dir))
    train = models.persist_for_fit(models.with_vector(prep.rows.where(F.col("side") == "train").select("label", "features")))
    try:
        short, full = models.fit_logistic(train), models.fit_logistic(train, max_iter=max_iter, tol=1e-12)
        scored = full.transform(train).withColumn("chance", vector_to_array("probability")[1])
        total = lambda weight: vector_to_array(Summarizer.metrics("sum").summary(F.col(models.VECTOR), F.col(weight))["sum"])
        sums = scored.agg(F.sum("label"), total("label"), F.sum("chance"), total("chance")).first()
    finally:
        train.unpersist()
    weights = [[m.intercept, *m.coefficients.toArray().tolist()] for m in (full, short)]
    rows = list(zip(["intercept", *prep.slot_names], *weights, [sums[0], *sums[1]], [sums[2], *sums[3]]))
    return spark.createDataFrame(rows, "term string, weight double, ten_iteration_weight double, label_total double, fitted_total double")
