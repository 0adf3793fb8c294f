"""The network recipe: frequency ranks into a small multilayer perceptron."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.operators import metrics, models
from telemark.operators.encoding import assemble, column_moments, standardized
from telemark.plans.ranked import prepare_ranked
from telemark.plans.recipes import NETWORK, NETWORK_INPUTS, Recipe
from telemark.session import cut_lineage
from telemark.sources import tables

HIDDEN = (2, 2)
MIN_OUTPUTS = 5
SCALED_NUMBERS = ("age", "balance", "day", "duration", "campaign", "pdays", "previous")
RANKED_TEXT = ("job", "marital", "education", "in_default", "housing", "loan", "contact", "month", "poutcome")


def network_layers(n_classes: int) -> list[int]:
    return [NETWORK_INPUTS, *HIDDEN, max(MIN_OUTPUTS, n_classes)]


def check_width(n_slots: int) -> None:
    """Refuse a network whose input layer differs from the assembled width.

    The width is fixed when the vector is assembled, so the check costs no
    job; a mismatch would otherwise fail inside a task, mid-fit.
    """
    if n_slots != NETWORK_INPUTS:
        raise ValueError(f"feature vectors have {n_slots} slots; the input layer has {NETWORK_INPUTS}")


def ranked_examples(spark: SparkSession, tables_dir: str, recipe: Recipe = NETWORK):
    """(prepared ranks, rows of key, label, 16-slot rank vector, side)."""
    slots = [f"{c}_idx" for c in recipe.ranked]
    check_width(len(slots))
    prep = prepare_ranked(tables.calls(spark, tables_dir), recipe)
    rows = prep.rows.select(
        recipe.key, "label", assemble(slots).alias("features"), "side"
    )
    return prep, rows


def scaled_examples(spark: SparkSession, tables_dir: str, recipe: Recipe = NETWORK):
    """(prepared ranks, rows whose raw numbers are standardised with train statistics)."""
    prep = prepare_ranked(
        tables.calls(spark, tables_dir),
        Recipe(ranked=RANKED_TEXT, required=recipe.required, seed=recipe.seed, train_share=recipe.train_share,
               raw=SCALED_NUMBERS),
    )
    # Scaling statistics come from train rows only.
    moments = column_moments(prep.rows.where(F.col("side") == "train"), list(SCALED_NUMBERS))
    scaled = [standardized(F.col(c), *moments[c]) for c in SCALED_NUMBERS]
    slots = [*scaled, *[F.col(f"{c}_idx") for c in RANKED_TEXT]]
    check_width(len(slots))
    rows = prep.rows.select(
        recipe.key, "label", assemble(slots).alias("features"), "side"
    )
    return prep, rows


def persisted_examples(rows: DataFrame) -> DataFrame:
    """Rows with their MLlib vector, spread for the fit and persisted."""
    return models.persist_for_fit(models.with_vector(rows))


def network_test_summary(rows: DataFrame, layers: list[int]) -> DataFrame:
    """Fit on train rows; test ``(n, n_correct, accuracy, majority_share)``, checkpointed."""
    examples = persisted_examples(rows)
    try:
        model = models.fit_network(examples.where(F.col("side") == "train"), layers)
        scored = model.transform(examples.where(F.col("side") == "test"))
        return cut_lineage(metrics.accuracy_with_majority(scored, "label", "prediction"))
    finally:
        examples.unpersist()


def mlp_campaign_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency-rank network: held-out accuracy."""
    prep, rows = ranked_examples(spark, tables_dir)
    layers = network_layers(prep.n_classes)
    return network_test_summary(rows, layers).select("n", "n_correct", "accuracy")


def mlp_scaled_inputs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network on standardised raw numbers plus text ranks: accuracy and majority share."""
    prep, rows = scaled_examples(spark, tables_dir)
    layers = network_layers(prep.n_classes)
    return network_test_summary(rows, layers)


def mlp_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the frequency-rank network fitted on the train part."""
    prep, rows = ranked_examples(spark, tables_dir)
    layers = network_layers(prep.n_classes)
    examples = persisted_examples(rows)
    try:
        model = models.fit_network(examples.where(F.col("side") == "train"), layers)
    finally:
        examples.unpersist()
    return models.network_weights(spark, model, layers)
