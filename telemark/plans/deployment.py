"""Putting a fitted model to use: save it with its dictionaries, load it, score exports."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.functions.labels import contains_label
from telemark.functions.split import hash_bucket, split_side
from telemark.operators import models
from telemark.operators.chains import apply_chain, fit_encoding_chain, score_complete
from telemark.plans.recipes import LINEAR, Recipe
from telemark.session import new_work_dir, path_exists
from telemark.sources import csv_lines, tables


def save_logistic_model(calls: DataFrame, path: str, recipe: Recipe = LINEAR) -> None:
    """Fit the recipe's logistic regression on its train rows and save it with its encoding.

    The dictionaries come from all complete rows, as in the campaign job.
    ``path`` must be new, in a folder that every executor reaches.
    """
    side = split_side(hash_bucket(F.col(recipe.key), recipe.seed), recipe.train_share)
    kept = calls.dropna(subset=list(recipe.required)).select(
        *recipe.raw, *recipe.one_hot, contains_label(F.col(recipe.label_source)).alias("label"), side.alias("side")
    )
    chain = fit_encoding_chain(kept, recipe.raw, recipe.one_hot)
    train = models.persist_for_fit(apply_chain(chain, kept.where(F.col("side") == "train")).select("label", models.VECTOR))
    try:
        model = models.fit_logistic(train)
    finally:
        train.unpersist()
    PipelineModel([*chain.stages, model]).save(path)


def score_exports(lines: DataFrame, model_path: str, out_path: str, recipe: Recipe = LINEAR) -> None:
    """Score the valid export lines with a saved model and write ``file_name, line_no, y, probability, prediction``.

    A value that the model doesn't know sets no slot.  Lines without one of the
    predictors get NULL scores.
    """
    valid = csv_lines.valid_rows(csv_lines.judge_lines(lines))
    scored = score_complete(PipelineModel.load(model_path), valid, [*recipe.raw, *recipe.one_hot])
    scored.select("file_name", "line_no", "y", "probability", "prediction").write.parquet(out_path)


def export_scoring_job(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Chance of a subscription for every valid export line, by a model trained on the call table.

    ``model_path`` names the saved model; it is fitted there if the folder
    doesn't exist, and only loaded if it does.
    """
    model_path = model_path or new_work_dir(spark, "logistic_model")
    if not path_exists(spark, model_path):
        save_logistic_model(tables.calls(spark, tables_dir), model_path)
    out_path = new_work_dir(spark, "export_scores")
    score_exports(tables.csv_lines(spark, tables_dir), model_path, out_path)
    return spark.read.parquet(out_path)
