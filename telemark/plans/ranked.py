"""Frequency-rank preparation shared by the network and tree recipes.

Rows with a NULL in any exported field are dropped; every ranked column
(numbers as their decimal text) and the answer ``y`` get dictionaries over
the kept rows, fitted in one aggregation; the label is the answer's rank,
so the most common answer is class 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.functions.split import hash_bucket, split_side
from telemark.operators.dictionary import Dictionary, apply_dictionary, fit_dictionary, ranked_values
from telemark.plans.recipes import Recipe


@dataclass
class RankedExamples:
    rows: DataFrame            # key, y, label, one column per predictor input, side
    dictionary: Dictionary
    label_values: list[str]    # answer string of each class index
    n_classes: int


def prepare_ranked(calls: DataFrame, recipe: Recipe) -> RankedExamples:
    ranked = list(dict.fromkeys(recipe.ranked))
    side = split_side(hash_bucket(F.col(recipe.key), recipe.seed), recipe.train_share)
    kept = calls.dropna(subset=list(recipe.required)).select(
        recipe.key, recipe.label_source, *dict.fromkeys((*recipe.raw, *ranked)), side.alias("side")
    )
    cols = ranked + ([recipe.label_source] if recipe.label_source not in ranked else [])
    dictionary = fit_dictionary(kept, cols)
    indexed = apply_dictionary(kept, dictionary, cols)
    rows = indexed.withColumn("label", F.col(f"{recipe.label_source}_idx"))
    n_classes = dictionary.size(recipe.label_source)
    # One entry per class: as small as the model's output layer.
    label_values = ranked_values(dictionary, recipe.label_source)
    return RankedExamples(rows, dictionary, label_values, n_classes)
