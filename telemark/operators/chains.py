"""Encoding chains of stock ML stages, which can be saved, loaded and applied.

A chain turns call rows into one sparse feature vector: raw numbers first,
then a one-hot block for every category column.  A vector holds only the
slots that are set, so its size follows the number of predictors and not the
number of values they take.  Chains hold their dictionaries, and as their
stages are Spark's own, a saved one loads without this library.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemark.operators.dictionary import Dictionary, fit_dictionary, ranked_values
from telemark.operators.encoding import one_hot_widths
from telemark.operators.models import VECTOR

#: Suffixes of the columns that a chain adds on its way to the vector.
INDEX, BLOCK = "_slot", "_block"


def encoding_chain(df: DataFrame, dictionary: Dictionary, raw: Sequence[str], one_hot: Sequence[str], drop_last: bool = True,
                   out: str = VECTOR) -> PipelineModel:
    """The chain that encodes ``raw`` and ``one_hot`` columns with a fitted dictionary.

    ``df`` gives the columns' types; its rows are not read.  With ``drop_last``
    the last-ranked value of a column has no slot.  A value without a slot, an
    unknown one or NULL sets none; a NULL number becomes NaN.
    """
    widths = one_hot_widths(dictionary.sizes, one_hot, drop_last, allow_constant=True)
    cols = [c for c in one_hot if widths[c]]
    stages = []
    if cols:
        # Values without a label share one more index, for which the encoder has no slot.
        stages = [StringIndexerModel.from_labels(ranked_values(dictionary, c, widths[c]), c, c + INDEX, handleInvalid="keep") for c in cols]
        encoder = OneHotEncoder(inputCols=[c + INDEX for c in cols], outputCols=[c + BLOCK for c in cols], dropLast=True)
        stages.append(encoder.fit(PipelineModel(stages).transform(df.limit(0))))
    return PipelineModel([*stages, VectorAssembler(inputCols=[*raw, *[c + BLOCK for c in cols]], outputCol=out, handleInvalid="keep")])


def fit_encoding_chain(rows: DataFrame, raw: Sequence[str], one_hot: Sequence[str], drop_last: bool = True, out: str = VECTOR) -> PipelineModel:
    """Fit the dictionaries of the ``one_hot`` columns on ``rows`` and build their chain."""
    return encoding_chain(rows, fit_dictionary(rows, one_hot), raw, one_hot, drop_last, out)


def chain_slots(chain: PipelineModel) -> list[str]:
    """Names of a chain's vector slots: raw column names, then ``col=value``."""
    labels = {}
    for stage in chain.stages:
        if isinstance(stage, StringIndexerModel):
            labels[stage.getInputCol() + BLOCK] = [f"{stage.getInputCol()}={v}" for v in stage.labels]
        if isinstance(stage, VectorAssembler):
            return [name for c in stage.getInputCols() for name in labels.get(c, [c])]
    raise ValueError("the chain assembles no vector")


def apply_chain(chain: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with what the chain's last stages give, without its columns in between."""
    added = [stage.getInputCol() + s for stage in chain.stages if isinstance(stage, StringIndexerModel) for s in (INDEX, BLOCK)]
    return chain.transform(df).drop(*added)


def save_chain(chain: PipelineModel, path: str) -> PipelineModel:
    """Write a fitted chain to a new folder and return it as loaded from there."""
    chain.save(path)
    return PipelineModel.load(path)


def score_complete(model: PipelineModel, df: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """``df`` with ``probability`` of class 1 and ``prediction``; both NULL where a predictor is."""
    from pyspark.ml.functions import vector_to_array

    complete = F.lit(True)
    for c in predictors:
        complete = complete & F.col(c).isNotNull()
    scored = apply_chain(model, df)
    chance = F.when(complete, vector_to_array("probability")[1])
    return scored.select(*df.columns, chance.alias("probability"), F.when(complete, F.col("prediction")).alias("prediction"))
