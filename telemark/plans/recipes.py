"""Column roles of the three campaign recipes.

A recipe names the label source and which predictors enter raw, as
frequency ranks, or as one-hot blocks, in vector order.  The presets are
the feature sets of the logistic/SVM, network and tree jobs; callers can
build their own for other tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from telemark.sources.tables import CALL_FIELDS


@dataclass(frozen=True)
class Recipe:
    label_source: str = "y"
    raw: tuple[str, ...] = ()
    one_hot: tuple[str, ...] = ()
    ranked: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    seed: int = 12345
    train_share: float = 0.7
    key: str = "record_id"


# Logistic regression and linear SVM: six raw numbers, then eight one-hot
# blocks; rows with a null predictor are left out; keyed 70/30, seed 12345.
LINEAR = Recipe(
    raw=("age", "duration", "balance", "day", "campaign", "previous"),
    one_hot=("job", "marital", "education", "in_default", "housing", "loan", "contact", "month"),
    required=("age", "duration", "balance", "day", "campaign", "previous",
              "job", "marital", "education", "in_default", "housing", "loan", "contact", "month"),
    seed=12345,
    train_share=0.7,
)

#: Slots of the network recipe's input layer.
NETWORK_INPUTS = 16

# Multilayer perceptron: every field replaced by its frequency rank; rows
# with any null field are left out; keyed 60/40, seed 1234.
NETWORK = Recipe(
    ranked=("age", "job", "marital", "education", "in_default", "balance", "housing", "loan",
            "contact", "day", "month", "duration", "campaign", "pdays", "previous", "poutcome"),
    required=tuple(CALL_FIELDS),
    seed=1234,
    train_share=0.6,
)

# Decision tree: five raw numbers, then ten frequency ranks (pdays and
# previous enter both ways); L1-normalised; keyed 70/30, seed 1234.
TREE = Recipe(
    raw=("balance", "day", "duration", "pdays", "previous"),
    ranked=("age", "job", "marital", "education", "in_default", "housing", "loan",
            "pdays", "previous", "poutcome"),
    required=tuple(CALL_FIELDS),
    seed=1234,
    train_share=0.7,
)
