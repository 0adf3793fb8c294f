"""Scorers for given model parameters.

A deployed model arrives as a parameter table (coefficients, tree nodes,
network weights).  The rows of a small one are read once on the driver --
their number is checked against a limit -- and turned into one Catalyst
expression, so scoring is a projection inside whole-stage codegen with no
join and no Python per row, whatever the number of rows scored.

Models too large for an expression are scored otherwise: a linear model's
terms are joined to the rows, and a wide network multiplies whole batches of
rows by its weight matrices.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.operators.dictionary import BROADCAST_BYTES, ENTRY_BYTES

# Parameter tables larger than this are refused: they would not compile
# into a reasonable expression.
MAX_PARAMETERS = 100_000
# Terms of a linear model that are written out; a larger model is joined.
EXPRESSION_TERMS = 10_000
# Weights of a network that are written out, one column for each unit.
EXPRESSION_WEIGHTS = 2_000


def _fetch(params: DataFrame, what: str) -> list:
    rows = params.limit(MAX_PARAMETERS + 1).collect()
    if len(rows) > MAX_PARAMETERS:
        raise ValueError(f"{what} has more than {MAX_PARAMETERS} parameters")
    if not rows:
        raise ValueError(f"{what} has no parameters")
    return rows


# ---------------------------------------------------------------- linear models

def linear_margin(terms: Sequence[tuple[str, float]]) -> Column:
    """w0 + sum(w_c * c) + sum of weights of matching ``'col=value'`` terms.

    A category term adds its weight when the row's column equals the value
    exactly; unmatched terms and NULL categories add 0.  A NULL numeric input
    makes the margin NULL.
    """
    intercept = 0.0
    numeric: list[tuple[str, float]] = []
    categorical: dict[str, dict[str, float]] = defaultdict(dict)
    for term, weight in terms:
        if term == "intercept":
            intercept += float(weight)
        elif "=" in term:
            col, value = term.split("=", 1)
            categorical[col][value] = categorical[col].get(value, 0.0) + float(weight)
        else:
            numeric.append((term, float(weight)))
    margin: Column = F.lit(intercept)
    for col, w in numeric:
        margin = margin + F.lit(w) * F.col(col).cast("double")
    for col, table in categorical.items():
        lookup = F.create_map(*[x for v, w in table.items() for x in (F.lit(v), F.lit(w))])
        margin = margin + F.coalesce(F.try_element_at(lookup, F.col(col).cast("string")), F.lit(0.0))
    return margin


def linear_terms_of(coefficients: DataFrame, model_id: str) -> list[tuple[str, float]]:
    rows = _fetch(coefficients.where(F.col("model_id") == model_id).select("term", "weight"), f"model {model_id}")
    return [(r["term"], r["weight"]) for r in rows]


def joined_margin(df: DataFrame, terms: DataFrame, out: str = "margin", broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` with the margin that :func:`linear_margin` gives, for any number of ``term, weight`` rows.

    Category terms stay on the cluster: each category column is joined to the
    weights of its values, by broadcast while their measured size allows it.
    Only the terms without a value are fetched, at most one for each column.
    """
    split = terms.select(F.regexp_extract("term", "(?s)^([^=]*)=(.*)$", 1).alias("col_name"), F.regexp_extract("term", "(?s)^([^=]*)=(.*)$", 2).alias("value"),
                         F.col("term").contains("=").alias("category"), "term", "weight")
    numeric = _fetch(split.where("not category").select("term", "weight").unionByName(terms.sparkSession.createDataFrame([("intercept", 0.0)], "term string, weight double")), "model")
    scored = df.withColumn(out, linear_margin([(r["term"], r["weight"]) for r in numeric]))
    weights = split.where("category").groupBy("col_name", "value").agg(F.sum("weight").alias("weight"))
    size = F.sum(F.octet_length("value") + ENTRY_BYTES).alias("n_bytes")
    for r in sorted(weights.groupBy("col_name").agg(size).collect()):
        part = weights.where(F.col("col_name") == r["col_name"]).select(F.col("value").alias("_term_value"), F.col("weight").alias("_term_weight"))
        part = F.broadcast(part) if r["n_bytes"] <= broadcast_bytes else part
        scored = scored.join(part, scored[r["col_name"]].cast("string") == part["_term_value"], "left")
        scored = scored.withColumn(out, F.col(out) + F.coalesce("_term_weight", F.lit(0.0))).drop("_term_value", "_term_weight")
    return scored


def add_linear_margin(df: DataFrame, coefficients: DataFrame, model_id: str, out: str = "margin", expression_terms: int = EXPRESSION_TERMS) -> DataFrame:
    """``df`` with the margin of a given linear model, however many terms it has."""
    terms = coefficients.where(F.col("model_id") == model_id).select("term", "weight")
    rows = terms.limit(expression_terms + 1).collect()
    if not rows:
        raise ValueError(f"model {model_id} has no parameters")
    if len(rows) > expression_terms:
        return joined_margin(df, terms, out)
    return df.withColumn(out, linear_margin([(r["term"], r["weight"]) for r in rows]))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


# ---------------------------------------------------------------- trees

def tree_leaf(nodes: Sequence[dict]) -> tuple[Column, Column]:
    """(leaf_id, prediction) expressions of a tree given as node rows.

    Node rows carry node_id, parent_id, side, feature, threshold,
    categories and prediction.  A node with a prediction is a leaf.  A
    node with a threshold sends ``value <= threshold`` left; a node with
    categories sends listed values left.  A NULL value on the path gives
    NULL for both outputs.
    """
    by_id = {n["node_id"]: n for n in nodes}
    children: dict[int, dict[str, int]] = defaultdict(dict)
    roots = []
    for n in nodes:
        if n["parent_id"] is None:
            roots.append(n["node_id"])
        else:
            children[n["parent_id"]][n["side"]] = n["node_id"]
    if len(roots) != 1:
        raise ValueError(f"tree has {len(roots)} roots")

    def build(node_id: int, depth: int) -> tuple[Column, Column]:
        if depth > 64:
            raise ValueError("tree deeper than 64 levels")
        n = by_id[node_id]
        if n["prediction"] is not None:
            return F.lit(int(node_id)), F.lit(float(n["prediction"]))
        kids = children.get(node_id, {})
        if "left" not in kids or "right" not in kids:
            raise ValueError(f"internal node {node_id} lacks a child")
        value = F.col(n["feature"])
        if n["threshold"] is not None:
            go_left = value.cast("double") <= F.lit(float(n["threshold"]))
        else:
            go_left = value.cast("string").isin(list(n["categories"] or []))
        lid, lpred = build(kids["left"], depth + 1)
        rid, rpred = build(kids["right"], depth + 1)
        leaf = F.when(value.isNull(), F.lit(None).cast("int")).when(go_left, lid).otherwise(rid)
        pred = F.when(value.isNull(), F.lit(None).cast("double")).when(go_left, lpred).otherwise(rpred)
        return leaf, pred

    return build(roots[0], 0)


def tree_rows_of(tree_nodes: DataFrame, model_id: str) -> list[dict]:
    cols = ["node_id", "parent_id", "side", "feature", "threshold", "categories", "prediction"]
    rows = _fetch(tree_nodes.where(F.col("model_id") == model_id).select(*cols), f"tree {model_id}")
    return [r.asDict() for r in rows]


def tree_rules(nodes: Sequence[dict]) -> list[tuple[int, int, str, float]]:
    """(leaf_id, depth, rule, prediction) per leaf, rules as readable conjunctions."""
    by_id = {n["node_id"]: n for n in nodes}
    out = []
    for n in nodes:
        if n["prediction"] is None:
            continue
        tests, cur = [], n
        while cur["parent_id"] is not None:
            parent = by_id[cur["parent_id"]]
            left = cur["side"] == "left"
            if parent["threshold"] is not None:
                op = "<=" if left else ">"
                tests.append(f"{parent['feature']} {op} {parent['threshold']:g}")
            else:
                listed = ", ".join(f"'{c}'" for c in parent["categories"] or [])
                tests.append(f"{parent['feature']} {'in' if left else 'not in'} ({listed})")
            cur = parent
        rule = " and ".join(reversed(tests)) if tests else "true"
        out.append((int(n["node_id"]), len(tests), rule, float(n["prediction"])))
    return out


# ---------------------------------------------------------------- networks

def network_outputs(weights: Sequence[dict]) -> tuple[list[str], list[list[tuple[int, dict[int, float], float]]]]:
    """Parse weight rows into (input names, layers).

    Each layer is a list of units ``(to_unit, {from_unit: weight}, bias)``.
    """
    layers: dict[int, dict[int, dict]] = defaultdict(dict)
    inputs: dict[int, str] = {}
    for r in weights:
        unit = layers[r["layer"]].setdefault(r["to_unit"], {"w": {}, "b": 0.0})
        if r["from_unit"] == -1:
            unit["b"] = float(r["weight"])
        else:
            unit["w"][r["from_unit"]] = float(r["weight"])
            if r["layer"] == 1 and r.get("input_name") is not None:
                inputs[r["from_unit"]] = r["input_name"]
    n_in = max(inputs) + 1 if inputs else 0
    if sorted(inputs) != list(range(n_in)):
        raise ValueError("layer-1 inputs are not numbered 0..n-1")
    parsed = [
        [(j, units[j]["w"], units[j]["b"]) for j in sorted(units)] for _, units in sorted(layers.items())
    ]
    return [inputs[i] for i in range(n_in)], parsed


def network_rows_of(mlp_weights: DataFrame, model_id: str) -> list[dict]:
    cols = ["layer", "from_unit", "to_unit", "input_name", "weight"]
    rows = _fetch(mlp_weights.where(F.col("model_id") == model_id).select(*cols), f"network {model_id}")
    return [r.asDict() for r in rows]


def batch_outputs(layers):
    """A UDF from an array of inputs to a network's output probabilities, computed for a batch of rows at once."""
    matrices, n_in = [], None
    for units in layers:
        n_in = n_in or 1 + max((i for _, w, _ in units for i in w), default=0)
        matrix = np.zeros((n_in, len(units)))
        for j, (_, w, _) in enumerate(units):
            matrix[list(w), j] = list(w.values())
        matrices.append((matrix, np.array([b for _, _, b in units])))
        n_in = len(units)

    @F.pandas_udf("array<double>")
    def outputs(inputs: pd.Series) -> pd.Series:
        if inputs.empty:
            return inputs
        x = np.stack(inputs.to_numpy())[:, : len(matrices[0][0])]
        for depth, (matrix, bias) in enumerate(matrices, start=1):
            x = x @ matrix + bias
            if depth < len(matrices):
                x = 1 / (1 + np.exp(-np.clip(x, -700, None)))
        x = np.exp(x - x.max(axis=1, keepdims=True))
        return pd.Series(list(x / x.sum(axis=1, keepdims=True)))

    return outputs


def apply_network(df: DataFrame, inputs: Sequence[Column], layers, prefix: str = "_nn",
                  expression_weights: int = EXPRESSION_WEIGHTS) -> tuple[DataFrame, list[str]]:
    """Add the output probabilities of a network; returns (rows, output columns).

    Hidden layers apply the logistic sigmoid, the last layer a softmax; a NULL
    input gives NULL outputs.  In a small network each layer after the first is
    a projection with a column for each unit; one with more than ``expression_weights``
    weights works on batches of rows, so the plan stays as short.
    """
    if sum(len(w) + 1 for units in layers for _, w, _ in units) > expression_weights:
        row = F.array(*[c.cast("double") for c in inputs])
        known = F.forall(row, lambda x: x.isNotNull())
        out = df.withColumn(prefix, F.when(known, batch_outputs(layers)(F.transform(row, lambda x: F.coalesce(x, F.lit(0.0))))))
        probs = [f"{prefix}_p{j}" for j in range(len(layers[-1]))]
        return out.select(*df.columns, *[F.col(prefix)[j].alias(name) for j, name in enumerate(probs)]), probs
    current = []
    out = df
    for i, c in enumerate(inputs):
        name = f"{prefix}_0_{i}"
        out = out.withColumn(name, c.cast("double"))
        current.append(F.col(name))
    # A row's columns are computed in one generated method, which the JVM only interprets once it passes 8,000 bytes.  The
    # first layer has the most weights, so its units are written into the next layer's: each is then common to several
    # expressions, and Spark computes it once, in a method of its own.
    shared = len(layers) > 1 and sum(len(w) + 1 for _, w, _ in layers[0]) * len(layers[1]) <= expression_weights
    for depth, units in enumerate(layers, start=1):
        last = depth == len(layers)
        values = []
        for j, w, b in units:
            z = F.lit(b)
            for i, weight in sorted(w.items()):
                z = z + F.lit(weight) * current[i]
            value = z if last else sigmoid(z)
            if depth > 1 or not shared:
                name = f"{prefix}_{depth}_{j}"
                out = out.withColumn(name, value)
                value = F.col(name)
            values.append(value)
        current = values
    top = F.greatest(*current) if len(current) > 1 else current[0]
    exps = [F.exp(c - top) for c in current]
    total = exps[0]
    for e in exps[1:]:
        total = total + e
    probs = []
    for j, e in enumerate(exps):
        name = f"{prefix}_p{j}"
        out = out.withColumn(name, e / total)
        probs.append(name)
    return out, probs


def arg_max(cols: Sequence[str]) -> Column:
    """Index (as double) of the largest value, ties to the lowest index."""
    arr = F.array(*[F.col(c) for c in cols])
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("double")
