"""Feature encoders over DataFrame columns: one-hot blocks, assembly, scaling.

Feature vectors travel as ``array<double>`` columns, built from built-in
higher-order functions so they stay inside whole-stage codegen; they are
turned into MLlib vectors with ``array_to_vector`` only at the fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Blocks up to this width are written out slot by slot.
EXPANDED_WIDTH = 512


def one_hot_array(index: Column, width: int, null_as_zeros: bool = False) -> Column:
    """``width`` doubles with 1.0 at position ``index`` and 0.0 elsewhere.

    An index at or beyond ``width`` (the dropped last category) sets no
    slot.  A NULL index gives NULL, or all zeros with ``null_as_zeros``
    (an unseen category under a dictionary fitted elsewhere).
    """
    if width <= EXPANDED_WIDTH:
        # Written out slot by slot: plain expressions that codegen compiles.
        zeros = F.array(*[F.lit(0.0) for _ in range(width)]).cast("array<double>")
        block = F.array(*[F.when(index == float(i), F.lit(1.0)).otherwise(F.lit(0.0)) for i in range(width)])
        block = block.cast("array<double>")
    else:
        zeros = F.array_repeat(F.lit(0.0), F.lit(width))
        block = F.transform(zeros, lambda x, i: F.when(i.cast("double") == index, F.lit(1.0)).otherwise(x))
    if null_as_zeros:
        return F.when(index.isNull(), zeros).otherwise(block)
    return F.when(index.isNull(), F.lit(None)).otherwise(block)


def one_hot_widths(sizes: dict[str, int], cols: Sequence[str], drop_last: bool = True, allow_constant: bool = False) -> dict[str, int]:
    """Block width per column from dictionary sizes.

    With the last value dropped a column of one value has nothing to tell: it
    is an error, or an empty block with ``allow_constant``.
    """
    widths = {}
    for c in cols:
        k = sizes.get(c, 0)
        if drop_last and k < 2 and not allow_constant:
            raise ValueError(f"column {c!r} has {k} distinct value(s); one-hot with the last dropped needs 2 or more")
        widths[c] = max(k - 1, 0) if drop_last else k
    return widths


def assemble(numeric: Sequence[str | Column], blocks: Sequence[Column] = ()) -> Column:
    """Concatenate numeric columns (as doubles) and array blocks, in order."""
    scalars = [F.col(c) if isinstance(c, str) else c for c in numeric]
    head = F.array(*[s.cast("double") for s in scalars]) if scalars else F.array().cast("array<double>")
    return F.concat(head, *blocks) if blocks else head


def l1_normalize_columns(parts: Sequence[str | Column]) -> Column:
    """L1-normalised array of the given scalar columns (a fixed-width vector).

    Written with plain arithmetic instead of higher-order functions, so it
    compiles into the surrounding whole-stage code.
    """
    values = [(F.col(p) if isinstance(p, str) else p).cast("double") for p in parts]
    norm = F.abs(values[0])
    for v in values[1:]:
        norm = norm + F.abs(v)
    return F.when(norm == 0.0, F.array(*values)).otherwise(F.array(*[v / norm for v in values]))


def l1_normalize(vector: Column) -> Column:
    """Divide a vector by the sum of its absolute values; zeros stay zeros."""
    norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    return F.when(norm == 0.0, vector).otherwise(F.transform(vector, lambda x: x / norm))


def column_moments(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """(mean, sample standard deviation) of each column over non-null values.

    One aggregation pass; the result is two numbers per column, the whole
    state a scaler needs.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"{c}__mean"), F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__sd")]
    row = df.agg(*aggs).first()
    return {c: (row[f"{c}__mean"], row[f"{c}__sd"]) for c in cols}


def standardized(value: Column, mean: float | None, sd: float | None) -> Column:
    """(value - mean) / sd; 0.0 for non-null values when sd is 0 or unknown."""
    if mean is None or sd is None or sd == 0.0 or sd != sd:
        return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
    return (value.cast("double") - F.lit(float(mean))) / F.lit(float(sd))
