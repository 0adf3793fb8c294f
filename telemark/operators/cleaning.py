"""Row- and column-level preparation: projection, null filtering, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep and order columns requested in any letter case.

    Output columns carry their stored names.  A name that matches no column,
    or matches several that differ only by case, is an error.
    """
    chosen = []
    for name in names:
        hits = [c for c in df.columns if c.lower() == name.lower()]
        if len(hits) != 1:
            raise ValueError(f"column {name!r} matches {len(hits)} columns of {df.columns}")
        chosen.append(hits[0])
    return df.select(*[F.col(f"`{c}`") for c in chosen])


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows holding a NULL (or a floating NaN) in any of ``subset``.

    Empty strings and the category ``'unknown'`` are values, not missing.
    """
    return df.dropna(how="any", subset=list(subset) if subset is not None else None)


def preview_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows under a total order: a repeatable preview.

    Spark plans ``orderBy(...).limit(n)`` as a per-partition top-n followed
    by a final top-n of ``n x partitions`` rows, never a full sort.
    """
    return df.orderBy(*order_by).limit(n)
