"""Turning the answer column into numeric labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_label(answer: Column, needle: str = "yes") -> Column:
    """1.0 when ``answer`` contains ``needle`` (case-sensitive), else 0.0.

    ``' yes'`` and ``'eyes'`` give 1.0; ``'Yes'``, ``'y'`` and NULL give 0.0.
    Never NULL.
    """
    return F.when(answer.contains(needle), F.lit(1.0)).otherwise(F.lit(0.0))


def equals_label(answer: Column, value: str = "yes") -> Column:
    """Integer 1 when ``answer`` equals ``value`` exactly, else 2 (NULL too)."""
    return F.when(answer == value, F.lit(1)).otherwise(F.lit(2))
