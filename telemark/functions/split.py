"""Repeatable train/test assignment from a hash of a row key.

A row's bucket is the first eight hex digits of the MD5 digest of
``'<seed>:<key>'`` read as an integer, modulo 10000.  The bucket depends
only on key and seed, so the split is the same on every run, partitioning
and cluster size, and all copies of a row land on the same side.  It is a
plain projection, so it stays inside whole-stage codegen and needs no
shuffle, unlike ``randomSplit`` which sorts every column first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10000


def hash_bucket(key: Column, seed: int | str, buckets: int = BUCKETS) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (head % F.lit(buckets)).cast("int")


def split_side(bucket: Column, train_share: float, buckets: int = BUCKETS) -> Column:
    """``'train'`` when the bucket falls below ``train_share`` of the range."""
    cut = int(round(train_share * buckets))
    return F.when(bucket < F.lit(cut), F.lit("train")).otherwise(F.lit("test"))


def train_test_split(df, weights, seed: int, key: str | None = None) -> list:
    """Disjoint parts of ``df`` with approximately the given weights.

    With ``key`` a row's part follows from the hash bucket of its key, so
    parts repeat on any layout and copies of a row stay together; without
    it each row draws one seeded uniform number (repeatable for the same
    input and partitioning).  Either way it is a filter per part, with no
    sort and no shuffle.
    """
    total = float(sum(weights))
    if key is not None:
        draw = hash_bucket(F.col(key), seed).cast("double") / F.lit(float(BUCKETS))
    else:
        draw = F.rand(seed)
    # The draw is one column, evaluated once per row in every part's plan.
    staged = df.withColumn("_split_draw", draw)
    u = F.col("_split_draw")
    parts, low = [], 0.0
    for i, w in enumerate(weights):
        last = i == len(weights) - 1
        high = 1.0 if last else low + w / total
        cond = (u >= F.lit(low)) if last else (u >= F.lit(low)) & (u < F.lit(high))
        parts.append(staged.where(cond).drop("_split_draw"))
        low = high
    return parts
