"""Column-level building blocks: labels, repeatable split buckets, dates."""

from telemark.functions.labels import contains_label, equals_label
from telemark.functions.split import hash_bucket, split_side
from telemark.functions.dates import utc_date, utc_month_start

__all__ = [
    "contains_label", "equals_label", "hash_bucket", "split_side",
    "utc_date", "utc_month_start",
]
