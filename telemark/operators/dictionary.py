"""Category dictionaries: frequency ranks of column values.

The dictionary of a column lists its distinct non-null values, exactly as
stored (numbers as their decimal text), ranked by descending count with
ties broken by ascending string (binary UTF-8 order), from 0 -- the
ordering ``StringIndexer`` uses by default.

Counting is one aggregation with map-side partial counts over an exploded
(column, value) view: one scan for all columns, and a shuffle of at most
one row per distinct value and partition.

The counts are checkpointed once; each column then takes its own route:

* up to ``LOOKUP_ENTRIES`` values (the usual categorical column), the
  ranked values are held as a map literal, so indexing is a projection
  inside whole-stage codegen -- no join, no extra job;
* beyond that the values are ranked on the cluster
  (:func:`telemark.operators.ranking.position_within`) and joined: by
  broadcast while their measured size is at most ``BROADCAST_BYTES``, else
  by a shuffle join (AQE splits skewed values).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.operators.ranking import position_within, running_totals
from telemark.session import cut_lineage

# Values of a column up to which indexing is a map lookup in the projection.
LOOKUP_ENTRIES = 256
# Measured bytes of a column's dictionary up to which it is broadcast to a join.
BROADCAST_BYTES = 32 << 20
# Bytes that a dictionary row takes in a hash table besides its value.
ENTRY_BYTES = 64


def long_values(df: DataFrame, cols: Sequence[str], keep_nulls: bool = False,
                extra: Sequence[str | Column] = ()) -> DataFrame:
    """One row per (input row, column): ``col_name``, ``value`` as text.

    ``extra`` columns are carried along unchanged.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("col_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in cols])
    ).alias("_pair")
    carried = df.select(*extra).columns if extra else []
    out = df.select(*extra, pairs).select(*carried, "_pair.col_name", "_pair.value")
    if not keep_nulls:
        out = out.where(F.col("value").isNotNull())
    return out


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(col_name, value, n)`` over the non-null values of ``cols``; copies count."""
    return long_values(df, cols).groupBy("col_name", "value").agg(F.count(F.lit(1)).alias("n"))


def rank_counts(counts: DataFrame) -> DataFrame:
    """Add ``idx``: rank by descending ``n``, ties by ascending ``value``."""
    return position_within(counts, ["col_name"], [F.desc("n"), F.asc("value")], "idx")


def category_dictionary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(col_name, value, n, idx)`` for each column, ranked on the cluster."""
    return rank_counts(value_counts(df, cols)).select(
        "col_name", "value", F.col("n").cast("bigint").alias("n"), F.col("idx").cast("int").alias("idx")
    )


@dataclass
class Dictionary:
    """A fitted set of column dictionaries.

    ``table`` is ``(col_name, value, n, idx)``; ``sizes`` is the number of
    values per column and ``n_bytes`` what they take in memory; ``values``
    holds the values in rank order of the columns that are indexed by lookup.
    """

    table: DataFrame
    sizes: dict[str, int]
    n_bytes: dict[str, int] = field(default_factory=dict)
    values: dict[str, list[str]] = field(default_factory=dict)

    def size(self, col: str) -> int:
        return self.sizes.get(col, 0)

    def joinable(self, col: str, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
        """``value, idx`` of one column, marked for broadcast if its measured size allows it."""
        part = self.table.where(F.col("col_name") == F.lit(col)).select("value", "idx")
        return F.broadcast(part) if self.n_bytes.get(col, 0) <= broadcast_bytes else part


def fit_dictionary(df: DataFrame, cols: Sequence[str], lookup_entries: int = LOOKUP_ENTRIES) -> Dictionary:
    """Fit dictionaries for ``cols`` on the rows of ``df``, which is read once.

    Of a column with at most ``lookup_entries`` values these are fetched, of
    wider ones only their number and size.
    """
    counts = cut_lineage(value_counts(df, cols))
    entry = F.octet_length("value") + ENTRY_BYTES
    totals = counts.groupBy("col_name").agg(F.count(F.lit(1)).alias("k"), F.sum(entry).alias("n_bytes")).collect()
    sizes = dict.fromkeys(cols, 0) | {r["col_name"]: int(r["k"]) for r in totals}
    narrow = [c for c in cols if sizes[c] <= lookup_entries]
    few, many = counts.where(F.col("col_name").isin(narrow)), counts.where(~F.col("col_name").isin(narrow))
    values: dict[str, list[str]] = {c: [] for c in narrow}
    for r in sorted(few.collect() if narrow else [], key=lambda r: (-r["n"], r["value"])):
        values[r["col_name"]].append(r["value"])
    # A narrow column's values fit one task; the others may not.
    place = F.row_number().over(Window.partitionBy("col_name").orderBy(F.desc("n"), "value")) - 1
    table = few.select("col_name", "value", "n", place.alias("idx"))
    if len(narrow) < len(set(cols)):
        table = table.unionByName(cut_lineage(rank_counts(many).select("col_name", "value", "n", F.col("idx").cast("int").alias("idx"))))
    return Dictionary(table, sizes, {r["col_name"]: int(r["n_bytes"]) for r in totals}, values)


def group_by_label_rate(df: DataFrame, cols: Sequence[str], label: str, groups: int) -> Dictionary:
    """Deal each column's values into at most ``groups`` groups by how often ``label`` is 1.

    Values are ordered by the label's mean, ties by value, and cut where an
    equal share of the rows is reached, so a group holds neighbours in that
    order.  Of such an order a two-class tree needs only the cuts.  ``idx`` of
    the result is a value's group, and its sizes count groups.
    """
    counts = long_values(df, cols, extra=[label]).groupBy("col_name", "value").agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("rate"))
    placed = running_totals(counts, ["col_name"], ["rate", "value"], {"until": "n"})
    totals = placed.groupBy("col_name").agg(F.sum("n").alias("total"))
    group = F.floor((F.col("until") - F.col("n")) * groups / F.col("total")).cast("int")
    cut = placed.join(F.broadcast(totals), "col_name").select("col_name", "value", "n", group.alias("cut"))
    # Groups that a frequent value skipped are closed up; there are at most ``groups`` for each column.
    used = cut.select("col_name", "cut").distinct()
    used = used.withColumn("idx", F.row_number().over(Window.partitionBy("col_name").orderBy("cut")) - 1)
    table = cut_lineage(cut.join(F.broadcast(used), ["col_name", "cut"]).select("col_name", "value", "n", "idx"))
    entry = F.octet_length("value") + ENTRY_BYTES
    sizes = table.groupBy("col_name").agg((F.max("idx") + 1).alias("k"), F.sum(entry).alias("n_bytes")).collect()
    return Dictionary(table, {r["col_name"]: r["k"] for r in sizes}, {r["col_name"]: int(r["n_bytes"]) for r in sizes})


def lookup_index(value: Column, ranked_values: Sequence[str]) -> Column:
    """Rank of ``value`` (as text) in ``ranked_values`` as a double; NULL if absent."""
    if not ranked_values:
        return F.lit(None).cast("double")
    table = F.create_map(*[x for i, v in enumerate(ranked_values) for x in (F.lit(v), F.lit(float(i)))])
    return F.try_element_at(table, value.cast("string"))


def apply_dictionary(
    df: DataFrame,
    dictionary: Dictionary,
    cols: Sequence[str],
    suffix: str = "_idx",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Append ``<col><suffix>``: the dictionary index of each value as a double.

    NULL or a value missing from the dictionary gives NULL.  Rows keep their
    multiplicity.
    """
    out = df
    for c in cols:
        target = f"{c}{suffix}"
        if c in dictionary.values:
            out = out.withColumn(target, lookup_index(F.col(c), dictionary.values[c]))
            continue
        key = f"_dict_value_{c}"
        part = dictionary.joinable(c, broadcast_bytes).select(F.col("value").alias(key), F.col("idx").cast("double").alias(target))
        out = out.join(part, out[c].cast("string") == part[key], "left").drop(key)
    return out


def decode_index(df: DataFrame, index_col: str, dictionary: Dictionary, col: str, out: str) -> DataFrame:
    """Append ``out``: the value whose rank equals ``index_col``.

    NULL, or an index that is not a whole number with an entry, gives NULL.
    """
    idx = F.col(index_col)
    if col in dictionary.values:
        values = dictionary.values[col]
        if not values:
            return df.withColumn(out, F.lit(None).cast("string"))
        whole = (idx == F.floor(idx)) & (idx >= 0) & (idx < len(values))
        table = F.array(*[F.lit(v) for v in values])
        return df.withColumn(out, F.when(whole, F.element_at(table, (idx.cast("int") + 1))))
    key = f"_dict_idx_{col}"
    part = dictionary.joinable(col).select(F.col("idx").cast("double").alias(key), F.col("value").alias(out))
    return df.join(part, idx == part[key], "left").drop(key)


def ranked_values(dictionary: Dictionary, col: str, limit: int | None = None) -> list[str]:
    """Values of one column in rank order (the first ``limit`` ones), on the driver."""
    if col in dictionary.values:
        vals = dictionary.values[col]
        return vals if limit is None else vals[:limit]
    rows = dictionary.table.where(F.col("col_name") == col)
    if limit is not None:
        rows = rows.where(F.col("idx") < limit)
    return [r["value"] for r in rows.orderBy("idx").select("value").collect()]
