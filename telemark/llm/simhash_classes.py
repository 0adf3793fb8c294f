"""Near-duplicate classes by SimHash fingerprints, found with BK-trees.

A document's fingerprint holds, for each of 64 bits, the majority among the
hashes of its three-word shingles.  Fingerprints link when at most two bits
differ.  Such a pair agrees on at least six of its eight bytes, so fingerprints
are dealt into shards that agree on six bytes: one shard for every choice of
them.  A shard can hold no more than 65,536 fingerprints, whatever the corpus.
Each shard is a BK-tree, whose children are keyed by their Hamming distance to
the parent, and a search follows only the edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.llm.components import components
from telemark.llm.words import chunks, split_words, within
from telemark.session import cut_lineage

SHINGLE = 3
SEED = 42
#: Most differing bits of linked fingerprints.
RADIUS = 2
#: Pairs of a fingerprint and a tree node that a search holds at once, at most.
FRONTIER = 4_000_000
#: Edge keys of a tree node: one for each distance.
_EDGES = 65
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The 64-bit fingerprint of every text; zero without words."""
    words = split_words(texts, keys=False)
    count = np.diff(words.first)
    # The words joined by one space: their bytes, and one byte after each but a text's last.
    data, kept = _LOWER[words.data], np.zeros(len(words.data) + 1, np.int64)
    kept[words.start] += 1
    kept[words.end] -= 1
    kept = np.cumsum(kept)[:-1].astype(bool)
    followed = np.ones(len(words.end), bool)
    followed[words.first[1:][count > 0] - 1] = False
    gaps = words.end[followed]
    data[gaps], kept[gaps] = 32, True
    place = np.concatenate([[0], np.cumsum(kept)])
    joined = data[kept].tobytes()

    size = np.minimum(count, SHINGLE)
    begin = np.concatenate([within(words.first, SHINGLE), words.first[:-1][(count > 0) & (count < SHINGLE)]])
    owner = np.searchsorted(words.first, begin, "right") - 1
    order = np.argsort(owner, kind="stable")
    begin, owner = begin[order], owner[order]
    start, end = place[words.start[begin]].tolist(), place[words.end[begin + size[owner] - 1]].tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], SEED) for s, e in zip(start, end)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)

    out = np.zeros((len(count), 8), np.uint8)
    filled = np.flatnonzero(count)
    first = np.searchsorted(owner, filled)
    for doc, s, e in zip(filled.tolist(), first.tolist(), np.append(first[1:], len(owner)).tolist()):
        out[doc] = np.packbits(2 * np.count_nonzero(bits[s:e], axis=0) > e - s)
    return out.view(">u8").ravel().astype(np.uint64)


def _fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(fingerprints(part.column("text")).view(np.int64))], ["doc_id", "fingerprint"])


class BKForest:
    """BK-trees over shards of distinct fingerprints, one tree for each.

    A tree's root is the first fingerprint of its shard.  Edges are held
    sorted by parent and distance, so that those within a range of distances
    lie side by side.
    """

    def __init__(self, values: np.ndarray, first: np.ndarray):
        self.values = values
        self.root = np.repeat(first[:-1], np.diff(first))
        node, parent = np.arange(len(values)), self.root
        below = node != parent
        node, parent = node[below], parent[below]
        keys, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(node):
            # The first fingerprint at each distance becomes the child there; the others go down to it.
            key, chosen, edge = np.unique(parent * _EDGES + np.bitwise_count(values[node] ^ values[parent]), return_index=True, return_inverse=True)
            child = node[chosen]
            keys.append(key)
            children.append(child)
            parent = child[edge]
            below = node != parent
            node, parent = node[below], parent[below]
        key = np.concatenate(keys)
        order = np.argsort(key)
        self.edge, self.child = key[order], np.concatenate(children)[order]

    def near(self, query: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs ``(query, other)`` of places in one shard whose fingerprints differ in at most ``radius`` bits."""
        node = self.root[query]
        queries, others = [], []
        while len(query):
            distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            close = distance <= radius
            queries.append(query[close])
            others.append(node[close])
            low = np.searchsorted(self.edge, node * _EDGES + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edge, node * _EDGES + np.minimum(distance + radius, _EDGES - 1), "right")
            count = high - low
            query = np.repeat(query, count)
            node = self.child[np.arange(len(query)) + np.repeat(low - np.cumsum(count) + count, count)]
        return np.concatenate(queries), np.concatenate(others)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each shard, every fingerprint searched in its shard's tree."""
    for batch in batches:
        shards = batch.column("members")
        first, values = shards.offsets.to_numpy().astype(np.int64), shards.values.to_numpy().view(np.uint64)
        values, first = values[first[0] : first[-1]], first - first[0]
        forest = BKForest(values, first)
        size = np.cumsum(np.repeat(np.diff(first), np.diff(first)))
        at = 0
        while at < len(values):
            until = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + FRONTIER, "right")))
            query, other = forest.near(np.arange(at, until), RADIUS)
            once = query > other
            yield pa.RecordBatch.from_arrays([pa.array(values[side[once]].view(np.int64)) for side in (query, other)], ["a", "b"])
            at = until


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """``a, b``: the pairs of distinct ``fingerprint`` values that link; some come several times."""
    shards = []
    for number, free in enumerate(combinations(range(8), RADIUS)):
        mask = np.uint64(2**64 - 1 - sum(0xFF << (8 * byte) for byte in free)).view(np.int64)
        shards.append(F.struct(F.lit(number).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(int(mask))).alias("agreed")))
    # A fixed number of partitions: fingerprints are small, but each gets many rows here.
    spread = distinct.repartition(int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    dealt = spread.select("fingerprint", F.explode(F.array(*shards)).alias("shard"))
    members = dealt.groupBy("shard").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1).select("members")
    return members.mapInArrow(_linked, "a long, b long")


def fingerprint_classes(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the own one
    included; ``fingerprint`` has 16 hexadecimal digits.  Null and empty texts
    have the fingerprint zero, which links like any other.  Rows with a null
    ``doc_id`` take no part and get a null component.  Repeated rows count as
    copies.  An empty table gives no rows, further columns are left out.
    """
    id_type = dict(documents.dtypes)["doc_id"]
    marked = cut_lineage(documents.select("doc_id", "text").mapInArrow(_fingerprinted, f"doc_id {id_type}, fingerprint long"))
    distinct = cut_lineage(marked.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    reached = components(fingerprint_links(distinct)).withColumnRenamed("node", "fingerprint")
    classes = distinct.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    found = marked.join(classes.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint", "left")
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def simhash_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate class of every document."""
    return fingerprint_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
