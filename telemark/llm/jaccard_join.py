"""Near-duplicate classes by an exact join on the Jaccard similarity of word shingles.

Documents are linked when their sets of five-word shingles are 80 % alike.
Sets that share too few of their smallest shingles with others can have no
partner and are left out first.  All shingles of the others are dealt into
segments by hash.  Two sets that are alike differ in few elements, so some
segments hold equal subsets, or in small sets subsets that are one element
apart; the documents that share a subset are compared exactly.  No step loses
a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemark.llm.components import components
from telemark.llm.words import chunks, mix, run_keys, split_words, within
from telemark.session import cut_lineage

SHINGLE = 5
#: Links need ``100 * shared >= PERCENT * all``.
PERCENT = 80
#: Lists of documents up to this length are sent to all executors (16 bytes a row); longer ones are joined by a shuffle.
BROADCAST_ROWS = 500_000
#: Upper set sizes of the levels; the larger of two sets decides the level they meet on.
LEVELS = np.unique((8 * 1.5 ** np.arange(60)).astype(np.int64))
#: Levels up to this size match subsets that are one element apart, the others equal subsets.
ONE_APART = 12
#: Documents of a candidate group that are compared in one task with as many others.
BLOCK = 1000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle keys of every text, ascending, and where each text's begin.

    Words are lower-cased (A-Z); a text under five words is one shingle, one
    without words has none.
    """
    words = split_words(texts, lower=True)
    count = np.diff(words.first)
    inner = within(words.first, SHINGLE)
    key = [run_keys(words.key, SHINGLE)[inner]] if len(inner) else []
    doc = [np.repeat(np.arange(len(count)), np.maximum(count - SHINGLE + 1, 0))]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(count == n)
        if len(short):
            key.append(mix(run_keys(words.key, n)[words.first[short]] + np.uint64(n)))
            doc.append(short)
    key, doc = np.concatenate(key) if key else np.zeros(0, np.uint64), np.concatenate(doc)
    order = np.lexsort([key, doc])
    key, doc = key[order], doc[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
    key, doc = key[new], doc[new]
    return key, np.searchsorted(doc, np.arange(len(count) + 1))


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))


def shared_at_least(size: np.ndarray) -> np.ndarray:
    """Shingles that a set of ``size`` shares with any partner, at least; the smallest partner has as many."""
    return -(-size * PERCENT // 100)


def prefixes(size: np.ndarray) -> np.ndarray:
    """How many of its smallest shingles tell whether a set of ``size`` can have a partner.

    Linked sets share at least ``shared_at_least`` shingles.  With a prefix
    that leaves out ``visible`` fewer than those, the smallest ``visible``
    shared ones lie in the prefixes of both.
    """
    return np.minimum(size, size - shared_at_least(size) + visible(size))


def visible(size: np.ndarray) -> np.ndarray:
    """Shared shingles that the prefixes of a set of ``size`` and of any larger partner show."""
    return np.maximum(size // 10, 1)


def _identities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            key, first = shingle_sets(part.column("text"))
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(key, dtype=np.uint64)])
            other = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(key), dtype=np.uint64)])
            sums = [pa.array((t[first[1:]] - t[first[:-1]]).view(np.int64)) for t in (total, other)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(first)), *sums], ["doc_id", "n", "sum", "sum2"])


def _smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            key, first = shingle_sets(part.column("text"))
            kept = prefixes(np.diff(first))
            begin = np.cumsum(kept) - kept
            chosen = key[np.arange(kept.sum()) + np.repeat(first[:-1] - begin, kept)]
            ids = part.column(0).take(pa.array(np.repeat(np.arange(len(part)), kept)))
            yield pa.RecordBatch.from_arrays([ids.cast(pa.int64()), pa.array(chosen.view(np.int64))], ["rep", "shingle"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch):
            yield pa.RecordBatch.from_arrays([part.column("rep"), part.column("copies"), _lists(*shingle_sets(part.column("text")))], ["rep", "copies", "shingles"])


def differing(size: int) -> int:
    """Elements in which two linked sets of at most ``size`` elements can differ."""
    return 2 * size * (100 - PERCENT) // (100 + PERCENT)


def signatures(key: np.ndarray, level: int) -> tuple[np.ndarray, int]:
    """Keys of a set's segment subsets on a level, and how many of them can be spared.

    With more segments than elements that can differ, linked sets agree on one
    more segment than the number spared, so they still meet when both spare
    the segments that most documents share.
    """
    most = differing(int(LEVELS[level]))
    apart = LEVELS[level] <= ONE_APART
    spared = 0 if apart else 1 + (most + 1) // 3
    segments = most // 2 + 1 if apart else most + 1 + spared
    spread = mix(key ^ np.uint64(level + 1))
    segment = (spread % np.uint64(segments)).astype(np.int64)
    subset = np.zeros(segments, np.uint64)
    np.add.at(subset, segment, spread)
    own = mix(np.arange(segments).astype(np.uint64) + np.uint64(level << 40))
    found = mix(subset ^ own)
    if apart:
        found = np.unique(np.concatenate([found, mix((subset[segment] - spread) ^ own[segment])]))
    return found, spared


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reps, sets = batch.column("rep").to_numpy(), batch.column("shingles")
        first, values = sets.offsets.to_numpy(), sets.values.to_numpy().view(np.uint64)
        rows: list[tuple[np.ndarray, int, int, int]] = []
        for rep, s, e in zip(reps.tolist(), first[:-1].tolist(), first[1:].tolist()):
            for level in {int(np.searchsorted(LEVELS, n)) for n in (e - s, (e - s) * 100 // PERCENT)}:
                found, spared = signatures(values[s:e], level)
                rows.append((found, rep, level, spared))
            if len(rows) > 2000 or e == first[-1]:
                count = [len(r[0]) for r in rows]
                columns = [np.repeat(np.array([r[k] for r in rows], np.int64), count) for k in (1, 2, 3)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([r[0] for r in rows]).view(np.int64)), *map(pa.array, columns)], ["signature", "rep", "level", "spared"])
                rows = []


def _links(key: tuple, group: pa.Table) -> pa.Table:
    """Exact links of one pair of blocks: for each document its links and the smallest id it reaches."""
    low, high = key[1].as_py(), key[2].as_py()
    order = np.argsort(group["rep"].to_numpy(), kind="stable")
    group = group.take(pa.array(order)).combine_chunks()
    reps, copies, block = (group[c].to_numpy() for c in ("rep", "copies", "block"))
    sets = group["shingles"].combine_chunks()
    value = sets.flatten().to_numpy()
    size = np.diff(sets.offsets.to_numpy())
    first = np.concatenate([[0], np.cumsum(size)])
    owner = np.repeat(np.arange(len(reps)), size)
    sort = np.argsort(value, kind="stable")
    ordered, owners = value[sort], owner[sort]
    begin, end = np.searchsorted(ordered, value, "left"), np.searchsorted(ordered, value, "right")
    root, links = np.arange(len(reps)), np.zeros(len(reps), np.int64)
    for i in np.flatnonzero(block == low):
        s, e = begin[first[i] : first[i + 1]], end[first[i] : first[i + 1]]
        count = e - s
        met = owners[np.arange(count.sum()) + np.repeat(s - np.cumsum(count) + count, count)]
        shared = np.bincount(met, minlength=len(reps))
        alike = (100 * shared >= PERCENT * (size + size[i] - shared)) & (block == high)
        alike[i] = False
        found = np.flatnonzero(alike)
        if len(found):
            links[i] += copies[found].sum()
            if low != high:
                links[found] += copies[i]
            joined = np.unique(root[np.append(found, i)])
            root[np.isin(root, joined)] = joined[0]
    return pa.table({"rep": reps, "root": reps[root], "links": links})


def _listed(ids: DataFrame) -> DataFrame:
    """``ids`` for a join with whole texts: sent to the texts where they are few."""
    ids = cut_lineage(ids)
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the own one
    included, and ``n_links`` the number of documents linked directly.  Null
    and empty texts have no shingles and no links.  Rows with a null ``doc_id``
    take no part and get a null component.  Repeated rows count as copies; an
    id is expected to name one text.  An empty table gives no rows, further
    columns are left out.
    """
    id_type = dict(documents.dtypes)["doc_id"]
    docs = documents.select("doc_id", "text")
    identity = ["n", "sum", "sum2"]
    sizes = cut_lineage(docs.mapInArrow(_identities, f"doc_id {id_type}, n long, sum long, sum2 long"))
    named = sizes.where("n > 0 and doc_id is not null")
    classes = cut_lineage(named.groupBy(*identity).agg(F.min("doc_id").cast("long").alias("rep"), F.count("*").alias("copies")))

    # One text of each set goes on; of those, the ones whose smallest shingles occur in others.
    copies = named.join(classes.where("copies > 1"), identity).where("doc_id != rep").select("doc_id")
    smallest = docs.where("doc_id is not null").join(_listed(copies), "doc_id", "left_anti").mapInArrow(_smallest, "rep long, shingle long")
    common = smallest.groupBy("shingle").count().where("count > 1").select("shingle")
    met = smallest.join(common, "shingle").groupBy("rep").agg(F.count("*").alias("met"))
    partner = F.ceil(F.col("n") * PERCENT / 100)
    chosen = met.join(classes, "rep").where(F.col("met") >= F.greatest(F.lit(1), F.floor(partner / 10))).select("rep", "copies")
    texts = docs.join(_listed(chosen), F.col("doc_id") == F.col("rep")).select("rep", "copies", "text")
    sets = cut_lineage(texts.mapInArrow(_sets, "rep long, copies long, shingles array<long>").dropDuplicates(["rep"]))

    signed = sets.select("rep", "shingles").mapInArrow(_signed, "signature long, rep long, level long, spared long")
    shared = signed.groupBy("signature").agg(F.count("*").alias("cost")).where("cost > 1")
    order = Window.partitionBy("rep", "level").orderBy(F.desc("cost"), "signature")
    kept = cut_lineage(signed.join(shared, "signature").withColumn("place", F.row_number().over(order)).where("place > spared").select("signature", "rep"))
    least = kept.groupBy("signature").agg(F.min("rep").alias("least"))
    groups = components(kept.join(least, "signature").select(F.col("least").alias("a"), F.col("rep").alias("b")))

    # Each group is dealt into blocks; every pair of blocks is compared in a task of its own.
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = groups.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks"))).withColumnRenamed("node", "rep")
    pairs = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    members = pairs.join(sets, "rep").select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "rep", "block", "copies", "shingles")
    linked = cut_lineage(members.groupBy("component", "low", "high").applyInArrow(_links, "rep long, root long, links long"))

    final = components(linked.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    links = linked.groupBy("rep").agg(F.sum("links").alias("links"))
    found = classes.join(final, classes["rep"] == final["node"], "left").join(links, "rep", "left")
    found = found.select(*identity, F.coalesce("component", "rep").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    result = sizes.join(found, identity, "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return result.select("doc_id", F.col("n").alias("n_shingles"), own.cast(id_type).alias("component_id"), F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).alias("n_links"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, to keep one of each."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
