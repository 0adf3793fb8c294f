"""Approximate nearest neighbours by cosine, through cross-polytope hashing.

A pseudo-random rotation, made of sign flips and fast Hadamard transforms,
sends each unit vector near one of the signed axes; that axis is its bucket.
A query looks into the buckets of its nearest axes in several such tables,
and the vectors found there are ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemark.session import cut_lineage

TABLES = 6
PROBES = 16
#: Vectors that one bucket holds on average before it is dealt to several tasks.
BLOCK_ROWS = 20_000


def _rotated(x: np.ndarray, table: int) -> np.ndarray:
    """Rows of ``x`` rotated for one table: three rounds of sign flips and a Hadamard transform."""
    size = 1 << max(0, x.shape[1] - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        x = x * flip
        step = 1
        while step < size:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), size)
            step *= 2
        x /= np.sqrt(size)
    return x


def nearest_axes(x: np.ndarray, table: int, n: int) -> np.ndarray:
    """The ``n`` signed axes nearest to each rotated row of ``x``, nearest first."""
    r = _rotated(x, table)
    both = np.concatenate([r, -r], 1)
    return np.argsort(-both, 1, kind="stable")[:, :n]


def _hashed(probes: int, blocks: int, every_block: bool):
    """Arrow function that gives each vector a row for every table and probed axis."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), batch.column(1)
            sizes = np.diff(vectors.offsets.to_numpy())
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                x = vectors.take(pa.array(at)).flatten().to_numpy().astype(float).reshape(len(at), size)
                for table in range(TABLES):
                    axes = nearest_axes(x, table, probes)
                    for axis in axes.T:
                        slot = (int(size) * TABLES + table) * (1 << 20) + axis
                        for block in range(blocks) if every_block else [ids[at] % blocks]:
                            yield pa.RecordBatch.from_arrays([pa.array(slot * blocks + block), pa.array(ids[at]), vectors.take(pa.array(at))], ["slot", "id", "vector"])

    return run


def _ranked(k: int):
    """Arrow function that ranks one bucket's vectors for the queries that look into it."""

    def run(queries: pa.Table, found: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if len(queries) and len(found):
            matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().astype(float).reshape(len(t), -1)
            ids, x = found["id"].to_numpy(), matrix(found)
            length = np.sqrt((x * x).sum(1))
            for q_id, q in zip(queries["id"].to_numpy(), matrix(queries)):
                near = (x @ q) / length
                near[ids == q_id] = -np.inf
                if len(near) > k:  # rounding may part equal vectors here, so nearly equal ones stay
                    kept = np.flatnonzero(near >= np.partition(near, -k)[-k] - 1e-9 * np.sqrt(q @ q))
                else:
                    kept = np.arange(len(near))
                kept = kept[ids[kept] != q_id]
                score = (x[kept] * q).sum(1) / (length[kept] * np.sqrt((q * q).sum()))
                best = np.lexsort([ids[kept], -score])[:k]
                for column, values in zip(out, (np.full(len(best), q_id), ids[kept][best], score[best])):
                    column.append(values)
        joined = [np.concatenate(c) if c else [] for c in out]
        return pa.table({"query_id": pa.array(joined[0], pa.int64()), "vec_id": pa.array(joined[1], pa.int64()), "score": pa.array(joined[2], pa.float64())})

    return run


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found per query.

    Both tables have ``vec_id`` and ``embedding``; a query never finds its own
    id.  Equal scores are ranked by the smaller ``vec_id``.  Vectors that are
    null, zero or hold null or non-finite components take no part, nor do rows
    with a null id; vectors of other lengths than the query's aren't compared.
    Of equal vectors only the ``k + 1`` smallest ids are indexed, as no query
    can list more of them; rows that are repeated count once.  A query for
    which the buckets hold fewer than ``k`` vectors is compared with all of
    them, so it gets ``k`` rows wherever the table has as many.
    """
    rows = lambda t: t.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<float>").alias("vector"))
    known = rows(vectors).distinct()
    same = Window.partitionBy("vector").orderBy("id")
    index = known.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    blocks = 1 + vectors.count() // (128 * BLOCK_ROWS)
    schema = "slot long, id long, vector array<float>"
    stored = index.mapInArrow(_hashed(1, blocks, False), schema)
    asked = rows(queries).distinct().mapInArrow(_hashed(PROBES, blocks, True), schema)
    result = "query_id long, vec_id long, score double"
    found = cut_lineage(asked.groupBy("slot").cogroup(stored.groupBy("slot")).applyInArrow(_ranked(k), result).distinct())
    few = rows(queries).distinct().join(found.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= k).select("id"), "id", "left_anti")
    parts = 1 + vectors.count() // BLOCK_ROWS
    lengths = F.size("vector") * F.lit(1 << 32)
    everywhere = few.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda b: b + lengths)).alias("slot"), "id", "vector")
    dealt = index.select((F.pmod("id", F.lit(parts)) + lengths).alias("slot"), "id", "vector")
    found = found.unionAll(everywhere.groupBy("slot").cogroup(dealt.groupBy("slot")).applyInArrow(_ranked(k), result))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every fiftieth one, to audit an embedding model."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
