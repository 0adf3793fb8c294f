"""Whitening of embeddings with distributed block matrices.

Vectors are scaled to whole numbers, centred and laid into the blocks of an
MLlib ``BlockMatrix``.  The transposed matrix times itself gives the scatter;
its eigenvectors are found on the driver, where it has one row for each
dimension, and a second block product projects every row on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.session import cut_lineage

#: A component ``c`` becomes ``floor(SCALE * c) + SHIFT``.
SCALE, SHIFT = 1024, 100_000
#: Directions that each vector is projected on.
COMPONENTS = 8
#: Rows of a block; with d dimensions it takes ``8 * d * BLOCK_ROWS`` bytes.
BLOCK_ROWS = 4096
#: An eigenvalue below this share of the largest is rounding noise.
NO_VARIANCE = 1e-12


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, x`` of the usable vectors, with ``x`` in whole numbers.

    Null and empty vectors and those with null or non-finite entries are left
    out.  All others need one length; if they differ, those of the most common
    one stay (of several, the longest).
    """
    entry = F.col("embedding").cast("array<double>")
    usable = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(entry, lambda c: F.floor(c * SCALE) + SHIFT)
    scaled = cut_lineage(vectors.where(usable & (F.size("embedding") > 0)).select("vec_id", whole.alias("x")))
    lengths = scaled.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).take(2)
    return scaled if len(lengths) < 2 else scaled.where(F.size("x") == lengths[0]["d"])


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of vectors and their sum for each batch, exactly."""
    for batch in batches:
        if batch.num_rows:
            total = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1).sum(0)
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([total])], ["n", "total"])


def column_sums(scaled: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the sum of each dimension."""
    partial = scaled.select("x").mapInArrow(_partial_sums, "n long, total array<long>")
    rows = partial.select("n", F.posexplode("total").alias("d", "s")).groupBy("d").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).orderBy("d").collect()
    return (rows[0]["n"], [r["s"] for r in rows]) if rows else (0, [])


def numbered(df: DataFrame) -> DataFrame:
    """``df`` with a column ``row`` that counts its rows from 0 without gaps.

    Rows keep the partitions they are in; only the partitions' sizes are
    brought together.
    """
    marked = cut_lineage(df.withColumn("_part", F.spark_partition_id()).withColumn("_place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)))
    sizes = sorted((r["_part"], r["count"]) for r in marked.groupBy("_part").count().collect())
    before = np.concatenate([[0], np.cumsum([n for _, n in sizes])])
    first = df.sparkSession.createDataFrame([(p, int(b)) for (p, _), b in zip(sizes, before)], "_part int, _first long")
    return marked.join(F.broadcast(first), "_part").withColumn("row", F.col("_first") + F.col("_place")).drop("_part", "_place", "_first")


def block_product(left: BlockMatrix, right: BlockMatrix, splits: int) -> BlockMatrix:
    """``left`` times ``right``, with the inner dimension spread over ``splits`` tasks.

    PySpark's own ``multiply`` brings all blocks that add up to one block of
    the product into one task, here the whole table; the JVM method it wraps
    takes the number of splits.
    """
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def principal_axes(scatter: np.ndarray, n: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of the covariance and their unit eigenvectors as columns."""
    values, axes = np.linalg.eigh((scatter + scatter.T) / (2 * n))
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    varied = values > NO_VARIANCE * max(values[0], 0)
    return values[varied], axes[:, varied]


def whiten(vectors: DataFrame, k: int = COMPONENTS) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each usable vector and component.

    ``whitened`` is the vector's coordinate on the component in units of its
    standard deviation, ``explained`` the component's share of the variance.
    ``deviation`` is the exact squared distance from the mean, times ``n``
    squared; null beyond 64 bits.  ``identity_error`` tells how far the
    covariance of all ``whitened`` values is from the identity.

    A direction without variance has no whitened value and is left out, so
    equal vectors alone give no rows, nor does an empty table.  Repeated rows
    and null ids are vectors of their own; further columns are left out.
    """
    spark = vectors.sparkSession
    id_type = dict(vectors.dtypes)["vec_id"]
    schema = f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    scaled = scaled_vectors(vectors)
    n, sums = column_sums(scaled)
    if not n:
        return spark.createDataFrame([], schema)
    rows = cut_lineage(numbered(scaled))
    total = F.array(*[F.lit(s) for s in sums])
    centred = array_to_vector(F.zip_with("x", total, lambda x, s: x - s / F.lit(float(n))))
    indexed = MLUtils.convertVectorColumnsFromML(rows.select(F.col("row").alias("index"), centred.alias("vector")), "vector")
    d, splits = len(sums), -(-n // BLOCK_ROWS)
    matrix = IndexedRowMatrix(indexed, n, d).toBlockMatrix(BLOCK_ROWS, d).persist(StorageLevel.MEMORY_AND_DISK)
    scatter = block_product(matrix.transpose(), matrix, splits).toLocalMatrix().toArray()
    values, axes = principal_axes(scatter, n, k)
    if not len(values):
        return spark.createDataFrame([], schema)

    scale = axes / np.sqrt(values)
    whitener = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(d, len(values), scale.ravel("F").tolist()))], 1), d, len(values))
    projected = block_product(matrix, whitener, 1).toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    whitened = cut_lineage(spark.createDataFrame(projected, "row long, whitened array<double>"))

    own = [F.col("whitened")[i] for i in range(len(values))]
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    covariance = whitened.agg(*[F.covar_pop(own[i], own[j]).alias(f"c{i}_{j}") for i, j in pairs]).head()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariance, pairs))

    distance = F.aggregate(F.zip_with("x", total, lambda x, s: x * n - s), F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b.cast("decimal(19,0)") * b.cast("decimal(19,0)")).cast("decimal(38,0)"))
    explained = F.array(*[F.lit(float(v)) for v in values / (np.trace(scatter) / n)])
    found = rows.select("row", "vec_id", distance.try_cast("long").alias("deviation")).join(whitened, "row")
    found = found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return found.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their eight strongest components."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
