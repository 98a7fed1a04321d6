"""Whitening of embeddings: new axes without correlation, each of variance 1.

The distinct vectors are centred and become the rows of a block matrix.  Its
transpose times itself is the scatter matrix, small enough to decompose on the
driver (one number per pair of dimensions).  A second product, with the
whitening matrix, gives every row its coordinates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorcast.sources.storage import checkpoint_root

BLOCK_ROWS = 1024
SMALLEST = 1e-12  # variance, as a share of the largest, below which an axis counts as constant


@dataclass
class Whitening:
    rows: int  # distinct vectors
    sums: list[int | float]  # of each dimension over them
    variances: np.ndarray  # along the new axes, falling
    axes: np.ndarray  # a unit vector in each column
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The share of the total variance along each axis."""
        return self.variances / self.total_variance if self.total_variance else self.variances

    @property
    def matrix(self) -> np.ndarray:
        return self.axes / np.sqrt(self.variances)


def finite_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``(key, vector)`` without vectors that are null, empty, or hold null or non-finite entries."""
    v = F.col(vector)
    number = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf"))
    return rows.select(key, vector).where(v.isNotNull() & (F.size(v) > 0) & F.forall(v, number))


def _centred(vector: Column, model_sums: list, rows: int) -> Column:
    means = F.array(*(F.lit(float(s / rows)) for s in model_sums))
    return F.zip_with(vector, means, lambda x, m: x.cast("double") - m)


def _block_matrix(rows: DataFrame, count: int, vector: Column, width: int) -> BlockMatrix:
    """``count`` rows with a distinct ``_index`` from 0 as blocks; each block holds all columns."""
    indexed = rows.select(F.col("_index"), array_to_vector(vector).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"), count, width).toBlockMatrix(BLOCK_ROWS, width)


def _indexed(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpointed rows with ``_index`` counting them from 0, and their number.

    The id that Spark gives a row is its partition's number, shifted, plus its
    place there; counting the rows of each partition removes the gaps.
    """
    checkpoint_root(rows.sparkSession)
    fixed = rows.checkpoint().withColumn("_id", F.monotonically_increasing_id())
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    before, offsets = 0, {}
    for number, count in fixed.groupBy(part).count().orderBy(part).collect():  # one row for each partition
        offsets[number] = before
        before += count
    starts = F.create_map(*(F.lit(x) for pair in offsets.items() for x in pair)) if offsets else F.lit(None)
    return fixed.withColumn("_index", (starts[part] + place).cast("long") if offsets else F.lit(0).cast("long")).drop("_id"), before


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix.

    Groups of row blocks are multiplied apart and their small products summed, so
    no task reads all rows.  Python's ``multiply`` lacks the argument for that.
    """
    flipped = matrix.transpose()._java_matrix_wrapper
    groups = max(1, -(-matrix.numRows() // (64 * BLOCK_ROWS)))
    product = flipped.call("multiply", matrix._java_matrix_wrapper._java_model, groups)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def fit_whitening(rows: DataFrame, vector: str = "embedding", components: int = 16) -> tuple[Whitening | None, DataFrame]:
    """Fit on each distinct vector once, all of one length and finite.

    Returns the model, with at most ``components`` axes, and the distinct
    vectors with their ``_index``.  Axes of no variance are left out.  Without
    rows there is no model.  Sums are exact where the entries are integers.
    """
    distinct, count = _indexed(rows.select(vector).distinct())
    if not count:
        return None, distinct
    width = distinct.select(F.size(vector)).first()[0]
    kind = "decimal(38,0)" if distinct.schema[vector].dataType.elementType.typeName() in ("long", "integer") else "double"
    sums = distinct.agg(*(F.sum(F.col(vector)[k].cast(kind)) for k in range(width))).first()
    sums = [float(s) if kind == "double" else int(s) for s in sums]
    covariance = _scatter(_block_matrix(distinct, count, _centred(F.col(vector), sums, count), width)) / count
    variances, axes = np.linalg.eigh(covariance)
    order = [k for k in np.argsort(-variances, kind="stable") if variances[k] > SMALLEST * max(variances.max(), 0)][:components]
    return Whitening(count, sums, variances[order], axes[:, order], float(np.trace(covariance))), distinct


def project(indexed: DataFrame, count: int, vector: str, model: Whitening) -> BlockMatrix:
    """The whitened coordinates of ``count`` rows with an ``_index``, as a block matrix with the same row numbers."""
    width, axes = model.axes.shape
    whitener = indexed.sparkSession.sparkContext.parallelize([((0, 0), Matrices.dense(width, axes, model.matrix.ravel(order="F").tolist()))])
    return _block_matrix(indexed, count, _centred(F.col(vector), model.sums, model.rows), width).multiply(BlockMatrix(whitener, width, axes, width, axes))


def identity_error(distinct: DataFrame, vector: str, model: Whitening) -> float:
    """The largest entry, in absolute value, of the whitened vectors' covariance minus the identity."""
    whitened = project(distinct, model.rows, vector, model)
    return float(np.abs(_scatter(whitened) / model.rows - np.eye(len(model.variances))).max())


def whitened_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16) -> tuple[DataFrame, Whitening | None, float | None]:
    """Whitened coordinates ``(key, vector, whitened array<double>)`` of all usable rows, the model and its identity error.

    Null, empty and non-finite vectors are left out, and so are vectors of
    another length than the commonest one (the longest, if several are).  Rows
    that repeat a key or a vector each get a result.  Without usable rows, or
    where all vectors are equal, the result is empty.
    """
    usable = finite_vectors(rows, key, vector)
    lengths = usable.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    usable, count = _indexed(usable.where(F.size(vector) == (lengths.n if lengths else 0)))
    model, distinct = fit_whitening(usable, vector, components)
    if model is None or not len(model.variances):
        return usable.select(key, vector, F.array().cast("array<double>").alias("whitened")).limit(0), model, None
    found = project(usable, count, vector, model).toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    whitened = usable.sparkSession.createDataFrame(found, "_index long, whitened array<double>")
    return usable.join(whitened, "_index").select(key, vector, "whitened"), model, identity_error(distinct, vector, model)
