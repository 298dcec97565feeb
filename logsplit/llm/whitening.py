"""Whiten embeddings: uncorrelated components of variance one, by falling share of the variance.

The vectors become a distributed ``BlockMatrix`` of centred rows. Its product with its own
transpose is the scatter matrix, as small as the square of the dimension, which the driver
takes apart into eigenvectors. A second product with the whitening matrix projects the rows.

The fit counts each distinct vector once, so that copies of a vector don't pull the axes.
Every usable row is projected, copies included. Rows whose vector is null, empty, or holds
a null, NaN or infinite entry are left out, and so are those of another length than most.
Components without variance are left out; when all vectors are equal, none is left.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsplit.llm.rows import new_folder, written

#: Numbers in one block of rows, and blocks that one task multiplies.
BLOCK_VALUES, BLOCKS_A_TASK = 1 << 18, 4
#: Smallest variance of a component, as a share of the largest.
LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class Fit:
    """What the distinct vectors gave."""

    count: int
    #: Per dimension; exact where the vectors hold integers.
    sums: list
    #: Of the components that are kept, and the share of the whole variance in each.
    variances: np.ndarray
    explained: np.ndarray
    #: Largest entry of the whitened vectors' covariance less the identity matrix.
    identity_error: float


def is_finite(vector: Column) -> Column:
    """True for vectors with at least one entry, all of them finite numbers."""
    limit = F.lit(float("inf"))
    # NaN counts as larger than infinity.
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < limit)), F.lit(False))


def whiten(frame: DataFrame, column: str, keep: list[str], components: int = 16) -> tuple[DataFrame, Fit | None]:
    """The ``keep`` columns and ``whitened``, an array of up to ``components`` numbers, for each usable row.

    Without usable rows the fit is None and the result has no rows.
    """
    spark = frame.sparkSession
    folder = new_folder(spark, "whitening")
    usable = frame.where(is_finite(F.col(column)))
    sizes = usable.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head()
    rows = usable.select(F.struct(*keep).alias("kept"), F.col(column).alias("vector"))
    if sizes is None:
        return rows.select("kept.*", F.array().cast("array<double>").alias("whitened")), None
    size = sizes["size"]
    rows = rows.where(F.size("vector") == size)
    distinct, count = _numbered(rows.select("vector").distinct(), posixpath.join(folder, "distinct"))
    rows, total = _numbered(rows, posixpath.join(folder, "rows"))

    sums = distinct.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos")
    sums = [row["sum"] for row in sums.collect()]  # one per dimension
    mean = [value / count for value in sums]
    fitted = _centred(distinct, mean, count)
    variances, axes = np.linalg.eigh(_gram(fitted, count) / count)
    kept = [at for at in np.argsort(-variances)[:components] if variances[at] > LEAST_VARIANCE * variances.max()]
    explained = variances[kept] / variances.sum()
    if not kept:
        empty = F.array().cast("array<double>").alias("whitened")
        return rows.select("kept.*", empty), Fit(count, sums, variances[kept], explained, 0.0)

    matrix = axes[:, kept] / np.sqrt(variances[kept])
    block = DenseMatrix(size, len(kept), matrix.ravel("F"))
    matrix = BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), size, len(kept))
    error = np.abs(_gram(fitted.multiply(matrix), count) / count - np.eye(len(kept))).max()
    projected = _rows_of(_centred(rows, mean, total).multiply(matrix), frame)
    whitened = rows.join(projected, "number").select("kept.*", "whitened")
    return whitened, Fit(count, sums, variances[kept], explained, float(error))


def _numbered(frame: DataFrame, path: str) -> tuple[DataFrame, int]:
    """The rows, written at ``path``, with a ``number`` from 0 without gaps, and their count."""
    # Spark's ids have gaps between the partitions that made them, whose number is in the upper bits.
    stored = written(frame.withColumn("id", F.monotonically_increasing_id()), path)
    part = F.shiftright("id", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy(part.alias("part")).agg(F.count("*").alias("held"))
    parts = parts.select("part", "held", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    count = parts.agg(F.sum("held")).head()[0]
    number = (F.col("before") + F.col("id").bitwiseAND(2**33 - 1)).alias("number")
    return stored.join(parts, part == F.col("part")).select(*frame.columns, number), count


def _centred(numbered: DataFrame, mean: list[float], count: int) -> BlockMatrix:
    """The vectors less their mean as blocks of rows."""
    centred = F.zip_with("vector", F.lit(mean), lambda x, middle: x - middle)
    rows = numbered.select("number", array_to_vector(centred).alias("row"))
    rows = MLUtils.convertVectorColumnsFromML(rows, "row")
    rows_a_block = max(BLOCK_VALUES // len(mean), 1)
    return IndexedRowMatrix(rows, count, len(mean)).toBlockMatrix(rows_a_block, len(mean))


def _gram(matrix: BlockMatrix, count: int) -> np.ndarray:
    """The product of the transpose with the matrix, summed up over groups of blocks."""
    groups = -(-count // (matrix.rowsPerBlock * BLOCKS_A_TASK))
    # Python's multiply() lacks the number of groups and would send all blocks to one task.
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, groups)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _rows_of(matrix: BlockMatrix, frame: DataFrame) -> DataFrame:
    """``number`` and ``whitened`` of each row of the matrix."""
    size = matrix.rowsPerBlock
    blocks = matrix.blocks.map(lambda block: (block[0][0], block[1].toArray().tolist()))
    blocks = frame.sparkSession.createDataFrame(blocks, "block long, rows array<array<double>>")
    rows = blocks.select("block", F.posexplode("rows").alias("at", "whitened"))
    return rows.select((F.col("block") * size + F.col("at")).alias("number"), "whitened")
