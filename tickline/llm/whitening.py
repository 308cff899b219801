"""Whitened principal components of embedding vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tickline.llm.eigenpairs import leading_eigenpairs
from tickline.llm.storage import stored

#: Entries are rounded down to whole multiples of 1 / STEPS, so that sums over all vectors are exact.
STEPS = 256
#: Components whose share of the variance is below this have none but rounding errors.
LEAST_SHARE = 1e-12
LARGEST_LONG = float(2**63 - 1024)


def whole_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """Replace ``vector`` by ``x``, its entries in whole steps.

    Rows whose vector is null, or has an entry that is null, infinite or not
    a number, are left out.
    """
    entries = F.transform(vector, lambda c: c.cast("double"))
    sound = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(entries, lambda c: F.floor(c * STEPS))
    return embeddings.where(F.col(vector).isNotNull() & F.coalesce(sound, F.lit(False))).withColumn("__x", x).drop(vector, "x").withColumnRenamed("__x", "x")


def _matrix(column: pa.ListArray, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _sum_over(vectors: DataFrame, size: int, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up what ``function`` makes of each batch of vectors; a task sends one array of fixed size to the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [function(_matrix(batch.column(0), size)) for batch in batches if batch.num_rows]
        if parts:
            total = sum(parts[1:], parts[0])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()]), pa.array([total.dtype.str])], ["total", "kind"])

    rows = vectors.select("x").mapInArrow(run, "total binary, kind string").collect()
    return sum(np.frombuffer(r.total, r.kind) for r in rows)


def whiten(embeddings: DataFrame, components: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Project every vector on the leading principal components, each scaled to variance 1.

    The components are fitted to all distinct vectors, each counted once, so
    copies don't pull them.  Their covariance matrix is never built: each
    product with it is one pass over the distinct vectors, which subtracts
    the mean first; the driver holds a few columns of one vector's length.

    Returns for each row and component: the key, component (from 1, by
    falling variance), n (distinct vectors), deviation (squared distance
    from the mean, times n squared; null beyond the range of a long),
    whitened, explained (share of all variance) and identity_error (how far
    the whitened covariance is from the identity at most).

    Rows without a usable vector are left out (see ``whole_vectors``), and
    so are vectors of another length than the most common one (the longest
    of several).  Repeated keys stay; other columns are dropped.  Components
    without variance can't be scaled and are not returned, so equal vectors
    alone, or an empty table, give no rows.
    """
    rows = whole_vectors(embeddings.select(key, vector), vector)
    distinct = stored(rows.select("x").distinct())
    kind = embeddings.schema[key].dataType
    schema = StructType([StructField(key, kind)] + StructType.fromDDL("component int, n long, deviation long, whitened double, explained double, identity_error double").fields)
    lengths = distinct.where("size(x) > 0").groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    size, n = lengths
    fitted = distinct.where(F.size("x") == size).persist()
    try:
        sums = _sum_over(fitted, size, lambda x: x.sum(0))
        mean = sums / n

        def covered(x: np.ndarray) -> np.ndarray:
            return _sum_over(fitted, size, lambda v: ((v - mean).T @ ((v - mean) @ x)).ravel()).reshape(x.shape) / n

        variance = float(_sum_over(fitted, size, lambda v: np.array([((v - mean) ** 2).sum()]))[0]) / n
        if not variance:
            return embeddings.sparkSession.createDataFrame([], schema)
        values, vectors = leading_eigenpairs(covered, size, components)
        kept = values > LEAST_SHARE * variance
        values, scaled = values[kept], vectors[:, kept] / np.sqrt(values[kept])
        count = len(values)

        def products(v: np.ndarray) -> np.ndarray:
            z = (v - mean) @ scaled
            return (z.T @ z).ravel()

        error = float(abs(_sum_over(fitted, size, products).reshape(count, count) / n - np.eye(count)).max())
    finally:
        fitted.unpersist()

    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), size)
            far = ((n * x.astype(float) - sums) ** 2).sum(1) >= LARGEST_LONG
            deviation = pa.array(((n * x - sums) ** 2).sum(1), mask=far)
            row = np.repeat(np.arange(len(x)), count)
            fixed = lambda value, kind: pa.array(np.full(len(row), value, kind))
            columns = [batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), fixed(n, np.int64)]
            columns += [deviation.take(pa.array(row)), pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(values / variance, len(x))), fixed(error, float)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.where(F.size("x") == size).select(key, "x").mapInArrow(run, schema)


def whitening_report(spark: SparkSession, root: str) -> DataFrame:
    """The four leading whitened components of every stored embedding."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
