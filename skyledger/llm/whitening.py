"""Whiten embeddings: decorrelated coordinates of equal variance.

Executors add up the vectors, then the products of the centred ones; both come
back as one row a dimension, whatever the number of vectors.  The leading
eigenvectors of that covariance are found on Spark's driver and sent to all
tasks, which project their vectors on them.

Vectors that are null, hold a null, a value that is not finite or one of
``TOO_LARGE`` or more, or have another length than most are left out.  Repeated
vectors count as often as they occur.  An empty table gives an empty result; so
do vectors that are all equal, as they have no direction of variance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.llm.eigen import leading_eigenpairs

TOO_LARGE = 2.0 ** 40
#: Components with a smaller share of the largest variance are rounding errors.
LEAST_SHARE = 1e-10


class Whitening(NamedTuple):
    """What was learnt: how many vectors, their sum, the leading eigenpairs of their covariance, and its trace."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return centred(vectors, self.sums, self.rows)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.components / np.sqrt(self.variances)[:, None]).T


def centred(vectors: np.ndarray, sums: np.ndarray, rows: int) -> np.ndarray:
    """Vectors less their mean; a large common part goes first, so that no digit is lost to it."""
    whole = sums // max(rows, 1)
    return (vectors - whole) - (sums - whole * rows) / max(rows, 1)


def is_complete(vector: Column) -> Column:
    """Whether a vector has entries and all of them are usable numbers."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < TOO_LARGE, F.lit(False)))  # NaN is above all numbers
    return F.coalesce((F.size(vector) > 0) & usable, F.lit(False))


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _totals(vectors: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], dict[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """Add up, key by key, the arrays that ``partial`` gives for each partition."""
    kind = vectors.schema[0].dataType.elementType
    number = T.LongType() if isinstance(kind, T.IntegralType) else T.DoubleType()
    schema = T.StructType([T.StructField("key", T.IntegerType()), T.StructField("total", T.ArrayType(number))])

    def rows(found: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for key, total in found.items():
            yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.int32()), "total": pa.array([total])})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, total in zip(batch.column(0).to_pylist(), batch.column(1)):
                found[key] = found.get(key, 0) + total.values.to_numpy(zero_copy_only=False)
        yield from rows(found)

    parts = vectors.mapInArrow(lambda batches: rows(partial(batches)), schema)
    return {r.key: np.array(r.total) for r in parts.repartition("key").mapInArrow(add_up, schema).collect()}


def _sums(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
    """For each length, the number of vectors and their sum, in one array."""
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        lengths = pc.list_value_length(batch.column(0))
        for length in lengths.unique().to_pylist():
            part = _matrix(batch.column(0).filter(pc.equal(lengths, length)), length)
            found[length] = found.get(length, 0) + np.concatenate([[len(part)], part.sum(axis=0)])
    return found


def covariance(vectors: DataFrame, sums: np.ndarray, rows: int) -> np.ndarray:
    """Covariance (divisor ``rows``) of the vectors of a one-column table; they are centred before they are multiplied."""
    length = len(sums)

    def products(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
        total = np.zeros((length, length))
        for batch in batches:
            part = centred(_matrix(batch.column(0), length), sums, rows)
            total += part.T @ part
        return dict(enumerate(total))

    found = _totals(vectors.select(vectors[0].cast("array<double>")), products)
    return np.array([found[i] for i in range(length)]) / max(rows, 1)


def sum_vectors(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number and sum of the vectors of the most common length (of several, the greatest)."""
    found = _totals(vectors, _sums)
    if not found:
        return 0, np.zeros(0)
    length = max(found, key=lambda k: (found[k][0], k))
    return int(found[length][0]), found[length][1:]


def fit_whitening(table: DataFrame, vector: str, most: int = 32) -> Whitening:
    """Learn up to ``most`` components, by falling variance, from all usable vectors of a column."""
    vectors = table.select(F.col(f"`{vector}`").alias("v")).where(is_complete(F.col("v")))
    rows, sums = sum_vectors(vectors)
    if not rows:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0), 0.0)
    found = covariance(vectors.where(F.size("v") == len(sums)), sums, rows)
    variances, components = leading_eigenpairs(found, most)
    kept = variances > LEAST_SHARE * variances.max(initial=0.0)
    return Whitening(rows, sums, components[kept], variances[kept], float(np.trace(found)))


def whiten(table: DataFrame, vector: str, model: Whitening, output: str = "whitened") -> DataFrame:
    """Add the whitened vectors as doubles; rows without a usable vector go, and a column named like the output is replaced."""
    source = F.col(f"`{vector}`")
    known = table.where(is_complete(source) & (F.size(source) == len(model.sums)))
    kept = [F.col(f"`{c}`") for c in table.columns if c.lower() != output.lower()]
    rows = known.select(*kept, source.alias("_vector"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField(output, T.ArrayType(T.DoubleType()))])
    last, width = len(kept), len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.project(_matrix(batch.column(last), len(model.sums)))
            ends = np.arange(0, values.size + 1, width, dtype=np.int32) if width else np.zeros(len(values) + 1, np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names=schema.names)

    return rows.mapInArrow(project, schema)


def identity_error(table: DataFrame, whitened: str = "whitened") -> float:
    """By how much any entry of the whitened vectors' covariance differs from the identity matrix."""
    vectors = table.select(F.col(f"`{whitened}`").alias("v")).where(F.size("v") > 0)
    rows, sums = sum_vectors(vectors)
    return float(np.abs(covariance(vectors, sums, rows) - np.eye(len(sums))).max(initial=0.0))
