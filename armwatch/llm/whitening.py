"""Whitening of embeddings: projections on the principal components, each with variance one.

Entries are rounded down to whole steps of 1 / ``STEPS``, so all sums are exact integers.
The sums of products that the covariance needs come from bit-sliced vectors: in a
batch of vectors, bit b of dimension i over all rows is packed into 64-bit words, a *bit
plane*.  The product of two dimensions, summed over the rows, is then the sum over pairs
of their planes a and b of 2^(a + b) times the number of bits that both have.  Each batch
is shifted by its smallest entries first, which keeps the planes few, and a plane of ones
gives the plain sums and the number of rows as well.  Only one matrix with a row and a column for each
dimension reaches the driver, where it is centred as integers before it becomes
floating-point numbers.

The components are fitted on the distinct vectors and applied to every row.  Defined
results: vectors that are null or empty, or hold null or non-finite entries, are dropped, and
so are those whose number of dimensions is not the most common one among distinct vectors (of equally common
ones the largest).  Components without variance have no whitened values and are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 256
BATCH_ROWS = 1 << 16
#: Share of the whole variance below which a component counts as constant.
NO_VARIANCE = 1e-12


def whole_steps(vector: Column) -> Column:
    """The vector in whole steps as long entries; null if it is null or empty, or an entry is null or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    return F.when((F.size(vector) > 0) & finite, steps)


def bit_planes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """planes, dimension and bit of each: the bits of non-negative ``rows``, packed over the rows into 64-bit words."""
    planes, dimensions, bits = [], [], []
    padded = np.zeros((rows.shape[1], -(-len(rows) // 64) * 64), np.uint64)
    padded[:, :len(rows)] = rows.T
    for bit in range(int(rows.max()).bit_length()):
        has = (padded >> np.uint64(bit)) & np.uint64(1)
        used = has.any(axis=1).nonzero()[0]
        planes.append(np.packbits(has[used].astype(bool), axis=1).view(np.uint64))
        dimensions.append(used)
        bits.append(np.full(len(used), bit))
    return np.concatenate(planes), np.concatenate(dimensions), np.concatenate(bits)


def products(rows: np.ndarray) -> np.ndarray:
    """Exact sums over ``rows`` of the products of every two dimensions, the last being a constant one."""
    shift = np.append(rows.min(axis=0), 0).astype(object)
    shifted = np.column_stack([(rows - rows.min(axis=0)).astype(np.uint64), np.ones(len(rows), np.uint64)])
    planes, dimension, bit = bit_planes(shifted)
    total = np.zeros((shifted.shape[1],) * 2, object)
    for plane, i, a in zip(planes, dimension, bit):
        both = np.bitwise_count(planes & plane).sum(axis=1, dtype=np.int64)
        for b in range(bit.max() + 1):
            of_bit = bit == b
            total[i, dimension[of_bit]] += both[of_bit].astype(object) << int(a + b)
    # Undo the shift: the sums of (x + s)(y + t) from those of xy, x and y.
    sums = total[-1]
    return total + np.outer(shift, sums) + np.outer(sums, shift) + len(rows) * np.outer(shift, shift)


def _product_sums(vectors: DataFrame) -> DataFrame:
    """dims, i, j, total: the products of every two dimensions, summed over all vectors of so many dimensions."""
    def scatter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, same in batch.groupby(batch["x"].str.len()):
                for start in range(0, len(same), BATCH_ROWS):
                    total = products(np.stack(same["x"].iloc[start:start + BATCH_ROWS]))
                    i, j = np.triu_indices(len(total))
                    yield pd.DataFrame({"dims": dims, "i": i, "j": j, "total": [Decimal(int(v)) for v in total[i, j]]})

    sums = vectors.mapInPandas(scatter, "dims int, i int, j int, total decimal(38,0)")
    return sums.groupBy("dims", "i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total"))


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with ``sums`` by dimension; whitened = (x - sums / n) @ directions."""
    n: int
    sums: list[int]
    directions: np.ndarray
    explained: list[float]
    identity_error: float


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """The first ``components`` components of the distinct vectors ``x`` (arrays of whole steps); None without vectors."""
    rows = _product_sums(vectors.select("x").distinct()).collect()
    if not rows:
        return None
    of_dims = {r.dims: int(r.total) for r in rows if r.i == r.j == r.dims}
    dims = max(of_dims, key=lambda d: (of_dims[d], d))
    total = np.zeros((dims + 1,) * 2, object)
    for r in rows:
        if r.dims == dims:
            total[r.i, r.j] = total[r.j, r.i] = int(r.total)
    n, sums = total[-1, -1], total[-1, :-1]
    centred = n * total[:-1, :-1] - np.outer(sums, sums)
    covariance = (centred / (n * n)).astype(np.float64)
    values, directions = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    first = [k for k in np.argsort(-values)[:components] if values[k] > NO_VARIANCE * trace]
    scaled = directions[:, first] / np.sqrt(values[first])
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(first))).max(initial=0.0)
    return Whitening(n, sums.tolist(), scaled, [float(values[k] / trace) for k in first], float(error))


def deviations(rows: np.ndarray, n: int, sums: list[int]) -> list[int]:
    """For each row x: the exact sum over its dimensions of (n * x - sum)^2."""
    largest = int(np.abs(rows).max(initial=0))
    safe = largest * max(largest * len(sums), sum(map(abs, sums))) < 1 << 63
    exact = rows if safe else rows.astype(object)
    squares, crossed = (exact * exact).sum(axis=1).tolist(), (exact @ np.array(sums, exact.dtype)).tolist()
    constant = sum(s * s for s in sums)
    return [n * n * a - 2 * n * b + constant for a, b in zip(squares, crossed)]


def whiten(rows: DataFrame, vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """``rows`` once for each component, without the vector and with a struct column ``whitening``.

    It holds component (from 1), n (distinct vectors), deviation (decimal: squared distance from the mean,
    times n squared, in steps), whitened, explained (the component's share of the variance) and identity_error
    (how far the covariance of the whitened distinct vectors is from the identity).
    """
    others = [c for c in rows.columns if c not in (vector_col, "whitening")]
    steps = rows.select(*[F.col(c) for c in others], whole_steps(F.col(vector_col)).alias("whitening"))
    usable = steps.where(F.col("whitening").isNotNull())
    found = fit(usable.select(F.col("whitening").alias("x")), components)
    shape = "struct<component:int,n:long,deviation:decimal(38,0),whitened:double,explained:double,identity_error:double>"
    if found is None:
        return usable.limit(0).select(*[F.col(c) for c in others], F.lit(None).cast(shape).alias("whitening"))

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def project(vectors: pd.Series) -> pd.DataFrame:
        x = np.stack(vectors) if len(vectors) else np.zeros((0, len(found.sums)), np.int64)
        mean = np.array([s / found.n for s in found.sums])
        return pd.DataFrame({"deviation": [Decimal(d) for d in deviations(x, found.n, found.sums)],
                             "whitened": list((x - mean) @ found.directions)})

    same = usable.where(F.size("whitening") == len(found.sums))
    projected = same.select(*[F.col(c) for c in others], project("whitening").alias("whitening"))
    explained = F.array(*[F.lit(v) for v in found.explained]).cast("array<double>")
    each = F.transform("whitening.whitened", lambda value, k: F.struct(
        (k + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), F.col("whitening.deviation").alias("deviation"),
        value.alias("whitened"), F.get(explained, k).alias("explained"), F.lit(found.identity_error).alias("identity_error")))
    return projected.select(*[F.col(c) for c in others], F.explode(each).alias("whitening"))
