"""Whitening of integer vectors, with exact covariances from bit planes.

The scatter of the vectors is summed without rounding. In each block of rows a
dimension is shifted to start at zero and cut into bit planes, each packed
across rows into machine words. The product of two dimensions is then a sum of
popcounts: ``sum(x * y) = sum over planes a, b of 2**(a + b) * popcount(x_a & y_b)``.
Tasks give whole numbers, which are added by Spark and centred as integers, so a
large common offset costs no precision. Only the centred covariance becomes
floating point, for the eigenvectors.

Each distinct vector counts once in the fit; every row is transformed. What
reaches the driver has the size of the covariance, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.session import discard, materialize

BLOCK_ROWS = 1 << 15
COMPONENTS = 16
#: Sums of whole numbers of any size travel as this many parts of ``LIMB`` bits.
LIMBS, LIMB = 5, 40


def _limbs(value: int) -> list[int]:
    """``value`` in parts that can be added as longs; the highest carries the sign."""
    low = [(value >> (LIMB * i)) & ((1 << LIMB) - 1) for i in range(LIMBS - 1)]
    return [*low, value >> (LIMB * (LIMBS - 1))]


def scatter(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums of each dimension and of each product of two, for int64 rows ``x``."""
    n, dims = x.shape
    low = x.min(axis=0)
    shifted = x.astype(np.uint64) - low.astype(np.uint64)  # right modulo 2**64 for any spread
    widths = [int(v).bit_length() for v in shifted.max(axis=0)]
    of, bit = np.repeat(np.arange(dims), widths), np.concatenate([np.arange(w) for w in widths] or [[]]).astype(np.uint64)
    packed = np.zeros((len(of), -(-n // 64) * 8), np.uint8)
    for p, (d, b) in enumerate(zip(of, bit)):
        plane = np.packbits((shifted[:, d] >> b).astype(np.uint8) & 1)
        packed[p, : len(plane)] = plane
    planes = packed.view(np.uint64)
    # weighted popcounts fit a long unless values spread very widely
    kind = np.int64 if 2 * max(widths, default=0) + n.bit_length() < 62 else object
    weight = np.array([1 << int(b) for b in bit], kind)
    starts = np.concatenate([[0], np.cumsum(widths)]).astype(int)
    products, sums = np.zeros((dims, dims), object), np.zeros(dims, object)
    for d in range(dims):
        first = starts[d]
        row = np.zeros(len(of) - first, kind)
        for p in range(first, starts[d + 1]):
            together = np.bitwise_count(planes[p] & planes[first:]).sum(axis=1, dtype=np.int64)
            sums[d] += int(together[p - first]) << int(bit[p])
            row += together.astype(kind) * weight[p]
        row *= weight[first:]
        for e in range(d, dims):
            products[d, e] = products[e, d] = int(row[starts[e] - first : starts[e + 1] - first].sum())
    # undo the shift: sum(xy) = sum(uv) + low_x * sum(v) + low_y * sum(u) + n * low_x * low_y
    offset = np.array([int(v) for v in low], object)
    cross = np.outer(offset, sums)
    return sums + n * offset, products + cross + cross.T + n * np.outer(offset, offset)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _scatter_of(vectors: DataFrame, dims: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Rows, sums and product sums over a table with the long array column ``x``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, np.zeros(dims, object), np.zeros((dims, dims), object)
        held: list[np.ndarray] = []

        def take() -> None:
            nonlocal n, sums, products
            block = np.concatenate(held)
            s, p = scatter(block)
            n, sums, products = n + len(block), sums + s, products + p
            held.clear()

        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                held.append(_matrix(batch.column(0).slice(start, BLOCK_ROWS), dims))
                if sum(map(len, held)) >= BLOCK_ROWS:
                    take()
        if held:
            take()
        if n:
            at = [(-1, -1), *((d, -1) for d in range(dims)), *((d, e) for d in range(dims) for e in range(d, dims))]
            values = [n, *sums, *(products[d, e] for d, e in at[dims + 1 :])]
            parts = np.array([_limbs(int(v)) for v in values], np.int64)
            i, j = np.array(at, np.int32).T
            yield pa.record_batch([pa.array(c) for c in (i.copy(), j.copy(), *parts.T.copy())], ["i", "j", *names])

    names = [f"l{k}" for k in range(LIMBS)]
    rows = vectors.select("x").mapInArrow(add, "i int, j int, " + ", ".join(f"{c} long" for c in names))
    n, sums, products = 0, np.zeros(dims, object), np.zeros((dims, dims), object)
    for i, j, *parts in rows.groupBy("i", "j").agg(*[F.sum(c) for c in names]).collect():
        value = sum(p << (LIMB * k) for k, p in enumerate(parts))
        if i < 0:
            n = value
        elif j < 0:
            sums[i] = value
        else:
            products[i, j] = products[j, i] = value
    return n, sums, products


def spectrum(scaled: np.ndarray, divisor: int, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, and unit eigenvectors as columns, of the integer matrix ``scaled / divisor``.

    A solver's error is relative to the largest eigenvalue. Where eigenvalues
    spread widely, the small ones are therefore solved again on what the large
    ones leave, projected with exact arithmetic. Directions without variance
    have no eigenvector here.
    """
    dims, bits = len(scaled), 80
    basis, left = np.eye(dims), scaled
    values, vectors, shift = [], [], 0
    while left.shape[0]:
        dense = np.array([[int(v) / (divisor << shift) for v in row] for row in left])
        found, turn = np.linalg.eigh(dense)
        found, turn = found[::-1], turn[:, ::-1]
        basis = basis @ turn
        if found[0] <= (values[0] * 1e-26 if values else 0):
            break
        good = int((found > found[0] * 1e-7).sum())
        values += found[:good].tolist()
        vectors.append(basis[:, :good])
        basis = basis[:, good:]
        if len(values) >= keep or not basis.shape[1]:
            break
        whole = np.array([[int(v * 2.0**bits) for v in row] for row in basis], object)
        left, shift = whole.T @ scaled @ whole, 2 * bits
    if not values:
        return np.zeros(0), np.zeros((dims, 0))
    return np.array(values[:keep]), np.hstack(vectors)[:, :keep]


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: ``n`` distinct vectors with exact ``sums``, and unit ``axes`` as columns by falling ``variances``."""

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums`` for each row, exactly; Python integers where longs are too small."""
        limit = max((abs(s) for s in self.sums), default=0) + self.n * max(abs(int(x.min())), abs(int(x.max())))
        kind = np.int64 if limit < 1 << 63 else object
        return self.n * x.astype(kind) - np.array(self.sums, kind)

    def project(self, centred: np.ndarray) -> np.ndarray:
        """Coordinates along the axes, each with variance 1 over the fitted vectors."""
        return (centred.astype(np.float64) / self.n) @ self.axes / np.sqrt(self.variances)


def dimensions(vectors: DataFrame) -> int:
    """The length that most vectors have; the larger one at a tie; 0 for an empty table."""
    top = vectors.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    return top.dims if top else 0


def fit_whitening(vectors: DataFrame, keep: int = COMPONENTS) -> tuple[Whitening, float]:
    """The transform fitted to the distinct values of ``x``, all of one length, and its error.

    The error is the largest deviation of the whitened fit vectors' covariance,
    as measured on them, from the identity.
    """
    distinct = materialize(vectors.select("x").distinct())
    dims = dimensions(distinct)
    if not dims:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0)), 0.0
    n, sums, products = _scatter_of(distinct, dims)
    scaled = n * products - np.outer(sums, sums)
    variances, axes = spectrum(scaled, n * n, keep)
    trace = int(np.trace(scaled)) / (n * n)
    model = Whitening(n, [int(s) for s in sums], axes, variances, variances / trace if trace else variances)
    error = _identity_error(distinct, model) if len(variances) else 0.0
    discard(distinct)
    return model, error


def _identity_error(fitted: DataFrame, model: Whitening) -> float:
    k, dims = len(model.variances), len(model.sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            if batch.num_rows:
                white = model.project(model.centred(_matrix(batch.column(0), dims)))
                white = np.hstack([white, np.ones((len(white), 1))])
                total += white.T @ white
        i, j = np.indices(total.shape, np.int32)
        yield pa.record_batch([pa.array(c.ravel()) for c in (i, j, total)], ["i", "j", "v"])

    total = np.zeros((k + 1, k + 1))
    for i, j, v in fitted.select("x").mapInArrow(add, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v")).collect():
        total[i, j] = v / model.n
    covariance = total[:k, :k] - np.outer(total[k, :k], total[k, :k])
    return float(np.abs(covariance - np.eye(k)).max())


def whiten(vectors: DataFrame, keep: int = COMPONENTS) -> DataFrame:
    """One row for each row of ``vectors`` and component, by falling variance from 1.

    ``vectors`` has ``vec_id`` and ``x``, an array of longs without nulls. Result:
    ``vec_id``, ``component``, ``n`` distinct vectors, ``deviation`` (the exact sum
    over dimensions of ``(n * x - S)**2``, a decimal), ``whitened``, ``explained``
    (share of the whole variance) and ``identity_error``. Vectors of another length
    than most take no part. There are as many components as directions with
    variance, ``keep`` at most: none for an empty table or a single distinct vector.
    """
    dims = dimensions(vectors)
    usable = vectors.select("vec_id", "x").where(F.size("x") == dims)
    model, error = fit_whitening(usable, keep)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(model.variances):
                centred = model.centred(_matrix(batch.column(1), dims))
                fits = dims * int(np.abs(centred).max()) ** 2 < 1 << 63
                deviation = [str(v) for v in (centred.astype(np.int64 if fits else object) ** 2).sum(axis=1).tolist()]
                white = pa.array(list(model.project(centred)), pa.list_(pa.float64()))
                yield pa.record_batch([batch.column(0), pa.array(deviation), white], ["vec_id", "deviation", "whitened"])

    kind = usable.schema["vec_id"].dataType.simpleString()
    rows = usable.mapInArrow(transform, f"vec_id {kind}, deviation string, whitened array<double>")
    explained = F.array(*[F.lit(float(v)) for v in model.explained]).cast("array<double>")
    return rows.select("vec_id", F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whole_steps(vector: str, steps: int, offset: int) -> Column:
    """Each component times ``steps``, rounded down, plus ``offset``, as longs."""
    return F.transform(vector, lambda v: F.floor(v.cast("double") * steps) + F.lit(offset).cast("long"))
