"""Whitened embeddings: leading principal components, each scaled to variance 1.

The covariance matrix is never built. Jacobi-Davidson finds its leading
eigenvectors from products with blocks of vectors, and each product is one pass
of Spark over the centred embeddings. Every component that isn't exact yet gets a
correction equation, solved by MINRES. These run side by side, so they share
their passes. Exact components are locked, and all later vectors are kept
orthogonal to them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.storage import stored
from paysight.sources.tables import read_table

COMPONENTS = 16
# A component is exact once its residual is this small against the largest eigenvalue.
EXACT = 1e-13
# Components with less variance than this, against the largest, are rounding errors.
NO_VARIANCE = 1e-12
INNER_STEPS = 10
MOST_ROUNDS = 200

Product = Callable[[np.ndarray], np.ndarray]


def _without(vectors: np.ndarray, known: np.ndarray) -> np.ndarray:
    """``vectors`` without their part in the space of the orthonormal ``known``."""
    return vectors - known @ (known.T @ vectors)


def _added_directions(vectors: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to ``known``."""
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1e-300)
    left, size, _ = np.linalg.svd(_without(vectors, known), full_matrices=False)
    left = left[:, size > 1e-10]
    return np.linalg.qr(_without(left, known))[0]


def minimal_residuals(apply: Product, right: np.ndarray, steps: int = INNER_STEPS) -> np.ndarray:
    """MINRES: for each column b of ``right``, the x of a Krylov space with the least |Ax - b|.

    ``apply`` multiplies all columns at once, each with its own symmetric A.
    """
    length = np.linalg.norm(right, axis=0)
    basis = [right / np.maximum(length, 1e-300)]
    table = np.zeros((right.shape[1], steps + 1, steps))
    for k in range(steps):
        after = apply(basis[k])
        for j in range(max(0, k - 1), k + 1):
            table[:, j, k] = (basis[j] * after).sum(axis=0)
            after = after - table[:, j, k] * basis[j]
        table[:, k + 1, k] = size = np.linalg.norm(after, axis=0)
        basis.append(np.where(size > 1e-300, after / np.maximum(size, 1e-300), 0))
    found = np.zeros_like(right)
    for c, (rows, b) in enumerate(zip(table, length)):
        weights = np.linalg.lstsq(rows, b * np.eye(steps + 1)[0], rcond=1e-12)[0]
        found[:, c] = np.stack([v[:, c] for v in basis[:steps]], axis=1) @ weights
    return found


def leading_eigenvectors(product: Product, size: int, wanted: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their vectors.

    ``product`` multiplies the matrix of ``size`` rows with the columns of its argument.
    """
    random = np.random.default_rng(seed)
    wanted = min(wanted, size)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = _added_directions(random.normal(size=(size, min(size, 2 * wanted))), locked)
    images = product(basis)
    for _ in range(MOST_ROUNDS):
        # The best eigenvectors within the space searched so far.
        table = basis.T @ images
        ritz, turn = np.linalg.eigh((table + table.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        open_ = wanted - len(values)
        residuals = images[:, :open_] - basis[:, :open_] * ritz[:open_]
        whole = len(values) + len(ritz) == size  # nothing is left to search
        largest = max(np.abs(values).max(initial=0), np.abs(ritz).max())
        exact = (np.linalg.norm(residuals, axis=0) <= EXACT * largest) | whole
        done = open_ if exact.all() else int(exact.argmin())
        locked, values = np.hstack([locked, basis[:, :done]]), np.append(values, ritz[:done])
        if len(values) == wanted:
            order = np.argsort(-values)
            return values[order], locked[:, order]
        basis, images, ritz = basis[:, done:], images[:, done:], ritz[done:]
        if basis.shape[1] > 4 * wanted:
            basis, images = basis[:, : 2 * wanted], images[:, : 2 * wanted]

        near = np.hstack([locked, basis[:, : open_ - done]])
        left = np.flatnonzero(~exact[done:])
        shifts = ritz[left]

        def projected(vectors: np.ndarray) -> np.ndarray:
            vectors = _without(vectors, near)
            return _without(product(vectors) - vectors * shifts, near)

        new = minimal_residuals(projected, -_without(residuals[:, done:][:, left], near))
        known = np.hstack([locked, basis])
        new = _added_directions(new, known)
        if not new.shape[1]:
            new = _added_directions(random.normal(size=(size, 1)), known)
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
    raise ArithmeticError("the principal components did not become exact")


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def total_of(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part(x)``, a small matrix, over blocks x of the column ``steps``."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch.column("steps"))) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            columns = [pa.array(np.arange(len(total))), pa.array(total.tolist())]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "cells"])

    width = part(np.zeros((1, len(vectors.first().steps)), np.int64)).shape[1]
    rows = vectors.select("steps").mapInArrow(parts, f"row bigint, cells array<{kind}>")
    sums = [F.sum(F.col("cells")[k]).alias(f"c{k}") for k in range(width)]
    found = rows.groupBy("row").agg(*sums).toPandas().sort_values("row")
    return found.drop(columns="row").to_numpy()


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project embeddings on their leading principal components, scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``embedding``. An entry c counts as
    floor(64 * c) + 1000000, so sums are exact; entries are cut off at 2**31
    steps from zero. Each distinct vector counts once for the mean and the
    components. Returned is a row for each vector and ``component`` (from 1),
    with ``n`` (distinct vectors), ``deviation`` (squared distance from the mean
    times n squared; null beyond a long), ``whitened``, ``explained`` (share of
    all variance) and ``identity_error`` (how far the whitened covariance is from
    the identity).

    Vectors that are null or empty, hold null or non-finite entries, or differ in
    length from most others are left out. Repeated rows each have a result.
    Directions without variance are no components, so a table without two
    different vectors has no rows.
    """
    usable = F.expr(
        "size(embedding) > 0 AND forall(embedding, c -> coalesce(abs(c) < double('infinity'), false))"
    )
    steps = F.expr(
        "transform(embedding, c -> floor(greatest(-2147483648D, least(2147483648D, 64 * CAST(c AS double)))) + 1000000)"
    )
    rows = stored(vectors.filter(usable).select("vec_id", steps.alias("steps")), "steps")
    ids = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {ids}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    usual = rows.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return rows.sparkSession.createDataFrame([], schema)
    rows = rows.filter(F.size("steps") == usual["size"])
    fit = stored(rows.select("steps").distinct(), "distinct")
    n = fit.count()
    sums = total_of(fit, lambda x: x.sum(axis=0)[:, None], "bigint")[:, 0]

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def product(block: np.ndarray) -> np.ndarray:
        return total_of(fit, lambda x: centred(x).T @ (centred(x) @ block)) / n

    variance = total_of(fit, lambda x: (centred(x) ** 2).sum(axis=0)[:, None]).sum() / n
    values, axes = leading_eigenvectors(product, usual["size"], components)
    real = values > NO_VARIANCE * max(values[0], 1e-300)
    values, axes = values[real], axes[:, real]
    if not len(values):
        return rows.sparkSession.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)

    def squares(x: np.ndarray) -> np.ndarray:
        found = centred(x) @ scaled
        return found.T @ found

    error = float(np.abs(total_of(fit, squares) / n - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = _matrix(batch.column("steps"))
            far = (centred(x) ** 2).sum(axis=1) * float(n) ** 2 > 9.2e18
            deviation = np.where(far, 0, ((n * x - sums) ** 2).sum(axis=1))
            row = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(row), n)),
                    pa.array(deviation[row], mask=far[row]),
                    pa.array((centred(x) @ scaled).ravel()),
                    pa.array(np.tile(values / variance, len(x))),
                    pa.array(np.full(len(row), error)),
                ],
                names=schema_names,
            )

    schema_names = [part.split()[0] for part in schema.split(", ")]
    return rows.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings, whitened along their 16 leading components."""
    return whitened(read_table(spark, root, "embeddings"))
