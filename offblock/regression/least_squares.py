"""Single-pass ordinary least squares using a tall-skinny QR (TSQR) factorization merged across partitions.

A fit depends on the data only through its triangular R factor. Each task factorizes its own rows, and two factors are
merged by stacking them and factorizing again, so any union of groups can be refitted without another pass. Unlike the
normal equations, QR does not square the condition number: an outlier costs half as many digits of precision, and the
residual norm is read directly from R, which avoids catastrophic cancellation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MOMENTS_SCHEMA = (
    "n bigint, factor array<double>, least array<double>, greatest array<double>"
)
# Executors merge a table's R factors down to at most this many before they are collected to the driver.
_FINAL_FACTORS = 16
# A task emits its factors after merging this many partial results, which bounds its memory usage.
_MERGE_BATCH_SIZE = 20_000


def linear_combination(
    coefficients: Sequence[float], features: Sequence[str]
) -> Column:
    """Return the intercept (the first coefficient) plus the weighted sum of the features."""
    terms = zip(coefficients, ["1D", *features], strict=True)
    return F.expr(
        " + ".join(f"{float(coefficient)!r}D * {name}" for coefficient, name in terms)
    )


@dataclass(frozen=True)
class Moments:
    """Mergeable statistics for ``n`` rows.

    Holds the R factor of ``[1, features, label]`` and the minimum and maximum of each feature, followed by the label.
    """

    n: int
    factor: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Moments:
        factor = _compute_r_factor(np.column_stack((np.ones(len(values)), values)))
        return cls(
            len(values),
            factor,
            values.min(axis=0, initial=np.inf),
            values.max(axis=0, initial=-np.inf),
        )

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> Moments:
        factor = np.reshape(row["factor"], (len(row["least"]) + 1, -1))
        return cls(row["n"], factor, np.array(row["least"]), np.array(row["greatest"]))

    def __add__(self, other: Moments) -> Moments:
        ranges = np.minimum(self.least, other.least), np.maximum(
            self.greatest, other.greatest
        )
        return Moments(
            self.n + other.n,
            _compute_r_factor(np.vstack((self.factor, other.factor))),
            *ranges,
        )

    @property
    def varies(self) -> np.ndarray:
        return self.greatest > self.least

    @property
    def precision(self) -> float:
        """Estimated bound on the rounding error in the R factor, relative to a column's norm."""
        return np.finfo(float).eps * (32 + 2 * math.sqrt(self.n))

    @property
    def standardized(self) -> np.ndarray:
        """The R factor of the mean-centred, unit-norm columns. Constant columns are NaN."""
        centred = self.factor[1:, 1:]
        return centred / np.where(self.varies, _column_norms(centred), np.nan)

    @property
    def correlation(self) -> np.ndarray:
        return self.standardized.T @ self.standardized

    def independent(
        self, feature_indices: np.ndarray | None = None, min_eigenvalue: float = 0.0
    ) -> bool:
        """Return whether the intercept and the selected features (all by default) are linearly independent.

        They are treated as dependent if the design matrix is rank-deficient within rounding error, or their
        correlation matrix has an eigenvalue below ``min_eigenvalue``.
        """
        feature_indices = (
            np.arange(len(self.least) - 1)
            if feature_indices is None
            else feature_indices
        )
        if not self.varies[feature_indices].all():
            return False
        design = self.factor[:, [0, *feature_indices + 1]]
        if np.linalg.svdvals(design / _column_norms(design)).min() <= self.precision:
            return False
        return bool(
            (
                np.linalg.svdvals(self.standardized[:, feature_indices]) ** 2
                >= min_eigenvalue
            ).all()
        )


@dataclass(frozen=True)
class Fit:
    """A fitted OLS model. ``coefficients`` and ``unit_variances`` start with the intercept."""

    n: int
    coefficients: np.ndarray
    unit_variances: np.ndarray
    residual_squares: float
    total_squares: float

    @classmethod
    def solve(
        cls,
        moments: Moments,
        feature_indices: np.ndarray | None = None,
        min_eigenvalue: float = 0.0,
    ) -> Fit | None:
        """Fit the selected features (all by default). Return None if they are collinear or there are too few rows.

        A residual norm within the rounding error of the label and the fitted terms is treated as zero.
        """
        feature_indices = (
            np.arange(len(moments.least) - 1)
            if feature_indices is None
            else feature_indices
        )
        if moments.n <= len(feature_indices) + 1 or not moments.independent(
            feature_indices, min_eigenvalue
        ):
            return None
        factor = _compute_r_factor(moments.factor[:, [0, *feature_indices + 1, -1]])
        design = factor[:-1, :-1]
        label = factor[:, -1]
        residual = abs(float(factor[-1, -1]))
        coefficients = np.linalg.solve(design, label[:-1])
        rounding_error = (
            moments.precision * _column_norms(factor) @ np.abs([*coefficients, 1])
        )
        return cls(
            moments.n,
            coefficients,
            (np.linalg.inv(design) ** 2).sum(axis=1),
            (
                residual * residual
                if residual > rounding_error and moments.varies[-1]
                else 0.0
            ),
            float(label[1:] @ label[1:]) if moments.varies[-1] else 0.0,
        )

    @property
    def residual_df(self) -> int:
        return self.n - len(self.coefficients)

    @property
    def rmse(self) -> float:
        return math.sqrt(self.residual_squares / self.n)

    @property
    def r2(self) -> float | None:
        return (
            1 - self.residual_squares / self.total_squares
            if self.total_squares
            else None
        )

    @property
    def standard_errors(self) -> np.ndarray:
        return np.sqrt(self.unit_variances * self.residual_squares / self.residual_df)


def compute_moments_by_key(
    df: DataFrame, key: Column, columns: Sequence[str]
) -> DataFrame:
    """Return one row per ``key`` value for ``Moments.from_row``. Only R factors are shuffled, not input rows."""
    keyed_df = df.select(key.alias("key"), *columns)
    schema = f"key {keyed_df.dtypes[0][1]}, {_MOMENTS_SCHEMA}"
    return (
        keyed_df.mapInArrow(_compute_partial_moments, schema)
        .repartition("key")
        .mapInArrow(_merge_moment_batches, schema)
    )


def compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    partial_rows = sorted(
        compute_moments_by_key(
            df, F.spark_partition_id() % _FINAL_FACTORS, columns
        ).collect()
    )
    return sum(
        map(Moments.from_row, partial_rows), Moments.of(np.empty((0, len(columns))))
    )


def _compute_r_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the R factor of the QR factorization, padded with zero rows to make it square."""
    padded = np.zeros((matrix.shape[1],) * 2)
    factor = np.linalg.qr(matrix, mode="r")
    padded[: len(factor)] = factor
    return padded


def _column_norms(matrix: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(matrix, axis=0, initial=0)


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_partials() -> Iterator[tuple[pa.Scalar, Moments]]:
        for batch in batches:
            keys = batch["key"].dictionary_encode(null_encoding="encode")
            values = np.column_stack(batch.columns[1:])
            group_ids = keys.indices.to_numpy()
            grouped = np.split(
                values[np.argsort(group_ids, kind="stable")],
                np.cumsum(np.bincount(group_ids))[:-1],
            )
            yield from zip(keys.dictionary, map(Moments.of, grouped))

    for chunk in batched(iter_partials(), _MERGE_BATCH_SIZE):
        yield from _merge_moments_by_key(chunk)


def _merge_moment_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _merge_moments_by_key(
        partial
        for batch in batches
        for partial in zip(batch["key"], map(Moments.from_row, batch.to_pylist()))
    )


def _merge_moments_by_key(
    partials: Iterable[tuple[pa.Scalar, Moments]],
) -> Iterator[pa.RecordBatch]:
    totals: dict[pa.Scalar, Moments] = {}
    for key, moments in partials:
        totals[key] = totals[key] + moments if key in totals else moments
    rows = [
        {"key": key, **vars(total), "factor": total.factor.ravel()}
        for key, total in totals.items()
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
