"""PCA whitening of embeddings, using a covariance that is exact up to the final division.

Vectors are first quantized to fixed-point integers. Tasks then compute only sums of squares, for
each centred dimension and each pairwise sum of dimensions, and the polarisation identity

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

recovers the covariances. Integer arithmetic avoids cancellation error and makes the sums
independent of partitioning. The data collected to the driver grows with the number of
dimensions, not the row count.
"""

import json
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.columns import nested_literal
from tallyline.llm.tasks.moments import SUM_BASE, squared_pair_sums, summed_products
from tallyline.llm.tasks.permutations import as_matrix
from tallyline.storage import Location

# Eigenvalues below this fraction of the largest are indistinguishable from rounding noise.
_MIN_VARIANCE_RATIO = 1e-12
_MAX_STEPS = float(2**61)
_ARRAY_TYPES = {
    "sums": object,
    "scatter": object,
    "variances": np.float64,
    "axes": np.float64,
}


@dataclass(frozen=True)
class FixedPointFormat:
    """A fixed-point format that quantizes a value c to ``floor(scale * c) + zero_point``."""

    scale: int = 2**16
    zero_point: int = 0

    def place(self, vector: Column | str, dimensions: int) -> Column:
        """Quantize a vector to longs, zero-padding it and clamping scaled values to +/-2^61."""

        def quantize(value: Column) -> Column:
            scaled = F.least(value.cast("double") * self.scale, F.lit(_MAX_STEPS))
            return F.floor(F.greatest(scaled, F.lit(-_MAX_STEPS))) + self.zero_point

        padding = F.array_repeat(
            F.lit(self.zero_point).cast("long"), dimensions - F.size(vector)
        )
        return F.concat(F.transform(vector, quantize), padding)


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model with the exact `sums` and `scatter` of `rows` vectors quantized to `grid`.

    `scatter` is the covariance times ``rows**2``, which makes it an integer matrix. The columns
    of `axes` are unit eigenvectors ordered by descending `variances`, each signed so that its
    largest-magnitude entry is positive. Tied variances get arbitrary orthogonal axes, which are
    the same for all rows.

    Rows whose vector is null or contains a null or non-finite value are excluded from both
    fitting and output. Shorter vectors, including empty ones, are zero-padded to the longest.
    Duplicate rows are each counted, and ids and all other columns are passed through unchanged.
    """

    grid: FixedPointFormat
    rows: int
    sums: np.ndarray
    scatter: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        components: int | None = None,
        grid: FixedPointFormat = FixedPointFormat(),
        vector_col: str = "embedding",
    ) -> "Whitening":
        """Fit on all rows, keeping up to `components` principal axes (all by default).

        Zero-variance directions cannot be whitened and are dropped, so empty input or identical
        vectors give a model with no components.
        """
        arrays = (
            np.zeros(0, object),
            np.zeros((0, 0), object),
            np.zeros(0),
            np.zeros((0, 0)),
        )
        return cls(grid, 0, *arrays).including(embeddings, components, vector_col)

    def including(
        self,
        embeddings: DataFrame,
        components: int | None = None,
        vector_col: str = "embedding",
    ) -> "Whitening":
        """Return a model updated incrementally with new rows, without rereading earlier ones.

        The result is bit-identical to a single `fit` on all rows.
        """
        valid_df = _filter_finite_vectors(embeddings, vector_col)
        num_added, max_size = valid_df.agg(
            F.count("*"), F.max(F.size(vector_col))
        ).first()
        num_rows = self.rows + num_added
        dimensions = max(max_size or 0, len(self.sums))
        if not dimensions:
            return Whitening(
                self.grid, num_rows, self.sums, self.scatter, self.variances, self.axes
            )
        sums, products = self._raw_moments(dimensions)
        if num_added:
            quantized = valid_df.select(
                self.grid.place(vector_col, dimensions).alias("vector")
            )
            new_sums = _dimension_sums(quantized)
            sums += new_sums
            products += _product_sums(
                num_added, new_sums, _polarised_scatter(quantized, num_added, new_sums)
            )
        scatter = num_rows * products - np.outer(sums, sums)
        eigenpairs = _principal_axes(_covariance(num_rows, scatter), components)
        return Whitening(self.grid, num_rows, sums, scatter, *eigenpairs)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file, so later jobs whiten along identical axes."""
        arrays = {name: getattr(self, name).tolist() for name in _ARRAY_TYPES}
        model = {"grid": astuple(self.grid), "rows": self.rows, **arrays}
        Location(spark, path).write_text(json.dumps(model))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a model written by `save`. The round trip is lossless."""
        model = json.loads(Location(spark, path).read_text())
        arrays = {
            name: np.array(model[name], dtype) for name, dtype in _ARRAY_TYPES.items()
        }
        dimensions = len(model["sums"])
        components = len(model["variances"])
        arrays["scatter"] = arrays["scatter"].reshape(dimensions, dimensions)
        arrays["axes"] = arrays["axes"].reshape(dimensions, components)
        return cls(FixedPointFormat(*model["grid"]), model["rows"], **arrays)

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance in quantized units, with each entry rounded only once."""
        return _covariance(self.rows, self.scatter)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.covariance)

    def whiten(self, embeddings: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Add or replace the `whitened` column, an array with one value per component.

        It is null for vectors with more dimensions than the model was fitted on.
        """
        dimensions = len(self.sums)
        valid_df = _filter_finite_vectors(embeddings, vector_col)
        projected = self._projected(
            self.grid.place(F.slice(vector_col, 1, dimensions), dimensions)
        )
        return valid_df.withColumn(
            "whitened", F.when(F.size(vector_col) <= dimensions, projected)
        )

    def deviation(self, vector_col: str = "embedding") -> Column:
        """Return the squared distance from the mean in quantized units, times ``rows**2``.

        The result is an exact integer, or null if it overflows a long.
        """

        def scaled_diff(value: Column, mean: Column) -> Column:
            return F.try_subtract(
                F.try_multiply(value - mean[0], F.lit(self.rows)), mean[1]
            )

        def add_square(acc: Column, value: Column) -> Column:
            return F.try_add(acc, F.try_multiply(value, value))

        means = nested_literal(
            [divmod(total, self.rows) for total in self.sums], "array<array<long>>"
        )
        diffs = F.zip_with(
            self.grid.place(vector_col, len(self.sums)), means, scaled_diff
        )
        return F.aggregate(diffs, F.lit(0).cast("long"), add_square)

    def identity_error(self, whitened: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        It is computed on the given `whiten` output, so on new data it measures drift. Returns 0
        for empty input.
        """
        num_components = len(self.variances)
        vectors = whitened.selectExpr("whitened AS vector").dropna()
        partial_sums = vectors.mapInArrow(summed_products, "cell long, total double")
        products = np.zeros((num_components + 1, num_components + 1))
        for cell, total in partial_sums.groupBy("cell").sum("total").collect():
            products.flat[cell] = total
        if not products[0, 0]:
            return 0.0
        moments = products / products[0, 0]
        covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        return float(np.abs(covariance - np.eye(num_components)).max(initial=0))

    def _raw_moments(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sums of values and of their products, with vectors zero-padded to `dimensions`."""
        fitted_dims = len(self.sums)
        sums = np.full(dimensions, self.rows * self.grid.zero_point, object)
        scatter = np.zeros((dimensions, dimensions), object)
        sums[:fitted_dims], scatter[:fitted_dims, :fitted_dims] = (
            self.sums,
            self.scatter,
        )
        return sums, _product_sums(self.rows, sums, scatter)

    def _projected(self, quantized: Column) -> Column:
        if not len(self.variances):
            return F.array().cast("array<double>")
        # Subtract the integer part of the mean first to preserve precision far from the origin.
        mean_floor = (self.sums // self.rows).astype(np.int64)
        mean_fraction = (self.sums % self.rows / self.rows).astype(np.float64)
        weights = self.axes / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def project(batch: pa.Array) -> pa.Array:
            values = (as_matrix(batch, np.int64) - mean_floor - mean_fraction) @ weights
            lists = pa.FixedSizeListArray.from_arrays(values.ravel(), weights.shape[1])
            return lists.cast(pa.list_(pa.float64()))

        return project(quantized)


def _filter_finite_vectors(embeddings: DataFrame, vector_col: str) -> DataFrame:
    return embeddings.filter(
        F.forall(vector_col, lambda value: F.abs(value) < float("inf"))
    )


def _dimension_sums(quantized: DataFrame) -> np.ndarray:
    by_dimension = quantized.selectExpr(
        "posexplode(vector) AS (dimension, value)"
    ).groupBy("dimension")
    totals = by_dimension.agg(F.sum(F.col("value").cast("decimal(38, 0)"))).collect()
    return np.array([int(total) for _, total in sorted(totals)], object)


def _polarised_scatter(
    quantized: DataFrame, num_rows: int, sums: np.ndarray
) -> np.ndarray:
    """Compute the exact covariance times ``num_rows**2`` using the polarisation identity.

    Tasks centre on the integer part of the mean, which keeps their values small regardless of
    the row count. The variances are then corrected exactly for the fractional part on the driver.
    """
    sum_squares = partial(squared_pair_sums, centre=(sums // num_rows).astype(np.int64))
    schema = "first long, second long, high decimal(38, 0), low decimal(38, 0)"
    pair_totals = (
        quantized.mapInArrow(sum_squares, schema)
        .groupBy("first", "second")
        .sum("high", "low")
    )
    squares = np.zeros((len(sums), len(sums)), object)
    for batch in pair_totals.toArrow().to_batches():
        for i, j, high, low in zip(*batch.to_pydict().values()):
            squares[i, j] = squares[j, i] = int(high) * SUM_BASE + int(low)

    # These variances are all scaled by num_rows**2.
    pair_variances = (
        num_rows * squares - np.add.outer(sums % num_rows, sums % num_rows) ** 2
    )
    dimension_variances = pair_variances.diagonal() // 4
    return (
        pair_variances - np.add.outer(dimension_variances, dimension_variances)
    ) // 2


def _product_sums(num_rows: int, sums: np.ndarray, scatter: np.ndarray) -> np.ndarray:
    return (scatter + np.outer(sums, sums)) // max(num_rows, 1)


def _covariance(num_rows: int, scatter: np.ndarray) -> np.ndarray:
    return (scatter / num_rows**2).astype(np.float64)


def _principal_axes(
    covariance: np.ndarray, max_components: int | None
) -> tuple[np.ndarray, np.ndarray]:
    variances, axes = np.linalg.eigh(covariance)
    top_indices = np.flatnonzero(variances > _MIN_VARIANCE_RATIO * variances[-1])[::-1][
        :max_components
    ]
    largest_entries = axes[np.abs(axes).argmax(axis=0), range(len(axes))]
    return variances[top_indices], (axes * np.sign(largest_entries))[:, top_indices]
