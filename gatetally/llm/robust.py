"""Minimum covariance determinant (MCD) estimation for many groups at once, using DataFrames.

A group's estimate is the mean and covariance of the subset of its points, the *support*, whose
covariance has the smallest determinant, which makes it robust to outliers. It is computed by
concentration steps (C-steps) from two deterministic initial estimates (Rousseeuw and Van Driessen,
"A Fast Algorithm for the Minimum Covariance Determinant Estimator", 1999).

Each step needs sums over each group's nearest points. Instead of sorting a group, it pre-aggregates
the points into narrow distance buckets before the shuffle and then takes the nearest buckets, so a
group of any size reduces to a few hundred rows.
"""

import math
from collections.abc import Mapping
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatetally.llm.storage import materialise_table

# A fit is a few hundred bytes.
MAX_BROADCAST_FITS = 100_000
_SHELLS_PER_UNIT = 64
_REWEIGHTING_QUANTILE = 0.975


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series for the lower incomplete gamma function."""
    shape, half = dof / 2, value / 2
    if half <= 0:
        return 0.0
    powers = (shape + term for term in range(int(2 * half) + 60))
    return sum(math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers)


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the squared Mahalanobis distance that bounds a Gaussian point with ``probability``."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        if chi_square_cdf(middle, dof) < probability:
            low = middle
        else:
            high = middle
    return high


class MinimumCovarianceDeterminant:
    """MCD estimator for points grouped by ``scope``, with a feature column per key of ``floors``.

    Each floor is a standard deviation whose square is added to the covariance diagonal. Without it,
    a mostly zero feature would make the matrix singular and any non-zero value an outlier.
    """

    def __init__(
        self,
        floors: Mapping[str, float],
        support: float = 0.75,
        tolerance: float = 0.02,
        max_steps: int = 20,
    ):
        if not 0.5 <= support < 1 or min(floors.values()) <= 0:
            raise ValueError(
                "the support is at least 0.5 and below 1, and floors are positive"
            )
        self._floors = dict(floors)
        self._support = support
        self._tolerance = tolerance
        self._max_steps = max_steps
        self._size = n_features = len(floors)
        x = [F.col(name) for name in floors]
        pairs = list(combinations_with_replacement(range(n_features), 2))
        self._terms = (
            {"weight": F.lit(1.0)}
            | {f"sum_{i}": x[i] for i in range(n_features)}
            | {f"sum_{i}_{j}": x[i] * x[j] for i, j in pairs}
        )
        self._sums = [F.sum(term).alias(name) for name, term in self._terms.items()]
        diff = [x[i] - F.col("center")[i] for i in range(n_features)]
        self._squared_distance = sum(
            (1 if i == j else 2)
            * F.col("precision")[i * n_features + j]
            * diff[i]
            * diff[j]
            for i, j in pairs
        )

    def fit(self, points: DataFrame, min_points: int) -> DataFrame:
        """Fit a ``center`` and flattened ``precision`` matrix for each scope with enough points."""
        fits = materialise_table(self._starts(points, min_points))
        use_broadcast = fits.count() <= MAX_BROADCAST_FITS
        estimate = self._estimate(self._consistency(self._support))
        for _ in range(self._max_steps):
            sums = self._inner_sums(self._distances(points, fits, use_broadcast))
            fits = sums.select("scope", "start", "before", estimate)
            fits = materialise_table(fits.select("scope", "start", "before", "fit.*"))
            if fits.filter(
                F.col("before") - F.col("log_det") > self._tolerance
            ).isEmpty():
                break

        best = F.min_by(
            F.struct("center", "precision"), F.struct(F.round("log_det", 6), "start")
        )
        best = fits.groupBy("scope").agg(best.alias("fit")).select("scope", "fit.*")
        # Standard MCD reweighting step: refit on all inliers of the best fit.
        threshold = chi_square_quantile(_REWEIGHTING_QUANTILE, self._size)
        inliers = self._distances(points, best, use_broadcast).filter(
            F.col("squared_distance") <= threshold
        )
        estimate = self._estimate(self._consistency(_REWEIGHTING_QUANTILE))
        sums = inliers.groupBy("scope").agg(*self._sums)
        return materialise_table(
            sums.select("scope", estimate).select("scope", "fit.*")
        )

    def distances(self, points: DataFrame, fits: DataFrame) -> DataFrame:
        """Add each point's ``squared_distance`` from its scope's fit, dropping points with no fit."""
        return self._distances(points, fits, fits.count() <= MAX_BROADCAST_FITS)

    def _distances(
        self, points: DataFrame, fits: DataFrame, use_broadcast: bool
    ) -> DataFrame:
        joined = points.join(F.broadcast(fits) if use_broadcast else fits, "scope")
        return joined.withColumn(
            "squared_distance", F.greatest(self._squared_distance, F.lit(0.0))
        )

    def _consistency(self, fraction: float) -> float:
        """Return the covariance correction factor for the central ``fraction`` of Gaussian data."""
        return fraction / chi_square_cdf(
            chi_square_quantile(fraction, self._size), self._size + 2
        )

    def _starts(self, points: DataFrame, min_points: int) -> DataFrame:
        """Build two initial fits: the empirical estimate, and a diagonal one around the medians.

        Values are rounded to bound the memory used to compute a median.
        """
        medians = F.array(*(F.median(F.round(name, 2)) for name in self._floors))
        floors = list(self._floors.values())
        diagonal = [
            (i == j) / floor**2
            for i, floor in enumerate(floors)
            for j in range(self._size)
        ]
        initial_fits = F.array(
            F.struct("fit.center", "fit.precision"),
            F.struct(
                F.col("medians").alias("center"), F.lit(diagonal).alias("precision")
            ),
        )
        return (
            points.groupBy("scope")
            .agg(*self._sums, medians.alias("medians"))
            .filter(F.col("weight") >= min_points)
            .select("scope", "medians", self._estimate(1.0))
            .select("scope", F.posexplode(initial_fits).alias("start", "fit"))
            .select("scope", "start", "fit.*", F.lit(math.inf).alias("log_det"))
        )

    def _inner_sums(self, distances: DataFrame) -> DataFrame:
        """Sum over each fit's nearest points, giving the boundary bucket a fractional weight."""
        fit_key = ["scope", "start", "before"]
        bucket = F.floor(F.log1p("squared_distance") * _SHELLS_PER_UNIT).alias("shell")
        fit_window = Window.partitionBy(*fit_key)
        preceding_weight = F.sum("weight").over(fit_window.orderBy("shell")) - F.col(
            "weight"
        )
        remaining_weight = (
            self._support * F.sum("weight").over(fit_window) - preceding_weight
        )
        return (
            distances.withColumn("before", F.col("log_det"))
            .groupBy(*fit_key, bucket)
            .agg(*self._sums)
            .withColumn("part", F.least(remaining_weight / F.col("weight"), F.lit(1.0)))
            .filter("part > 0")
            .groupBy(*fit_key)
            .agg(*(F.expr(f"sum(part * {name}) as {name}") for name in self._terms))
        )

    def _estimate(self, correction: float) -> Column:
        """Build the ``fit`` struct of ``center``, ``precision`` and ``log_det`` from the sums."""
        means = [f"(sum_{i} / weight)" for i in range(self._size)]
        covariance = [
            f"(sum_{min(i, j)}_{max(i, j)} / weight - {means[i]} * {means[j]}) * {correction}D"
            f" + {(i == j) * floor**2}D"
            for i, floor in enumerate(self._floors.values())
            for j in range(self._size)
        ]
        center, matrix = (
            F.expr(f"array({', '.join(cells)})") for cells in (means, covariance)
        )
        return _invert_matrix(matrix, self._size, center).alias("fit")


def _invert_matrix(matrix: Column, size: int, center: Column) -> Column:
    """Invert ``matrix`` by in-place Gauss-Jordan elimination and return the fit struct.

    The matrix is positive definite, so no row swaps are needed.
    """

    def eliminate(state: Column, k: Column) -> Column:
        cells = state["precision"]
        pivot = cells[k * size + k]

        def update_cell(cell: Column, index: Column) -> Column:
            i, j = (index / size).cast("int"), index % size
            return (
                F.when((i == k) & (j == k), 1 / pivot)
                .when(i == k, cell / pivot)
                .when(j == k, -cell / pivot)
                .otherwise(cell - cells[i * size + k] * cells[k * size + j] / pivot)
            )

        return build_fit(
            state["center"],
            F.transform(cells, update_cell),
            state["log_det"] + F.log(pivot),
        )

    def build_fit(mean: Column, cells: Column, log_det: Column) -> Column:
        return F.struct(
            mean.alias("center"), cells.alias("precision"), log_det.alias("log_det")
        )

    return F.aggregate(
        F.lit(list(range(size))), build_fit(center, matrix, F.lit(0.0)), eliminate
    )
