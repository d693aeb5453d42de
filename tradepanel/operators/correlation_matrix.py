"""Pearson correlations between all measures of a table, per group, in a single pass.

Correlations use pairwise-complete observations. Hundreds of `corr` aggregates would be too large
for Spark to compile, so each task computes partial moments with a few matrix products, and Spark
merges the results.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.functions import arrays
from tradepanel.functions.batches import matrix, summarise_chunks

_MOMENTS_SCHEMA = (
    "a BIGINT, b BIGINT, n DOUBLE, mean_a DOUBLE, mean_b DOUBLE,"
    " squares_a DOUBLE, squares_b DOUBLE, products DOUBLE"
)

# A ratio of centred to raw sum of squares below this indicates catastrophic cancellation.
_MIN_VARIANCE_RATIO = 1e-4


def compute_correlation_matrix(
    rows: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return a row per group and measure pair, in the order given, unless either is constant."""
    pair_keys = [*group_cols, "a", "b"]
    partial_moments = summarise_chunks(
        rows.selectExpr(*group_cols, f"{arrays.to_double_array(measures)} AS measures"),
        group_cols,
        _compute_moments,
        _MOMENTS_SCHEMA,
    )
    pair_window = Window.partitionBy(*pair_keys)
    pooled_means = {
        side: F.sum(F.col("n") * F.col(f"mean_{side}")).over(pair_window)
        / F.sum("n").over(pair_window)
        for side in "ab"
    }
    has_variance_sql = "(max(squares_{0}) > 0 OR min(mean_{0}) < max(mean_{0}))"
    norm_sql = "sqrt(sum(squares_{0} + n * shift_{0} * shift_{0}))"
    names = F.lit(list(measures))
    return (
        partial_moments.withColumns(
            {
                f"shift_{side}": F.col(f"mean_{side}") - pooled_means[side]
                for side in "ab"
            }
        )
        .groupBy(*pair_keys)
        .agg(
            F.expr("CAST(sum(n) AS BIGINT) AS n_pairs"),
            F.expr(
                f"{has_variance_sql.format('a')} AND {has_variance_sql.format('b')} AS both_vary"
            ),
            F.expr("sum(products + n * shift_a * shift_b) AS products"),
            F.expr(f"{norm_sql.format('a')} * {norm_sql.format('b')} AS spreads"),
        )
        .filter("both_vary")
        .select(
            *group_cols,
            *[
                F.get(names, F.col(side).cast("int")).alias(f"column_{side}")
                for side in "ab"
            ],
            "n_pairs",
            F.try_divide("products", "spreads").alias("correlation"),
        )
    )


def _compute_moments(_: tuple, rows: pa.Table) -> dict[str, np.ndarray]:
    """Compute the count, means and centred sums of each pair with a complete observation."""
    values = matrix(rows["measures"])
    is_observed = ~np.isnan(values)
    weights = is_observed.astype(float)
    # Shifting by an observed value keeps the sums small, and exactly 0 for a constant column.
    origin = values[is_observed.argmax(axis=0), np.arange(values.shape[1])]
    shifted = np.where(is_observed, values - origin, 0.0)
    counts = weights.T @ weights
    sums = shifted.T @ weights
    squares = (shifted**2).T @ weights

    a, b = np.nonzero(np.triu(counts, 1))
    n = counts[a, b]
    moments = {
        "mean_a": origin[a] + sums[a, b] / n,
        "mean_b": origin[b] + sums[b, a] / n,
        "squares_a": squares[a, b] - sums[a, b] ** 2 / n,
        "squares_b": squares[b, a] - sums[b, a] ** 2 / n,
        "products": (shifted.T @ shifted)[a, b] - sums[a, b] * sums[b, a] / n,
    }
    is_unstable = (moments["squares_a"] < _MIN_VARIANCE_RATIO * squares[a, b]) | (
        moments["squares_b"] < _MIN_VARIANCE_RATIO * squares[b, a]
    )
    for index in np.flatnonzero(is_unstable):
        col_idx = [a[index], b[index]]
        for name, value in _compute_pair_moments(
            values[:, col_idx][is_observed[:, col_idx].all(axis=1)]
        ).items():
            moments[name][index] = value
    return {"a": a, "b": b, "n": n, **moments}


def _compute_pair_moments(pairs: np.ndarray) -> dict[str, float]:
    shifted = pairs - pairs[0]
    centred = shifted - shifted.mean(axis=0)
    (mean_a, mean_b), products = pairs[0] + shifted.mean(axis=0), centred.T @ centred
    return {
        "mean_a": mean_a,
        "mean_b": mean_b,
        "squares_a": products[0, 0],
        "squares_b": products[1, 1],
        "products": products[0, 1],
    }
