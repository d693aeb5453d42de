"""Test approximate distributed Spearman correlations against exact results."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import collect_sorted_rows
from tradepanel.queries import modelling

MEASURES = [
    "smooth",
    "tied",
    "narrow",
    "rare",
    "constant",
    "absent",
    "far",
    "constant_if_rare",
]


@pytest.fixture(scope="module")
def observations():
    rng, size = np.random.default_rng(3), 2400
    y = np.round(rng.lognormal(6, 2, size))
    y[rng.random(size) < 0.4] = 0
    y[rng.random(size) < 0.05] *= -1
    group = rng.choice(
        ["large", "clustered", "flat", "tiny"], size, p=[0.75, 0.2, 0.045, 0.005]
    )
    y[group == "clustered"] += 1e9
    y[group == "flat"] = 7
    is_rare = rng.random(size) < 0.02
    columns = {
        "smooth": np.arcsinh(y) + rng.normal(0, 3, size),
        "tied": (y > 300) + rng.integers(0, 2, size) * 1.0,
        "narrow": np.where((y > 400) & (y < 440), y % 7, np.nan),
        "rare": np.where(is_rare, rng.random(size), np.nan),
        "constant": 0.1,
        "absent": np.nan,
        "far": np.where(rng.random(size) < 0.7, 1e6 + rng.random(size), np.nan),
        "constant_if_rare": np.where(is_rare, 0.3, rng.normal(1e5, 1, size)),
    }
    return pd.DataFrame({"group": group, "y": y + 0.0, **columns})


def brute_force_spearman(observations):
    for group, group_df in observations.groupby("group"):
        for measure_index, name in enumerate(MEASURES):
            pairs = group_df[["y", name]].dropna()
            if len(pairs):
                rho = (
                    pairs.rank().corr().iloc[0, 1]
                    if pairs.nunique().min() > 1
                    else None
                )
                yield group, measure_index, len(pairs), rho


def test_approx_spearman_is_within_tolerance_of_exact(spark, data_dir):
    estimates = collect_sorted_rows(modelling.approx_lagged_spearman(spark, data_dir))
    assert_within_tolerance(
        estimates, collect_sorted_rows(modelling.lagged_spearman(spark, data_dir))
    )


def assert_within_tolerance(estimates, exact):
    assert [row[:-1] for row in estimates] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimates] == pytest.approx(
        [row[-1] for row in exact], abs=0.02
    )
