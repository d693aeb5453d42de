"""Tests for the shuffle and storage volume of model fitting. All data is synthetic."""

import re
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tradepanel.operators import series

MONTHS, LAGS = 24, (1, 3, 6)
FEATURE_COLUMNS = [f"figure_{i}" for i in range(12)]


def generate_panel_df(
    spark, n_series, feature_key="country_id", columns=FEATURE_COLUMNS
):
    """Generate series for two partners, with ties and nulls in both trade values and features."""

    def random_value_expr(modulus, *seeds):
        return f"double(nullif(pmod(xxhash64({', '.join(seeds)}), {modulus}), 1))"

    df = spark.range(n_series * MONTHS, numPartitions=2).selectExpr(
        "'QBA' AS reporter",
        f"string(id div {MONTHS}) AS product_id_hs4",
        f"string(id div {MONTHS} % 2) AS country_id",
        "'Export' AS trade_flow_name",
        f"int(202101 + id % {MONTHS} div 12 * 100 + id % 12) AS month_id",
        f"IF(id % 5 < 2, 0, {random_value_expr(90, 'id')}) AS trade_value",
        "id AS row_no",
    )
    feature_exprs = [
        f"{random_value_expr(9, feature_key, 'month_id', repr(name))} AS {name}"
        for name in columns
    ]
    return df.selectExpr("*", *feature_exprs)


def test_histories_are_clustered_by_partner(spark):
    panel_df = (
        generate_panel_df(spark, 600, columns=[])
        .selectExpr("*", "array(1D) AS exog")
        .coalesce(1)
    )
    partners = [
        row.country_id
        for row in series._collect_deduplicated_histories(panel_df).collect()
    ]
    assert [len(list(group)) for _, group in groupby(partners)] == [300, 300]
