"""Tests for the query plan properties needed to scale to large and skewed data."""

import re

import pytest

from tests.support import get_physical_plan, collect_sorted_rows
from tradepanel.operators import series
from tradepanel.queries import baselines, preparation, reporting


def count_shuffles(plan):
    return len(re.findall(r"[ -]Exchange ", plan))


def test_preparation_pushes_down_filters_prunes_columns_and_shuffles_twice(
    spark, small_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(preparation.prepare_trade(spark, small_dir))
    assert "IsNotNull(product_id)" in plan
    assert "region_code" not in plan and "landed_at" not in plan
    assert len(re.findall(r"Exchange hashpartitioning\(reporter", plan)) == 2


def test_partner_filter_is_pushed_down(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    assert "EqualTo(country_id,xav)" in get_physical_plan(
        reporting.partner_slice(spark, small_dir)
    )


def test_baseline_runs_in_jvm_and_prunes_exogenous_columns(spark, small_dir):
    plan = get_physical_plan(baselines.recursive_forecast(spark, small_dir))
    assert count_shuffles(plan) == 2
    assert (
        "gdp_constant_sa" not in plan and "Python" not in plan and "Arrow" not in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        preparation.merge_monthly_extracts,
        preparation.normalize_extracts,
    ],
)
def test_extract_rows_are_never_shuffled(spark, medium_dir, query):
    assert count_shuffles(get_physical_plan(query(spark, medium_dir))) == 0


@pytest.mark.parametrize("exogenous", [None, ["reer"]])
def test_collect_histories_deduplicates_by_month(spark, exogenous):
    panel_df = spark.range(200_000).selectExpr(
        "'QBA' AS reporter",
        "'0101' AS product_id_hs4",
        "'XAV' AS country_id",
        "'Export' AS trade_flow_name",
        "int(202101 + id % 2) AS month_id",
        "double(id) AS trade_value",
        "-id AS row_no",
        "1D AS reer",
    )
    histories_df = series.collect_histories(panel_df, exogenous)
    assert collect_sorted_rows(histories_df, "months", "amounts") == [
        ([202101, 202102], [199_998, 199_999])
    ]
