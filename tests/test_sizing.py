"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

from tests.support import create_duckdb_views
from tradepanel.operators.sizing import QUANTILES
from tradepanel.queries import reporting


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = create_duckdb_views(data_dir).sql("""
        SELECT partner, coalesce(year, 0), count(*), count(DISTINCT product),
               count(DISTINCT (reporter, trade_flow_name, product))
        FROM (SELECT *, upper(country_id) AS partner, month_id // 100 AS year,
                     left(product_id, 4) AS product FROM customs_lines)
        WHERE (month_id || trade_flow_name || partner || product) IS NOT NULL
        GROUP BY partner, ROLLUP (year)
    """)
    exact_counts = {row[:2]: row[2:] for row in exact.fetchall()}
    estimates = reporting.approx_partner_diversity(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact_counts)
    for row in estimates:
        n_lines, n_products, n_series = exact_counts[row[:2]]
        assert row.n_lines == n_lines
        assert abs(row.approx_products - n_products) <= max(0.05 * n_products, 2)
        assert abs(row.approx_series - n_series) <= max(0.05 * n_series, 2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = create_duckdb_views(data_dir).sql("""
        SELECT reporter, trade_flow_name, product_id[:2], list(trade_value ORDER BY trade_value)
        FROM customs_lines WHERE (trade_flow_name || product_id || trade_value) IS NOT NULL
        GROUP BY ALL
    """)
    values_by_group = {row[:3]: row[3] for row in exact.fetchall()}
    estimates = reporting.approx_value_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(values_by_group)
    for row in estimates:
        values = values_by_group[row[:3]]
        assert (row.n_lines, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        tolerance = 0.005 * len(values) + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )
