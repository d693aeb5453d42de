"""DuckDB SQL equivalents of the `reporting` queries, over views named after the source tables."""

from tradepanel.queries.preparation_sql import (
    HARMONIZED_FEEDS,
    IS_COMPLETE_LINE,
    PREPARED_TRADE,
)

PRODUCT_DIVERSITY = f"""
    SELECT reporter, month_id, country_id, country_name,
           count(DISTINCT left(product_id, 4)) AS nb_product,
           count(DISTINCT left(product_id, 4)) FILTER (trade_flow_name = 'Exports') AS nb_export,
           count(DISTINCT left(product_id, 4)) FILTER (trade_flow_name = 'Imports') AS nb_import,
           nb_product > 200 AS kept
    FROM customs_lines WHERE {IS_COMPLETE_LINE} GROUP BY 1, 2, 3, 4
"""

THRESHOLD_SWEEP = f"""
    WITH partner_months AS (
        SELECT reporter, country_id, count(DISTINCT left(product_id, 4)) AS nb_product,
               count(DISTINCT (trade_flow_name, left(product_id, 4))) AS n_rows,
               sum(trade_value) AS total_value
        FROM customs_lines WHERE {IS_COMPLETE_LINE}
        GROUP BY reporter, month_id, country_id, country_name
    ), choices AS (
        SELECT reporter, unnest([0, 50, 100, 150, 200, 250, 300, 400]) AS min_products
        FROM (SELECT DISTINCT reporter FROM customs_lines)
    )
    SELECT choices.reporter, min_products, coalesce(sum(n_rows), 0)::BIGINT AS n_rows,
           count(DISTINCT country_id) AS n_partners, count(country_id) AS n_partner_months,
           coalesce(sum(total_value), 0) AS total_value
    FROM choices LEFT JOIN partner_months
        ON choices.reporter = partner_months.reporter AND nb_product > min_products
    GROUP BY 1, 2
"""

TOP_PARTNERS_MONTHLY = """
    SELECT reporter, month_id, trade_flow_name, country_id, country_name,
           coalesce(sum(trade_value), 0) AS total_value,
           row_number() OVER (PARTITION BY reporter, month_id, trade_flow_name
                              ORDER BY total_value DESC, country_name, country_id)::INTEGER
               AS partner_rank
    FROM customs_lines
    WHERE month_id IS NOT NULL AND trade_flow_name IS NOT NULL AND country_id IS NOT NULL
      AND country_name IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5 QUALIFY partner_rank <= 30
"""

TOP_PARTNERS_OVERALL = f"""
    SELECT reporter, country_id, sum(trade_value) AS total_value,
           row_number() OVER (PARTITION BY reporter ORDER BY total_value DESC, country_id)::INTEGER
               AS partner_rank
    FROM ({PREPARED_TRADE}) GROUP BY 1, 2 QUALIFY partner_rank <= 20
"""

TOP_PARTNERS_BY_PRODUCT = """
    SELECT reporter, product_id_hs4, country_id, trade_flow_name,
           coalesce(sum(trade_value), 0) AS total_value,
           row_number() OVER (PARTITION BY reporter, product_id_hs4, trade_flow_name
                              ORDER BY total_value DESC, country_id)::INTEGER AS partner_rank
    FROM trade_panel WHERE month_id = 202509 GROUP BY 1, 2, 3, 4 QUALIFY partner_rank <= 20
"""

SUBMISSION_SCOPE = """
    WITH used AS (
        SELECT reporter, trade_flow_name[:-2] AS trade_flow_name, upper(country_id) AS country_id,
               count(DISTINCT left(product_id, 4)) OVER (PARTITION BY reporter, upper(country_id))
                   AS nb_product,
               trade_value
        FROM customs_lines
        WHERE month_id BETWEEN 202401 AND 202412 AND trade_flow_name IN ('Exports', 'Imports')
          AND country_id IS NOT NULL AND product_id IS NOT NULL
    )
    SELECT reporter, trade_flow_name, country_id, nb_product,
           coalesce(sum(trade_value), 0) AS total_value,
           row_number() OVER (PARTITION BY reporter, trade_flow_name
                              ORDER BY total_value DESC, country_id)::INTEGER AS partner_rank
    FROM used WHERE nb_product >= 200 GROUP BY 1, 2, 3, 4 QUALIFY partner_rank <= 20
"""

TRADE_BALANCE = f"""
    SELECT reporter, month_id // 100 AS trade_year,
           coalesce(sum(trade_value) FILTER (trade_flow_name = 'Exports'), 0) AS export_value,
           coalesce(sum(trade_value) FILTER (trade_flow_name = 'Imports'), 0) AS import_value,
           export_value - import_value AS balance
    FROM ({PREPARED_TRADE}) GROUP BY 1, 2
"""

MONTHLY_TOTALS = f"""
    SELECT reporter, month_id, sum(trade_value) AS total_value FROM ({PREPARED_TRADE}) GROUP BY 1, 2
"""

PARTNER_HISTORY = f"""
    SELECT reporter, month_id, product_id_hs4, trade_flow_name, country_id, country_name,
           product_name_hs4, trade_value,
           row_number() OVER (PARTITION BY reporter
                              ORDER BY month_id, product_id_hs4, trade_flow_name, country_name)
               AS row_position
    FROM ({PREPARED_TRADE}) WHERE country_id = 'xav'
"""

PRODUCT_TRENDS = f"""
    WITH totals AS (
        SELECT reporter, trade_flow_name, product_id_hs4, month_id,
               coalesce(sum(trade_value), 0) AS total_value
        FROM ({HARMONIZED_FEEDS}) GROUP BY ALL
    )
    SELECT reporter, trade_flow_name, product_id_hs4, this.month_id, this.total_value,
           max(other.total_value) FILTER (other.month_id = this.month_id - 100) AS year_ago_value,
           CASE WHEN year_ago_value > 0 THEN this.total_value / year_ago_value - 1 END AS growth,
           sum(other.total_value)
               FILTER (other.month_id > this.month_id - 100 AND other.month_id <= this.month_id)
               AS trailing_value
    FROM totals this JOIN totals other USING (reporter, trade_flow_name, product_id_hs4)
    GROUP BY 1, 2, 3, 4, 5
"""

MAJOR_LANES = """
    SELECT reporter, upper(country_id) AS country_id, left(product_id, 4) AS product_id_hs4,
           sum(trade_value) / sum(sum(trade_value)) OVER (PARTITION BY reporter) AS approx_share
    FROM customs_lines WHERE country_id IS NOT NULL AND product_id IS NOT NULL AND trade_value > 0
    GROUP BY 1, 2, 3 QUALIFY approx_share >= 0.002
"""
