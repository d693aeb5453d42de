"""DuckDB SQL equivalents of the final `streams` outputs, over views named after source tables."""

from tradepanel.queries.baselines_sql import (
    DEDUPLICATED_PANEL,
    KEY,
    baseline_sql,
    error,
)
from tradepanel.queries.enrichment_sql import month_id_sql, with_macro
from tradepanel.queries.preparation_sql import (
    IS_COMPLETE_LINE,
    MONTHLY_EXTRACT_ROWS,
    zero_pad_sql,
    singularize_flow_sql,
)
from tradepanel.queries.submitting_sql import ACTUALS, ENTRY_FORECASTS, SUBMISSION_KEY

_MONTH_START = "make_date(month_id // 100, month_id % 100, 1)"

ENRICHED_LINES = with_macro("""
    SELECT reporter, month_id, trade_flow_name, country_id, product_id,
           left(product_id, 4) AS product_id_hs4, product_name_hs4, trade_value
    FROM customs_lines LEFT JOIN (
        FROM hs4_names QUALIFY row_no = max(row_no) OVER (PARTITION BY product_id_hs4)
    ) names ON left(product_id, 4) = names.product_id_hs4
    WHERE (month_id || trade_flow_name || country_id || product_id) IS NOT NULL
""")

DAILY_DELIVERIES = f"""
    SELECT reporter, landed_at::DATE AS landed_on, count(*) AS n_lines,
           count(*) FILTER (NOT {IS_COMPLETE_LINE}) AS n_incomplete,
           count(*) FILTER (landed_at >= {_MONTH_START} + INTERVAL 3 MONTH) AS n_late,
           min(month_id) AS oldest_month, coalesce(sum(trade_value), 0) AS total_value
    FROM customs_lines GROUP BY 1, 2
"""

YEARLY_TABLE_CONTENTS = f"""
    SELECT reporter, file_year, flow, count(DISTINCT file_name) AS n_files, count(*) AS n_rows,
           coalesce(sum(primary_value), 0) AS total_value
    FROM ({MONTHLY_EXTRACT_ROWS}) GROUP BY ALL
"""

DISTINCT_EXTRACT_ROWS = f"""
    SELECT DISTINCT reporter, period_id AS month_id, {singularize_flow_sql("flow_desc")} AS trade_flow_name,
           upper(partner_iso) AS country_id, {zero_pad_sql("cmd_code")} AS product_id_hs4,
           primary_value AS trade_value, qty AS quantity
    FROM extract_rows WHERE coalesce(upper(partner_iso), '') NOT IN ('W00', 'S19')
"""

MONTH_END_PRICES = f"""
    SELECT series_code, {month_id_sql("obs_date")} AS month_id,
           {month_id_sql("last_day(obs_date) + 1")} AS month_id_join, obs_date, price,
           count(*) OVER in_month AS n_obs
    FROM commodity_obs JOIN commodity_catalog USING (series_code)
    WHERE obs_date IS NOT NULL AND price IS NOT NULL
    WINDOW in_month AS (PARTITION BY series_code, last_day(obs_date))
    QUALIFY row_number() OVER (in_month ORDER BY obs_date DESC, row_no DESC) = 1
"""

_FULL_HISTORIES = f"""
    SELECT {KEY}, month_id, trade_value,
           max({month_id_sql(f"{_MONTH_START} + INTERVAL 1 MONTH")}) OVER (PARTITION BY {KEY}) AS target
    FROM ({DEDUPLICATED_PANEL}) WHERE month_id >= 202101
"""

CURRENT_BASELINES = f"""
    SELECT {KEY}, n_rows, last_obs_month, target AS month_id, base
    FROM ({baseline_sql(_FULL_HISTORIES)})
    JOIN (SELECT {KEY}, max(month_id) AS last_obs_month FROM trade_panel GROUP BY ALL) USING ({KEY})
"""

SCORES_BY_REPORTER = f"""
    SELECT entry_name, country1, count(*) AS n_matched, count({error("p", "y")}) AS n_scored,
           avg({error("p", "y")}) AS smape
    FROM ({ENTRY_FORECASTS}) JOIN ({ACTUALS}) USING ({SUBMISSION_KEY}) GROUP BY 1, 2
"""
