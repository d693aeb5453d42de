"""DuckDB SQL equivalents of the `quality` queries, over views named after the source tables."""

from tradepanel.queries.baselines_sql import HISTORY, KEY
from tradepanel.queries.enrichment_sql import (
    INDICATOR_CANDIDATES,
    INDICATOR_COLUMN,
    IS_SELECTED_INDICATOR,
    MONTHLY_RATES,
    REER_CANDIDATES,
    month_id_sql,
)
from tradepanel.queries.modelling_sql import EXOGENOUS_COLUMNS
from tradepanel.queries.preparation_sql import (
    IS_COMPLETE_LINE,
    HAS_EXTRACT_KEYS,
    NORMALIZED_EXTRACTS,
    PREPARED_TRADE,
    zero_pad_sql,
)

_MEASURES = ["trade_value", *EXOGENOUS_COLUMNS]

STAGE_PROFILE = f"""
    WITH inputs AS (
        SELECT 'customs' AS feed, reporter, count(*) AS rows_read,
               count(DISTINCT (month_id, trade_flow_name, country_id, country_name, product_id[:4]))
                   FILTER ({IS_COMPLETE_LINE}) AS rows_before
        FROM customs_lines GROUP BY reporter
        UNION ALL
        SELECT 'extract', reporter, count(*), count(*) FILTER (qty >= 0 AND {HAS_EXTRACT_KEYS})
        FROM extract_rows GROUP BY reporter
    ), outputs AS (
        SELECT 'customs' AS feed, reporter, country_id, nb_product FROM ({PREPARED_TRADE})
        UNION ALL
        SELECT 'extract', reporter, country_id, nb_product FROM ({NORMALIZED_EXTRACTS})
    )
    SELECT feed, reporter, rows_read, rows_before, count(nb_product) AS rows_after,
           count(DISTINCT country_id) AS n_partners,
           min(nb_product) AS min_nb_product, max(nb_product) AS max_nb_product
    FROM inputs LEFT JOIN outputs USING (feed, reporter) GROUP BY ALL
"""

FEED_INVENTORY = """
    SELECT feed, reporter, field_name, field_value, count(*) AS n_rows FROM (
        SELECT 'customs' AS feed, reporter, unnest(['month', 'flow', 'year']) AS field_name,
               unnest([month_id::VARCHAR, trade_flow_name, left(month_id::VARCHAR, 4)])
                   AS field_value
        FROM customs_lines
        UNION ALL
        SELECT 'extract', reporter, unnest(['month', 'flow', 'year']),
               unnest([period_id::VARCHAR, flow_desc, ref_year::VARCHAR])
        FROM extract_rows
    ) GROUP BY ALL
"""

UNKNOWN_CODES = """
    SELECT reporter, 'product' AS code_kind, left(product_id, 4) AS code, count(*) AS n_lines,
           coalesce(sum(trade_value), 0) AS total_value
    FROM customs_lines ANTI JOIN hs4_names ON left(product_id, 4) = product_id_hs4 GROUP BY ALL
    UNION ALL
    SELECT reporter, 'partner', upper(country_id), count(*), coalesce(sum(trade_value), 0)
    FROM customs_lines ANTI JOIN indicators_long ON upper(country_id) = iso3 GROUP BY ALL
"""

WORLD_TOTAL_RECONCILIATION = f"""
    WITH latest AS (
        SELECT reporter, period_id AS month_id, flow_desc AS trade_flow_name,
               {zero_pad_sql("cmd_code")} AS product_id_hs4, upper(partner_iso) AS partner,
               first(primary_value ORDER BY landed_at DESC, primary_value DESC) AS figure
        FROM extract_rows WHERE {HAS_EXTRACT_KEYS} AND primary_value IS NOT NULL GROUP BY ALL
    )
    SELECT reporter, month_id, trade_flow_name, product_id_hs4,
           max(figure) FILTER (partner = 'W00') AS world_value,
           coalesce(sum(figure) FILTER (partner <> 'W00'), 0) AS partner_value,
           count(*) - 1 AS n_partners, world_value - partner_value AS difference,
           100 * abs(difference) <= abs(world_value) AS agrees
    FROM latest GROUP BY 1, 2, 3, 4 HAVING bool_or(partner = 'W00')
"""

INDICATOR_INVENTORY = f"""
    SELECT indicator_name, price_type, s_adjustment, count(*) AS n_rows,
           count(obs_value) AS n_values, count(DISTINCT iso3) AS n_countries,
           coalesce({IS_SELECTED_INDICATOR}, false) AS selected,
           CASE WHEN selected THEN {INDICATOR_COLUMN} END AS target_column
    FROM indicators_long GROUP BY 1, 2, 3
"""

SOURCE_CONFLICTS = f"""
    SELECT column_name, country_id, month_id, count(*) AS n_candidates, min(figure) AS min_value,
           max(figure) AS max_value, arg_min(figure, row_no) AS used_value
    FROM (({INDICATOR_CANDIDATES}) UNION ALL ({REER_CANDIDATES}))
    WHERE column_name IS NOT NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT figure) > 1
"""

RATE_ISSUES = f"""
    WITH rates AS ({MONTHLY_RATES}), spine AS (
        SELECT currency, {month_id_sql("first_day")} AS month_id, last_day(first_day) AS month_end
        FROM (
            SELECT currency,
                   unnest(generate_series(DATE '2022-12-01', DATE '2024-11-01', INTERVAL 1 MONTH))
                       AS first_day
            FROM (SELECT DISTINCT currency FROM rates)
        )
    ), steps AS (
        SELECT *, lag(rate) OVER (PARTITION BY currency ORDER BY month_id) AS previous_rate
        FROM spine LEFT JOIN rates USING (currency, month_id)
    )
    SELECT currency, month_id, month_end,
           CASE WHEN rate IS NULL THEN 'missing' WHEN rate <= 0 THEN 'not_positive'
                WHEN previous_rate > 0
                     AND (rate > 1.25 * previous_rate OR rate < 0.8 * previous_rate) THEN 'jump'
           END AS issue,
           rate, previous_rate
    FROM steps WHERE issue IS NOT NULL
"""

DUPLICATE_KEYS = f"""
    SELECT {KEY}, month_id, count(*) AS n_rows, count(DISTINCT trade_value) AS n_values,
           min(trade_value) AS min_value, max(trade_value) AS max_value
    FROM trade_panel GROUP BY ALL HAVING count(*) > 1
"""

SERIES_GAPS = f"""
    WITH present AS (
        SELECT DISTINCT {KEY}, make_date(month_id // 100, month_id % 100, 1) AS earlier
        FROM trade_panel
    )
    SELECT {KEY}, {month_id_sql("earlier + INTERVAL 1 MONTH")} AS gap_start,
           {month_id_sql("later - INTERVAL 1 MONTH")} AS gap_end,
           (date_diff('month', earlier, later) - 1)::INTEGER AS n_months
    FROM (SELECT *, lead(earlier) OVER (PARTITION BY {KEY} ORDER BY earlier) AS later FROM present)
    WHERE n_months > 0
"""

VALUE_OUTLIERS = f"""
    WITH centred AS (
        SELECT *, median(ln(trade_value)) OVER (PARTITION BY {KEY}) AS centre
        FROM ({HISTORY}) WHERE trade_value > 0 QUALIFY count(*) OVER (PARTITION BY {KEY}) >= 12
    )
    SELECT {KEY}, month_id, trade_value, exp(centre) AS usual_value,
           0.6745 * (ln(trade_value) - centre)
               / nullif(median(abs(ln(trade_value) - centre)) OVER (PARTITION BY {KEY}), 0) AS score
    FROM centred QUALIFY abs(score) > 3.5
"""

MISSING_PATTERNS = f"""
    SELECT reporter, concat({", ".join(f"({name} IS NULL)::INTEGER" for name in _MEASURES)})
               AS pattern,
           count(*) AS n_rows, count(DISTINCT country_id) AS n_partners,
           min(month_id) AS first_month, max(month_id) AS last_month
    FROM trade_panel GROUP BY ALL
"""

CORRELATION_MATRIX = f"""
    WITH cells AS (
        FROM (
            SELECT reporter, row_no, unnest({_MEASURES}) AS name,
                   unnest(range({len(_MEASURES)})) AS place, unnest([{", ".join(_MEASURES)}]) AS x
            FROM trade_panel
        ) WHERE x IS NOT NULL
    )
    SELECT reporter, a.name AS column_a, b.name AS column_b, count(*) AS n_pairs,
           corr(a.x, b.x) AS correlation
    FROM cells a JOIN cells b USING (reporter, row_no) WHERE a.place < b.place
    GROUP BY 1, 2, 3 HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)
"""
