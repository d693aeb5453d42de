"""DuckDB SQL equivalents of the `enrichment` queries, over views named after the source tables."""

from tradepanel.queries.campaign import COMMODITIES, CURRENCIES
from tradepanel.queries.preparation_sql import (
    COMBINED_EXTRACT_ROWS,
    MONTHLY_EXTRACT_ROWS,
    NORMALIZED_EXTRACTS,
    PREPARED_TRADE,
    normalize_extracts_sql,
    zero_pad_sql,
    singularize_flow_sql,
)

_CUSTOMS_DATE_FILTER = "BETWEEN DATE '2022-12-31' AND DATE '2024-11-30'"
_PANEL_DATE_FILTER = "BETWEEN DATE '2020-12-31' AND DATE '2025-09-30'"
_ANY_DATE_FILTER = "IS NOT NULL"

_RATE_COLUMNS = [f"fx_{currency.lower()}" for currency in CURRENCIES]
_INDICATOR_COLUMNS = [
    "gdp_constant_sa",
    "final_consumption_constant_sa",
    "gross_capital_formation_constant_sa",
    "changes_inventories_constant_sa",
]


def month_id_sql(date_expr: str) -> str:
    """Return SQL converting a date expression to a YYYYMM integer."""
    return f"strftime({date_expr}, '%Y%m')::INTEGER"


def _rates_sql(date_filter: str) -> str:
    return f"""
    WITH answers AS (
        SELECT request_date, payload FROM fx_payloads
        WHERE base_currency = 'USD' AND request_date {date_filter}
          AND request_date = last_day(request_date) AND http_status = 200
          AND try(json_type(payload)) = 'OBJECT'
        QUALIFY row_number() OVER (
            PARTITION BY request_date ORDER BY landed_at DESC, payload DESC) = 1
    ), entries AS (
        SELECT *, unnest(json_keys(payload, '$.rates')) AS currency FROM answers
    )
    SELECT {month_id_sql("request_date")} AS month_id, {month_id_sql("request_date + 1")} AS month_id_join,
           currency, (payload -> 'rates' -> currency)::DOUBLE AS rate
    FROM entries
    WHERE json_type(payload -> 'rates' -> currency) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    """


def _prices_sql(date_filter: str) -> str:
    return f"""
    WITH kept AS (
        SELECT *, date_trunc('month', obs_date) AS month_start
        FROM commodity_obs JOIN commodity_catalog USING (series_code) WHERE obs_date {date_filter}
    ), spine AS (
        SELECT series_code, series_name, column_key,
               unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))
                   AS month_start
        FROM kept GROUP BY series_code, series_name, column_key
    ), closing AS (
        SELECT series_code, month_start, first(price ORDER BY obs_date DESC, row_no DESC) AS price
        FROM kept WHERE price IS NOT NULL GROUP BY ALL
    )
    SELECT series_code, series_name, column_key, {month_id_sql("month_start")} AS month_id,
           {month_id_sql("month_start + INTERVAL 1 MONTH")} AS month_id_join, price
    FROM spine LEFT JOIN closing USING (series_code, month_start)
    """


def _pivot_rates_sql(date_filter: str) -> str:
    columns = [
        f"max(rate) FILTER (currency = '{currency}') AS {column}"
        for currency, column in zip(CURRENCIES, _RATE_COLUMNS)
    ]
    return f"""
    SELECT month_id_join AS month_id, {", ".join(columns)} FROM ({_rates_sql(date_filter)}) GROUP BY 1
    """


def _pivot_prices_sql(date_filter: str) -> str:
    columns = ", ".join(
        f"max(price) FILTER (column_key = '{key}') AS {key}" for key in COMMODITIES
    )
    return f"SELECT month_id_join AS month_id, {columns} FROM ({_prices_sql(date_filter)}) GROUP BY 1"


def _join_market_sql(trade_sql: str, date_filter: str) -> str:
    return f"""
    SELECT * FROM ({trade_sql})
    LEFT JOIN ({_pivot_rates_sql(date_filter)}) USING (month_id)
    LEFT JOIN ({_pivot_prices_sql(date_filter)}) USING (month_id)
    """


MONTHLY_RATES = _rates_sql(_CUSTOMS_DATE_FILTER)

MONTHLY_PRICES = _prices_sql(_CUSTOMS_DATE_FILTER)

TRADE_WITH_MARKET = _join_market_sql(PREPARED_TRADE, _CUSTOMS_DATE_FILTER)

IS_SELECTED_INDICATOR = """(
    price_type = 'Constant prices' AND s_adjustment = 'Seasonally adjusted (SA)'
    AND (indicator_name ILIKE '%GDP%' OR indicator_name ILIKE '%consumption expenditure%'
         OR indicator_name ILIKE '%capital formation%' OR indicator_name ILIKE '%inventories%')
)"""

INDICATOR_COLUMN = """
    CASE WHEN indicator_name LIKE '%GDP%' OR indicator_name LIKE '%Gross domestic product%'
             THEN 'gdp_constant_sa'
         WHEN indicator_name LIKE '%Final consumption expenditure%'
             THEN 'final_consumption_constant_sa'
         WHEN indicator_name LIKE '%Gross capital formation%'
             THEN 'gross_capital_formation_constant_sa'
         WHEN indicator_name LIKE '%Changes in inventories%'
             THEN 'changes_inventories_constant_sa' END
"""

INDICATOR_CANDIDATES = f"""
    SELECT {INDICATOR_COLUMN} AS column_name, iso3 AS country_id, period_id AS month_id,
           obs_value AS figure, row_no
    FROM indicators_long
    WHERE iso3 IS NOT NULL AND period_id IS NOT NULL AND obs_value IS NOT NULL
      AND {IS_SELECTED_INDICATOR}
"""

REER_CANDIDATES = """
    SELECT 'reer' AS column_name, country_id, (label[2:5] || label[8:9])::INTEGER AS month_id,
           figure, row_no
    FROM (UNPIVOT reer_wide ON COLUMNS('^y[0-9]{4}_m[0-9]{2}$') INTO NAME label VALUE figure)
    WHERE country_id IS NOT NULL AND indicator_name ILIKE '%REER%'
"""

_FIRST_VALUE_AGGREGATES = ", ".join(
    f"arg_min(figure, row_no) FILTER (column_name = '{name}') AS {name}"
    for name in _INDICATOR_COLUMNS
)

INDICATORS_BY_MONTH = f"""
    SELECT country_id, month_id, {_FIRST_VALUE_AGGREGATES} FROM ({INDICATOR_CANDIDATES}) GROUP BY 1, 2
"""

REER_BY_MONTH = f"""
    SELECT country_id, month_id, arg_min(figure, row_no) AS reer
    FROM ({REER_CANDIDATES}) GROUP BY 1, 2
"""


def with_macro(trade_sql: str) -> str:
    """Return SQL that uppercases partner codes and left-joins their macro indicators and REER."""
    return f"""
    SELECT * FROM (SELECT * REPLACE (upper(country_id) AS country_id) FROM ({trade_sql}))
    LEFT JOIN ({INDICATORS_BY_MONTH}) USING (country_id, month_id)
    LEFT JOIN ({REER_BY_MONTH}) USING (country_id, month_id)
    """


TRADE_WITH_MACRO = with_macro(f"""
    SELECT 'extract' AS feed, * FROM ({NORMALIZED_EXTRACTS})
    UNION ALL BY NAME
    SELECT 'customs' AS feed, * FROM ({PREPARED_TRADE})
""")

FULLY_ENRICHED_TRADE = _join_market_sql(TRADE_WITH_MACRO, _ANY_DATE_FILTER)

ENRICHMENT_COVERAGE = f"""
    SELECT feed, reporter, month_id, count(*) AS n_rows,
           count(coalesce({", ".join(_INDICATOR_COLUMNS)})) AS with_indicator,
           count(reer) AS with_reer,
           count(coalesce({", ".join(_RATE_COLUMNS)})) AS with_rate,
           count(coalesce({", ".join(COMMODITIES)})) AS with_price
    FROM ({FULLY_ENRICHED_TRADE}) GROUP BY ALL
"""

ENRICHED_EXTRACT_FILES = with_macro(
    normalize_extracts_sql(
        f"(({MONTHLY_EXTRACT_ROWS}) UNION ALL ({COMBINED_EXTRACT_ROWS}))"
    )
)

MODELLING_PANEL = f"""
    WITH trade AS (
        SELECT DISTINCT * EXCLUDE (feed) REPLACE ({zero_pad_sql("product_id_hs4")} AS product_id_hs4)
        FROM ({TRADE_WITH_MACRO})
        WHERE country_id NOT IN ('W00', 'S19') AND country_name IS NOT NULL
    ), largest AS (
        SELECT reporter, month_id, trade_flow_name, country_name, country_id FROM trade
        GROUP BY 1, 2, 3, 4, 5
        QUALIFY row_number() OVER (
            PARTITION BY reporter, month_id, trade_flow_name
            ORDER BY coalesce(sum(trade_value), 0) DESC, country_name, country_id) <= 30
    ), observed AS (
        SELECT reporter, product_id_hs4, country_id,
               {singularize_flow_sql("trade_flow_name")} AS trade_flow_name, month_id, trade_value,
               {", ".join([*_INDICATOR_COLUMNS, "reer", *COMMODITIES])}
        FROM trade
        JOIN largest USING (reporter, month_id, trade_flow_name, country_name, country_id)
        LEFT JOIN ({_pivot_prices_sql(_PANEL_DATE_FILTER)}) USING (month_id)
    )
    SELECT * FROM observed
    UNION BY NAME
    SELECT reporter, product_id_hs4, country_id, trade_flow_name, 202510 AS month_id
    FROM observed GROUP BY 1, 2, 3, 4 HAVING NOT bool_or(observed.month_id = 202510)
"""
