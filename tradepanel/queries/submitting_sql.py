"""DuckDB SQL equivalents of the `submitting` queries that require no model fitting.

The queries run over views named after the source tables.
"""

from tradepanel.functions.months import month_range
from tradepanel.queries.baselines_sql import (
    BASELINE_FORECASTS,
    DEDUPLICATED_PANEL,
    KEY,
    baseline_sql,
    error,
)
from tradepanel.queries.preparation_sql import HARMONIZED_FEEDS, harmonize_feeds_sql
from tradepanel.queries.reporting_sql import SUBMISSION_SCOPE

SUBMISSION_KEY = "country1, country2, product_code, trade_flow"

_AS_SUBMISSION_KEY = """
    reporter AS country1, country_id AS country2, product_id_hs4 AS product_code,
    trade_flow_name AS trade_flow
"""

_IS_VALID_COUNTRY = """coalesce(
    regexp_full_match(country1, '[A-Z]{3}') AND regexp_full_match(country2, '[A-Z]{3}'), false)"""
_IS_VALID_PRODUCT = "coalesce(regexp_full_match(product_code, '[0-9]{4}'), false)"
_IS_VALID_FLOW = "coalesce(trade_flow IN ('Export', 'Import'), false)"
_IS_VALID_VALUE = r"""coalesce(regexp_full_match(value_text, '[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
    AND isfinite(TRY_CAST(value_text AS DOUBLE)), false)"""
_IS_VALID_KEY = f"({_IS_VALID_COUNTRY} AND {_IS_VALID_PRODUCT} AND {_IS_VALID_FLOW})"

ENTRY_FORECASTS = f"""
    SELECT entry_name, {SUBMISSION_KEY}, arg_min(value_text, row_no)::DOUBLE AS p
    FROM submission_rows WHERE {_IS_VALID_KEY} AND {_IS_VALID_VALUE} GROUP BY ALL
"""

ACTUALS = f"""
    SELECT {SUBMISSION_KEY}, trade_value AS y FROM published_actuals
    QUALIFY row_no = max(row_no) OVER (PARTITION BY {SUBMISSION_KEY})
        AND (country1 || country2 || product_code || trade_flow || trade_value) IS NOT NULL
"""

_NAIVE_FORECASTS = f"""
    SELECT {_AS_SUBMISSION_KEY}, trade_value AS naive FROM ({DEDUPLICATED_PANEL})
    WHERE month_id = 202507 AND trade_value IS NOT NULL
"""

BASELINE_SUBMISSION = f"""
    SELECT {_AS_SUBMISSION_KEY}, base AS trade_value FROM ({BASELINE_FORECASTS}) WHERE {_IS_VALID_KEY}
"""

VALIDATION_REPORT = f"""
    SELECT entry_name, count(*) AS n_rows,
           count(*) FILTER (NOT {_IS_VALID_COUNTRY}) AS bad_country,
           count(*) FILTER (NOT {_IS_VALID_PRODUCT}) AS bad_product,
           count(*) FILTER (NOT {_IS_VALID_FLOW}) AS bad_flow,
           count(*) FILTER (NOT {_IS_VALID_VALUE}) AS bad_value,
           count(*) FILTER (NOT ({_IS_VALID_KEY} AND {_IS_VALID_VALUE})) AS bad_rows,
           count(*) FILTER (occurrence = 2) AS repeated_keys,
           bad_rows = 0 AND repeated_keys = 0 AS is_valid
    FROM (
        SELECT *, row_number() OVER (PARTITION BY entry_name, {SUBMISSION_KEY}) AS occurrence
        FROM submission_rows
    ) GROUP BY entry_name
"""

ENTRY_SCORES = f"""
    SELECT entry_name, count(y) AS n_matched, count(p) - count(y) AS n_extra,
           (SELECT count(*) FROM ({ACTUALS})) - count(y) AS n_missing,
           count({error("p", "y")}) AS n_scored, avg({error("p", "y")}) AS smape
    FROM (SELECT DISTINCT entry_name FROM submission_rows)
    LEFT JOIN ({ENTRY_FORECASTS}) USING (entry_name)
    LEFT JOIN ({ACTUALS}) USING ({SUBMISSION_KEY})
    GROUP BY entry_name
"""

BASELINE_AGAINST_NAIVE = f"""
    SELECT country1 AS reporter, count(*) AS n_series, avg({error("base", "y")}) AS smape_forecast,
           avg({error("naive", "y")}) AS smape_naive,
           coalesce(smape_forecast < smape_naive, false) AS beats_naive
    FROM (SELECT {_AS_SUBMISSION_KEY}, base FROM ({BASELINE_FORECASTS}))
    JOIN ({_NAIVE_FORECASTS}) USING ({SUBMISSION_KEY}) JOIN ({ACTUALS}) USING ({SUBMISSION_KEY})
    GROUP BY country1
"""

LEADERBOARD = f"""
    WITH compared AS (
        SELECT entry_name, count(*) AS n_compared, avg({error("p", "y")}) AS smape_compared,
               avg({error("naive", "y")}) AS smape_naive
        FROM ({ENTRY_FORECASTS}) JOIN ({ACTUALS}) USING ({SUBMISSION_KEY})
        JOIN ({_NAIVE_FORECASTS}) USING ({SUBMISSION_KEY}) GROUP BY entry_name
    ), judged AS (
        SELECT entry_name, is_valid, smape, coalesce(n_compared, 0) AS n_compared, smape_compared,
               smape_naive, coalesce(is_valid AND smape_compared < smape_naive, false) AS qualifies
        FROM ({VALIDATION_REPORT}) JOIN ({ENTRY_SCORES}) USING (entry_name)
        LEFT JOIN compared USING (entry_name)
    )
    SELECT *, CASE WHEN qualifies THEN
        row_number() OVER (ORDER BY qualifies DESC, round(smape, 6), entry_name)::INTEGER
    END AS place
    FROM judged
"""

LANE_COVERAGE = f"""
    WITH lanes AS (
        SELECT reporter AS country1, trade_flow_name AS trade_flow, country_id AS country2
        FROM ({SUBMISSION_SCOPE})
    ), traded AS (
        SELECT reporter AS country1, trade_flow_name[:-2] AS trade_flow,
               upper(country_id) AS country2, left(product_id, 4) AS product_code,
               coalesce(sum(trade_value), 0) AS amount
        FROM customs_lines
        WHERE month_id // 100 = 2024 AND trade_flow_name IN ('Exports', 'Imports')
          AND {_IS_VALID_PRODUCT}
        GROUP BY ALL
    ), owed AS (
        SELECT *, true AS required
        FROM (FROM (SELECT DISTINCT entry_name FROM submission_rows), lanes)
        LEFT JOIN traded USING (country1, trade_flow, country2)
    )
    SELECT entry_name, country1, trade_flow, country2, count(required) > 0 AS in_scope,
           count(p) AS n_forecast,
           CASE WHEN in_scope THEN count(amount) END AS n_traded,
           CASE WHEN in_scope THEN count(amount) FILTER (p >= 0) END AS n_covered,
           CASE WHEN in_scope THEN coalesce(sum(amount), 0) END AS traded_value,
           CASE WHEN in_scope THEN coalesce(sum(amount) FILTER (p >= 0), 0) END AS covered_value
    FROM owed FULL JOIN ({ENTRY_FORECASTS}) USING (entry_name, {SUBMISSION_KEY})
    GROUP BY 1, 2, 3, 4
"""


def _history_as_of_deadline_sql(target: int) -> str:
    as_of_filter = f"WHERE strftime(landed_at, '%Y%m')::INTEGER <= {target}"
    snapshot_sql = harmonize_feeds_sql(
        f"(FROM customs_lines {as_of_filter})", f"(FROM extract_rows {as_of_filter})"
    )
    return f"""
    SELECT {KEY}, {target} AS target, month_id, trade_value FROM ({snapshot_sql})
    WHERE month_id >= 202101 AND month_id < {target}
    """


REPLAYED_DEADLINES = f"""
    WITH known AS MATERIALIZED (
        {" UNION ALL ".join(map(_history_as_of_deadline_sql, month_range(202410, 202509)))}
    ), latest AS (
        SELECT {KEY}, target, max(month_id) AS last_month, arg_max(trade_value, month_id) AS naive
        FROM known GROUP BY ALL
    ), final AS (
        SELECT {KEY}, month_id AS target, trade_value AS y FROM ({HARMONIZED_FEEDS})
    )
    SELECT reporter, target AS month_id, max(last_month) AS known_through, count(*) AS n_series,
           avg({error("base", "y")}) AS smape_baseline, avg({error("naive", "y")}) AS smape_naive,
           coalesce(smape_naive - smape_baseline > 1e-6, false) AS beats_naive
    FROM ({baseline_sql("FROM known")})
    JOIN latest USING ({KEY}, target) JOIN final USING ({KEY}, target)
    WHERE naive IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2
"""
