"""DuckDB SQL equivalents of the `baselines` queries, over views named after the source tables.

The forecast builders take a history query whose rows are repeated for each `target` month.
"""

from tradepanel.queries.reporting_sql import TOP_PARTNERS_BY_PRODUCT

KEY = "reporter, product_id_hs4, country_id, trade_flow_name"

DEDUPLICATED_PANEL = f"""
    SELECT * FROM trade_panel QUALIFY row_no = min(row_no) OVER (PARTITION BY {KEY}, month_id)
"""

HISTORY = (
    f"SELECT * FROM ({DEDUPLICATED_PANEL}) WHERE month_id BETWEEN 202101 AND 202509"
)


def error(forecast: str, actual: str) -> str:
    """Return SQL for a row's symmetric percentage error, which is null for unscored rows."""
    return f"""CASE WHEN {forecast} <> 0 OR {actual} <> 0
        THEN 200 * abs({forecast} - {actual}) / (abs({forecast}) + abs({actual}) + 1e-8) END"""


def history_before_sql(target_month: int) -> str:
    """Return SQL selecting the history rows before the target month."""
    return f"""
    SELECT {KEY}, {target_month} AS target, month_id, trade_value
    FROM ({HISTORY}) WHERE month_id < {target_month}
    """


def candidates_sql(history_sql: str) -> str:
    """Return SQL for the seven candidate forecasts per series and target month.

    The result also includes the drift slope and seasonal factor.
    """
    case_key = f"{KEY}, target"
    return f"""
    WITH past AS MATERIALIZED (
        SELECT *, month_id % 100 AS month_num, count(*) OVER (PARTITION BY {case_key}) AS n_rows,
               row_number() OVER (PARTITION BY {case_key} ORDER BY month_id DESC) AS age,
               median(trade_value) FILTER (trade_value > 0) OVER (PARTITION BY {case_key}) AS usual
        FROM ({history_sql})
    ), seasoned AS MATERIALIZED (
        SELECT *,
               least(5, greatest(0.2, coalesce(
                   median(trade_value) FILTER (trade_value > 0) OVER same_month / usual, 1
               ))) AS factor,
               coalesce(trade_value, 0) / factor AS level,
               row_number() OVER (same_month ORDER BY age) AS month_age,
               count(trade_value) OVER (same_month ORDER BY age) AS known_age
        FROM past WINDOW same_month AS (PARTITION BY {case_key}, month_num)
    ), trend AS (
        SELECT {case_key}, CASE WHEN count(*) > 1 AND min(level) > -2
                            THEN regr_slope(try(ln(level + 2)), step) END AS growth
        FROM (
            SELECT *, row_number() OVER (PARTITION BY {case_key} ORDER BY month_id) AS step
            FROM seasoned
            WHERE level <> 0
              AND age <= CASE WHEN n_rows >= 24 THEN 24 WHEN n_rows >= 12 THEN 12 ELSE 6 END
        ) GROUP BY {case_key}
    ), parts AS (
        SELECT {case_key}, count(*) AS n_rows,
               max(trade_value) FILTER (age = 1) AS last_y,
               max(trade_value) FILTER (age = 12) AS seas12,
               CASE WHEN count(*) >= 3 THEN avg(trade_value) FILTER (age <= 3) END AS ma3,
               CASE WHEN count(*) >= 6 THEN avg(trade_value) FILTER (age <= 6) END AS ma6,
               CASE WHEN count(trade_value) FILTER (age <= 6) = 6
                    THEN regr_slope(ln(greatest(trade_value, 0) + 2), -age) FILTER (age <= 6)
                    ELSE 0 END AS slope,
               max(level) FILTER (age = 1) AS last_level,
               coalesce(max(factor) FILTER (month_num = target % 100), 1) AS season_factor,
               median(coalesce(trade_value, 0)) FILTER (month_num = target % 100 AND month_age <= 3)
                   AS month_level,
               median(trade_value) FILTER (month_num = target % 100 AND known_age <= 3)
                   AS same_month_med3
        FROM seasoned GROUP BY {case_key}
    )
    SELECT *, CASE WHEN n_rows >= 6 THEN last_y * exp(slope) END AS drift_last,
           last_level * exp(coalesce(growth, 0)) * season_factor AS projection,
           greatest(0, CASE WHEN month_level IS NULL THEN projection
                       ELSE list_median([projection, month_level, coalesce(last_y, 0)]) END)
               AS seasonal_st
    FROM parts LEFT JOIN trend USING ({case_key})
    """


def baseline_sql(history_sql: str, is_long: str = "n_rows > 6") -> str:
    """Return SQL for the candidates, their count and the baseline per series and target month."""
    forecasts = "[last_y, seas12, ma3, ma6, drift_last, seasonal_st, same_month_med3]"
    return f"""
    SELECT *, list_count({forecasts})::INTEGER AS n_candidates, list_median({forecasts}) AS middle,
           CASE WHEN middle > 0 THEN middle WHEN {is_long} THEN greatest(1e-8, last_y) ELSE 0 END
               AS base
    FROM ({candidates_sql(history_sql)})
    """


_CANDIDATES = candidates_sql(history_before_sql(202510))

_HOLDOUT_BASELINES = f"""
    SELECT * FROM ({baseline_sql(history_before_sql(202509))})
    JOIN (SELECT {KEY}, trade_value AS y FROM ({HISTORY}) WHERE month_id = 202509) USING ({KEY})
"""

SCAFFOLDED_PANEL = f"""
    SELECT {KEY}, month_id, trade_value, false AS is_added FROM trade_panel
    UNION ALL
    SELECT *, 202510, NULL, true FROM (
        SELECT {KEY} FROM trade_panel EXCEPT SELECT {KEY} FROM trade_panel WHERE month_id = 202510
    )
"""

TRAIN_TEST_SPLIT = f"""
    SELECT {KEY}, month_id,
           product_id_hs4 || '__' || country_id || '__' || trade_flow_name AS series_id,
           CASE WHEN month_id = 202509 THEN 'test' ELSE 'train' END AS split_name, trade_value
    FROM ({HISTORY}) QUALIFY count(DISTINCT split_name) OVER (PARTITION BY {KEY}) = 2
"""

LAST_OBSERVATIONS = f"""
    SELECT {KEY}, count(*) AS n_rows, max(month_id) AS last_obs_month,
           arg_max(trade_value, month_id) AS last_obs_value,
           max(month_id) FILTER (trade_value IS NOT NULL) AS value_month
    FROM ({HISTORY}) GROUP BY ALL
"""

ROLLING_FEATURES = f"""
    SELECT {KEY}, month_id, trade_value, month_id % 100 AS month_num,
           (month_num = 1)::INTEGER AS is_jan, (month_num = 12)::INTEGER AS is_dec,
           coalesce(lag(trade_value, 1) OVER series, 0) AS lag_1,
           coalesce(lag(trade_value, 2) OVER series, 0) AS lag_2,
           coalesce(lag(trade_value, 3) OVER series, 0) AS lag_3,
           coalesce(lag(trade_value, 6) OVER series, 0) AS lag_6,
           coalesce(lag(trade_value, 12) OVER series, 0) AS lag_12,
           CASE WHEN lag(month_id, 3) OVER series IS NOT NULL THEN
               avg(trade_value) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS ma3,
           CASE WHEN lag(month_id, 6) OVER series IS NOT NULL THEN
               avg(trade_value) OVER (series ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) END AS ma6
    FROM ({HISTORY}) WINDOW series AS (PARTITION BY {KEY} ORDER BY month_id)
"""

SAME_MONTH_MEDIANS = f"""
    SELECT {KEY}, month_id % 100 AS month_num, count(*)::INTEGER AS n_values,
           median(trade_value) AS same_month_med3
    FROM (
        SELECT * FROM ({HISTORY}) WHERE trade_value IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {KEY}, month_id % 100 ORDER BY month_id DESC) <= 3
    ) GROUP BY ALL
"""

SEASONAL_FACTORS = f"""
    WITH levels AS (
        SELECT {KEY}, median(trade_value) FILTER (trade_value > 0) AS usual,
               unnest(range(1, 13))::INTEGER AS month_num
        FROM ({HISTORY}) GROUP BY {KEY}
    ), months AS (
        SELECT {KEY}, month_id % 100 AS month_num, median(trade_value) AS in_month
        FROM ({HISTORY}) WHERE trade_value > 0 GROUP BY ALL
    )
    SELECT {KEY}, month_num, least(5, greatest(0.2, coalesce(in_month / usual, 1))) AS season_factor
    FROM levels LEFT JOIN months USING ({KEY}, month_num)
"""

DRIFT_FORECASTS = f"""
    SELECT {KEY}, last_y, slope, drift_last FROM ({_CANDIDATES}) WHERE drift_last IS NOT NULL
"""

SEASONAL_TREND_FORECASTS = f"SELECT {KEY}, seasonal_st FROM ({_CANDIDATES})"

CANDIDATE_FORECASTS = f"""
    SELECT {KEY}, n_rows, last_y, seas12, ma3, ma6, drift_last, seasonal_st, same_month_med3
    FROM ({_CANDIDATES})
"""

BASELINE_FORECASTS = f"""
    SELECT {KEY}, target AS month_id, n_rows, n_candidates, base
    FROM ({baseline_sql(history_before_sql(202510))})
"""

SERIES_RARITY = f"""
    SELECT {KEY}, count(*) AS n_rows, count(*) FILTER (trade_value > 0) AS n_positive,
           10 * n_positive < 3 * n_rows AS is_rare,
           coalesce(median(trade_value) FILTER (trade_value > 0 AND age <= 5), 0) AS recent_median,
           coalesce(avg(trade_value) FILTER (trade_value > 0 AND age <= 5), 0) AS recent_mean
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY {KEY}, trade_value > 0 ORDER BY month_id DESC) AS age
        FROM ({HISTORY})
    ) GROUP BY {KEY}
"""

GUARDED_FORECASTS = f"""
    SELECT {KEY}, base,
           CASE WHEN n_rows <= 6 THEN NULL
                WHEN is_rare THEN least(greatest(base + 1, 1e-8, 0.2 * recent_median), 3 * last_y)
                ELSE base + 1 END AS corrected,
           CASE WHEN n_rows <= 6 THEN base
                ELSE greatest(0, 0.6 * corrected + 0.4 * base) END AS y_pred
    FROM ({baseline_sql(history_before_sql(202510))}) JOIN ({SERIES_RARITY}) USING ({KEY}, n_rows)
"""


def _extend_history_sql(history_relation: str) -> str:
    return f"""
    SELECT {KEY}, target + 1 AS target, month_id, trade_value FROM {history_relation}
    UNION ALL
    SELECT {KEY}, target + 1, target, base FROM ({baseline_sql(f"FROM {history_relation}")})
    """


RECURSIVE_FORECASTS = f"""
    WITH known AS MATERIALIZED ({history_before_sql(202508)}),
         one_ahead AS MATERIALIZED ({_extend_history_sql("known")}),
         two_ahead AS MATERIALIZED ({_extend_history_sql("one_ahead")})
    SELECT {KEY}, month_id - 202507 AS horizon, month_id, trade_value AS y_pred
    FROM ({_extend_history_sql("two_ahead")}) WHERE month_id > 202507
"""

BASELINE_SMAPE = f"""
    WITH scoped AS (
        SELECT reporter, unnest(['all', 'top20']) AS scope, partner_rank,
               {error("base", "y")} AS error
        FROM ({_HOLDOUT_BASELINES}) LEFT JOIN ({TOP_PARTNERS_BY_PRODUCT}) USING ({KEY})
    )
    SELECT reporter, scope, count(*) FILTER (counts) AS n_series,
           count(error) FILTER (counts) AS n_scored, avg(error) FILTER (counts) AS smape
    FROM (SELECT *, scope = 'all' OR partner_rank IS NOT NULL AS counts FROM scoped) GROUP BY 1, 2
"""

_BACKTEST_HISTORIES = f"""
    SELECT {KEY}, tested.month_id AS target, tested.trade_value AS y, earlier.month_id,
           earlier.trade_value
    FROM ({HISTORY}) tested JOIN ({HISTORY}) earlier USING ({KEY})
    WHERE tested.month_id >= 202410 AND earlier.month_id < tested.month_id
"""

ROLLING_BACKTEST = f"""
    WITH naive AS (
        SELECT {KEY}, target, y, arg_max(trade_value, month_id) AS carried
        FROM ({_BACKTEST_HISTORIES}) GROUP BY ALL
    )
    SELECT reporter, target AS month_id, count(*) AS n_series,
           avg({error("base", "y")}) AS smape_baseline, avg({error("carried", "y")}) AS smape_naive
    FROM ({baseline_sql(_BACKTEST_HISTORIES)}) JOIN naive USING ({KEY}, target)
    WHERE y IS NOT NULL AND carried IS NOT NULL GROUP BY 1, 2
"""

CANDIDATE_LEADERBOARD = f"""
    SELECT reporter, candidate, count(*) AS n_scored, avg({error("p", "y")}) AS smape,
           row_number() OVER (PARTITION BY reporter ORDER BY round(smape, 6), candidate)::INTEGER
               AS candidate_rank
    FROM (UNPIVOT ({_HOLDOUT_BASELINES})
          ON last_y, seas12, ma3, ma6, drift_last, seasonal_st, same_month_med3
          INTO NAME candidate VALUE p)
    WHERE y IS NOT NULL AND (p <> 0 OR y <> 0) GROUP BY 1, 2
"""

ERROR_BY_SEGMENT = f"""
    SELECT reporter, dimension, member, count(*) AS n_scored, sum(y) AS total_actual,
           sum(base) AS total_forecast, avg({error("base", "y")}) AS smape
    FROM (
        SELECT *, unnest(['flow', 'partner', 'chapter']) AS dimension,
               unnest([trade_flow_name, country_id, left(product_id_hs4, 2)]) AS member
        FROM ({_HOLDOUT_BASELINES}) WHERE y IS NOT NULL AND (base <> 0 OR y <> 0)
    ) GROUP BY ALL
"""
