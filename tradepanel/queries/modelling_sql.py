"""DuckDB SQL equivalents of the `modelling` queries that do not require a fitted model.

The queries run over views named after the source tables.
"""

from tradepanel.queries.baselines_sql import HISTORY, KEY, baseline_sql
from tradepanel.queries.campaign import COMMODITIES

EXOGENOUS_COLUMNS = [
    "gdp_constant_sa",
    "final_consumption_constant_sa",
    "gross_capital_formation_constant_sa",
    "changes_inventories_constant_sa",
    "reer",
    *COMMODITIES,
]

_UNPIVOT_EXOGENOUS = f"""
    unnest({EXOGENOUS_COLUMNS}) AS column_name,
    unnest(range(1, {len(EXOGENOUS_COLUMNS) + 1}))::INTEGER AS column_no,
    unnest([{", ".join(EXOGENOUS_COLUMNS)}]) AS x
"""

_UNPIVOTED_HISTORY = (
    f"SELECT {KEY}, month_id, trade_value, {_UNPIVOT_EXOGENOUS} FROM ({HISTORY})"
)

EXOGENOUS_CANDIDATES = f"""
    SELECT reporter, column_name, column_no, count(*) AS n_rows,
           count(*) FILTER (isfinite(x)) AS n_numeric, n_numeric > 0 AS is_candidate
    FROM (SELECT reporter, {_UNPIVOT_EXOGENOUS} FROM trade_panel) GROUP BY 1, 2, 3
"""

_RANK_CORRELATIONS = f"""
    WITH lagged AS (
        SELECT reporter, column_name, column_no, trade_value AS y,
               [lag(x, 1) OVER series, lag(x, 3) OVER series, lag(x, 6) OVER series] AS xs
        FROM ({_UNPIVOTED_HISTORY}) WINDOW series AS (PARTITION BY {KEY}, column_no ORDER BY month_id)
    ), pairs AS (
        FROM (SELECT * EXCLUDE (xs), unnest([1, 3, 6]) AS lag_rows, unnest(xs) AS x FROM lagged)
        WHERE x IS NOT NULL AND y IS NOT NULL
    ), ranked AS (
        SELECT *, rank() OVER (pool ORDER BY x) + count(*) OVER (pool ORDER BY x) AS x_rank,
               rank() OVER (pool ORDER BY y) + count(*) OVER (pool ORDER BY y) AS y_rank
        FROM pairs WINDOW pool AS (PARTITION BY reporter, column_no, lag_rows)
    )
    SELECT reporter, column_name, column_no, lag_rows, count(*) AS n_pairs,
           corr(x_rank, y_rank) AS rho
    FROM ranked GROUP BY 1, 2, 3, 4 HAVING count(*) >= 10 AND min(x) < max(x) AND min(y) < max(y)
"""

LAGGED_SPEARMAN = f"SELECT * EXCLUDE (column_no) FROM ({_RANK_CORRELATIONS})"

TOP_EXOGENOUS_PAIRS = f"""
    SELECT reporter,
           row_number() OVER (PARTITION BY reporter
                              ORDER BY round(abs(rho), 9) DESC, column_no, lag_rows)::INTEGER
               AS pair_rank,
           column_name, lag_rows, rho
    FROM ({_RANK_CORRELATIONS}) QUALIFY pair_rank <= 8
"""

TARGET_ENCODINGS = f"""
    SELECT reporter, dimension, member, count(trade_value) AS n_values,
           coalesce(avg(trade_value), max(overall), 0) AS encoding
    FROM (
        SELECT reporter, trade_value, avg(trade_value) OVER (PARTITION BY reporter) AS overall,
               unnest(['product', 'partner', 'flow', 'overall']) AS dimension,
               unnest([product_id_hs4, country_id, trade_flow_name, 'all']) AS member
        FROM ({HISTORY})
    ) GROUP BY 1, 2, 3
"""

_TARGETS = f"""
    SELECT {KEY}, row_number() OVER (PARTITION BY {KEY} ORDER BY month_id DESC)::INTEGER AS k,
           month_id AS target, trade_value AS y_true
    FROM ({HISTORY}) QUALIFY count(*) OVER (PARTITION BY {KEY}) > 6 AND k <= 3 AND y_true > -2
    UNION ALL
    SELECT {KEY}, 0, 202510, NULL FROM ({HISTORY}) GROUP BY {KEY} HAVING count(*) > 6
"""

_TARGET_HISTORIES = f"""
    SELECT {KEY}, target, month_id, trade_value
    FROM targets JOIN ({HISTORY}) USING ({KEY}) WHERE month_id < target
"""

_ORIGINS = f"""
    targets AS MATERIALIZED ({_TARGETS}),
    baselines AS MATERIALIZED ({baseline_sql(_TARGET_HISTORIES, is_long="true")}),
    origins AS MATERIALIZED (
        SELECT *, ln(y_true + 2) - ln(base + 2) AS label
        FROM targets JOIN baselines USING ({KEY}, target)
    )
"""

BACKTEST_ORIGINS = f"""
    WITH {_ORIGINS}
    SELECT {KEY}, k, target AS month_id, n_rows AS n_history, y_true, base, label
    FROM origins WHERE k > 0
"""


def _exogenous_features_sql(targets_sql: str) -> str:
    return f"""
    SELECT {KEY}, target, pair_rank, 'exog_lag_' || column_name || '_L' || lag_rows AS feature_name,
           coalesce(list(x ORDER BY month_id DESC)[lag_rows], arg_max(x, month_id), 0)
               AS feature_value
    FROM ({_UNPIVOTED_HISTORY}) JOIN ({TOP_EXOGENOUS_PAIRS}) USING (reporter, column_name)
    JOIN ({targets_sql}) USING ({KEY})
    WHERE month_id < target GROUP BY {KEY}, target, pair_rank, column_name, lag_rows
    """


EXOGENOUS_FEATURES = f"""
    SELECT * EXCLUDE (target)
    FROM ({_exogenous_features_sql(f"SELECT DISTINCT {KEY}, 202510 AS target FROM trade_panel")})
"""

_LAG_COLUMNS = ", ".join(
    f"coalesce(latest[{lag}], 0) AS lag_{lag}" for lag in (1, 2, 3, 6, 12)
)
_SELECTED_EXOGENOUS_COLUMNS = ", ".join(
    f"selected[{rank}] AS exog_{rank}" for rank in range(1, 9)
)


def _target_encoding_sql(dimension: str, column: str) -> str:
    return f"""(SELECT encoding FROM encodings WHERE encodings.reporter = origin.reporter
                AND dimension = '{dimension}' AND member = origin.{column})"""


FEATURE_TABLE = f"""
    WITH {_ORIGINS}, encodings AS MATERIALIZED ({TARGET_ENCODINGS}), lags AS MATERIALIZED (
        SELECT {KEY}, target, list(trade_value ORDER BY month_id DESC) AS latest
        FROM ({_TARGET_HISTORIES}) GROUP BY ALL
    ), exogenous AS MATERIALIZED (
        SELECT {KEY}, target, list(feature_value ORDER BY pair_rank) AS selected
        FROM ({_exogenous_features_sql("FROM targets")}) GROUP BY ALL
    )
    SELECT {KEY}, k, target AS month_id, target % 100 AS month_num,
           (target % 100 = 1)::INTEGER AS is_jan, (target % 100 = 12)::INTEGER AS is_dec,
           {_target_encoding_sql("product", "product_id_hs4")} AS enc_prod,
           {_target_encoding_sql("partner", "country_id")} AS enc_cntry,
           {_target_encoding_sql("flow", "trade_flow_name")} AS enc_flow,
           season_factor, {_LAG_COLUMNS}, {_SELECTED_EXOGENOUS_COLUMNS}, label
    FROM origins origin
    JOIN lags USING ({KEY}, target) LEFT JOIN exogenous USING ({KEY}, target)
"""
