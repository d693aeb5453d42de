"""Score forecasts of held-out months. Inputs have one row per case, with the actual in `y_true`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.functions.codes import hs_chapter
from tradepanel.functions.errors import percentage_error, smape
from tradepanel.operators import baseline, rankings, series
from tradepanel.operators.rankings import SCORED_PARTNERS
from tradepanel.operators.series import SERIES_MONTH_KEY

# Scores are rounded before ranking so that floating-point noise cannot reorder ties.
RANKING_DECIMALS = 6


def with_top_partner_flag(
    forecasts: DataFrame,
    panel: DataFrame,
    months: Sequence[int],
    count: int = SCORED_PARTNERS,
) -> DataFrame:
    """Add `in_top20`, which flags the top partners for each product in the target month.

    The ranking covers all rows for the month, including series that have no forecast.
    """
    top_partners = rankings.top_partners_by_product(panel, months, count)
    return forecasts.join(
        top_partners.select(*SERIES_MONTH_KEY, F.lit(True).alias("in_top20")),
        SERIES_MONTH_KEY,
        "left",
    ).fillna(False, ["in_top20"])


def compute_smape_by_scope(
    forecasts: DataFrame, by: Sequence[str], score_columns: Mapping[str, str]
) -> DataFrame:
    """Compute sMAPE per group for the 'all' and 'top20' scopes, with a row even for an empty scope.

    `forecasts` must have the `in_top20` flag. `score_columns` maps each output column to the
    forecast column that it scores. `n_series` counts the rows in scope, `n_actuals` those with an
    actual and `n_scored` those included in the first score.
    """
    in_scope = (F.col("scope") == "all") | F.col("in_top20")
    actual = F.when(in_scope, F.col("y_true"))
    first_forecast = next(iter(score_columns.values()))
    return (
        forecasts.withColumn("scope", F.explode(F.lit(["all", "top20"])))
        .groupBy(*by, "scope")
        .agg(
            F.count_if(in_scope).alias("n_series"),
            F.count(actual).alias("n_actuals"),
            F.count(percentage_error(first_forecast, actual)).alias("n_scored"),
            *[
                smape(forecast, actual).alias(name)
                for name, forecast in score_columns.items()
            ],
        )
    )


def compare_baseline_to_naive(baselines: DataFrame) -> DataFrame:
    """Compute sMAPE for the baseline and the naive last-value forecast per reporter and month."""
    return (
        series.with_last_observation(baselines)
        .filter("y_true IS NOT NULL AND last_obs_value IS NOT NULL")
        .groupBy("reporter", "month_id")
        .agg(
            F.count("*").alias("n_series"),
            smape("base", "y_true").alias("smape_baseline"),
            smape("last_obs_value", "y_true").alias("smape_naive"),
        )
    )


def rank_candidates(candidates: DataFrame) -> DataFrame:
    """Rank candidate forecasts by sMAPE per reporter, scoring each on the series it covers."""
    rank_window = Window.partitionBy("reporter").orderBy(
        F.round("smape", RANKING_DECIMALS), "candidate"
    )
    return (
        candidates.unpivot(
            ["reporter", "y_true"], baseline.CANDIDATES, "candidate", "forecast"
        )
        .withColumn("error", percentage_error("forecast", "y_true"))
        .filter(F.col("error").isNotNull())
        .groupBy("reporter", "candidate")
        .agg(F.count("*").alias("n_scored"), F.avg("error").alias("smape"))
        .withColumn("candidate_rank", F.row_number().over(rank_window))
    )


def compute_error_by_segment(
    forecasts: DataFrame, forecast_column: str = "base"
) -> DataFrame:
    """Summarize a forecast's error and bias for each flow, partner and product chapter."""
    return (
        forecasts.withColumns(
            {
                "error": percentage_error(forecast_column, "y_true"),
                "flow": F.col("trade_flow_name"),
                "partner": F.col("country_id"),
                "chapter": hs_chapter("product_id_hs4"),
            }
        )
        .filter(F.col("error").isNotNull())
        .unpivot(
            ["reporter", "y_true", forecast_column, "error"],
            ["flow", "partner", "chapter"],
            "dimension",
            "member",
        )
        .groupBy("reporter", "dimension", "member")
        .agg(
            F.count("*").alias("n_scored"),
            F.sum("y_true").alias("total_actual"),
            F.sum(forecast_column).alias("total_forecast"),
            F.avg("error").alias("smape"),
        )
    )


def score_blend_weights(forecasts: DataFrame, weight_pcts: Sequence[int]) -> DataFrame:
    """Compute sMAPE per reporter for each corrected-forecast weight; ties go to the lower weight."""
    scores = [
        F.struct(
            F.lit(weight_pct).alias("weight_pct"),
            smape(baseline.blend_forecasts(weight_pct / 100), "y_true").alias("smape"),
        )
        for weight_pct in weight_pcts
    ]
    rank_window = Window.partitionBy("reporter").orderBy(
        F.asc_nulls_last("smape"), "weight_pct"
    )
    return (
        forecasts.filter(F.col("y_true").isNotNull())
        .groupBy("reporter")
        .agg(F.count("*").alias("n_series"), F.array(*scores).alias("scores"))
        .select("reporter", "n_series", F.inline("scores"))
        .select(
            "reporter",
            "weight_pct",
            "n_series",
            "smape",
            (F.row_number().over(rank_window) == 1).alias("is_best"),
        )
    )
