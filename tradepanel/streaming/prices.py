"""A streaming job that processes incoming commodity prices."""

from pyspark.sql import DataFrame

from tradepanel.functions.months import extract_year
from tradepanel.operators import market
from tradepanel.sources.stored_table import StoredTable
from tradepanel.streaming.runner import StreamingJob, apply_changes


def start_month_end_prices(
    observations_df: DataFrame,
    catalog_df: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamingJob:
    """Start a job that upserts month-end prices per catalogued series, handling out-of-order data."""
    spark = observations_df.sparkSession
    key_cols = ["series_code", "month_id"]
    prices_df = market.closing_prices(market.catalogued(observations_df, catalog_df))
    prices_df = prices_df.withColumn("year", extract_year("month_id"))
    table = StoredTable(spark, f"{folder}/prices", ["year"]).create(prices_df.schema)
    query = apply_changes(
        prices_df,
        folder,
        interval,
        lambda updates_df: table.upsert(updates_df, key_cols),
    )
    return StreamingJob(query, lambda: table.read().drop("year"))
