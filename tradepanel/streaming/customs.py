"""Streaming jobs that process incoming customs lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.columns import all_not_null, create_local_df
from tradepanel.functions.codes import hs4_prefix
from tradepanel.functions.months import month_id_of_date, month_index
from tradepanel.functions.numbers import total
from tradepanel.operators import customs, macro
from tradepanel.operators.customs import LINE_KEYS, MIN_PRODUCTS
from tradepanel.operators.joins import materialize_lookup, join_lookup
from tradepanel.sources import schemas
from tradepanel.sources.stored_table import StoredTable
from tradepanel.streaming.batch_log import BatchLog
from tradepanel.streaming.runner import (
    StreamingJob,
    apply_changes,
    for_each_batch,
    with_batch_id,
)

# A line is late if it arrives at least this many calendar months after its reporting month.
LATE_AFTER_MONTHS = 3

# Enrichment does not require the partner name.
_ENRICHMENT_KEYS = ["month_id", "trade_flow_name", "country_id", "product_id"]


def start_prepared_trade(
    lines_df: DataFrame,
    names_df: DataFrame | None,
    folder: str,
    min_products: int = MIN_PRODUCTS,
    interval: str | None = None,
) -> StreamingJob:
    """Start a job that incrementally updates the prepared HS4 table.

    Each batch stores partial HS4 aggregates for all partners, so a partner that reaches the
    threshold later is included with all its earlier lines. Affected months are then recomputed from
    the stored aggregates. In the state store, these would be as large as the table and never expire.
    """
    spark = lines_df.sparkSession
    partition_cols = ["reporter", "month_id"]
    schema = customs.aggregate_hs4(lines_df).schema
    totals_log = BatchLog(
        spark, f"{folder}/sums", schema, partition_cols, customs.sum_per_key
    )

    def prepare_trade(totals_df: DataFrame) -> DataFrame:
        return customs.prepare_totals(totals_df, names_df, min_products)

    prepared_table = StoredTable(spark, f"{folder}/prepared", partition_cols)
    prepared_table.create(prepare_trade(create_local_df(spark, [], schema)).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_log.add(customs.aggregate_hs4(batch_df), batch_id)
        prepared_table.replace_partitions(
            prepare_trade(totals_log.related(batch_df, batch_id + 1))
        )

    return StreamingJob(
        for_each_batch(lines_df, folder, interval, process_batch), prepared_table.read
    )


def get_quarantine_store(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of lines quarantined by `start_enriched_lines`, each with a `reason`."""
    return StoredTable(spark, f"{folder}/quarantine", ["batch_id"])


def start_enriched_lines(
    lines_df: DataFrame,
    names_df: DataFrame | None,
    indicators_df: DataFrame | None,
    folder: str,
    interval: str | None = None,
) -> StreamingJob:
    """Start a job that appends valid lines enriched with product names and partner indicators.

    Invalid lines are quarantined. Both tables are partitioned by batch ID, so replays are idempotent.
    """
    spark = lines_df.sparkSession
    is_valid = all_not_null(_ENRICHMENT_KEYS)
    reason = F.concat_ws(
        ", ", *[F.when(F.col(name).isNull(), f"no {name}") for name in _ENRICHMENT_KEYS]
    )
    hs4_names_df = (
        names_df
        if names_df is not None
        else create_local_df(spark, [], schemas.HS4_NAMES)
    )
    product_lookup = materialize_lookup(customs.deduplicate_product_names(hs4_names_df))

    def enrich_valid_lines(batch_df: DataFrame) -> DataFrame:
        valid_df = batch_df.filter(is_valid).withColumn(
            "product_id_hs4", hs4_prefix("product_id")
        )
        joined_df = join_lookup(valid_df, product_lookup, ["product_id_hs4"]).select(
            "batch_id",
            "reporter",
            *_ENRICHMENT_KEYS,
            "product_id_hs4",
            "product_name_hs4",
            "trade_value",
        )
        return macro.with_partner_figures(joined_df, indicators_df)

    def select_invalid_lines(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(~is_valid).withColumn("reason", reason)

    enriched_table = StoredTable(spark, f"{folder}/enriched", ["batch_id"])
    outputs = [
        (enriched_table, enrich_valid_lines),
        (get_quarantine_store(spark, folder), select_invalid_lines),
    ]
    for table, transform in outputs:
        table.create(transform(with_batch_id(lines_df, 0)).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table, transform in outputs:
            table.replace_partitions(
                transform(with_batch_id(batch_df, batch_id)), regroup=False
            )

    query = for_each_batch(lines_df, folder, interval, process_batch)
    return StreamingJob(query, lambda: enriched_table.read().drop("batch_id"))


def start_delivery_monitor(
    lines_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingJob:
    """Start a job that counts total, incomplete and late lines per reporter and arrival date."""
    key_cols = ["reporter", "landed_on"]
    delay_months = month_index(month_id_of_date("landed_at")) - month_index("month_id")
    counts_df = (
        lines_df.groupBy("reporter", F.to_date("landed_at").alias("landed_on"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(~all_not_null(LINE_KEYS)).alias("n_incomplete"),
            F.count_if(delay_months >= LATE_AFTER_MONTHS).alias("n_late"),
            F.min("month_id").alias("oldest_month"),
            total("trade_value").alias("total_value"),
        )
        .withColumn("landed_year", F.year("landed_on"))
    )
    table = StoredTable(
        lines_df.sparkSession, f"{folder}/days", ["landed_year"]
    ).create(counts_df.schema)
    query = apply_changes(
        counts_df,
        folder,
        interval,
        lambda updates_df: table.upsert(updates_df, key_cols),
    )
    return StreamingJob(query, lambda: table.read().drop("landed_year"))
