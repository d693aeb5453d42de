"""Audit the lines of incoming extract files that never reach the enriched tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.columns import FACT_KEY, all_not_null, union_by_name
from tradepanel.functions import csv_lines
from tradepanel.functions.numbers import total
from tradepanel.operators import extract_files, extracts
from tradepanel.operators.customs import MIN_PRODUCTS
from tradepanel.operators.extract_files import COMBINED, EXTRACT_YEARS
from tradepanel.operators.extracts import PARTNER_FLOW
from tradepanel.workspace import materialize


def find_dropped_lines(
    lines: DataFrame,
    years: Sequence[int] = EXTRACT_YEARS,
    min_products: int = MIN_PRODUCTS,
) -> DataFrame:
    """Return each dropped data line with its first matching `reason`, text and trade value.

    Reasons are checked in the same order and with the same predicates as in loading:
    `ignored_file`, `skipped_file`, `quantity`, `missing_key` and `few_products`. The trade value
    is null if the line's file was not parsed.
    """
    files = extract_files.describe_all_files(lines, years)
    line_text = csv_lines.decode_line(F.col("raw_line"), F.col("is_utf8")).alias(
        "line_text"
    )
    is_ignored = F.col("kind").isNull()
    unparsed = (
        extract_files.data_lines(lines)
        .join(files.filter(is_ignored | F.col("skip_reason").isNotNull()), "file_name")
        .withColumn(
            "reason", F.when(is_ignored, "ignored_file").otherwise("skipped_file")
        )
    )

    parsed = extract_files.parse_lines(lines, files.filter(~is_ignored)).withColumn(
        "too_little", ~F.coalesce(extract_files.passes_quantity_filter(), F.lit(False))
    )
    is_missing_key = ~all_not_null(FACT_KEY) | (
        (F.col("kind") == COMBINED) & F.col("ref_year").isNull()
    )
    validation_error = F.when(F.col("too_little"), "quantity").when(
        is_missing_key, "missing_key"
    )
    validated = materialize(
        extracts.to_standard_schema(parsed)
        .withColumn("reason", validation_error)
        .select("file_name", "line_no", "reason", line_text, "trade_value", *FACT_KEY)
    )
    eligible_partners = extracts.diverse_partners(
        validated.filter(F.col("reason").isNull()), min_products
    )
    reason = F.coalesce("reason", F.when(F.col("nb_product").isNull(), "few_products"))
    classified = validated.join(eligible_partners, PARTNER_FLOW, "left").withColumn(
        "reason", reason
    )
    return union_by_name(
        [
            classified.select(
                "file_name", "line_no", "reason", "line_text", "trade_value"
            ),
            unparsed.select("file_name", "line_no", "reason", line_text),
        ]
    ).filter(F.col("reason").isNotNull())


def summarize_dropped_lines(dropped_lines: DataFrame) -> DataFrame:
    """Count dropped lines and sum their trade value per file and reason."""
    return dropped_lines.groupBy("file_name", "reason").agg(
        F.count("*").alias("n_lines"), total("trade_value").alias("total_value")
    )
