"""Mix sources according to target weights, sampling each to its exact budget.

Each source's rows are ordered by a seeded hash. The budget is filled with full epochs first, and
the remainder comes from the start of that order. Sizes are aggregated per hash range, which spreads
a large source across many tasks, and their running totals identify the range containing the cutoff.
Only rows in that range are shuffled and sorted; all others stay in their partitions.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.columns import create_local_df
from tradepanel.llm.frames import (
    pack_columns,
    checkpoint_and_clean_shuffle,
    get_shuffle_partitions,
    unpack_columns,
)
from tradepanel.llm.words import WORD_PATTERN, word_count
from tradepanel.operators.joins import materialize_lookup

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Budgets are computed on the driver from one total per source, so the source count is capped.
MAX_SOURCES = 500_000
_RANGES_PER_PARTITION = 8


def cycle_weights(*pattern: float) -> Weights:
    """Return weights that cycle `pattern` over the sources in code point order, nulls last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `scale` times the corpus size, capped at `max_epochs` per source.

    Sources without a weight are excluded. A source's shortfall is redistributed to the others in
    proportion to their weights.
    """

    weights: Weights
    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Return each source's target size, in the same unit as `sizes`."""
        sources = sorted(sizes, key=lambda source: (source is None, source))
        raw_weights = self.weights(sources) if callable(self.weights) else self.weights
        if min(self.scale, self.max_epochs, *raw_weights.values()) < 0:
            raise ValueError("Weights, scale and max_epochs must not be negative")
        weights = {
            source: Fraction(raw_weights[source])
            for source in sources
            if raw_weights.get(source)
        }
        remaining_budget = Fraction(self.scale) * sum(sizes.values())
        remaining_weight = sum(weights.values())
        targets = dict.fromkeys(sources, Fraction(0))
        # Sources that hit the epoch cap sort first, so one pass redistributes every shortfall.
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            share = remaining_budget * weights[source] / remaining_weight
            targets[source] = min(share, Fraction(self.max_epochs) * sizes[source])
            remaining_budget = remaining_budget - targets[source]
            remaining_weight = remaining_weight - weights[source]
        return targets


def allocate_source_budgets(
    df: DataFrame,
    settings: MixSettings,
    size: Column,
    key_cols: Sequence[str],
    source: str = "source",
) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and its allocation, `taken`.

    Within a source, `taken` sums to the target rounded down, and at most one row is partially
    allocated. Row order depends on the seed and `key_cols`, not on partitioning. Null sizes count
    as 0, null is treated as a separate source, and null keys are hashed normally. Duplicate rows
    are counted individually and are adjacent in the order. Empty input returns an empty result.
    Other columns are preserved.
    """
    range_bits = (_RANGES_PER_PARTITION * get_shuffle_partitions(df) - 1).bit_length()
    hashed_rows = pack_columns(
        df,
        source=F.col(source).cast("string"),
        size=F.coalesce(size.cast("long"), F.lit(0)),
        draw=F.xxhash64(F.lit(settings.seed), *key_cols),
    ).withColumn("range", F.shiftright("draw", 64 - range_bits))
    range_totals = checkpoint_and_clean_shuffle(
        hashed_rows.groupBy("source", "range").agg(F.sum("size").alias("size"))
    )
    with_cutoffs = hashed_rows.join(
        materialize_lookup(_compute_cutoffs(range_totals, settings)),
        F.expr("source <=> name"),
    )
    full_allocation = F.when(F.col("range") < F.col("cut"), F.col("size")).otherwise(0)
    remaining_budget = F.col("room") - _exclusive_running_sum(
        ["source", "range"], ["draw", "size"]
    )
    cutoff_allocation = F.least(F.greatest(remaining_budget, F.lit(0)), F.col("size"))
    allocated = (
        with_cutoffs.filter("range != cut")
        .withColumn("last_epoch", full_allocation)
        .union(
            with_cutoffs.filter("range = cut").withColumn(
                "last_epoch", cutoff_allocation
            )
        )
        .withColumn("taken", F.col("epochs") * F.col("size") + F.col("last_epoch"))
    )
    return unpack_columns(allocated, "size", "source_size", "target", "taken")


def mix_corpus(
    docs: DataFrame,
    settings: MixSettings,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    numbered: bool = True,
) -> DataFrame:
    """Mix the corpus by word count. If `numbered`, add an `epoch` to each copy of a document.

    The document at a source's cutoff is truncated after its last allocated word. Documents with
    null text or no words are dropped. Other edge cases are handled as in `allocate_source_budgets`.
    """
    rows = pack_columns(docs, key=F.xxhash64(doc_id, text), source=F.col(source))
    full_text = F.col("row")[text]
    allocated = allocate_source_budgets(rows, settings, word_count(full_text), ["key"])
    remaining_words = F.col("taken") - F.col("epoch") * F.col("size")
    spaced_words = F.regexp_extract_all(full_text, F.lit(rf"\G\s*+{WORD_PATTERN}"), 0)
    truncated_text = F.array_join(
        F.slice(spaced_words, 1, remaining_words.cast("int")), ""
    )
    output_text = F.when(remaining_words < F.col("size"), truncated_text).otherwise(
        full_text
    )
    copies = (
        allocated.filter(F.col("taken") > 0)
        .withColumn(
            "epoch",
            F.explode(F.sequence(F.lit(0), F.expr("int((taken - 1) div size)"))),
        )
        .withColumn("row", F.col("row").withField(text, output_text))
    )
    return unpack_columns(copies, "epoch") if numbered else unpack_columns(copies)


def _exclusive_running_sum(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return F.sum("size").over(cumulative_window) - F.col("size")


def _compute_cutoffs(range_totals: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each source's budget, cutoff hash range (`cut`) and budget for that range (`room`)."""
    return (
        range_totals.withColumn(
            "earlier", _exclusive_running_sum(["source"], ["range"])
        )
        .join(
            F.broadcast(_compute_budgets(range_totals, settings)),
            F.expr("source <=> name"),
        )
        .withColumn("room", F.col("rest") - F.col("earlier"))
        .filter(F.col("room") >= 0)
        .groupBy("name", "source_size", "target", "epochs")
        .agg(F.max("range").alias("cut"), F.min("room").alias("room"))
    )


def _compute_budgets(range_totals: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each source's `name`, size, target, full `epochs` and remainder (`rest`)."""
    sizes = dict(range_totals.groupBy("source").sum("size").take(MAX_SOURCES + 1))
    if len(sizes) > MAX_SOURCES:
        raise ValueError(
            f"A mix can weigh at most {MAX_SOURCES} sources; group them first"
        )
    schema = "name string, source_size long, target double, epochs long, rest long"
    budgets = [
        (
            source,
            sizes[source],
            float(target),
            *divmod(math.floor(target), sizes[source] or 1),
        )
        for source, target in settings.targets(sizes).items()
    ]
    return create_local_df(range_totals.sparkSession, budgets, schema)
