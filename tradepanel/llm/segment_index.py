"""Inverted index for the Jaccard join: construction, probing and candidate verification.

A posting list is keyed by `signature` and `deleted`. It holds the sets that have that subset in a
segment or, if `deleted`, those that have it after deleting one shingle. Joins use checkpointed
inputs and sort-merge hints, the plan shape that lets Spark split a skewed key across many tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.columns import create_local_df
from tradepanel.llm.components import connected_components
from tradepanel.llm.frames import map_slices, checkpoint_and_clean_shuffle
from tradepanel.llm.postings import find_shared_postings, build_slot_masks
from tradepanel.llm.shingles import PARITY_WORDS, Shingler

_POSTING_LIST_KEY = ["signature", "deleted"]
_SHINGLES_PER_TASK = 500_000


class SegmentIndex:
    """Inverted index over distinct texts, each with a `node` id and an `oddity` score.

    `parts` records each node's roles in the posting lists: indexed entry (`is_entry`), probe
    (`probes`), or both.
    """

    def __init__(self, texts: DataFrame, n_shingles: int, shingler: Shingler):
        self.shingler = shingler
        self.n_shingles = n_shingles
        self.texts = self._store(texts)
        schema = "node long, oddity long, guest boolean, spare long, signature long"
        segments = self._store(map_slices(self.texts, shingler.segments, schema))
        costs = self._store(self._list_costs(segments))
        self.parts = self._store(
            _allocate_cheapest_units(segments.join(costs.hint("merge"), "signature"))
        )

    def links(self) -> DataFrame:
        """Return all node pairs (`a`, `b`) that meet the threshold, with their `jaccard` similarity."""
        empty_roots = create_local_df(
            self.texts.sparkSession, [], "node long, root long"
        )
        return self._verified(self._candidates_across(empty_roots))

    def roots(self) -> DataFrame:
        """Compute the similarity graph's connected components without enumerating every edge.

        Probes are first compared only with the most central entry of each posting list, which
        connects a cluster of near-duplicates in linear time. All candidate pairs still in different
        components are then verified, so no connection is missed.
        """
        centre = F.min_by("node", F.col("oddity") * 2**32 + F.hash("node")).alias(
            "centre"
        )
        centres = self._store(
            self.parts.filter("is_entry").groupBy(*_POSTING_LIST_KEY).agg(centre)
        )
        centre_pairs = (
            self.parts.filter("probes")
            .join(centres.hint("merge"), _POSTING_LIST_KEY)
            .filter("node != centre")
            .select(F.greatest("node", "centre"), F.least("node", "centre"))
        )
        initial_roots = connected_components(
            self._verified(centre_pairs).select("a", "b")
        )
        remaining_edges = self._verified(self._candidates_across(initial_roots))
        return connected_components(
            initial_roots.union(remaining_edges.select("a", "b"))
        )

    def _store(self, df: DataFrame) -> DataFrame:
        """Checkpoint `df` with a task count based on the number of indexed shingles.

        Every table here scales with those shingles, which are often a small part of the corpus.
        """
        return checkpoint_and_clean_shuffle(
            df, tasks=self.n_shingles / _SHINGLES_PER_TASK
        )

    def _list_costs(self, segments: DataFrame) -> DataFrame:
        """Return exact and near match counts, plus `reductions`, for each signature with a match.

        `reductions` lists the one-deletion neighbours that occur as a segment of some set. Probing
        the other neighbours would find nothing.
        """
        variants = self._store(
            find_shared_postings(
                self.texts.select("text"), self.shingler.deletions, 2 * self.n_shingles
            )
            .filter("owner != key")
            .select(F.col("owner").alias("signature"), F.col("key").alias("reduced"))
            .distinct()
        )
        counts = self._store(segments.groupBy("signature").count()).hint("merge")
        near_matches = (
            variants.join(counts.toDF("reduced", "n_reduced"), "reduced")
            .join(counts, "signature")
            .selectExpr(
                "stack(2, signature, 0L, n_reduced, reduced, reduced, 0L, count, null)"
            )
        )
        exact_matches = counts.filter("count > 1").selectExpr(
            "signature", "count - 1", "0L", "bigint(null)"
        )
        return (
            exact_matches.union(near_matches)
            .toDF("signature", "n_equal", "n_near", "reduced")
            .groupBy("signature")
            .agg(
                F.sum("n_equal").alias("n_equal"),
                F.sum("n_near").alias("n_near"),
                F.collect_list("reduced").alias("reductions"),
            )
        )

    def _candidates_across(self, roots: DataFrame) -> DataFrame:
        """Return cross-component pairs that share a posting list and pass size and parity filters."""
        members = self._open_parts(roots)
        members = self._store(members.join(self._bounds(members).hint("merge"), "node"))
        member = F.struct("node", "size", "reach", "parity")
        probe_rank = F.col("rank").alias("own")
        probes = members.filter("probes").select(
            *_POSTING_LIST_KEY, probe_rank, member.alias("x")
        )
        entries = members.filter("is_entry").select(
            *_POSTING_LIST_KEY, "rank", member.alias("y")
        )
        # Join to each list's components first to avoid generating pairs within a component.
        component_bounds = entries.groupBy(*_POSTING_LIST_KEY, "rank").agg(
            F.min("y.size").alias("smallest"), F.max("y.reach").alias("widest")
        )
        numerator = self.shingler.bands.over
        denominator = self.shingler.bands.under
        hamming_sql = " + ".join(
            f"bit_count(x.parity[{i}] ^ y.parity[{i}])" for i in range(PARITY_WORDS)
        )
        return (
            probes.join(self._store(component_bounds).hint("merge"), _POSTING_LIST_KEY)
            .filter("own < rank AND smallest <= x.reach AND x.size <= widest")
            .join(entries.hint("merge"), [*_POSTING_LIST_KEY, "rank"])
            .filter("y.size <= x.reach AND x.size <= y.reach")
            .filter(
                f"({hamming_sql}) * {denominator + numerator}L <= (x.size + y.size) * {denominator - numerator}"
            )
            .select("x.node", "y.node")
        )

    def _open_parts(self, roots: DataFrame) -> DataFrame:
        """Return the probes and entries that could still merge two components, with their `rank`.

        Probing from either side would find a pair, so only the component with the lower probe cost
        does it. A large cluster then never probes, and entries with cheap probes are pruned from
        long posting lists.
        """
        node_costs = self.parts.groupBy("node").agg(
            F.expr("sum(IF(probes, double(cost), 0)) AS cost")
        )
        node_costs = self._store(with_component(node_costs, roots))
        sorted_costs = (
            node_costs.groupBy("component").sum("cost").sort("sum(cost)", "component")
        )
        ranks = self._store(
            sorted_costs.withColumn("rank", F.monotonically_increasing_id())
        )
        node_ranks = node_costs.join(ranks.hint("merge"), "component").select(
            "node", "rank"
        )
        ranked = self._store(
            self.parts.drop("oddity", "cost").join(node_ranks.hint("merge"), "node")
        )
        rank_ranges = ranked.groupBy(*_POSTING_LIST_KEY).agg(
            F.expr("min(IF(probes, rank, NULL)) AS lowest"),
            F.expr("max(IF(is_entry, rank, NULL)) AS highest"),
        )
        return self._store(
            ranked.join(
                self._store(rank_ranges.filter("lowest < highest")).hint("merge"),
                _POSTING_LIST_KEY,
            )
            .withColumn("probes", F.expr("probes AND rank < highest"))
            .withColumn("is_entry", F.expr("is_entry AND rank > lowest"))
            .filter("probes OR is_entry")
        )

    def _bounds(self, members: DataFrame) -> DataFrame:
        """Compute each member's `size`, `parity` sketch and `reach` (maximum size of a match).

        A member's overlap with any match is bounded by the shingles it shares with other members.
        """
        nodes = members.select("node").distinct().hint("merge")
        texts = self._store(
            self.texts.select("node", "text").join(nodes, "node", "left_semi")
        )
        shared_counts = (
            build_slot_masks(
                find_shared_postings(texts, self.shingler.shingles, self.n_shingles)
            )
            .groupBy(F.col("owner").alias("node"))
            .agg(F.sum(F.bit_count("mask")).alias("common"))
        )
        numerator = self.shingler.bands.over
        denominator = self.shingler.bands.under
        return (
            map_slices(
                texts,
                self.shingler.sketches,
                "node long, size long, parity array<long>",
            )
            .join(shared_counts.hint("merge"), "node")
            .withColumn(
                "reach",
                F.expr(f"common * {denominator + numerator} div {numerator} - size"),
            )
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        texts = self.texts.select("node", F.col("text").cast("binary")).hint("merge")
        pairs = (
            candidates.toDF("a", "b")
            .distinct()
            .join(texts.toDF("a", "x"), "a")
            .join(texts.toDF("b", "y"), "b")
            .select("a", "b", "x", "y")
        )
        return map_slices(pairs, self.shingler.verify, "a long, b long, jaccard double")


def with_component(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add a `component` column with each node's root, defaulting to the node itself."""
    joined = nodes.join(roots.hint("merge"), "node", "left")
    return joined.withColumn("component", F.coalesce("root", "node")).drop("root")


def _allocate_cheapest_units(segment_costs: DataFrame) -> DataFrame:
    """Build each set's entries and probes, skipping its `spare` most expensive probe units.

    Segments missing from `segment_costs` have zero cost.
    """
    band_window = Window.partitionBy("node", "guest")
    # A segment's second unit is never cheaper than its first, so it is never selected alone.
    cost = F.when(F.col("second"), F.greatest("n_equal", "n_near")).otherwise(
        F.col("n_equal")
    )
    cost_desc_window = band_window.orderBy(cost.desc(), F.desc("second"), "signature")
    units = (
        segment_costs.repartition("node")
        .withColumn("second", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("spent", F.row_number().over(cost_desc_window) > F.col("spare"))
    )

    def build_role(
        signature: Column, deleted: bool, is_entry: bool, is_probe: Column
    ) -> Column:
        fields = signature, F.lit(deleted), F.lit(is_entry), is_probe
        names = *_POSTING_LIST_KEY, "is_entry", "probes"
        return F.struct(*(field.alias(name) for field, name in zip(fields, names)))

    signature_col = F.col("signature")
    is_selected = F.col("spent")
    exact_roles = F.array(
        build_role(signature_col, False, True, is_selected & (F.col("n_equal") > 0))
    )
    near_roles = F.concat(
        F.array(
            build_role(signature_col, True, False, is_selected & (F.col("n_near") > 0))
        ),
        F.transform(
            "reductions", lambda variant: build_role(variant, False, False, is_selected)
        ),
        F.transform(
            "reductions", lambda variant: build_role(variant, True, True, F.lit(False))
        ),
    )
    roles = F.inline(F.when(F.col("second"), near_roles).otherwise(exact_roles))
    return units.select("node", "oddity", cost.alias("cost"), roles).filter(
        "is_entry OR probes"
    )
