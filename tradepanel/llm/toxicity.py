"""Grade the toxicity of texts with an ordinal regression on their words and word stems.

All grades share one weight per term and differ only in their threshold. This pools evidence across
rare severe examples and common mild ones, and keeps cumulative grade probabilities monotonic.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.llm import ordinal
from tradepanel.llm.frames import add_columns, map_slices, checkpoint_and_clean_shuffle
from tradepanel.llm.hashing import (
    mix64,
    counts_to_offsets,
    hash_spans,
    expand_group_indices,
)
from tradepanel.llm.words import Words

# A term must occur in at least this many toxic examples, with at least this lift over clean ones.
_MIN_EXAMPLES = 3
_MIN_LIFT = 3.0
# A word's prefix is a separate term, so that rare forms of the word pool their evidence.
_STEM_BYTES = 6


@dataclass(frozen=True)
class Lexicon:
    """The model's vocabulary: sorted term hashes and each term's log `lift` in toxic examples."""

    terms: np.ndarray
    lift: np.ndarray

    def features(self, texts: pa.Array) -> ordinal.SparseRows:
        """Build a row per text: sublinear term frequencies times lift, followed by log length."""
        text_idx, terms, lengths = _extract_terms(texts)
        n_features = len(self.terms) + 1
        column = pc.index_in(terms, pa.array(self.terms)).fill_null(-1).to_numpy()
        length_idx = n_features * np.arange(1, len(texts) + 1) - 1
        flat_idx = np.concatenate(
            [(text_idx * n_features + column)[column >= 0], length_idx]
        )
        flat_idx, counts = np.unique(flat_idx, return_counts=True)
        row, column = np.divmod(flat_idx, n_features)
        value = np.log2(1 + counts) * np.append(self.lift, 0)[column]
        value[column == n_features - 1] = np.log1p(lengths)
        return ordinal.SparseRows(row, column, value, (len(texts), n_features))


@dataclass(frozen=True)
class SeverityModel:
    """A fitted severity model. Its size is bounded by the `max_terms` passed to `fit`."""

    lexicon: Lexicon
    weights: np.ndarray
    thresholds: np.ndarray

    def score(
        self, docs: DataFrame, text: str = "text", cutoff: float = 0.5
    ) -> DataFrame:
        """Add the expected `severity`, median `grade`, `p_toxic` and `is_toxic` to each row.

        `p_toxic` is the probability of a grade above 0, and `is_toxic` whether it exceeds `cutoff`.
        Null texts and texts without words have severity 0. Long texts are not truncated, identical
        texts score the same, empty input returns an empty result, and other columns are preserved.
        """

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            features = self.lexicon.features(texts)
            probs = ordinal.predict_exceedance_probabilities(
                features.times(self.weights), self.thresholds
            )
            probs[features.value[features.column == features.shape[1] - 1] == 0] = 0
            p_toxic = probs[:, 0]
            return [
                probs.sum(axis=1),
                (probs > 0.5).sum(axis=1),
                p_toxic,
                p_toxic > cutoff,
            ]

        schema = "severity double, grade int, p_toxic double, is_toxic boolean"
        return add_columns(docs, [F.col(text)], score_batch, schema)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    levels: int | None = None,
    max_examples: int = 50_000,
    max_terms: int = 4096,
    ridge: float = 0.5,
    doc_id: str = "doc_id",
    text: str = "text",
) -> SeverityModel:
    """Fit a model on at most `max_examples` labeled documents, sampled by a hash of their id.

    Grades are non-negative integers, where 0 is clean. For binary labels, `levels` bins the toxic
    examples into that many grades by how much toxic vocabulary they contain.

    Labels with a null id or grade, or without a matching text, are ignored. Duplicate ids and texts
    are deduplicated, keeping the highest grade. Unless there are both clean and toxic examples,
    the model predicts grade 0 for every text. Other columns are ignored.
    """
    sampled_labels = (
        labels.filter(F.col(grade) >= 0)
        .groupBy(F.col(doc_id).alias("doc_id"))
        .agg(F.max(grade).cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select(doc_id, text).toDF("doc_id", "text").dropna()
    examples = checkpoint_and_clean_shuffle(
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("grade").alias("grade"))
    )
    is_toxic = F.col("grade") > 0
    n_toxic, n_clean = examples.agg(F.count_if(is_toxic), F.count_if(~is_toxic)).first()
    if not (n_toxic and n_clean):
        empty_lexicon = Lexicon(np.empty(0, np.int64), np.empty(0))
        return SeverityModel(empty_lexicon, np.zeros(1), np.full(1, np.inf))
    lexicon = _select_terms(examples, n_toxic, n_clean, max_terms)
    features, grades = _collect_features(examples, lexicon)
    if levels:
        grades = _assign_grades_by_score(features, grades > 0, levels)
    return SeverityModel(lexicon, *ordinal.fit(features, grades, ridge))


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    """Flag ASCII alphanumerics and non-ASCII bytes, except Latin-1, general and CJK punctuation."""
    is_word = (data >= 0x80) | ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    latin_idx = np.flatnonzero(data == 0xC2)
    three_byte_idx = np.flatnonzero(data | 1 == 0xE3)
    three_byte_idx = three_byte_idx[data[three_byte_idx + 1] == 0x80]
    is_word[
        np.concatenate(
            [
                latin_idx,
                latin_idx + 1,
                three_byte_idx,
                three_byte_idx + 1,
                three_byte_idx + 2,
            ]
        )
    ] = False
    return is_word


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of each lowercased word and stem, and per-text word counts."""
    words = Words.of(pc.utf8_lower(texts), _is_word_byte)
    text_idx, _ = expand_group_indices(words.counts())
    has_stem = words.ends - words.starts >= _STEM_BYTES
    starts = words.starts[has_stem]
    # Invert the hash to distinguish a stem from a word with the same spelling.
    stems = ~hash_spans(words.data, starts, starts + _STEM_BYTES)
    terms = np.concatenate([words.hashes(), stems]).view(np.int64)
    return np.concatenate([text_idx, text_idx[has_stem]]), terms, words.counts()


def _count_terms(texts: pa.Array, grades: pa.Array) -> list[np.ndarray]:
    text_idx, terms, _ = _extract_terms(texts)
    first_idx = np.unique(terms + mix64(text_idx).view(np.int64), return_index=True)[1]
    unique_terms, term_idx, doc_freq = np.unique(
        terms[first_idx], return_inverse=True, return_counts=True
    )
    toxic_doc_freq = np.bincount(
        term_idx[grades.to_numpy()[text_idx[first_idx]] > 0],
        minlength=len(unique_terms),
    )
    return [unique_terms, toxic_doc_freq, doc_freq - toxic_doc_freq]


def _select_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> Lexicon:
    """Select the terms most predictive of toxicity. Lifts are smoothed towards 1."""
    counts = map_slices(examples, _count_terms, "term long, toxic long, clean long")
    prior = 2 / min(n_toxic, n_clean) ** 0.5 / max(n_toxic, n_clean) ** 0.5
    lift = F.log(
        (F.sum("toxic") / n_toxic + prior) / (F.sum("clean") / n_clean + prior)
    )
    top_terms = (
        counts.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), lift.alias("lift"))
        .filter((F.col("toxic") >= _MIN_EXAMPLES) & (F.exp("lift") >= _MIN_LIFT))
        .orderBy((F.col("toxic") * F.col("lift")).desc(), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    return Lexicon(top_terms["term"].to_numpy(), top_terms["lift"].to_numpy())


def _collect_features(
    examples: DataFrame, lexicon: Lexicon
) -> tuple[ordinal.SparseRows, np.ndarray]:
    """Collect sparse features and grades to the driver, in an order independent of partitioning."""

    def featurize_batch(keys: pa.Array, texts: pa.Array, grades: pa.Array) -> list:
        features = lexicon.features(texts)
        offsets = counts_to_offsets(np.bincount(features.row)).astype(np.int32)
        parts = features.column, features.value
        return [
            keys,
            grades,
            *(pa.ListArray.from_arrays(offsets, part) for part in parts),
        ]

    keyed = examples.select(F.xxhash64("text"), "text", "grade")
    schema = "key long, grade int, columns array<int>, values array<double>"
    table = map_slices(keyed, featurize_batch, schema).toArrow().sort_by("key")
    row, _ = expand_group_indices(pc.list_value_length(table["columns"]).to_numpy())
    column, value = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    shape = len(table), len(lexicon.terms) + 1
    return ordinal.SparseRows(row, column, value, shape), table["grade"].to_numpy()


def _assign_grades_by_score(
    features: ordinal.SparseRows, is_toxic: np.ndarray, levels: int
) -> np.ndarray:
    """Bin toxic examples into grades 1 to `levels` by quantiles of their summed term features."""
    scores = features.times(np.append(np.ones(features.shape[1] - 1), 0))
    bin_edges = np.unique(np.quantile(scores[is_toxic], np.arange(1, levels) / levels))
    return is_toxic * (1 + np.searchsorted(bin_edges, scores))
