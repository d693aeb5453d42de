"""SentencePiece BPE encoding with seeded merge dropout, and decoding.

Based on Provilkov et al., "BPE-Dropout" (2020). Each text is split into characters, and candidate
merges are applied in priority order: best score first, with ties going to the leftmost. A merge is
skipped when a keyed hash of the seed, row, position and piece falls below the dropout rate. There
is no RNG state, so token ids are deterministic across task retries and repartitioning.
"""

import heapq
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tradepanel.llm.frames import add_columns
from tradepanel.llm.hashing import GOLDEN_GAMMA, mix64, mix64_scalar, counts_to_offsets
from tradepanel.llm.piece_vocabulary import Vocabulary

# Maximum span lengths, in characters, used to batch spans of similar length for vectorized merging.
_WIDTH_BUCKETS = (4, 8, 12, 16, 32, 64)
_POSITION_BITS = 6
_POSITION_MASK = 2**_POSITION_BITS - 1


def encode(
    docs: DataFrame,
    model_path: str,
    dropout: float = 0.1,
    seed: int = 0,
    key: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each row, adding `token_ids`, `n_tokens`, `n_skipped` and `lossless`.

    `n_skipped` counts the skipped merges, and `lossless` is true if the ids decode to the original
    text. Rows with the same `key` columns and text get the same ids; null keys are hashed like any
    other value. Without dropout the ids match the `sentencepiece` package, except that a literal
    U+2581 uses byte fallback so that it does not decode to a space.

    Null or empty texts produce no ids, and long texts are not truncated. Empty input gives an empty
    result, and other columns are preserved. The model file is read on the driver; its lookup
    tables, about 10 MB for 32,000 pieces, are serialized with the tasks.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    vocabulary = Vocabulary(SentencePieceProcessor(model_file=model_path))

    def encode_batch(texts: pa.Array, row_keys: pa.Array) -> list:
        texts = texts.fill_null("")
        ids, skip_counts = _encode(texts, row_keys.to_numpy(), vocabulary, dropout)
        lossless = pc.equal(_decode_to_bytes(ids, vocabulary), texts.cast(pa.binary()))
        return [ids, pc.list_value_length(ids), skip_counts, lossless]

    schema = "token_ids array<int>, n_tokens long, n_skipped long, lossless boolean"
    return add_columns(
        docs, [F.col(text_col), F.xxhash64(F.lit(seed), *key)], encode_batch, schema
    )


def decode(
    df: DataFrame, model_path: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a `text` column.

    Control ids produce no output, and invalid UTF-8 is replaced with U+FFFD. The text is null if
    the list is null or contains a null or out-of-vocabulary id. Other columns are preserved.
    """
    vocabulary = Vocabulary(SentencePieceProcessor(model_file=model_path))

    def decode_batch(ids: pa.Array) -> list:
        raw_texts = _decode_to_bytes(ids, vocabulary).to_pylist()
        return [
            [
                None if data is None else data.decode(errors="replace")
                for data in raw_texts
            ]
        ]

    return add_columns(df, [F.col(token_ids_col)], decode_batch, "text string")


class _MergeState:
    """BPE merge state for a batch of texts, stored as a linked list over character positions.

    `pieces[i]` starts at character i, and `offered[i]` is its candidate merge with the next piece.
    """

    def __init__(
        self,
        pieces: np.ndarray,
        keys: np.ndarray,
        vocabulary: Vocabulary,
        dropout: float,
    ):
        self.pieces = pieces
        self.keys = keys
        self.vocabulary = vocabulary
        self.skip_below = round(dropout * 2**32)
        self.offered = vocabulary.merges.get(pieces, np.roll(pieces, -1))
        self.previous = np.arange(-1, len(pieces) - 1)
        self.next = np.arange(1, len(pieces) + 1)
        self.absorbed = np.zeros(len(pieces), bool)
        self.skipped = np.zeros(len(pieces), np.uint8)

    def work_off(self) -> None:
        """Split at boundaries that no piece can cross, then merge each span independently."""
        adjacency = self.vocabulary.neighbours.get(self.pieces[:-1], self.pieces[1:])
        boundaries = np.flatnonzero(adjacency == self.vocabulary.none) + 1
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        for prev_width, width in zip((1, *_WIDTH_BUCKETS), _WIDTH_BUCKETS):
            bucket_spans = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            self._work_off_in_step(starts[bucket_spans], lengths[bucket_spans], width)
        for span in np.flatnonzero(lengths > _WIDTH_BUCKETS[-1]):
            self._work_off_by_heap(*boundaries[span : span + 2].tolist())

    def _work_off_in_step(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge a bucket of short spans with vectorized operations.

        Each span is a column of packed (rank, position) entries. Every iteration pops the minimum
        of each column.
        """
        ranks = self.vocabulary.ranks << _POSITION_BITS
        sentinel = self.vocabulary.none << _POSITION_BITS
        positions = np.arange(width, dtype=np.int32)[:, None]
        # A span's last character has no candidate merge, so it can also pad the column.
        entries = (
            ranks.take(self.offered.take(starts + np.minimum(positions, lengths - 1)))
            | positions
        )
        while len(starts):
            min_entries = entries.min(axis=0)
            spans = np.flatnonzero(min_entries < sentinel)
            position = min_entries.take(spans) & _POSITION_MASK
            if 2 * len(spans) < len(starts):
                entries = entries.take(spans, axis=1)
                starts = starts[spans]
                spans = np.arange(len(spans))
            flat_entries = entries.reshape(-1)
            flat_entries[position * np.int64(len(starts)) + spans] = sentinel
            merged, changed = self._try_merges(starts.take(spans) + position)
            spans = spans.take(merged)
            merged_starts = starts.take(spans)
            for indices in changed:
                # The piece before a span has no candidate either; it is written to the last row.
                position = np.maximum(indices - merged_starts, -1)
                entry = (
                    ranks.take(self.offered.take(indices)) | position & _POSITION_MASK
                )
                flat_entries[position * len(starts) + spans] = entry

    def _work_off_by_heap(self, start: int, end: int) -> None:
        """Merge a long span in the same priority order, using a heap to avoid quadratic scans.

        Merges are applied one at a time, so the arrays are read and written as plain integers.
        """
        merges = self.vocabulary.merges
        no_piece = self.vocabulary.none
        arrays = (
            self.vocabulary.ranks,
            self.pieces,
            self.offered,
            self.previous,
            self.next,
        )
        ranks, pieces, candidates, prev_pos, next_pos = map(memoryview, arrays)

        def pack_entry(pos: int) -> int:
            return (ranks[candidates[pos]] * end + pos) * no_piece + candidates[pos]

        heap = sorted(
            pack_entry(pos) for pos in range(start, end) if candidates[pos] != no_piece
        )
        while heap:
            pos, piece = divmod(heapq.heappop(heap) % (end * no_piece), no_piece)
            if candidates[pos] != piece:
                continue
            if mix64_scalar(self.keys.item(pos) + piece) >> 32 < self.skip_below:
                self.skipped[pos] += 1
                continue
            second = next_pos[pos]
            after = next_pos[second]
            pieces[pos], candidates[second], self.absorbed[second] = (
                piece,
                no_piece,
                True,
            )
            next_pos[pos], prev_pos[after] = after, pos
            for left, right in (prev_pos[pos], pos), (pos, after):
                candidates[left] = merges.get_one(pieces[left], pieces[right])
                if candidates[left] != no_piece:
                    heapq.heappush(heap, pack_entry(left))

    def _try_merges(self, indices: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Apply or skip one merge per span.

        Return which merges were applied and the positions whose candidates changed.
        """
        piece = self.offered.take(indices)
        skip_mask = mix64(self.keys.take(indices) + piece) >> 32 < self.skip_below
        self.skipped[indices[skip_mask]] += 1
        merged = np.flatnonzero(~skip_mask)
        indices = indices.take(merged)
        piece = piece.take(merged)
        before = self.previous.take(indices)
        second = self.next.take(indices)
        after = self.next.take(second)
        self.pieces[indices], self.absorbed[second] = piece, True
        self.next[indices], self.previous[after] = after, indices
        self.offered[before] = self.vocabulary.merges.get(
            self.pieces.take(before), piece
        )
        self.offered[indices] = self.vocabulary.merges.get(
            piece, self.pieces.take(after)
        )
        self.offered[second] = self.vocabulary.none
        return merged, [before, indices, second]


def _encode(
    texts: pa.Array, row_keys: np.ndarray, vocabulary: Vocabulary, dropout: float
) -> tuple[pa.Array, np.ndarray]:
    # Insert an unmergeable separator before each text and at the end of the batch.
    prefixed = [
        f"\0{vocabulary.prefix}{text}" if text else "\0" for text in texts.to_pylist()
    ]
    prefixed.append("\0")
    lengths = np.fromiter(map(len, prefixed), np.int64)
    separators = counts_to_offsets(lengths)[:-1]
    codepoints = np.frombuffer("".join(prefixed).encode("utf-32-le"), "<u4")
    char_ids = vocabulary.character_ids.take(codepoints)
    char_ids[separators] = vocabulary.none
    keys = np.repeat(np.append(row_keys, 0) - separators, lengths) + np.arange(
        len(codepoints)
    )
    state = _MergeState(
        char_ids, keys * GOLDEN_GAMMA.astype(np.int64), vocabulary, dropout
    )
    state.work_off()

    state.absorbed[separators] = True
    starts = np.flatnonzero(~state.absorbed)
    ids = state.pieces.take(starts)
    offsets = np.searchsorted(starts, separators)
    unknown = np.flatnonzero(ids == vocabulary.none)
    unknown_codepoints = codepoints[starts[unknown]]
    extra_bytes = np.searchsorted([0x80, 0x800, 0x10000], unknown_codepoints, "right")
    ids = np.insert(ids, np.repeat(unknown, extra_bytes), vocabulary.none)
    fallback_bytes = unknown_codepoints.tobytes().decode("utf-32-le").encode()
    ids[ids == vocabulary.none] = vocabulary.byte_ids[
        np.frombuffer(fallback_bytes, np.uint8)
    ]
    offsets += counts_to_offsets(extra_bytes)[np.searchsorted(unknown, offsets)]
    skip_counts = np.add.reduceat(state.skipped, separators[:-1], dtype=np.int64)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids), skip_counts


def _decode_to_bytes(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of ids to bytes, stripping the leading space added during encoding."""
    flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
    pieces = vocabulary.spellings.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= vocabulary.none))
    )
    offsets = counts_to_offsets(
        pc.list_value_length(ids).fill_null(0).to_numpy()
    ).astype(np.int32)
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(offsets, pieces, mask=ids.is_null()), b""
    )
    stripped = pc.binary_replace_slice(decoded, 0, len(vocabulary.prefix), b"")
    return pc.if_else(pc.starts_with(decoded, vocabulary.prefix), stripped, decoded)
