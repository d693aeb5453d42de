"""A SentencePiece BPE vocabulary stored as arrays for vectorised lookups."""

from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa

# SentencePiece represents spaces with this character.
SPACE_MARKER = "\u2581"
_NUM_CODE_POINTS = 0x110000
_NORMALISATION_PROBE = " \uff21  e\u0301\t\ufb01 "


class PairTable:
    """A perfect hash table mapping id pairs to ids. Unknown pairs return `missing`.

    Each left id is assigned an offset that maps all of its right ids to collision-free slots.
    """

    def __init__(self, pairs: Mapping[tuple[int, int], int], missing: int):
        right_ids = defaultdict(list)
        for left, right in pairs:
            right_ids[left].append(right)
        self.missing = missing
        self.offsets = np.zeros(missing + 1, np.int64)
        used_slots = set()
        offset_limit = missing
        rng = np.random.default_rng(0)
        for left in sorted(right_ids, key=lambda left: -len(right_ids[left])):
            offset = int(rng.integers(offset_limit))
            while any(offset + right in used_slots for right in right_ids[left]):
                offset_limit += 8
                offset = int(rng.integers(offset_limit))
            self.offsets[left] = offset
            used_slots.update(offset + right for right in right_ids[left])
        self.lefts, self.values = np.full((2, offset_limit + missing + 1), -1, np.int32)
        for (left, right), value in pairs.items():
            slot = self.offsets[left] + right
            self.lefts[slot], self.values[slot] = left, value

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        slots = self.offsets.take(left) + right
        return np.where(
            self.lefts.take(slots) == left, self.values.take(slots), self.missing
        )

    def get_one(self, left: int, right: int) -> int:
        slot = self.offsets.item(left) + right
        return self.values.item(slot) if self.lefts.item(slot) == left else self.missing


class Vocabulary:
    """Lookup tables for encoding and decoding. `none` is the sentinel id for a missing piece.

    Lossless decoding requires a model with byte fallback and no text normalisation, so other
    models are rejected.
    """

    def __init__(self, model):
        """Build the tables from `model`, a loaded `sentencepiece.SentencePieceProcessor`."""
        self.none = model.vocab_size()
        self.prefix = " " * (len(model.normalize("a")) - 1)
        if (
            model.normalize(_NORMALISATION_PROBE).replace(SPACE_MARKER, " ")
            != self.prefix + _NORMALISATION_PROBE
        ):
            raise ValueError(
                "The model normalises text, so decoding could not restore it"
            )
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(
                "The model has no byte fallback, so some characters would be lost"
            )
        self.byte_ids = np.array(byte_ids, np.int32)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_ids = {
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in range(self.none)
            if not any(is_special(piece_id) for is_special in special_checks)
        }

        self.character_ids = np.full(_NUM_CODE_POINTS, self.none, np.int32)
        merges, neighbours = {}, {}
        for piece, piece_id in piece_ids.items():
            if len(piece) == 1:
                self.character_ids[ord(piece)] = piece_id
            for split_idx in range(1, len(piece)):
                if piece[:split_idx] in piece_ids and piece[split_idx:] in piece_ids:
                    merges[
                        piece_ids[piece[:split_idx]], piece_ids[piece[split_idx:]]
                    ] = piece_id
            if all(character in piece_ids for character in piece):
                neighbours.update(
                    dict.fromkeys(pairwise(map(piece_ids.get, piece)), piece_id)
                )
        self.merges = PairTable(merges, self.none)
        # Character pairs that are adjacent in some piece. No merge can span any other pair.
        self.neighbours = PairTable(neighbours, self.none)

        scores = [-model.get_score(piece_id) for piece_id in range(self.none)]
        # Lower ranks merge first. Equal scores share a rank, and `none` ranks last.
        _, ranks = np.unique(scores, return_inverse=True)
        self.ranks = np.append(ranks, self.none).astype(np.int32)
        piece_bytes = {
            piece_id: piece.encode() for piece, piece_id in piece_ids.items()
        }
        piece_bytes.update(
            {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        )
        self.spellings = pa.array(
            [piece_bytes.get(piece_id, b"") for piece_id in range(self.none)]
        )
