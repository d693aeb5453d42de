"""Find hash keys that occur at multiple locations in data where most keys are unique.

A posting records that a `key` occurs at a `slot` of an `owner`. A corpus has nearly as many
postings as words, so they are shuffled as packed binary blocks. Only postings with a shared key
are expanded into rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.frames import get_shuffle_partitions, slice_batches
from tradepanel.llm.hashing import find_run_starts, expand_group_indices
from tradepanel.llm.words import to_utf8_buffer

# Postings buffered per map-side chunk, and the target number of postings per shuffle bucket.
CHUNK_POSTINGS = 2**19
BUCKET_POSTINGS = 2**18
_SETTLED_BLOCK = 2**12

_POSTING = np.dtype([("key", "<i8"), ("owner", "<i8"), ("slot", "<i4")])

Postings = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_shared_postings(
    df: DataFrame, extract_postings: Callable[..., Postings], estimated_count: float
) -> DataFrame:
    """Return the postings (`key`, `owner`, `slot`) whose key also occurs at another owner or slot.

    `extract_postings` maps a batch's arrays to keys, owners and slots, and `estimated_count` is the
    approximate total number of postings. The result may contain duplicates. The partitions of `df`
    must have a deterministic order so that a retried task emits the same blocks.

    Keys shared within a chunk are resolved map-side, and only two representatives are sent to the
    key's bucket. This limits skew: even a hot key adds at most two postings per chunk to its bucket.
    """
    n_buckets = max(
        int(estimated_count / BUCKET_POSTINGS) + 1, 2 * get_shuffle_partitions(df)
    )

    def emit_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Postings resolved map-side pass through dedicated groups with negative ids.
        next_group_id = -(TaskContext.get().partitionId() + 1) * 2**32
        for chunk in _iter_chunks(
            extract_postings(*batch.columns) for batch in slice_batches(batches)
        ):
            is_shared, is_representative = _find_shared(chunk)
            yield _pack_bucket_blocks(
                chunk[is_representative], chunk["key"][is_representative] % n_buckets
            )
            group_ids = next_group_id + np.arange(is_shared.sum()) // _SETTLED_BLOCK
            yield _pack_bucket_blocks(chunk[is_shared], group_ids)
            next_group_id = group_ids.max(initial=next_group_id) + 1

    def filter_shared(blocks: pa.Table) -> pa.Table:
        postings = to_utf8_buffer(blocks["postings"].combine_chunks())[0].view(_POSTING)
        if blocks["bucket"][0].as_py() >= 0:
            postings = postings[_find_shared(postings)[0]]
        return pa.table({name: postings[name].copy() for name in _POSTING.names})

    blocks = df.mapInArrow(emit_blocks, "bucket long, postings binary")
    return blocks.groupBy("bucket").applyInArrow(
        filter_shared, "key long, owner long, slot int"
    )


def build_slot_masks(postings: DataFrame) -> DataFrame:
    """Aggregate each owner's slots into bitmasks, where bit b of `mask` is slot 64 * `block` + b."""
    return postings.groupBy("owner", F.shiftright("slot", 6).alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, slot & 63)")).alias("mask")
    )


def build_slot_sets(postings: DataFrame) -> DataFrame:
    """Return one row per owner, with its bitmasks collected in the `slots` array."""
    masks = F.collect_list(F.struct("block", "mask"))
    return build_slot_masks(postings).groupBy("owner").agg(masks.alias("slots"))


def unpack_slots(slots: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a `build_slot_sets` column into row indices and slot numbers, skipping nulls."""
    row_indices, _ = expand_group_indices(
        pc.list_value_length(slots).fill_null(0).to_numpy()
    )
    blocks, masks = (field.to_numpy() for field in pc.list_flatten(slots).flatten())
    set_bits = np.flatnonzero(np.unpackbits(masks.view(np.uint8), bitorder="little"))
    return row_indices[set_bits >> 6], 64 * blocks[set_bits >> 6].astype(np.int64) + (
        set_bits & 63
    )


def _iter_chunks(batches: Iterable[Postings]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for batch in batches:
        buffer.append(np.rec.fromarrays(batch, _POSTING).view(np.ndarray))
        count += len(batch[0])
        if count >= CHUNK_POSTINGS:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _find_shared(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the postings with a shared key and for each key's representatives.

    A key has one representative posting, or two distinct ones if it is shared.
    """
    order = np.argsort(postings["key"])
    key, owner, slot = (postings[name][order] for name in _POSTING.names)
    starts = find_run_starts(key)
    group_ids, _ = expand_group_indices(np.diff(starts, append=len(key)))
    changes = find_run_starts(owner, slot)[1:]
    changes = changes[group_ids[changes] == group_ids[changes - 1]]
    is_shared_key = np.zeros(len(starts), bool)
    is_shared_key[group_ids[changes]] = True
    is_shared, is_representative = np.zeros((2, len(key)), bool)
    is_shared[order] = is_shared_key[group_ids]
    is_representative[order[starts]] = is_representative[
        order[changes[find_run_starts(group_ids[changes])]]
    ] = True
    return is_shared, is_representative


def _pack_bucket_blocks(postings: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Pack postings into one row per bucket, preserving order so repeated owners compress well.

    A large corpus has more buckets than a chunk has postings, so the blocks share one buffer.
    """
    order = np.argsort(bucket_ids, kind="stable")
    starts = find_run_starts(bucket_ids[order])
    offsets = pa.array(np.append(starts, len(order)) * _POSTING.itemsize, pa.int32())
    buffers = [
        None,
        offsets.buffers()[1],
        pa.py_buffer(postings.take(order).view(np.uint8)),
    ]
    blocks = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(
        [bucket_ids[order[starts]], blocks], names=["bucket", "postings"]
    )
