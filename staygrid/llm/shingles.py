"""Shingle sets for prefix filtering, reduced to shared shingles and ordered by ascending frequency.

Shingles and sets are identified by 64-bit hashes. Every shingle in the corpus is counted. Shingles are shuffled
as one packed binary value per chunk and bucket, and only those found in multiple sets are passed downstream.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, inline, xxhash64

from staygrid.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    list_array,
    parent_indices,
    concat_ranges,
    run_lengths,
    mix64,
    is_run_start,
    struct_array,
)
from staygrid.llm.texts import byte_class, chunks, concat_text_bytes, split_words
from staygrid.runtime import materialize_as_table

BUCKET_SHINGLES = 2_000_000
# A shingle in at least this many distinct sets of one chunk is common: its bucket key is salted with the set hash.
COMMON_SHINGLE_THRESHOLD = 4
# Maximum number of common shingles to broadcast. The rest are counted like rare shingles.
MAX_COMMON = 500_000
# Sets with at least this many copies are shuffled only once; other sets are shuffled once per chunk. At most
# MAX_COMMON such sets are broadcast, most duplicated first.
HIGH_DUPLICATE_COUNT = 32

_WORD_BYTES = byte_class(rb"[^\x20\x09-\x0D]")
_FIRST_COMMON_RANK = 1 << 30
_TASKS_PER_PARTITION = 4


class ShingleSets(NamedTuple):
    """Shingle sets for a batch of texts: each text's distinct shingles, set size and set hash."""

    shingles: np.ndarray
    sizes: np.ndarray
    items: np.ndarray

    def without_copies(
        self, selection: np.ndarray | slice = np.s_[:]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate the selected sets and return their shingles, along with each shingle's set hash."""
        set_ids, indices = np.unique(self.items[selection], return_index=True)
        starts = sizes_to_offsets(self.sizes)[:-1][selection][indices]
        sizes = self.sizes[selection][indices]
        return self.shingles[concat_ranges(starts, sizes)], np.repeat(set_ids, sizes)


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles, lowercasing ASCII only. Shorter texts yield one shingle."""
    data, offsets = concat_text_bytes(texts)
    words = split_words(data.lower(), offsets, _WORD_BYTES)
    encoded = words.values.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    ).view(np.int64)

    # Zero padding stops shingles from crossing text boundaries and completes the single shingle of a short text.
    starts = sizes_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1] + width, np.int64)
    padded[concat_ranges(starts[:-1], words.counts)] = hashes[
        encoded.indices.to_numpy()
    ]
    window_hashes = np.zeros(starts[-1], np.int64)
    for shift in range(width):
        window_hashes = mix64(
            window_hashes + padded[shift : shift + len(window_hashes)]
        )

    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = window_hashes[concat_ranges(starts[:-1], counts)]
    text_indices = parent_indices(counts)
    for text_shingles in np.split(shingles, np.cumsum(counts)):
        text_shingles.sort()
    is_first = is_run_start(shingles, text_indices)
    shingles = shingles[is_first]
    sizes = np.bincount(text_indices[is_first], minlength=len(texts))
    return ShingleSets(
        shingles,
        sizes,
        np.diff(sizes_to_offsets(mix64(shingles))[sizes_to_offsets(sizes)]),
    )


def _summarize_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        sets = build_shingle_sets(chunk["text"], width)
        members = struct_array(
            id=chunk["id"],
            item=pa.array(sets.items, mask=sets.sizes == 0),
            size=sets.sizes,
        )
        shingles, frequencies = np.unique(sets.without_copies()[0], return_counts=True)
        common = struct_array(shingle=shingles, holders=frequencies).filter(
            frequencies >= COMMON_SHINGLE_THRESHOLD
        )
        yield pa.record_batch(
            {
                "members": list_array(members, [len(members)]),
                "common": list_array(common, [len(common)]),
            }
        )


def summarize_sets(documents: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """Return per-document set summaries and the common shingles, given ``id`` and ``text`` columns.

    Summaries contain ``id``, ``item`` (the set hash, null for an empty set) and ``size``. Common shingles are
    sorted by ascending frequency.
    """
    id_type = documents.schema["id"].dataType.simpleString()
    schema = f"""
        members array<struct<id: {id_type}, item: long, size: long>>,
        common array<struct<shingle: long, holders: long>>
    """
    summaries = materialize_as_table(
        documents.mapInArrow(partial(_summarize_batches, width=width), schema)
    )
    totals = (
        summaries.select(inline("common"))
        .groupBy("shingle")
        .agg(expr("sum(holders) AS holders"))
    )
    common = (
        totals.orderBy(desc("holders"), "shingle")
        .limit(MAX_COMMON)
        .toArrow()["shingle"]
        .to_numpy()
    )
    return summaries.select(inline("members")), common[::-1].copy()


def _pack(bucket_ids: np.ndarray, **fields: np.ndarray) -> pa.Table:
    """Return one row per bucket, with each field's values packed into a binary column."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    sorted_ids = bucket_ids[order]
    sizes = run_lengths(sorted_ids)
    packed = {
        name: binary_array(values[order], sizes) for name, values in fields.items()
    }
    return pa.table(
        {"bucket": sorted_ids[is_run_start(sorted_ids)].astype(np.int32), **packed}
    )


def _unpack(packed: pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    return np.frombuffer(
        b"".join(concat_text_bytes(chunk)[0] for chunk in packed.chunks if len(chunk)),
        dtype,
    )


def _find_indices(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``lookup``, or -1 if it is absent."""
    return pc.index_in(values, pa.array(lookup)).fill_null(-1).to_numpy()


def _rank_shared_shingles(
    bucket: pa.Table, common: np.ndarray, num_buckets: int
) -> pa.Table:
    """Rank the shingles found in multiple sets by frequency and re-bucket them by set hash."""
    shingles = _unpack(bucket["shingles"])
    order = np.argsort(shingles)
    shingles = shingles[order]
    is_first = is_run_start(shingles)
    is_repeated = ~(is_first & np.roll(is_first, -1)) | (
        _find_indices(shingles, common) >= 0
    )
    shingles = shingles[is_repeated]
    set_ids = _unpack(bucket["items"])[order[is_repeated]]

    order = np.lexsort((set_ids, shingles))
    order = order[is_run_start(shingles[order], set_ids[order])]
    shingles = shingles[order]
    set_ids = set_ids[order]
    frequencies = run_lengths(shingles)
    common_ranks = _find_indices(shingles, common)
    ranks = np.where(
        common_ranks >= 0,
        _FIRST_COMMON_RANK + common_ranks,
        np.repeat(frequencies, frequencies),
    )

    shared = np.flatnonzero(ranks > 1)
    shared = shared[np.argsort(set_ids[shared], kind="stable")]
    set_ids = set_ids[shared]
    return _pack(
        set_ids % num_buckets,
        items=set_ids,
        shingles=shingles[shared],
        ranks=ranks[shared].astype(np.int32),
    )


def _assemble_candidate_sets(
    ranked_shingles: pa.Table, sets: pa.Table, threshold: Fraction
) -> pa.Table:
    """Return the sets with enough shared shingles to reach the threshold, with those shingles in rank order."""
    set_ids = _unpack(ranked_shingles["items"])
    shingles = _unpack(ranked_shingles["shingles"])
    order = np.lexsort((shingles, _unpack(ranked_shingles["ranks"], np.int32), set_ids))
    set_ids = set_ids[order]
    target_ids = sets["item"].to_numpy()
    starts = np.searchsorted(set_ids, target_ids)
    counts = np.searchsorted(set_ids, target_ids, "right") - starts

    min_overlap = -(
        -sets["size"].to_numpy() * threshold.numerator // threshold.denominator
    )
    prefix_lengths = counts - min_overlap + 1
    is_viable = prefix_lengths > 0
    shared = list_array(
        shingles[order[concat_ranges(starts[is_viable], counts[is_viable])]],
        counts[is_viable],
    )
    candidates = sets.select(["item", "size", "copies"]).filter(is_viable)
    return candidates.append_column(
        "prefix", pa.array(prefix_lengths[is_viable])
    ).append_column("shared", shared)


def find_candidate_sets(
    documents: DataFrame,
    items: DataFrame,
    common: np.ndarray,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Return the ``items`` that could match another set, with their ``shared`` shingles and ``prefix`` length.

    Uses prefix filtering: with shingles ordered rarest first, two similar sets must share a shingle among the first
    ``size - ceil(threshold * size) + 1`` of each. Shingles unique to a set sort first and cannot match, so
    ``prefix`` is the length that remains after excluding them. Sets with no remaining prefix are dropped.
    """
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total_shingles = items.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(math.ceil(total_shingles / BUCKET_SHINGLES), num_partitions)
    hot_sets = (
        items.filter(f"copies >= {HIGH_DUPLICATE_COUNT}")
        .orderBy(desc("copies"), "item")
        .limit(MAX_COMMON)
    )
    hot_ids, canonical_ids = map(
        np.array, hot_sets.select("item", xxhash64("least_id")).toArrow().columns
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            sets = build_shingle_sets(chunk["text"], width)
            mask = (_find_indices(sets.items, hot_ids) < 0) | (
                _find_indices(chunk["id"].to_numpy(), canonical_ids) >= 0
            )
            shingles, set_ids = sets.without_copies(mask)
            bucket_keys = np.where(
                _find_indices(shingles, common) >= 0, set_ids + shingles, shingles
            )
            yield from _pack(
                bucket_keys % num_buckets, items=set_ids, shingles=shingles
            ).to_batches()

    def rank_shingles(bucket: pa.Table) -> pa.Table:
        return _rank_shared_shingles(bucket, common, num_buckets)

    def assemble_sets(ranked_shingles: pa.Table, sets: pa.Table) -> pa.Table:
        return _assemble_candidate_sets(ranked_shingles, sets, threshold)

    texts = documents.select(xxhash64("id").alias("id"), "text")
    packed = texts.mapInArrow(
        bucket_shingles, "bucket int, items binary, shingles binary"
    )
    # Assign buckets to tasks round-robin; hash partitioning would give some tasks five times the average load.
    grouped = packed.repartitionById(
        min(num_buckets, _TASKS_PER_PARTITION * num_partitions), "bucket"
    ).groupBy("bucket")
    ranked = grouped.applyInArrow(
        rank_shingles, "bucket int, items binary, shingles binary, ranks binary"
    )
    set_stats = items.select(
        expr(f"int(pmod(item, {num_buckets})) AS bucket"), "item", "size", "copies"
    )
    cogrouped = ranked.groupBy("bucket").cogroup(set_stats.groupBy("bucket"))
    return cogrouped.applyInArrow(
        assemble_sets,
        "item long, size long, copies long, prefix long, shared array<long>",
    )
