"""Shortest-pack-first histogram packing (Krell et al., 2021) of token pieces into training sequences.

The packing plan is computed from the length histogram alone. Sequences containing the same lengths are stored as
one *pattern* with a count, so the plan size depends on the sequence length rather than the corpus size. Pieces are
then joined to the plan by their rank among pieces of the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    concat,
    expr,
    lit,
    row_number,
    rpad,
    struct,
    zeroifnull,
)

from staygrid.llm.tables import column
from staygrid.runtime import collect_at_most, local_table, materialize_as_table

NUM_SALT_BUCKETS = 256


class Placement(NamedTuple):
    """Assignment of equal-length pieces, starting at ``first_rank``, to consecutive sequences, ``each`` per sequence."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    first_offset: int


def _fill_patterns(
    patterns: list, length: int, count: int, capacity: int
) -> tuple[dict, int]:
    """Assign pieces to the shortest patterns while they fit.

    ``patterns`` is a min-heap of (used tokens, first sequence ID, sequence count). Returns a mapping from first
    sequence ID to (sequence count, pieces per sequence, first offset), and the number of unassigned pieces.
    """
    assignments = {}
    while count and patterns and patterns[0][0] + length <= capacity:
        used_tokens, first_sequence, num_sequences = heapq.heappop(patterns)
        _, per_sequence, offset = assignments.get(
            first_sequence, (num_sequences, 0, used_tokens)
        )
        if num_sequences > count:
            heapq.heappush(
                patterns, (used_tokens, first_sequence + count, num_sequences - count)
            )
            if per_sequence:
                assignments[first_sequence + count] = (
                    num_sequences - count,
                    per_sequence,
                    offset,
                )
            num_sequences = count
        assignments[first_sequence] = (num_sequences, per_sequence + 1, offset)
        heapq.heappush(patterns, (used_tokens + length, first_sequence, num_sequences))
        count -= num_sequences
    return assignments, count


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign each piece, longest first, to the shortest sequence it fits in, or to a new sequence.

    Each length adds at most three patterns, and a pattern has fewer than ``sqrt(2 * capacity)`` distinct lengths,
    which bounds the number of placements.
    """
    patterns, placements, next_sequence = [], [], 0
    for length in sorted(histogram, reverse=True):
        assignments, remaining = _fill_patterns(
            patterns, length, histogram[length], capacity
        )
        max_pieces = capacity // length
        for num_sequences, per_sequence in (
            (remaining // max_pieces, max_pieces),
            (1, remaining % max_pieces),
        ):
            if num_sequences and per_sequence:
                heapq.heappush(
                    patterns, (per_sequence * length, next_sequence, num_sequences)
                )
                assignments[next_sequence] = (num_sequences, per_sequence, 0)
                next_sequence += num_sequences
        rank = 0
        for first_sequence, (
            num_sequences,
            per_sequence,
            offset,
        ) in assignments.items():
            placements.append(
                Placement(
                    length, rank, first_sequence, num_sequences, per_sequence, offset
                )
            )
            rank += num_sequences * per_sequence
    return placements


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add each piece's zero-based ``rank`` within its length, salting the window by ``lane`` to avoid skew."""
    preceding_buckets = (
        Window.partitionBy("length")
        .orderBy("lane")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_counts = pieces.groupBy("length", "lane").count()
    offsets = bucket_counts.select(
        "length",
        "lane",
        zeroifnull(F.sum("count").over(preceding_buckets)).alias("before"),
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("draw")
    )
    ranked = pieces.withColumn("place", rank_in_bucket).join(
        offsets, ["length", "lane"]
    )
    return ranked.withColumn("rank", expr("before + place - 1"))


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    length: str = "length",
    lanes: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both zero-based and gapless, so no sequence exceeds ``capacity`` tokens.

    Existing output columns are overwritten and other columns are preserved. Pieces of equal length are ordered by
    row hash, so the result does not depend on partitioning; duplicate rows are each assigned their own position.
    ``lanes`` is the number of salt buckets used to spread one length across tasks. Raises an error if a length is
    null or not between 1 and ``capacity``. Empty input returns an empty result.
    """
    payload = pieces.drop("sequence_id", "offset")
    wrapped = payload.select(
        struct("*").alias("piece"), column(length).cast("long").alias("length")
    )
    salted = materialize_as_table(
        wrapped.selectExpr(
            "*", "xxhash64(piece) AS draw", f"pmod(draw, {lanes}) AS lane"
        )
    )

    histogram = dict(
        collect_at_most(
            salted.groupBy("length").count(), capacity, "different lengths of pieces"
        )
    )
    if not all(size is not None and 0 < size <= capacity for size in histogram):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens")
    plan_schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = local_table(
        pieces.sparkSession, plan_packing(histogram, capacity), plan_schema
    )

    join_condition = expr(
        "length = planned AND rank >= first_rank AND rank < first_rank + sequences * each"
    )
    return (
        _rank_within_length(salted)
        .join(broadcast(plan.withColumnRenamed("length", "planned")), join_condition)
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence, with padded ``ids`` and piece ``lengths``."""
    grouped = packed.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, length, ids))) AS parts")
    )
    concatenated = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(concatenated, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    return grouped.select(
        "sequence_id", padded.alias("ids"), col("parts.length").alias("lengths")
    )
