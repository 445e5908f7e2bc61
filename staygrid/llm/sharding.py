"""Size-balanced sharding by range partitioning on sampled splitters.

Splitters are quantiles of a size-weighted sample and divide the key space into many more ranges than shards.
Exact statistics are then computed per range, and oversized ranges are resampled and split again. Each shard is a
contiguous run of ranges, so its balance does not depend on sampling error. Only built-in Spark functions are used.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    concat,
    expr,
    floor,
    get,
    greatest,
    lit,
    nvl,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from staygrid.functions.text import quoted
from staygrid.llm.literals import array_literal, table_literal
from staygrid.runtime import materialize_as_table

RANGE_BYTES = 1 << 30
# Approximate cap on the range count. Beyond it ranges grow, keeping the splitters small enough to ship with the job.
MAX_RANGES = 100_000
# Weight added to each row's size when splitting, to limit the number of tiny rows in a range.
ROW_OVERHEAD = 64

_SAMPLES_PER_RANGE = 32
# Terminates the key within ``position`` and sorts before any character that could extend the key.
_KEY_SEPARATOR = "\x00"


def _range_index(splitters: Sequence[str]) -> Column:
    """Count the splitters less than or equal to ``position`` using binary search."""
    splitter_array = array_literal(splitters, "string")
    steps = array_literal(
        (1 << bit for bit in reversed(range(len(splitters).bit_length()))), "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(splitter_array, index + step - 1) <= col("position"), index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def _collect_range_stats(ranged_df: DataFrame) -> list[Row]:
    agg_exprs = (
        "sum(size) AS size",
        "sum(weight) AS weight",
        "count(*) AS row_count",
        "max(size) AS largest",
        "min(position) AS low",
        "max(position) AS high",
    )
    return sorted(ranged_df.groupBy("range").agg(*map(expr, agg_exprs)).collect())


def _extract_key(position: str) -> str:
    return position.rpartition(_KEY_SEPARATOR)[0]


def _sample_splitters(
    ranged_df: DataFrame, oversized: Sequence[Row], max_weight: float
) -> Iterator[str]:
    """Yield splitters that divide oversized ranges into parts of about half of ``max_weight``.

    Rows are sampled with probability proportional to their weight. A splitter sorts before all rows with its key,
    unless that key alone spans the whole range or several of its parts.
    """
    step = max_weight / _SAMPLES_PER_RANGE
    is_sampled = pmod(xxhash64("position", "range"), lit(1 << 30)) / (
        1 << 30
    ) * step < col("weight")
    range_ids = table_literal(
        ranged_df.sparkSession, ((row.range,) for row in oversized), "range int"
    )
    sample = ranged_df.join(broadcast(range_ids), "range", "semi").filter(is_sampled)
    cumulative_weight = F.sum(greatest("weight", lit(step))).over(
        Window.partitionBy("range").orderBy("position")
    )
    parts = sample.withColumn(
        "part", floor(cumulative_weight / (max_weight / 2))
    ).groupBy("range", "part")
    quantiles = sorted(
        row[0]
        for row in parts.agg(F.min("position").alias("first")).select("first").collect()
    )

    for previous, position in zip(["", *quantiles], quantiles):
        yield (
            position
            if previous and _extract_key(previous) == _extract_key(position)
            else _extract_key(position)
        )
    # Split every oversized range at least once, regardless of the sample.
    for row in oversized:
        yield (
            row.high
            if _extract_key(row.low) == _extract_key(row.high)
            else _extract_key(row.high)
        )


def _split_into_ranges(
    records: DataFrame, num_shards: int, tolerance: float
) -> tuple[list[str], list[Row]]:
    """Return the splitters and exact statistics for each non-empty range."""
    splitters: list[str] = []
    while True:
        ranged_df = records.withColumn("range", _range_index(splitters))
        ranges = _collect_range_stats(ranged_df)
        total_size = sum(row.size for row in ranges)
        total_weight = sum(row.weight for row in ranges)
        max_weight = max(
            min(tolerance * total_size / num_shards, RANGE_BYTES),
            2 * total_weight / MAX_RANGES,
        )
        oversized = [
            row for row in ranges if row.weight > max_weight and row.low != row.high
        ]
        if not oversized:
            return splitters, ranges
        splitters = sorted(
            {*splitters, *_sample_splitters(ranged_df, oversized, max_weight)}
        )


def _find_shard_boundaries(
    ranges: Sequence[Row], num_shards: int, tolerance: float
) -> list[int]:
    """Return the starting range index of each shard after the first.

    Uses the key boundary nearest the target offset if it is within tolerance, otherwise the nearest range boundary.
    """
    offsets = [0, *accumulate(row.size for row in ranges)]
    inner = range(1, len(ranges))
    key_bounds = [
        0,
        *(
            i
            for i in inner
            if _extract_key(ranges[i - 1].high) != _extract_key(ranges[i].low)
        ),
        len(ranges),
    ]
    slack = (
        max(tolerance * offsets[-1] / num_shards, *(row.largest for row in ranges), 0)
        / 2
    )

    def find_nearest(candidates: Sequence[int], target: float) -> int:
        upper = bisect_left(candidates, target, key=offsets.__getitem__)
        return min(
            candidates[max(upper - 1, 0) : upper + 1],
            key=lambda i: abs(offsets[i] - target),
        )

    starts = []
    for shard in range(1, num_shards):
        target = offsets[-1] * shard / num_shards
        aligned = find_nearest(key_bounds, target)
        starts.append(
            aligned
            if abs(offsets[aligned] - target) <= slack
            else find_nearest(range(len(offsets)), target)
        )
    return sorted(starts)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column,
    size: Column,
    tiebreaker: Column,
    tolerance: float = 0.004,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based row number within the shard, ordered by the key as a string.

    Each shard's total ``size`` deviates from the mean by at most ``tolerance`` times the mean or the size of the
    largest row, whichever is greater. Rows with the same ``key`` are co-located where that bound allows; a skewed
    key is spread over adjacent shards by a hash of ``tiebreaker``. The result is independent of input partitioning.

    Null keys are treated as empty strings, and null or negative sizes as 0. Rows with the same key and tiebreaker
    always get consecutive slots in one shard. Small inputs may leave shards empty, and empty input returns an empty
    DataFrame. Existing ``shard`` and ``slot`` columns are overwritten; all other columns are preserved.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    position = concat(
        nvl(key.cast("string"), lit("")),
        lit(_KEY_SEPARATOR),
        F.hex(xxhash64(tiebreaker)),
    )
    row = struct(*map(quoted, df.drop("shard", "slot").columns))
    sized_df = df.select(
        row.alias("row"),
        position.alias("position"),
        greatest(size, lit(0)).alias("size"),
    )
    records = materialize_as_table(
        sized_df.withColumn("weight", col("size") + ROW_OVERHEAD)
    )

    splitters, ranges = _split_into_ranges(records.drop("row"), num_shards, tolerance)
    boundaries = _find_shard_boundaries(ranges, num_shards, tolerance)
    assignments = [None] * (len(splitters) + 1)
    row_counts = [0] * num_shards
    for index, stats in enumerate(ranges):
        shard = bisect_right(boundaries, index)
        assignments[stats.range] = {"shard": shard, "first_slot": row_counts[shard]}
        row_counts[shard] += stats.row_count

    return (
        records.withColumn("range", _range_index(splitters))
        .withColumn(
            "rank", row_number().over(Window.partitionBy("range").orderBy("position"))
        )
        .withColumn(
            "place",
            array_literal(assignments, "struct<shard: int, first_slot: long>")[
                col("range")
            ],
        )
        .selectExpr("row.*", "place.shard", "place.first_slot + rank - 1 AS slot")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Multiple tasks write each shard. Reading a shard's files in filename order yields its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
