"""Exact Jaccard set similarity self-join using partition signatures (Deng et al., 2015).

If two sets differ in at most d elements and are hash-partitioned into more than d / 2 parts, they differ by at
most one element in some part. Each set is therefore indexed by a signature for each full part and for each of its
one-element deletions, and is compared only with sets indexed under one of its full-part signatures.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, least

from staygrid.runtime import materialize_as_table

# Signatures match only for equal part counts. Allowing only these counts keeps the partitionings per set few.
_PART_COUNTS = sorted({round(1.3**exponent) for exponent in range(82)})


def _ratio(threshold: float) -> tuple[int, int]:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(str(threshold)).as_integer_ratio()


def _signatures(df: DataFrame, keys: Sequence[str], threshold: float) -> DataFrame:
    """Generate partition signatures for each set.

    A pair uses the part count of its smaller set, so each set also uses the counts of all smaller possible matches.
    """
    numerator, denominator = _ratio(threshold)
    part_counts_sql = f"array({', '.join(map(str, _PART_COUNTS))})"

    def required_parts_sql(size_sql: str) -> str:
        max_differences_sql = f"{size_sql} * {denominator - numerator}L div {numerator}"
        return f"array_min(filter({part_counts_sql}, parts -> 2L * parts > {max_differences_sql}))"

    min_match_size_sql = (
        f"((size * {numerator}L + {denominator - 1}) div {denominator})"
    )
    return (
        df.selectExpr(
            "set_id",
            *keys,
            "size(elements) AS size",
            "transform(elements, it -> xxhash64(it)) AS codes",
        )
        .selectExpr(
            "*",
            f"{required_parts_sql(min_match_size_sql)} AS fewest",
            f"{required_parts_sql('size')} AS own",
        )
        .selectExpr(
            "*",
            f"explode(filter({part_counts_sql}, parts -> parts BETWEEN fewest AND own)) AS parts",
        )
        .selectExpr("*", "explode(sequence(0, parts - 1)) AS part")
        .selectExpr("*", "filter(codes, code -> pmod(code, parts) = part) AS held")
        .selectExpr(
            "*",
            f"aggregate(held, xxhash64({', '.join(keys)}, parts, part), (a, b) -> a ^ b) AS digest",
        )
        .selectExpr("*", "explode(array_append(held, 0L)) AS left_out")
        .selectExpr(
            "set_id",
            "size",
            "parts = own AS is_own",
            "left_out",
            "digest ^ left_out AS signature",
        )
    )


def _suffix_columns(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({column: f"{column}_{suffix}" for column in columns})


def candidate_pairs(df: DataFrame, keys: Sequence[str], threshold: float) -> DataFrame:
    """Return candidates with ``set_id_a < set_id_b``: every ``similar_sets`` pair, with few false positives."""
    numerator, denominator = _ratio(threshold)
    signatures_df = materialize_as_table(_signatures(df, keys, threshold))
    columns = ("set_id", "size", "is_own")
    return (
        _suffix_columns(signatures_df.filter("left_out = 0"), "a", *columns)
        .join(_suffix_columns(signatures_df, "b", *columns), "signature")
        .filter("set_id_a != set_id_b AND (is_own_a OR is_own_b)")
        .filter(
            f"least(size_a, size_b) * {denominator}L >= greatest(size_a, size_b) * {numerator}L"
        )
        .select(
            least("set_id_a", "set_id_b").alias("set_id_a"),
            greatest("set_id_a", "set_id_b").alias("set_id_b"),
        )
        .distinct()
    )


def similar_sets(df: DataFrame, keys: Sequence[str], threshold: float) -> DataFrame:
    """Find all pairs of sets with equal blocking ``keys`` and a Jaccard similarity of at least ``threshold``.

    ``df`` has a unique ``set_id``, the ``keys`` columns and an ``elements`` array without duplicates; it is
    scanned several times. Returns ``set_id_a`` < ``set_id_b``, the keys, ``shared_count`` and ``similarity``.
    """
    numerator, denominator = _ratio(threshold)
    non_empty_df = df.select("set_id", *keys, "elements").filter("size(elements) > 0")
    return (
        candidate_pairs(non_empty_df, keys, threshold)
        .join(_suffix_columns(non_empty_df, "a", "set_id", "elements"), "set_id_a")
        .join(
            _suffix_columns(non_empty_df, "b", "set_id", "elements"),
            ["set_id_b", *keys],
        )
        .selectExpr(
            "*", "size(array_intersect(elements_a, elements_b)) AS shared_count"
        )
        .selectExpr(
            "*", "size(elements_a) + size(elements_b) - shared_count AS either_count"
        )
        .filter(f"shared_count * {denominator}L >= either_count * {numerator}L")
        .selectExpr(
            "set_id_a",
            "set_id_b",
            *keys,
            "shared_count",
            "shared_count / either_count AS similarity",
        )
    )
