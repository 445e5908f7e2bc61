"""Column expressions for percentages and vector literals."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit

from staygrid.functions.text import quoted

# A HyperLogLog sketch with 2**14 registers has about 0.8% relative error and uses at most 16 KB.
HLL_LG_CONFIG_K = 14


def percentage(numerator: str, denominator: str) -> Column:
    """Return one integer column as a percentage of another, to two decimals, or null if the denominator is 0.

    Uses decimal division so that ties always round away from zero.
    """
    ratio = f"try_divide(100BD * {quoted(numerator)}, CAST({quoted(denominator)} AS DECIMAL(19, 0)))"
    return expr(f"CAST(round({ratio}, 2) AS DOUBLE)")


def vector_literal(values: Iterable[float]) -> Column:
    """Build an array literal from a single JSON string, avoiding the JVM call that ``lit`` makes per element."""
    return from_json(
        lit(json.dumps([float(value) for value in values])), "array<double>"
    )
