"""Embed small Python values as query plan literals, without using a Python worker or Arrow."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def table_literal(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Build a DataFrame from literal rows and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = array_literal(
        (dict(zip(schema.names, row)) for row in rows), schema.simpleString()
    )
    return spark.range(1, numPartitions=1).select(inline(records))
