"""Corpus table access and helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32

from staygrid.functions.text import quoted
from staygrid.runtime import materialize_as_table

MAX_BROADCAST_IDS = 2_000_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots."""
    return col(quoted(name))


def is_held_out(key: str = "doc_id") -> Column:
    """Flag the deterministic 25% of ids held out from training. Returns false for a null id."""
    return (crc32(column(key).cast("string")) % 4).eqNullSafe(2)


def materialize_ids(
    ids: DataFrame, max_broadcast: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Materialize ids for a semi or anti join with a corpus.

    Broadcasts them if there are at most ``max_broadcast``, to avoid shuffling the texts. Larger inputs use a
    shuffle join.
    """
    materialized = materialize_as_table(ids)
    return (
        broadcast(materialized)
        if materialized.count() <= max_broadcast
        else materialized
    )
