"""Test that shards are balanced, sorted and have contiguous slots for any key distribution."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length

from staygrid.llm import queries
from staygrid.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows


def run_assign_shards(df, num_shards: int = 8, tolerance: float = 0.05):
    return assign_shards(df, num_shards, col("key"), col("size"), col("id"), tolerance)


def assert_contiguous_slots(result) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result.groupby("shard").slot
    )


@pytest.mark.parametrize(
    ("key", "size"),
    [
        ("string(id % 3000)", "1 + pmod(hash(id), 2000)"),
        ("if(id % 3 = 0, 'hot', md5(string(id)))", "500"),
        (
            "if(id % 2 = 0, NULL, string(id))",
            "if(id % 2 = 0, 1, if(id % 1001 = 0, 30000, 900))",
        ),
    ],
    ids=["small groups", "a hot key", "tiny and huge rows"],
)
def test_shards_are_balanced_key_ranges(spark, key, size):
    result = run_assign_shards(
        spark.range(12_000).selectExpr("id", f"{key} AS key", f"{size} AS size")
    ).toPandas()
    shard_sizes = result.groupby("shard")["size"].sum()
    assert sorted(result.id) == list(range(12_000)) and list(shard_sizes.index) == list(
        range(8)
    )
    assert (
        abs(shard_sizes - shard_sizes.mean())
        <= max(0.05 * shard_sizes.mean(), result["size"].max())
    ).all()
    assert result.sort_values(["shard", "slot"]).key.fillna("").is_monotonic_increasing
    assert (result[result.key != "hot"].groupby("key").shard.nunique() == 1).all()
    assert_contiguous_slots(result)


def test_shards_are_independent_of_partitioning_and_written_in_slot_order(
    spark, tmp_path
):
    df = spark.range(500).selectExpr("id", "hash(id) AS key", "id AS size")
    write_shards(run_assign_shards(df.repartition(7), 3), str(tmp_path / "shards"))
    assert sort_rows(
        spark.read.parquet(str(tmp_path / "shards"))
        .select("id", "shard", "slot")
        .collect()
    ) == sort_rows(run_assign_shards(df, 3).select("id", "shard", "slot").collect())
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(len(slots)))


def test_handles_edge_case_rows(spark):
    df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), *[(None, None)] * 300, *[(1, "copy")] * 3]
    )
    sharded_df = assign_shards(df, 4, col("text"), length("text"), col("doc_id"))
    assert sorted(sharded_df.columns) == sorted(df.columns)
    result = sharded_df.toPandas()
    assert (
        len(result) == len(EDGE_CASE_TEXTS) + 303
        and result[result.text == "copy"].shard.nunique() == 1
    )
    assert_contiguous_slots(result)


def test_query_balances_bytes_and_colocates_duplicate_texts(spark, large_dir):
    result = queries.document_shards(spark, large_dir).toPandas()
    shard_sizes = result.groupby("shard")["size"].sum()
    assert len(shard_sizes) == 8 and shard_sizes.max() <= 1.02 * shard_sizes.min()
    assert (result.groupby(["text_crc32", "size"]).shard.nunique() == 1).all()
    assert_contiguous_slots(result)
