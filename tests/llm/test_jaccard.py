"""Test the Jaccard similarity join against a brute-force reference."""

from __future__ import annotations

import random
from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staygrid.llm import jaccard, queries
from staygrid.llm import shingles as shingle_counting
from staygrid.llm.jaccard import candidate_pairs, drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    sort_rows,
    brute_force_components,
    random_text,
    shingles,
)


def expected(rows: list[tuple], threshold_pct: int = 80, width: int = 5) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingles(text, width) for _, text in rows]

    def is_linked(i: int, j: int) -> bool:
        overlap = len(sets[i] & sets[j])
        return overlap > 0 and 100 * overlap >= threshold_pct * (
            len(sets[i]) + len(sets[j]) - overlap
        )

    components = brute_force_components(ids, is_linked)
    return sort_rows(
        (doc_id, len(shingle_set), *component)
        for doc_id, shingle_set, component in zip(ids, sets, components)
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate exact duplicates, near-duplicate chain and star graphs, texts sharing a passage, and edge cases."""
    rng = random.Random(1)
    hub = random_text(rng, 150)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 100)]
    for _ in range(60):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    long_text = random_text(rng, 30_000)
    texts = [
        *chain,
        *[hub] * 40,
        *(apply_random_edits(rng, hub, rng.randint(1, 4)) for _ in range(70)),
        *(f"{random_text(rng, rng.randint(1, 30))} {passage}" for _ in range(70)),
        *(random_text(rng, rng.randint(1, 40)) for _ in range(50)),
        *(
            long_text,
            apply_random_edits(rng, long_text, 300),
            hub.upper().replace(" ", "\r\n"),
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts, -5),
        (3, texts[8]),
        (None, hub),
        (None, "all alone"),
        (2**63 - 1, chain[0]),
    ]


def test_links_and_components_match_brute_force(spark, rows):
    assert sort_rows(
        jaccard_join(documents(spark, rows), block_sets=8).collect()
    ) == expected(rows)


def test_custom_settings_with_common_shingles_over_broadcast_limit(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(shingle_counting, "MAX_COMMON", 10)
    monkeypatch.setattr(shingle_counting, "BUCKET_SHINGLES", 2_000)
    joined_df = jaccard_join(
        documents(spark, rows, 9), threshold=0.55, shingle_words=3, orders=5
    )
    assert sort_rows(joined_df.collect()) == expected(rows, 55, 3)


def test_query_matches_brute_force(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet")
    input_rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert sort_rows(
        queries.jaccard_components(spark, medium_dir).collect()
    ) == expected(input_rows)


def test_components_are_unchanged_without_link_counting(spark, rows):
    joined_df = jaccard_join(documents(spark, rows), count_links=False, block_sets=8)
    assert sort_rows(joined_df.collect()) == sort_rows(
        row[:3] for row in expected(rows)
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(2)
    comparison_count = spark.sparkContext.accumulator(0)
    original_fn = jaccard._similar_pairs

    def count_comparisons(left, right, **kwargs):
        comparison_count.add(len(left) * len(right))
        return original_fn(left, right, **kwargs)

    monkeypatch.setattr(jaccard, "_similar_pairs", count_comparisons)
    template = random_text(rng, 200)
    df = documents(
        spark,
        [(doc_id, apply_random_edits(rng, template, 1)) for doc_id in range(3_000)],
    )
    assert {
        row.component_id
        for row in jaccard_join(df, count_links=False, block_sets=30).collect()
    } == {0}
    assert 0 < comparison_count.value < 3_000 * 60


def test_additional_orderings_prune_false_positive_candidates():
    shared = [[0, *range(100 * i + 1, 100 * i + 100)] for i in range(30)]
    sets = pa.table({"size": [100] * 30, "prefix": [21] * 30, "shared": shared})
    one_order, three_orders = (
        candidate_pairs(sets[:15], sets[15:], Fraction(4, 5), orders)
        for orders in (1, 3)
    )
    assert one_order.all() and three_orders.mean() < 0.2


def test_keeps_one_document_per_component_with_inclusive_threshold(spark):
    nine_words = "a b c d e f g h i"
    eight_words = "a b c d e f g h"
    seven_words = "q r s t u v w"
    input_rows = [
        (2, nine_words),
        (1, eight_words),
        (1, eight_words),
        (3, seven_words),
        (4, f"{seven_words} x"),
        (5, None),
        (6, None),
        (None, nine_words),
    ]
    df = documents(spark, input_rows)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3, 4, 5, 6]
