"""Test benchmark contamination detection against a brute-force reference."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from staygrid.llm import queries
from staygrid.llm.decontamination import drop_contaminated, find_contamination
from staygrid.llm.suffix_array import build_suffix_array
from staygrid.runtime import local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_words,
    documents,
    apply_random_edits,
    sort_rows,
    random_text,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id bigint, text string"


def expected(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        words = ascii_words(text, WORD_PATTERN)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    results, lengths = [], set(map(len, ngram_index))
    for doc_id, text in rows:
        words = ascii_words(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("gap_share", [0, 0.2, 1])
def test_suffix_array_is_sorted(gap_share):
    rng = np.random.default_rng(1)
    words = np.append(
        np.tile(rng.integers(1, 4, 100) * (rng.random(100) >= gap_share), 3), 0
    )
    word_list = words.tolist()
    suffix_array = build_suffix_array(words)
    suffixes = [word_list[start : word_list.index(0, start)] for start in suffix_array]
    assert (
        suffixes == sorted(suffixes)
        and sorted(suffix_array) == np.flatnonzero(words).tolist()
    )


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 1_500], ids=["one block", "several blocks"]
)
def test_hits_match_brute_force(spark, block_bytes):
    rng = random.Random(2)
    passages = [random_text(rng, rng.randint(3, 40)) for _ in range(20)]
    items = [
        *enumerate([*passages, None, "", "?!", "One", "É", "la " * 12, passages[0]]),
        (0, passages[0]),
    ]
    items.append((None, "an item without any id"))
    texts = [
        f"{random_text(rng, 20)} {apply_random_edits(rng, text, edits)}"
        for text in passages
        for edits in (0, 1, 2)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        passages[1].upper().replace(" ", ",\n"),
        f"{random_text(rng, 30_000)} {passages[2]}",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "An item, without any ID.")]
    result = find_contamination(
        documents(spark, rows),
        local_table(spark, items, ITEM_SCHEMA),
        block_bytes=block_bytes,
    )
    assert sort_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    ) == expected(rows, items)


def test_matches_are_maximal_with_offsets_and_never_span_documents(spark):
    benchmark_df = local_table(spark, [(7, "a b c d e f g")], ITEM_SCHEMA)
    df = local_table(
        spark,
        [(1, "x y b c d e z e f g"), (2, "a b"), (3, "c d")],
        "doc_id int, text string",
    )
    result = find_contamination(df.coalesce(1), benchmark_df, window=3).collect()
    assert [row.matches for row in result] == [[(2, 4, "7", 1), (7, 3, "7", 4)], [], []]


def test_only_contaminated_documents_are_dropped(spark):
    df = documents(
        spark, [(1, "the secret answer is here"), (2, "the answer"), (3, None)]
    )
    benchmark_df = local_table(spark, [(1, "secret answer")], ITEM_SCHEMA)
    assert sort_rows(drop_contaminated(df, benchmark_df).collect()) == sort_rows(
        df.filter("doc_id > 1").collect()
    )
    assert drop_contaminated(df, benchmark_df.limit(0)).count() == 3


def test_query_matches_brute_force(spark, medium_dir):
    def read_rows(name: str) -> list[tuple]:
        return [
            tuple(row.values())[:2]
            for row in pq.read_table(f"{medium_dir}/{name}.parquet").to_pylist()
        ]

    assert sort_rows(
        queries.benchmark_contamination(spark, medium_dir)
        .drop("longest_match")
        .collect()
    ) == sort_rows(
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in expected(
            read_rows("documents"), read_rows("benchmark")
        )
    )
