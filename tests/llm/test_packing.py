"""Test sequence packing against a worst-fit-decreasing reference, and check that token ids round-trip exactly."""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from staygrid.llm import queries, tokenizing
from staygrid.llm.packing import assemble_sequences, pack_pieces, plan_packing
from staygrid.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, tokenize_into_pieces
from staygrid.runtime import local_table, materialize_as_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, sort_rows, random_text


def tokenizer_file(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_worst_fit_decreasing(seed):
    rng = random.Random(seed)
    histogram = {
        length: rng.choice([1, 2, 7, 60])
        for length in rng.sample(range(1, 41), rng.randint(1, 25))
    }
    expected_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if expected_sizes and min(expected_sizes) + length <= 40:
            expected_sizes[expected_sizes.index(min(expected_sizes))] += length
        else:
            expected_sizes.append(length)

    planned_sizes, piece_counts = Counter(), Counter()
    for (
        length,
        first_rank,
        first_sequence,
        num_sequences,
        pieces_per_sequence,
        offset,
    ) in plan_packing(histogram, 40):
        assert piece_counts[length] == first_rank
        piece_counts[length] += num_sequences * pieces_per_sequence
        for sequence in range(first_sequence, first_sequence + num_sequences):
            assert planned_sizes[sequence] == offset
            planned_sizes[sequence] += pieces_per_sequence * length
    assert piece_counts == histogram and sorted(planned_sizes.values()) == sorted(
        expected_sizes
    )


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(1)
    histogram = {
        length: rng.randint(10**9, 2 * 10**9) // (length + 200)
        for length in range(1, 4_097)
    }
    assert len(plan_packing(histogram, 4_096)) < 100_000


@pytest.mark.parametrize(
    ("name", "by_words"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_does_not_change_token_ids(name, by_words):
    rng = random.Random(2)
    parts = [
        *"aAsS'.,1 \n\t\x0b\x1c\x85\xa0 ́İΣ畳🏠",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3_000)),
    ]
    encoder = Encoder(Path(tokenizer_file(name)).read_text())
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    assert encoder.by_words == by_words
    for batch in (texts, texts[::-1], [None]):
        ids, counts = encoder.encode(pa.array(batch, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 8_000)
    monkeypatch.setattr(tokenizing, "_PAGE_BYTES", 1_000)
    rng = random.Random(4)
    cache_pages = []
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoder = Encoder(Path(tokenizer_file()).read_text(), cache_pages)
    for _ in range(200):
        text = random_text(rng, 20)
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
        assert 0 < sum(page.nbytes for page in cache_pages) < 9_000


def test_token_ids_round_trip_through_packed_sequences(spark):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *["same"] * 200,
        *(random_text(rng, count) for count in range(60)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), tokenizer_file(), 2, 64
    ).selectExpr("*", "'extra' AS offset")
    packed_df = materialize_as_table(pack_pieces(pieces_df, 64, lanes=4))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE)
        for row in assemble_sequences(packed_df, 64).collect()
    }
    assert sorted(sequences) == list(range(len(sequences))) and {
        len(ids) for ids in sequences.values()
    } == {64}

    tokenized_docs = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert sort_rows(
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            sequences[row.sequence_id][row.offset :][: row.length].tolist(),
        )
        for row in packed_df.collect()
    ) == sort_rows(
        (doc_id, start, len(ids), ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )


def test_query_packs_with_little_padding_and_no_gaps(spark, medium_dir):
    layout = (
        queries.packed_sequences(spark, medium_dir)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    lengths = layout.groupby("sequence_id").length
    assert (lengths.cumsum() - layout.length == layout.offset).all()
    assert lengths.sum().max() <= 4_096 and lengths.sum().mean() >= 0.99 * 4_096


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(local_table(spark, [(length,)], "length int"), 8)
