"""Detect verbatim benchmark passages in a training corpus using per-shard suffix arrays.

Each task splits its documents into shards of a few megabytes and builds a suffix array for each. Every suffix of
every benchmark item is then looked up by binary search. The corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    octet_length,
    sha2,
    sort_array,
    struct,
)

from staygrid.llm.arrays import (
    sizes_to_offsets,
    list_array,
    concat_ranges,
    struct_array,
)
from staygrid.llm.suffix_array import find_maximal_matches
from staygrid.llm.tables import column
from staygrid.llm.texts import (
    Words,
    byte_class,
    concat_text_bytes,
    split_words,
    with_text_fields,
)
from staygrid.operators.joins import prepare_skew_join_lookup
from staygrid.runtime import materialize_as_table

BLOCK_BYTES = 8 << 20

_WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xff]")
_RESULT_SCHEMA = "n_words long, matches array<struct<start: long, length: long, item_id: string, item_start: long>>"
_COVERED_WORDS_SQL = """
    aggregate(
        matches,
        named_struct('covered', 0L, 'reached', 0L),
        (so_far, next) -> named_struct(
            'covered', so_far.covered + greatest(next.start + next.length - greatest(next.start, so_far.reached), 0L),
            'reached', greatest(next.start + next.length, so_far.reached)
        ),
        so_far -> so_far.covered
    )
"""


def _tokenize(texts: pa.Array) -> Words:
    data, offsets = concat_text_bytes(texts)
    return split_words(data.lower(), offsets, _WORD_BYTES)


def _encode_words(words: Words, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids and each text's start offset. Id 0 marks out-of-vocabulary words and the end of a text."""
    offsets = sizes_to_offsets(words.counts + 1)
    token_ids = np.zeros(offsets[-1], np.int32)
    token_ids[concat_ranges(offsets[:-1], words.counts)] = (
        pc.index_in(words.values, vocabulary).fill_null(-1).to_numpy() + 1
    )
    return token_ids, offsets[:-1]


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items encoded as token ids, with the query suffixes and their minimum match lengths."""

    ids: pa.Array
    vocabulary: pa.Array
    numbers: np.ndarray
    starts: np.ndarray
    suffixes: np.ndarray
    least: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkBlock:
        words = _tokenize(items["text"].combine_chunks())
        vocabulary = words.values.unique()
        token_ids, starts = _encode_words(words, vocabulary)
        num_windows = np.maximum(words.counts - window + 1, words.counts > 0)
        min_lengths = np.repeat(np.minimum(words.counts, window), num_windows)
        return cls(
            items["id"].combine_chunks(),
            vocabulary,
            token_ids,
            starts,
            concat_ranges(starts, num_windows),
            min_lengths,
        )

    def search(self, shard: pa.Array) -> pa.Array:
        """Return ``n_words`` and ``matches`` for each text in a shard."""
        words = _tokenize(shard)
        token_ids, starts = _encode_words(words, self.vocabulary)
        batches = find_maximal_matches(
            token_ids, self.numbers, self.suffixes, self.least
        )
        matches = np.hstack([np.zeros((3, 0), np.int64), *map(np.stack, batches)])
        text_pos, item_pos, lengths = matches[:, np.argsort(matches[0])]
        text_idx = np.searchsorted(starts, text_pos, "right") - 1
        item_idx = np.searchsorted(self.starts, item_pos, "right") - 1
        spans = struct_array(
            start=text_pos - starts[text_idx],
            length=lengths,
            item_id=self.ids.take(item_idx),
            item_start=item_pos - self.starts[item_idx],
        )
        return struct_array(
            n_words=words.counts,
            matches=list_array(spans, np.bincount(text_idx, minlength=len(shard))),
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Yield the benchmark as one or more blocks of about ``block_bytes``, collected to the driver one at a time."""
    items = (
        benchmark.selectExpr("string(item_id) AS id", "string(text) AS text")
        .filter("text != ''")
        .distinct()
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(octet_length("text"))).first()[0] or 1) / block_bytes
    )
    for block_idx in range(num_blocks):
        yield _BenchmarkBlock.of(
            items.filter(
                f"pmod(xxhash64(id, text), {num_blocks}) = {block_idx}"
            ).toArrow(),
            window,
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find document spans that match ``window`` or more consecutive words of a benchmark item, or all of a shorter item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of digits, ASCII letters
    (case-insensitive) and non-ASCII characters. These columns are added, replacing any with the same name:

    - ``n_words`` and ``n_hit``: the total word count and the number of words covered by a match;
    - ``matches``: the sorted maximal matches, with ``start`` and ``length`` in words, ``item_id`` and ``item_start``;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings.

    Texts are never truncated. A null text in either table has no words. An item with a null id is matched but
    omitted from ``item_ids``. Duplicate items count once, a passage shared by several items is reported for each,
    and duplicate documents get identical results. An empty benchmark matches nothing; empty input gives empty output.

    About ``block_bytes`` of benchmark text are sent to the tasks at a time; each extra block costs another corpus scan.
    """
    blocks = _iter_benchmark_blocks(benchmark, window, block_bytes)
    wrapped_df = documents.select(
        struct("*").alias("row"), column(text).cast("string").alias("text")
    )
    result_df = with_text_fields(
        wrapped_df, "text", next(blocks).search, _RESULT_SCHEMA
    )

    digest = sha2("text", 256).alias("digest")
    scans = (
        with_text_fields(wrapped_df, "text", block.search, _RESULT_SCHEMA)
        for block in blocks
    )
    block_matches = [
        materialize_as_table(scan.select(digest, explode("matches").alias("match")))
        for scan in scans
    ]
    if block_matches:
        extra_matches = (
            reduce(DataFrame.union, block_matches)
            .groupBy("digest")
            .agg(expr("collect_set(match) AS more"))
        )
        result_df = result_df.select("*", digest).join(
            prepare_skew_join_lookup(extra_matches), "digest", "left"
        )
        result_df = result_df.withColumn(
            "matches", expr("concat(matches, coalesce(more, array()))")
        )

    output_exprs = {
        "n_words": "n_words",
        "n_hit": _COVERED_WORDS_SQL,
        "matches": "matches",
        "item_ids": "sort_array(array_distinct(array_compact(matches.item_id)))",
    }
    passthrough_cols = [
        col("row")[name].alias(name) for name in documents.drop(*output_exprs).columns
    ]
    sorted_matches_df = result_df.withColumn("matches", sort_array("matches"))
    return sorted_matches_df.select(
        *passthrough_cols,
        *(expr(sql).alias(name) for name, sql in output_exprs.items()),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", **options
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, with their columns unchanged."""
    wrapped_df = documents.select(struct("*").alias("row"), column(text).alias("text"))
    return (
        find_contamination(wrapped_df, benchmark, **options)
        .filter("size(matches) = 0")
        .select("row.*")
    )
