"""Executor-side helpers for text batches: size-bounded chunking and vectorized word splitting."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from staygrid.llm.arrays import binary_array, slice_by_size
from staygrid.llm.memory import release_unused_memory, use_system_memory_pool
from staygrid.llm.tables import column

CHUNK_BYTES = 2 << 20


class Words(NamedTuple):
    """Words from a batch of texts, in order: their bytes, their start offsets and the word count per text."""

    values: pa.Array
    starts: np.ndarray
    counts: np.ndarray


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching the pattern to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


def byte_class_mask(data: bytes, table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to the given ``byte_class``."""
    return np.frombuffer(data.translate(table), bool)


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, filled.offset * 8
    )
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def split_words(
    data: bytes,
    offsets: np.ndarray,
    word_bytes: bytes,
    split_points: np.ndarray | None = None,
) -> Words:
    """Split each text into maximal runs of ``word_bytes``, forcing a word boundary at each of ``split_points``."""
    in_word = byte_class_mask(data, word_bytes)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = in_word[1:] & in_word[:-1]
    is_continuation[offsets] = False
    if split_points is not None:
        is_continuation[split_points] = False
    starts = np.flatnonzero(in_word & ~is_continuation[:-1])
    ends = np.flatnonzero(in_word & ~is_continuation[1:])
    separators = bytes(value for value in range(256) if not word_bytes[value])
    word_data = np.frombuffer(data.translate(None, separators), np.uint8)
    return Words(
        binary_array(word_data, ends - starts + 1),
        starts,
        np.diff(np.searchsorted(starts, offsets)),
    )


def _chunk_slices(texts: pa.Array) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``CHUNK_BYTES`` of ``text`` each. Individual texts are never split."""
    use_system_memory_pool()
    release_unused_memory()
    for batch in batches:
        for chunk_slice in _chunk_slices(batch["text"]):
            yield batch[chunk_slice]
    release_unused_memory()


def with_text_fields(
    df: DataFrame, text_col: str, batch_fn: Callable[[pa.Array], pa.Array], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to chunks of ``text_col`` and add the returned struct fields as columns.

    ``schema`` describes those fields. Existing columns with the same names are overwritten.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        use_system_memory_pool()
        return pa.concat_arrays(
            [batch_fn(texts[chunk_slice]) for chunk_slice in _chunk_slices(texts)]
        )

    # Mark the UDF nondeterministic so Spark does not inline it into downstream filters and evaluate it twice.
    text_udf = arrow_udf(apply_in_chunks, schema).asNondeterministic()
    field_names = text_udf.returnType.names
    struct_df = df.withColumn(field_names[0], text_udf(column(text_col).cast("string")))
    return struct_df.withColumns(
        {name: column(field_names[0])[name] for name in field_names}
    )
