"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from staygrid.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from staygrid.llm.tables import column
from staygrid.llm.texts import (
    byte_class,
    chunks,
    byte_class_mask,
    concat_text_bytes,
    split_words,
)
from staygrid.runtime import repartition_small_scan

TOKEN_ID_DTYPE = np.dtype("<u4")
# Cache limit per Python worker (~1M words). On overflow the newer half is evicted, as frequent words appear early.
MAX_REMEMBERED_BYTES = 40 << 20

_WORD_BYTES = byte_class(rb"[^\x20\x09-\x0D]")
_LETTERS = byte_class(rb"[A-Za-z]")
_PUNCTUATION = byte_class(rb"[.,]")
_WORDS_PER_BATCH = 256
_PAGE_BYTES = 1 << 20
_PROBE_TEXT = " The cat's  bowl,\tempty...\r\nIt  was 12.5 cm, n'est-ce pas? Größe.\x0b\x0c(a.b,c) \n"


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and between a letter and a period or comma. Return the words and the count per text."""
    data, offsets = concat_text_bytes(texts)
    split_points = 1 + np.flatnonzero(
        byte_class_mask(data, _LETTERS)[:-1] & byte_class_mask(data, _PUNCTUATION)[1:]
    )
    words = split_words(data, offsets, _WORD_BYTES, split_points)
    return words.values, words.counts


class Encoder:
    """Encodes texts as token ids without special tokens, truncation or padding.

    If a probe shows that the tokenizer drops whitespace and encodes words independently, each word is encoded once
    and cached, which is many times faster. Other tokenizers receive whole texts. ``known`` is the cache, stored as
    record batches of ``word`` and ``ids``, which use a fifth of the memory of a dictionary.
    """

    def __init__(self, tokenizer_json: str, known: list[pa.RecordBatch] | None = None):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = [] if known is None else known
        probe_words = (
            _pre_tokenize(pa.array([_PROBE_TEXT]))[0].cast(pa.string()).to_pylist()
        )
        self.by_words = self._ids(_PROBE_TEXT) == list(
            chain.from_iterable(map(self._ids, probe_words))
        )
        if self.by_words:
            # Words never contain a newline, so a newline token can delimit each word's ids.
            self._tokenizer.add_special_tokens(["\n"])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        batches = (
            b"\n".join(words[i : i + _WORDS_PER_BATCH]) + b"\n"
            for i in range(0, len(words), _WORDS_PER_BATCH)
        )
        ids = np.fromiter(
            chain.from_iterable(
                self._ids(batch.decode(errors="replace")) for batch in batches
            ),
            TOKEN_ID_DTYPE,
        )
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        return binary_array(
            ids[~is_delimiter], np.diff(np.flatnonzero(is_delimiter), prepend=-1) - 1
        )

    def _remember(self, page: pa.RecordBatch) -> None:
        if (
            sum(cached_page.nbytes for cached_page in self._known)
            > MAX_REMEMBERED_BYTES
        ):
            del self._known[len(self._known) // 2 :]
        if self._known and self._known[-1].nbytes < _PAGE_BYTES:
            page = pa.concat_batches([self._known.pop(), page])
        self._known.append(page)

    def _recall(self, vocabulary: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word as bytes, encoding and caching any cache misses."""
        cache = pa.Table.from_batches(
            self._known, pa.schema({"word": pa.binary(), "ids": pa.binary()})
        )
        vocab_indices = pc.index_in(cache["word"], vocabulary)
        hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        words = vocabulary.take(miss_indices)
        page = pa.record_batch(
            {"word": words, "ids": self._encode_words(words.to_pylist())}
        )
        self._remember(page)
        encoded = pa.concat_arrays(
            [*cache["ids"].filter(vocab_indices.is_valid()).chunks, page["ids"]]
        )
        return encoded.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Null texts are treated as empty."""
        if not self.by_words:
            encoded = [
                np.array(self._ids(text or ""), TOKEN_ID_DTYPE)
                for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

        words, word_counts = _pre_tokenize(texts)
        dict_encoded = words.dictionary_encode()
        data, offsets = concat_text_bytes(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            np.frombuffer(data, TOKEN_ID_DTYPE),
            np.diff(offsets[sizes_to_offsets(word_counts)]) // TOKEN_ID_DTYPE.itemsize,
        )


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    max_tokens: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split the ids every ``max_tokens`` tokens.

    Returns one row per piece: the key, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` (little-endian uint32). Other columns are ignored. A null or empty text yields only the EOS token.
    Rows with null or duplicate keys are encoded too. Empty input returns an empty DataFrame.

    ``tokenizer_file`` is a JSON file for the tokenizers library. It is read on the driver and shipped with the job.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Each Python worker keeps its copy of a broadcast value, so later tasks reuse the words cached by earlier ones.
    word_cache = documents.sparkSession.sparkContext.broadcast([])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json, word_cache.value)
        for chunk in chunks(batches):
            ids, token_counts = encoder.encode(chunk["text"])
            ids = np.insert(ids, np.cumsum(token_counts), eos_id)
            doc_lengths = token_counts + 1
            piece_counts = -(-doc_lengths // max_tokens)
            doc_indices = parent_indices(piece_counts)
            starts = (
                concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_tokens
            )
            lengths = np.minimum(doc_lengths[doc_indices] - starts, max_tokens)
            values = [
                chunk["id"].take(doc_indices),
                starts,
                lengths,
                doc_lengths[doc_indices],
                binary_array(ids, lengths),
            ]
            yield pa.record_batch(
                values, ["id", "start", "length", "doc_tokens", "ids"]
            )

    texts = repartition_small_scan(
        documents.select(
            column(key).alias("id"), column(text).cast("string").alias("text")
        ),
        "id",
    )
    schema = f"id {texts.schema['id'].dataType.simpleString()}, start long, length long, doc_tokens long, ids binary"
    return texts.mapInArrow(tokenize_batches, schema).withColumnRenamed("id", key)
