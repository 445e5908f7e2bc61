"""Language identification with a byte-level CNN trained on the labelled subset of a corpus."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from staygrid.llm.arrays import parent_indices, concat_ranges, struct_array
from staygrid.llm.byte_network import ByteCNN, train_network
from staygrid.llm.tables import column
from staygrid.llm.texts import (
    byte_class,
    byte_class_mask,
    concat_text_bytes,
    with_text_fields,
)
from staygrid.operators.ordering import top_per_key
from staygrid.runtime import collect_at_most, local_table

UNDETERMINED = "und"
WINDOW_BYTES = 64
EXCERPT_CHARACTERS = 768

_LETTER = r"\p{L}"
_LETTER_BYTES = byte_class(rb"[a-z\x80-\xff]")


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split lowercased texts into space-padded byte windows. Return (windows, text indices, letter byte counts)."""
    data, offsets = concat_text_bytes(pc.utf8_lower(texts))
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_indices = parent_indices(window_counts)
    starts = offsets[text_indices] + WINDOW_BYTES * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    windows = sliding_window_view(
        np.frombuffer(data + bytes(WINDOW_BYTES), np.uint8), WINDOW_BYTES
    )[starts]
    windows[
        np.arange(WINDOW_BYTES) >= (offsets[text_indices + 1] - starts)[:, None]
    ] = ord(" ")
    return (
        windows,
        text_indices,
        byte_class_mask(windows.tobytes(), _LETTER_BYTES)
        .reshape(windows.shape)
        .sum(axis=1),
    )


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their trained classifier. ``network`` is None if there was no training data."""

    languages: tuple[str, ...]
    network: ByteCNN | None

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict ``lang_pred`` and ``score`` by averaging window probabilities, weighted by letter byte count."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, _LETTER).fill_null(False).to_numpy(False)
        )
        if self.languages and has_letter.any():
            windows, text_indices, letter_counts = _split_into_windows(
                texts.filter(has_letter)
            )
            votes = np.stack(
                [
                    np.bincount(text_indices, probs * letter_counts)
                    for probs in self.network.probabilities(windows).T
                ]
            )
            predictions[has_letter] = np.array(self.languages, object)[
                votes.argmax(axis=0)
            ]
            scores[has_letter] = votes.max(axis=0) / votes.sum(axis=0)
        return struct_array(lang_pred=pa.array(predictions, pa.string()), score=scores)


def train_language_model(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    rows_per_language: int = 1_000,
    max_languages: int = 200,
    filters: int = 48,
    steps_per_language: int = 200,
) -> LanguageModel:
    """Train a language classifier on a stratified sample of at most ``rows_per_language`` rows per label.

    Each sampled row contributes up to ``EXCERPT_CHARACTERS`` characters from a random offset in its text. The key
    is only used for sampling. Rows with a null label or no letters are skipped. Raises an error if there are more
    than ``max_languages`` labels. Increase ``filters`` for more than about ten languages.
    """
    rows = documents.select(
        column(label).cast("string").alias("label"),
        column(text).cast("string").alias("text"),
        xxhash64(column(key), column(text)).alias("draw"),
    )
    label_counts = collect_at_most(
        rows.filter("label IS NOT NULL").groupBy("label").count(),
        max_languages,
        "languages",
    )
    with_counts = rows.join(
        broadcast(
            local_table(rows.sparkSession, label_counts, "label string, row_count long")
        ),
        "label",
    )
    # Downsample first so only a small multiple of the sample size is shuffled, however many rows a language has.
    downsampled = with_counts.filter(
        f"pmod(draw, row_count) < {4 * rows_per_language}"
    ).filter(col("text").rlike(_LETTER))
    start_expr = (
        f"int(pmod(draw, greatest(length(text) - {EXCERPT_CHARACTERS}, 0) + 1)) + 1"
    )
    excerpts = downsampled.selectExpr(
        "label",
        "draw",
        f"substring(text, {start_expr}, {EXCERPT_CHARACTERS}) AS excerpt",
    )
    sample = sorted(
        top_per_key(excerpts, ["label"], ["draw"], rows_per_language)
        .select("label", "excerpt")
        .collect()
    )
    if not sample:
        return LanguageModel((), None)

    languages, class_ids = np.unique(
        np.array([row.label for row in sample], object), return_inverse=True
    )
    windows, text_indices, _ = _split_into_windows(
        pa.array([row.excerpt for row in sample])
    )
    network = train_network(
        windows, class_ids[text_indices], filters, steps_per_language * len(languages)
    )
    return LanguageModel(tuple(languages), network)


def identify_language(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text that the model attributes to that language.

    Texts are never truncated, and rows are scored independently, so duplicate rows get the same prediction.
    Null texts and texts without letters get ``und`` and a score of 0, as do all texts if the model is untrained.
    Ties go to the language that sorts first. Existing output columns are overwritten.
    Empty input returns an empty result.
    """
    return with_text_fields(
        documents, text, model.predict, "lang_pred string, score double"
    )


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows that score at least ``min_score`` for a known language, preserving the input columns."""
    scored = identify_language(
        documents.select(struct("*").alias("row"), column(text).alias("text")), model
    )
    return scored.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")
