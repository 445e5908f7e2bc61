"""Score toxicity with a grammar of abusive clauses, using labels to expand its lexicon and calibrate the scores."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, xxhash64

from staygrid.llm.abuse_grammar import (
    STEM_LENGTHS,
    Tokens,
    iter_lexicon_keys,
    score_clauses,
    tokenize,
)
from staygrid.llm.arrays import (
    flatten,
    list_array,
    parent_indices,
    concat_ranges,
    slice_by_size,
    struct_array,
)
from staygrid.llm.tables import column
from staygrid.llm.texts import chunks, with_text_fields
from staygrid.runtime import materialize_as_table

# Prior log-odds coefficients, in ``_build_features`` order. One targeted insult is enough to flag a text.
PRIOR_COEFFICIENTS = (-5.0, 2.8, 0.0, 0.0)

_CANDIDATE_SEVERITIES = (1.0, 2.0, 3.0, 4.0)
# Minimum log-likelihood gain for a new entry. About one in 100,000 entries reaches this by chance.
_MIN_GAIN = 10.0
# Minimum ratio of a candidate's frequency in toxic texts to its frequency in non-toxic texts.
_MIN_FREQUENCY_RATIO = 6
_PRIOR_STRENGTH = 0.5
_MATCHES_PER_CHUNK = 1 << 19
_TOTALS = "abuse double, excused double, clauses double, words double"


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _build_features(totals: dict[str, np.ndarray] | pa.Table) -> np.ndarray:
    """Build per-text features: an intercept and log-scaled abuse, relative excused abuse and abuse per 100 words."""
    abuse, excused, words = (
        np.asarray(totals[name]) for name in ("abuse", "excused", "words")
    )
    raw_features = [abuse, excused / (1 + abuse), 100 * abuse / np.maximum(words, 100)]
    return np.column_stack([np.ones(len(abuse)), *map(np.log1p, raw_features)])


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insults (a word or ``stem*``) with their severities, and the probability calibration coefficients."""

    lexicon: dict[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    def totals(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the abuse grammar's totals for each text."""
        return score_clauses(tokenize(texts), len(texts), self.lexicon)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return ``score`` and ``n_clauses`` for each text."""
        totals = self.totals(texts)
        logits = (_build_features(totals) * self.coefficients).sum(axis=1)
        return struct_array(
            score=_sigmoid(logits), n_clauses=totals["clauses"].astype(np.int64)
        )


def _distinct_words(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, word id) pairs, sorted by text."""
    vocab_size = max(len(tokens.vocabulary), 1)
    return np.divmod(
        np.unique(tokens.texts * vocab_size + tokens.codes, return_counts=True)[0],
        vocab_size,
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency in toxic and non-toxic texts, per chunk."""
    for chunk in chunks(batches):
        tokens = tokenize(chunk["text"])
        text_indices, word_ids = _distinct_words(tokens)
        is_toxic = chunk["toxic"].to_numpy(False)[text_indices]
        doc_counts = [
            np.bincount(word_ids[mask], minlength=len(tokens.vocabulary))
            for mask in (is_toxic, ~is_toxic)
        ]
        yield pa.record_batch(
            [tokens.vocabulary, *doc_counts], ["word", "toxic", "other"]
        )


def _find_candidate_entries(examples: DataFrame) -> dict[str, float]:
    """Return the words and stems that are far more frequent in toxic texts, with the minimum gain for each.

    Duplicates of one text can inflate the count of any of its words, but not the number of forms of a stem, so
    stems with many forms get a lower threshold.
    """
    sums = expr("sum(toxic) AS toxic"), expr("sum(other) AS other")
    word_counts = (
        examples.mapInArrow(_count_words, "word string, toxic long, other long")
        .groupBy("word")
        .agg(*sums)
    )
    stems_sql = ", ".join(
        f"if(length(word) > {length}, left(word, {length}) || '*', NULL)"
        for length in (0, *STEM_LENGTHS)
    )
    by_entry = word_counts.selectExpr(
        "*", f"explode(array_compact(array(word, {stems_sql}))) AS entry"
    ).groupBy("entry")
    frequent = materialize_as_table(
        by_entry.agg(*sums, expr("count_if(toxic > 0) AS forms")).filter("toxic >= 3")
    )
    totals = frequent.filter("entry = '*'").first()
    if totals is None or not totals.other:
        return {}

    ratios = frequent.withColumn(
        "ratio", col("toxic") / (col("other") + 1) * (totals.other / totals.toxic)
    )
    min_gain_sql = f"greatest({_MIN_GAIN} - (forms - 1) * ln(ratio / {_MIN_FREQUENCY_RATIO}), {_MIN_GAIN / 20})"
    candidates = (
        ratios.filter(f"ratio >= {_MIN_FREQUENCY_RATIO}")
        .selectExpr("entry", min_gain_sql)
        .collect()
    )
    return dict(
        sorted(
            candidates, key=lambda row: ("*" in row.entry, -len(row.entry), row.entry)
        )
    )


def _score_and_match_texts(texts: pa.Array, candidates: list[str]) -> pa.Array:
    """Return each text's abuse score under the built-in lexicon and the candidates matched by its distinct words."""
    tokens = tokenize(texts)
    candidate_array = pa.array(candidates, pa.string())
    text_indices, word_ids = _distinct_words(tokens)
    candidate_indices = [
        pc.index_in(entries, candidate_array).fill_null(-1).to_numpy()
        for entries in iter_lexicon_keys(tokens.vocabulary)
    ]
    matched = np.column_stack(candidate_indices)[word_ids]
    match_counts = np.bincount(
        text_indices[np.nonzero(matched >= 0)[0]], minlength=len(texts)
    )
    abuse = score_clauses(tokens, len(texts), {})["abuse"]
    return struct_array(
        abuse=abuse, matched=list_array(matched[matched >= 0], match_counts)
    )


def _subsumes(entry: str, other: str) -> bool:
    return entry == other or (entry.endswith("*") and other.startswith(entry[:-1]))


class _SelectedEntry(NamedTuple):
    """A selected lexicon entry and the entries that can match the same words, as indices into the candidates."""

    entry: int
    severity: float
    overlapping: np.ndarray


def _compute_gains(
    batch: pa.RecordBatch, choices: tuple[_SelectedEntry, ...], needed: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the batch's log-likelihood gain for each candidate and severity, given the entries already selected."""
    matched, sizes = flatten(batch["matched"])
    pairs, counts = np.unique(
        matched.astype(np.int64) * len(sizes) + parent_indices(sizes),
        return_counts=True,
    )
    entries, text_indices = np.divmod(pairs, len(sizes))
    logits = PRIOR_COEFFICIENTS[0] + batch["abuse"].to_numpy()
    for entry, severity, overlapping in choices:
        entry_slice = slice(*np.searchsorted(entries, [entry, entry + 1]))
        covered_counts = np.bincount(
            text_indices[entry_slice], counts[entry_slice], len(logits)
        )
        logits += severity * covered_counts
        starts, stops = np.searchsorted(entries, [overlapping, overlapping + 1])
        overlap_indices = concat_ranges(starts, stops - starts)
        counts[overlap_indices] = np.maximum(
            counts[overlap_indices] - covered_counts[text_indices[overlap_indices]], 0
        )

    signs = np.where(batch["toxic"].to_numpy(False), -1.0, 1.0)[text_indices]
    unique_entries, inverse = np.unique(entries, return_inverse=True)
    losses = np.logaddexp(0, signs * logits[text_indices])
    for severity in _CANDIDATE_SEVERITIES:
        gains = np.bincount(
            inverse,
            losses
            - np.logaddexp(0, signs * (logits[text_indices] + severity * counts)),
        )
        columns = [
            unique_entries,
            np.full(len(unique_entries), severity),
            needed[unique_entries],
            gains,
        ]
        yield pa.record_batch(columns, ["entry", "severity", "needed", "gain"])


def _compute_gains_in_chunks(
    batches: Iterator[pa.RecordBatch], **state
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            batch["matched"].value_lengths().to_numpy(), _MATCHES_PER_CHUNK
        ):
            yield from _compute_gains(batch[row_slice], **state)


def _select_entries(
    examples: DataFrame, candidates: dict[str, float]
) -> dict[str, float]:
    """Greedily add the entry that best explains the labels until none reaches its minimum gain.

    Words that only co-occur with known insults add no gain. Each iteration scores all candidates in Spark and
    collects only the best, since long texts can match a very large number of them.
    """
    names = list(candidates)
    min_gains = np.array(list(candidates.values()))
    scored = with_text_fields(
        examples,
        "text",
        partial(_score_and_match_texts, candidates=names),
        "abuse double, matched array<int>",
    )
    matched_examples = materialize_as_table(
        scored.drop("text").filter("size(matched) > 0")
    )
    choices: list[_SelectedEntry] = []
    while True:
        compute_gains = partial(
            _compute_gains_in_chunks, choices=tuple(choices), needed=min_gains
        )
        gains = matched_examples.mapInArrow(
            compute_gains, "entry long, severity double, needed double, gain double"
        )
        net_gains = gains.groupBy("entry", "severity").agg(
            expr("round(sum(gain) - max(needed), 6) AS surplus")
        )
        best = net_gains.orderBy(desc("surplus"), "entry", "severity").first()
        if best is None or best.surplus < 0:
            return {names[choice.entry]: choice.severity for choice in choices}
        name = names[best.entry]
        overlapping = np.flatnonzero(
            [_subsumes(name, other) or _subsumes(other, name) for other in names]
        )
        choices.append(_SelectedEntry(best.entry, best.severity, overlapping))


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized toward the prior, using Newton's method with a bounded step size."""
    prior = np.array(PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(200):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (probs - is_toxic) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, 4 * np.abs(step).max())
    return tuple(coefficients.round(6).tolist())


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Learn additional insults and calibrate the score on at most ``max_examples`` labelled documents.

    ``labels`` has the key and ``toxic`` (0 or 1). Null keys and labels are skipped. Identical texts are deduplicated
    and count as toxic if any copy is labelled toxic. Returns the default model unless both classes are present.
    """
    valid_labels = labels.select(
        column(key).alias("id"), expr("int(toxic) = 1 AS toxic")
    ).dropna()
    sampled_labels = valid_labels.orderBy(xxhash64("id"), "toxic").limit(max_examples)
    texts = documents.select(
        column(key).alias("id"), column(text).cast("string").alias("text")
    )
    deduplicated = (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("text")
        .agg(expr("bool_or(toxic) AS toxic"))
    )
    examples = materialize_as_table(deduplicated)
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel()

    model = ToxicityModel()
    if candidates := _find_candidate_entries(examples):
        model = ToxicityModel(_select_entries(examples, candidates))
    scored = with_text_fields(
        examples, "text", lambda batch: struct_array(**model.totals(batch)), _TOTALS
    )
    totals = scored.drop("text").limit(max_examples).toArrow()
    return ToxicityModel(
        model.lexicon, _calibrate(_build_features(totals), totals["toxic"].to_numpy())
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score`` (the toxicity probability) and ``n_clauses`` (the number of clauses with an insult or threat).

    Texts are never truncated. Null and empty texts score the same as texts without abuse. Rows are scored
    independently, so duplicates get the same score. Existing columns with the output names are overwritten.
    Empty input returns an empty DataFrame.
    """
    return with_text_fields(
        documents, text, model.predict, "score double, n_clauses long"
    )
