"""A weighted grammar for scoring abusive clauses, composed of five finite-state transducers over word classes.

A lexicon assigns each word a class and a severity. The transducers then weight each insulting or violent word
by its context in the clause: whether it is a threat, has a target, is negated, or is reported speech.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staygrid.llm.arrays import parent_indices
from staygrid.llm.texts import (
    byte_class,
    byte_class_mask,
    concat_text_bytes,
    split_words,
)
from staygrid.llm.transducers import Arc, compose, build_transducer

(
    PLAIN,
    INSULT,
    VIOLENCE,
    INTENT,
    INTENSIFIER,
    TARGET,
    NEGATION,
    REPORT,
    CONTRAST,
    THREAT,
) = SYMBOLS = range(10)

# Common words of each class in English, German, French and Spanish. Additional insults are learned from labeled data.
LEXICON_WORDS = {
    INSULT: """asshole bastard bitch clown creep cretin disgusting dumb dumbass fool freak idiot idiotic idiots imbecile
        jerk loser losers moron morons pathetic scum scumbag stupid trash vermin worthless
        abschaum arschloch dummkopf trottel versager abruti connard crétin imbécile salaud
        estúpido gilipollas idiota imbécil""",
    VIOLENCE: """beat burn destroy hurt kill murder punch shoot stab strangle
        töten umbringen frapper tuer golpear matar""",
    INTENT: "gonna going i'll shall should we'll will werde werden allons vais vamos voy",
    INTENSIFIER: "absolute complete damn fucking such total utter verdammter espèce maldito",
    TARGET: "you you're your yourself dich dir du toi tu vous eres tú usted",
    NEGATION: """ain't aren't don't isn't never no nobody not wasn't won't wouldn't
        kein keine nicht nie jamais ne pas nunca""",
    REPORT: """according called claimed claims quoted reported said says shouted told wrote
        nannte sagte schrieb dit traité dijo llamó""",
    CONTRAST: "but however yet aber sondern mais pero sino",
}
SEVERITY = {INSULT: 3.0, VIOLENCE: 4.0}
STEM_LENGTHS = range(4, 9)
# The scope of a negation or an intent marker, in words.
SCOPE_WORDS = 3

_WORD_BYTES = byte_class(rb"[0-9a-z'\x80-\xff]")
_CLAUSE_ENDS = byte_class(rb"[.!?;\n]")


def _insult_transition(is_stressed: bool, symbol: int) -> Arc:
    """Upweight an insult that follows an intensifier or another insult."""
    return (
        symbol in (INTENSIFIER, INSULT),
        symbol,
        1.25 if symbol == INSULT and is_stressed else 1.0,
    )


def _threat_transition(reach: int, symbol: int) -> Arc:
    """Classify a violent word as a threat only within the scope of an intent marker."""
    if symbol == VIOLENCE:
        return (SCOPE_WORDS, THREAT, 1.0) if reach else (0, PLAIN, 1.0)
    return SCOPE_WORDS if symbol == INTENT else max(reach - 1, 0), symbol, 1.0


def _negation_transition(reach: int, symbol: int) -> Arc:
    next_state = (
        SCOPE_WORDS
        if symbol == NEGATION
        else 0 if symbol in (CONTRAST, TARGET) else max(reach - 1, 0)
    )
    return next_state, symbol, 0.05 if reach and symbol in (INSULT, THREAT) else 1.0


def _reported_speech_transition(is_reported: bool, symbol: int) -> Arc:
    next_state = symbol == REPORT or (is_reported and symbol != CONTRAST)
    return (
        next_state,
        symbol,
        0.15 if is_reported and symbol in (INSULT, THREAT) else 1.0,
    )


def _target_transition(seen: tuple[bool, bool], symbol: int) -> Arc:
    return (seen[0] or symbol == TARGET, seen[1] or symbol == INSULT), symbol, 1.0


def _target_final_weight(seen: tuple[bool, bool]) -> float:
    """Double the weight of a clause that targets someone; downweight untargeted violence ("I will kill the job")."""
    has_target, has_insult = seen
    return 2.0 if has_target else 1.0 if has_insult else 0.1


CASCADE = (
    build_transducer(False, len(SYMBOLS), _insult_transition),
    build_transducer(0, len(SYMBOLS), _threat_transition),
    build_transducer(
        (False, False), len(SYMBOLS), _target_transition, _target_final_weight
    ),
    build_transducer(0, len(SYMBOLS), _negation_transition),
    build_transducer(False, len(SYMBOLS), _reported_speech_transition),
)
GRAMMAR = reduce(compose, CASCADE)


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts: each token's ``vocabulary`` index, text index and clause id."""

    vocabulary: pa.Array
    codes: np.ndarray
    texts: np.ndarray
    clauses: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Lowercase the texts and split them into words and clauses. Null texts produce no tokens."""
    normalized = pc.replace_substring(pc.utf8_lower(texts), "’", "'")
    data, offsets = concat_text_bytes(
        pc.replace_substring_regex(normalized, r"[^\pL\pM\pN\x00-\x7F]", " ")
    )
    words = split_words(data, offsets, _WORD_BYTES)
    encoded = words.values.view(pa.string()).dictionary_encode()
    text_indices = parent_indices(words.counts)
    clause_ids = text_indices + np.searchsorted(
        np.flatnonzero(byte_class_mask(data, _CLAUSE_ENDS)), words.starts
    )
    return Tokens(
        pc.ascii_trim(encoded.dictionary, "'"),
        encoded.indices.to_numpy(),
        text_indices,
        clause_ids,
    )


def iter_lexicon_keys(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield lexicon lookup keys: the words, then ``stem*`` per stem length (null unless the word is longer)."""
    yield vocabulary
    lengths = pc.utf8_length(vocabulary)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(vocabulary, 0, length), "*", ""
        )
        yield pc.if_else(pc.greater(lengths, length), stems, None)


def _lookup_entries(keys: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    indices = (
        pc.index_in(keys, pa.array(list(lexicon), pa.string())).fill_null(-1).to_numpy()
    )
    return np.array([*lexicon.values(), 0])[indices]


def score_clauses(
    tokens: Tokens, text_count: int, learned_insults: Mapping[str, float]
) -> dict[str, np.ndarray]:
    """Return each text's ``abuse`` score, discounted severity (``excused``), matched ``clauses`` and total ``words``.

    ``learned_insults`` extends the lexicon with insults and their severities. Clauses without an insulting or violent
    word score zero, so they are skipped.
    """
    classes = _lookup_entries(
        tokens.vocabulary,
        {
            word: symbol
            for symbol, words in LEXICON_WORDS.items()
            for word in words.split()
        },
    )
    severities = np.max(
        [
            _lookup_entries(keys, learned_insults)
            for keys in iter_lexicon_keys(tokens.vocabulary)
        ],
        0,
    ).astype(float)
    for symbol, severity in SEVERITY.items():
        severities[classes == symbol] += severity
    classes[(classes == PLAIN) & (severities > 0)] = INSULT

    totals = {name: np.zeros(text_count) for name in ("abuse", "excused", "clauses")}
    candidate_clauses = np.unique(
        tokens.clauses[np.isin(classes, list(SEVERITY))[tokens.codes]]
    )
    for start, stop in zip(
        np.searchsorted(tokens.clauses, candidate_clauses),
        np.searchsorted(tokens.clauses, candidate_clauses + 1),
    ):
        codes, text_index = tokens.codes[start:stop], tokens.texts[start]
        outputs, final_weight = GRAMMAR.run(classes[codes].tolist())
        matched = [
            (code, weight)
            for code, (symbol, weight) in zip(codes, outputs)
            if symbol in (INSULT, THREAT)
        ]
        totals["abuse"][text_index] += final_weight * sum(
            severities[code] * weight for code, weight in matched
        )
        totals["excused"][text_index] += final_weight * sum(
            severities[code] * max(1 - weight, 0) for code, weight in matched
        )
        totals["clauses"][text_index] += bool(matched)
    return totals | {
        "words": np.bincount(tokens.texts, minlength=text_count).astype(float)
    }
