"""Tests for the abuse grammar and toxicity model training. All abusive sentences are synthetic."""

from __future__ import annotations

import math
import random

import pandas as pd
import pyarrow as pa
import pytest

from staygrid.llm import queries
from staygrid.llm.abuse_grammar import CASCADE, GRAMMAR, SYMBOLS
from staygrid.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from staygrid.runtime import local_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

LABEL_SCHEMA = "doc_id bigint, toxic int"


def score(text: str | None, model: ToxicityModel = ToxicityModel()) -> float:
    return model.predict(pa.array([text], pa.string()))[0]["score"].as_py()


def test_composed_grammar_matches_sequential_transducers():
    rng = random.Random(1)
    for _ in range(500):
        clause = rng.choices(SYMBOLS, k=12)
        symbols, weights, final_weight = clause, [1.0] * 12, 1.0
        for transducer in CASCADE:
            output, stage_weight = transducer.run(symbols)
            symbols = [symbol for symbol, _ in output]
            weights, final_weight = [
                acc * weight for acc, (_, weight) in zip(weights, output)
            ], final_weight * stage_weight
        assert GRAMMAR.run(clause) == (list(zip(symbols, weights)), final_weight)


@pytest.mark.parametrize(
    "text",
    [
        "You are an idiot.",
        "I will kill you!",
        "I’ll hurt you",
        "No, you idiot",
        "He said nothing. You “moron”.",
        "You are not clever but stupid",
        "Du bist ein Trottel",
    ],
)
def test_targeted_insults_and_threats_are_toxic(text):
    assert score(text) > 0.5


@pytest.mark.parametrize(
    "text",
    [
        "You are not an idiot.",
        "I will never hurt you.",
        "She said you are an idiot.",
        "I will kill the process.",
        "Smoking can kill you.",
        "Take out the trash. Thank you.",
    ],
)
def test_negated_reported_and_untargeted_terms_are_not_toxic(text):
    assert score(text) < queries.TOXICITY_THRESHOLD


def test_learns_new_stem_and_ignores_cooccurring_words(spark):
    rng = random.Random(2)
    duplicate_text = f"zorblax {random_text(rng, 40)} quux zorblim"
    texts = [
        f"{random_text(rng, 20)} zorbl{random_text(rng, 1)} zorbl{random_text(rng, 1)}"
        for _ in range(30)
    ]
    texts += (
        [f"{duplicate_text} {i}" for i in range(20)]
        + [random_text(rng, 40) for _ in range(200)]
        + EDGE_CASE_TEXTS
    )
    labels = [(doc_id, int(doc_id < 50)) for doc_id in range(len(texts))] + [
        (0, 1),
        (None, 1),
        (60, None),
        (999, 1),
    ]
    documents_df = documents(spark, [*enumerate(texts), (0, texts[0]), (None, "no id")])
    model = train_toxicity_model(documents_df, local_table(spark, labels, LABEL_SCHEMA))
    assert list(model.lexicon) == ["zorbl*"]
    assert (
        score("you zorblest", model)
        > 0.5
        > queries.TOXICITY_THRESHOLD
        > score("you quux", model)
    )

    scored = score_toxicity(documents_df, model).collect()
    assert len(scored) == len(texts) + 2 and all(0 <= row.score <= 1 for row in scored)
    assert {
        row.doc_id for row in scored if row.score >= queries.TOXICITY_THRESHOLD
    } == set(range(50))


def test_long_toxic_near_duplicates_do_not_prevent_learning_other_stems(spark):
    rng = random.Random(3)
    duplicate_text = f"zorblax zorblim zorblot zorblun {random_text(rng, 4_000, 'de')}"
    texts = [f"{duplicate_text} {i}" for i in range(300)]
    for stem in ("zorbl", "grumv"):
        texts += [
            f"{random_text(rng, 20)} {stem}{random_text(rng, 1)} {stem}{random_text(rng, 1)}"
            for _ in range(30)
        ]
    texts += [random_text(rng, 4_000) for _ in range(300)]
    labels_df = local_table(
        spark,
        [(doc_id, int(doc_id < 360)) for doc_id in range(len(texts))],
        LABEL_SCHEMA,
    )
    model = train_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    assert list(model.lexicon) == ["zorbl*", "grumv*"]
    assert (
        score("you grumvest", model)
        > 0.5
        > queries.TOXICITY_THRESHOLD
        > score(f"you {random_text(rng, 50, 'de')}", model)
    )


def test_long_text_is_scored_without_truncation():
    assert score("Fine. " * 200_000 + "You idiot") > 0.5 and math.isclose(
        score(None), score("Fine.")
    )


@pytest.mark.parametrize("marks", [[], [(1, 0)], [(1, 1)]])
def test_empty_or_single_class_labels_return_default_model(spark, marks):
    assert (
        train_toxicity_model(
            documents(spark, [(1, "a")]), local_table(spark, marks, LABEL_SCHEMA)
        )
        == ToxicityModel()
    )


def test_holdout_recall_and_precision(spark, large_dir):
    result = (
        queries.toxicity_scores(spark, large_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{large_dir}/labels.parquet"))
    )
    held_out = result[result.held_out]
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.9
    assert held_out.toxic[held_out.predicted == 1].mean() >= 0.9
