"""Test language identification: gradients, held-out accuracy and edge cases."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from staygrid.llm import queries
from staygrid.llm.byte_network import ByteCNN, train_network
from staygrid.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from staygrid.runtime import local_table
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, random_text

SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, random_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 20)
    ]
    return local_table(
        spark,
        [*rows, rows[0], (None, "the", None), (None, None, "xx"), (7, "12", "xx")],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, steps_per_language=30)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(97, 103, (6, 12), np.uint8)
    classes = np.arange(6) % 3
    network = ByteCNN(
        *(weights.astype(float) for weights in train_network(windows, classes, 8, 1))
    )

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), classes]).mean()

    for weights, gradients in zip(network, network.gradients(windows, classes)):
        index = np.unravel_index(np.abs(gradients).argmax(), gradients.shape)
        base_loss = compute_loss()
        weights[index] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            gradients[index], rel=1e-3
        )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    ground_truth = pd.read_parquet(f"{medium_dir}/documents.parquet")
    result = (
        queries.document_languages(spark, medium_dir).toPandas().merge(ground_truth)
    )
    assert (
        len(result) == len(ground_truth)
        and result.score.between(0, 1).all()
        and 0.2 < result.held_out.mean() < 0.3
    )
    assert (result.lang == result.lang_pred)[result.held_out].mean() >= 0.98


def test_training_is_independent_of_partitioning(labelled, model):
    retrained = train_language_model(labelled.repartition(5), steps_per_language=30)
    assert retrained.languages == ("de", "en", "ja")
    np.testing.assert_array_equal(retrained.network.output, model.network.output)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    rng = random.Random(2)
    mostly_german = (
        random_text(rng, 5_000, "en") + random_text(rng, 15_000, "de").upper()
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, mostly_german, mostly_german]),
        (None, "のには"),
    ]
    predictions = identify_language(documents(spark, rows), model).collect()
    lang_by_text = {row.text: row.lang_pred for row in predictions}
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {text for text, lang in lang_by_text.items() if lang == "und"} == {
        None,
        "",
        " \t\n",
        "🏠 🏠",
        "12 34 !?",
    }
    assert (lang_by_text[mostly_german], lang_by_text["のには"]) == ("de", "ja")


def test_mixed_and_undetermined_texts_are_rejected(spark, model):
    rng = random.Random(3)
    mixed = " ".join(
        random_text(rng, num_words, lang)
        for lang, num_words in (("en", 400), ("de", 350), ("ja", 300))
    )
    df = documents(spark, [(1, random_text(rng, 30)), (2, mixed), (3, None)])
    assert (
        filter_by_language_score(df, model).collect()
        == df.where("doc_id = 1").collect()
    )


def test_model_trained_without_labels_predicts_undetermined(spark, labelled):
    empty_model = train_language_model(labelled.where("lang IS NULL"))
    assert identify_language(labelled, empty_model).select(
        "lang_pred", "score"
    ).distinct().collect() == [("und", 0)]
