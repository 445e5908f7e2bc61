"""Test license detection on wordings not seen during training. All texts are synthetic."""

from __future__ import annotations

import random
import textwrap

import pytest

from staygrid.llm import queries
from staygrid.llm.license_notices import LEGAL_TERMS, NOTICES
from staygrid.llm.licenses import scan_licenses, train_license_model
from staygrid.runtime import local_table
from tests.comparison import sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text

STATEMENTS = {
    "Copyright 2020 Example Ltd. All Rights Reserved.": "proprietary",
    "The code of this site is RELEASED UNDER THE MIT LICENCE, see the file.": "mit",
    "This tool is licensed under the Apache License, Version 2.0": "apache",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "The plugin is licensed under the GNU Lesser General Public License, version 3.": "lgpl",
    "Photos licensed under CC BY-SA 3.0 unless noted.": "cc-by-sa",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "My fishing license ran out, so I had no right to be there.": None,
    "Licensed under the Example Corp Evaluation License.": None,
    "MIT students have the right to a license.": None,
}
WITHOUT_LEGAL_TERMS = {
    "Released under the GNU GPL.": "gpl",
    "Available under CC BY-NC 4.0.": "cc-by-nc",
    "Photo: CC BY-SA 4.0": "cc-by-sa",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    return train_license_model(
        documents(
            spark,
            enumerate([*EDGE_CASE_TEXTS, *(random_text(rng, 30) for _ in range(200))]),
        )
    )


def test_every_notice_is_recognized(spark, model):
    notices = [
        (family, notice) for family, notices in NOTICES.items() for notice in notices
    ]
    assert all(
        any(term in notice.lower() for term in LEGAL_TERMS) for _, notice in notices
    )
    result = scan_licenses(
        documents(spark, enumerate(notice for _, notice in notices)), model
    )
    assert sorted_rows(result.filter("confirmed"), "doc_id", "family") == list(
        enumerate(family for family, _ in notices)
    )


def test_unseen_wordings_are_confirmed_without_false_positives(spark, model):
    result = sorted(
        scan_licenses(documents(spark, enumerate(STATEMENTS)), model).collect()
    )
    assert [row.family if row.confirmed else None for row in result] == list(
        STATEMENTS.values()
    )
    assert all(0 <= row.probability <= 1 for row in result)


def test_detects_notices_without_legal_terms_and_ignores_non_license_text(spark, model):
    negatives = [
        "The end of the road is in the hills.",
        "This is a copy of the map.",
        "Wir fahren mit dem Zug.",
    ]
    result = scan_licenses(
        documents(spark, enumerate([*WITHOUT_LEGAL_TERMS, *negatives])), model
    )
    assert sorted_rows(result, "doc_id", "family", "confirmed") == [
        (doc_id, family, True)
        for doc_id, family in enumerate(WITHOUT_LEGAL_TERMS.values())
    ]


def test_frequent_notices_are_not_learned_as_negative_examples(spark, tmp_path):
    rng = random.Random(2)
    lines = [*WITHOUT_LEGAL_TERMS, "The end of the road."] * 200
    df = documents(
        spark, enumerate(f"{random_text(rng, 30)}.\n{line}" for line in lines)
    )
    df.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted_rows(
        queries.document_licenses(spark, str(tmp_path)), "doc_id", "license"
    ) == [
        (doc_id, WITHOUT_LEGAL_TERMS.get(line, "none"))
        for doc_id, line in enumerate(lines)
    ]


def test_handles_edge_cases_and_multiple_licenses_in_long_text(spark, model):
    long_text = (
        "Released under the MIT License.\n"
        + "filler\n" * 50_000
        + "All rights reserved."
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (50, long_text),
        (None, "All rights reserved"),
    ]
    assert sorted_rows(
        scan_licenses(documents(spark, rows), model), "doc_id", "paragraph", "family"
    ) == [
        (None, 0, "proprietary"),
        (50, 0, "mit"),
        (50, 50_001, "proprietary"),
    ]


def test_line_wrapped_notice_is_one_paragraph(spark, model):
    layouts = [(72, "", "\n"), (80, " * ", "\r\n"), (100, "# ", "\n")]
    families, texts = [], []
    for family in ("mit", "bsd", "gpl", "lgpl", "agpl"):
        for width, prefix, line_ending in layouts:
            lines = textwrap.wrap(
                max(NOTICES[family], key=len),
                width,
                initial_indent=prefix,
                subsequent_indent=prefix,
            )
            families.append(family)
            texts.append(line_ending.join(["A title", *lines, "All rights reserved."]))
    result = scan_licenses(documents(spark, enumerate(texts)), model)
    assert sorted_rows(result, "doc_id", "paragraph", "family", "confirmed") == [
        row
        for doc_id, family in enumerate(families)
        for row in ((doc_id, 1, family, True), (doc_id, 2, "proprietary", True))
    ]


def test_query_classifies_rows_with_null_or_duplicate_ids_independently(
    spark, model, tmp_path, monkeypatch
):
    mit = "Released under the MIT License."
    proprietary = "All rights reserved."
    rows = [
        (None, mit),
        (None, None),
        (1, mit),
        (1, proprietary),
        (1, proprietary),
        (2, "My fishing license ran out."),
    ]
    local_table(spark, rows, "doc_id bigint, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    monkeypatch.setattr(queries, "train_license_model", lambda _: model)
    assert sorted_rows(
        queries.document_licenses(spark, str(tmp_path)), "doc_id", "license"
    ) == [
        (None, "mit"),
        (None, "none"),
        (1, "mit"),
        (1, "proprietary"),
        (1, "proprietary"),
        (2, "unknown"),
    ]
