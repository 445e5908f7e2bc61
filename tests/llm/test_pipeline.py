"""Test each pipeline stage on injected dirty records, and every query on empty tables. All data is synthetic."""

from __future__ import annotations

import inspect
import random
import re
from functools import partial
from pathlib import Path

import pytest

import corpus_pipeline
from staygrid.llm import queries
from staygrid.runtime import (
    local_table,
    materialize_as_table,
    run_concurrently,
    new_scratch_folder,
)
from tests.llm.corpus import COLLIDING_COLUMN_NAMES, apply_random_edits, random_text

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
    and "spark" in inspect.signature(function).parameters
    and name[0] != "_"
} | {"pipeline": corpus_pipeline.run}


def write_corpus(spark, corpus_dir, **tables: list) -> str:
    for name, schema in SCHEMAS.items():
        local_table(spark, tables.get(name, []), schema).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


def test_each_stage_handles_dirty_documents_and_preserves_clean_ones(spark, tmp_path):
    rng = random.Random(1)
    clean = {
        doc_id: random_text(rng, 120, "de" if doc_id % 2 else "en")
        for doc_id in range(40)
    } | {40: random_text(rng, 20_000)}
    question = random_text(rng, 25)
    dirty = {
        100: None,
        101: "",
        102: "1234 !!",
        110: clean[0],
        112: apply_random_edits(rng, clean[2], 1),
        120: f"{random_text(rng, 80)} {question}",
        130: f"{random_text(rng, 80)} born 5 May 1990, card 4111111111111111",
    }
    texts = [
        *clean.items(),
        *dirty.items(),
        (4, clean[4]),
        (None, random_text(rng, 50)),
    ]
    rows = [
        (
            doc_id,
            text,
            doc_id and ("de" if doc_id % 2 else "en") or None,
            None,
            len(text or ""),
        )
        for doc_id, text in texts
    ]
    corpus_dir = write_corpus(spark, tmp_path, benchmark=[(1, question)])
    df = local_table(spark, rows, SCHEMAS["documents"]).selectExpr(
        "*", *(f"1 AS {name}" for name in COLLIDING_COLUMN_NAMES)
    )

    input_dtypes, dropped_ids = df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids, df = {row.doc_id for row in df.collect()}, materialize_as_table(
            stage(spark, df, corpus_dir)
        )
        dropped_ids[name] = input_ids - {row.doc_id for row in df.collect()}
        assert df.dtypes == input_dtypes
    assert list(dropped_ids.values()) == [{100, 101, 102}, {110, 112}, {120}, set()]

    rows_by_id = {row.doc_id: row for row in df.collect()}
    assert df.count() == len(rows_by_id) and all(
        rows_by_id[doc_id].text == text for doc_id, text in clean.items()
    )
    assert "4111111111111111" not in rows_by_id[130].text and rows_by_id[
        130
    ].n_chars == len(rows_by_id[130].text)
    layout = corpus_pipeline.STAGES[-1][1](spark, df, corpus_dir).collect()
    assert {piece.doc_id for piece in layout} == set(rows_by_id)


def test_run_leaves_only_stage_outputs_in_scratch_dir(spark, small_dir):
    scratch_dir = Path(new_scratch_folder(spark, "unused")).parent
    existing_paths = set(scratch_dir.glob("*"))
    layout = corpus_pipeline.run(spark, small_dir)
    output_names = sorted(
        path.name.rpartition("-")[0]
        for path in set(scratch_dir.glob("*")) - existing_paths
    )
    assert (
        output_names == sorted(name for name, _ in corpus_pipeline.STAGES)
        and layout.count() > 100
    )


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory) -> dict:
    corpus_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"))
    return dict(
        zip(
            QUERIES,
            run_concurrently(
                spark, [partial(query, spark, corpus_dir) for query in QUERIES.values()]
            ),
        )
    )


@pytest.mark.parametrize("name", QUERIES)
def test_queries_return_no_rows_for_empty_tables(on_empty_tables, name):
    assert on_empty_tables[name].collect() == []


@pytest.mark.parametrize("name", ["document_licenses", "document_shards"])
def test_native_query_plans_have_no_python_operators(on_empty_tables, capsys, name):
    on_empty_tables[name].explain(extended=True)
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)
