"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last preserve the input
columns. Every stage handles nulls, empty or very long texts, duplicate rows, extra columns and empty tables; the
operators document the result in each case.

The stages share executors, whose heap stays at the peak size reached by any stage. Arrow batches need memory outside
that heap, so each stage limits the session's Arrow batch size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from staygrid.llm.decontamination import drop_contaminated
from staygrid.llm.jaccard import drop_near_duplicates
from staygrid.llm.language import filter_by_language_score, train_language_model
from staygrid.llm.memory import limit_arrow_batch_size
from staygrid.llm.pseudonyms import pseudonymize
from staygrid.llm.queries import packing_layout, get_pseudonym_secret
from staygrid.llm.tables import is_held_out, read_corpus_table
from staygrid.runtime import (
    new_scratch_folder,
    repartition_small_scan,
    temporary_tables,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters, or in which no language known to the model makes up half the text."""
    limit_arrow_batch_size(spark)
    return filter_by_language_score(
        repartition_small_scan(docs, "doc_id"),
        train_language_model(docs.filter(~is_held_out())),
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms and recompute ``n_chars`` where the text has changed."""
    limit_arrow_batch_size(spark)
    pseudonymized = pseudonymize(
        docs.select(struct("*").alias("row"), "text"), get_pseudonym_secret(spark)
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", expr("if(size(pseudonyms) > 0, length(text), row.n_chars)")
        )
    return pseudonymized.select(row.alias("row")).select("row.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    limit_arrow_batch_size(spark)
    return packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", replace_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared scratch directory, under the stage name, and read back.
    A stage's temporary tables are dropped before the next stage starts.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_dir = new_scratch_folder(spark, name)
        with temporary_tables(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(output_dir)
        docs = spark.read.schema(result.schema).parquet(output_dir)
    return docs
