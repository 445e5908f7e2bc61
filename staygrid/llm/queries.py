"""Full-table queries for each corpus operator, with production settings. Each takes a session and a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, struct, xxhash64

from staygrid.llm.decontamination import find_contamination
from staygrid.llm.embeddings import link_embeddings
from staygrid.llm.html_text import extract_main_text
from staygrid.llm.jaccard import jaccard_join
from staygrid.llm.language import identify_language, train_language_model
from staygrid.llm.licenses import scan_licenses, train_license_model
from staygrid.llm.packing import pack_pieces
from staygrid.llm.pseudonyms import pseudonymize
from staygrid.llm.sharding import assign_shards
from staygrid.llm.tables import is_held_out, read_corpus_table
from staygrid.llm.tokenizing import tokenize_into_pieces
from staygrid.llm.toxicity import score_toxicity, train_toxicity_model
from staygrid.operators.joins import prepare_skew_join_lookup
from staygrid.runtime import repartition_small_scan

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 4_096
TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 8
# Spark redacts config values from its logs when the key contains "secret".
SECRET_CONF = "spark.staygrid.pseudonyms.secret"
DEMO_SECRET = "a public secret, for trial runs only"


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the secret set in ``SECRET_CONF``, or a public default that lets anyone reverse the pseudonyms."""
    return spark.conf.get(SECRET_CONF, DEMO_SECRET)


def packing_layout(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum instead of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer_file, EOS_TOKEN_ID, SEQUENCE_TOKENS
    )
    digests = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(digests, SEQUENCE_TOKENS)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count (five-word shingles, Jaccard similarity >= 0.8)."""
    return jaccard_join(_read_texts(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Rows marked ``held_out`` are excluded from training."""
    model = train_language_model(
        read_corpus_table(spark, data_dir, "documents").filter(~is_held_out())
    )
    predictions = identify_language(
        repartition_small_scan(_read_texts(spark, data_dir), "doc_id"), model
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens, returning one row per piece."""
    return packing_layout(_read_texts(spark, data_dir), tokenizer_dir)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at cosine similarity >= 0.9 and flag the one to keep in each cluster."""
    return link_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark matches of ten or more words, and summarize the matched items."""
    return find_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "nvl(array_max(matches.length), 0) AS longest_match",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, along with the replaced spans."""
    pseudonymized = pseudonymize(
        _read_texts(spark, data_dir), get_pseudonym_secret(spark)
    )
    return pseudonymized.selectExpr(
        "doc_id", "text", "bigint(size(pseudonyms)) AS n_replaced", "pseudonyms"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = repartition_small_scan(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html"),
        "page_id",
    )
    return extract_main_text(pages).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels of ``held_out`` rows are excluded from training."""
    texts = _read_texts(spark, data_dir)
    model = train_toxicity_model(
        texts, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(texts, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "n_clauses"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed license families and its count of unconfirmed legal paragraphs."""
    # The content hash distinguishes rows with null or duplicate ids.
    texts = _read_texts(spark, data_dir).withColumn(
        "identity", struct("doc_id", xxhash64("text").alias("content"))
    )
    findings = scan_licenses(texts, train_license_model(texts), key="identity")
    summaries = findings.groupBy("identity").agg(
        expr("sort_array(collect_set(family) FILTER (WHERE confirmed)) AS families"),
        expr("max(struct(probability, family)) FILTER (WHERE confirmed) AS surest"),
        expr("count_if(NOT confirmed) AS n_unconfirmed"),
    )
    return texts.join(
        prepare_skew_join_lookup(summaries), "identity", "left"
    ).selectExpr(
        "doc_id",
        "nvl(surest.family, if(n_unconfirmed > 0, 'unknown', 'none')) AS license",
        "surest.probability",
        "nvl(families, array()) AS families",
        "nvl(n_unconfirmed, 0) AS n_unconfirmed",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating identical texts where balance allows."""
    digests = _read_texts(spark, data_dir).selectExpr(
        "doc_id",
        "nvl(octet_length(text), 0) + 1L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "xxhash64(text) AS content",
    )
    assigned = assign_shards(
        digests, NUM_SHARDS, F.hex("content"), col("size"), col("doc_id")
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )
