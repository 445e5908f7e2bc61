"""Detect license statements with a paragraph classifier and confirm them against notice templates.

A multinomial logistic regression on word unigrams and bigrams predicts a paragraph's license family, or ``unknown``.
Its probabilities are calibrated on a held-out set. Everything runs in Spark built-in functions;
the model is a small broadcast table of weights.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from itertools import product
from operator import or_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_union,
    broadcast,
    col,
    collect_set,
    concat,
    exists,
    explode,
    explode_outer,
    expr,
    inline,
    isnotnull,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from staygrid.llm.license_notices import LEGAL_TERMS, HARD_NEGATIVES, NOTICES
from staygrid.llm.literals import array_literal, table_literal
from staygrid.llm.tables import column
from staygrid.runtime import materialize_as_table

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *NOTICES)
VARIANTS_PER_NOTICE = 60
MIN_COVERAGE = 0.6

# Match any line break except a likely hard wrap: one after 50 to 120 characters that do not end a sentence.
_PARAGRAPH_END = r"\n(?<!(?:^|\n)[^\n]{49,119}[^.!?\r\n]\r?\n)"
_TEMPERATURES = (0.4, 0.55, 0.7, 0.85, 1.0, 1.25, 1.5, 2.0)
_UNKNOWN_SHIFTS = (-3.0, -2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0, 3.0)


@dataclass(frozen=True)
class LicenseModel:
    """N-gram weights and intercepts for each of ``CLASSES``, plus calibration parameters for the margins."""

    weights: dict[str, list[float]]
    intercepts: list[float]
    temperature: float = 1.0
    unknown_shift: float = 0.0


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(
        F.replace(lower(text), lit("licence"), lit("license")), lit(r"[\p{L}\d]+"), 0
    )


def _adjacent_pairs(words: Column) -> Column:
    return zip_with(
        words,
        F.slice(words, 2, size(words)),
        lambda word, next_word: concat(word, lit(" "), next_word),
    )


def _bigrams(words: Column) -> Column:
    return array_distinct(array_compact(_adjacent_pairs(words)))


def _ngrams(words: Column) -> Column:
    return array_union(words, _bigrams(words))


def _has_legal_term(text: str) -> Column:
    return exists(
        array(lower(text)),
        lambda lowered: reduce(or_, map(lowered.contains, LEGAL_TERMS)),
    )


def _build_templates(spark: SparkSession) -> DataFrame:
    """Return one row per license ``family``, with the bigrams of each of its notices in ``templates``."""
    notices = table_literal(
        spark, NOTICES.items(), "family string, notices array<string>"
    )
    return notices.select(
        "family",
        transform("notices", lambda notice: _bigrams(_tokenize(notice))).alias(
            "templates"
        ),
    )


def _template_coverage(templates: Column | str, ngrams: Column | str) -> Column:
    """Return the highest fraction of any template's bigrams found in ``ngrams``."""
    coverages = transform(
        templates,
        lambda template: size(array_intersect(template, ngrams)) / size(template),
    )
    return zeroifnull(array_max(coverages))


def _has_notice_bigram(text: str, templates: DataFrame) -> Column:
    notice_bigrams = sorted(
        {
            bigram
            for row in templates.collect()
            for template in row.templates
            for bigram in template
        }
    )
    return exists(
        array(_tokenize(text)),
        lambda words: exists(
            _adjacent_pairs(words), lambda pair: pair.isin(notice_bigrams)
        ),
    )


def _sample_background(documents: DataFrame, text: str, limit: int) -> DataFrame:
    """Sample one non-license paragraph from each of at most ``limit`` documents."""
    texts = documents.select(
        column(text).cast("string").alias("text"), xxhash64(column(text)).alias("draw")
    )
    # Downsample first so only a small multiple of the sample size is shuffled, regardless of corpus size.
    downsampled = texts.filter(
        f"pmod(draw, {max(documents.count(), 1)}L) < {4 * limit}"
    )
    paragraphs = downsampled.select("draw", split("text", "\n").alias("lines"))
    candidates = paragraphs.selectExpr(
        "draw", "lines[int(pmod(draw, size(lines)))] AS text"
    ).filter("text != ''")
    sampled = (
        candidates.orderBy("draw")
        .limit(limit)
        .filter(~_has_legal_term("text"))
        .distinct()
    )
    # A notice may contain no legal term, so also exclude template matches to avoid mislabelling them as negatives.
    templates = _build_templates(documents.sparkSession).agg(
        expr("flatten(collect_list(templates)) AS templates")
    )
    with_templates = sampled.withColumn(
        "bigrams", _bigrams(_tokenize("text"))
    ).crossJoin(broadcast(templates))
    return with_templates.filter(
        _template_coverage("templates", "bigrams") < MIN_COVERAGE
    ).select("draw", "text")


def _build_training_examples(background: DataFrame) -> DataFrame:
    """Build ``example``, ``label`` and ``grams`` rows from background text, notices and hard negatives.

    Notices and hard negatives are augmented with word dropout.
    """
    seed_texts = [
        (CLASSES.index(family), notice)
        for family, notices in NOTICES.items()
        for notice in notices
    ]
    seed_texts += [(CLASSES.index(UNKNOWN), sentence) for sentence in HARD_NEGATIVES]
    variants = table_literal(
        background.sparkSession, seed_texts, "label int, text string"
    ).select("*", explode(sequence(lit(1), lit(VARIANTS_PER_NOTICE))).alias("variant"))
    variant_hash = xxhash64("text", "variant")
    sampled_words = F.filter(
        _tokenize("text"), lambda _, i: pmod(xxhash64(variant_hash, i), lit(10)) > 0
    )
    augmented = variants.select(
        variant_hash.alias("example"), "label", sampled_words.alias("words")
    )
    negatives = background.select(
        xxhash64("draw"), lit(CLASSES.index(UNKNOWN)), _tokenize("text")
    )
    return augmented.union(negatives).select(
        "example", "label", _ngrams(col("words")).alias("grams")
    )


def _with_margins(df: DataFrame, model: LicenseModel) -> DataFrame:
    """Replace ``grams`` with per-class ``margins`` and ``known``, the n-grams found in the model's vocabulary."""
    keys = df.drop("grams").columns
    weights = table_literal(
        df.sparkSession, model.weights.items(), "gram string, weights array<double>"
    )
    joined = df.select(*keys, explode_outer("grams").alias("gram")).join(
        broadcast(weights), "gram", "left"
    )
    # Use collect_set so duplicate rows are not double-counted. Its size is bounded by the model's vocabulary.
    hits = sort_array(
        collect_set(when(isnotnull("weights"), struct("gram", "weights")))
    )
    intercepts = array_literal(model.intercepts, "double")
    margins = aggregate(
        "hits.weights", intercepts, lambda acc, x: zip_with(acc, x, lambda a, b: a + b)
    )
    grouped = joined.groupBy(*keys).agg(hits.alias("hits"))
    return grouped.select(
        *keys, margins.alias("margins"), col("hits.gram").alias("known")
    )


def _with_probabilities(scored: DataFrame) -> DataFrame:
    """Add ``probabilities``, the softmax of ``margins`` calibrated with ``temperature`` and ``unknown_shift``."""
    shifted = f"transform(margins, (margin, class) -> margin + if(class = {CLASSES.index(UNKNOWN)}, unknown_shift, 0))"
    return (
        scored.withColumn("shifted", expr(shifted))
        .withColumn(
            "odds",
            expr(
                "transform(shifted, margin -> exp((margin - array_max(shifted)) / temperature))"
            ),
        )
        .withColumn(
            "total", expr("aggregate(odds, 0D, (so_far, share) -> so_far + share)")
        )
        .withColumn("probabilities", expr("transform(odds, share -> share / total)"))
    )


def _calibrate(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Grid-search the temperature and unknown-class shift that minimize log loss on the held-out set."""
    grid = [
        {"temperature": t, "unknown_shift": shift}
        for t, shift in product(_TEMPERATURES, _UNKNOWN_SHIFTS)
    ]
    params = inline(
        array_literal(grid, "struct<temperature: double, unknown_shift: double>")
    )
    predictions = _with_probabilities(
        _with_margins(held_out, model).select("label", "margins", params)
    )
    loss = expr("round(avg(-log(greatest(probabilities[label], 1e-12))), 9) AS loss")
    losses = predictions.groupBy("temperature", "unknown_shift").agg(loss)
    best = losses.orderBy("loss", "temperature", "unknown_shift").first()
    return replace(
        model, temperature=best.temperature, unknown_shift=best.unknown_shift
    )


def train_license_model(
    documents: DataFrame, text: str = "text", background_paragraphs: int = 2_000
) -> LicenseModel:
    """Fit the classifier on variants of the known notices, holding out a quarter of the examples for calibration.

    The unknown class is trained on hard negatives and at most ``background_paragraphs`` from the corpus, which may
    be empty. The vocabulary is limited to n-grams of the notices and hard negatives, so the model size is fixed.
    """
    examples = materialize_as_table(
        _build_training_examples(
            _sample_background(documents, text, background_paragraphs)
        ).coalesce(1)
    )
    seed_texts = [
        (seed_text,)
        for group in (HARD_NEGATIVES, *NOTICES.values())
        for seed_text in group
    ]
    ngrams = table_literal(documents.sparkSession, seed_texts, "text string").select(
        _ngrams(_tokenize("text"))
    )
    vocabulary = sorted(
        {ngram for (text_ngrams,) in ngrams.collect() for ngram in text_ngrams}
    )

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="grams", outputCol="features", binary=True
    )
    regression = LogisticRegression(
        family="multinomial", regParam=2e-4, standardization=False, maxIter=40
    )
    is_held_out = expr("pmod(example, 4) = 0")
    fitted = regression.fit(vectorizer.transform(examples.filter(~is_held_out)))
    weights = dict(
        zip(vocabulary, fitted.coefficientMatrix.toArray().T.round(6).tolist())
    )
    model = LicenseModel(weights, fitted.interceptVector.toArray().round(6).tolist())
    return _calibrate(model, examples.filter(is_held_out))


def scan_licenses(
    documents: DataFrame,
    model: LicenseModel,
    key: str = "doc_id",
    text: str = "text",
    min_probability: float = 0.5,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Find paragraphs that mention a license. A paragraph is one line, or several lines hard-wrapped mid-sentence.

    Returns one row per match: the key, ``paragraph`` (zero-based index), ``family`` (``unknown`` unless a family
    reaches ``min_probability``), the ``probability`` of that prediction, ``coverage`` (the highest fraction of
    bigrams matched for any notice in that family) and ``confirmed`` (whether a known family meets ``min_coverage``).
    The result includes all confirmed paragraphs, plus any others with nonzero coverage or a legal term.

    Texts are never truncated; null or empty texts produce no rows. Matches from duplicate rows are reported once,
    and null keys are treated like any other key. Ties are broken by order in ``CLASSES``. Other columns are ignored.
    """
    texts = documents.select(
        column(key).alias("id"), column(text).cast("string").alias("text")
    )
    paragraphs = posexplode(split("text", _PARAGRAPH_END)).alias("paragraph", "body")
    templates = _build_templates(documents.sparkSession)
    candidates = texts.select("id", paragraphs).withColumn(
        "is_legal", _has_legal_term("body")
    )
    if min_coverage > 0:
        # Safe to prefilter: a paragraph with no notice bigram has zero coverage regardless of the prediction.
        candidates = candidates.filter(
            col("is_legal") | _has_notice_bigram("body", templates)
        )
    tokenized = candidates.withColumns(
        {"words": _tokenize("body"), "digest": xxhash64("body")}
    )
    ngrams = F.filter(
        concat("words", _adjacent_pairs(col("words"))),
        lambda ngram: ngram.isin(list(model.weights)),
    )
    features = tokenized.select(
        "id", "paragraph", "digest", "is_legal", array_distinct(ngrams).alias("grams")
    )

    calibration = {
        "temperature": lit(model.temperature),
        "unknown_shift": lit(model.unknown_shift),
    }
    classified = _with_probabilities(
        _with_margins(features, model).withColumns(calibration)
    )
    # Materialize so Spark does not inline the whole classifier expression into every downstream predicate.
    scored = materialize_as_table(
        classified.select("id", "paragraph", "is_legal", "probabilities", "known")
    )
    max_prob = array_max("probabilities")
    class_index = when(
        max_prob >= min_probability,
        array_position("probabilities", max_prob).cast("int") - 1,
    )
    predictions = scored.withColumn(
        "place", class_index.otherwise(CLASSES.index(UNKNOWN))
    ).withColumns(
        {
            "family": array_literal(CLASSES, "string")[col("place")],
            "probability": expr("probabilities[place]"),
        }
    )

    return (
        predictions.join(broadcast(templates), "family", "left")
        .withColumn("coverage", _template_coverage("templates", "known"))
        .withColumn(
            "confirmed", (col("family") != UNKNOWN) & (col("coverage") >= min_coverage)
        )
        .filter("confirmed OR coverage > 0 OR is_legal")
        .select(
            col("id").alias(key),
            "paragraph",
            "family",
            "probability",
            "coverage",
            "confirmed",
        )
    )
