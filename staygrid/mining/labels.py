"""Find amenity labels that should be merged: spelling variants and synonyms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length

from staygrid.models.amenities import standardize_label_set
from staygrid.operators.components import find_connected_components
from staygrid.operators.joins import prepare_skew_join_lookup
from staygrid.operators.ordering import latest_per_key, with_adjacent_rows
from staygrid.runtime import materialize, run_concurrently

# In shorter labels, a single-character edit produces a different word.
MIN_SPELLING_LENGTH = 4

# Two labels are compared if they are expected to co-occur by chance in at least this many listings.
_MIN_EXPECTED_COUNT = 2
# Co-occurrence count of synonyms, as a fraction of the count expected by chance.
_SYNONYM_OVERLAP = 0.01
# Negative binomial shape, allowing for positive or negative association of unrelated labels. Lower is more dispersed.
_ASSOCIATION_SHAPE = 4
# Prior log-odds that two labels are synonyms, at zero and at full wording similarity.
_PRIOR_UNLIKE, _PRIOR_ALIKE = -9, -1
# Pseudocount added to each pair's expected swaps, so that a single swap is not treated as evidence.
_BASELINE_SWAPS = 0.5


def group_spelling_variants(changes: DataFrame) -> DataFrame:
    """Map each label to the most frequent spelling among the labels connected to it by single-character edits.

    Each label is keyed by every pattern formed by replacing one character with a wildcard or inserting one. Labels
    share a key exactly when their edit distance is one, so no pairwise comparison is needed.
    """
    labels = materialize(
        changes.selectExpr(
            "listing_id", "explode(array_compact(amenities_list)) AS amenity"
        )
        .groupBy("amenity")
        .agg(expr("count(DISTINCT listing_id) AS listing_count"))
        .selectExpr("*", "sha2(amenity, 256) AS item")
    )
    # Hash labels and patterns to avoid copying a long label once per character.
    pattern_sql = (
        "concat(before, ':', left(amenity, before), substring(amenity, through + 1))"
    )
    memberships = (
        labels.filter(length("amenity") >= MIN_SPELLING_LENGTH)
        .selectExpr("*", "explode(sequence(0, length(amenity))) AS before")
        .selectExpr(
            "*",
            "explode(sequence(before, least(before + 1, length(amenity)))) AS through",
        )
        .selectExpr("item", f"sha2({pattern_sql}, 256) AS key")
    )
    label_roots = labels.join(
        find_connected_components(memberships), "item", "left"
    ).selectExpr("amenity", "listing_count", "coalesce(root, item) AS root")
    groups = label_roots.groupBy("root").agg(
        expr("min(struct(-listing_count, amenity)).amenity AS suggested_label"),
        expr("count(*) AS group_size"),
    )
    return label_roots.join(prepare_skew_join_lookup(groups), "root").drop("root")


def _bigrams_sql(label_col: str) -> str:
    alphanumeric_sql = rf"regexp_replace({label_col}, r'[^\p{{L}}\p{{N}}]', '')"
    return f"array_distinct(regexp_extract_all({alphanumeric_sql}, '(?=(..))'))"


def _find_candidate_pairs(labels: DataFrame, num_listings: int) -> DataFrame:
    """Pair each label with the more frequent labels that it is expected to co-occur with by chance.

    The expected counts sum to the number of label pairs across listings, and each is at least
    ``_MIN_EXPECTED_COUNT``. Candidates thus grow at most linearly with the listings, regardless of the label count.
    """
    min_count_sql = f"greatest(listing_count, {_MIN_EXPECTED_COUNT * num_listings}L / listing_count)"
    bucketed_labels = labels.selectExpr(
        "amenity AS suggested_label", "floor(log2(listing_count)) AS magnitude"
    )
    return (
        labels.filter(f"{min_count_sql} <= {num_listings}")
        .selectExpr(
            "*",
            f"explode(sequence(floor(log2({min_count_sql})), floor(log2({num_listings})))) AS magnitude",
        )
        .join(bucketed_labels, "magnitude")
        .select("amenity", "suggested_label")
    )


def _count_swaps(versions: DataFrame) -> DataFrame:
    """Return observed and expected counts of listings where one label replaced another between versions."""
    transitions = with_adjacent_rows(
        versions.dropna(), ["listing_id"], "change_at", ["amenities"], ["amenities"]
    )
    swaps = materialize(
        transitions.selectExpr(
            "*", "explode(array_except(previous.amenities, amenities)) AS lost"
        )
        .selectExpr(
            "listing_id",
            "lost",
            "explode(array_except(amenities, previous.amenities)) AS gained",
        )
        .selectExpr(
            "listing_id",
            "stack(2, lost, gained, gained, lost) AS (amenity, suggested_label)",
        )
        .groupBy("amenity", "suggested_label")
        .agg(expr("count(DISTINCT listing_id) AS swap_count"))
    )
    total_swaps = swaps.selectExpr("coalesce(sum(swap_count), 1)").first()[0]
    swaps_by_label = prepare_skew_join_lookup(
        swaps.groupBy("amenity").agg(expr("sum(swap_count) AS own"))
    )
    return (
        swaps.filter("swap_count > 1")
        .join(swaps_by_label, "amenity")
        .join(swaps_by_label.toDF("suggested_label", "other"), "suggested_label")
        .selectExpr(
            "* EXCEPT (own, other)",
            f"own / {total_swaps}L * other + {_BASELINE_SWAPS}D AS by_chance",
        )
    )


def _compute_pair_counts(changes: DataFrame) -> DataFrame:
    """Compute counts for pairs of a label and a more frequent one. Each listing's version weights sum to one."""
    standardized = changes.select(
        "listing_id", "change_at", standardize_label_set().alias("amenities")
    )
    versions = materialize(standardized.filter("size(amenities) > 0").distinct())
    weights = versions.groupBy("listing_id").agg(expr("1 / count(*) AS share"))
    num_listings = max(weights.count(), 1)
    weighted_sets = (
        versions.join(prepare_skew_join_lookup(weights), "listing_id")
        .groupBy("amenities")
        .agg(expr("sum(share) AS listings"))
    )
    exploded = materialize(weighted_sets).selectExpr(
        "*", "explode(amenities) AS amenity"
    )

    label_counts = exploded.groupBy("amenity").agg(
        expr("greatest(round(sum(listings), 6), 1e-6) AS listing_count")
    )
    labels = materialize(
        label_counts.selectExpr("*", f"{_bigrams_sql('amenity')} AS letter_pairs")
    )
    pair_keys = ["amenity", "suggested_label"]
    cooccurrences = (
        exploded.selectExpr(
            "amenity", "listings", "explode(amenities) AS suggested_label"
        )
        .groupBy(*pair_keys)
        .agg(expr("round(sum(listings), 6) AS seen_together"))
    )
    return (
        _find_candidate_pairs(labels, num_listings)
        .join(_count_swaps(versions), pair_keys, "full")
        .join(cooccurrences, pair_keys, "left")
        .join(labels, "amenity")
        .join(
            labels.toDF(
                "suggested_label", "suggested_listing_count", "suggested_letter_pairs"
            ),
            "suggested_label",
        )
        .filter("(suggested_listing_count, amenity) > (listing_count, suggested_label)")
        .selectExpr(
            "*",
            f"listing_count / {num_listings} * suggested_listing_count AS expected_together",
        )
        .fillna(0, ["seen_together", "swap_count"])
        .filter(f"expected_together >= {_MIN_EXPECTED_COUNT} OR swap_count > 0")
    )


def suggest_synonyms(changes: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Find likely synonyms of more frequent labels that the standardization rules do not already merge.

    Hosts list each amenity once, so synonyms co-occur far less often than expected by chance and replace each other
    between versions far more often. ``confidence`` combines both signals, over all versions of all listings, with a
    prior based on wording similarity. Listing counts can be fractional, since each listing has a total weight of
    one, split across its versions.
    """
    # The co-occurrence count is negative binomial under both hypotheses, with a much lower mean for synonyms.
    shape = _ASSOCIATION_SHAPE
    overlap = _SYNONYM_OVERLAP
    log_ratio = (
        f"ln(({shape} + expected_together) / ({shape} + {overlap} * expected_together))"
    )
    cooccurrence_llr = (
        f"({shape} + seen_together) * {log_ratio} + seen_together * ln({overlap})"
    )
    swap_llr = "if(swap_count > by_chance, swap_count * ln(swap_count / by_chance) - swap_count + by_chance, 0)"
    prior = f"{_PRIOR_UNLIKE} + {_PRIOR_ALIKE - _PRIOR_UNLIKE} * wording_similarity"
    shared_bigram_count = "size(array_intersect(letter_pairs, suggested_letter_pairs))"
    min_bigram_count = (
        "greatest(least(size(letter_pairs), size(suggested_letter_pairs)), 1)"
    )
    suggestions = (
        _compute_pair_counts(changes)
        .selectExpr(
            "*", f"{shared_bigram_count} / {min_bigram_count} AS wording_similarity"
        )
        .selectExpr(
            "*",
            f"1 / (1 + exp(-({prior} + {cooccurrence_llr} + {swap_llr}))) AS confidence",
        )
        .filter(col("confidence") >= min_confidence)
    )
    return latest_per_key(
        suggestions, ["amenity"], ["confidence", "suggested_label"]
    ).select(
        "amenity",
        "suggested_label",
        "listing_count",
        "suggested_listing_count",
        "expected_together",
        "seen_together",
        "swap_count",
        "wording_similarity",
        "confidence",
    )


def build_canonical_label_map(changes: DataFrame) -> DataFrame:
    """Map each ``amenity`` that is a spelling variant or synonym to the most frequent ``wording`` in its group."""
    standardized = changes.withColumn("amenities_list", standardize_label_set())
    spellings, synonyms = run_concurrently(
        changes.sparkSession,
        [
            lambda: materialize(group_spelling_variants(standardized)),
            lambda: materialize(suggest_synonyms(changes)),
        ],
    )
    pairs = spellings.unionByName(synonyms, allowMissingColumns=True)
    roots = find_connected_components(
        pairs.selectExpr("stack(2, amenity, suggested_label) AS item", "amenity AS key")
    )
    label_roots = spellings.join(
        roots.toDF("amenity", "root"), "amenity", "left"
    ).selectExpr("amenity", "listing_count", "coalesce(root, amenity) AS root")
    canonical_labels = label_roots.groupBy("root").agg(
        expr("min(struct(-listing_count, amenity)).amenity AS wording")
    )
    return (
        label_roots.join(prepare_skew_join_lookup(canonical_labels), "root")
        .filter("amenity != wording")
        .select("amenity", "wording")
    )
