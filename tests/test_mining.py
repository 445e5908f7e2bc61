"""Tests for similar listings, bundles, segments and synonyms, using synthetic patterns and brute-force references."""

from __future__ import annotations

import itertools
import json
import math
import random

import numpy as np
import pandas as pd
import pytest

from staygrid.mining import queries, segments
from staygrid.mining.bundles import frequent_bundles
from staygrid.mining.labels import group_spelling_variants, suggest_synonyms
from staygrid.mining.listings import similar_listing_pairs
from staygrid.models.amenities import amenity_changes_clean
from staygrid.models.market import Market
from staygrid.runtime import local_table
from tests.comparison import assert_matches_definition, sorted_rows, sql_frame
from tests.samples import at, raw


def amenity_sets(spark, sets):
    return local_table(
        spark,
        enumerate(map(sorted, sets)),
        "listing_id bigint, amenities array<string>",
    )


def build_amenity_changes(spark, label_lists):
    rows = [
        (listing_id, at("2022-01-01"), json.dumps(labels))
        for listing_id, labels in enumerate(label_lists)
    ]
    return amenity_changes_clean(raw(spark, "amenities_changelog", rows))


@pytest.mark.parametrize(
    "name",
    ["similar_listing_pairs", "duplicate_listing_groups", "amenity_spelling_groups"],
)
def test_similarity_queries_match_definitions_on_medium_dataset(
    spark, medium_dir, name
):
    assert_matches_definition(
        getattr(queries, name)(spark, medium_dir), name, medium_dir
    )


def test_heavily_duplicated_sets_yield_each_pair_once(spark):
    sets = ["abcdefghij"] * 30 + ["abcdefghijk"] * 20 + ["qrstuvwxyz"]
    listings_df = local_table(
        spark,
        [(n, "Quay") for n in range(51)],
        "listing_id bigint, host_neighborhood string",
    )
    pairs_df = similar_listing_pairs(
        amenity_sets(spark, sets), listings_df, tile_size=7
    )
    assert sorted_rows(pairs_df, "listing_a", "listing_b") == list(
        itertools.combinations(range(50), 2)
    )


def test_bundle_minimum_support_is_inclusive(spark):
    bundles_df = frequent_bundles(
        amenity_sets(spark, ["ab"] * 7 + ["cd"] * 6 + ["a"] * 87), least_support=0.07
    )
    assert sorted_rows(bundles_df) == [
        (["a", "b"], 2, 7, 0.07, pytest.approx(1 / 0.94))
    ]


def test_bundles_of_large_duplicated_set_respect_max_size(spark):
    bundles_df = frequent_bundles(
        amenity_sets(spark, [[f"label {n}" for n in range(40)]] * 5), largest=3
    )
    assert sorted_rows(bundles_df.groupBy("bundle_size").count()) == [
        (2, math.comb(40, 2)),
        (3, math.comb(40, 3)),
    ]


def test_spelling_groups_use_code_point_edit_distance_without_transpositions(spark):
    label_lists = [
        ["wifi"],
        ["wifi", "wi-fi", "wi fi"],
        ["🔥 pit", "💧 pit"],
        ["form", "from"],
        ["gym", "gyms"],
    ]
    groups_df = group_spelling_variants(build_amenity_changes(spark, label_lists))
    assert sorted_rows(
        groups_df.where("amenity != suggested_label"),
        "amenity",
        "suggested_label",
        "group_size",
    ) == [
        ("wi fi", "wifi", 3),
        ("wi-fi", "wifi", 3),
        ("🔥 pit", "💧 pit", 2),
    ]


def test_very_long_labels_are_compared_without_truncation(spark):
    prefix = "abcdefghij" * 500
    groups_df = group_spelling_variants(
        build_amenity_changes(spark, [[prefix + "xx", prefix + "xy", prefix + "zz"]])
    )
    assert [size for _, size in sorted_rows(groups_df, "amenity", "group_size")] == [
        2,
        2,
        1,
    ]


def test_suggest_synonyms_does_not_rely_on_lexical_similarity(spark):
    rng = random.Random(4)
    label_variants = [["elevator", "elevator", "lift"], ["wifi"] * 20 + ["wi-fi"]]
    label_variants += [["dryer"], ["hair dryer"], ["pool"], ["oven"]]
    label_lists = [
        [rng.choice(variants) for variants in label_variants if rng.random() < 0.6]
        for _ in range(3000)
    ]
    suggestions_df = suggest_synonyms(
        build_amenity_changes(spark, [*label_lists, [None], []])
    )
    assert sorted_rows(suggestions_df, "amenity", "suggested_label") == [
        ("lift", "elevator"),
        ("wi-fi", "wifi"),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "large_dir"])
def test_segments_are_compact_and_centroid_distances_are_exact(
    request, spark, warehouse, folder
):
    data_dir = request.getfixturevalue(folder)
    amenities_pdf = sql_frame(data_dir, "FROM {offered_amenities}")
    vectors = pd.crosstab(amenities_pdf.listing_id, amenities_pdf.amenity)
    result = segments.listing_segments(
        warehouse, Market(spark, data_dir).amenity_sets
    ).toPandas()
    result = result.set_index("listing_id").sort_index()
    assert (
        result.index.equals(vectors.index)
        and (result.amenity_count == vectors.sum(axis=1)).all()
    )
    assert set(result.segment) == set(range(6))

    centroids = vectors.groupby(result.segment).mean()
    distances = ((vectors.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(result)), result.segment]
    np.testing.assert_allclose(result.squared_distance, assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.92 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    )

    for segment, size, amenity, share in warehouse.read(
        segments.PROFILE_TABLE
    ).collect():
        assert (size, share) == (
            (result.segment == segment).sum(),
            pytest.approx(centroids.loc[segment, amenity]),
        )


@pytest.mark.parametrize("different_sets", [1, 4, 6, 7])
def test_segment_count_matches_distinct_sets_up_to_limit(
    spark, warehouse, different_sets
):
    sets = ["abc"] * 500 + [
        "abcdefghi"[: 3 + extra_count] for extra_count in range(different_sets)
    ]
    result_df = segments.listing_segments(warehouse, amenity_sets(spark, sets))
    assert result_df.select("segment").distinct().count() == min(different_sets, 6)
    assert (
        result_df.select("amenity_count", "segment").distinct().count()
        == different_sets
    )


def test_suggest_synonyms_matches_historical_label_to_its_replacement(spark):
    rng, rows = random.Random(6), []
    for listing_id in range(200):
        for year, variant in ((2020, "icebox"), (2021, "refrigerator")):
            labels = [
                label
                for label in ("pool", "oven", "gym", "crib", "iron")
                if rng.random() < 0.5
            ]
            rows.append(
                (
                    listing_id,
                    at(f"{year}-01-01"),
                    json.dumps(labels + [variant] * (listing_id < 30)),
                )
            )
    suggestions_df = suggest_synonyms(
        amenity_changes_clean(raw(spark, "amenities_changelog", rows))
    )
    assert [(sorted(row[:2]), row.swap_count) for row in suggestions_df.collect()] == [
        (["icebox", "refrigerator"], 30)
    ]
