"""Amenity recommendations based on estimated revenue uplift."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from staygrid.analyses.inputs import (
    get_amenity_periods,
    calendar_month,
    nightly_aggregates,
    sum_columns,
)
from staygrid.mining.labels import build_canonical_label_map
from staygrid.models.amenities import amenity_periods, current_amenity_sets
from staygrid.models.listings import listings_clean
from staygrid.operators.joins import prepare_skew_join_lookup
from staygrid.operators.ordering import latest_per_key, top_per_key
from staygrid.operators.periods import join_point_in_time, with_covered_days
from staygrid.operators.regression import fit_ridge, collect_token_counts, with_features
from staygrid.runtime import local_table, materialize, run_concurrently

# Regularization strength as a pseudo-count of listings. Variation between listings is about 10x an amenity's effect.
_PRIOR_LISTINGS = 100
# Cap on the ratio of listing revenue to peer revenue. Higher values are assumed to be pricing errors.
_MAX_RATIO = 5
# Each listing is compared with its most specific peer group of at least this size.
MIN_PEERS = 20


def _build_peer_groups(listings: DataFrame, min_peers: int) -> DataFrame:
    """Assign each listing to three levels of peer group, flagged with ``is_usable`` and ``is_closest``.

    ``peers`` is the group key and ``circle`` is the level. Level 0 groups by neighborhood, capacity bucket and
    entire-property flag, level 1 drops the neighborhood, and level 2 is the whole market.
    """
    segment_sql = (
        "bool_or(is_entire_property), least(ceil(max(accommodates_count) / 2), 3)"
    )
    group_keys_sql = f"array(xxhash64(0, min(host_neighborhood), {segment_sql}), xxhash64(1, {segment_sql}), 2L)"
    members = listings.groupBy("listing_id").agg(expr(f"{group_keys_sql} AS circles"))
    members = members.selectExpr("listing_id", "posexplode(circles) AS (circle, peers)")
    return (
        members.join(
            prepare_skew_join_lookup(
                members.groupBy("peers").agg(expr("count(*) AS peer_count"))
            ),
            "peers",
        )
        .selectExpr("*", f"peer_count >= {min_peers} OR circle = 2 AS is_usable")
        .selectExpr(
            "*",
            "circle = min(if(is_usable, circle, NULL)) OVER (PARTITION BY listing_id) AS is_closest",
        )
    )


def _canonicalize_amenities(amenity_sets: DataFrame, label_map: DataFrame) -> DataFrame:
    """Map ``amenities`` to canonical labels and merge them across rows that match on all other columns."""
    return (
        amenity_sets.selectExpr("* EXCEPT (amenities)", "explode(amenities) AS amenity")
        .join(label_map, "amenity", "left")
        .groupBy(*amenity_sets.drop("amenities").columns)
        .agg(expr("collect_set(coalesce(wording, amenity)) AS amenities"))
    )


def _compute_performance(
    nights: DataFrame, periods: DataFrame, peer_groups: DataFrame
) -> DataFrame:
    """Aggregate listing days, revenue and peer revenue per listing and amenity period.

    Peer revenue is what the closest peer group earned on average for the same number of days in the same months.
    """
    monthly = materialize(
        join_point_in_time(
            nights, periods.drop("amenities"), "listing_id", "calendar_date"
        )
        .groupBy("listing_id", "valid_from", calendar_month("month"))
        .agg(*nightly_aggregates())
    ).join(peer_groups, "listing_id")
    peer_averages = monthly.groupBy("peers", "month").agg(
        expr("sum(revenue) / sum(listing_days) AS usual_per_day")
    )
    return (
        monthly.filter("is_closest")
        .join(prepare_skew_join_lookup(peer_averages), ["peers", "month"])
        .groupBy("listing_id", "valid_from")
        .agg(
            *sum_columns("listing_days", "revenue"),
            expr("sum(listing_days * usual_per_day) AS peer_revenue"),
        )
    )


def _estimate_uplifts(performance: DataFrame, periods: DataFrame) -> DataFrame:
    """Return amenities with a positive revenue uplift relative to peers, controlling for other amenities."""
    training = materialize(
        performance.filter("peer_revenue > 0").join(
            with_covered_days(periods), ["listing_id", "valid_from"]
        )
    )
    uplifts = []
    if labels := list(collect_token_counts(training, "amenities")):
        penalty = _PRIOR_LISTINGS / training.select("listing_id").distinct().count()
        ratio_sql = f"greatest(least(revenue / peer_revenue, {_MAX_RATIO}), 0)"
        model = fit_ridge(
            with_features(training, "amenities", labels),
            ratio_sql,
            penalty,
            weight="listing_days",
        )
        uplifts = [
            (label, weight)
            for label, weight in zip(labels, model.weights)
            if weight > 0
        ]
    return local_table(
        performance.sparkSession, uplifts, "amenity string, revenue_uplift double"
    )


def _find_candidate_amenities(
    current_amenities: DataFrame,
    peer_groups: DataFrame,
    uplifts: DataFrame,
    min_peer_share: float,
) -> DataFrame:
    """Return each listing's missing amenities that have a positive uplift.

    Each candidate comes from the most specific usable peer group in which it reaches ``min_peer_share``.
    """
    members = peer_groups.join(current_amenities, "listing_id", "left")
    peer_amenities = (
        members.selectExpr("peers", "peer_count", "explode(amenities) AS amenity")
        .groupBy("peers", "amenity")
        .agg(expr("count(*) / max(peer_count) AS peer_share"))
        .filter(col("peer_share") >= min_peer_share)
        .join(uplifts, "amenity")
    )
    candidates = members.filter("is_usable").join(
        prepare_skew_join_lookup(peer_amenities), "peers"
    )
    missing_amenities = candidates.filter(
        "amenities IS NULL OR NOT array_contains(amenities, amenity)"
    ).drop("amenities")
    return top_per_key(
        missing_amenities.repartition("listing_id"),
        ["listing_id", "amenity"],
        ["circle"],
    )


def amenity_recommendations(
    nights: DataFrame,
    raw_listings: DataFrame,
    changes: DataFrame,
    as_of: dt.date | None = None,
    top_n: int = 3,
    min_peer_share: float = 0.1,
    min_peers: int = MIN_PEERS,
) -> DataFrame:
    """Recommend up to ``top_n`` missing amenities per exported listing, ranked by peer group level, then uplift.

    ``revenue_uplift`` is the extra revenue listings earn while they have the amenity (under any label variant),
    as a fraction of peer revenue; ``gain_per_day`` converts it to a daily amount for the listing. An amenity is
    recommended only if at least ``min_peer_share`` of peers offer it and it appears in neither the listing's
    export nor its latest change. Falls back to broader peer groups when the closest has fewer than ``min_peers``
    listings or too few candidates. Estimates are correlational, not causal, and subject to host selection bias.
    """
    spark, changes = nights.sparkSession, materialize(changes)
    periods = materialize(get_amenity_periods(amenity_periods(changes, as_of))).filter(
        "size(amenities) > 0"
    )
    peer_groups = materialize(
        _build_peer_groups(listings_clean(raw_listings), min_peers)
    )
    performance, label_map = run_concurrently(
        spark,
        [
            lambda: materialize(_compute_performance(nights, periods, peer_groups)),
            lambda: materialize(build_canonical_label_map(changes)),
        ],
    )
    latest = latest_per_key(periods, ["listing_id"], ["valid_from"]).select(
        "listing_id", "amenities"
    )
    current_amenities = materialize(
        _canonicalize_amenities(
            latest.unionByName(current_amenity_sets(raw_listings)), label_map
        )
    )
    candidates = _find_candidate_amenities(
        current_amenities,
        peer_groups,
        _estimate_uplifts(performance, _canonicalize_amenities(periods, label_map)),
        min_peer_share,
    )
    peer_daily_revenue = performance.groupBy("listing_id").agg(
        expr("sum(peer_revenue) / sum(listing_days) AS per_day")
    )
    rank_order = ["circle", desc("revenue_uplift"), "amenity"]
    return (
        top_per_key(
            candidates, ["listing_id"], rank_order, top_n, "recommendation_rank"
        )
        .join(peer_daily_revenue, "listing_id", "left")
        .selectExpr(
            "listing_id",
            "recommendation_rank",
            "amenity",
            "revenue_uplift",
            "revenue_uplift * per_day AS gain_per_day",
            "peer_share",
            "peer_count",
        )
    )
