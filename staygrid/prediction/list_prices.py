"""Regression models for amenity price premiums and list price prediction."""

from __future__ import annotations

import itertools
import math
import sys
from functools import partial

from pyspark.ml.feature import ElementwiseProduct
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from staygrid.operators.joins import prepare_skew_join_lookup
from staygrid.operators.regression import (
    get_top_tokens,
    fit_ridge,
    collect_token_counts,
    with_features,
)
from staygrid.runtime import local_table, materialize, run_concurrently
from staygrid.sources.warehouse import Warehouse

ERRORS_TABLE = "price_model_errors"

_VALID_PRICE_SQL = "if(price > 0 AND price < double('Infinity'), price, NULL)"
_SIZE_AND_ROOM_COLUMNS = (
    "accommodates_count",
    "bedrooms_count",
    "bathroom_count",
    "is_entire_property",
    "is_private_room",
)

# The most frequent features are fitted jointly with an exact solver. The rest are then fitted to the residuals.
MAX_JOINT_FEATURES = 1_000
# Regularization strength as a pseudo-count of listings, so its effect decreases as the dataset grows.
_PRIOR_LISTINGS = 8
# Expected price effect of one amenity relative to size or location. Amenities are penalized accordingly.
_AMENITY_SCALE = 0.3
# Encoding steps are linear up to this count and logarithmic above it.
_LINEAR_STEPS = 16


def amenity_price_premiums(
    listings: DataFrame, amenity_sets: DataFrame, penalty: float = 0.01
) -> DataFrame:
    """Estimate the list price multiplier for size, room type and each amenity, all else being equal.

    Fits a ridge regression on log price, using listings with exactly one row, a valid price and amenities.
    """
    training = materialize(
        listings.groupBy("listing_id")
        .agg(
            expr("count(*) AS rows"),
            expr(f"ln(max({_VALID_PRICE_SQL})) AS log_price"),
            *(
                expr(f"coalesce(double(max({name})), 0) AS {name}")
                for name in _SIZE_AND_ROOM_COLUMNS
            ),
        )
        .filter("rows = 1 AND log_price IS NOT NULL")
        .join(amenity_sets, "listing_id")
    )
    label_counts = collect_token_counts(training, "amenities")
    model = fit_ridge(
        with_features(
            training, "amenities", list(label_counts), _SIZE_AND_ROOM_COLUMNS
        ),
        "log_price",
        penalty,
    )

    rows = []
    if model:
        feature_names = [
            "intercept",
            *_SIZE_AND_ROOM_COLUMNS,
            *(f"amenity:{label}" for label in label_counts),
        ]
        nonzero_counts = training.selectExpr(
            "count(*)", *(f"count_if({name} != 0)" for name in _SIZE_AND_ROOM_COLUMNS)
        ).first()
        rows = zip(
            feature_names,
            map(math.exp, [model.intercept, *model.weights]),
            [*nonzero_counts, *label_counts.values()],
        )
    return local_table(
        listings.sparkSession,
        rows,
        "feature string, price_factor double, listing_count bigint",
    )


def _thermometer_encode_sql(prefix: str, count_sql: str) -> str:
    """Build SQL that thermometer-encodes a count, emitting one token per step up to its value.

    Similar sizes share most of their weights, and an outlier cannot dominate a prediction.
    """
    clamped = f"least(greatest(double(max({count_sql})), 0), {sys.float_info.max}D)"
    scaled = f"if({clamped} <= {_LINEAR_STEPS}, {clamped}, {_LINEAR_STEPS} + 4 * log2({clamped} / {_LINEAR_STEPS}))"
    steps = f"sequence(0, int({scaled}))"
    return f"if(max({count_sql}) IS NULL, array('{prefix}:unknown'), transform({steps}, step -> '{prefix}:' || step))"


def _extract_features(listings: DataFrame, amenity_sets: DataFrame) -> DataFrame:
    """Return each listing's maximum valid price, with its other attributes encoded as feature tokens."""
    categorical_columns = (
        "host_neighborhood",
        "property_type",
        "is_entire_property",
        "is_private_room",
    )
    token_exprs = [
        *(
            f"array('{column}:' || coalesce(string(min({column})), ''))"
            for column in categorical_columns
        ),
        _thermometer_encode_sql("guests", "accommodates_count"),
        _thermometer_encode_sql("bedrooms", "bedrooms_count"),
        _thermometer_encode_sql("half_baths", "bathroom_count * 2"),
        _thermometer_encode_sql("quarter_stars", "(review_scores_rating - 3.5) * 4"),
    ]
    amenity_tokens_sql = (
        "transform(coalesce(amenities, array()), label -> 'amenity:' || label)"
    )
    return (
        listings.groupBy("listing_id")
        .agg(
            expr(f"max({_VALID_PRICE_SQL}) AS actual_price"),
            expr(f"concat({', '.join(token_exprs)}) AS traits"),
        )
        .join(amenity_sets, "listing_id", "left")
        .selectExpr(
            "listing_id",
            "actual_price",
            f"concat(traits, {amenity_tokens_sql}) AS traits",
        )
    )


def _fit_joint_weights(
    listing_features: DataFrame, num_folds: int, joint_traits: int
) -> DataFrame:
    """Fit the intercept and the most frequent features' weights for each fold, training on the other folds."""
    spark = listing_features.sparkSession
    listing_count = listing_features.count()
    vocabulary = get_top_tokens(listing_features, "traits", joint_traits)
    scales = [
        _AMENITY_SCALE if token.startswith("amenity:") else 1.0 for token in vocabulary
    ]

    def fit_fold(fold: int) -> list[tuple]:
        model = fit_ridge(
            training.filter(f"fold != {fold}"),
            "ln(actual_price)",
            _PRIOR_LISTINGS / listing_count,
        )
        if model is None:
            return []
        weights = (
            (fold, token, weight * scale)
            for token, weight, scale in zip(vocabulary, model.weights, scales)
        )
        return [(fold, "intercept", model.intercept), *weights]

    fold_weights = []
    if vocabulary:
        labeled = with_features(
            listing_features.filter("actual_price IS NOT NULL"), "traits", vocabulary
        )
        scaler = ElementwiseProduct(
            scalingVec=scales, inputCol="unscaled", outputCol="features"
        )
        training = scaler.transform(labeled.withColumnRenamed("features", "unscaled"))
        fold_weights = run_concurrently(
            spark, [partial(fit_fold, fold) for fold in range(num_folds)]
        )
    return local_table(
        spark, itertools.chain(*fold_weights), "fold int, trait string, weight double"
    )


def _fit_rare_weights(
    exploded_features: DataFrame, joint_weights: DataFrame
) -> DataFrame:
    """Fit each remaining feature's out-of-fold weight as its mean joint-model residual, shrunk by the same penalty."""
    labeled = exploded_features.filter("actual_price IS NOT NULL").withColumnRenamed(
        "fold", "own_fold"
    )
    residuals = (
        labeled.join(joint_weights, "trait")
        .filter("fold != own_fold")
        .groupBy("listing_id", "fold")
        .agg(expr("ln(max(actual_price)) - sum(weight) AS residual"))
    )
    penalty_sql = f"{_PRIOR_LISTINGS} / if(startswith(trait, 'amenity:'), {_AMENITY_SCALE**2}D, 1)"
    return (
        labeled.join(joint_weights, "trait", "left_anti")
        .join(residuals, "listing_id")
        .groupBy("fold", "trait")
        .agg(expr(f"sum(residual) / (count(*) + {penalty_sql}) AS weight"))
    )


def predict_list_prices(
    warehouse: Warehouse,
    listings: DataFrame,
    amenity_sets: DataFrame,
    num_folds: int = 5,
    joint_traits: int = MAX_JOINT_FEATURES,
) -> DataFrame:
    """Return an out-of-fold list price prediction for every listing.

    Listings are hashed into folds by id, and each fold is scored by a ridge regression on log price
    trained on the other folds. Every feature gets a weight, regardless of frequency. Writes
    out-of-sample error metrics to ``price_model_errors``.
    """
    listing_features = materialize(
        _extract_features(listings, amenity_sets).selectExpr(
            "*", f"pmod(hash(listing_id), {num_folds}) AS fold"
        )
    )
    exploded_features = listing_features.selectExpr(
        "* EXCEPT (traits)", "explode(array_append(traits, 'intercept')) AS trait"
    )
    joint_weights = _fit_joint_weights(listing_features, num_folds, joint_traits)
    predictions = materialize(
        exploded_features.join(
            prepare_skew_join_lookup(
                joint_weights.union(_fit_rare_weights(exploded_features, joint_weights))
            ),
            ["fold", "trait"],
            "left",
        )
        .groupBy("listing_id", "actual_price")
        .agg(expr("exp(sum(weight)) AS predicted_price"))
    )
    metrics = predictions.selectExpr(
        "count(actual_price * predicted_price) AS scored_listings",
        "sqrt(avg(pow(ln(predicted_price) - ln(actual_price), 2))) AS log_price_error",
        "stddev_pop(ln(actual_price)) AS log_price_deviation",
    )
    warehouse.replace(ERRORS_TABLE, metrics)
    return predictions
