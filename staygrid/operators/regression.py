"""Ridge regression on numeric and token features using Spark ML."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSlicer
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr

from staygrid.runtime import collect_at_most

# Model coefficients are sent to every task, so the number of features must be bounded.
MAX_FEATURES = 1_000_000
MAX_ITERATIONS = 2_000

_MAX_EXACT_SOLVER_FEATURES = 4_096


class NotConvergedError(RuntimeError):
    """Raised when the solver reaches its iteration limit before converging."""


@dataclass(frozen=True)
class LinearFit:
    intercept: float
    weights: list[float]


def _count_tokens(df: DataFrame, column: str) -> DataFrame:
    return df.select(explode(column).alias("token")).groupBy("token").count()


def collect_token_counts(df: DataFrame, column: str) -> dict[str, int]:
    """Return the count of each token in an array column, sorted by token in byte order."""
    return dict(
        sorted(
            collect_at_most(
                _count_tokens(df, column), MAX_FEATURES, f"distinct values in {column}"
            )
        )
    )


def get_top_tokens(df: DataFrame, column: str, n: int) -> list[str]:
    """Return the top ``n`` tokens in an array column, most frequent first."""
    return [
        row.token
        for row in _count_tokens(df, column)
        .orderBy(desc("count"), "token")
        .limit(n)
        .collect()
    ]


def with_features(
    df: DataFrame,
    tokens_col: str,
    vocab: Sequence[str],
    numeric_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a ``features`` vector: ``numeric_cols`` followed by a binary indicator for each token in ``vocab``."""
    if not vocab:
        return VectorAssembler(
            inputCols=list(numeric_cols), outputCol="features"
        ).transform(df)
    vector_col = "_tokens" if numeric_cols else "features"
    df = CountVectorizerModel.from_vocabulary(
        list(vocab), tokens_col, vector_col, binary=True
    ).transform(df)
    if numeric_cols:
        df = (
            VectorAssembler(inputCols=[*numeric_cols, vector_col], outputCol="features")
            .transform(df)
            .drop(vector_col)
        )
    return df


def fit_ridge(
    train_df: DataFrame,
    target: str,
    penalty: float,
    weight: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> LinearFit | None:
    """Minimize mean squared error plus ``penalty`` times the squared coefficients. Return None for empty input.

    The ``features`` are not scaled and the intercept is not penalized. For up to 4,096 features, Spark solves
    this exactly in one pass over the data. Above that, it iterates until the gradient vanishes, and reaching
    ``max_iterations`` raises ``NotConvergedError``.
    """
    weighted_df = train_df.selectExpr(
        "features", f"{target} AS label", f"double({weight or 1}) AS weight"
    )
    mean_sql = "sum(weight * label) / sum(weight)"
    label_stats = weighted_df.select(
        expr(f"{mean_sql} AS mean"),
        expr(
            f"sqrt(greatest(sum(weight * label * label) / sum(weight) - pow({mean_sql}, 2), 0)) AS deviation"
        ),
        expr("min(label) < max(label) AS target_varies"),
        expr("sum(weight * weight) / pow(sum(weight), 2) AS share_of_one"),
    ).first()
    if label_stats.mean is None:
        return None

    # Exclude constant features: their coefficients are zero, and they make Spark fall back to an approximate solver.
    mins, maxes = weighted_df.select(
        Summarizer.metrics("min", "max").summary(col("features"))
    ).first()[0]
    active_indices = np.flatnonzero(mins.toArray() < maxes.toArray()).tolist()
    coefficients = np.zeros(mins.size)
    if not (active_indices and label_stats.target_varies):
        return LinearFit(label_stats.mean, coefficients.tolist())

    # Spark divides the penalty by the label's standard deviation; the iterative solver uses the sample estimate.
    bias_correction = (
        (1 - label_stats.share_of_one) ** -0.5
        if len(active_indices) > _MAX_EXACT_SOLVER_FEATURES
        else 1
    )
    lr = LinearRegression(
        featuresCol="varying",
        weightCol="weight",
        regParam=penalty * label_stats.deviation * bias_correction,
        standardization=False,
        tol=0.0,
        maxIter=max_iterations,
    )
    model = lr.fit(
        VectorSlicer(
            inputCol="features", outputCol="varying", indices=active_indices
        ).transform(weighted_df)
    )
    if model.summary.totalIterations >= max_iterations:
        raise NotConvergedError(
            f"The fit of {len(active_indices)} features has not settled in {max_iterations} steps"
        )
    coefficients[active_indices] = model.coefficients.toArray()
    return LinearFit(model.intercept, coefficients.tolist())
