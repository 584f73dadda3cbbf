"""Predict review ratings and helpfulness, training on reviews written before a cutoff date."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from shelfmark.functions.columns import named
from shelfmark.model import REVIEWS
from shelfmark.operators.skew import detect_hot_keys, salted_join
from shelfmark.sources.scratch import materialize

DEFAULT_CUTOFF = date(2023, 1, 1)


def predict_ratings(reviews: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Predict ratings for reviews on or after ``cutoff`` from product and customer effects."""
    predictions = predict_with_additive_model(
        reviews, "rating", {"asin": 4, "customer_id": 4}, cutoff, default=3.0
    )
    return predictions.selectExpr(
        *REVIEWS.key, "rating", "least(greatest(estimate, 1D), 5D) AS predicted_rating"
    )


def predict_review_helpfulness(
    reviews: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the share of helpful votes for reviews on or after ``cutoff`` from rating and customer effects."""
    labelled_df = reviews.selectExpr(
        *REVIEWS.key,
        "rating",
        "if(helpful BETWEEN 0 AND votes, try_divide(helpful, votes), NULL) AS actual_share",
    )
    predictions = predict_with_additive_model(
        labelled_df,
        "actual_share",
        {"rating": 20, "customer_id": 5},
        cutoff,
        default=0.5,
    )
    return predictions.selectExpr(
        *REVIEWS.key,
        "actual_share",
        "least(greatest(estimate, 0D), 1D) AS predicted_share",
    )


def predict_with_additive_model(
    reviews: DataFrame,
    target_col: str,
    damping_by_factor: Mapping[str, float],
    cutoff: date,
    default: float,
) -> DataFrame:
    """Train on reviews before ``cutoff`` and return those on or after it with an ``estimate`` of ``target_col``.

    The estimate is the global mean (``default`` if there is no training data) plus one effect per
    factor. Each effect is the mean residual after the preceding factors, shrunk towards 0 by the
    pseudo-count in ``damping_by_factor``. Unseen values have an effect of 0. Effects are stored
    as DataFrames rather than in-memory arrays, so the model scales with the cluster.
    """
    train_condition = f"review_date < DATE'{cutoff}' AND {target_col} IS NOT NULL"
    mean = (
        reviews.filter(train_condition)
        .selectExpr(f"coalesce(avg({target_col}), {default}D)")
        .first()[0]
    )
    train_df, test_df = (
        reviews.filter(condition).selectExpr("*", f"{mean!r}D AS estimate")
        for condition in (train_condition, f"review_date >= DATE'{cutoff}'")
    )
    for factor, damping in damping_by_factor.items():
        hot_keys = detect_hot_keys(reviews, factor)
        effects = materialize(
            train_df.groupBy(factor).agg(
                *named(effect=f"sum({target_col} - estimate) / (count(*) + {damping}D)")
            )
        )
        train_df, test_df = (
            salted_join(df, effects, factor, "left", hot_keys).selectExpr(
                *reviews.columns, "estimate + coalesce(effect, 0D) AS estimate"
            )
            for df in (train_df, test_df)
        )
    return test_df
