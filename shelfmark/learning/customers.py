"""Customer segmentation with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from shelfmark.functions.columns import listed, named
from shelfmark.sources.scratch import materialize, save

FEATURES = {
    "log_reviews": "ln(count(*))",
    "avg_rating": "avg(rating)",
    "helpful_rate": "avg(int(helpful > 0))",
}


def reviewer_segments(
    reviews: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's ``FEATURES`` and k-means ``segment``, numbered from least to most active."""
    mean_exprs = {f"{name}_mean": f"avg({name})" for name in FEATURES}
    stddev_exprs = {
        f"{name}_spread": f"if(min({name}) < max({name}), stddev_pop({name}), NULL)"
        for name in FEATURES
    }
    customers = save(
        reviews.groupBy("customer_id").agg(*named(**FEATURES)),
        **mean_exprs,
        **stddev_exprs,
    )
    scaled_features = [
        f"({name} - {customers.totals[mean_key]!r}D) / {customers.totals[stddev_key]!r}D"
        for name, mean_key, stddev_key in zip(FEATURES, mean_exprs, stddev_exprs)
        if customers.totals[stddev_key]
    ]
    if not scaled_features:
        return customers.rows.selectExpr("*", "0 AS segment")

    # Most customers share a few feature vectors, so cluster the distinct points weighted by their counts.
    points = customers.rows.groupBy(
        *named(point=f"array({listed(scaled_features)})")
    ).count()
    training_data = materialize(
        points.select(array_to_vector("point").alias("features"), "count")
    )
    model = KMeans(k=num_segments, seed=seed, weightCol="count", tol=1e-2).fit(
        training_data
    )
    distance_exprs = listed(
        " + ".join(
            f"pow({feature} - {coordinate!r}D, 2)"
            for feature, coordinate in zip(scaled_features, centroid)
        )
        for centroid in sorted(centroid.tolist() for centroid in model.clusterCenters())
    )
    return customers.rows.selectExpr(
        "*", f"array({distance_exprs}) AS distances"
    ).selectExpr(
        "customer_id",
        *FEATURES,
        "int(array_position(distances, array_min(distances))) - 1 AS segment",
    )
