"""Predict a product's sales rank or group from its other attributes."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from shelfmark.functions.columns import named
from shelfmark.functions.terms import TITLE_WORDS
from shelfmark.operators.skew import salted_join
from shelfmark.sources.scratch import save

# Hold out every fifth product from training for model evaluation.
IS_HELD_OUT = "product_id % 5 <=> 0"

# Number of feature hashing buckets for title words. The model stores one weight per bucket and group.
WORD_BUCKETS = 1 << 18

# Most title words are rare, so light smoothing preserves their signal. Chosen by cross-validation.
WORD_SMOOTHING = 0.03


def predict_sales_rank(
    products: DataFrame, reviews: DataFrame, links: DataFrame
) -> DataFrame:
    """Predict the log sales rank of every product using ridge regression."""
    feature_exprs = {
        "log_reviews": "log1p(coalesce(review_count, 0))",
        "unreviewed": "double(review_count IS NULL)",
        "rating": "coalesce(avg_rating, 0D)",
        "log_in_links": "log1p(coalesce(in_links, 0))",
        "log_out_links": "log1p(coalesce(out_links, 0))",
    }
    train_rank_expr = "if(split = 'train', log_rank, NULL)"
    review_stats = reviews.groupBy("asin").agg(
        *named(review_count="count(*)", avg_rating="avg(rating)")
    )
    features = save(
        products.join(review_stats, "asin", "left")
        .join(links.groupBy("asin").agg(*named(out_links="count(*)")), "asin", "left")
        .join(
            links.groupBy("similar_asin").count().toDF("asin", "in_links"),
            "asin",
            "left",
        )
        .selectExpr(
            "asin",
            "struct(group_name) AS product_group",
            f"{_train_test_split_expr('coalesce(sales_rank, 0) <= 0', 'unranked')} AS split",
            "ln(sales_rank) AS log_rank",
            *(f"{expr} AS {name}" for name, expr in feature_exprs.items()),
        ),
        mean=f"avg({train_rank_expr})",
    )
    mean = features.totals["mean"]
    if mean is None:
        return features.rows.selectExpr(
            "asin", "split", "log_rank", "0D AS predicted_log_rank"
        )

    # Target-encode the group: ranks are per group, so equal sales rank much better in a small group.
    group_encodings = features.rows.groupBy("product_group").agg(
        *named(
            group_level=f"coalesce(sum({train_rank_expr} - {mean!r}D), 0D) / (count({train_rank_expr}) + 2)"
        )
    )
    assembler = VectorAssembler(
        inputCols=[*feature_exprs, "group_level"], outputCol="features"
    )
    assembled_df = assembler.transform(
        salted_join(features.rows, group_encodings, "product_group")
    )
    regression = LinearRegression(
        labelCol="log_rank", predictionCol="predicted_log_rank", regParam=1e-3
    )
    model = regression.fit(assembled_df.filter("split = 'train'"))
    return model.transform(assembled_df).selectExpr(
        "asin", "split", "log_rank", "predicted_log_rank"
    )


def classify_group_from_title(
    products: DataFrame, num_buckets: int = WORD_BUCKETS
) -> DataFrame:
    """Predict the group of every product that has a title, using naive Bayes on the title words."""
    tokenized_df = products.filter("title IS NOT NULL").selectExpr(
        "asin",
        f"{_train_test_split_expr('group_name IS NULL', 'unlabelled')} AS split",
        "group_name",
        f"{TITLE_WORDS} AS words",
    )
    train_df = tokenized_df.filter("split = 'train'")
    if train_df.isEmpty():
        return tokenized_df.selectExpr(
            "asin", "split", "group_name", "string(NULL) AS predicted_group"
        )

    label_indexer = StringIndexer(inputCol="group_name", outputCol="label").fit(
        train_df
    )
    model = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="features", numFeatures=num_buckets),
            NaiveBayes(smoothing=WORD_SMOOTHING),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_group",
                labels=label_indexer.labels,
            ),
        ]
    ).fit(label_indexer.transform(train_df))
    return model.transform(tokenized_df).selectExpr(
        "asin", "split", "group_name", "predicted_group"
    )


def _train_test_split_expr(unlabelled_condition: str, unlabelled_split: str) -> str:
    return f"CASE WHEN {unlabelled_condition} THEN '{unlabelled_split}' WHEN {IS_HELD_OUT} THEN 'test' ELSE 'train' END"
