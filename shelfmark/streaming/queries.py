"""Backfill each live table from the archived feeds in a data folder.

Each table is written to ``output_dir``, which must be new or empty, or by default to a new scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.model import (
    PRODUCTS,
    REVIEWS,
    STAGED_PRODUCTS,
    STAGED_REVIEWS,
    STAGED_SIMILAR,
)
from shelfmark.sources.scratch import tidy
from shelfmark.sources.tables import read_table, read_tables
from shelfmark.streaming import products, reviews
from shelfmark.streaming.replay import Replay


@tidy
def stream_dump_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the dump files incrementally and return the resulting products."""
    replay = Replay(spark, data_dir, output_dir)
    crawled_products = replay.run(
        products.live_dump_products(spark, replay.dump_inbox(), replay.folder)
    )
    return crawled_products.selectExpr(*PRODUCTS.columns, "record_count")


@tidy
def stream_product_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the existing products with the product feed upserted."""
    replay = Replay(spark, data_dir, output_dir)
    existing_products = read_table(spark, data_dir, PRODUCTS)
    return replay.run(
        products.live_products(
            replay.feed(STAGED_PRODUCTS), existing_products, replay.folder
        )
    )


@tidy
def stream_placeholders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return placeholders for the link feed's missing targets, and whether the product feed filled them."""
    replay = Replay(spark, data_dir, output_dir)
    feeds = (replay.feed(STAGED_SIMILAR), replay.feed(STAGED_PRODUCTS))
    return replay.run(
        products.live_placeholders(
            *feeds, read_table(spark, data_dir, PRODUCTS), replay.folder
        )
    )


@tidy
def stream_listing_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return pre-listing and first-day review metrics for each new product."""
    replay = Replay(spark, data_dir, output_dir)
    feeds = (replay.feed(STAGED_PRODUCTS), replay.feed(STAGED_REVIEWS))
    return replay.run(
        products.live_listings(
            *feeds, read_table(spark, data_dir, PRODUCTS), replay.folder
        )
    )


@tidy
def stream_review_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the deduplicated reviews from the review feed."""
    replay = Replay(spark, data_dir, output_dir)
    return replay.run(reviews.live_reviews(replay.feed(STAGED_REVIEWS), replay.folder))


@tidy
def stream_daily_rating(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each product's daily average rating from the review feed."""
    replay = Replay(spark, data_dir, output_dir)
    return replay.run(
        reviews.live_daily_ratings(replay.feed(STAGED_REVIEWS), replay.folder)
    )


@tidy
def stream_most_helpful_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each product's most-helpful-reviews panel from the review feed."""
    replay = Replay(spark, data_dir, output_dir)
    return replay.run(
        reviews.live_review_panels(replay.feed(STAGED_REVIEWS), replay.folder)
    )


@tidy
def stream_top_reviewers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each group's ten most active customers across the existing reviews and the feed."""
    replay = Replay(spark, data_dir, output_dir)
    existing_tables = read_tables(spark, data_dir, REVIEWS, PRODUCTS)
    return replay.run(
        reviews.live_leaderboard(
            replay.feed(STAGED_REVIEWS), *existing_tables, replay.folder
        )
    )


@tidy
def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return hourly volume and data quality metrics for the review feed."""
    replay = Replay(spark, data_dir, output_dir)
    return replay.run(
        reviews.live_feed_health(replay.feed(STAGED_REVIEWS), replay.folder)
    )
