"""Live tables for product data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.columns import listed, named, union_all
from shelfmark.functions.terms import PRODUCT_DETAILS
from shelfmark.ingest.records import REJECTED_RECORDS, parse_records
from shelfmark.model import PRODUCTS, Table
from shelfmark.operators.constraints import rejection_reason, too_long
from shelfmark.operators.merge import latest_per_key
from shelfmark.operators.skew import rows_per_task
from shelfmark.sources.dump_files import build_file_fragments, read_dump_stream
from shelfmark.sources.store import Changes
from shelfmark.streaming.arrivals import (
    build_dedup_stage,
    explode_blocks,
    assign_latest_blocks,
)
from shelfmark.streaming.live_table import LiveTable, TableReader
from shelfmark.streaming.relay import StreamStage, get_or_persist_number, seed

UPDATED_PRODUCTS = Table(
    "products", f"{PRODUCTS.schema}, last_seq bigint, change_count bigint", PRODUCTS.key
)
CRAWLED_PRODUCTS = Table(
    "products",
    f"{PRODUCTS.schema}, record_count bigint, batch_no int, file_name string, record_no bigint",
    key=PRODUCTS.key,
)
PLACEHOLDERS = Table(
    "placeholders",
    "asin string, first_linked_at timestamp, listed_at timestamp, status string",
    key=("asin",),
)
NEW_LISTINGS = Table(
    "new_listings",
    "asin string, listed_at timestamp, early_count bigint, first_day_count bigint, first_day_rating double",
    key=("asin",),
)
LISTING_TIMES = Table("listing_times", "asin string, block bigint, listed_at timestamp")
LISTING_REVIEWS = Table(
    "listing_reviews", "asin string, block bigint, received_at timestamp, rating int"
)
LISTING_COUNTS = Table(
    "listing_counts",
    "asin string, listed_at timestamp, early bigint, first_day bigint, ratings bigint, stars bigint",
)


def live_products(
    product_feed: DataFrame, products: DataFrame, folder: str
) -> LiveTable:
    """Build a live table that upserts a change feed into ``products``, keeping the highest ``seq`` in any arrival order."""
    validated = product_feed.selectExpr("*", f"{rejection_reason(PRODUCTS)} AS reason")
    latest = (
        validated.filter("reason IS NULL")
        .groupBy("asin")
        .agg(
            *named(
                details=f"max_by({PRODUCT_DETAILS}, seq)",
                last_seq="max(seq)",
                change_count="count(*)",
            )
        )
    )
    initial_products = products.selectExpr(
        "*", "bigint(NULL) AS last_seq", "0L AS change_count"
    )
    return LiveTable(
        folder,
        UPDATED_PRODUCTS,
        latest.selectExpr("asin", "details.*", "last_seq", "change_count"),
        initial=initial_products,
        rejected=validated.filter("reason IS NOT NULL"),
    )


def live_dump_products(
    spark: SparkSession, inbox: str, folder: str, max_bytes: int | None = None
) -> LiveTable:
    """Build a live table of products from the dump files arriving in ``inbox``, with placeholders for link targets.

    Each product stores its record's position in the dump, so a late-arriving file cannot overwrite
    a newer record. Malformed and oversized records go to the parse stage's ``rejected_records``.
    """
    record_columns = [
        column
        for column in CRAWLED_PRODUCTS.columns
        if column not in ("asin", "record_count")
    ]
    # A link target placeholder has a null dump position, so any real record takes precedence.
    latest_record_expr = f"max_by(struct({listed(record_columns)}), struct(batch_no, file_name, record_no))"

    def merge_product_records(records: DataFrame) -> DataFrame:
        products = records.groupBy("asin").agg(
            *named(last=latest_record_expr, record_count="sum(record_count)")
        )
        return products.selectExpr("asin", "last.*", "record_count")

    def parse_batch(lines: DataFrame) -> dict[Table, DataFrame]:
        outcome_expr = "CASE WHEN size(faults) > 0 THEN 'faulty' WHEN too_long THEN 'too_long' END AS outcome"
        parsed = parse_records(
            build_file_fragments(lines, inbox), keep_text=True
        ).selectExpr("*", outcome_expr)
        valid_records = parsed.filter("opens AND outcome IS NULL")
        product_dfs = [
            valid_records.selectExpr("asin", *record_columns, "1L AS record_count"),
            valid_records.selectExpr(
                "explode(similar_asins) AS asin", "0L AS record_count"
            ),
        ]
        return {
            CRAWLED_PRODUCTS: merge_product_records(union_all(product_dfs)),
            REJECTED_RECORDS: parsed.filter("outcome IS NOT NULL"),
        }

    parse_stage = StreamStage(
        f"{folder}/steps/parsed",
        read_dump_stream(spark, inbox, max_bytes),
        parse_batch,
        stateful=False,
    )
    return LiveTable(
        folder,
        CRAWLED_PRODUCTS,
        merge_product_records(parse_stage.watch(CRAWLED_PRODUCTS)),
        relays=[parse_stage],
    )


def live_placeholders(
    link_feed: DataFrame, product_feed: DataFrame, products: DataFrame, folder: str
) -> LiveTable:
    """Build a live table of link targets missing from ``products``, marked ``open``, ``filled`` or ``not_needed``."""
    event_streams = [
        link_feed.selectExpr("similar_asin AS asin", "received_at AS linked_at"),
        product_feed.selectExpr("asin", "received_at AS listed_at"),
    ]
    first_seen = _aggregate_new_products(
        union_all(event_streams).filter(f"NOT {too_long('asin')}"),
        products,
        folder,
        first_linked_at="min(linked_at)",
        listed_at="min(listed_at)",
    )
    status_expr = """CASE WHEN listed_at IS NULL THEN 'open'
                     WHEN listed_at > first_linked_at THEN 'filled'
                     ELSE 'not_needed' END AS status"""
    return LiveTable(
        folder,
        PLACEHOLDERS,
        first_seen.filter("first_linked_at IS NOT NULL").selectExpr("*", status_expr),
    )


def live_listings(
    product_feed: DataFrame, review_feed: DataFrame, products: DataFrame, folder: str
) -> LiveTable:
    """Build a live table of pre-listing and first-24-hour review metrics for products missing from ``products``.

    A late row can move a listing time earlier, shifting its first-day window. A stream-stream join
    cannot retract emitted rows, so reviews are counted against every listing time a product has had,
    and the counts for the earliest one are published.

    The join state holds each review once and excludes reviews of existing products. A product's reviews
    are split into blocks sized by ``rows_per_task``, whose value is fixed when the folder is first used.
    """
    spark = review_feed.sparkSession
    rows_per_block = get_or_persist_number(
        spark, rows_per_task(spark), f"{folder}/seeds/block_rows"
    )

    def assign_blocks(
        new_reviews: DataFrame, updated_products: DataFrame
    ) -> dict[Table, DataFrame]:
        new_products = updated_products.filter("stored IS NULL")
        return {
            LISTING_TIMES: explode_blocks(
                new_products.filter("listed_at IS NOT NULL"), rows_per_block
            ),
            LISTING_REVIEWS: assign_latest_blocks(
                new_reviews, new_products, rows_per_block
            ),
        }

    reviews = review_feed.select("asin", "seq", "received_at", "rating")
    product_attributes = union_all(
        [
            product_feed.selectExpr("asin", "received_at AS offered_at"),
            _seed_existing_asins(products, folder),
        ]
    )
    dedup_stage = build_dedup_stage(
        f"{folder}/steps/listed",
        reviews,
        product_attributes,
        assign_blocks,
        listed_at="min(offered_at)",
        stored="max(stored)",
    )

    matched = dedup_stage.watch(LISTING_REVIEWS).join(
        dedup_stage.watch(LISTING_TIMES).dropDuplicates(), ["asin", "block"]
    )
    is_first_day = "received_at >= listed_at AND unix_micros(received_at) - unix_micros(listed_at) < 86400000000"
    count_exprs = named(
        early="count_if(received_at < listed_at)",
        first_day=f"count_if({is_first_day})",
        ratings=f"count(if({is_first_day}, rating, NULL))",
        stars=f"sum(if({is_first_day}, rating, NULL))",
    )
    count_stage = StreamStage(
        f"{folder}/steps/counted",
        union_all([matched, dedup_stage.watch(LISTING_TIMES)]),
        lambda batch_df: {
            LISTING_COUNTS: batch_df.groupBy("asin", "listed_at").agg(*count_exprs)
        },
        output_mode="append",
    )

    def build_changes(batch_df: DataFrame, read_committed: TableReader) -> Changes:
        return Changes(
            upsert={
                NEW_LISTINGS: latest_per_key(
                    batch_df, ["asin"], "-unix_micros(listed_at)"
                )
            }
        )

    total_exprs = named(
        early_count="sum(early)",
        first_day_count="sum(first_day)",
        first_day_rating="try_divide(sum(stars), sum(ratings))",
    )
    updates = (
        count_stage.watch(LISTING_COUNTS).groupBy("asin", "listed_at").agg(*total_exprs)
    )
    return LiveTable(
        folder, NEW_LISTINGS, updates, build_changes, [dedup_stage, count_stage]
    )


def _aggregate_new_products(
    feed: DataFrame, products: DataFrame, folder: str, **aggregates: str
) -> DataFrame:
    """Stream the named SQL aggregates for each asin missing from ``products`` when the folder was first used."""
    by_product = (
        union_all([feed, _seed_existing_asins(products, folder)])
        .filter("asin IS NOT NULL")
        .groupBy("asin")
    )
    return (
        by_product.agg(*named(**aggregates, stored="max(stored)"))
        .filter("stored IS NULL")
        .drop("stored")
    )


def _seed_existing_asins(products: DataFrame, folder: str) -> DataFrame:
    return seed(
        products.selectExpr("asin", "true AS stored"), f"{folder}/seeds/products"
    )
