"""Profile and validate a dump before loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.functions.columns import named, union_all
from shelfmark.functions.dump_syntax import (
    banner_total,
    filled_lines,
    normalize_newlines,
)
from shelfmark.functions.terms import IS_LISTED, PRODUCT_DETAILS
from shelfmark.ingest.records import DUMP_ORDER, RECORD_KEY
from shelfmark.ingest.stitch import merge_fragment_stats
from shelfmark.model import PRODUCTS
from shelfmark.operators.merge import latest_per_key, semi_join_null_safe
from shelfmark.operators.skew import salted_join


def file_summary(fragments: DataFrame, file_names: DataFrame) -> DataFrame:
    """Compare each file's record count with the count declared in its banner to detect truncated files."""
    fragment_stats = fragments.selectExpr(
        "* EXCEPT (text)", f"{normalize_newlines('text')} AS text"
    ).selectExpr(
        "* EXCEPT (text)",
        f"bigint({filled_lines('text')}) AS filled_lines",
        f"if(opened = 0, {banner_total('text')}, NULL) AS declared",
    )
    record_stats = merge_fragment_stats(
        fragment_stats, merge={"filled_lines": "sum", "declared": "first"}, offsets={}
    )
    return (
        union_all([record_stats, file_names])
        .groupBy("file_name")
        .agg(
            *named(
                record_count="coalesce(max(record_no) + 1, 0)",
                declared_count="max(if(record_no < 0, declared, NULL))",
                longest_record="max(if(record_no >= 0, filled_lines, 0))",
            )
        )
        .selectExpr(
            "* EXCEPT (longest_record)",
            "record_count = declared_count AS complete",
            "longest_record",
        )
    )


def find_record_errors(parsed: DataFrame) -> DataFrame:
    """Return one row per record and validation error type."""
    return parsed.filter("opens").selectExpr(
        *RECORD_KEY, "explode(faults) AS fault", "batch_no", "asin"
    )


def review_coverage(parsed: DataFrame) -> DataFrame:
    """Compare the number of reviews in the dump with the number the source declares, per group."""
    return (
        parsed.filter("opens AND declared_reviews IS NOT NULL")
        .groupBy("group_name")
        .agg(
            *named(
                record_count="count(*)",
                declared_reviews="sum(declared_reviews)",
                present_reviews="sum(review_count)",
                short_records="count_if(review_count < declared_reviews)",
                coverage="try_divide(sum(review_count), sum(declared_reviews))",
            )
        )
    )


def catalog_diff(
    parsed: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compare each product's latest valid record with the catalog, reporting changed details and new reviews."""
    valid = parsed.filter("opens AND size(faults) = 0")
    latest = latest_per_key(
        valid.selectExpr(*RECORD_KEY, *PRODUCTS.columns, f"{DUMP_ORDER} AS seq"),
        ["asin"],
        "seq",
    )

    # Review numbers are not stable across crawls, so match a product's reviews on date and customer.
    review_key = ["asin", "review_date", "customer_id"]
    incoming_reviews = parsed.selectExpr(
        *RECORD_KEY, "fragment_no", "asin", "inline(reviews)"
    )
    existing_keys = semi_join_null_safe(
        reviews.select(*review_key), incoming_reviews, review_key
    ).distinct()
    new_review_counts = (
        salted_join(incoming_reviews, existing_keys, review_key, "left_anti")
        .groupBy(*RECORD_KEY)
        .count()
    )

    return (
        latest.join(
            products.selectExpr("asin", f"{PRODUCT_DETAILS} AS stored"), "asin", "left"
        )
        .join(new_review_counts, RECORD_KEY, "left")
        .selectExpr(
            "asin",
            f"""CASE WHEN stored IS NULL THEN 'new'
                     WHEN stored.product_id IS NULL THEN 'filled'
                     WHEN stored = {PRODUCT_DETAILS} THEN 'same'
                     WHEN NOT {IS_LISTED} THEN 'discontinued'
                     ELSE 'changed' END AS change""",
            "stored.sales_rank AS old_rank",
            "sales_rank AS new_rank",
            "coalesce(count, 0) AS new_reviews",
        )
    )
