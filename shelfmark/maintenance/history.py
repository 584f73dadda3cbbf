"""Build a version history (SCD Type 2) of the product rows that upserts overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.functions.columns import named, union_all
from shelfmark.functions.terms import PRODUCT_DETAILS
from shelfmark.operators.ranking import PRECEDING_FRAME, assign_range_slices

SLICE_WINDOW = "(PARTITION BY asin, slice_no ORDER BY seq NULLS FIRST)"


def build_product_history(products: DataFrame, staged: DataFrame) -> DataFrame:
    """Return each product's versions: its stored row, then every staged row that changes it.

    The feed may be heavily skewed toward one product, so its rows are compared within
    task-sized slices, and only one summary row per slice is compared across slices.
    """
    snapshots = union_all(
        [
            products.selectExpr("asin", f"{PRODUCT_DETAILS} AS details"),
            staged.filter("asin IS NOT NULL").selectExpr(
                "asin", f"{PRODUCT_DETAILS} AS details", "seq"
            ),
        ]
    )
    changes = (
        assign_range_slices(snapshots, ["asin"], "seq NULLS FIRST")
        .selectExpr("*", f"details <=> lag(details) OVER {SLICE_WINDOW} AS repeats")
        .filter("NOT repeats")
        .selectExpr(
            "*",
            f"row_number() OVER {SLICE_WINDOW} AS change_no",
            f"lead(seq) OVER {SLICE_WINDOW} AS next_seq",
        )
    )
    return (
        changes.join(_link_slices(changes), ["asin", "slice_no"])
        .filter("change_no > carried")
        .selectExpr(
            "asin",
            "versions_before + change_no - carried AS version_no",
            "details.*",
            "seq AS from_seq",
            "coalesce(next_seq, next_slice_seq) AS to_seq",
            "next_seq IS NULL AND next_slice_seq IS NULL AS is_current",
        )
    )


def _link_slices(changes: DataFrame) -> DataFrame:
    """Compute each slice's version offset and the ``seq`` of the first change after it.

    ``carried`` is 1 if the slice's first row has the same details as the previous slice's last row.
    """
    window_spec = "PARTITION BY asin ORDER BY slice_no"
    return (
        changes.groupBy("asin", "slice_no")
        .agg(
            *named(
                change_count="count(*)",
                head="min_by(struct(details, seq, next_seq), change_no)",
                last_details="max_by(details, change_no)",
            )
        )
        .selectExpr(
            "*",
            f"int(head.details <=> lag(last_details) OVER ({window_spec})) AS carried",
        )
        .selectExpr(
            "asin",
            "slice_no",
            "carried",
            f"coalesce(sum(change_count - carried) OVER ({window_spec} {PRECEDING_FRAME}), 0) AS versions_before",
            f"min(if(carried = 1, head.next_seq, head.seq)) OVER ({window_spec} DESC {PRECEDING_FRAME}) AS next_slice_seq",
        )
    )
