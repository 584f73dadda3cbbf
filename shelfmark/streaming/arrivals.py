"""Deduplicate a stream and look up each new row's product in a single stateful aggregation.

A stream-stream join would store every row under its product's key. Here each row has its own state key
and only triggers an update of its product's key, so a micro-batch emits its new rows together with the
products they reference. Product updates and duplicates are pre-aggregated before the shuffle, and every
state value has a fixed size. Rows and products are then matched by a batch join, which can salt the keys
that are hot in that micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from shelfmark.functions.columns import listed, named, union_all
from shelfmark.model import Table
from shelfmark.operators.skew import salted_join
from shelfmark.streaming.relay import StreamStage


def build_dedup_stage(
    folder: str,
    events: DataFrame,
    product_attributes: DataFrame,
    transform: Callable[[DataFrame, DataFrame], Mapping[Table, DataFrame]],
    **aggregates: str,
) -> StreamStage:
    """Build a stage that calls ``transform`` with each micro-batch's unseen ``events`` and updated products.

    Each product row has its ``asin``, the named SQL aggregates over its ``product_attributes`` so far, and
    ``deliveries``, its running event count including duplicates. Rows with a null asin are dropped from both inputs.
    """
    payload_columns = [column for column in events.columns if column != "asin"]
    state_keys_expr = (
        f"inline(array(struct(true AS is_row, {listed(payload_columns)}), NULL))"
    )
    combined = union_all(
        [events.selectExpr("asin", state_keys_expr, "now() AS at"), product_attributes]
    ).filter("asin IS NOT NULL")
    # Only keys updated in this micro-batch are emitted, so a key with a single batch timestamp is new.
    agg_exprs = named(is_new="min(at) = max(at)", deliveries="count(at)", **aggregates)
    aggregated = combined.groupBy("asin", "is_row", *payload_columns).agg(*agg_exprs)

    def split_and_transform(batch_df: DataFrame) -> Mapping[Table, DataFrame]:
        products = batch_df.filter("is_row IS NULL").select(
            "asin", "deliveries", *aggregates
        )
        return transform(batch_df.filter("is_row").select(*events.columns), products)

    return StreamStage(
        folder, aggregated.filter("is_row IS NULL OR is_new"), split_and_transform
    )


def assign_latest_blocks(
    new_rows: DataFrame, products: DataFrame, rows_per_block: int
) -> DataFrame:
    """Return the ``new_rows`` that match ``products``, with a ``block`` column for use in downstream state keys.

    A product gets a new block every ``rows_per_block`` deliveries, and its new rows are hashed across the
    offsets of its latest deliveries. Blocks thus stay around that size, regardless of when or how much a product skews.
    """
    product_counts = (
        new_rows.groupBy("asin")
        .agg(*named(arrived="count(*)"))
        .join(products.select("asin", "deliveries"), "asin")
    )
    offset_expr = (
        f"deliveries - 1 - pmod(xxhash64({listed(new_rows.columns)}), arrived)"
    )
    return salted_join(new_rows, product_counts, "asin").selectExpr(
        *new_rows.columns, f"({offset_expr}) DIV {rows_per_block} AS block"
    )


def explode_blocks(products: DataFrame, rows_per_block: int) -> DataFrame:
    """Replicate each product for every ``block`` that ``assign_latest_blocks`` may have assigned (at least one)."""
    return products.selectExpr(
        "*",
        f"explode(sequence(0L, greatest(deliveries - 1, 0) DIV {rows_per_block})) AS block",
    )
