"""Near-duplicate product detection without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.functions.terms import TITLE_WORDS
from shelfmark.graph.links import undirected_edges
from shelfmark.operators.overlap import find_similar_sets
from shelfmark.operators.short_sets import find_similar_short_sets
from shelfmark.reports.common import get_distinct_reviewers


def find_reviewer_overlap(
    reviews: DataFrame, min_jaccard: float = 0.6, min_customers: int = 5
) -> DataFrame:
    """Find asin pairs whose reviewer sets have a Jaccard similarity of at least ``min_jaccard``."""
    matches = find_similar_sets(
        get_distinct_reviewers(reviews).toDF("set_id", "member"),
        min_jaccard,
        min_customers,
    )
    return matches.spelled_out().toDF("asin_a", "asin_b", "shared_reviewers", "jaccard")


def find_similar_titles(
    products: DataFrame, links: DataFrame, min_jaccard: float = 0.7, min_words: int = 3
) -> DataFrame:
    """Find product pairs with similar sets of title words and flag whether they are ``linked``."""
    titles = products.selectExpr("asin AS set_id", f"{TITLE_WORDS} AS members").filter(
        f"size(members) >= {min_words}"
    )
    pairs = find_similar_short_sets(titles, min_jaccard).spelled_out()
    linked_pairs = undirected_edges(links).selectExpr(
        "low AS set_a", "high AS set_b", "true AS linked"
    )
    return pairs.join(linked_pairs, ["set_a", "set_b"], "left").selectExpr(
        "set_a AS asin_a", "set_b AS asin_b", "jaccard", "linked IS NOT NULL AS linked"
    )
