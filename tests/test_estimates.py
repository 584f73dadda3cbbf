"""Compare sketch-based estimates with exact results."""

from collections import defaultdict

from shelfmark.model import CATEGORY_PATH_NODES, PRODUCTS, REVIEWS
from tests.support import assert_same_rows, parametrize_queries


def assert_estimates_distinct_counts(rows, expected):
    """Assert that each row's last column approximates its exact count in ``expected``, keyed by the other columns."""
    assert_same_rows([row[:-1] for row in rows], expected)
    for row in rows:
        exact = expected[row[:-1]]
        assert abs(row[-1] - exact) <= max(1, 0.04 * exact)


@parametrize_queries("approx_reviewers_by_category")
def test_estimates_distinct_reviewers_per_category(result):
    by_product = defaultdict(list)
    by_category = defaultdict(list)
    for review in result.input(REVIEWS):
        by_product[review.asin].append(review.customer_id)
    for asin, category_id in {
        (node.asin, node.category_id) for node in result.input(CATEGORY_PATH_NODES)
    }:
        by_category[category_id] += by_product[asin]
    expected = {
        (category_id, len(ids)): len(set(ids))
        for category_id, ids in by_category.items()
        if ids
    }
    assert_estimates_distinct_counts(result.rows, expected)


@parametrize_queries("approx_rolling_reviewers")
def test_estimates_distinct_reviewers_over_rolling_twelve_months(result):
    groups = {product.asin: product.group_name for product in result.input(PRODUCTS)}
    monthly_reviewers = defaultdict(lambda: defaultdict(list))
    for review in result.input(REVIEWS):
        if review.asin in groups:
            monthly_reviewers[groups[review.asin]][
                review.review_date.replace(day=1)
            ].append(review.customer_id)
    expected = {}
    for group, series in monthly_reviewers.items():
        for end, ids in series.items():
            window = [
                month
                for month in series
                if 0 <= 12 * (end.year - month.year) + end.month - month.month < 12
            ]
            expected[group, end, len(ids)] = len(
                {customer for month in window for customer in series[month]}
            )
    assert_estimates_distinct_counts(result.rows, expected)


@parametrize_queries("approx_sales_rank_quantiles")
def test_sales_rank_quantiles_are_within_tolerance(result):
    ranks = defaultdict(list)
    for product in result.input(PRODUCTS):
        if (product.sales_rank or 0) > 0:
            ranks[product.group_name].append(product.sales_rank)
    percentiles = (10, 25, 50, 75, 90, 99)
    expected = [
        (group, percentile, len(values))
        for group, values in ranks.items()
        for percentile in percentiles
    ]
    assert_same_rows([row[:3] for row in result.rows], expected)
    for group, percentile, size, estimate in result.rows:
        positions = [
            position
            for position, rank in enumerate(sorted(ranks[group]), 1)
            if rank == estimate
        ]
        assert (
            min(abs(position - size * percentile / 100) for position in positions)
            <= 0.002 * size + 1
        )
