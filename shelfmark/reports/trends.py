"""Time-series reports on reviews.

Reviews are aggregated to daily grain before any window function runs, so the size of a window
partition is bounded by the date range, regardless of how many reviews a product or group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.functions.columns import listed, named, union_all
from shelfmark.functions.terms import HELPFUL_POSITIVE
from shelfmark.operators.ranking import CUMULATIVE_FRAME
from shelfmark.operators.skew import salted_join
from shelfmark.reports.common import reviews_with_groups
from shelfmark.sources.scratch import materialize, save

RATING_TOTALS = {"review_count": "count(*)", "rating_sum": "sum(rating)"}


def daily_product_ratings(reviews: DataFrame) -> DataFrame:
    """Return the daily average and running average rating for each ASIN and review date."""
    cumulative_window = f"(PARTITION BY asin ORDER BY review_date {CUMULATIVE_FRAME})"
    daily_totals = reviews.groupBy("asin", "review_date").agg(*named(**RATING_TOTALS))
    return daily_totals.selectExpr(
        "asin",
        "review_date",
        "review_count",
        "rating_sum / review_count AS avg_rating",
        f"sum(review_count) OVER {cumulative_window} AS running_count",
        f"sum(rating_sum) OVER {cumulative_window} AS running_sum",
    ).selectExpr(
        "* EXCEPT (running_sum)", "running_sum / running_count AS running_avg_rating"
    )


def daily_group_ratings(
    products: DataFrame, reviews: DataFrame, window_days: int = 30
) -> DataFrame:
    """Return a gap-filled daily rating series per group over the full date range, with a moving average."""
    daily_totals = (
        reviews_with_groups(products, reviews, "review_date", "rating")
        .groupBy("group_name", "review_date")
        .agg(*named(**RATING_TOTALS))
    )
    daily_totals = save(
        daily_totals,
        first="unix_date(min(review_date))",
        last="unix_date(max(review_date))",
    )
    first_day = daily_totals.totals["first"] or 0
    last_day = daily_totals.totals["last"] or 0
    date_spine = (
        daily_totals.rows.select("group_name")
        .distinct()
        .selectExpr(
            "group_name",
            f"explode(sequence(date_from_unix_date({first_day}), date_from_unix_date({last_day}))) AS review_date",
            "0L AS review_count",
            "0L AS rating_sum",
        )
    )
    gap_filled_totals = (
        daily_totals.rows.unionByName(date_spine)
        .repartition("group_name")
        .groupBy("group_name", "review_date")
        .agg(*named(review_count="sum(review_count)", rating_sum="sum(rating_sum)"))
    )
    window = f"(PARTITION BY group_name ORDER BY review_date ROWS {window_days - 1} PRECEDING)"
    return gap_filled_totals.selectExpr(
        "group_name",
        "review_date",
        "review_count",
        "try_divide(rating_sum, review_count) AS avg_rating",
        f"try_divide(sum(rating_sum) OVER {window}, sum(review_count) OVER {window}) AS moving_avg_rating",
    )


def group_year_totals(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review activity by group and year, with subtotals and a grand total.

    A cube with two exact distinct counts would shuffle twelve copies of every review. To avoid
    that, reviews are pre-aggregated to a few group-year pairs per product and per customer.
    """
    group_keys = ["level", "group_name", "review_year"]

    def build_cube_keys(group: str, year: str) -> str:
        levels = [
            ("'group_year'", group, year),
            ("'group'", group, "NULL"),
            ("'year'", "NULL", year),
        ]
        structs = (
            f"named_struct('level', {level}, 'group_name', {group_expr}, 'review_year', {year_expr})"
            for level, group_expr, year_expr in [*levels, ("'all'", "NULL", "NULL")]
        )
        return f"array({listed(structs)})"

    review_stats = (
        reviews.groupBy("asin", *named(year="year(review_date)"))
        .agg(
            *named(
                **RATING_TOTALS, helpful_positive_count=f"count_if({HELPFUL_POSITIVE})"
            )
        )
        .join(products.select("asin", "group_name"), "asin")
        .selectExpr(
            "* EXCEPT (group_name)", f"inline({build_cube_keys('group_name', 'year')})"
        )
        .groupBy(*group_keys)
        .agg(
            *named(
                review_count="sum(review_count)",
                product_count="count(DISTINCT asin)",
                avg_rating="sum(rating_sum) / sum(review_count)",
                helpful_positive_count="sum(helpful_positive_count)",
            )
        )
    )
    reviewer_counts = (
        reviews_with_groups(products, reviews, "review_date", "customer_id")
        .groupBy("customer_id")
        .agg(
            *named(active="collect_set(struct(group_name, year(review_date) AS year))")
        )
        .selectExpr(
            f"inline(array_distinct(flatten(transform(active, a -> {build_cube_keys('a.group_name', 'a.year')}))))"
        )
        .groupBy(*group_keys)
        .agg(*named(reviewer_count="count(*)"))
    )
    metrics = [
        "review_count",
        "reviewer_count",
        "product_count",
        "avg_rating",
        "helpful_positive_count",
    ]
    return (
        union_all([review_stats, reviewer_counts])
        .groupBy(*group_keys)
        .agg(*named(**{name: f"max({name})" for name in metrics}))
    )


def detect_review_bursts(
    reviews: DataFrame, min_reviews: int = 5, prior_days: int = 30
) -> DataFrame:
    """Find days when an ASIN's review count reaches ``min_reviews`` and exceeds its preceding ``prior_days`` total.

    Distinct reviewers are counted in a second pass, only for the few burst days.
    """
    day_keys = ["asin", "review_date"]
    lookback = f"(PARTITION BY asin ORDER BY unix_date(review_date) RANGE BETWEEN {prior_days} PRECEDING AND 1 PRECEDING)"
    bursts = materialize(
        reviews.groupBy(*day_keys)
        .agg(*named(**RATING_TOTALS))
        .selectExpr(
            "*",
            f"coalesce(sum(review_count) OVER {lookback}, 0) AS prior_count",
            f"sum(rating_sum) OVER {lookback} AS prior_sum",
        )
        .filter(f"review_count >= {min_reviews} AND review_count > prior_count")
    )
    return (
        salted_join(
            reviews.select(*day_keys, "customer_id", "review_no"), bursts, day_keys
        )
        .groupBy(*bursts.columns)
        .agg(*named(reviewer_count="count(DISTINCT customer_id)"))
        .selectExpr(
            *day_keys,
            "review_count",
            "reviewer_count",
            "rating_sum / review_count AS avg_rating",
            "prior_count",
            "try_divide(prior_sum, prior_count) AS prior_avg_rating",
        )
    )
