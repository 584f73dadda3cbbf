"""Check that the Bloom filter has no false negatives at any load, and few false positives within capacity."""

import pytest

from shelfmark.llm.bloom import MAX_WORDS, might_contain


@pytest.mark.parametrize(
    ("max_words", "most_others"), [(MAX_WORDS, 200), (200, 3_000), (1, 18_000)]
)
def test_no_false_negatives_and_bounded_false_positives(spark, max_words, most_others):
    df = spark.range(20_000).selectExpr("id", "nullif(id, 0) AS key")
    matched_ids = {
        row.id
        for row in df.filter(
            might_contain(df.filter("id < 2000"), "key", max_words)
        ).collect()
    }
    assert matched_ids >= set(range(2_000))
    assert len(matched_ids) <= 2_000 + most_others


def test_empty_filter_matches_nothing(spark):
    assert spark.range(100).filter(might_contain(spark.range(0), "id")).isEmpty()
