"""Mine collocations (phrases of strongly associated words) from the exact counts of ``phrase_counts``."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from shelfmark.functions.columns import named
from shelfmark.llm.phrase_counts import SHARDS, count_phrases
from shelfmark.operators.ranking import number_rows
from shelfmark.operators.skew import detect_hot_keys, salted_join
from shelfmark.sources.scratch import materialize, tidy

# The score of a phrase whose parts occur nowhere else.
MAX_SCORE = 1_000_000


@tidy
def mine_collocations(
    documents: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    absorbing_share: float = 0.5,
    shards: int = SHARDS,
) -> DataFrame:
    """Score each ``phrase`` of two to ``max_words`` words whose count ``a`` per ``lang`` is at least ``min_count``.

    Each split into a left and a right part, with counts ``l`` and ``r``, has a ``score`` of
    ``MAX_SCORE * a * a / (l * r)``, rounded down in exact arithmetic. The lowest-scoring split is used, with
    ties going to the earliest. ``n`` is the language's total word count. A phrase is dropped if it is contained
    in a longer one whose count is at least ``min_count`` and at least ``absorbing_share`` of the shorter one's.

    See ``count_phrases`` for tokenization and the handling of nulls, empty and long texts, duplicates and other columns.
    """
    counts = materialize(
        count_phrases(documents, max_words, min_count, shards).drop("first_scan")
    )
    stack_args = "true, substring_index(phrase, ' ', cut), false, substring_index(phrase, ' ', cut - words)"
    parts = (
        counts.selectExpr(
            "lang", "phrase", "count AS a", "size(split(phrase, ' ')) AS words"
        )
        .filter("words > 1")
        .selectExpr("*", "explode(sequence(1, words - 1)) AS cut")
        .selectExpr(
            "lang", "phrase", "a", "cut", f"stack(2, {stack_args}) AS (is_front, part)"
        )
    )
    # Both join sides come directly from a shuffle, so AQE can split partitions skewed by a very common part.
    parts = materialize(
        parts.join(counts.toDF("lang", "part", "count"), ["lang", "part"])
    )

    # A phrase is never more frequent than its subphrases, so checking each phrase's direct parts is enough.
    share = Fraction(str(absorbing_share))
    subsumed = parts.filter(
        f"contains(part, ' ') AND a * {share.denominator} >= count * {share.numerator}"
    )
    score_expr = f"({_cast_to_decimal('a')} * {_cast_to_decimal('a')} * {MAX_SCORE}) DIV ({_cast_to_decimal('l')} * {_cast_to_decimal('r')})"
    scored = materialize(
        parts.repartition("lang", "phrase")
        .groupBy("lang", "phrase", "a", "cut")
        .agg(*named(l="max(if(is_front, count, 0))", r="max(if(is_front, 0, count))"))
        .groupBy("lang", "phrase", "a")
        .agg(*named(weakest=f"min(struct({score_expr} AS score, cut, l, r))"))
        .join(
            subsumed.selectExpr("lang", "part AS phrase"),
            ["lang", "phrase"],
            "left_anti",
        )
    )
    word_totals = materialize(
        counts.filter("phrase = ''").selectExpr("lang", "count AS n").hint("rebalance")
    )
    with_totals = salted_join(scored, word_totals, "lang")
    return with_totals.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def best_collocations(collocations: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` per language with a 1-based ``rank``, ordered by score, then count, then phrase bytes."""
    hot_keys = detect_hot_keys(collocations, "lang", share=k)
    ranked = number_rows(
        collocations, ["lang"], "score DESC, a DESC, phrase", "rank", hot_keys
    )
    return ranked.filter(f"rank <= {k}").selectExpr(
        "lang", "rank", "* EXCEPT (lang, rank)"
    )


def _cast_to_decimal(column: str) -> str:
    return f"CAST({column} AS decimal(19))"
