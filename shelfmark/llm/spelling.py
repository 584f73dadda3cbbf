"""Group spelling variants using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

A word is encoded as a binary vector in which each dimension means "has at least k of this letter". One edit
changes at most two dimensions. The dimensions are *partitioned* by letter, and a word is projected once for
each pair of omitted partitions, which *enumerates* where the changes can occur: two words at edit
distance 1 are guaranteed to share at least one of these signatures.

Anagrams have identical vectors. However, an edit also leaves one half of a word unchanged, so the join keys
combine each signature with each half. Candidate pairs are then verified by edit distance.
Everything runs in native Spark operators, and hot signatures are joined in bounded-size blocks.
"""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import named
from shelfmark.operators.skew import many_to_many_join, join_rows_per_task, salted_join
from shelfmark.sources.scratch import materialize, save, tidy

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
MIN_RATIO = 10
PARTS = 4

# Spark's levenshtein takes quadratic time, so long words are compared by the suffix after their first difference.
_FIRST_DIFFERENCE = "array_position(zip_with(split(one.word, ''), split(other.word, ''), (a, b) -> a <=> b), false)"
_ONE_EDIT_APART = f"""if(
    octet_length(other.word) < 100,
    levenshtein(one.word, other.word, 1) = 1,
    endswith(one.word, substr(other.word, int({_FIRST_DIFFERENCE}) + 1))
)"""


def tokenize_documents(
    documents: DataFrame,
    *keep_columns: str,
    min_length: int = 1,
    letters: str = LETTERS,
) -> DataFrame:
    """Explode each full ``text`` into one row per ``word``, retaining ``keep_columns`` and lowercasing A to Z.

    A word is a maximal run of at least ``min_length`` ``letters``. Null and empty texts produce no rows.
    """
    matches = F.regexp_extract_all(
        documents.text, F.lit(f"[{letters}]{{{min_length},}}"), 0
    )
    tokens = documents.select(*keep_columns, F.explode(matches).alias("word"))
    word = F.col("word")
    is_ascii = F.length(word) == F.octet_length(word)
    return tokens.withColumn(
        "word",
        F.when(is_ascii, F.lower(word)).otherwise(
            F.translate(word, ascii_uppercase, ascii_lowercase)
        ),
    )


@tidy
def group_spellings(
    words: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: int = MIN_RATIO,
    parts: int = PARTS,
) -> DataFrame:
    """Map each distinct ``word`` to its canonical spelling.

    Only words with at least ``min_length`` code points and a row count ``n`` of at least ``min_count`` are
    included. ``n_near`` counts the included words that differ from a word by one inserted, deleted or
    replaced code point. The most frequent of those is its ``form`` if its count ``form_n`` is at least
    ``min_ratio`` times ``n``; otherwise both are null. Ties go to the smallest in code-point order.
    ``root`` is the end of the chain of forms. Increasing ``parts`` gives more signatures and fewer false
    positive candidates, without changing the result.

    Null words are ignored, duplicate rows count as occurrences, and long words are not truncated.
    Other columns are not read. Empty input produces empty output.
    """
    if min_ratio < 2 or parts < 3:
        raise ValueError(
            "a form must be at least twice as frequent, and a signature must keep a part"
        )
    counts = (
        words.select("word")
        .filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(*named(n="count(*)"))
    )
    vocabulary = save(counts.filter(f"n >= {min_count}"), most="coalesce(max(n), 0)")

    both_directions = "stack(2, one.word, other, other.word, one) AS (word, near)"
    neighbour_aggs = named(
        n_near="count(*)", best="min_by(near, struct(-near.n, near.word))"
    )
    neighbours = (
        find_one_edit_pairs(vocabulary.rows, parts)
        .selectExpr(both_directions)
        .groupBy("word")
        .agg(*neighbour_aggs)
    )
    spellings = materialize(
        vocabulary.rows.join(neighbours, "word", "left")
        .selectExpr("*", f"if(best.n DIV {min_ratio} >= n, best, NULL) AS chosen")
        .selectExpr(
            "word",
            "chosen.word AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            "chosen.n AS form_n",
        )
    )

    # Each hop multiplies the count by at least min_ratio, bounding the chain length. Each self-join doubles the hops.
    roots = spellings.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    hops = 1
    while min_ratio ** (hops + 1) * max(min_count, 1) <= vocabulary.totals["most"]:
        joined = salted_join(roots, roots.toDF("root", "further"), "root", "left")
        roots = materialize(
            joined.selectExpr("word", "coalesce(further, root) AS root")
        )
        hops = 2 * hops
    with_roots = spellings.join(roots, "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(vocabulary: DataFrame, parts: int = PARTS) -> DataFrame:
    """Return all row pairs at edit distance 1 as the structs ``one`` and ``other``. ``word`` must be unique."""
    # With unary counts, a vector is equivalent to the sorted letters, and a projection to those in retained partitions.
    sorted_letters = "array_join(sort_array(split(word, '')), '') AS letters"
    words = vocabulary.selectExpr("word", "struct(*) AS entry", sorted_letters)
    partitions = _partition_letters(vocabulary, parts)
    omitted_pairs = list(combinations(range(parts), 2))
    projections = [
        F.xxhash64(
            F.lit([i, j]), F.translate("letters", partitions[i] + partitions[j], "")
        )
        for i, j in omitted_pairs
    ]
    halves = F.array(
        *_hash_prefix_and_suffix(words.word, F.length("word")),
        *_hash_prefix_and_suffix(words.word, F.length("word") - 1),
    )
    hashed = materialize(
        words.select(
            "entry", F.array(*projections).alias("projections"), halves.alias("halves")
        )
    )

    # An insertion changes a single dimension, so to match shorter words each partition need only be omitted once.
    covering_indices = [
        omitted_pairs.index((min(part, parts - 2), min(part + 1, parts - 1)))
        for part in range(0, parts, 2)
    ]
    signatures = (
        hashed.selectExpr(
            "entry", "projections", "posexplode(halves) AS (half_no, half)"
        )
        .selectExpr(
            "entry",
            "half_no >= 2 AS longer",
            "half",
            "posexplode(projections) AS (choice, projection)",
        )
        .filter(~F.col("longer") | F.col("choice").isin(covering_indices))
        .selectExpr("xxhash64(half, projection)", "int(longer)", "entry")
    )
    left = signatures.toDF("signature", "longer", "one")
    right = signatures.toDF("signature", "other_longer", "other")
    return (
        many_to_many_join(
            left, right, "signature", join_rows_per_task(vocabulary.sparkSession)
        )
        .filter(
            "if(longer = other_longer, longer = 0 AND one.word < other.word, longer < other_longer)"
        )
        .filter(_ONE_EDIT_APART)
        .select("one", "other")
        .distinct()
    )


def _hash_prefix_and_suffix(word: Column, length: Column) -> list[Column]:
    """Hash a prefix and a suffix of the word that total ``length`` code points."""
    prefix_length = F.shiftright(length, 1)
    halves = (F.left(word, prefix_length), F.right(word, length - prefix_length))
    return [F.xxhash64(length, F.lit(side), half) for side, half in enumerate(halves)]


def _partition_letters(vocabulary: DataFrame, parts: int) -> list[str]:
    """Split the letters in use into partitions of similar total frequency. Unicode bounds the rows collected."""
    letter_counts = (
        vocabulary.selectExpr("explode(split(word, '')) AS letter")
        .groupBy("letter")
        .count()
        .collect()
    )
    partitions = [(0, "")] * parts
    for letter, count in sorted(letter_counts, key=lambda row: (-row[1], row[0])):
        (total, letters), *others = sorted(partitions)
        partitions = [(total + count, letters + letter), *others]
    return [letters for _, letters in partitions]
