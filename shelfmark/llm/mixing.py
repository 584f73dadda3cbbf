"""Mix sources according to target weights, filling each source's token budget with whole documents.

Each source is first repeated in full as many times as its target allows. To fill the remainder, documents
are counted by exact length, a subset sum over that histogram sets a quota per length, and seeded sampling
selects the documents. The solver reads one row per length rather than per document: a source of ``n``
tokens has at most ``sqrt(2 * n)`` distinct lengths. The result is one sampling cutoff per source and
length, so the texts are not shuffled as long as that table is small enough to broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import named
from shelfmark.llm.draws import sample_by_quota
from shelfmark.llm.knapsack import fit_budget
from shelfmark.llm.tasks import with_row_struct
from shelfmark.operators.ranking import number_rows
from shelfmark.sources.scratch import materialize, tidy


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: tuple[float, ...]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = materialize(documents.select("source").distinct())
    ranked = number_rows(sources, [], "source NULLS LAST", "place")
    weight = F.get(
        F.lit([float(value) for value in weight_cycle]),
        ((ranked.place - 1) % len(weight_cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


@tidy
def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_repeats: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``size``, ``source_size``, ``target`` and ``copies`` count.

    The budget is ``budget_share`` times the total document size, split across sources by ``weights`` (rows
    of ``source`` and ``weight``). Each target is capped at ``max_repeats`` times its source's size, and the
    excess is redistributed to the other sources by weight. ``size`` defaults to the word count of ``text``.

    A null source is treated like any other. Sources without a positive weight get no budget, and multiple
    weights for a source are summed. Null and empty texts have size 0 and are included only in full passes
    over their source. Documents of equal length are sampled by a hash of ``doc_id``. Duplicate rows and
    rows with null ids count as separate documents, and ties on id are broken by a hash of the whole row.
    Empty input produces empty output, and the result does not depend on partitioning.
    """
    if budget_share < 0 or max_repeats < 1:
        raise ValueError(
            "the budget cannot be negative, and a document must be allowed once"
        )
    size = (
        word_count(documents.text)
        if size is None
        else F.greatest(size.cast("bigint"), F.lit(0))
    )
    # Wrap the source in a struct to make the join key null-safe.
    rows = with_row_struct(
        documents,
        origin=F.struct(documents.source),
        size=size,
        draw=F.xxhash64(F.lit(f"mix {seed}"), documents.doc_id),
    )
    draw_counts = materialize(rows.groupBy("origin", "size", "draw").count())
    length_counts = materialize(
        draw_counts.groupBy("origin", "size").agg(*named(count="sum(count)"))
    )
    source_sizes = length_counts.groupBy("origin").agg(
        *named(source_size="sum(size * count)")
    )
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        *named(weight="double(sum(weight))")
    )
    sources = source_sizes.join(source_weights, "origin", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )
    targets = _compute_capped_targets(materialize(sources), budget_share, max_repeats)

    quotas = materialize(_add_quotas(length_counts.join(targets, "origin"), seed))
    return sample_by_quota(rows, ["origin", "size"], draw_counts, quotas).selectExpr(
        "row", "size", "source_size", "target", "int(passes) + int(chosen) AS copies"
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand a ``plan_mix`` result into ``copies`` rows per document, with the original schema."""
    return plan.select(F.inline(F.array_repeat("row", plan.copies)))


def _compute_capped_targets(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Allocate by water-filling: raise tokens per unit weight until the budget is used or every source is capped."""
    cap = sources.source_size * max_repeats
    tokens_per_weight, prev_uncapped_count = 0.0, None
    while True:
        is_uncapped = (sources.weight > 0) & (sources.weight * tokens_per_weight < cap)
        total_size, capped_size, uncapped_weight, uncapped_count = sources.agg(
            F.sum("source_size"),
            F.sum(F.when((sources.weight > 0) & ~is_uncapped, cap).otherwise(0)),
            # Sum as decimals so the result does not depend on row order.
            F.sum(F.when(is_uncapped, sources.weight.cast("decimal(38, 18)"))),
            F.count_if(is_uncapped),
        ).first()
        if not uncapped_weight or uncapped_count == prev_uncapped_count:
            return sources.select(
                "origin",
                "source_size",
                F.least(sources.weight * tokens_per_weight, cap).alias("target"),
            )
        tokens_per_weight = max(
            tokens_per_weight,
            (total_size * budget_share - capped_size) / float(uncapped_weight),
        )
        prev_uncapped_count = uncapped_count


def _add_quotas(length_counts: DataFrame, seed: int) -> DataFrame:
    """Add ``passes`` (full passes over the source) and ``quota`` (additional documents to sample per length)."""

    def compute_source_quotas(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        sizes = table["size"].to_numpy()
        counts = table["count"].to_numpy()
        passes, remainder = divmod(
            round(table["target"][0].as_py()), table["source_size"][0].as_py() or 1
        )
        quota = np.zeros_like(counts)
        quota[sizes > 0] = fit_budget(
            sizes[sizes > 0], counts[sizes > 0], remainder, np.random.default_rng(seed)
        )
        return table.append_column(
            "passes", pa.repeat(passes, len(table))
        ).append_column("quota", pa.array(quota))

    with_quota = length_counts.selectExpr(
        "*", "bigint(NULL) AS passes", "bigint(NULL) AS quota"
    )
    return (
        length_counts.groupBy("origin")
        .applyInArrow(compute_source_quotas, with_quota.schema)
        .drop("count")
    )
