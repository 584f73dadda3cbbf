"""Breadth-first search (BFS) with chain contraction.

Most searches finish within ``STEPS_PER_STRETCH`` plain supersteps. Only the graph left after that is contracted.

A value sent over an edge (u, v) must have come from a predecessor of u other than v. If there is
exactly one such predecessor, the edge just extends a chain. Tracing the chain back leads to the
edge's *head*, the nearest node without such a unique predecessor, and pointer jumping finds all
heads in a logarithmic number of iterations. The search then runs only between heads, so a chain
or a tree takes one superstep regardless of its depth.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfmark.functions.columns import named
from shelfmark.operators.skew import detect_hot_keys, repeated_join, salted_join
from shelfmark.sources.scratch import (
    SavedTable,
    materialize,
    read_saved_tables,
    save,
    tidy,
)

# Edges into visited nodes are pruned after this many supersteps.
STEPS_PER_STRETCH = 16

_MESSAGE_COLUMNS = ("node", "sender", "value", "wave + length AS wave")


@tidy
def spread_in_waves(seeds: DataFrame, edges: DataFrame, choose: str) -> DataFrame:
    """Run a multi-source BFS from the ``(node, value)`` seeds over ``(sender, node)`` edges, with no depth limit.

    Returns every reachable non-seed ``node`` with its ``wave`` (the BFS level, starting at 1), its
    ``sender`` (the smallest sender at that level) and its ``value`` (the SQL aggregate ``choose``
    over those senders' values). Given a single value, ``choose`` must return it unchanged.
    """
    pruned_edges = salted_join(
        edges.filter("sender <> node"), seeds.select("node"), "node", "left_anti"
    ).distinct()
    graph = save(pruned_edges, count="count(*)")

    def skew_join(
        skewed: DataFrame, other: DataFrame, key: str | list[str], how: str = "inner"
    ) -> DataFrame:
        join_keys = [key] if isinstance(key, str) else key
        return salted_join(
            skewed,
            other,
            join_keys,
            how,
            detect_hot_keys(skewed, *join_keys, at_most=graph.totals["count"]),
        )

    initial_step = _checkpoint_superstep(
        seeds.selectExpr(
            "node", "node AS sender", "value", "0 AS wave", "true AS settled"
        )
    )
    last_step, visited = _run_supersteps(
        initial_step,
        graph.rows.selectExpr("*", "sender AS head", "1 AS length"),
        choose,
    )
    visited = visited.select("node", "wave", "sender", "value")
    if last_step.totals["next_wave"] is None:
        return visited
    remaining_edges = materialize(
        skew_join(graph.rows, visited.select("node"), "node", "left_anti")
    )
    return visited.unionByName(
        _search_contracted_graph(
            last_step.rows,
            _contract_chains(remaining_edges, skew_join),
            choose,
            skew_join,
        )
    )


def _search_contracted_graph(
    frontier: DataFrame,
    routes: DataFrame,
    choose: str,
    skew_join: Callable[..., DataFrame],
) -> DataFrame:
    """Run the search between chain heads, then resolve all other nodes in a single pass."""
    head_routes = materialize(
        skew_join(
            routes, routes.selectExpr("head AS node").distinct(), "node", "left_semi"
        )
    )
    heads = frontier.selectExpr("node AS head", "value", "wave")
    offers = _checkpoint_superstep(
        skew_join(head_routes, heads, "head").selectExpr(
            *_MESSAGE_COLUMNS, "false AS settled"
        )
    )
    while offers.totals["next_wave"] is not None:
        offers, visited = _run_supersteps(offers, head_routes, choose)
        heads = heads.union(visited.select("node", "value", "wave"))
        if offers.totals["next_wave"] is not None:
            head_routes = materialize(
                skew_join(head_routes, visited.select("node"), "node", "left_anti")
            )
            pending = skew_join(
                offers.rows, visited.select("node"), "node", "left_anti"
            )
            offers = _checkpoint_superstep(
                pending.unionByName(offers.rows.filter("settled"))
            )

    grouped_messages = (
        skew_join(routes, heads, "head")
        .selectExpr(*_MESSAGE_COLUMNS)
        .groupBy("node", "wave")
    )
    aggregated = grouped_messages.agg(*named(sender="min(sender)", value=choose))
    earliest = aggregated.groupBy("node").agg(
        *named(first="min(struct(wave, sender, value))")
    )
    return earliest.selectExpr("node", "first.*")


def _contract_chains(
    edges: DataFrame, skew_join: Callable[..., DataFrame]
) -> DataFrame:
    """Add each edge's chain ``head`` and the path ``length`` from it. Edges in a cycle with no head are dropped."""
    sender_stats = edges.groupBy("node").agg(
        *named(one="min(sender)", other="max(sender)", count="count(*)")
    )
    predecessor = """CASE WHEN count = 1 THEN nullif(one, node)
                          WHEN count = 2 AND node IN (one, other) THEN if(node = one, other, one) END"""
    edges_with_stats = skew_join(
        edges, sender_stats.withColumnRenamed("node", "sender"), "sender", "left"
    )
    routes = edges_with_stats.selectExpr(
        "sender", "node", "sender AS head", "1 AS length", f"{predecessor} AS before"
    )

    checkpoint = save(routes, open="count(before)")
    previous_open_count = None
    while checkpoint.totals["open"] not in (0, previous_open_count):
        upstream = checkpoint.rows.selectExpr(
            "sender AS before",
            "node AS head",
            "struct(head, length, before) AS earlier",
        )
        extended = skew_join(
            checkpoint.rows.filter("before IS NOT NULL"), upstream, ["before", "head"]
        ).selectExpr(
            "sender",
            "node",
            "earlier.head",
            "length + earlier.length AS length",
            "earlier.before",
        )
        previous = checkpoint
        previous_open_count = checkpoint.totals["open"]
        checkpoint = save(
            checkpoint.rows.filter("before IS NULL").unionByName(extended),
            open="count(before)",
        )
        previous.discard()
    return checkpoint.rows.filter("before IS NULL").drop("before")


def _run_supersteps(
    offers: SavedTable, routes: DataFrame, choose: str
) -> tuple[SavedTable, DataFrame]:
    """Process one BFS level of heads per superstep; return the last checkpoint and all settled heads.

    Each checkpoint holds the heads ``settled`` in that superstep and the messages pending for later levels.
    """
    checkpoints: list[SavedTable] = []
    with repeated_join(routes, "head") as join_routes:
        while (
            len(checkpoints) < STEPS_PER_STRETCH
            and (wave := offers.totals["next_wave"]) is not None
        ):
            frontier = offers.rows.filter("settled").selectExpr(
                "node AS head", "value", "wave"
            )
            pending = offers.rows.filter("NOT settled").drop("settled")
            # Aggregate this level's messages per node. Keep those for later levels separate, as more may arrive.
            aggregated = (
                pending.unionByName(
                    join_routes(frontier, "inner").selectExpr(*_MESSAGE_COLUMNS)
                )
                .groupBy(
                    "node", "wave", *named(apart=f"if(wave = {wave}, NULL, sender)")
                )
                .agg(
                    *named(sender="min(sender)", value=choose, settled=f"wave = {wave}")
                )
                .drop("apart")
            )
            if checkpoints:
                aggregated = aggregated.join(
                    read_saved_tables(checkpoints).filter("settled"),
                    "node",
                    "left_anti",
                )
            offers = _checkpoint_superstep(aggregated)
            checkpoints.append(offers)
    return offers, materialize(
        read_saved_tables(checkpoints or [offers]).filter("settled")
    )


def _checkpoint_superstep(rows: DataFrame) -> SavedTable:
    return save(rows, next_wave="min(if(settled, wave + 1, wave))")
