"""Top-k aggregation over a two-hop join, without enumerating every route.

Several jobs rank the targets that a source reaches through an intermediate node (``middle``): a category's
customers through its products, or a customer's recommendations through the products they reviewed. A node's
route count is its sources times its targets, so *high fan-out* on both sides would make the join
quadratic. Routes through such nodes, or hubs, are therefore aggregated separately, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfmark.functions.columns import named, union_all
from shelfmark.operators.overlap import group_equal_sets
from shelfmark.operators.ranking import number_rows
from shelfmark.operators.skew import (
    explode_range,
    detect_hot_keys,
    many_to_many_join,
    join_rows_per_task,
    rows_per_task,
    salted_join,
)
from shelfmark.sources.scratch import materialize

# Routes are enumerated as long as that multiplies an intermediate node's rows by at most this factor.
MAX_FAN_OUT = 100


def aggregate_top_routes(
    in_edges: DataFrame,
    out_edges: DataFrame,
    order: str,
    k: int,
    spare: DataFrame | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Compute exact totals per ``source`` and ``target``, covering at least the top ``k`` targets of each source.

    ``in_edges`` has distinct ``(source, middle)`` rows. ``out_edges`` has one row per ``(middle, target)``,
    and its other columns are the measures to sum. ``order`` ranks a source's targets and must be
    monotonic: more routes must never lower a target's rank. A caller that will exclude targets passes
    the number excluded per source as ``(source, spare)`` rows, and gets that many extra targets.

    Set ``sparse`` if few routes share both endpoints. Map-side aggregation then saves nothing,
    so routes are partitioned by source instead and can be ranked without another shuffle.
    """
    in_edges, out_edges = materialize(in_edges), materialize(out_edges)
    hubs = materialize(_find_high_fan_out_nodes(in_edges, out_edges))
    if hubs.isEmpty():
        return _aggregate_routes(in_edges, out_edges, by_source=sparse)

    non_hub_edges = (
        materialize(salted_join(edges, hubs, "middle", "left_anti"))
        for edges in (in_edges, out_edges)
    )
    non_hub_totals = materialize(_aggregate_routes(*non_hub_edges))
    ranking_ids, rankings = _build_shared_rankings(
        materialize(salted_join(in_edges, hubs, "middle", "left_semi")),
        out_edges,
        order,
    )

    # Look up hub totals for targets with non-hub routes. Other targets can only qualify from the top of the ranking.
    lookup_keys = materialize(
        salted_join(non_hub_totals.select("source", "target"), ranking_ids, "source")
    )
    matched = salted_join(lookup_keys, rankings, ["chart", "target"])
    if spare is None:
        limits = ranking_ids.selectExpr("*", f"{k}L AS depth")
    else:
        limits = ranking_ids.join(spare, "source").selectExpr(
            "source", "chart", f"spare + {k} AS depth"
        )
    top_ranked = salted_join(
        explode_range(limits, "depth", "place"), rankings, ["chart", "place"]
    )

    measures = _get_measure_columns(out_edges)
    hub_totals = matched.unionByName(top_ranked.drop("depth")).withColumnsRenamed(
        {m: f"wide_{m}" for m in measures}
    )
    aggregates = {
        measure: f"coalesce(max({measure}), 0) + coalesce(max(wide_{measure}), 0)"
        for measure in measures
    }
    return (
        union_all([non_hub_totals, hub_totals])
        .groupBy("source", "target")
        .agg(*named(**aggregates))
    )


def _get_measure_columns(out_edges: DataFrame) -> list[str]:
    return [
        column for column in out_edges.columns if column not in ("middle", "target")
    ]


def _aggregate_routes(
    in_edges: DataFrame, out_edges: DataFrame, by_source: bool = False
) -> DataFrame:
    routes = many_to_many_join(
        in_edges, out_edges, "middle", rows_per_task(in_edges.sparkSession)
    )
    sums = named(
        **{measure: f"sum({measure})" for measure in _get_measure_columns(out_edges)}
    )
    if not by_source:
        return routes.groupBy("source", "target").agg(*sums)
    hot = detect_hot_keys(in_edges, "source")
    return hot.grouped(routes, ["source"], "target").agg(*sums).drop(hot.column)


def _find_high_fan_out_nodes(in_edges: DataFrame, out_edges: DataFrame) -> DataFrame:
    spark = in_edges.sparkSession
    high_degree_sql = f"count > {min(MAX_FAN_OUT, join_rows_per_task(spark))}"
    in_degrees = (
        in_edges.groupBy("middle")
        .count()
        .filter(high_degree_sql)
        .toDF("middle", "sources")
    )
    out_degrees = (
        out_edges.groupBy("middle")
        .count()
        .filter(high_degree_sql)
        .toDF("middle", "targets")
    )
    return in_degrees.join(out_degrees, "middle").filter(
        f"double(sources) * targets > {rows_per_task(spark)}"
    )


def _build_shared_rankings(
    hub_in_edges: DataFrame, out_edges: DataFrame, order: str
) -> tuple[DataFrame, DataFrame]:
    """Return each source's ranking ID (``chart``), and each ranking's targets with their totals and ``place``.

    Sources with the same set of hubs share one ranking, identified by the smallest of their IDs.
    """
    source_groups = group_equal_sets(
        hub_in_edges.selectExpr("source AS set_id", "middle AS member")
    )
    ranking_ids = materialize(
        source_groups.selectExpr("set_id AS source", "first_id AS chart")
    )
    representatives = ranking_ids.filter("source = chart")
    totals = _aggregate_routes(
        materialize(salted_join(hub_in_edges, representatives, "source", "left_semi")),
        out_edges,
    )
    rankings = number_rows(totals, ["source"], order, "place").withColumnRenamed(
        "source", "chart"
    )
    return ranking_ids, materialize(rankings)
