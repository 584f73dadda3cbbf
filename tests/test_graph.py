"""Compare the iterative graph algorithms with pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, count, pairwise
from statistics import multimode

import pytest

from shelfmark.graph import structure, walks, waves
from shelfmark.model import FEATURED_ASIN, PRODUCTS, SIMILAR_PRODUCTS
from shelfmark.sources.store import empty_table
from tests.support import (
    assert_same_rows,
    create_df,
    parametrize_queries,
    with_scratch_folder,
)


def get_edges(result):
    return [(link.asin, link.similar_asin) for link in result.input(SIMILAR_PRODUCTS)]


def get_nodes(result):
    return {product.asin for product in result.input(PRODUCTS)} | {
        node for edge in get_edges(result) for node in edge
    }


def get_neighbours(result):
    neighbours = defaultdict(set)
    for source, target in get_edges(result):
        if source != target:
            neighbours[source].add(target)
            neighbours[target].add(source)
    return dict(neighbours)


def get_connected_components(result):
    neighbours = get_neighbours(result)
    components = {}
    for node in get_nodes(result):
        if node not in components:
            component, frontier = set(), {node}
            while frontier:
                component |= frontier
                frontier = {
                    neighbour
                    for member in frontier
                    for neighbour in neighbours.get(member, ())
                } - component
            components |= dict.fromkeys(component, (min(component), len(component)))
    return components


@parametrize_queries("similar_components")
def test_components(result):
    assert_same_rows(
        result.rows,
        [
            (node, *component)
            for node, component in get_connected_components(result).items()
        ],
    )


@parametrize_queries("similar_pagerank")
def test_pagerank(result):
    nodes = get_nodes(result)
    edges = [
        (source, target) for source, target in get_edges(result) if source != target
    ]
    out_degree = Counter(source for source, _ in edges)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        new_scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(nodes) for node in nodes
        }
        for source, target in edges:
            new_scores[target] += 0.85 * scores[source] / out_degree[source]
        scores = new_scores
    assert_same_rows(result.rows, scores.items())


@parametrize_queries("similar_hops")
def test_hops(result):
    edges, visited, frontier = (
        sorted(get_edges(result), reverse=True),
        {},
        {FEATURED_ASIN},
    )
    for hops in count(1):
        frontier = {
            source: (hops, target)
            for source, target in edges
            if target in frontier and source not in visited
        }
        frontier.pop(FEATURED_ASIN, None)
        if not frontier:
            break
        visited |= frontier
    assert_same_rows(
        result.rows, [(source, *route) for source, route in visited.items()]
    )


@parametrize_queries("infer_missing_groups")
def test_inferred_groups(result):
    neighbours = get_neighbours(result)
    groups = {product.asin: product.group_name for product in result.input(PRODUCTS)}
    expected = {asin: (None, None) for asin, group in groups.items() if group is None}
    for iteration in count(1):
        votes = {
            asin: Counter(
                groups[other]
                for other in neighbours.get(asin, ())
                if groups.get(other) is not None
            )
            for asin, group in groups.items()
            if group is None
        }
        updates = {
            asin: min(tally, key=lambda name: (-tally[name], name))
            for asin, tally in votes.items()
            if tally
        }
        if not updates:
            break
        groups |= updates
        expected |= {asin: (group, iteration) for asin, group in updates.items()}
    assert_same_rows(
        result.rows, [(asin, *inferred) for asin, inferred in expected.items()]
    )


@parametrize_queries("similar_communities")
def test_communities_partition_connected_components(result):
    neighbours = get_neighbours(result)
    components = get_connected_components(result)
    members = defaultdict(list)
    for row in result.rows:
        members[row.community].append(row.asin)
    assert_same_rows(
        [row[:2] for row in result.rows],
        [(node, len(adjacent)) for node, adjacent in neighbours.items()],
    )
    for row in result.rows:
        assert (row.community, row.community_size) == (
            min(members[row.community]),
            len(members[row.community]),
        )
        assert components[row.asin] == components[row.community]


@parametrize_queries("similar_communities", on=["sample"])
def test_communities_have_high_modularity(result):
    neighbours = get_neighbours(result)
    community = {row.asin: row.community for row in result.rows}
    volumes = Counter()
    for row in result.rows:
        volumes[row.community] += row.degree
    internal_degree = sum(
        community[u] == community[v]
        for u, adjacent in neighbours.items()
        for v in adjacent
    )
    total_degree = volumes.total()
    assert (
        internal_degree / total_degree
        - sum((volume / total_degree) ** 2 for volume in volumes.values())
        > 0.75
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_loosely_connected_cliques_form_separate_communities(session, request):
    cliques = [[f"{letter}{number}" for number in range(6)] for letter in "ABCD"]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [(left[0], right[1]) for left, right in pairwise(cliques)]
    communities = structure.similar_communities(
        create_df(request.getfixturevalue(session), SIMILAR_PRODUCTS, edges)
    )
    expected = [(node, clique[0]) for clique in cliques for node in clique]
    assert_same_rows(communities.select("asin", "community").collect(), expected)


def test_long_chain_converges_in_few_iterations(spark):
    chain = [f"{number:04d}" for number in range(600)]
    edges = create_df(spark, SIMILAR_PRODUCTS, pairwise(chain))
    components = structure.similar_components(empty_table(spark, PRODUCTS), edges)
    assert_same_rows(components.collect(), [(node, "0000", 600) for node in chain])

    products = create_df(
        spark,
        PRODUCTS,
        [(node, None, None, 600 - index, None) for index, node in enumerate(chain)],
    )
    chain_ends = walks.best_seller_chain(products, edges).select(
        "asin", "final_asin", "step_count"
    )
    assert_same_rows(
        chain_ends.collect(),
        [(node, "0599", 599 - index) for index, node in enumerate(chain)],
    )


def test_bfs_traverses_long_chain_with_few_writes(spark, tmp_path, written_plans):
    session = with_scratch_folder(spark, tmp_path)
    chain = [f"{number:04d}" for number in range(600)]
    edges = create_df(session, SIMILAR_PRODUCTS, pairwise(chain))
    expected = [
        (node, 599 - index, next_node)
        for index, (node, next_node) in enumerate(pairwise(chain))
    ]
    assert_same_rows(walks.similar_hops(edges, "0599").collect(), expected)
    assert len(written_plans.pop(str(tmp_path))) < waves.STEPS_PER_STRETCH + 20

    groups = {"0000": "Toy", "0598": "Book"}
    products = create_df(
        session,
        PRODUCTS,
        [(node, None, None, None, groups.get(node)) for node in chain],
    )
    expected = [
        (chain[n], "Toy" if n < 299 else "Book", min(n, abs(598 - n)))
        for n in range(600)
        if n not in (0, 598)
    ]
    assert_same_rows(walks.infer_missing_groups(products, edges).collect(), expected)
    assert len(written_plans.pop(str(tmp_path))) < waves.STEPS_PER_STRETCH + 20


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_bfs_matches_reference_on_chains_cycles_and_branches(
    session, request, monkeypatch
):
    spark = request.getfixturevalue(session)
    monkeypatch.setattr(waves, "STEPS_PER_STRETCH", 3)
    rng = random.Random(5)
    edges = {
        *pairwise(range(100)),
        *pairwise(range(70, 20, -1)),
        *pairwise([200, 201, 202, 200]),
        (202, 50),
        (7, 7),
    }
    edges |= {(rng.randrange(100), rng.randrange(110)) for _ in range(25)}
    visited = {0: (0, None, "b"), 60: (0, None, "a"), 64: (0, None, "c")}
    seeds = create_df(
        spark,
        "node int, value string",
        [(node, value) for node, (*_, value) in visited.items()],
    )
    for depth in range(1, 100):
        senders_by_node = defaultdict(list)
        for sender, node in edges:
            if sender in visited and node not in visited:
                senders_by_node[node].append(sender)
        for node, senders in senders_by_node.items():
            visited[node] = (
                depth,
                min(senders),
                min(multimode(visited[sender][2] for sender in senders)),
            )
    actual = waves.spread_in_waves(
        seeds, create_df(spark, "sender int, node int", edges), "mode(value, true)"
    )
    assert_same_rows(
        actual.collect(),
        [(node, *state) for node, state in visited.items() if state[0]],
    )
