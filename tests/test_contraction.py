"""Connected components tests for the graph shapes that are slowest to contract."""

import pytest

from shelfmark.operators.contraction import component_labels
from shelfmark.sources.scratch import get_input_paths


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_star_graphs_contract_in_one_level(request, session):
    star_edges = (
        request.getfixturevalue(session)
        .range(5, 500)
        .selectExpr("id % 5 AS low", "id AS high")
    )
    labels = component_labels(star_edges)
    rows = labels.collect()
    assert sorted(row.node for row in rows) == list(range(500))
    assert (
        all(row.label % 5 == row.node % 5 for row in rows)
        and len({row.label for row in rows}) == 5
    )
    assert len(get_input_paths(labels)) == 1
