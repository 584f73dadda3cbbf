"""Tests that products serialized as dump text load back unchanged, regardless of line ending or batch size."""

from collections import defaultdict
from itertools import batched

import pytest

from shelfmark.model import (
    CATEGORIES,
    CATEGORY_PATH_NODES,
    CATEGORY_PATHS,
    PRODUCTS,
    REVIEWS,
    SIMILAR_PRODUCTS,
)
from shelfmark.plans.load import load_dump
from shelfmark.sources.store import TableStore
from tests.brute_force import read_catalog_tables
from tests.small_dump import write_text
from tests.support import assert_same_rows, sample_data_dir, read_committed_rows


def group_by_first_column(rows):
    grouped = defaultdict(list)
    for key, *values in rows:
        grouped[key].append(values)
    return grouped


def render(catalog):
    """Return the dump lines for each non-placeholder product and the expected rows per table after loading them."""
    names = dict(catalog[CATEGORIES])
    child_tables = (SIMILAR_PRODUCTS, REVIEWS, CATEGORY_PATH_NODES)
    links, reviews, nodes = (
        group_by_first_column(catalog[table]) for table in child_tables
    )
    records, expected = [], defaultdict(list)
    expected[PRODUCTS] = [
        product for product in catalog[PRODUCTS] if product[1] is not None
    ]
    for asin, product_id, title, rank, group in expected[PRODUCTS]:
        details = {"title": title, "group": group, "salesrank": rank}
        lines = [f"Id:   {product_id}", f"ASIN: {asin}"]
        lines += [
            f"  {label}: {value}"
            for label, value in details.items()
            if value is not None
        ]

        targets = [target for (target,) in links[asin]]
        lines.append(f"  similar: {len(targets)}  {'  '.join(targets)}")
        expected[SIMILAR_PRODUCTS] += [(asin, target) for target in targets]

        paths = [
            [category_id for category_id, _ in path]
            for path in group_by_first_column(nodes[asin]).values()
        ]
        lines.append(f"  categories: {len(paths)}")
        for index, path in enumerate(paths):
            lines.append(
                "   "
                + "".join(
                    f"|{names.get(category_id) or ''}[{category_id}]"
                    for category_id in path
                )
            )
            expected[CATEGORY_PATHS].append((asin, index))
            expected[CATEGORY_PATH_NODES] += [
                (asin, index, node, depth) for depth, node in enumerate(path, 1)
            ]

        lines.append(
            f"  reviews: total: 0  downloaded: {len(reviews[asin])}  avg rating: 0"
        )
        for index, (day, customer, _, rating, votes, helpful) in enumerate(
            reviews[asin]
        ):
            lines.append(
                f"    {day}  customer: {customer}  rating: {rating}  votes: {votes:3}  helpful: {helpful:3}"
            )
            expected[REVIEWS].append(
                (asin, day, customer, index, rating, votes, helpful)
            )
        records.append(lines)

    placeholder_asins = {link[1] for link in expected[SIMILAR_PRODUCTS]} - {
        product[0] for product in expected[PRODUCTS]
    }
    expected[PRODUCTS] += [(asin, None, None, None, None) for asin in placeholder_asins]
    return records, expected


@pytest.mark.parametrize(("line_end", "batch_size"), [("\n", 10_000), ("\r\n", 900)])
def test_round_trip(spark, tmp_path, line_end, batch_size):
    records, expected = render(read_catalog_tables(sample_data_dir("sf0.01")))
    for batch_no, batch in enumerate(batched(records, batch_size)):
        text = line_end.join(line for record in batch for line in record)
        write_text(tmp_path / f"dump/batch_no={batch_no}/products.txt", text)

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300k")
    load_dump(str(tmp_path / "dump"), TableStore(session, tmp_path / "catalog"))
    for table, rows in expected.items():
        assert_same_rows(read_committed_rows(tmp_path / "catalog", table), rows)
