"""Small test tables with edge-case rows and skewed keys.

All data is synthetic, and the malformed dump lines are intentional.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from itertools import count, pairwise

from shelfmark.model import (
    CATEGORIES,
    CATEGORY_PATH_NODES,
    CATEGORY_PATHS,
    DUMP_LINES,
    FEATURED_ASIN,
    PARTNER_REVIEWS,
    PRODUCT_GROUPS,
    PRODUCTS,
    REVIEWS,
    SIMILAR_PRODUCTS,
    STAGED_PATH_NODES,
    STAGED_PRODUCTS,
    STAGED_REVIEWS,
    STAGED_SIMILAR,
    Table,
)

INT_MAX = 2**31 - 1

# The last two sort one way by code point and the other way by UTF-16 code unit.
EDGE_CASE_ASINS = [
    "",
    "007",
    "7",
    "ab",
    "AB",
    "ab ",
    "o'; --",
    "a|b",
    "\uff5e",
    "\U0001f4d6" * 10,
]
ASINS = [FEATURED_ASIN, *EDGE_CASE_ASINS, *(f"P{i:03d}" for i in range(30))]
CHAIN = [f"CHAIN{i:02d}" for i in range(9)]
UNKNOWN_ASINS = ["GHOST1", "GHOST2"]
GROUPS = ["Book", "Book", "Book", "Book", "book", "Book ", "Música", "", None]
CUSTOMERS = ["", "guest ", "Guest", "é" * 14, *(f"C{i:02d}" for i in range(25))]
WORDS = [
    "river",
    "Atlas",
    "ATLAS",
    "café",
    "cafe",
    "2nd",
    "night",
    "Ёлка",
    "song",
    "of",
    "the",
]
CATEGORY_NAMES = [
    "General",
    "General",
    "general",
    "General ",
    "",
    None,
    "Travel",
    "Science",
]
CATEGORY_IDS = [-5, 0, 9, 10, 11, 100, 101, 102, 2**40]
START = datetime(2024, 1, 1, tzinfo=UTC)


def generate_edge_case_tables(seed: int = 7) -> dict[Table, list[tuple]]:
    rng = random.Random(seed)
    tables = _generate_stored_tables(rng)
    tables |= {
        **_generate_staged_tables(rng, tables),
        DUMP_LINES: _generate_dump_lines(rng, tables),
    }
    return {**tables, PARTNER_REVIEWS: _generate_partner_reviews(rng)}


def _generate_partner_reviews(rng: random.Random) -> list[tuple]:
    """Generate identical reviewers, a chain, a loose cluster, and pairs on both sides of each match threshold."""
    reviews = [(asin, 0, f"twin{i}", 5) for i in range(40) for asin in ASINS[:5]]
    reviews += [(asin, 3, "near twin", 5) for asin in ASINS[:6]] + [
        (asin, 4, "too late", 5) for asin in ASINS[:5]
    ]
    reviews += [
        (f"LINK{5 * link + offset}", 0, f"chain{link}", 1)
        for link in range(6)
        for offset in range(10)
    ]
    reviews += [
        (asin, rng.randrange(6), f"crowd{n}", 2)
        for n in range(70)
        for asin in rng.sample(ASINS[:11], 7)
    ]
    for pair, (n_shared, n_exclusive) in enumerate([(5, 45), (5, 46), (4, 0), (6, 45)]):
        reviews += [
            (asin, 100 + 9 * pair, f"pair{pair}{side}", 3)
            for side in "ab"
            for asin in ASINS[-n_shared:]
        ] * 2
        reviews += [
            (f"OWN{pair}-{i}", 0, f"pair{pair}a", 3) for i in range(n_exclusive)
        ]
    rows = [
        (asin, date(2021, 1, 1) + timedelta(day), customer, rating)
        for asin, day, customer, rating in reviews
    ]
    complete_row = ("EXTRA", date(2021, 1, 1), "pair0a", 3)
    rows += [
        (*complete_row[:null_index], None, *complete_row[null_index + 1 :])
        for null_index in range(4)
    ]
    return [(review_id, *row) for review_id, row in enumerate(rows)]


def _generate_stored_tables(rng: random.Random) -> dict[Table, list[tuple]]:
    def random_title() -> str | None:
        words = rng.sample(WORDS[: rng.choice([5, 11])], rng.randint(2, 5))
        return rng.choice(
            [
                None,
                "",
                'a\u2028b "c" \\ \x00',
                *[rng.choice([" ", ", ", "_"]).join(words)] * 9,
            ]
        )

    ranks = [None, -INT_MAX - 1, -1, 0, 1, 5, 5, 5, 40, 41, 300, 7000, INT_MAX]
    products = [
        (asin, n, random_title(), rng.choice(ranks), rng.choice(GROUPS))
        for n, asin in enumerate(ASINS)
    ]
    products[0] = (FEATURED_ASIN, 0, "The River Atlas", 300, "Book")
    products[-3:] = [
        (ASINS[-3], None, "atlas, river: the", 9, "Solo"),
        (ASINS[-2], 99, None, None, None),
    ]
    products += [(ASINS[-1], None, None, None, None), ("ALONE", 105, None, None, None)]
    products += [(asin, 200 + i, "step", 900 - i, None) for i, asin in enumerate(CHAIN)]

    asin_pool = ASINS + UNKNOWN_ASINS
    links = {(rng.choice(asin_pool), rng.choice(asin_pool)) for _ in range(45)}
    links |= {(asin, FEATURED_ASIN) for asin in asin_pool[::2]} | {
        (FEATURED_ASIN, asin) for asin in asin_pool[::3]
    }
    links |= {("P001", asin) for asin in asin_pool[1::2]} | {
        (asin, "P001") for asin in asin_pool[::5]
    }
    links |= {
        *pairwise([*CHAIN, "P002"]),
        ("LOOP", "LOOP"),
        ("ISLE1", "ISLE2"),
        ("ISLE2", "ISLE1"),
    }

    reviews_by_asin: dict[str, list[tuple]] = {
        asin: [] for asin in asin_pool[:-8] + UNKNOWN_ASINS
    }
    for _ in range(420):
        review_date = date(2022, 11, 20) + timedelta(
            rng.choice([0, 30, 31, 75, -400, rng.randint(0, 80)])
        )
        customer = rng.choice(["guest", *rng.sample(CUSTOMERS, 2)])
        metrics = tuple(
            map(
                rng.choice,
                ([0, 1, 3, 4, 4, 5, 5, 9], [0, 2, 9, INT_MAX], [-1, 0, 2, 2, 9]),
            )
        )
        asin = rng.choice([FEATURED_ASIN, *rng.sample(list(reviews_by_asin), 2)])
        reviews_by_asin[asin] += [(review_date, customer, *metrics)] * rng.choice(
            [1, 1, 1, 1, 3]
        )
    reviews_by_asin |= {
        "P024": reviews_by_asin["P003"][::-1],
        "P025": reviews_by_asin["P003"] * 2,
        "P026": reviews_by_asin["P003"][1:],
    }
    reviews = [
        (asin, review_date, customer, 2 * i, *metrics)
        for asin, product_reviews in reviews_by_asin.items()
        for i, (review_date, customer, *metrics) in enumerate(product_reviews)
    ]

    nodes = [
        (
            asin,
            path_no,
            category_id,
            rng.choice([depth, depth, 3, 3, depth + 1, INT_MAX]),
        )
        for asin in asin_pool
        for path_no in range(25 if asin == FEATURED_ASIN else rng.randint(0, 3))
        for depth, category_id in enumerate(
            [9, *rng.sample(CATEGORY_IDS[3:] + [-5, 404], rng.randint(0, 4))], 1
        )
    ]
    return {
        PRODUCT_GROUPS: [("Book",), ("book",), ("",), ("Unused",)],
        PRODUCTS: products,
        SIMILAR_PRODUCTS: sorted(links),
        REVIEWS: reviews,
        CATEGORIES: list(zip(CATEGORY_IDS, [*CATEGORY_NAMES, None])),
        CATEGORY_PATHS: [*sorted({node[:2] for node in nodes})[2:], ("P005", 77)],
        CATEGORY_PATH_NODES: nodes,
    }


def _generate_staged_tables(
    rng: random.Random, stored: dict[Table, list[tuple]]
) -> dict[Table, list[tuple]]:
    """Generate the staged batches.

    Batches 1, 3 and 7 are valid. Batch 2 has invalid rows, 4 duplicates keys from 1,
    5 references a product from 4, and 6 reuses a stored product ID.
    """
    base_date = date(2024, 1, 2)
    products = [(1, f"NEW{i}", 500 + i, "t" * 500, i, "Fresh") for i in range(5)]
    products += [
        (1, FEATURED_ASIN, 0, "The River Atlas", rng.choice([300, 300, None]), "Book")
        for _ in range(40)
    ]
    products += [
        (1, *stored[PRODUCTS][5]),
        (3, "NEW5", None, None, None, ""),
        (4, "ONLY4", 640, "x", 1, "Four"),
    ]
    products += [
        (6, "THIEF", 3, "x", 1, None),
        (7, ASINS[3], 4, "swap", 1, None),
        (7, ASINS[4], 3, "swap", 1, None),
    ]
    links = [
        (1, "NEW0", "NEW1"),
        (1, "NEW0", "NEW5"),
        (1, "NEW1", "NEW1"),
        (3, "NEW2", "LATER"),
        (4, "NEW0", "NEW1"),
    ]
    links += [
        (2, "NEW2", "LATER"),
        (2, *stored[SIMILAR_PRODUCTS][9]),
        (7, "NEW3", "GHOST1"),
        (7, "NEW3", "HOLDER"),
    ]
    reviews = [(1, "NEW0", base_date, "guest", i, 5, 1, 1) for i in range(4)]
    reviews += [
        (5, "ONLY4", base_date, "guest", 0, 5, 1, 1),
        (7, "HOLDER", base_date, "guest", 0, 1, 0, 0),
    ]
    reviews.append((2, *stored[REVIEWS][0]))
    nodes = [
        (1, "NEW0", 0, 9, 1, "Renamed"),
        (1, "NEW0", 0, 700, 2, "First"),
        (1, "NEW1", 0, 700, 1, ""),
    ]
    nodes += [
        (3, "NEW2", 0, 700, 1, "Later"),
        (3, "NEW2", 0, 701, 5, None),
        (4, "NEW0", 0, 10, 1, "General"),
    ]
    nodes += [
        (2, "P005", 77, 9, 1, "General"),
        (2, *stored[CATEGORY_PATH_NODES][0], "General"),
    ]
    links.append((2, "STRANGER", "NEW0"))
    nodes.append((2, "STRANGER", 7, 9, 1, "General"))

    def random_asin() -> str | None:
        return rng.choice(
            [
                None,
                "",
                "x" * 11,
                "NOBODY",
                "NEW0",
                "NEW2",
                "NEW5",
                "ab ",
                *[FEATURED_ASIN] * 4,
            ]
        )

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    for _ in range(30):
        title = rng.choice([None, "a", "a", "t" * 501])
        group = rng.choice([*GROUPS, "g" * 50, "g" * 51])
        products.append(
            (
                2,
                random_asin(),
                rng.choice([None, 1, 2, 900]),
                title,
                rng.choice([None, 1]),
                group,
            )
        )
        links.append((2, random_asin(), random_asin()))
        path = (random_asin(), maybe_null(rng.choice([0, 50, 51])))
        node = (
            maybe_null(rng.randint(700, 705)),
            maybe_null(1),
            rng.choice([*CATEGORY_NAMES, "n" * 101]),
        )
        nodes.append((2, *path, *node))
    for _ in range(220):
        review_date = base_date + timedelta(rng.choice([0, 0, -7, -8, 3]))
        key = (
            review_date,
            rng.choice(["guest", "guest", "", "c" * 15]),
            rng.randint(0, 2),
        )
        metrics = (rng.randint(1, 5), 9, rng.randint(0, 9))
        reviews.append(
            (rng.choice([2, 2, 4, 6]), random_asin(), *map(maybe_null, key + metrics))
        )

    def random_arrival_time() -> datetime:
        hours = rng.choice([0, 24, rng.randint(0, 60)])
        return START + timedelta(hours=hours, microseconds=rng.choice([0, 0, -1]))

    def with_random_seq(rows: list[tuple]) -> list[tuple]:
        return list(zip(rng.sample(range(-5_000, 15_000), len(rows)), rows))

    review_feed = [
        (seq, row[0], random_arrival_time(), *row[1:])
        for seq, row in with_random_seq(reviews)
    ]
    return {
        STAGED_PRODUCTS: [
            (seq, row[0], random_arrival_time(), *row[1:])
            for seq, row in with_random_seq(products)
        ],
        STAGED_SIMILAR: [(*row[1:], row[0], random_arrival_time()) for row in links],
        STAGED_REVIEWS: review_feed + review_feed[-20:] + review_feed[-1:] * 60,
        STAGED_PATH_NODES: [(seq, *row) for seq, row in with_random_seq(nodes)],
    }


def _generate_dump_lines(
    rng: random.Random, stored: dict[Table, list[tuple]]
) -> list[tuple]:
    """Generate the raw dump lines.

    Batches 1, 3 and 10 load cleanly into an empty catalog. Batch 2 is malformed,
    4 duplicates a record, and 5 reuses a product ID.
    """
    ids = count(1_000)

    def make_path_line() -> str:
        return f"   |Shop[9]|{rng.choice(['', 'A ', 'B [x]', 'C [1999]'])}[{rng.randint(800, 803)}]"

    def make_review_line() -> str:
        day = rng.choice(["2022-11-20", "2023-1-5", "2020-02-029"])
        customer = rng.choice(["guest", "C01"])
        rating = rng.randint(3, 5)
        helpful = rng.randint(0, 3)
        return f"    {day}  customer: {customer}  rating: {rating}  votes:  3 helpful:   {helpful}"

    def make_record(
        asin: str, n_reviews: int = 2, n_paths: int = 1, product_id: int | None = None
    ) -> list[str]:
        return [
            f"Id:   {product_id or next(ids)}",
            f"ASIN: {asin}",
            "  title: "
            + rng.choice(
                [
                    "About ASIN: codes",
                    " padded ",
                    "a\rb\u2028c\x85d",
                    "",
                    "Id:   1",
                    "x\r\r",
                ]
            ),
            f"  group: {rng.choice(GROUPS[:-1])}",
            f"  salesrank: {rng.choice(['-1', '0', '007', '40'])}",
            "  similar: 9  "
            + "  ".join(rng.sample(["D1", "D2", "D30", "P001", "GHOST2", "00"], 2))
            * (n_reviews > 0),
            f"  categories: {n_paths}",
            *(make_path_line() for _ in range(n_paths)),
            f"  reviews: total: {n_reviews + rng.randint(-1, 1)}  downloaded: {n_reviews}  avg rating: 4",
            *(make_review_line() for _ in range(n_reviews)),
            "",
        ]

    def make_stub(*lines: str) -> list[str]:
        product_id = next(ids)
        return [f"Id:   {product_id}", f"ASIN: S{product_id}", *lines]

    review_header = "reviews: total: 1 downloaded: 1"
    path_header = "categories: 1"
    malformed_lines = [
        *["Id:   1", "title: no code", review_header, "2020-1-1 a b c 1 d 2 e 3"],
        *[
            "Id:    2",
            "ASIN: PADDED",
            "Id:   ",
            "ASIN: ",
            f"Id:   {2**63}",
            "ASIN: HUGE",
        ],
        *[
            "Id:   -4",
            "ASIN: MINUS",
            "ASIN: SECOND",
            "title:",
            "subtitle: no",
            "\ttitle: tab",
        ],
        *(
            line
            for rank in ("n/a", "+5", "5 ", "1.0", "٣", str(INT_MAX + 1))
            for line in make_stub(f"salesrank: {rank}")
        ),
        *make_stub("salesrank: 3", "salesrank: n/a", " Id:   5", "Id:  6", "similar: "),
        *(
            line
            for day in ("2019-2-30", "2019-13-1", "0-1-1")
            for line in make_stub(review_header, f"{day} a b c 1 d 2 e 3")
        ),
        *make_stub(review_header, "2019-2-3 a b c four d 2"),
        *make_stub(review_header, "2019-2-3\r", "2019-2-3x a b", "2019-2 a b"),
        *make_stub(review_header, f"2019-2-3 a {'c' * 15} c 1 d 2 e 3 more"),
        *make_stub("reviews: total: many downloaded: none", "categories: some"),
        *make_stub("reviews: total: 0", "group: Nothing declared"),
        *(
            line
            for path in ("|", "|A[1]|", "|A[1] ", "|A[x]|B")
            for line in make_stub(path_header, path)
        ),
        *(
            line
            for path in ("|A[1]|B[1]", f"|{'n' * 101}[2]")
            for line in make_stub(path_header, path)
        ),
        *make_stub("|Undeclared[-3]|[800]"),
        *make_stub(f"title: {'t' * 501}"),
        *make_stub(f"group: {'g' * 51}"),
        *make_stub("similar: 1 ELEVEN_LONG"),
        *make_stub("similar: 2 A A"),
    ]
    first_record = make_record("D1")
    resent_record = make_record("D20")
    late_asin_record = make_record("D3", n_reviews=12)
    late_asin_record.insert(-1, late_asin_record.pop(1))
    stored_link = next(
        link
        for link in stored[SIMILAR_PRODUCTS]
        if link[0].startswith("P") and link[1].startswith("P")
    )
    file_header = [
        "# banner",
        "ASIN: BANNER",
        "|B[1]",
        "Total items: x",
        f"Total items: {2**64}",
        "Total items: 3",
    ]
    lf_lines = [*file_header, *first_record, *late_asin_record, *make_record("D2")]
    crlf_lines = [
        "Total items: 9",
        *make_record(FEATURED_ASIN, 60, 0),
        "Id:   77",
        "ASIN: D2",
    ]
    files = {
        "b.txt": [(1, lf_lines)],
        "a b+%2F/é=.txt": [(1, [line + "\r" for line in crlf_lines])],
        "007": [(2, [*malformed_lines, *resent_record])],
        "_mixed": [
            (3, resent_record[:4]),
            (4, resent_record[4:] + first_record),
            (3, [*make_record("D30", n_paths=14), "Id:   78", "ASIN: D1"]),
        ],
        "": [(5, make_record("D40", 0, 0, product_id=78))],
        "late.txt": [
            (
                10,
                [
                    "Id:   79",
                    f"ASIN: {stored_link[0]}",
                    f"similar: 1 {stored_link[1]}",
                    "Total items: 1",
                ],
            )
        ],
        "blank.txt": [(11, [""])],
        "banner.txt": [(11, ["Total items: 0"])],
    }
    return [
        (file_name, 2 * i - 7, batch_no, line)
        for file_name, parts in files.items()
        for i, (batch_no, line) in enumerate(
            (batch_no, line) for batch_no, lines in parts for line in lines
        )
    ]
