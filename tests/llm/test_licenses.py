"""Tests for fingerprint and alignment properties, and for license detection in synthetic text."""

from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm import queries
from shelfmark.llm.alignment import (
    GAP,
    GUARANTEED_LETTERS,
    MATCH,
    MISMATCH,
    align,
    winnow,
)
from shelfmark.llm.license_templates import Template, standard_templates
from shelfmark.llm.licenses import UNKNOWN_LICENSE, TemplateIndex, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import sample_data_dir

INDEX = TemplateIndex(standard_templates())
MIT_GRANT = max(
    (template.text for template in standard_templates() if template.license == "MIT"),
    key=len,
)


def find_license_matches(text):
    return [
        (license_id, text[start:end], coverage)
        for start, end, license_id, coverage in INDEX.scan([text], 0.8)[0]
    ]


@settings(deadline=None, database=None)
@given(
    st.binary(min_size=GUARANTEED_LETTERS, max_size=40),
    st.binary(max_size=20),
    st.binary(max_size=20),
)
def test_fingerprints_are_preserved_with_any_prefix_and_suffix(passage, prefix, suffix):
    standalone, embedded = (
        set(winnow(np.frombuffer(text, np.uint8))[1])
        for text in (passage, prefix + passage + suffix)
    )
    assert standalone and standalone <= embedded


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_wide_band_alignment_matches_full_smith_waterman(template, text):
    score_matrix = np.zeros((len(template) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(template), len(text)):
        diagonal = score_matrix[i, j] + (MATCH if template[i] == text[j] else MISMATCH)
        score_matrix[i + 1, j + 1] = max(
            0, diagonal, score_matrix[i, j + 1] + GAP, score_matrix[i + 1, j] + GAP
        )
    score, pairs = align(template, text, -12, 12)
    assert score == score_matrix.max()
    assert all(template[i] == text[j] for i, j in pairs)


def test_each_template_matches_only_its_own_license():
    for template in standard_templates():
        ((license_id, passage, coverage),) = find_license_matches(
            f"😀 Ein „Vorwort“ hier.\n{template.text}\nNachwort."
        )
        assert (license_id, passage, coverage) == (
            template.license,
            template.text.rstrip("./"),
            1.0,
        )


def test_edits_and_comment_markers_only_reduce_coverage():
    words = MIT_GRANT.upper().split()
    words[20:23] = []
    words[40:41] = ["our", "own", "words"]
    ((license_id, passage, coverage),) = find_license_matches(
        "/* " + "\n * ".join(words) + " */ code"
    )
    assert (
        license_id == "MIT"
        and passage.startswith("PERMISSION")
        and passage.endswith("SOFTWARE")
    )
    assert 0.9 < coverage < 1
    assert find_license_matches(MIT_GRANT[: len(MIT_GRANT) // 2]) == []


def find_license_ids(text):
    return [license_id for license_id, _, _ in find_license_matches(text)]


RESTRICTIONS = {
    "NC": ["NonCommercial", "Non-Commercial", "Non Commercial", "Noncom-\nmercial"],
    "SA": ["ShareAlike", "Share Alike", "share-alike"],
    "ND": [
        "NoDerivatives",
        "No Derivatives",
        "NoDerivs",
        "No Derivative Works",
        "No-Derivs",
    ],
    "NC-SA": ["Non-Commercial Share-Alike"],
    "NC-ND": ["Non Commercial No Derivative Works"],
}


@pytest.mark.parametrize("terms", RESTRICTIONS)
def test_detects_restriction_spelling_variants(terms):
    for spelling, version in product(RESTRICTIONS[terms], ("3.0", "4.0")):
        text = f"This is licensed under the Creative Commons Attribution {spelling} {version} licence."
        assert find_license_ids(text) == [f"CC-BY-{terms}-{version}"]


@pytest.mark.parametrize(
    "name",
    [
        "the Creative Commons Attribution NonComercial 4.0 license",
        "the Creative Commons Attribution 4.0 International Non-Commercial license",
        "the Creative Commons NonCommercial Attribution 4.0 license",
        "CC BY-ND-NC 4.0",
        "the MIT-0 License",
    ],
)
def test_unmatched_license_name_is_reported_as_unknown(name):
    assert find_license_ids(f"This is licensed under {name}.") == [UNKNOWN_LICENSE]


def longest_template_text(license_id):
    return max(
        (
            template.text
            for template in standard_templates()
            if template.license == license_id
        ),
        key=len,
    )


# Each case inserts a synthetic restriction into the real license text.
@pytest.mark.parametrize(
    ("license_id", "granted", "restricted"),
    [
        ("MIT", "hereby granted", "not granted"),
        ("MIT", "without restriction", "for non-commercial purposes only"),
        ("ISC", "any purpose", "any non-commercial purpose"),
        ("BSD-2-Clause", "are permitted", "are not permitted"),
        ("BSD-2-Clause", "are permitted", "are permitted for academic use only"),
        ("BSD-3-Clause", "are permitted", "are permitted for academic use"),
    ],
)
def test_grant_with_added_restriction_is_not_reported_as_permissive(
    license_id, granted, restricted
):
    text = longest_template_text(license_id).replace(granted, restricted)
    assert find_license_ids(text) in ([UNKNOWN_LICENSE], ["LicenseRef-NonCommercial"])


@pytest.mark.parametrize(
    ("notice", "expected"),
    [
        ("This work is not licensed under the MIT License.", [UNKNOWN_LICENSE]),
        ("It may not be copied under the terms of the MIT License.", [UNKNOWN_LICENSE]),
        ("It is no longer available under CC BY 4.0.", [UNKNOWN_LICENSE]),
        (
            "It isn't released under a Creative Commons Attribution 4.0 license.",
            [UNKNOWN_LICENSE],
        ),
        ("Like it or not. Licensed under the MIT License.", ["MIT"]),
        (
            "Whatever is not otherwise marked is licensed under the MIT License.",
            ["MIT"],
        ),
        ("Released under the terms of the MIT license.", ["MIT"]),
        ("Licensed under GPLv3.", ["GPL-3.0"]),
        ("Licensed under the GNU LGPL v2.1 or later.", ["LGPL-2.1"]),
        ("Text is available under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
        (
            "Licensed under the Creative Commons Attribution-NonCommercial 2.5 license.",
            ["CC-BY-NC-2.5"],
        ),
        (
            "See https://creativecommons.org/licenses/by-nc-nd/4.0/ for more.",
            ["CC-BY-NC-ND-4.0"],
        ),
        (
            "Under the Apache License 2.0 with the Commons Clause.",
            ["Apache-2.0", "LicenseRef-Commons-Clause"],
        ),
        (
            "Under the MIT License, for non-commercial use only.",
            ["MIT", "LicenseRef-NonCommercial"],
        ),
        ("Spdx-License-Identifier: MIT", ["MIT"]),
    ],
)
def test_classifies_free_form_notices(notice, expected):
    assert find_license_ids(notice) == expected


def test_extracts_all_licenses_from_spdx_expressions():
    text = """// SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR (MIT AND BSD-3-Clause) */
    # SPDX-License-Identifier: MIT-0. Or ask us.
    SPDX-License-Identifier:
    nothing"""
    expected = ["GPL-2.0+ WITH Linux-syscall-note", "MIT", "BSD-3-Clause", "MIT-0"]
    assert find_license_matches(text) == [(name, name, 1.0) for name in expected]


@pytest.mark.parametrize(
    "name",
    "Apache-2.0 BSD CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-2.1 LGPL-3 MPL-1.1 MPL-2.0".split(),
)
def test_identifies_full_license_texts(name):
    path = Path("/usr/share/common-licenses", name)
    if not path.exists():
        pytest.skip("this system has no copy of the license")
    expected = "BSD-3-Clause" if name == "BSD" else name if "." in name else f"{name}.0"
    text = path.read_text()
    rights_reserved_ids = ["LicenseRef-All-Rights-Reserved"] * (
        "all rights reserved" in " ".join(text.lower().split())
    )
    assert set(find_license_ids(text)) == {expected, *rights_reserved_ids}


def test_fingerprint_recall_against_exhaustive_alignment():
    class ExhaustiveIndex(TemplateIndex):
        def _candidates(self, scanned):
            for template_idx, template_words in enumerate(self._words):
                yield 0, template_idx, -len(template_words), len(scanned.words)

    rng = Random(8)
    exhaustive_index = ExhaustiveIndex(standard_templates())
    num_expected = 0
    num_found = 0
    for template in standard_templates() * 2:
        words = [
            rng.choice(["", "other", f"{word} also"]) if rng.random() < 0.1 else word
            for word in template.text.split()
        ]
        text = " ".join([*generate_words(rng, 5), *words, *generate_words(rng, 5)])
        expected_ids, actual_ids = (
            {match[2] for match in index.scan([text], 0.8)[0]}
            for index in (exhaustive_index, INDEX)
        )
        num_expected = num_expected + len(expected_ids)
        num_found = num_found + len(expected_ids & actual_ids)
    assert num_expected > 100 and num_found / num_expected >= 0.95


def test_ignores_incidental_license_keywords():
    assert (
        find_license_matches(
            "Under the general license to park, all public rights are reserved for version 3 of MIT."
        )
        == []
    )


def test_finds_all_occurrences_of_repeated_notice():
    assert len(find_license_matches("All rights reserved. " * 500)) == 500


def test_sample_documents(spark):
    license_by_phrase = {
        "Apache License, Version 2.0": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "under the MIT License": "MIT",
    }
    expected = {
        row["doc_id"]: ",".join(
            license_id
            for phrase, license_id in license_by_phrase.items()
            if phrase in row["text"]
        )
        for row in read_sample_rows("documents")
    }
    notices_df = queries.license_notices(spark, sample_data_dir("sf0.01"))
    assert dict(notices_df.select("doc_id", "licenses").collect()) == expected


def test_edge_case_rows_with_custom_templates(spark):
    long_text = " ".join(generate_words(Random(7), 200_000))
    texts = [
        *EDGE_CASE_TEXTS,
        "Alle Rechte",
        "vorbehalten",
        *[f"{long_text} ALLE RECHTE VORBEHALTEN"] * 2,
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None] * len(texts))
    ).coalesce(1)
    templates = [Template(name, "Alle Rechte vorbehalten") for name in ("b", "a")]
    matches = [
        row.matches
        for row in scan_licenses(documents_df, templates).select("matches").collect()
    ]
    assert (
        matches
        == [[]] * (len(texts) - 2)
        + [[(len(long_text) + 1, len(long_text) + 24, "a", 1.0)]] * 2
    )
    assert scan_licenses(documents_df.limit(0)).count() == 0


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="at least"):
        TemplateIndex([Template("x", "free")])
