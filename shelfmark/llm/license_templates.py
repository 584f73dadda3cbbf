"""Text templates for detecting common licenses."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

WORDING, NAME, TITLE = "wording", "name", "title"


class Template(NamedTuple):
    """A license text to match. A match must include the ``required`` words, which distinguish similar licenses.

    ``kind`` is ``WORDING`` for a license excerpt, ``NAME`` for a notice naming the license, or ``TITLE`` for the
    title of its full text. For the last two, nothing that changes the meaning may appear between the required words.
    """

    license: str
    text: str
    required: str = ""
    kind: str = WORDING


# Qualifiers distinguish one license from another; filler words do not change the meaning of a license name.
QUALIFIERS = frozenset(
    b"affero lesser library nc nd noderivatives noncommercial sa sharealike".split()
)
FILLER_WORDS = frozenset(
    b"either generic international license public software the universal unported v version".split()
)
# Words that negate or restrict a license grant when inserted into its text.
RESTRICTIONS = frozenset(
    b"""academic commercial educational evaluation except forbidden never noncommercial nonprofit not personal
    prohibited""".split()
)
# Maps spelling variants to the canonical forms used in the templates.
SPELLING_VARIANTS = {
    b"licence": b"license",
    b"licenced": b"licensed",
    b"noderivative": b"noderivatives",
    b"noderivativeworks": b"noderivatives",
    b"noderivs": b"noderivatives",
}

# Maps SPDX identifiers to the names used in license notices.
_NAMES = {
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSD-4-Clause": ["BSD 4-Clause License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "BUSL-1.1": ["Business Source License 1.1"],
    "CC0-1.0": ["CC0 1.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
}

# Phrases that precede a license name in a notice.
_NAME_PREFIXES = ("under the", "terms of the")
_ABBREVIATION_PREFIXES = ("available under", "licensed under", "released under")

# GNU licenses as (identifier, name, version, date).
_GNU = [
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
    ("GFDL-1.2", "GNU Free Documentation License", "1.2", "November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License", "1.3", "3 November 2008"),
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
]

# Creative Commons license versions, and full names keyed by abbreviation.
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}

# Standard headers and grant clauses from the public license texts.
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_AUTHOR_CLAUSE = """3. The name of the author may not be used to endorse or promote products derived from this
software without specific prior written permission."""

_BSD_ADVERTISING_CLAUSE = """3. All advertising materials mentioning features or use of this software must display the
following acknowledgement: This product includes software developed by the copyright holder."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)


def standard_templates() -> list[Template]:
    """Return title, header and notice templates for about 50 licenses, plus clauses reserving some or all rights."""
    fourth_clause = _BSD_THIRD_CLAUSE.replace("3.", "4.")
    templates = [
        Template("Apache-2.0", _APACHE_HEADER, "Apache"),
        Template("BSD-2-Clause", _BSD_TWO_CLAUSES),
        Template(
            "BSD-3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}", "endorse promote"
        ),
        Template(
            "BSD-3-Clause",
            f"{_BSD_TWO_CLAUSES} {_BSD_AUTHOR_CLAUSE}",
            "endorse promote",
        ),
        Template(
            "BSD-4-Clause",
            f"{_BSD_TWO_CLAUSES} {_BSD_ADVERTISING_CLAUSE}",
            "advertising",
        ),
        Template(
            "BSD-4-Clause",
            f"{_BSD_TWO_CLAUSES} {_BSD_ADVERTISING_CLAUSE} {fourth_clause}",
            "advertising",
        ),
        Template("ISC", _ISC_GRANT),
        Template(
            "JSON",
            f"{_MIT_GRANT} The Software shall be used for Good, not Evil.",
            "Good Evil",
        ),
        Template("LicenseRef-All-Rights-Reserved", "All rights reserved"),
        Template(
            "LicenseRef-Commons-Clause",
            "Commons Clause License Condition",
            "Commons Clause",
        ),
        Template(
            "LicenseRef-Commons-Clause", "with the Commons Clause", "Commons Clause"
        ),
        Template(
            "LicenseRef-NonCommercial",
            "for noncommercial purposes only",
            "noncommercial",
        ),
        Template(
            "LicenseRef-NonCommercial", "for noncommercial use only", "noncommercial"
        ),
        Template("MIT", _MIT_GRANT),
        Template("MPL-2.0", _MOZILLA_HEADER, "Mozilla"),
        Template("Unlicense", _UNLICENSE_OPENING, "unencumbered"),
        Template(
            "Apache-2.0",
            "Apache License Version 2.0, January 2004",
            "Apache 2.0 2004",
            TITLE,
        ),
        Template(
            "CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal", "CC0 1.0", TITLE
        ),
        Template("CC0-1.0", "CC0 1.0 Universal Statement of Purpose", "CC0 1.0", TITLE),
        Template(
            "MPL-1.1",
            "Mozilla Public License Version 1.1 1. Definitions",
            "Mozilla 1.1 Definitions",
            TITLE,
        ),
        Template(
            "MPL-2.0",
            "Mozilla Public License Version 2.0 1. Definitions",
            "Mozilla 2.0 Definitions",
            TITLE,
        ),
    ]
    for license_id, name, version, date in _GNU:
        if "GPL" in license_id:
            templates.append(
                Template(
                    license_id,
                    _GNU_HEADER.format(name=name, version=version),
                    f"{name} {version}",
                )
            )
        templates.append(
            Template(
                license_id,
                f"{name} Version {version}, {date}",
                f"{name} {version} {date}",
                TITLE,
            )
        )
    for terms, name in _CREATIVE_COMMONS.items():
        v3_title = f"Legal Code {name} 3.0 Unported"
        v4_title = f"{name} 4.0 International Public License"
        templates.append(
            Template(
                f"CC-{terms}-3.0",
                f"Creative Commons {v3_title}",
                f"Code {name} 3.0",
                TITLE,
            )
        )
        templates.append(
            Template(
                f"CC-{terms}-4.0",
                f"Creative Commons {v4_title}",
                f"Commons {name} 4.0 Public",
                TITLE,
            )
        )
    return [*templates, *_generate_notice_templates()]


def _generate_notice_templates() -> Iterator[Template]:
    """Yield templates for notices that refer to a license by name, abbreviation or URL."""
    names = dict(_NAMES)
    for license_id, name, version, _ in _GNU:
        abbreviation = license_id.partition("-")[0]
        full_names = [f"{name}, version {version}", f"{name} v{version}"]
        names[license_id] = [
            *full_names,
            f"GNU {abbreviation} v{version}",
            f"{abbreviation}v{version}",
        ]
    for (terms, name), version in product(
        _CREATIVE_COMMONS.items(), _CREATIVE_COMMONS_VERSIONS
    ):
        license_id = f"CC-{terms}-{version}"
        url = f"creativecommons.org/licenses/{terms.lower()}/{version}"
        names[license_id] = [
            f"CC {terms} {version}",
            f"Creative Commons {name} {version}",
        ]
        yield Template(license_id, url, url, NAME)

    for license_id, aliases in names.items():
        for name in aliases:
            is_abbreviated = name.startswith("CC") or " " not in name
            for prefix in _ABBREVIATION_PREFIXES if is_abbreviated else _NAME_PREFIXES:
                yield Template(license_id, f"{prefix} {name}", name, NAME)
