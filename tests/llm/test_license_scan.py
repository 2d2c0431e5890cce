"""License names, spans and the banded alignment."""

import random

import numpy as np
import pytest
from made_texts import prose

from sheetstar.llm.license_scan import BAND, TemplateIndex, align, license_notices
from sheetstar.llm.license_templates import LICENSES

HEADER = (
    "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} as "
    "published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version."
)


@pytest.fixture(scope="module")
def index():
    return TemplateIndex(LICENSES)


@pytest.mark.parametrize(
    ("notice", "names"),
    [
        ("This work is licensed under the GNU General Public License, version 3", ["GPL-3.0"]),
        ("This work is licensed under the GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
        ("This work is licensed under the GNU Affero General Public License, version 3", ["AGPL-3.0"]),
        ("This work is licensed under the GNU Library General Public License, version 2", []),
        (HEADER.format("General Public License", "2"), ["GPL-2.0"]),
        (HEADER.format("Lesser General Public License", "2.1"), ["LGPL-2.1"]),
        ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", ["GPL-3.0"]),
        ("Licensed under CC BY-NC-SA 4.0", ["CC-BY-NC-SA-4.0"]),
        ("Licensed under CC BY-SA 3.0.", ["CC-BY-SA-3.0"]),
        ("Licensed under CC BY 1.0.", []),
        ("Licensed under the Apache License, Version 2.0 (the License)", ["Apache-2.0"]),
        ("Licensed under the Apache License, Version 1.1", ["Apache-1.1"]),
        ("Licensed under the Apache License, Version 3.7", []),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL "
            "was not distributed with this\n# file, You can obtain one at https://mozilla.org/MPL/2.0/.",
            ["MPL-2.0"],
        ),
        ("Released under the MIT License. All rights reserved.", ["MIT", "all-rights-reserved"]),
        ("under the terms of the contract that we signed, all the rights were reserved by the owner", []),
    ],
)
def test_notices_get_their_name_or_none(index, notice, names):
    for text in (notice, f"{prose(1, 300)} {notice} {prose(2, 300)}"):
        found = sorted(index.scan(text), key=lambda row: row[3])
        assert [row[0] for row in found] == names
        assert all(notice.startswith(text[start:end][:4]) or text[start:end] in notice for *_, start, end in found)


def test_every_template_finds_its_own_license(index):
    for template in LICENSES:
        assert template.name in {row[0] for row in index.scan(f"x y {template.wording} z")}


def _longest_common(text, template):
    table = np.zeros((len(text) + 1, len(template) + 1), dtype=int)
    for i, word in enumerate(text):
        for j, other in enumerate(template):
            table[i + 1, j + 1] = table[i, j] + 1 if word == other else max(table[i, j + 1], table[i + 1, j])
    return table[-1, -1]


def test_alignment_equals_brute_force_within_its_band():
    rng = random.Random(5)
    for _ in range(60):
        template = np.array([rng.randrange(30) for _ in range(rng.randint(3, 25))], dtype=np.uint64)
        text = template.tolist()
        for _ in range(rng.randint(0, BAND // 2)):
            at = rng.randrange(len(text) + 1)
            text[at : at + rng.randint(0, 1)] = [99] * rng.randint(0, 1)
        matched, first, last = align(np.array(text, dtype=np.uint64), template, 0)
        assert matched == _longest_common(text, template)
        assert not matched or 0 <= first <= last < len(text)


def test_repeated_rows_odd_texts_and_other_columns(spark):
    notice = "Licensed under the MIT License"
    rows = [(1, notice), (1, notice), (2, None), (3, ""), (4, f"{'word ' * 200_000}{notice}"), (None, notice)]
    schema = "doc_id long, text string, license string, start string"
    found = license_notices(spark.createDataFrame([(*row, "x", "y") for row in rows], schema))
    assert sorted((str(r.doc_id), r.license, r.end - r.start) for r in found.collect()) == [
        (name, "MIT", len(notice)) for name in ("1", "1", "4", "None")
    ]
    assert license_notices(spark.createDataFrame([], schema)).isEmpty()
