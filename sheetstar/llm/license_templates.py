"""Wordings of public licenses and notices, as authors put them into texts.

A template has a name, a wording, and the phrases that tell its license, version
or variant apart from its relatives. A notice counts only if it has all of these.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A wording of a license. A notice must have every phrase of ``telling`` without a word more or less inside it."""

    name: str
    wording: str
    telling: tuple[str, ...]


_GNU = {
    "GPL": "GNU General Public License",
    "LGPL": "GNU Lesser General Public License",
    "AGPL": "GNU Affero General Public License",
}
_GNU_VERSIONS = {"GPL": (("2", "2.0"), ("3", "3.0")), "LGPL": (("2.1", "2.1"), ("3", "3.0")), "AGPL": (("3", "3.0"),)}


def _gnu() -> list[Template]:
    """The short line, the file header and the title of every GNU license and version."""
    found = []
    for family, title in _GNU.items():
        for version, number in _GNU_VERSIONS[family]:
            name = f"{family}-{number}"
            later = f"either version {version} of the License, or (at your option) any later version"
            found += [
                Template(name, f"This work is licensed under the {title}, version {version}", (title, f"version {version}")),
                Template(name, f"Licensed under the {title} v{version}", (f"{title} v{version}",)),
                Template(
                    name,
                    "you can redistribute it and/or modify it under the terms of the "
                    f"{title} as published by the Free Software Foundation, {later}",
                    (title, f"version {version}"),
                ),
                Template(
                    name,
                    f"under the terms of the {title} version {version} as published by the Free Software Foundation",
                    (f"{title} version {version}",),
                ),
                Template(name, f"{title} Version {version}", (f"{title} version {version}",)),
            ]
    return found


_CC_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _creative_commons() -> list[Template]:
    """The short and the long wording of every variant and version. All words of the variant tell it apart."""
    found = []
    for variant, title in _CC_VARIANTS.items():
        for version in _CC_VERSIONS:
            name = f"CC-{variant}-{version}"
            edition = "International" if version == "4.0" else "Unported"
            found += [
                Template(name, f"Licensed under CC {variant} {version}", (f"CC {variant} {version}",)),
                Template(
                    name,
                    f"This work is licensed under a Creative Commons {title} {version} {edition} License",
                    (f"Commons {title} {version}",),
                ),
                Template(
                    name,
                    f"licensed under the Creative Commons {title} {version} license",
                    (f"Commons {title} {version}",),
                ),
            ]
    return found


_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
_BSD_ENDORSEMENT = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)

#: The templates, most specific wordings of a license first.
LICENSES = (
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0", ("Apache License", "Version 2.0")),
    Template("Apache-1.1", "Licensed under the Apache License, Version 1.1", ("Apache License", "Version 1.1")),
    Template("Apache-2.0", "Apache License Version 2.0, January 2004", ("Apache License", "Version 2.0")),
    Template(
        "Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        ("licenses/LICENSE-2.0",),
    ),
    Template("MIT", "Released under the MIT License", ("MIT License",)),
    Template("MIT", "Licensed under the MIT License", ("MIT License",)),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so",
        ("free of charge", "to deal in"),
    ),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("for any purpose", "fee"),
    ),
    Template("BSD-3-Clause", _BSD_START + _BSD_ENDORSEMENT, ("Neither the name", "endorse or promote")),
    Template("BSD-2-Clause", _BSD_START, ("in binary form must reproduce",)),
    Template(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms",),
    ),
    Template("BSD-3-Clause", "Licensed under the BSD 3-Clause License", ("BSD 3",)),
    Template("BSD-2-Clause", "Licensed under the BSD 2-Clause License", ("BSD 2",)),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
        ("Mozilla Public License", "2.0"),
    ),
    Template("MPL-2.0", "Mozilla Public License Version 2.0", ("Mozilla Public License", "2.0")),
    Template("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0", ("Eclipse Public License", "2.0")),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software",
        ("unencumbered software",),
    ),
    Template(
        "CC0-1.0",
        "has waived all copyright and related or neighboring rights to this work worldwide under CC0 1.0 Universal",
        ("waived all copyright", "CC0 1.0"),
    ),
    Template("CC0-1.0", "dedicated to the public domain under CC0 1.0", ("CC0 1.0",)),
    *_gnu(),
    *_creative_commons(),
    Template("all-rights-reserved", "All rights reserved", ("All rights reserved",)),
)
