"""Text templates for detecting common public licenses, keyed by SPDX identifier.

Words in braces distinguish a license from similar ones, and a match must contain all of them.
"""

from itertools import product
from typing import NamedTuple


class Template(NamedTuple):
    """A license identifier and one text variant to match."""

    license: str
    text: str


# Phrases that precede the license name in a one-line notice.
VERBS = ("licensed", "released", "distributed", "available")
LICENSE_PREFIXES = ("under", "under the", "under the terms of the")

# Software license names as they appear in notices.
LICENSE_NAMES = {
    "MIT": ("{MIT License}",),
    "ISC": ("{ISC License}",),
    "Apache-2.0": ("{Apache} License, Version {2.0}", "{Apache 2.0} License"),
    "BSD-2-Clause": ("{BSD 2-Clause} License", "{2-clause BSD} License"),
    "BSD-3-Clause": ("{BSD 3-Clause} License", "{3-clause BSD} License"),
    "GPL-2.0": ("GNU {General Public} License, version {2}", "GNU {GPL v2}"),
    "GPL-3.0": ("GNU {General Public} License, version {3}", "GNU {GPL v3}"),
    "LGPL-2.1": ("GNU {Lesser} General Public License, version {2.1}",),
    "LGPL-3.0": ("GNU {Lesser} General Public License, version {3}",),
    "AGPL-3.0": ("GNU {Affero} General Public License, version {3}",),
    "MPL-2.0": ("{Mozilla} Public License, version {2.0}",),
    "CC0-1.0": ("{CC0} 1.0",),
}

# Creative Commons license names by abbreviation, and the supported versions.
CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {%s Public} License as published by the Free Software Foundation, either
    version {%s} of the License, or (at your option) any later version."""

# License grant clauses and standard file headers.
LICENSE_EXCERPTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the {Apache} License, Version {2.0} (the "License"); you may not
        use this file except in compliance with the License. You may obtain a copy of the License
        at""",
    "BSD-2-Clause": _BSD_TERMS,
    "BSD-3-Clause": _BSD_TERMS
    + """ Neither the name of the copyright holder nor the names of its contributors may be used to
        {endorse or promote} products derived from this software without specific prior written
        permission.""",
    "GPL-2.0": _GNU_HEADER % ("General", "2"),
    "GPL-3.0": _GNU_HEADER % ("General", "3"),
    "LGPL-2.1": _GNU_HEADER % ("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER % ("Lesser General", "3"),
    "AGPL-3.0": _GNU_HEADER % ("Affero General", "3"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the {Mozilla} Public License, v.
        {2.0}. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and unencumbered software released into the {public domain}. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
        source code form or as a compiled binary, for any purpose, commercial or non-commercial, and
        by any means.""",
    "LicenseRef-All-Rights-Reserved": "{All rights reserved}",
}


def common_templates() -> list[Template]:
    """Return the license excerpts, plus a one-line notice for each verb, prefix and name."""
    names = dict(LICENSE_NAMES)
    for (abbrev, full_name), version in product(
        CREATIVE_COMMONS_NAMES.items(), CREATIVE_COMMONS_VERSIONS
    ):
        aliases = (
            f"{{CC {abbrev} {version}}}",
            f"Creative {{Commons {full_name} {version}}}",
        )
        names[f"CC-{abbrev}-{version}"] = aliases
    notices = [
        Template(license_id, " ".join(parts))
        for license_id, aliases in names.items()
        for parts in product(VERBS, LICENSE_PREFIXES, aliases)
    ]
    return [*map(Template._make, LICENSE_EXCERPTS.items()), *notices]
