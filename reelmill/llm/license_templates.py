"""Templates for license detection: standard license notices and common short statements.

Licenses are named by their SPDX identifiers where they have one.
"""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license's notice text."""

    license: str
    text: str


MIT_TERMS = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
"""

ISC_TERMS = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""

BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""

BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at
"""

MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at
"""

GNU_NOTICE = """
is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the Free
Software Foundation, either version {version} of the License, or (at your option) any later version.
"""

GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License names as they appear in statements such as "Released under ...".
LICENSE_NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    *[
        (spdx, f"the {name}, version {version}")
        for spdx, (name, version) in GNU_LICENSES.items()
    ],
    *[(f"CC-{code}-4.0", f"CC {code} 4.0") for code in CREATIVE_COMMONS],
    *[
        (f"CC-{code}-4.0", f"a Creative Commons {name} 4.0")
        for code, name in CREATIVE_COMMONS.items()
    ],
    ("CC0-1.0", "CC0 1.0"),
)

TEMPLATES = (
    LicenseTemplate("MIT", MIT_TERMS),
    LicenseTemplate("ISC", ISC_TERMS),
    LicenseTemplate("BSD-2-Clause", BSD_TWO_CLAUSES),
    LicenseTemplate("BSD-3-Clause", BSD_TWO_CLAUSES + BSD_THIRD_CLAUSE),
    LicenseTemplate("Apache-2.0", APACHE_NOTICE),
    LicenseTemplate("MPL-2.0", MOZILLA_NOTICE),
    *[
        LicenseTemplate(spdx, GNU_NOTICE.format(name=name, version=version))
        for spdx, (name, version) in GNU_LICENSES.items()
    ],
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate("All-Rights-Reserved", "All rights reserved."),
    *[LicenseTemplate(spdx, f"under {name}") for spdx, name in LICENSE_NAMES],
)

# Text near these keywords (case-insensitive) is a match candidate. Every template contains at least one.
CUE_PATTERN = r"licen[cs]|copyright|permission|redistribut|reserved|unencumbered|commons|\bcc0|\bcc[^a-z0-9]+by\b"

# Adding or removing one of these words, or changing a version number, makes it a different license.
SIGNIFICANT_WORDS = frozenset(
    "not no never without only except lesser affero nc nd sa noncommercial noderivatives sharealike".split()
)
