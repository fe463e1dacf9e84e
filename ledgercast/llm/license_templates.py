"""Templates for detecting common licenses: short notices and, for some licenses, key clauses.

Licenses are named by their SPDX identifier where one exists. Use ``read_templates`` to load full
license texts to supplement the built-in templates.
"""

from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text for a license. A license may have multiple templates."""

    license: str
    category: str
    text: str


PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
PUBLIC_DOMAIN = "public_domain"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the
Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License."""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the
GNU {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# GNU license ID -> (name variant, version).
_GNU = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# Creative Commons license code -> (category, full name).
_CREATIVE_COMMONS = {
    "BY": (PERMISSIVE, "Attribution"),
    "BY-SA": (COPYLEFT, "Attribution-ShareAlike"),
    "BY-ND": (RESTRICTED, "Attribution-NoDerivatives"),
    "BY-NC": (RESTRICTED, "Attribution-NonCommercial"),
    "BY-NC-SA": (RESTRICTED, "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": (RESTRICTED, "Attribution-NonCommercial-NoDerivatives"),
}

_BASE_TEMPLATES = (
    LicenseTemplate("MIT", PERMISSIVE, "under the MIT License"),
    LicenseTemplate("MIT", PERMISSIVE, _MIT),
    LicenseTemplate("ISC", PERMISSIVE, "under the ISC License"),
    LicenseTemplate("ISC", PERMISSIVE, _ISC),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, "BSD 2-Clause License"),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD_TWO_CLAUSES),
    LicenseTemplate("BSD-3-Clause", PERMISSIVE, "BSD 3-Clause License"),
    LicenseTemplate(
        "BSD-3-Clause", PERMISSIVE, f"{_BSD_TWO_CLAUSES}\n{_BSD_THIRD_CLAUSE}"
    ),
    LicenseTemplate("Apache-2.0", PERMISSIVE, "under the Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", PERMISSIVE, _APACHE_HEADER),
    LicenseTemplate(
        "MPL-2.0", COPYLEFT, "under the Mozilla Public License, Version 2.0"
    ),
    LicenseTemplate("MPL-2.0", COPYLEFT, _MPL_HEADER),
    LicenseTemplate("GPL", COPYLEFT, "the GNU General Public License"),
    *(
        LicenseTemplate(name, COPYLEFT, notice.format(*format_args))
        for name, format_args in _GNU.items()
        for notice in ("the GNU {} Public License, version {}", _GNU_HEADER)
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", category, f"{notice} {version}")
        for code, (category, name) in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for notice in (f"under CC {code}", f"Creative Commons {name}")
    ),
    LicenseTemplate(
        "CC0-1.0", PUBLIC_DOMAIN, "CC0 1.0 Universal Public Domain Dedication"
    ),
    LicenseTemplate("CC0-1.0", PUBLIC_DOMAIN, "under CC0 1.0"),
    LicenseTemplate("Unlicense", PUBLIC_DOMAIN, _UNLICENSE),
    LicenseTemplate("All-Rights-Reserved", RESTRICTED, "All rights reserved."),
)

_CATEGORIES = {template.license: template.category for template in _BASE_TEMPLATES}
_LICENSES_WITHOUT_SPDX_ID = ("GPL", "All-Rights-Reserved")

TEMPLATES = _BASE_TEMPLATES + tuple(
    LicenseTemplate(name, category, f"SPDX-License-Identifier: {name}")
    for name, category in _CATEGORIES.items()
    if name not in _LICENSES_WITHOUT_SPDX_ID
)


def read_templates(
    directory: str, categories: Mapping[str, str] = _CATEGORIES
) -> tuple[LicenseTemplate, ...]:
    """Load one template per file in a local directory, named after the file without ``.txt``.

    Licenses missing from ``categories`` default to restricted.
    """
    files = {
        p.name.removesuffix(".txt"): p for p in Path(directory).iterdir() if p.is_file()
    }
    return tuple(
        LicenseTemplate(
            name, categories.get(name, RESTRICTED), path.read_text(encoding="utf-8")
        )
        for name, path in sorted(files.items())
    )
