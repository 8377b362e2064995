"""Templates for detecting common licenses by their SPDX tags, names and standard notices."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference ``text`` that identifies a ``license``, named by its SPDX identifier where one exists.

    A match must contain every ``decisive`` phrase in full. These distinguish similar licenses and versions.
    """

    license: str
    text: str
    decisive: tuple[str, ...] = ()


# License families as (SPDX prefix, full name, versions as written in the license name).
_GNU_LICENSES = [
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
]
_OTHER_FAMILIES = [
    ("GFDL", "GNU Free Documentation License", ("1.1", "1.2", "1.3")),
    ("Apache", "Apache License", ("1.1", "2.0")),
    ("MPL", "Mozilla Public License", ("1.1", "2.0")),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("CDDL", "Common Development and Distribution License", ("1.0", "1.1")),
    ("BSL", "Boost Software License", ("1.0",)),
    ("OFL", "SIL Open Font License", ("1.1",)),
    ("EUPL", "European Union Public Licence", ("1.1", "1.2")),
    ("Artistic", "Artistic License", ("1.0", "2.0")),
]

_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_UNVERSIONED_NAMES = {
    "MIT": "MIT License",
    "MIT-0": "MIT No Attribution",
    "ISC": "ISC License",
    "Zlib": "zlib License",
    "0BSD": "BSD Zero Clause License",
    "BSD-2-Clause": "BSD 2-Clause",
    "BSD-3-Clause": "BSD 3-Clause",
    "BSD-4-Clause": "BSD 4-Clause",
    "CC0-1.0": "CC0 1.0",
    "Unlicense": "The Unlicense",
}
_RIGHTS_RESERVED_PHRASES = (
    "All rights reserved",
    "Alle Rechte vorbehalten",
    "Tous droits réservés",
    "Todos los derechos reservados",
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as published by the "
    "Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
_GFDL_NOTICE = (
    "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
    "Documentation License, Version {} or any later version published by the Free Software Foundation"
)
_NOTICES = [
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        ("Apache License, Version 2.0",),
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
        "MPL was not distributed with this file, You can obtain one at",
        ("Mozilla Public License, v. 2.0",),
    ),
    Template(
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public "
        "License 2.0 which is available at",
        ("Eclipse Public License 2.0",),
    ),
    Template(
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
        "software and accompanying documentation covered by this license",
        ("person or organization",),
    ),
    Template(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies.",
        ("provided that the above",),
    ),
    Template(
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to alter it and redistribute it freely, subject to the following restrictions",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]


def _expand_versions(families: list[tuple]) -> list[tuple[str, str, str]]:
    """Return (SPDX identifier, name, version) for every version of each license family."""
    return [
        (f"{family}-{version if '.' in version else version + '.0'}", name, version)
        for family, name, versions in families
        for version in versions
    ]


_NAMES = [
    *_UNVERSIONED_NAMES.items(),
    *(
        (spdx_id, f"{name}, {version_prefix}{version}")
        for spdx_id, name, version in _expand_versions(_GNU_LICENSES + _OTHER_FAMILIES)
        for version_prefix in ("version ", "v. ", "v", "")
    ),
    *(
        (f"CC-{code}-{version}", text)
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for version in _CREATIVE_COMMONS_VERSIONS
        for text in (f"CC {code} {version}", f"Creative Commons {terms} {version}")
    ),
]
SPDX_IDENTIFIERS = tuple(dict(_NAMES))
_TAGS = [
    (spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in SPDX_IDENTIFIERS
]

COMMON_TEMPLATES = (
    # Names and SPDX tags must match in full.
    *(Template(spdx_id, text, (text,)) for spdx_id, text in _NAMES + _TAGS),
    *(Template("All-Rights-Reserved", text) for text in _RIGHTS_RESERVED_PHRASES),
    *(
        Template(
            spdx_id,
            _GNU_NOTICE.format(name, version),
            (f"the {name}", f"version {version} of"),
        )
        for spdx_id, name, version in _expand_versions(_GNU_LICENSES)
    ),
    *(
        Template(spdx_id, _GFDL_NOTICE.format(version), (f"{name}, Version {version}",))
        for spdx_id, name, version in _expand_versions(_OTHER_FAMILIES)
        if spdx_id.startswith("GFDL")
    ),
    *_NOTICES,
)
