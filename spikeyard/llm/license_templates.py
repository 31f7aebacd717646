"""Templates for the standard notices of common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license notice. Licenses in the same `family` have nearly identical text."""

    license: str
    family: str
    text: str


_GNU_NOTICE = (
    "you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
    "Free Software Foundation, either version {} of the License, or (at your option) any later "
    "version"
)
# SPDX identifier, name and version of the GNU licenses.
_GNU = [
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
]
# Short and long names of the Creative Commons licenses.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Notices for licenses that are the only member of their family here.
_OTHER_LICENSES = {
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ],
    "MIT": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "Proprietary": ["All rights reserved"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}
# The names above that are not SPDX identifiers.
_NON_SPDX_LICENSES = {"Proprietary"}

_NOTICES = (
    *(
        Template(identifier, "GNU", notice_format.format(name, version))
        for identifier, name, version in _GNU
        for notice_format in ("GNU {}, version {}", _GNU_NOTICE)
    ),
    *(
        Template(f"CC-{short_name}-4.0", "Creative Commons", text)
        for short_name, name in _CREATIVE_COMMONS.items()
        for text in (
            f"CC {short_name} 4.0",
            f"Creative Commons {name} 4.0 International",
        )
    ),
    *(
        Template(name, name.partition("-")[0], text)
        for name, texts in _OTHER_LICENSES.items()
        for text in texts
    ),
)
_SPDX_TAGS = dict.fromkeys(
    notice._replace(text=f"SPDX-License-Identifier: {notice.license}")
    for notice in _NOTICES
    if notice.license not in _NON_SPDX_LICENSES
)
TEMPLATES = (*_NOTICES, *_SPDX_TAGS)
