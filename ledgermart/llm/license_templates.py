"""Text templates for detecting common licenses. Callers can add their own, such as full license texts."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A reference text for a license. A ``fallback`` template applies only if no other template matches the file."""

    license: str
    text: str
    fallback: bool = False


# Maps each SPDX identifier to the names used for that license in titles and one-line notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL v3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "Artistic-1.0": ["Artistic License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC-BY-3.0": ["Creative Commons Attribution 3.0 Unported License", "CC BY 3.0"],
    "CC-BY-4.0": [
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
    ],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
    ],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License",
        "CC BY-NC-ND 4.0",
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License",
        "CC BY-NC-SA 4.0",
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ],
    "CC-BY-SA-3.0": [
        "Creative Commons Attribution-ShareAlike 3.0 Unported License",
        "CC BY-SA 3.0",
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
    ],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication", "CC0 License"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License v2.0"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL v3"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "PSF-2.0": ["Python Software Foundation License, Version 2"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}

_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
    "later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# Standard grant clauses, as they appear in source headers and license files.
_LICENSE_GRANTS = {
    "AGPL-3.0": _GNU_GRANT.format("Affero General", "3"),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at. Unless required by applicable law or "
        'agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."
    ),
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": (
        f"{_BSD_GRANT} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission."
    ),
    "GPL-1.0": _GNU_GRANT.format("General", "1"),
    "GPL-2.0": _GNU_GRANT.format("General", "2"),
    "GPL-3.0": _GNU_GRANT.format("General", "3"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "LGPL-2.0": _GNU_GRANT.format("Library General", "2"),
    "LGPL-2.1": _GNU_GRANT.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_GRANT.format("Lesser General", "3"),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

COMMON_TEMPLATES = (
    *(Template(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _LICENSE_NAMES),
    *(
        Template(spdx, prefix + name)
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in ("", "This work is licensed under the ", "Released under the ")
    ),
    *(Template(spdx, grant) for spdx, grant in _LICENSE_GRANTS.items()),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved.", fallback=True),
)
