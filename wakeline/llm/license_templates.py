"""Templates for the standard text of common public licenses and the notices that refer to them.

Words in braces distinguish a license from similar ones, and a match must contain all of them.
"""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license identifier, the template's form (``text``, ``header`` or ``notice``), and the wording to match."""

    license: str
    form: str
    wording: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to
{endorse} or promote products derived from this software without specific prior written permission."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_APACHE_HEADER = """Licensed under the {Apache} License, Version {2}.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the %s as
published by the Free Software Foundation, either version {%s} of the License, or (at your option) any later version."""

# Names and versions of the GNU licenses.
_GNU_LICENSES = {
    "GPL-2.0": ("{GNU General} Public License", "2"),
    "GPL-3.0": ("{GNU General} Public License", "3"),
    "LGPL-2.1": ("GNU {Lesser} General Public License", "2.1"),
    "LGPL-3.0": ("GNU {Lesser} General Public License", "3"),
    "AGPL-3.0": ("GNU {Affero} General Public License", "3"),
}

# Short and long names of the Creative Commons licenses.
_CREATIVE_COMMONS_VARIANTS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License names as they appear in one-line notices.
_LICENSE_NAMES = {
    "MIT": "the {MIT License}",
    "ISC": "the {ISC License}",
    "BSD-2-Clause": "the {BSD 2}-Clause License",
    "BSD-3-Clause": "the {BSD 3}-Clause License",
    "Apache-2.0": "the {Apache} License, Version {2}.0",
    "MPL-2.0": "the {Mozilla} Public License, version {2}.0",
    "CC0-1.0": "{CC0} 1.0",
    **{
        name: f"the {title}, version {{{version}}}"
        for name, (title, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{terms}-4.0": f"{{CC {terms} 4}}.0" for terms in _CREATIVE_COMMONS_VARIANTS
    },
}

TEMPLATES = (
    LicenseTemplate("MIT", "text", _MIT),
    LicenseTemplate("ISC", "text", _ISC),
    LicenseTemplate("BSD-2-Clause", "text", _BSD_TWO_CLAUSES),
    LicenseTemplate("BSD-3-Clause", "text", _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE),
    LicenseTemplate("Unlicense", "text", _UNLICENSE),
    LicenseTemplate("Apache-2.0", "header", _APACHE_HEADER),
    LicenseTemplate("MPL-2.0", "header", _MOZILLA_HEADER),
    *(
        LicenseTemplate(name, "header", _GNU_HEADER % title_and_version)
        for name, title_and_version in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(name, "notice", f"{verb} under {title}")
        for name, title in _LICENSE_NAMES.items()
        for verb in ("Licensed", "Released", "Distributed")
    ),
    *(
        LicenseTemplate(
            f"CC-{terms}-4.0",
            "notice",
            f"Creative Commons {{{title} 4}}.0 International License",
        )
        for terms, title in _CREATIVE_COMMONS_VARIANTS.items()
    ),
    LicenseTemplate("All-Rights-Reserved", "notice", "{All rights reserved}"),
)
