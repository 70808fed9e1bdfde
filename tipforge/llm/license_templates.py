"""Default license notice and license text templates, used unless the caller supplies its own."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    # ``license`` is an SPDX identifier; ``name`` is the variant, such as "notice" or "header".
    license: str
    name: str
    text: str


# License names as they appear in one-line notices, such as "Released under the MIT License".
_LICENSE_ALIASES = {
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "Apache-2.0",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "CC0-1.0": ["CC0 1.0", "the CC0 1.0 Universal Public Domain Dedication"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License 2.0", "the Mozilla Public License, v. 2.0"],
    "Unlicense": ["the Unlicense"],
}

# GNU licenses as (abbreviation, title, versions).
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)

# Creative Commons license conditions, mapped from abbreviation to full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Standard file headers and short license texts, as published by the license stewards.
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {title} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version. This program is distributed in the hope that it will
be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS
FOR A PARTICULAR PURPOSE. See the {title} for more details."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL
WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY,
OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""


def _generate_templates():
    aliases_by_id = dict(_LICENSE_ALIASES)
    for abbrev, title, versions in _GNU_LICENSES:
        for version in versions:
            spdx_id = f"{abbrev}-{float(version)}"
            aliases = (
                f"the {title}, version {version}",
                f"the {title} v{float(version)}",
            )
            aliases_by_id[spdx_id] = [*aliases, f"the GNU {abbrev} v{version}", spdx_id]
            yield LicenseTemplate(
                spdx_id, "header", _GNU_HEADER.format(title=title, version=version)
            )
    for abbrev, title in _CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            full_names = (
                f"{article} Creative Commons {title} {version}"
                for article in ("a", "the")
            )
            aliases_by_id[f"CC-{abbrev}-{version}"] = [
                f"CC {abbrev} {version}",
                *full_names,
            ]
    for spdx_id, aliases in aliases_by_id.items():
        for alias in aliases:
            yield LicenseTemplate(spdx_id, "notice", f"under {alias}")
            yield LicenseTemplate(spdx_id, "notice", f"under the terms of {alias}")
    yield LicenseTemplate("Apache-2.0", "header", _APACHE_HEADER)
    yield LicenseTemplate("MPL-2.0", "header", _MPL_HEADER)
    yield LicenseTemplate("MIT", "text", _MIT_TEXT)
    yield LicenseTemplate("ISC", "text", _ISC_TEXT)
    yield LicenseTemplate("BSD-2-Clause", "text", _BSD_TEXT.format(third_clause=""))
    yield LicenseTemplate(
        "BSD-3-Clause", "text", _BSD_TEXT.format(third_clause=_BSD_THIRD_CLAUSE)
    )
    yield LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "notice", "All rights reserved"
    )


TEMPLATES = tuple(_generate_templates())
