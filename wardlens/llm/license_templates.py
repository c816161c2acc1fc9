"""Default license text and notice templates for license scans.

The texts use the published wording of each license. SPDX identifiers are used where available.
"""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that identifies a license, along with the license's reuse category (``terms``).

    If ``name`` is set, a passage must share a bigram with that part of the text. Otherwise, a short
    notice could match on its prefix alone, regardless of which license it names.
    """

    license_id: str
    terms: str
    text: str
    name: str = ""


# Ordered from least to most restrictive.
TERMS = ("public-domain", "permissive", "copyleft", "restricted", "reserved")

# License ID -> (terms, *names used for the license in notices).
_LICENSES = {
    "CC0-1.0": (
        "public-domain",
        "CC0 1.0",
        "the CC0 1.0 Universal Public Domain Dedication",
    ),
    "Unlicense": ("public-domain", "the Unlicense"),
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": (
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0"),
    "GPL-2.0": (
        "copyleft",
        "the GNU General Public License, version 2",
        "the GNU GPL v2",
    ),
    "GPL-3.0": (
        "copyleft",
        "the GNU General Public License, version 3",
        "the GNU GPL v3",
    ),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    "GFDL-1.3": ("copyleft", "the GNU Free Documentation License, version 1.3"),
}

# Creative Commons licenses as (code, terms, full name).
_CREATIVE_COMMONS = (
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "restricted", "Attribution-NoDerivatives"),
    ("BY-NC", "restricted", "Attribution-NonCommercial"),
    ("BY-NC-SA", "restricted", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "restricted", "Attribution-NonCommercial-NoDerivatives"),
)

_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
    "Distributed under the terms of",
)

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_MIT_REST = """The above copyright notice and this permission notice shall be included in all copies
or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_ISC_REST = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_REST = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

_APACHE_REST = """http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GNU_GRANT = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version."""

_GNU_REST = """This {work} is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
See the GNU {kind} Public License for more details.

You should have received a copy of the GNU {kind} Public License along with this {work}."""

_GNU_VARIANTS = {
    "GPL-2.0": {"work": "program", "kind": "General", "version": "2"},
    "GPL-3.0": {"work": "program", "kind": "General", "version": "3"},
    "LGPL-2.1": {"work": "library", "kind": "Lesser General", "version": "2.1"},
    "LGPL-3.0": {"work": "library", "kind": "Lesser General", "version": "3"},
    "AGPL-3.0": {"work": "program", "kind": "Affero General", "version": "3"},
}

_MPL_GRANT = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_MPL_REST = """If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)

_UNLICENSE_REST = """Anyone is free to copy, modify, publish, use, compile, sell, or distribute this
software, either in source code form or as a compiled binary, for any purpose, commercial or
non-commercial, and by any means."""

# License ID -> (grant clause, remaining text). The grant is also used as a standalone template.
_LICENSE_TEXTS = {
    "MIT": (_MIT_GRANT, _MIT_REST),
    "ISC": (_ISC_GRANT, _ISC_REST),
    "BSD-2-Clause": (_BSD_GRANT, _BSD_REST),
    "BSD-3-Clause": (f"{_BSD_GRANT}\n\n{_BSD_THIRD_CLAUSE}", _BSD_REST),
    "Apache-2.0": (_APACHE_GRANT, _APACHE_REST),
    "MPL-2.0": (_MPL_GRANT, _MPL_REST),
    "Unlicense": (_UNLICENSE_GRANT, _UNLICENSE_REST),
    **{
        license_id: (_GNU_GRANT.format(**variant), _GNU_REST.format(**variant))
        for license_id, variant in _GNU_VARIANTS.items()
    },
}


def standard_templates() -> list[Template]:
    """Return one-line notices for 20 licenses, plus full texts or file headers for common ones."""
    licenses = dict(_LICENSES)
    for code, terms, name in _CREATIVE_COMMONS:
        full_name = f"a Creative Commons {name} 4.0 International License"
        licenses[f"CC-{code}-4.0"] = (terms, f"CC {code} 4.0", full_name)

    templates = [Template("All-Rights-Reserved", "reserved", "All rights reserved.")]
    for license_id, (terms, *names) in licenses.items():
        for prefix in _NOTICE_PREFIXES:
            templates += [
                Template(license_id, terms, f"{prefix} {name}.", name) for name in names
            ]
        texts = [f"SPDX-License-Identifier: {license_id}"]
        if sections := _LICENSE_TEXTS.get(license_id):
            texts += [sections[0], "\n\n".join(sections)]
        templates += [Template(license_id, terms, text) for text in texts]
    return templates
