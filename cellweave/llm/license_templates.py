"""Text templates for common licenses and license notices, keyed by SPDX identifier.

Long licenses are stored verbatim, as published by their stewards, in `license_texts`.
"""

from importlib import resources
from typing import NamedTuple


class Template(NamedTuple):
    """A reference `text` that identifies a `license`.

    An `exact` template must match word for word, with no insertions. Other templates tolerate
    edits, except in their `key_phrases`, which distinguish the license from similar ones.
    """

    license: str
    text: str
    exact: bool = False
    key_phrases: tuple[str, ...] = ()


# Prefixes and license names used in one-line notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)
_NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "BSL-1.0": "the Boost Software License, Version 1.0",
    "MPL-2.0": "the Mozilla Public License, Version 2.0",
    "CC0-1.0": "CC0 1.0",
}
_GNU_KINDS = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License texts, or the standard headers that the licenses prescribe.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. {more}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_GNU = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version. This program is distributed in the hope that it will
be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS
FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details.
"""
_MOZILLA = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

LICENSE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC,
    "Apache-2.0": _APACHE,
    "BSD-2-Clause": _BSD.format(more=""),
    "BSD-3-Clause": _BSD.format(more=_BSD_THIRD_CLAUSE),
    "MPL-2.0": _MOZILLA,
    **{
        key: _GNU.format(kind=kind, version=version)
        for key, (kind, version) in _GNU_KINDS.items()
    },
    "Unlicense": _UNLICENSE,
}
_KEY_PHRASES = {
    "Apache-2.0": ("Apache", "2.0"),
    "MPL-2.0": ("Mozilla", "2.0"),
    **{
        key: (f"GNU {kind}", f"version {version}")
        for key, (kind, version) in _GNU_KINDS.items()
    },
}
# AGPL-3.0 contains nearly all of GPL-3.0 and even names it, but does not contain this phrase.
_FULL_TEXT_PHRASES = _KEY_PHRASES | {"GPL-3.0": ("to version 3 of the GNU General",)}


def _notices() -> list[tuple[str, str]]:
    """Return (license ID, text) pairs for one-line notices and SPDX tags."""
    names = list(_NAMES.items())
    for key, (kind, version) in _GNU_KINDS.items():
        for version_label in dict.fromkeys([version, key.rpartition("-")[2]]):
            names.append(
                (key, f"the GNU {kind} Public License, version {version_label}")
            )
            names.append((key, f"the GNU {kind} Public License v{version_label}"))
    for code, terms in _CREATIVE_COMMONS.items():
        names.append((f"CC-{code}-4.0", f"CC {code} 4.0"))
        names.append((f"CC-{code}-4.0", f"Creative Commons {terms} 4.0"))
    tags = [
        (key, f"SPDX-License-Identifier: {key}{suffix}")
        for key in dict(names) | LICENSE_TEXTS
        for suffix in (("", "-only", "-or-later") if key in _GNU_KINDS else ("",))
    ]
    notices = [
        (key, f"{prefix} {name}.") for key, name in names for prefix in _NOTICE_PREFIXES
    ]
    return [*notices, *tags, ("LicenseRef-All-Rights-Reserved", "All rights reserved.")]


def full_license_texts() -> dict[str, str]:
    """Load the full texts of the long licenses, keyed by SPDX identifier."""
    files = (resources.files(__package__) / "license_texts").iterdir()
    return dict(
        sorted(
            (file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files
        )
    )


def standard_templates() -> list[Template]:
    """Return all built-in templates."""
    fuzzy_templates = [
        Template(key, text, key_phrases=phrases.get(key, ()))
        for texts, phrases in (
            (LICENSE_TEXTS, _KEY_PHRASES),
            (full_license_texts(), _FULL_TEXT_PHRASES),
        )
        for key, text in texts.items()
    ]
    return fuzzy_templates + [
        Template(key, text, exact=True) for key, text in _notices()
    ]
