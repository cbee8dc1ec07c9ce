"""Text templates for common licenses and license notices, keyed by SPDX identifier.

Words in double braces are required for a match.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

_MIT_DISCLAIMER = """
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software."""
_BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    {{endorse or promote}} products derived from this software without specific prior written
    permission."""
_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, {{provided that}} the above copyright notice and this permission notice
    appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
    WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""
_APACHE_HEADER = """
    Licensed under the {{Apache}} License, Version {{2.0}} (the "License"); you may not use this
    file except in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""
_MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the {{Mozilla Public License}}, v. {{2.0}}. If
    a copy of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/."""
_UNLICENSE = """
    This is free and {{unencumbered}} software released into the public domain. Anyone is free to
    copy, modify, publish, use, compile, sell, or distribute this software, either in source code
    form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
    means."""
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    %s as published by the Free Software Foundation, either {{version %s}} of the License, or (at
    your option) {{any later version}}."""
_NOTICE_FORMATS = (
    "Licensed under %s",
    "Licensed under the %s",
    "Released under the %s",
    "Distributed under the terms of the %s",
    "This work is licensed under the %s",
)

_LICENSE_TEXTS = (
    ("MIT", _MIT_GRANT + _MIT_DISCLAIMER),
    ("MIT", _MIT_GRANT),
    ("BSD-2-Clause", _BSD_GRANT + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_GRANT + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("ISC", _ISC),
    ("Apache-2.0", _APACHE_HEADER),
    ("MPL-2.0", _MOZILLA_HEADER),
    ("Unlicense", _UNLICENSE),
    ("LicenseRef-All-Rights-Reserved", "{{All rights reserved}}"),
)
_LICENSE_NAMES = (
    ("MIT", "{{MIT}} License"),
    ("BSD-2-Clause", "{{BSD 2-Clause}} License"),
    ("BSD-3-Clause", "{{BSD 3-Clause}} License"),
    ("ISC", "{{ISC}} License"),
    ("Apache-2.0", "{{Apache}} License, Version {{2.0}}"),
    ("MPL-2.0", "{{Mozilla Public}} License, Version {{2.0}}"),
    ("CC0-1.0", "{{CC0}} 1.0"),
)
_GNU_LICENSES = (
    ("GPL", "{{GNU General Public}} License", ("2", "3")),
    ("LGPL", "{{GNU Lesser General Public}} License", ("2.1", "3")),
    ("AGPL", "{{GNU Affero General Public}} License", ("3",)),
)
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def _generate_notices(spdx_id: str, name: str) -> Iterator[tuple[str, str]]:
    return ((spdx_id, notice_format % name) for notice_format in _NOTICE_FORMATS)


def _generate_gnu_templates() -> Iterator[tuple[str, str]]:
    for abbreviation, name, versions in _GNU_LICENSES:
        for version in versions:
            base_id = f"{abbreviation}-{float(version)}"
            yield f"{base_id}-or-later", _GNU_HEADER % (name, version)
            yield from _generate_notices(
                f"{base_id}-only", "%s, version {{%s}}" % (name, version)
            )


def _generate_cc_templates() -> Iterator[tuple[str, str]]:
    for variant in _CC_VARIANTS:
        full_name = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        for version in ("3.0", "4.0"):
            for name in (f"CC {variant}", f"Creative Commons {full_name}"):
                yield from _generate_notices(
                    f"CC-{variant}-{version}", "{{%s %s}}" % (name, version)
                )


def _build_templates() -> dict[str, list[str]]:
    notices = chain.from_iterable(_generate_notices(*entry) for entry in _LICENSE_NAMES)
    templates = defaultdict(list)
    for spdx_id, text in chain(
        _LICENSE_TEXTS, notices, _generate_gnu_templates(), _generate_cc_templates()
    ):
        templates[spdx_id].append(text)
    return {
        spdx_id: [*texts, "{{SPDX-License-Identifier: %s}}" % spdx_id]
        for spdx_id, texts in templates.items()
    }


TEMPLATES = _build_templates()
