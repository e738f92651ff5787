"""Licence texts and notices that the licence scan looks for, as published.

Long licences lie as whole files in ``license_files``, named after the licence.
"""

from __future__ import annotations

import re
from importlib.resources import files

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so"""
MIT_CONDITION = """subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
BSD_ADVERTISING = """3. All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization."""
BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

#: Licence, its title in notices, and its version.
GNU = [(f"{short}-{version}", f"GNU {kind}General Public License", version) for short, kind, versions in [
    ("GPL", "", ("1.0", "2.0", "3.0")), ("LGPL", "Library ", ("2.0",)), ("LGPL", "Lesser ", ("2.1", "3.0")),
    ("AGPL", "Affero ", ("3.0",))] for version in versions]
#: Creative Commons licences: short and long name of each kind.
CREATIVE_COMMONS = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
CREATIVE_COMMONS_VERSIONS = [("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]


def _gnu_notices(name: str, title: str, version: str) -> list[tuple[str, str]]:
    number = version.removesuffix(".0")
    program = "library" if name.startswith("LGPL") else "program"
    grant = f"This {program} is free software: you can redistribute it and/or modify it under the terms of the {title}"
    later = (f"{grant} as published by the Free Software Foundation, either version {number} of the License, or (at your "
             "option) any later version.")
    warranty = (f"This {program} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
                f"the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {title} for more "
                "details.")
    return [(name, text) for text in (
        f"This work is licensed under the {title}, version {number}.", later, f"{later} {warranty}",
        f"{grant} version {number} as published by the Free Software Foundation.")]


def _whole_texts() -> list[tuple[str, str]]:
    """Every file of ``license_files``, without marks before its first and after its last word."""
    found = sorted(files("vendora.llm").joinpath("license_files").iterdir(), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt"), re.sub(r"^\W+|\W+$", "", f.read_text("utf-8"))) for f in found]


#: Licence and the wording of its text or of one of its notices. A licence may have several.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", f"{MIT_GRANT}, {MIT_CONDITION} {MIT_DISCLAIMER}"),
    ("MIT", f"{MIT_GRANT}, {MIT_CONDITION}"),
    ("MIT-0", f"{MIT_GRANT}. {MIT_DISCLAIMER}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""),
    *[notice for licence in GNU for notice in _gnu_notices(*licence)],
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0."""),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-1.1", "Licensed under the Mozilla Public License, version 1.1."),
    ("EPL-2.0", "Licensed under the Eclipse Public License, version 2.0."),
    ("EPL-1.0", "Licensed under the Eclipse Public License, version 1.0."),
    ("BSD-2-Clause", f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"),
    ("BSD-2-Clause", BSD_CONDITIONS),
    ("BSD-3-Clause", f"{BSD_CONDITIONS} 3. {BSD_NAMES} {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{BSD_CONDITIONS} 3. {BSD_NAMES}"),
    ("BSD-4-Clause", f"{BSD_CONDITIONS} {BSD_ADVERTISING} 4. {BSD_NAMES} {BSD_DISCLAIMER}"),
    ("ISC", f"{ISC_GRANT}, {ISC_CONDITION} {ISC_DISCLAIMER}"),
    ("ISC", f"{ISC_GRANT}, {ISC_CONDITION}"),
    ("0BSD", f"{ISC_GRANT}. {ISC_DISCLAIMER}"),
    *[(f"CC-{short}-{version}", text) for short, long in CREATIVE_COMMONS for version, port in CREATIVE_COMMONS_VERSIONS
      for text in (f"Licensed under CC {short} {version}.",
                   f"This work is licensed under a Creative Commons {long} {version} {port} License.")],
    ("All-rights-reserved", "All rights reserved."),
    *_whole_texts(),
]

#: Words that tell a licence from its relatives. Where a template has them, so must the text, without a gap.
DECIDING = {
    "MIT": ["MIT License", "this permission notice shall be included"],
    "Apache-2.0": ["Version 2.0"],
    "MPL-1.1": ["Mozilla Public License", "version 1.1"],
    "MPL-2.0": ["Mozilla Public License", "version 2.0", "v. 2.0"],
    "EPL-1.0": ["Eclipse Public License", "version 1.0"],
    "EPL-2.0": ["Eclipse Public License", "version 2.0"],
    "BSD-3-Clause": ["endorse or promote products"],
    "BSD-4-Clause": ["advertising materials mentioning features", "endorse or promote products"],
    "ISC": ["this permission notice appear in all copies"],
    "GFDL-1.2": ["Free Documentation License Version 1.2"],
    "GFDL-1.3": ["Free Documentation License Version 1.3"],
} | {
    name: [title, f"version {version.removesuffix('.0')}", f"{title} version {version.removesuffix('.0')}"]
    for name, title, version in GNU
} | {
    f"CC-{short}-{version}": [f"CC {short} {version}", f"Commons {long} {version}"]
    for short, long in CREATIVE_COMMONS for version, _ in CREATIVE_COMMONS_VERSIONS
}
