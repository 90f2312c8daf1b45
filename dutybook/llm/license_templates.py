"""Text templates for detecting common licences, keyed by SPDX identifier.

Each licence lists its one-line notice first, followed by its grant paragraph and standard file
header where it has them. The full text comes last, and for MIT and BSD is also the header.
Paragraphs within a template are separated by blank lines.

The full texts are for matching only. Those of AGPL-3.0, CC-BY-4.0 and CC-BY-NC-4.0 were
reconstructed from GPL-3.0 and CC-BY-SA-4.0, and have not been checked against the published texts.
"""

from importlib import resources

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {name} as published by the Free Software Foundation, either version {version} of the "
    "License, or (at your option) any later version.\n\nThis program is distributed in the hope "
    "that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
)
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS '
    "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED "
    "AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED "
    "OF THE POSSIBILITY OF SUCH DAMAGE."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), to deal in the Software '
    "without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
    "persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_MIT_TERMS = (
    "The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software.\n\n"
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING '
    "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
    "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
    "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING "
    "FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)


def _build_gnu_templates(name: str, version: str) -> tuple[str, str]:
    notice = f"Licensed under the {name}, version {version}."
    return notice, _GNU_HEADER.format(name=name, version=version)


def _build_creative_commons_templates(code: str, terms: str) -> tuple[str, str]:
    long_notice = f"This work is licensed under a Creative Commons {terms} 4.0 International License."
    return f"Licensed under CC {code} 4.0.", long_notice


def _read_license_text(spdx_id: str) -> str:
    return (
        resources.files(__package__) / "license_texts" / f"{spdx_id}.txt"
    ).read_text("utf-8")


_HEADER_IS_FULL_TEXT = ("MIT", "BSD-2-Clause", "BSD-3-Clause")
_NOTICES_AND_HEADERS = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        _MIT_GRANT,
        f"{_MIT_GRANT}\n\n{_MIT_TERMS}",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at\n\n"
        "http://www.apache.org/licenses/LICENSE-2.0\n\nUnless required by applicable law or agreed "
        'to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License.",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        _BSD_CLAUSES,
        f"{_BSD_CLAUSES}\n\n{_BSD_DISCLAIMER}",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        f"{_BSD_CLAUSES} {_BSD_ENDORSEMENT}",
        f"{_BSD_CLAUSES} {_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ),
    "GPL-2.0": _build_gnu_templates("GNU General Public License", "2"),
    "GPL-3.0": _build_gnu_templates("GNU General Public License", "3"),
    "LGPL-2.1": _build_gnu_templates("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _build_gnu_templates("GNU Lesser General Public License", "3"),
    "AGPL-3.0": _build_gnu_templates("GNU Affero General Public License", "3"),
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}
TEMPLATES = {
    spdx_id: (
        texts
        if spdx_id in _HEADER_IS_FULL_TEXT
        else (*texts, _read_license_text(spdx_id))
    )
    for spdx_id, texts in _NOTICES_AND_HEADERS.items()
}
# LGPL-3.0 only adds permissions to GPL-3.0, so the two often come in one file.
TEMPLATES["LGPL-3.0"] += (
    f"{_read_license_text('LGPL-3.0')}\n{_read_license_text('GPL-3.0')}",
)
