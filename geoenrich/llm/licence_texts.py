"""Texts of common licences and of the notices that name them.

Placeholders for years and holders are left out, as they differ from file to
file. ``TEMPLATES`` maps an SPDX identifier to its texts. A notice is worded so
that the words around a licence's name are too few to match without it: its
name makes up more than a third of its word pairs. ``full_texts`` adds the long
licences, whose texts stand in the folder ``licences``.
"""

from importlib import resources

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. """

BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission. """

BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

GNU_NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version. This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."""

MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for
any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but
is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software. 3. This notice may not be removed or altered from any source distribution."""

#: Texts, and notices with a wording of their own.
TEXTS: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (APACHE_NOTICE,),
    "Apache-2.0 OR MIT": ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.",),
    "BSD-2-Clause": (BSD_CONDITIONS + BSD_WARRANTY,),
    "BSD-3-Clause": (BSD_CONDITIONS + BSD_NAMES + BSD_WARRANTY,),
    "ISC": (ISC,),
    "MIT": (MIT,),
    "MPL-2.0": (MPL_NOTICE,),
    "Unlicense": (UNLICENSE, "under the Unlicense"),
    "Zlib": (ZLIB,),
}

#: Names by which notices call a licence, after "the".
NAMES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License v2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "EPL-1.0": ("Eclipse Public License, Version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0"),
    "EPL-2.0": ("Eclipse Public License, Version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"),
    "Zlib": ("zlib License",),
}

#: Short names, after "under". Those of one word stand for the whole licence.
SHORT_NAMES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": ("Apache 2.0", "Apache-2.0 License"),
    "ISC": ("ISC",),
    "MIT": ("MIT",),
    "MPL-2.0": ("MPL 2.0",),
}

#: Licences of the GNU project: name, short name, what they call the work, and versions. The last column
#: is the identifier for notices that give no version.
GNU = (
    ("GNU General Public License", "GPL", "program", ("2", "3"), "GPL-1.0-or-later"),
    ("GNU Lesser General Public License", "LGPL", "library", ("2.1", "3"), "LGPL-2.0-or-later"),
    ("GNU Library General Public License", "LGPL", "library", ("2",), "LGPL-2.0-or-later"),
    ("GNU Affero General Public License", "AGPL", "program", ("3",), "AGPL-3.0"),
)

#: Creative Commons licences: short name and full name; and what follows each version in the full name.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CREATIVE_COMMONS_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _templates() -> dict[str, tuple[str, ...]]:
    found: dict[str, list[str]] = {licence: list(texts) for licence, texts in TEXTS.items()}

    def add(licence: str, *texts: str) -> None:
        found.setdefault(licence, []).extend(texts)

    def add_names(licence: str, *names: str) -> None:
        for name in names:
            add(licence, f"Licensed under the {name}.", f"Released under the {name}.", f"terms of the {name}")

    for licence, names in NAMES.items():
        add_names(licence, *names)
    for licence, names in SHORT_NAMES.items():
        add(licence, *(f"{verb} under {name}." for name in names for verb in ("Licensed", "Released")))
    for name, short, work, versions, any_version in GNU:
        add_names(any_version, name)
        add(any_version, f"This work is licensed under the {name}.", f"under the {short}", f"Licensed under {short}.")
        for version in versions:
            licence = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            add_names(licence, f"{name}, version {version}", f"{name} v{version}", f"{name} v{version}.0")
            add(licence, f"This work is licensed under the {name}, version {version}.", f"under the {short}v{version}",
                f"Licensed under {short}v{version}.", f"Released under {short}v{version}.",
                f"Licensed under {short} v{version}.", f"Licensed under the {short}, version {version}.",
                *(GNU_NOTICE.format(work=w, name=name, version=version) for w in {work: 0, "program": 0}))
    for short, name in CREATIVE_COMMONS.items():
        for version, scope in CREATIVE_COMMONS_VERSIONS.items():
            add(f"CC-{short}-{version}", f"Licensed under CC {short} {version}.",
                f"This work is licensed under a Creative Commons {name} {version} {scope} License.",
                f"Licensed under the Creative Commons {name} {version} {scope} License.",
                f"Creative Commons {name} {version}")
    for licence in list(found):
        if " " not in licence and not licence.endswith("-or-later"):
            add(licence, f"License-Identifier: {licence}")
    for short, name in CREATIVE_COMMONS.items():
        add(f"CC-{short}", f"under CC {short}", f"a Creative Commons {name} License")
    return {licence: tuple(dict.fromkeys(texts)) for licence, texts in sorted(found.items())}


TEMPLATES = _templates()

#: What the GNU Affero licence adds to the GNU General Public License, beside its own name.
AFFERO_SECTION = """Notwithstanding any other provision of this License, if you modify the Program, your modified version
must prominently offer all users interacting with it remotely through a computer network (if your version supports such
interaction) an opportunity to receive the Corresponding Source of your version by providing access to the Corresponding
Source from a network server at no charge, through some standard or customary means of facilitating copying of
software."""


def full_texts() -> dict[str, str]:
    """The long licences word for word, by SPDX identifier."""
    found = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8")
             for f in resources.files("geoenrich.llm").joinpath("licences").iterdir() if f.name.endswith(".txt")}
    affero = found["GPL-3.0"].replace("GNU General Public", "GNU Affero General Public").replace(
        "GNU GENERAL PUBLIC", "GNU AFFERO GENERAL PUBLIC")
    return found | {"AGPL-3.0": f"{affero} {AFFERO_SECTION}"}
