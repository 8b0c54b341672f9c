"""Catalogue of detectable licences, with their SPDX ids, usage terms and text variants."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

# Licence categories, ordered from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

# One-line notices have the form "<subject> <verb> under <licence name>".
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
)
NOTICE_VERBS = ("licensed", "released", "distributed", "available")


@dataclass(frozen=True)
class License:
    """A licence and the text variants that identify it.

    `names` are the aliases used in titles and notices. `texts` holds the full text and standard headers.
    `digests` holds hashes of additional texts, precomputed with `licenses.text_digest`.
    """

    id: str
    terms: str
    names: Sequence[str] = ()
    texts: Sequence[str] = ()
    digests: Sequence[str] = ()

    def wordings(self) -> Iterator[str]:
        yield f"SPDX-License-Identifier: {self.id}"
        for title in ("", *self.names, *[f"The {name}" for name in self.names]):
            yield from (f"{title}\n{text}" for text in self.texts)
        for name in self.names:
            for prefix in (
                f"{subject} {verb} under"
                for subject in NOTICE_SUBJECTS
                for verb in NOTICE_VERBS
            ):
                yield from (f"{prefix} {name}", f"{prefix} the {name}")


# Full texts of short licences and standard headers of long ones, as officially published.
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC_TEMPLATE = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

BSD_TEMPLATE = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
BSD_AUTHOR_CLAUSE = """
3. The name of the author may not be used to endorse or promote products derived from this software without specific
prior written permission.
"""

ZLIB_TEXT = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution.
"""

APACHE_OPENING = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at
"""
APACHE_HEADER = f"""{APACHE_OPENING}
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

GNU_TEMPLATE = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""

MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)

# Digests of the published texts of long licences. Where three are listed, the second omits the appendix,
# and the third also omits the line "END OF TERMS AND CONDITIONS".
LONG_TEXT_DIGESTS = {
    "Apache-2.0": (
        "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8",
        "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a",
        "0828cb31b87462656bc37a62b079fb7d5dd4b21049f02202c528bc5ac5c882b6",
    ),
    "CC0-1.0": ("b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a",),
    "GFDL-1.2": ("addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663",),
    "GFDL-1.3": ("1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47",),
    "GPL-2.0": (
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
        "fb96b86006f6d79efd8f38a911265e2de1ea25b1493cb02fdd9439f51f3c58ce",
    ),
    "GPL-3.0": (
        "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
        "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
        "f180150656555c7298c0b4d6353e372231e2ef93255a9ee8c45bc0b42e64d93a",
    ),
    "LGPL-2.0": (
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
        "feb3c60773e0226adb30cc608bf465e4ac145a5a100bccf45efde6aedd90ea48",
    ),
    "LGPL-2.1": (
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
        "0ec5ba3eab68c067edf446da812751954f31ff047b880d2916dc422818f47123",
    ),
    "LGPL-3.0": ("a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",),
    "MPL-2.0": ("86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723",),
}

# Creative Commons licence elements, and the category of each combination.
CC_ELEMENTS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}
CC_TERMS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY-NC": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
}


def _make_gnu_license(short_name: str, name: str, version: str) -> License:
    spdx_id = f"{short_name}-{float(version)}"
    names = (
        f"{name}, version {version}",
        f"{name} v{float(version)}",
        f"{short_name} v{version}",
        spdx_id,
    )
    headers = [
        GNU_TEMPLATE.format(work=work, name=name, version=version)
        for work in ("program", "library")
    ]
    tags = [
        f"SPDX-License-Identifier: {spdx_id}-{suffix}"
        for suffix in ("only", "or-later")
    ]
    return License(
        spdx_id,
        "copyleft",
        names,
        (*headers, *tags),
        LONG_TEXT_DIGESTS.get(spdx_id, ()),
    )


def _make_cc_license(code: str) -> License:
    long_name = f"Creative Commons {'-'.join(CC_ELEMENTS[part] for part in code.split('-'))} 4.0 International"
    names = (
        f"CC {code} 4.0",
        long_name,
        f"{long_name} License",
        f"a {long_name} License",
    )
    return License(f"CC-{code}-4.0", CC_TERMS[code], names)


LICENSES = (
    License(
        "CC0-1.0",
        "public_domain",
        ("CC0", "CC0 1.0", "CC0 1.0 Universal"),
        (),
        LONG_TEXT_DIGESTS["CC0-1.0"],
    ),
    License("Unlicense", "public_domain", ("Unlicense",), (UNLICENSE_OPENING,)),
    License(
        "MIT",
        "permissive",
        ("MIT", "MIT License", "The MIT License (MIT)"),
        (MIT_TEXT,),
    ),
    License(
        "ISC",
        "permissive",
        ("ISC License",),
        (ISC_TEMPLATE.format(condition=ISC_CONDITION),),
    ),
    License(
        "0BSD",
        "permissive",
        ("BSD Zero Clause License",),
        (ISC_TEMPLATE.format(condition=""),),
    ),
    License(
        "BSD-2-Clause",
        "permissive",
        ("BSD 2-Clause License",),
        (BSD_TEMPLATE.format(third_clause=""),),
    ),
    License(
        "BSD-3-Clause",
        "permissive",
        ("BSD 3-Clause License",),
        [
            BSD_TEMPLATE.format(third_clause=clause)
            for clause in (BSD_THIRD_CLAUSE, BSD_AUTHOR_CLAUSE)
        ],
    ),
    License("Zlib", "permissive", ("zlib License",), (ZLIB_TEXT,)),
    License(
        "Apache-2.0",
        "permissive",
        (
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache 2.0 License",
            "Apache 2.0",
        ),
        (APACHE_OPENING, APACHE_HEADER),
        LONG_TEXT_DIGESTS["Apache-2.0"],
    ),
    License(
        "MPL-2.0",
        "copyleft",
        ("Mozilla Public License 2.0", "MPL 2.0"),
        (MPL_HEADER,),
        LONG_TEXT_DIGESTS["MPL-2.0"],
    ),
    _make_gnu_license("LGPL", "GNU Library General Public License", "2"),
    _make_gnu_license("LGPL", "GNU Lesser General Public License", "2.1"),
    _make_gnu_license("LGPL", "GNU Lesser General Public License", "3"),
    _make_gnu_license("GPL", "GNU General Public License", "2"),
    _make_gnu_license("GPL", "GNU General Public License", "3"),
    _make_gnu_license("AGPL", "GNU Affero General Public License", "3"),
    _make_gnu_license("GFDL", "GNU Free Documentation License", "1.2"),
    _make_gnu_license("GFDL", "GNU Free Documentation License", "1.3"),
    *map(_make_cc_license, CC_TERMS),
    License(
        "LicenseRef-All-Rights-Reserved", "reserved", texts=("All rights reserved.",)
    ),
)
