"""A starter catalog for license scans: common licenses, their standard headers, and notices."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from cellwave.functions import literal, text_array
from cellwave.llm.licenses import compute_license_digests

# Maps each SPDX id to its category, followed by the aliases used in license notices.
_LICENSES = {
    "0BSD": ("public_domain", "Zero-Clause BSD"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "CC-BY-NC-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-ND-4.0": ("restricted",),
    "CC-BY-NC-SA-4.0": ("restricted",),
    "CC-BY-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "CC0-1.0": ("public_domain", "CC0", "CC0 1.0 Universal"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License, version 1.3"),
    "GPL-2.0": ("copyleft", "GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, version 3", "GPLv3"),
    "ISC": ("permissive",),
    "LGPL-2.1": (
        "copyleft",
        "GNU Lesser General Public License, version 2.1",
        "LGPLv2.1",
    ),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3", "LGPLv3"),
    "LicenseRef-All-Rights-Reserved": ("proprietary",),
    "MIT": ("permissive",),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License 2.0",
        "Mozilla Public License, version 2.0",
    ),
}
_SUBJECTS = ("", "This work is", "This file is", "This project is", "This software is")
_VERBS = ("licensed", "released", "distributed", "available")
_PHRASES = ("{}", "the {}", "the {} License", "a {} License")

# Precomputed with compute_license_digests from the published texts of the long licenses. A second
# entry is the same text without the appendix that follows "END OF TERMS AND CONDITIONS".
_LONG_TEXT_DIGESTS = (
    ("Apache-2.0", "3f7cc0ed37dbe5392f5f4a28a0089d8870753125cce619a6054845f38a6bef30"),
    ("Apache-2.0", "e5e77b16b9d4aba02c189d1cf1d1a0475b00468169429fec48924ecabdb77029"),
    ("CC0-1.0", "c3f908b7b946de88b379a5ecaa0356b27517c676be199891b104ef23ace5850d"),
    ("GFDL-1.3", "418eaff7dc11c9eb79032694c5c0f749ef90b660fa54858f4bf81c15f145b667"),
    ("GPL-2.0", "d66a325b63a9ce4dce79664fe81fd5d5b64d44d01f6b1ecc69cd3395eb2a297c"),
    ("GPL-2.0", "fd809f3a3e138e7517a795941a4f995db4c78ed173fb4694c31b0c4a731ed2ef"),
    ("GPL-3.0", "894e8564582e0a7f4af52c4d53f41b480ad88d73871df8041dab7962b5d160b8"),
    ("GPL-3.0", "3dbd1fb3cbdab580a0e25f50ea1bbd6ee5b1de0b33602cb26462bd7342b7c14a"),
    ("LGPL-2.1", "ee9b76cea32c902fd70e3018c492245e78f05227ed5745dc8adecb658d5e792f"),
    ("LGPL-2.1", "b5b7f0e53b5d0cb31166db6eec298f0b28e1ec7da63eea32aec6d5e74df8b516"),
    ("LGPL-3.0", "3fd8c609ab9d50abd8cf8a51de58489cc08be69be96b0cae8e720ee4670ed12a"),
    ("MPL-2.0", "22561ce577c1606f1056c97e416ae0260c4e45c6e8243477306f7b01129494fc"),
)

# Published texts of the short licenses and standard license headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either
version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
General Public License for more details.

You should have received a copy of the GNU General Public License along with this program. If not,
see <https://www.gnu.org/licenses/>."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-3.0": _GPL_HEADER,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
}


def build_standard_catalog(spark: SparkSession) -> DataFrame:
    """Build the default catalog of ``digest``, ``license_id`` and ``category``.

    To extend it, union it with the output of ``compute_license_digests``.
    """
    rows = (
        (digest, license_id, _LICENSES[license_id][0])
        for license_id, digest in _LONG_TEXT_DIGESTS
    )
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return compute_license_digests(_build_short_texts(spark)).union(
        spark.sql(f"VALUES {values}")
    )


def _build_short_texts(spark: SparkSession) -> DataFrame:
    """Generate license texts with and without titles, common notices per alias, and SPDX tags."""
    values = ", ".join(
        f"({literal(license_id)}, {literal(category)}, {text_array([license_id, *aliases])}, "
        f"{literal(LICENSE_TEXTS.get(license_id))})"
        for license_id, (category, *aliases) in _LICENSES.items()
    )
    templates = text_array(
        f"{subject} {verb} under {phrase}"
        for subject, verb, phrase in product(_SUBJECTS, _VERBS, _PHRASES)
    )
    notices = f"transform({templates}, form -> replace(form, '{{}}', name))"
    titles = r"array('', name || ' License\n', 'The ' || name || ' License (' || name || ')\n')"
    titled_texts = f"transform({titles}, title -> title || wording)"
    spdx_tag = "array('SPDX-License-Identifier: ' || license_id)"
    texts = f"flatten(transform(names, name -> concat({notices}, {titled_texts}, {spdx_tag})))"
    licenses = spark.sql(f"VALUES {values}").toDF(
        "license_id", "category", "names", "wording"
    )
    return licenses.selectExpr(
        "license_id", "category", f"explode(array_compact({texts})) AS text"
    )
