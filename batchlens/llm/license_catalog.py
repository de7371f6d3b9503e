"""Reference licences: a built-in catalogue of texts and notices, and a loader for custom ones."""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    lit,
    regexp_replace,
    replace,
    split,
)

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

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

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""
_ISC_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY
OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

# Full texts of the short licences and standard headers of two long ones, keyed by SPDX id.
LICENSE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "Apache-2.0": _APACHE_HEADER,
    "MPL-2.0": _MOZILLA_HEADER,
}

# The paragraphs of a source file header that identify its licence; the rest are disclaimers.
_APACHE_GRANTS = (
    _APACHE_HEADER.partition("http:")[0],
    """Licensed to the Apache Software Foundation (ASF) under one or more contributor license
    agreements. See the NOTICE file distributed with this work for additional information regarding
    copyright ownership. The ASF licenses this file to you under the Apache License, Version 2.0
    (the "License"); you may not use this file except in compliance with the License. You may obtain
    a copy of the License at""",
)
_GNU_GRANT = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""
_GNU_WORKS = ("file", "library", "program")

# Precomputed ``license_digests`` output for the published texts of the long licences. A second
# entry covers the text without the appendix after "END OF TERMS AND CONDITIONS". Recompute these
# whenever the text normalisation changes.
_LONG_DIGESTS = (
    ("Apache-2.0", "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8"),
    ("Apache-2.0", "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    ("CC0-1.0", "982e930b05041091f8768f9064644a6f44c73c335d341fef43dacb909b81004a"),
    ("GFDL-1.2", "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"),
    ("GFDL-1.3", "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"),
    ("GPL-1.0", "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8"),
    ("GPL-1.0", "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b"),
    ("GPL-2.0", "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae"),
    ("GPL-2.0", "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017"),
    ("GPL-3.0", "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e"),
    ("GPL-3.0", "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903"),
    ("LGPL-2.0", "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4"),
    ("LGPL-2.0", "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce"),
    ("LGPL-2.1", "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "4f5b1f698b043ceeef2571345293dbfb84bd53d5d3ce0401781310653bc7d08c"),
    ("MPL-2.0", "86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723"),
)

# Licence families as (SPDX id prefix, display name, versions).
_FAMILIES = (
    ("MIT", "MIT", ()),
    ("ISC", "ISC", ()),
    ("0BSD", "BSD Zero Clause", ()),
    ("BSD-2-Clause", "2-Clause BSD", ()),
    ("BSD-3-Clause", "3-Clause BSD", ()),
    ("Zlib", "zlib", ()),
    ("Unlicense", "Unlicense", ()),
    ("Apache", "Apache License", ("1.1", "2.0")),
    ("MPL", "Mozilla Public License", ("1.1", "2.0")),
    ("EPL", "Eclipse Public License", ("1.0", "2.0")),
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ("GFDL", "GNU Free Documentation License", ("1.2", "1.3")),
    ("CC0", "Creative Commons Zero", ("1.0",)),
    ("CC-BY", "Creative Commons Attribution", ("3.0", "4.0")),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike", ("3.0", "4.0")),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives", ("4.0",)),
    ("CC-BY-NC", "Creative Commons Attribution-NonCommercial", ("3.0", "4.0")),
    (
        "CC-BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ("3.0", "4.0"),
    ),
    (
        "CC-BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ("4.0",),
    ),
)

# Template fragments that surround the licence name in a one-sentence notice.
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "the", "a", "the terms of the")
_ENDINGS = ("", "License")


def built_in_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and ``text`` of common short licences, headers and one-line notices."""
    names = [
        (license_id, name)
        for license_id, aliases in _iter_license_names()
        for name in aliases
    ]
    templates = [
        " ".join(parts)
        for parts in product(_SUBJECTS, _VERBS, _ARTICLES, "*", _ENDINGS)
    ]
    notices_df = (
        _table(spark, names)
        .withColumn("wording", explode(split(lit("\n".join(templates)), "\n")))
        .select("license_id", replace("wording", lit("*"), "text"))
    )
    return _table(spark, list(_iter_license_texts())).union(notices_df)


def long_license_digests(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and ``digest`` of common licences too long to embed as text."""
    return _table(spark, list(_LONG_DIGESTS)).toDF("license_id", "digest")


def read_license_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``license_id`` and ``text`` from files with SPDX-style names such as ``GPL-3.0.txt``."""
    files_df = spark.read.text(folder, wholetext=True)
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files_df.select(license_id.alias("license_id"), col("value").alias("text"))


def _table(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    """Build a DataFrame from a single query plan literal, so reading it needs no Python worker."""
    pair = explode(from_json(lit(json.dumps(rows)), "array<array<string>>")).alias(
        "pair"
    )
    pairs_df = spark.range(1, numPartitions=1).select(pair)
    return pairs_df.selectExpr("pair[0] AS license_id", "pair[1] AS text")


def _iter_license_texts() -> Iterator[tuple[str, str]]:
    yield RIGHTS_RESERVED, "All rights reserved."
    for license_id, text in LICENSE_TEXTS.items():
        titles = (
            "",
            f"{license_id} License",
            f"The {license_id} License ({license_id})",
        )
        for title, rights_notice in product(titles, ("", "All rights reserved.")):
            yield license_id, f"{title}\n{rights_notice}\n{text}"
    for license_id, _ in _iter_license_names():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
    for grant in _APACHE_GRANTS:
        yield "Apache-2.0", grant
    for family, name, versions in _FAMILIES:
        if family.endswith("GPL"):
            for work, version in product(_GNU_WORKS, versions):
                grant = _GNU_GRANT.format(
                    work=work, name=name, version=version.removesuffix(".0")
                )
                yield f"{family}-{version}", grant


def _iter_license_names() -> Iterator[tuple[str, list[str]]]:
    for family, name, versions in _FAMILIES:
        if not versions:
            yield family, sorted({family, name})
        for version in versions:
            version_numbers = {version, version.removesuffix(".0")}
            prefixes = (
                f"{family} ",
                f"{family} v",
                f"{name} ",
                f"{name} v",
                f"{name}, version ",
            )
            aliases = [
                prefix + number
                for prefix in prefixes
                for number in sorted(version_numbers)
            ]
            if version == "4.0":
                aliases.append(f"{name} 4.0 International")
            yield f"{family}-{version}", aliases
