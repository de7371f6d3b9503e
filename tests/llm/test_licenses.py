"""Test license scanning. The names in the copyright lines are fictional."""

from __future__ import annotations

import hashlib
import textwrap
from pathlib import Path

import pyspark
import pytest

from batchlens.llm import queries
from batchlens.llm.license_catalog import (
    RIGHTS_RESERVED,
    LICENSE_TEXTS,
    read_license_folder,
)
from batchlens.llm.licenses import scan_licenses
from tests.llm.corpus import (
    generate_edge_case_documents,
    generate_text,
    read_table_rows,
    table,
)
from tests.support import assert_same_rows

NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": RIGHTS_RESERVED,
}

# Location and file names of the full license texts shipped with Debian.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
SYSTEM_LICENSE_FILENAMES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic-1.0-Perl": "Artistic",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": "GFDL-1.2",
    "GFDL-1.3": "GFDL-1.3",
    "GPL-1.0": "GPL-1",
    "GPL-2.0": "GPL-2",
    "GPL-3.0": "GPL-3",
    "LGPL-2.0": "LGPL-2",
    "LGPL-2.1": "LGPL-2.1",
    "LGPL-3.0": "LGPL-3",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


def test_matching_ignores_formatting_but_not_wording(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    commented = textwrap.indent(textwrap.fill(mit, 31, break_on_hyphens=False), " * ")
    british = mit.replace("sublicense", "sub-licence").replace('"', "”").upper()
    bulleted = (
        bsd.replace("1. ", "* ").replace("2. ", "(b) ").replace("HOLDER", "OWNER")
    )
    header = textwrap.indent(
        LICENSE_TEXTS["Apache-2.0"].replace("http:", "https:"), "# "
    )
    cases = [
        (f"MIT License\n\nCopyright (c) 2021 Ada Example\n\n{mit}\n", "MIT", ["MIT"]),
        (f"/* © Example Ltd\n{commented}\n */".replace("\n", "\r\n"), "MIT", ["MIT"]),
        (british, "MIT", ["MIT"]),
        (f"Copyright 1999 Example\n{bulleted}", "BSD-3-Clause", ["BSD-3-Clause"]),
        (f"{header}\n\nimport this\n", None, ["Apache-2.0"]),
        (
            f"{generate_text(1, 50_000)}\nreleased under the mit licence\n{generate_text(2, 9)}",
            None,
            ["MIT"],
        ),
        (
            "// SPDX-License-Identifier: ISC\nLicensed under GPLv2",
            None,
            ["GPL-2.0", "ISC"],
        ),
        (mit.replace("free of charge", "for a fee"), None, []),
        (f"{mit} Only for good purposes.", None, []),
        ("Not released under the MIT License.", None, []),
    ]
    result_df = scan_licenses(
        table(spark, [(i, text) for i, (text, _, _) in enumerate(cases)])
    )
    expected = [
        (i, text_license, licenses)
        for i, (_, text_license, licenses) in enumerate(cases)
    ]
    assert_same_rows(result_df.drop("digest"), expected)


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the system's licence texts"
)
def test_detects_long_licenses_with_and_without_appendix(spark):
    cases = []
    for license_id, name in SYSTEM_LICENSE_FILENAMES.items():
        text = (SYSTEM_LICENSES / name).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        reformatted = textwrap.indent(terms.upper().replace("LICENSE", "LICENCE"), "# ")
        cases += [
            (text, license_id),
            (f"Copyright 2020 Example\n{reformatted}", license_id),
        ]
        cases.append((text.replace(" not ", " ", 1), None))
    result_df = scan_licenses(
        table(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    )
    expected = [(i, license_id) for i, (_, license_id) in enumerate(cases)]
    assert_same_rows(result_df.select("doc_id", "text_license"), expected)


def test_detects_multi_paragraph_headers_above_code(spark):
    apache = (
        LICENSE_TEXTS["Apache-2.0"]
        .replace("\nhttp", "\n\nhttp")
        .replace("\nUnless", "\n\nUnless")
    )
    lgpl = """/* Copyright (C) 2020 Example
     *
     * This library is free software; you can redistribute it and/or modify it under the terms of
     * the GNU Lesser General Public License as published by the Free Software Foundation; either
     * version 2.1 of the License, or (at your option) any later version.
     */"""
    headers = [
        apache,
        Path(pyspark.__file__).read_text(),
        lgpl,
        lgpl.replace("can", "can't"),
    ]
    result_df = scan_licenses(
        table(spark, [(i, f"{text}\n\nx = 1") for i, text in enumerate(headers)])
    )
    expected = [(0, ["Apache-2.0"]), (1, ["Apache-2.0"]), (2, ["LGPL-2.1"]), (3, [])]
    assert_same_rows(result_df.select("doc_id", "licenses"), expected)


def test_handles_edge_case_rows_with_duplicate_and_empty_catalog_texts(spark, tmp_path):
    catalog = {"B-1.0": "Use it freely.", "A-1.0": "USE IT, FREELY", "Empty": "..."}
    for name, text in catalog.items():
        (tmp_path / f"{name}.txt").write_text(text)
    docs = generate_edge_case_documents()
    df = table(spark, [*docs, (90, "use it\nfreely"), (90, "use it\nfreely")])
    actual = scan_licenses(df, read_license_folder(spark, str(tmp_path))).toArrow()
    expected = [(doc_id, None, []) for doc_id, _ in docs] + 2 * [
        (90, "A-1.0", ["A-1.0", "B-1.0"])
    ]
    assert_same_rows(actual.drop_columns("digest"), expected)
    assert (
        actual["digest"].to_pylist().count(hashlib.sha256(b"useitfreely").hexdigest())
        == 2
    )


def test_license_scan_query_finds_sample_notices_without_python_udfs(
    spark, medium_dir, capsys
):
    expected = [
        (
            doc_id,
            sorted({NOTICES[line] for line in text.split("\n") if line in NOTICES}),
        )
        for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text")
    ]
    result_df = queries.license_scan(spark, medium_dir)
    assert_same_rows(result_df.select("doc_id", "licenses"), expected)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "HashJoin" in plan and not any(
        word in plan for word in ("Python", "Arrow", "Pandas")
    )
