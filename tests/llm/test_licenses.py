import re
import textwrap
from hashlib import sha256
from pathlib import Path

import pytest

from cellwave.llm.license_catalog import LICENSE_TEXTS, build_standard_catalog
from cellwave.llm.licenses import compute_license_digests, scan_licenses
from cellwave.llm.queries import document_licenses
from cellwave.llm.rows import read_table
from tests.llm.support import (
    collect_by_id,
    make_documents,
    only_builtin_functions,
    generate_text,
    with_clashing_columns,
)

MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
# The copyright holders are fictional.
CASES = {
    "as published": (MIT, ["MIT"], "permissive", "text"),
    "titled, with a holder": (
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019-2024 Ann Example\r\n\r\n{MIT}",
        *(["MIT"], "permissive", "text"),
    ),
    "in a comment, wrapped anew": (
        textwrap.indent(textwrap.fill(MIT.upper().replace('"', "“"), 31), " * "),
        *(["MIT"], "permissive", "text"),
    ),
    "other bullets and spellings": (
        "© 2001 Example Ltd.\nAll rights reserved.\n"
        + BSD.replace("1.", "*").replace("2.", "(b)").replace("HOLDER OR", "OWNER OR"),
        *(["BSD-3-Clause"], "permissive", "text"),
    ),
    "one word changed": (
        MIT.replace("without\nrestriction", "with restriction"),
        [],
        None,
        None,
    ),
    "a clause added": (f"{MIT}\nNot for military use.", [], None, None),
    "only mentioned": ("It is not released under the MIT License.", [], None, None),
    "a header above code": (
        textwrap.indent(LICENSE_TEXTS["MPL-2.0"], "# ") + "\n\nprint(1)",
        *(["MPL-2.0"], "copyleft", "part"),
    ),
    "two notices after a long text": (
        f"{generate_text(0, 100_000)}\nSPDX-License-Identifier: MIT\nLicenced under CC BY-NC 4.0",
        *(["CC-BY-NC-4.0", "MIT"], "restricted", "part"),
    ),
    "reserved": (
        "Some text\nCopyright 2020 Example Inc. All rights reserved.",
        *(["LicenseRef-All-Rights-Reserved"], "proprietary", "part"),
    ),
    "null": (None, [], None, None),
    "empty": ("", [], None, None),
}


@pytest.fixture(scope="module")
def scanned(spark):
    docs = with_clashing_columns(
        make_documents(spark, [case[0] for case in CASES.values()])
    )
    return dict(
        zip(CASES, sorted(scan_licenses(docs, build_standard_catalog(spark)).collect()))
    )


@pytest.mark.parametrize("case", CASES)
def test_matches_licenses_on_normalized_text(scanned, case):
    assert scanned[case][2:] == CASES[case][1:]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.exists(), reason="this system keeps no licence texts"
)
def test_detects_long_licenses_regardless_of_line_wrapping(spark):
    license_by_file = {
        "Apache-2.0": "Apache-2.0",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "MPL-1.1": None,
    }
    texts = [(SYSTEM_LICENSES / name).read_text() for name in license_by_file]
    british_texts = [text.replace("icense", "icence") for text in texts]
    # Normalization drops entire copyright lines, so don't join other text onto them.
    unwrap_pattern = re.compile(r"^(?! *Copyright)(.*[a-z,])\n", re.MULTILINE)
    texts += [unwrap_pattern.sub(r"\1 ", text) for text in british_texts]
    result = sorted(
        scan_licenses(
            make_documents(spark, texts), build_standard_catalog(spark)
        ).collect()
    )
    detected = [row.licenses[0] if row.matched == "text" else None for row in result]
    assert detected == [*license_by_file.values()] * 2


def test_detects_license_notices_in_sample_data(spark, larger_sample_dir, monkeypatch):
    notices = {
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    with only_builtin_functions(spark, monkeypatch):
        result = collect_by_id(document_licenses(spark, larger_sample_dir))
    for row in read_table(spark, larger_sample_dir, "documents").collect():
        expected = {notices[line] for line in row.text.split("\n") if line in notices}
        assert result[row.doc_id].licenses == sorted(expected)
    assert {
        license_id for row in result.values() for license_id in row.licenses
    } == set(notices.values())


def test_custom_catalog_with_duplicate_rows_and_empty_input(spark, as_if_large):
    entries = [
        ("A", "odd", "Own terms"),
        ("B", "copyleft", "own, terms!"),
        ("C", None, "..."),
    ]
    license_texts = spark.createDataFrame(
        entries, "license_id string, category string, text string"
    )
    catalog = compute_license_digests(license_texts)
    docs = make_documents(spark, [(None, "OWN TERMS")] * 2)
    expected = (None, sha256(b"ownterms").hexdigest(), ["A", "B"], "odd", "text")
    assert scan_licenses(docs, catalog).collect() == [expected]
    assert scan_licenses(make_documents(spark, ["?"]), catalog).first().licenses == []
    assert scan_licenses(make_documents(spark, []), catalog).collect() == []
