"""Tests for license detection. All copyright holders are fictional."""

import textwrap
from pathlib import Path

import pytest

from staycast.llm.known_licenses import FULL_TEXTS
from staycast.llm.licenses import scan_licenses
from staycast.sources.tables import create_small_table
from tests.builders import collect_by_key, get_executed_plan
from tests.llm.builders import EDGE_CASE_TEXTS, make_text, table, make_dirty_table

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]
MIT_VARIANT = (
    MIT.replace("sublicense", "sub-licence")
    .replace('"', "”")
    .replace("HOLDERS", "OWNERS")
)
CASES = {
    f"The MIT Licence\r\n\r\nCopyright (c) 2031 A. Nobody\r\n{MIT_VARIANT.upper()}": (
        "MIT",
        ["MIT"],
    ),
    textwrap.indent(textwrap.fill(MIT.replace(" and ", " & "), 30), " * "): (
        "MIT",
        ["MIT"],
    ),
    "© Example Works\nAll rights reserved.\n"
    + BSD.replace("1. ", "* ").replace("2. ", "(b) "): (
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    MIT.replace("free of charge", "for a fee"): (None, []),
    MIT + "The Software shall not be used on Mondays.": (None, []),
    f"// SPDX-License-Identifier: MPL-2.0\n{make_text(1, 9000)}\nAll rights reserved": (
        None,
        ["LicenseRef-All-Rights-Reserved", "MPL-2.0"],
    ),
    "Intro\n\nLicensed under the Apache\nLicence, version 2.0\n\nMore": (
        None,
        ["Apache-2.0"],
    ),
    "This work is not licensed under the MIT License.": (None, []),
}


def test_matching_ignores_only_insignificant_differences(spark):
    rows = collect_by_key(scan_licenses(table(spark, dict(enumerate(CASES)))), "doc_id")
    assert [rows[doc_id][2:] for doc_id in range(len(CASES))] == list(CASES.values())


@pytest.mark.parametrize(
    "file, name", [("Apache-2.0", "Apache-2.0"), ("GPL-3", "GPL-3.0-only")]
)
def test_detects_long_licenses_with_and_without_appendix(spark, file, name):
    path = Path("/usr/share/common-licenses", file)
    if not path.exists():
        pytest.skip("This system does not ship the licence texts.")
    text = path.read_text(encoding="utf-8")
    terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
    texts = [text, textwrap.indent(terms, "# "), text.replace("royalty-free", "paid")]
    rows = sorted(scan_licenses(table(spark, dict(enumerate(texts)))).collect())
    assert [row.license for row in rows] == [name, name, None]


def test_dirty_rows_match_no_license_and_scan_uses_no_python_udfs(spark):
    result_df = scan_licenses(make_dirty_table(spark, EDGE_CASE_TEXTS))
    rows = result_df.collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2 and not any(
        row.licenses for row in rows
    )
    assert len({row.digest for row in rows if row.doc_id in (-7, -6, -5)}) == 1
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert scan_licenses(table(spark, {})).collect() == []


def test_custom_catalogue_handles_ties_and_empty_texts(spark):
    entries = [("B", "Do as you like."), ("A", "do as you LIKE"), ("Nothing", None)]
    catalogue_df = create_small_table(spark, entries, "license string, text string")
    rows = collect_by_key(
        scan_licenses(table(spark, {1: "Do as you like!", 2: ""}), catalogue_df),
        "doc_id",
    )
    assert (rows[1][2:], rows[2][2:]) == (("A", ["A", "B"]), (None, []))
