"""Tests for license detection. All copyright holders are fictional."""

import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from shoptrail.llm import queries
from shoptrail.llm.licenses import (
    ALL_RIGHTS_RESERVED,
    LONG_LICENSE_DIGESTS,
    scan_licenses,
)
from tests.llm.corpus import index_by_id, create_documents_df, get_query_plan
from tests.support import assert_rows_equal, create_df, read_rows

MIT, BSD, APACHE, MPL = (
    files("shoptrail.llm").joinpath("license_texts", f"{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause", "Apache-2.0", "MPL-2.0")
)
# Where Debian and its derivatives install the published texts of long licenses.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}
# Each case is (text, expected licenses, whether the entire text is a license).
CASES = [
    (f"The MIT Licence (MIT)\n\nCopyright © 2031 Ann Example\n\n{MIT}", ["MIT"], True),
    (
        textwrap.fill(MIT.upper().replace('"', "“"), 17).replace("\n", "\r\n"),
        ["MIT"],
        True,
    ),
    (MIT.replace("sublicense", "sub-licence").replace(" and ", " & "), ["MIT"], True),
    (
        "Copyright (c) 1999-2004, Example Inc.\nAll rights reserved.\n"
        + BSD.replace("1. ", " * ")
        .replace("2. ", "(b) ")
        .replace("HOLDER OR", "OWNER OR"),
        ["BSD-3-Clause"],
        True,
    ),
    (
        textwrap.indent(
            f"Copyright 2020 Bob\n\n{APACHE.replace('http:', 'https:')}", " # "
        ),
        ["Apache-2.0"],
        True,
    ),
    (f"A story.\n\n{MPL}\nMore of it.", ["MPL-2.0"], False),
    (
        "A story.\n(c) 2020 Bob. Licensed under the MIT license\nThe end.",
        ["MIT"],
        False,
    ),
    ("SPDX-License-Identifier: ISC\nreleased under CC0", ["CC0-1.0", "ISC"], False),
    ("word " * 300_000 + "\nAll rights reserved", [ALL_RIGHTS_RESERVED], False),
    (MIT.replace("without restriction", "with restriction"), [], False),
    (MIT + "But not on Sundays.", [], False),
    ("It was never released under the MIT License.", [], False),
    ("Licensed under the Apache License, Version 1.1.", [], False),
    ("Copyright 2020 Bob", [], False),
    ("", [], False),
    (None, [], False),
]


def test_matches_license_variants_but_not_modified_terms(spark, capsys):
    result_df = scan_licenses(
        create_documents_df(spark, enumerate(text for text, _, _ in CASES))
    )
    plan = get_query_plan(result_df, capsys)
    assert "Python" not in plan and "Arrow" not in plan
    expected = [
        (doc_id, licenses, is_license_text)
        for doc_id, (_, licenses, is_license_text) in enumerate(CASES)
    ]
    assert_rows_equal(result_df.drop("canonical_sha256"), expected)


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the system's licence texts"
)
def test_long_licenses_match_with_or_without_appendix(spark):
    cases = []
    for spdx_id in LONG_LICENSE_DIGESTS:
        filename = spdx_id.removesuffix(".0") if "GPL" in spdx_id else spdx_id
        text = (SYSTEM_LICENSES / filename).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        with_copyright = text.replace(
            "[yyyy] [name of copyright owner]", "2031 Ann Example"
        )
        reformatted = textwrap.indent(
            with_copyright.upper().replace("LICENSE", "LICENCE"), "// "
        )
        cases += [(variant, [spdx_id]) for variant in (text, terms, reformatted)]
        cases.append((text.replace(" not ", " ", 1), []))
    results_by_id = index_by_id(
        scan_licenses(create_documents_df(spark, enumerate(text for text, _ in cases)))
    )
    for doc_id, (_, licenses) in enumerate(cases):
        assert results_by_id[doc_id]["is_license_text"] == bool(licenses)
        assert set(licenses) <= set(results_by_id[doc_id]["licenses"])


def test_numbered_clauses_match_regardless_of_line_wrapping(spark):
    terms = "Use it (i) at home, (ii) at work or (3) at sea, but (a) with care."
    catalog_df = create_df(spark, [("A", terms)], "license string, text string")
    docs_df = create_documents_df(
        spark, [(width, textwrap.fill(terms, width)) for width in range(8, 70)]
    )
    assert all(
        row["is_license_text"]
        for row in index_by_id(scan_licenses(docs_df, catalog_df)).values()
    )


def test_query_detects_all_standalone_notice_lines(spark, data_dir):
    results_by_id = index_by_id(queries.document_licenses(spark, data_dir))
    for row in read_rows(data_dir, "documents"):
        lines = (" ".join(line.split()) for line in row["text"].split("\n"))
        expected = {NOTICES[line] for line in lines if line in NOTICES}
        assert results_by_id[row["doc_id"]]["licenses"] == sorted(expected)


def test_handles_custom_catalog_and_edge_case_rows(spark):
    entries = [
        ("A", "Use it."),
        ("B", "use it"),
        ("A", "USE IT"),
        (None, "x"),
        ("C", None),
        ("D", "!"),
    ]
    catalog_df = create_df(spark, entries, "license string, text string")
    docs_df = create_documents_df(
        spark, [(None, "Use it!"), (1, "x"), (1, "x"), (2, "")]
    )
    expected = [(None, ["A", "B"]), (1, []), (2, [])]
    assert_rows_equal(
        scan_licenses(docs_df, catalog_df).select("doc_id", "licenses"), expected
    )
    assert scan_licenses(create_documents_df(spark, []), catalog_df).isEmpty()
