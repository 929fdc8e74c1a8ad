import re
from hashlib import sha256
from pathlib import Path
from textwrap import fill, indent

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    make_messy_documents,
)
from tests.support import assert_rows_equal, get_executed_plan
from tillroll.llm import licenses
from tillroll.llm.licenses import read_license_folder, scan_licenses
from tillroll.llm.queries import license_matches

LICENSE_TEXTS = {
    path.stem: path.read_text(encoding="utf-8")
    for path in (Path(licenses.__file__).parent / "license_texts").iterdir()
}
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def test_license_matching_ignores_formatting_but_rejects_modified_terms(
    shuffling_spark,
):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    # The copyright holders are fictional.
    matching_cases = [
        *LICENSE_TEXTS.items(),
        (
            "MIT",
            f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019 Ada Example\r\n{mit.upper()}",
        ),
        ("MIT", indent(fill(mit.replace("sublicense", "sub-licence"), 31), " * ")),
        ("MIT", mit.replace('"', "”").replace("software and", "software &")),
        (
            "BSD-3-Clause",
            "© 2001 Example\nAll rights reserved.\n" + bsd.replace("HOLDER", "OWNER"),
        ),
    ]
    modified_texts = [
        mit.replace("free of charge", "for a fee"),
        mit + "No military use.",
        mit[:-20],
    ]
    cases = [
        *matching_cases,
        *(
            (None, text)
            for text in [*modified_texts, *EDGE_CASE_TEXTS, generate_text(1, 200_000)]
        ),
    ]
    result_df = scan_licenses(
        make_messy_documents(shuffling_spark, enumerate(text for _, text in cases))
    )
    assert_rows_equal(
        result_df.select("doc_id", "text_license"), enumerate(name for name, _ in cases)
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the licence texts of Debian"
)
def test_detects_long_licenses_with_and_without_appendix(spark):
    identifiers = {
        **{name: name for name in ("Apache-2.0", "CC0-1.0", "GFDL-1.2", "GFDL-1.3")},
        **{name: name for name in ("LGPL-2.1", "MPL-1.1", "MPL-2.0")},
        **{
            name: f"{name}.0"
            for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
        },
        "Artistic": "Artistic-1.0-Perl",
    }
    cases = []
    for name, identifier in identifiers.items():
        text = (SYSTEM_LICENSES / name).read_text(encoding="utf-8")
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases += [(identifier, text), (identifier, indent(terms.upper(), "# "))]
        cases.append((None, f"{terms}\nNo military use."))
    results = scan_licenses(
        documents(spark, enumerate(text for _, text in cases))
    ).collect()
    assert [row.text_license for row in sorted(results)] == [
        identifier for identifier, _ in cases
    ]
    assert {
        row.digest for row in results if row.text_license
    } == licenses.LONG_TEXT_DIGESTS.keys()


def test_detects_sample_notices_without_python_udfs(spark, sample_data):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": licenses.ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (doc_id, [name for notice, name in notices.items() if notice in text])
        for doc_id, text in load_sample_texts(sample_data).items()
    ]
    result_df = license_matches(spark, sample_data)
    assert any(names for _, names in expected)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    assert_rows_equal(result_df.select("doc_id", "licenses"), expected)


def test_scans_with_custom_catalog_loaded_from_folder(spark, tmp_path):
    # A fictional license.
    (tmp_path / "Kind-1.0.txt").write_text("Copyright 2020 Nobody\nDo us\na favor.")
    (tmp_path / "Blank.txt").write_text("...")
    catalog = read_license_folder(spark, str(tmp_path))
    docs = documents(
        spark, [(1, "DO US A FAVOUR!"), (2, "Hi.\ndo us a favor"), (3, None)]
    )
    assert_rows_equal(
        scan_licenses(docs, catalog),
        [
            (1, sha256(b"do us a favor").hexdigest(), "Kind-1.0", ["Kind-1.0"]),
            (2, sha256(b"hi do us a favor").hexdigest(), None, ["Kind-1.0"]),
            (3, sha256(b"").hexdigest(), None, []),
        ],
    )
    assert scan_licenses(docs.limit(0), catalog).count() == 0
