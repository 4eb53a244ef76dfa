"""Test license detection on notices not seen in training. All notices here are synthetic."""

from __future__ import annotations

import textwrap

import pytest

from tests.llm.made_up import create_documents_df, edge_case_rows, generate_text
from tests.llm.plans import no_python_on_executors
from wardbook.llm import licenses

NOTICES = {
    "You may use this library under the MIT licence, see the repository.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except so.': "Apache",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "Covered by the GNU General Public License as published by the Free Software Foundation.": "GPL",
    "We offer it under the GNU Lesser General Public License.": "LGPL",
    "The server falls under the GNU AFFERO GENERAL PUBLIC LICENSE.": "AGPL",
    "Shared with a BSD 3-Clause License by its maintainers.": "BSD",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Photo: somebody, CC BY 4.0": "CC-BY",
    "Map data (CC BY-SA 3.0)": "CC-BY-SA",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "These tables are dedicated to the public domain by their compiler.": "public-domain",
    "© 1999 Example Corp. All Rights Reserved.": "proprietary",
    "Licensed under the Frobnicator Shared Source License, Version 1.1.": "unknown",
    "She lost her driving license near MIT.": "unknown",
    "The general told the public about a gnu.": "unknown",
    "All of their rights were reserved for later.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark) -> licenses.LicenseModel:
    background = [
        (n, generate_text(n, 20) if n % 10 else "Released under the MIT License.")
        for n in range(300)
    ]
    with no_python_on_executors():
        return licenses.train_license_model(
            create_documents_df(spark, background), background_paragraphs=200
        )


def test_classifies_unseen_notices_without_false_positives(spark, model):
    docs_df = create_documents_df(
        spark,
        [
            (n, f"{generate_text(n, 50)}\n{notice}\n{generate_text(n + 1, 50)}")
            for n, notice in enumerate(NOTICES)
        ],
    )
    with no_python_on_executors():
        result = sorted(licenses.classify_document_licenses(docs_df, model).collect())
    assert dict(zip(NOTICES, (row.license for row in result))) == NOTICES


def test_handles_multiple_notices_long_paragraphs_and_edge_case_rows(spark, model):
    duplicate_row = (
        1,
        f"All rights reserved.\n\n{generate_text(0, 20_000)} Released under the MIT License. {generate_text(1, 50)}",
    )
    docs_df = create_documents_df(
        spark, [duplicate_row, duplicate_row, (None, "GNU GPL"), *edge_case_rows()]
    )
    notices = licenses.find_license_notices(docs_df, model).collect()
    assert sorted((row[:3] for row in notices), key=str) == [
        (1, 0, "proprietary"),
        (1, 2, "MIT"),
        (None, 0, "GPL"),
    ]
    assert all(
        0.5 <= row.probability <= 1 and row.template_share == 1 for row in notices
    )

    result = licenses.classify_document_licenses(docs_df, model).collect()
    assert len(result) == docs_df.count()
    assert {(row.doc_id, row.licenses) for row in result if row.n_notices} == {
        (1, "MIT,proprietary"),
        (None, "GPL"),
    }


def test_detects_each_notice_once_regardless_of_line_wrapping(spark, model):
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    expected = {
        "\n * ".join(textwrap.wrap(notice, width, break_long_words=False)): family
        for notice, family in {**NOTICES, bsd: "BSD"}.items()
        for width in (1, 12, 25, 40, 70, 200)
    }
    expected[bsd.replace("without ", "without\nany ")] = "BSD"
    expected["Under the GNU Lesser\nGeneral Public License, version 3."] = "LGPL"
    expected[bsd.replace("without ", f"without\n{generate_text(0, 30)}\n")] = "unknown"
    with no_python_on_executors():
        result = sorted(
            licenses.classify_document_licenses(
                create_documents_df(spark, enumerate(expected)), model
            ).collect()
        )
    assert dict(zip(expected, (row.license for row in result))) == expected
    assert max(row.n_notices for row in result) == 1


def test_reports_exactly_the_license_families_named_in_a_line(spark, model):
    expected = {
        "Dual licensed under the MIT License or the Apache License, Version 2.0.": "Apache,MIT",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "Apache,MIT",
        "SPDX-License-Identifier: Apache-2.0 OR MIT": "Apache,MIT",
        "Choose the Mozilla Public License, the GNU GPL or the BSD 3-Clause License.": "BSD,GPL,MPL",
        "Under the GNU General Public License or the GNU Lesser General Public License.": "GPL,LGPL",
        "Code: MIT License. Text: CC BY-SA 4.0. Logo: all rights reserved.": "CC-BY-SA,MIT,proprietary",
        "Under the GNU Lesser General Public License, version 3.": "LGPL",
        "Creative Commons Attribution-ShareAlike License, release 4.0": "CC-BY-SA",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC",
        "MIT students wrote it under the Apache License.": "Apache",
    }
    result = sorted(
        licenses.classify_document_licenses(
            create_documents_df(spark, enumerate(expected)), model
        ).collect()
    )
    assert dict(zip(expected, (row.licenses for row in result))) == expected


def test_no_documents(spark):
    docs_df = create_documents_df(spark, [])
    model = licenses.train_license_model(docs_df, {"MIT": ["MIT License"]})
    assert licenses.classify_document_licenses(docs_df, model).collect() == []
