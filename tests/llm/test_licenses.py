"""Tests for license detection. The notices and the Teapot license are synthetic test data."""

import textwrap

import pyarrow as pa
import pytest

from reelmart.llm.licenses import (
    LicenseClassifier,
    scan_licenses,
    train_license_classifier,
)
from reelmart.llm.queries import document_licenses
from tests.llm.corpora import (
    read_column_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
)

# None of these examples is one of the classifier's templates.
HELD_OUT_EXAMPLES = {
    "Our code is provided under the MIT license, see the file for details.": ["MIT"],
    "The library is licensed to you under the Apache License, Version 2.0 (the License).": [
        "Apache"
    ],
    "You may copy it under the terms of the GNU Lesser General Public License.": [
        "LGPL"
    ],
    "This tool is published under the GNU General Public License, version 3 or later.": [
        "GPL"
    ],
    "Photos: licensed under CC BY-SA 4.0": ["CC-BY-SA"],
    "# spdx-license-identifier: BSD-3-Clause": ["BSD"],
    "© 2031 Teapot Ltd. ALL RIGHTS RESERVED": ["proprietary"],
    "Licensed under the Teapot Community License.": ["unknown"],
    "She studied at MIT and has a license to fly.": [],
    "All rooms are reserved, and the public is under the impression that this is right.": [],
}

NOTICES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction.',
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:",
    "GPL": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation; either version 2 of the License, or any later one.",
}


def families_by_line(classifier, *texts):
    findings_per_text = classifier.findings(pa.array(texts)).to_pylist()
    return [
        [(finding["paragraph"], finding["family"]) for finding in findings]
        for findings in findings_per_text
    ]


@pytest.fixture(scope="module")
def classifier():
    return LicenseClassifier(
        [generate_text(seed, 20) for seed in range(50)]
        + ["Released under the MIT License."] * 20
    )


@pytest.mark.parametrize("text, families", HELD_OUT_EXAMPLES.items())
def test_classifies_held_out_examples(classifier, text, families):
    assert [
        finding["family"]
        for finding in classifier.findings(pa.array([text]))[0].as_py()
    ] == families


@pytest.mark.parametrize("family", NOTICES)
@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n * "])
def test_detects_notice_once_at_any_wrap_width(classifier, family, line_break):
    wrapped_notices = [
        textwrap.wrap(NOTICES[family], width, break_long_words=False)
        for width in range(1, 121)
    ]
    for findings in families_by_line(
        classifier, *map(line_break.join, wrapped_notices)
    ):
        assert [name for _, name in findings] == [family]


def test_detects_adjacent_notices_without_blank_lines(classifier):
    mit, bsd = (textwrap.fill(NOTICES[family], 76) for family in ("MIT", "BSD"))
    text = f"Licensed under the Teapot License.\nAll rights reserved.\n{mit}\n{bsd}"
    assert families_by_line(classifier, text) == [
        [(0, "unknown"), (1, "proprietary"), (2, "MIT"), (5, "BSD")]
    ]


def test_detects_notice_with_line_break_in_reworded_phrase(classifier):
    text = f"{generate_text(1, 20)}\n\n" + NOTICES["BSD"].replace(
        "without ", "without further\n"
    )
    assert families_by_line(classifier, text) == [[(2, "BSD")]]


def test_joining_lines_produces_no_false_positives(classifier):
    fragments = textwrap.wrap(NOTICES["BSD"], 78)
    mention = "Released under the MIT License.\nThe talk explained the history of the GNU General Public License."
    assert families_by_line(classifier, *fragments, mention) == [[], [], [(0, "MIT")]]


def test_findings_report_paragraph_index_in_long_text(spark, classifier):
    text = f"All rights reserved.\n\n{generate_text(1, 20_000)}\n{generate_text(2, 500)} Licensed under CC BY 4.0. {generate_text(3, 500)}"
    rows = make_edge_case_rows([text])
    results = scan_licenses(documents(spark, rows), classifier).collect()
    (licensed_row,) = [row for row in results if row.findings or row.licenses]
    assert len(results) == len(rows) and licensed_row.licenses == [
        "CC-BY",
        "proprietary",
    ]
    assert [
        (finding.paragraph, finding.family) for finding in licensed_row.findings
    ] == [(0, "proprietary"), (3, "CC-BY")]


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert scan_licenses(docs_df, train_license_classifier(docs_df)).collect() == []


def test_matches_substring_search_on_sample_data(spark, sample_dir):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU Gen",
        "MIT": "MIT Li",
        "proprietary": "All rights",
    }
    texts = read_column_by_id(sample_dir, "documents", "text")
    results = document_licenses(spark, sample_dir).collect()
    expected = {
        doc_id: [family for family, keyword in keywords.items() if keyword in text]
        for doc_id, text in texts.items()
    }
    assert {row.doc_id: row.licenses for row in results} == expected
