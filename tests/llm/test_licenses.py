"""Tests for licence detection on synthetic documents. The copyright holders are fictitious."""

import random
import re

import pytest
import regex

from tardiline.llm import licenses, queries
from tardiline.llm.licenses import LicenseRule, scan_licenses
from tests.llm.samples import documents, make_edge_case_rows, generate_text
from tests.support import connect_duckdb, physical_plan, sample_data_dir, values

BSD_GRANT = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice."
)
BSD_BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
BSD_ENDORSEMENT_CLAUSE = "3. The name of the author may not be used to endorse or promote products derived from this software."
COPYRIGHT_HEADER = "Copyright (c) 2020 Example Inc. All rights reserved."
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
MIT_NOTICE_CLAUSE = "The above copyright notice and this permission notice shall be included in all copies."
VERBATIM_COPY_NOTICE = (
    "Copyright (C) 2007 Example Inc. <https://example.org/>\n"
    "Everyone is permitted to copy and distribute verbatim copies of this license document."
)

CASES = {
    "Released under the MIT Licence.": (["MIT"], "permissive"),
    "LICENSED UNDER THE APACHE LICENSE,\n# VERSION 2.0 (the License).": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
    "by the Free Software Foundation; either version 2.1 of the License.": (
        ["LGPL-2.1"],
        "weak-copyleft",
    ),
    "Distributed under GPLv2+.": (["GPL-2.0"], "copyleft"),
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC"], "restricted"),
    "Licensed under a Creative Commons Attribution-ShareAlike 4.0 License.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "This text is dedicated to the public domain.": (
        ["Public-Domain"],
        "public-domain",
    ),
    "Released under the MIT License. Photos: all rights\nreserved.": (
        ["All-Rights-Reserved", "MIT"],
        "reserved",
    ),
    f"{COPYRIGHT_HEADER}\n{BSD_GRANT}\n{BSD_SOURCE_CLAUSE}\n{BSD_BINARY_CLAUSE}\n{BSD_ENDORSEMENT_CLAUSE}": (
        ["BSD-3-Clause"],
        "permissive",
    ),
    f"{COPYRIGHT_HEADER}\n{BSD_GRANT}\n{BSD_SOURCE_CLAUSE}\n{BSD_BINARY_CLAUSE}": (
        ["BSD-2-Clause"],
        "permissive",
    ),
    f"{BSD_BINARY_CLAUSE}\n{BSD_SOURCE_CLAUSE}\n{BSD_GRANT}": ([], "unknown"),
    f"{MIT_GRANT}, subject to these conditions: {MIT_NOTICE_CLAUSE}": (
        ["MIT"],
        "permissive",
    ),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "We discussed the Apache License 2.0 at MIT.": ([], "unknown"),
    "Licensed under the BSD license.": (["BSD"], "permissive"),
    "A small, MIT licensed parser.": (["MIT"], "permissive"),
    "It is licensed under the LGPL version 2 or later.": (
        ["LGPL-2.0"],
        "weak-copyleft",
    ),
    f"GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n{VERBATIM_COPY_NOTICE}": (
        ["LGPL-3.0"],
        "weak-copyleft",
    ),
    f"GNU LIBRARY GENERAL PUBLIC LICENSE\n Version 2, June 1991\n\n{VERBATIM_COPY_NOTICE}": (
        ["LGPL-2.0"],
        "weak-copyleft",
    ),
    "The contents of this file are subject to the Mozilla Public License Version 1.1. Portions created by Example are "
    "Copyright (C) 2001 Example. All Rights Reserved.": (["MPL-1.1"], "weak-copyleft"),
    "He asked permission to leave. His driving licence was reserved for later.": (
        [],
        "none",
    ),
    "Submit the form to the committee.": ([], "none"),
    f"{generate_text(50_000, 1)} released under the MIT license {generate_text(50_000, 2)}": (
        ["MIT"],
        "permissive",
    ),
}


@pytest.fixture(scope="module")
def scanned(spark):
    return values(scan_licenses(documents(spark, list(enumerate(CASES)))))


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_license_statements_but_not_mentions(scanned, number):
    assert scanned[number][1:3] == list(CASES.values())[number]


def plain_scan(text):
    """Compute the expected scan result by applying the same patterns and rules one at a time in Python."""
    sentence_ids = []
    for sentence in regex.split(licenses._SENTENCE_END_PATTERN, text.lower()):
        if re.search("|".join(licenses._KEYWORD_PATTERNS), sentence):
            for variant, replacement in licenses._NORMALISATION_RULES:
                sentence = regex.sub(variant, replacement.replace("$", "\\"), sentence)
            matches = {
                name: regex.search(pattern, sentence.strip())
                for name, pattern in licenses.SENTENCE_PATTERNS.items()
            }
            matched_ids = [
                name
                for _, name in sorted(
                    (match.start(), name) for name, match in matches.items() if match
                )
            ]
            sentence_ids += matched_ids or ["unknown"] * bool(
                re.search(licenses._LEGAL_TERMS_PATTERN, sentence)
            )

    def find_match_end(steps, pos):
        if not steps:
            return pos
        step = steps[0]
        is_match = remaining_ids[pos : pos + 1] == [steps[0].rstrip("?")]
        gap_lengths = [
            gap for gap in range(9) if None not in remaining_ids[pos : pos + gap]
        ]
        lengths = (
            gap_lengths
            if step == licenses.GAP
            else [1] * is_match + [0] * step.endswith("?")
        )
        return next(
            filter(
                None, (find_match_end(steps[1:], pos + length) for length in lengths)
            ),
            None,
        )

    remaining_ids = list(sentence_ids)
    matched_rules = []
    for rule in licenses.RULES:
        for start in range(len(remaining_ids)):
            if end := find_match_end(rule.sentences, start):
                remaining_ids[start:end] = [None] * (end - start)
                matched_rules.append(rule)
    category = max(
        (rule.category for rule in matched_rules),
        key=licenses.CATEGORIES.index,
        default="unknown",
    )
    return (
        sorted({rule.license for rule in matched_rules}),
        category if sentence_ids else "none",
        sentence_ids,
    )


def test_scan_matches_reference_implementation_on_generated_texts(spark):
    rng = random.Random(1)
    parts = [
        *list(CASES)[:-1],
        COPYRIGHT_HEADER,
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        BSD_ENDORSEMENT_CLAUSE,
        MIT_GRANT,
        MIT_NOTICE_CLAUSE,
        generate_text(9, 1),
    ]
    texts = [
        rng.choice([" ", "\n\n"]).join(rng.choices(parts, k=rng.randint(1, 6)))
        for _ in range(300)
    ]
    actual = values(scan_licenses(documents(spark, list(enumerate(texts)))))
    assert [row[1:] for row in actual] == list(map(plain_scan, texts))


def test_edge_case_rows_have_no_license(spark):
    actual = values(
        scan_licenses(documents(spark, make_edge_case_rows())),
        "licenses",
        "category",
        "sentence_ids",
    )
    assert actual == [([], "none", [])] * len(make_edge_case_rows())
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_supports_custom_sentence_patterns_and_rules(spark):
    patterns = {"ours": "house license applies", "fee": "license fee is due"}
    input_df = documents(
        spark, [(1, "The house licence applies. Unrelated. A licence fee is due.")]
    )
    result_df = scan_licenses(
        input_df, patterns, [LicenseRule("House", "restricted", ["ours", "fee"])]
    )
    assert values(result_df) == [(1, ["House"], "restricted", ["ours", "fee"])]


def test_scans_sample_documents_without_shuffles_or_python_udfs(spark):
    result_df = queries.document_licenses(spark, sample_data_dir("sf0.01"))
    phrases = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License, Version 2.0",
    }
    phrases |= {
        "CC-BY-NC": "under CC BY-NC",
        "GPL-3.0": "General Public License, version 3",
        "MIT": "the MIT License",
    }
    rows = (
        connect_duckdb(sample_data_dir("sf0.01"))
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    expected = [
        (doc_id, [name for name, phrase in phrases.items() if phrase in text])
        for doc_id, text in rows
    ]
    assert values(result_df, "doc_id", "licenses") == expected
    assert not any(
        operator in physical_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
