"""Tests for license detection by sentence sequence. All copyright holders are fictional."""

import random
import textwrap

import pytest

from shelfwise.llm.license_rules import RULES, SENTENCE_PATTERNS, Rule
from shelfwise.llm.licenses import scan_licenses
from shelfwise.llm.queries import read_corpus_table, license_scan
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_prose,
    with_conflicting_columns,
)

MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    " to deal in the Software without restriction, subject to the following conditions:\n\n"
)
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies.\n\n"
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.\n'
BSD_GRANT = (
    "Copyright (c) 2020 Nobody Inc. All rights reserved.\n\nRedistribution and use in source and"
    " binary forms, with or without modification, are permitted provided that these are met:\n\n"
)
BSD_SOURCE = (
    "1. Redistributions of source code must retain the above copyright notice.\n\n"
)
BSD_BINARY = (
    "2. Redistributions in binary form must reproduce the above copyright notice.\n\n"
)
BSD_NAME = (
    "3. Neither the name of Nobody nor the names of its contributors may be used to endorse or"
    " promote products derived from this software without specific prior written permission.\n\n"
)
GNU_NOTICE_TEMPLATE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the GNU {}General Public License as published by the Free Software Foundation, {}."
)
OR_LATER_CLAUSE = (
    "either version 3 of the License, or (at your option) any later version"
)


def wrap_in_c_comment(text):
    lines = (
        line for part in text.split("\n") for line in textwrap.wrap(part, 40) or [""]
    )
    return "/*\n" + "".join(f" * {line}\r\n" for line in lines) + " */ int main() {}"


CASES = {
    MIT_GRANT + MIT_CONDITION + AS_IS: ["MIT"],
    wrap_in_c_comment(MIT_GRANT + MIT_CONDITION + AS_IS): ["MIT"],
    MIT_GRANT + AS_IS: ["MIT-0"],
    MIT_CONDITION + MIT_GRANT: ["Unknown"],
    BSD_GRANT + BSD_SOURCE + BSD_BINARY + AS_IS: ["BSD-2-Clause"],
    wrap_in_c_comment(BSD_GRANT + BSD_SOURCE + BSD_BINARY + BSD_NAME + AS_IS): [
        "BSD-3-Clause"
    ],
    BSD_GRANT
    + BSD_SOURCE
    + BSD_BINARY
    + "3. No use on Sundays.\n"
    + AS_IS: ["Unknown"],
    wrap_in_c_comment(GNU_NOTICE_TEMPLATE.format("", OR_LATER_CLAUSE)): [
        "GPL-3.0-or-later"
    ],
    GNU_NOTICE_TEMPLATE.format("", "version 2"): ["GPL-2.0-only"],
    GNU_NOTICE_TEMPLATE.format("Lesser ", "version 2.1"): ["LGPL-2.1-only"],
    GNU_NOTICE_TEMPLATE.format("Affero ", OR_LATER_CLAUSE): ["AGPL-3.0-or-later"],
    "Released under the GPL.": ["GPL-1.0-or-later"],
    "This Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: MIT OR Apache-2.0\nuse std::io;": [
        "MIT",
        "Apache-2.0",
    ],
    "LICENCED UNDER CC BY-NC-SA 4.0": ["CC-BY-NC-SA"],
    "Text is available under the Creative Commons Attribution-ShareAlike License.": [
        "CC-BY-SA"
    ],
    "Licensed under CC BY 4.0. Photos by Nobody. All rights reserved.": [
        "CC-BY",
        "All-Rights-Reserved",
    ],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "Licensed under the Made-Up Terms.": ["Unknown"],
    "This is not licensed under the MIT License.": [],
    "I lost my driving license at MIT. Das geht mit der GPL nicht.": [],
    generate_prose(random.Random(9), 200_000)
    + "\nReleased under the ISC license": ["ISC"],
}


@pytest.fixture(scope="module")
def scanned(table):
    return {
        row.doc_id: row
        for row in scan_licenses(table(enumerate(CASES), TEXTS_SCHEMA)).collect()
    }


@pytest.mark.parametrize("number, licenses", list(enumerate(CASES.values())))
def test_detects_expected_licenses(scanned, number, licenses):
    assert scanned[number].licenses == licenses, scanned[number].sentence_ids


def test_reports_most_restrictive_license_and_matched_sentences(scanned):
    assert scanned[0][1:] == (
        "MIT",
        "permissive",
        ["MIT"],
        ["MIT_GRANT", "MIT_CONDITION", "AS_IS"],
    )
    assert scanned[13][1:3] == ("Apache-2.0", "permissive")
    assert scanned[16][1:3] == ("All-Rights-Reserved", "proprietary")


def test_detects_all_notice_variants_with_and_without_cue_prefilter(table):
    verbs = [
        "licensed",
        "released",
        "distributed",
        "available",
        "published",
        "provided",
    ]
    phrases = [f"This file is {verb} under" for verb in verbs] + [
        "You may modify it under",
        "This file is governed by",
        "This file is covered by",
        "Use of this text is subject to",
        "SPDX License Identifier",
        "License",
    ]
    license_ids = {"the GNU GPL v3": "GPL-3.0-only", "CC BY-NC 4.0": "CC-BY-NC"}
    expected_by_text = {
        prefix + apply_case(f"{phrase} {name}.".replace(" ", separator)): [license_id]
        for phrase in phrases
        for name, license_id in license_ids.items()
        for separator in (" ", "_", "\n * ")
        for apply_case in (str, str.upper)
        for prefix in ("", "Copyright Nobody. ")
    } | CASES
    docs = table(enumerate(expected_by_text), TEXTS_SCHEMA)
    actual = sorted(scan_licenses(docs).collect())
    assert [row.licenses for row in actual] == list(expected_by_text.values())
    assert actual == sorted(scan_licenses(docs, cue="").collect())


def test_custom_sentence_patterns_match_without_default_cues(table):
    patterns = SENTENCE_PATTERNS | {"BEER": "buy me a beer"}
    rules = [*RULES, Rule("Beerware", "permissive", "BEER")]
    actual = scan_licenses(
        table([(1, "You can buy me a beer.")], TEXTS_SCHEMA), patterns, rules
    )
    assert_rows_equal(actual, [(1, "Beerware", "permissive", ["Beerware"], ["BEER"])])


def test_rules_reference_exactly_the_defined_sentence_ids():
    referenced_ids = {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    }
    assert referenced_ids == {*SENTENCE_PATTERNS, "OTHER_LICENSE"}


def test_license_scan_matches_substring_search_on_sample_data(spark, sample_shop):
    notices = {
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0-only",
        "CC BY-NC 4.0": "CC-BY-NC",
        "All rights reserved": "All-Rights-Reserved",
    }
    actual = {
        row.doc_id: set(row.licenses)
        for row in license_scan(spark, sample_shop).collect()
    }
    docs = read_corpus_table(spark, sample_shop, "documents").collect()
    assert actual == {
        d.doc_id: {notices[n] for n in notices if n in d.text} for d in docs
    }


def test_edge_case_and_empty_inputs_return_no_licenses(table):
    rows = [*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, "licensed " * 50_000)]
    actual = scan_licenses(
        with_conflicting_columns(table(rows, TEXTS_SCHEMA), "license", "sequence")
    )
    assert_rows_equal(actual, [(doc_id, None, "none", [], []) for doc_id, _ in rows])
    assert scan_licenses(table([], TEXTS_SCHEMA)).collect() == []
