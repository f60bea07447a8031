"""Tests for license signature matching and overlap resolution. All license notices are synthetic."""

import re
from random import Random

import pytest

from kitchenclock.llm.licenses import (
    LicenseScanner,
    LicenseSignature,
    scan_licenses,
    standard_signatures,
)
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_numbered_documents

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "See the GNU Lesser\n * General Public License": ["lgpl"],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "the GNU Lesser General Public License as published by the Free Software Foundation; version 2.1": [
        "lgpl-2.1"
    ],
    "LGPLv2.1+ or GPLv3": ["gpl-3.0", "lgpl-2.1"],
    "// SPDX-License-Identifier: GPL-2.0-only OR BSD-3-Clause": [
        "bsd-3-clause",
        "gpl-2.0",
    ],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
    "The 2-Clause BSD License. All rights reserved.": [
        "all-rights-reserved",
        "bsd-2-clause",
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "This file is NOT licensed under the MIT License, but it is GPL-compatible.": [],
    "Submit license forms; wir fahren mit Lizenz; émit license; the film took artistic license.": [],
}


def test_selects_most_specific_license_label(spark):
    results = collect_rows(
        scan_licenses(make_numbered_documents(spark, NOTICES))
        .orderBy("doc_id")
        .select("labels", "score")
    )
    assert [labels for labels, _ in results] == list(NOTICES.values())
    assert all(0.5 < score <= 1 if labels else score == 0 for labels, score in results)


def test_edge_case_rows_have_word_counts_but_no_licenses(spark):
    word_pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    expected = [
        (doc_id, len(word_pattern.findall(text or "")), [], [], 0)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert collect_rows(scan_licenses(documents(spark, EDGE_CASE_ROWS))) == expected


@pytest.mark.parametrize(
    ("kinds", "patterns", "suppressed"),
    [
        (("name", "name"), ("a b", "b c"), [False, False]),
        (("name", "name"), ("b", "a b c"), [False, True]),
        (("name", "name"), ("a b", "a b"), [False, True]),
        (("name", "tag"), ("a b c", "c d"), [True, False]),
        (("name", "link", "tag"), ("a b", "b c", "c d"), [False, True, False]),
    ],
)
def test_resolves_overlaps_by_priority_and_containment(kinds, patterns, suppressed):
    signatures = [
        LicenseSignature(kind, "", pattern, pattern)
        for kind, pattern in zip(kinds, patterns, strict=True)
    ]
    assert [
        detection[-1] for detection in LicenseScanner(signatures).scan(b"A b, c. d")[1]
    ] == suppressed


def test_detects_every_occurrence_of_repeated_notice():
    n_words, detections = LicenseScanner(standard_signatures()).scan(
        "é MIT License ".encode() * 30_000
    )
    assert [detection[2:4] for detection in detections] == [
        (word_index, word_index + 1) for word_index in range(1, n_words, 3)
    ]


def generate_matching_text(pattern: str, rng: Random) -> str:
    """Generate text likely to match a signature regex by randomly expanding its alternatives, innermost first."""

    def choose(options: list[str], optional: str) -> str:
        return rng.choice(options + [""] * bool(optional))

    pattern = re.sub(r"\(\?[=!][^()]*\)|\{\d+,\d+\}\?", "", pattern).replace(
        r"\S+", "x"
    )
    pattern = re.sub(
        r"\[(.*?)\](\??)",
        lambda match: choose(list(match[1].replace("-", "")), match[2]),
        pattern,
    )
    pattern = re.sub(
        r"([\w ])(\?)", lambda match: choose([match[1]], match[2]), pattern
    )
    while "(" in pattern:
        pattern = re.sub(
            r"\(\?:([^()]*)\)(\??)",
            lambda match: choose(match[1].split("|"), match[2]),
            pattern,
        )
    return pattern


def test_keyword_prefilter_has_no_false_negatives():
    rng, signatures = Random(1), standard_signatures()
    assert len(set(signatures)) > 250
    for signature in signatures:
        for text in (
            generate_matching_text(signature.regex(), rng) + " " for _ in range(30)
        ):
            assert (
                re.match(signature.regex(), text) and f" {signature.keyword}" in text
            ), (signature, text)
