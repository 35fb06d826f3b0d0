"""Tests for patience alignment and license notice detection."""

import re
from itertools import accumulate, chain, combinations, pairwise
from random import Random

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    edge_case_rows,
    generate_text,
    sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from wanderlake.llm import queries
from wanderlake.llm.license_notices import NOTICES
from wanderlake.llm.licenses import scan_licenses
from wanderlake.llm.patience import align, longest_increasing_subsequence

WORD_LISTS = st.lists(st.sampled_from("abcdefgh"), max_size=14)
LONG_MIT = max((notice.text for notice in NOTICES if notice.license == "MIT"), key=len)


@given(st.permutations(range(8)))
def test_finds_longest_increasing_subsequence(values):
    result = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert result == sorted(result) and tuple(result) in combinations(
        values, len(result)
    )
    assert all(
        list(longer) != sorted(longer)
        for longer in combinations(values, len(result) + 1)
    )


@given(WORD_LISTS, WORD_LISTS)
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(text, text)) == len(text)


def test_aligns_locally_unique_words_between_anchors():
    text = "x the y KEY z the w".split()
    template = "p the q KEY r the s".split()
    assert align(text, template) == [(1, 1), (3, 3), (5, 5)]


def test_distinguishes_all_known_notices(spark):
    rows = [
        (n, f"{generate_text(n, 40)}\n{notice.text}\n{generate_text(-n)}")
        for n, notice in enumerate(NOTICES)
    ]
    result = scan_licenses(table(spark, rows))
    expected = [
        (n, notice.license, notice.family, 1.0, [40])
        for n, notice in enumerate(NOTICES)
    ]
    assert_same_rows(
        result.select(*result.columns[:-1], "findings.first_word"), expected
    )


def test_handles_edited_repeated_and_invalid_notices_with_edge_cases(spark):
    words = LONG_MIT.split()
    # Synthetic notices, deliberately corrupted.
    cases = {
        " ".join("Example" if n % 12 == 5 else word for n, word in enumerate(words)): [
            "MIT"
        ],
        "\n# ".join(words).upper(): ["MIT"],
        " ".join(words[:40]): [],
        " ".join(sorted(words)): [],
        "Released under the Example License, says MIT": [],
        f"all {generate_text(1, 9)} rights {generate_text(2, 9)} reserved": [],
        "Licensed under the MIT License. " * 2: ["MIT", "MIT"],
        f"{LONG_MIT} {generate_text(3, 50_000)} All rights reserved": [
            "MIT",
            "All-Rights-Reserved",
        ],
    }
    result = scan_licenses(
        with_conflicting_columns(table(spark, [*enumerate(cases), *edge_case_rows()]))
    )
    expected = [
        (n, names[-1] if names else None, names)
        for n, names in enumerate(cases.values())
    ]
    expected += [(doc_id, None, []) for doc_id, _ in edge_case_rows()]
    assert_same_rows(result.select("doc_id", "license", "findings.license"), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(scan_licenses(table(spark, []))) == []


def test_detects_licenses_in_sample_corpus(spark, data_dir):
    license_by_line = {
        "GNU General Public License, version 3": "GPL-3.0",
        "All rights reserved": "All-Rights-Reserved",
        "CC BY-NC 4.0": "CC-BY-NC",
        "the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    result = queries.license_findings(spark, data_dir).select(
        "doc_id", "findings.license"
    )
    licenses_by_doc = {doc_id: set(licenses) for doc_id, licenses in result.collect()}
    assert set().union(*licenses_by_doc.values()) == set(license_by_line.values())
    for doc_id, text in sample_rows(data_dir, "documents", "doc_id", "text"):
        assert licenses_by_doc[doc_id] >= {
            name for line, name in license_by_line.items() if line in (text or "")
        }
        assert (
            not licenses_by_doc[doc_id]
            or "licen" in text.lower()
            or "rights" in text.lower()
        )


def test_license_grant_takes_precedence_over_copyright_line(spark):
    # The copyright holder is fictional.
    copyright_line = "Copyright (c) 2020 Example Authors. All rights reserved.\n"
    longest_notices = {
        n.license: n.text for n in sorted(NOTICES, key=lambda notice: len(notice.text))
    }
    cases = {
        copyright_line + longest_notices["BSD-3-Clause"]: "BSD-3-Clause",
        copyright_line * 2 + longest_notices["Apache-2.0"]: "Apache-2.0",
        "// SPDX-License-Identifier: GPL-3.0-only\n" + copyright_line: "GPL-3.0",
        copyright_line: "All-Rights-Reserved",
        "Photo: CC BY-NC-ND 4.0": "CC-BY-NC-ND",
        "Text is available under the Creative Commons Attribution-ShareAlike License 4.0": (
            "CC-BY-SA"
        ),
    }
    result = scan_licenses(table(spark, enumerate(cases))).select("doc_id", "license")
    assert_same_rows(result, enumerate(cases.values()))


def test_edited_notice_coverage_and_recall_against_lcs_reference(spark):
    def compute_lcs_coverage(text: list[str], template: list[str]) -> float:
        lengths = [0] * (len(template) + 1)
        for word in text:
            candidates = (
                max(b, a + (word == t))
                for a, b, t in zip(lengths, lengths[1:], template)
            )
            lengths = list(accumulate(candidates, max, initial=0))
        return lengths[-1] / len(template)

    # Synthetic notices, deliberately corrupted.
    rng, rows, max_coverage = Random(0), [], {}
    notices = [
        notice for notice in NOTICES if not notice.required and len(notice.text) > 100
    ]
    for n in range(300):
        template = re.findall(r"\w+", rng.choice(notices).text.lower())
        edits = (
            rng.choices([[w], [], ["x"], [w, "y"]], [85, 5, 7, 3])[0] for w in template
        )
        text = [
            *generate_text(n, 20).split(),
            *chain.from_iterable(edits),
            *generate_text(-n, 20).split(),
        ]
        rows.append((n, " ".join(text)))
        max_coverage[n] = compute_lcs_coverage(text, template)
    actual = dict(
        collect_tuples(
            scan_licenses(table(spark, rows), notices).select("doc_id", "coverage")
        )
    )
    assert all(
        coverage <= max_coverage[n] for n, coverage in actual.items() if coverage
    )
    detected = [
        actual[n] is not None for n, coverage in max_coverage.items() if coverage >= 0.8
    ]
    assert len(detected) > 250 and sum(detected) >= 0.95 * len(detected)
