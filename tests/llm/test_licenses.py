"""Tests for license matching against brute-force Dice coefficients over all passages."""

import random
import re

import pytest

from ledgercast.llm.license_templates import TEMPLATES, LicenseTemplate, read_templates
from ledgercast.llm.licenses import scan_licenses
from ledgercast.llm.queries import license_matches
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_words,
    random_prose,
)

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}


def dice_coefficient(left: list[str], right: list[str]) -> float:
    a, b = (set(zip(words, words[1:])) for words in (left, right))
    return 2 * len(a & b) / (len(a) + len(b))


def test_distinguishes_similar_license_templates(spark):
    # Embed each template in synthetic prose, rewrapped as an uppercase source comment.
    comments = [
        re.sub(r"(\S+\s+\S+)\s+", "\\1\n * ", t.text.upper()) for t in TEMPLATES
    ]
    texts = {
        i: f"{random_prose(40, i)}\n/* {text} */\n{random_prose(40, -i)}"
        for i, text in enumerate(comments)
    }
    actual = collect_by_id(
        scan_licenses(corpora.make_dirty_documents_df(spark, texts | EDGE_CASE_TEXTS))
    )
    assert actual.keys() == texts.keys() | EDGE_CASE_TEXTS.keys()
    for doc_id, row in actual.items():
        expected = (
            (*TEMPLATES[doc_id][:2], 1.0, 1)
            if doc_id in texts
            else (None, None, None, 0)
        )
        assert (
            row["license"],
            row["category"],
            row["dice"],
            row["n_matches"],
        ) == expected


def test_reports_multiple_licenses_with_spans(spark):
    text = "Code under the MIT licence; text under CC BY-SA 4.0. All of the rights are reserved."
    (row,) = scan_licenses(make_documents_df(spark, {1: text})).collect()
    spans = [(match.license, match.start, match.end) for match in row.matches]
    assert spans == [("CC-BY-SA-4.0", 6, 12), ("MIT", 1, 5)]


def test_detects_full_license_texts_and_spdx_identifiers(spark, tmp_path):
    # A long synthetic license that mentions another license, and a copy with one clause removed.
    words = [
        *random_words(900, "terms"),
        "under the MIT License",
        *random_words(900, "more"),
    ]
    (tmp_path / "Own-1.0.txt").write_text(" ".join(words), encoding="utf-8")
    texts = {
        1: "\n".join([random_prose(40, 1), *words[:300], *words[380:]]),
        2: "// SPDX-License-Identifier: GPL-2.0-only",
        3: "// SPDX-License-Identifier: see the other file",
    }
    actual = collect_by_id(
        scan_licenses(
            make_documents_df(spark, texts), TEMPLATES + read_templates(str(tmp_path))
        )
    )
    assert [
        (actual[i]["license"], actual[i]["category"], actual[i]["n_matches"])
        for i in texts
    ] == [
        ("Own-1.0", "restricted", 1),
        ("GPL-2.0", "copyleft", 1),
        (None, None, 0),
    ]


def test_size_bounds_cause_no_false_negatives(spark):
    # A synthetic license, and copies with random word deletions and insertions.
    template = random_words(30, "licence")
    rng = random.Random(7)
    texts = {}
    for doc_id in range(150):
        words = list(template)
        for _ in range(rng.randint(0, 6)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 3)] = random_words(
                rng.randint(0, 3), rng.random()
            )
        texts[doc_id] = " ".join([*random_words(4, doc_id), *words, "end"])
    custom_templates = [LicenseTemplate("Own", "restricted", " ".join(template))]
    actual = collect_by_id(
        scan_licenses(make_documents_df(spark, texts), custom_templates, threshold=0.8)
    )
    for doc_id, text in texts.items():
        words = text.split()
        passages = (
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        )
        max_dice = max(dice_coefficient(passage, template) for passage in passages)
        assert actual[doc_id]["dice"] == (
            pytest.approx(max_dice) if max_dice >= 0.8 else None
        )
    assert 30 < sum(row["n_matches"] for row in actual.values()) < 120


def test_sample_corpus_license_notices_are_detected(spark, sample_data):
    actual = collect_by_id(license_matches(spark, sample_data))
    for doc_id, text in corpora.sample_texts(sample_data).items():
        detected = {match["license"] for match in actual[doc_id]["matches"]}
        assert {name for notice, name in NOTICES.items() if notice in text} <= detected
        assert not detected or re.search("licen|reserved|under", text, re.IGNORECASE)
