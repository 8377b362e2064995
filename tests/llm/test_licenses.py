import random

import pytest
import regex

from tests.llm.corpus import collect_by_id, documents, replace_words, random_text, table
from triplake.llm import queries
from triplake.llm.license_templates import COMMON_TEMPLATES, SPDX_IDENTIFIERS, Template
from triplake.llm.licenses import TemplateIndex, find_licenses


@pytest.fixture(scope="module")
def index():
    return TemplateIndex()


def get_shingles(text):
    words = regex.findall(r"[\p{L}\p{N}]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def containment_by_brute_force(template, text):
    shingles = get_shingles(template)
    text_shingles = get_shingles(text)
    window = len(shingles) * 5 // 4
    return max(
        (
            len(set(shingles) & set(text_shingles[i : i + window]))
            for i in range(len(text_shingles))
        ),
        default=0,
    ) / len(set(shingles))


def test_finds_every_template_at_correct_offset(index):
    for i, (license, text, _) in enumerate(COMMON_TEMPLATES):
        prefix = random_text(i, i * 97 % 4500) + " "
        (match,) = index.scan(f"{prefix}{text.upper()}\n{random_text(-i, 30)}")
        assert (match.license, match.start, match.containment) == (
            license,
            len(prefix),
            1.0,
        )


def test_containment_matches_brute_force_at_or_above_threshold():
    rng = random.Random(3)
    actual_matches = 0
    expected_matches = 0
    for trial in range(400):
        template = random_text(trial, rng.randint(3, 150))
        n_words = len(template.split())
        mutated = replace_words(
            template, *rng.sample(range(n_words), rng.randint(0, n_words // 9))
        )
        text = f"{random_text(-trial - 1, rng.randint(1, 300))} {mutated} {random_text(trial + 999, rng.randint(1, 50))}"
        expected_score = containment_by_brute_force(template, text)
        scores = [
            match.containment
            for match in TemplateIndex([Template("X", template)]).scan(text)
        ]
        assert scores in ([], [expected_score]) and (
            expected_score >= 0.8 or not scores
        )
        expected_matches += expected_score >= 0.8
        actual_matches += bool(scores)
    assert 200 < expected_matches < 400 and actual_matches >= expected_matches - 1


def test_scattered_fragments_and_similar_license_variants_do_not_match(index):
    assert (
        index.scan(f"Apache License, Version {random_text(1, 40)} License, Version 2.0")
        == []
    )
    assert [
        match.license for match in index.scan("Licensed under CC BY-NC-SA 4.0.")
    ] == ["CC-BY-NC-SA-4.0"]


def test_distinguishes_related_licenses_and_versions(index):
    gpl_notice = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General "
        "Public License as published by the Free Software Foundation; either version {} of the License, or (at your "
        "choice) any later version."
    )
    gfdl_notice = (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License, Version 1.2 or any later version published by the Free Software Foundation;"
    )
    expected = {
        gpl_notice.format("", 3): ["GPL-3.0"],
        gpl_notice.format("", 2): ["GPL-2.0"],
        gpl_notice.format("Affero ", 3): ["AGPL-3.0"],
        gpl_notice.format("Lesser ", 3): ["LGPL-3.0"],
        gpl_notice.format("Lesser ", 2.1): ["LGPL-2.1"],
        gpl_notice.format("Imaginary ", 3): [],
        gpl_notice.format("", 9): [],
        gfdl_notice: ["GFDL-1.2"],
        "MIT License": ["MIT"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
    }
    expected |= {
        f"// SPDX-License-Identifier: {name}\n": [name] for name in SPDX_IDENTIFIERS
    }
    assert {"BSD-3-Clause", "AGPL-3.0", "MPL-2.0"} < set(SPDX_IDENTIFIERS)
    assert {
        text: [match.license for match in index.scan(text)] for text in expected
    } == expected


def test_rejects_templates_without_words_and_required_phrases_without_a_template_shingle():
    with pytest.raises(ValueError, match="no word"):
        TemplateIndex([Template("X", "(!)")])
    for phrase in ("one two", "one two four"):
        with pytest.raises(ValueError, match="needs 3 words of its template"):
            TemplateIndex([Template("X", "one two three four", (phrase,))])


def test_handles_edge_case_rows_and_empty_input(spark, odd, no_documents):
    assert [row.matches for row in find_licenses(odd).collect()] == [[]] * odd.count()
    assert find_licenses(no_documents).count() == 0
    assert (
        find_licenses(documents(spark, ["All rights reserved"]), TemplateIndex([]))
        .first()
        .matches
        == []
    )


def test_query_identifies_license_notices(spark, sample):
    license_by_phrase = {
        "under the MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
    }
    result = collect_by_id(queries.license_scan(spark, str(sample)))
    for doc in table(sample, "documents"):
        for phrase, license in license_by_phrase.items():
            assert (
                phrase not in doc["text"] or license in result[doc["doc_id"]].licenses
            )
        if not regex.search(r"(?i)licen[sc]e|rights", doc["text"]):
            assert not result[doc["doc_id"]].has_license
    assert sum(row.has_license for row in result.values()) > 10
