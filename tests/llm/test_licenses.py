"""Test license scanning on documents with known license notices."""

import random
import re
from itertools import pairwise

import pytest

from spikeyard.llm import jobs, licenses
from spikeyard.llm.license_templates import TEMPLATES, Template
from tests.comparing import assert_rows, rows_of
from tests.llm.corpus import documents, ascii_lower, random_text, read_documents

# License notices in the sample corpus, lowercased and stripped of punctuation.
SAMPLE_NOTICES = {
    "apache license version 2 0": "Apache-2.0",
    "all rights reserved": "Proprietary",
    "cc by nc 4 0": "CC-BY-NC-4.0",
    "gnu general public license version 3": "GPL-3.0",
    "under the mit license": "MIT",
}


def test_reports_exactly_the_documents_with_a_notice(spark, any_corpus):
    expected = []
    for doc_id, text, *_ in read_documents(any_corpus):
        cleaned = " ".join(
            "".join(c if c.isalnum() else " " for c in ascii_lower(text)).split()
        )
        expected += [
            (doc_id, name)
            for notice, name in SAMPLE_NOTICES.items()
            if notice in cleaned
        ]
    assert_rows(
        jobs.scan_licenses(spark, any_corpus).select("doc_id", "license"), expected
    )


def test_detects_templates_at_every_alignment_and_distinguishes_similar_licenses(spark):
    cases = [
        (template, offset) for template in TEMPLATES for offset in (0, 1, 2, 3, 2001)
    ]
    rows = [
        (
            n,
            f"{random_text(offset, n)}\n{template.text.upper()} {random_text(n % 3, -n)}",
        )
        for n, (template, offset) in enumerate(cases)
    ]
    actual = sorted(rows_of(licenses.scan(documents(spark, rows))))
    assert [row[:3] for row in actual] == [
        (n, t.license, 1.0) for n, (t, _) in enumerate(cases)
    ]
    assert all(abs(row[3] - offset) <= 2 for row, (_, offset) in zip(actual, cases))


def test_containment_is_exact_and_limited_to_a_local_window(spark):
    words = [f"w{n}" for n in range(21)]
    texts = [
        " ".join(words).replace("w10", "edited"),
        " ".join(words).replace("w10", "w10 two more"),
        " ".join(words[:17]),
        " ".join(words[:16]),
        f"{' '.join(words[:11])} {random_text(200, 0)} {' '.join(words[10:])}",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, " ".join(words))]
    actual = licenses.scan(
        documents(spark, rows), [Template("Own", "Own", " ".join(words))]
    )
    assert_rows(
        actual.select("doc_id", "containment"),
        [(0, 0.9), (1, 0.95), (2, 0.8), (None, 1.0)],
    )


def test_find_matches_agrees_with_brute_force(spark, like_a_cluster):
    def get_shingles(text: str) -> list[tuple]:
        return list(pairwise(re.findall(r"[^\W_]+", ascii_lower(text))))

    rng, rows, expected = random.Random(2), [], set()
    for doc_id, template in enumerate(TEMPLATES):
        edited = [
            word if rng.random() < 0.93 else "edited" for word in template.text.split()
        ]
        rows.append(
            (
                doc_id,
                f"{random_text(doc_id, doc_id)} {' '.join(edited)} {rng.choice(TEMPLATES).text}",
            )
        )
    for doc_id, text in rows:
        shingles = get_shingles(text)
        for template_id, target in enumerate(
            get_shingles(template.text) for template in TEMPLATES
        ):
            margin = len(target) // 4 + 2
            anchor_len = min(len(target), 3)
            anchor_offsets = range(len(target) - anchor_len + 1)
            for i, j in ((i, j) for i in range(len(shingles)) for j in anchor_offsets):
                if shingles[i : i + anchor_len] == target[j : j + anchor_len]:
                    window = shingles[max(i - j - margin, 0) :][
                        : len(target) + 2 * margin
                    ]
                    score = len(set(target) & set(window)) / len(set(target))
                    expected |= (
                        {(doc_id, template_id, max(i - j, 0), score)}
                        if score >= 0.8
                        else set()
                    )
    actual = licenses.find_matches(documents(spark, rows))
    assert_rows(
        actual.select("doc_id", "template", "word_offset", "containment"),
        list(expected),
    )


def test_reports_multiple_notices_and_falls_back_to_family_for_unknown_versions(spark):
    notices = {t.license: t.text for t in TEMPLATES if t.text.startswith("you can")}
    texts = [
        f"{notices['LGPL-3.0']} {random_text(900, 1)} {notices['AGPL-3.0'].replace('option', 'choice')}",
        "GNU General Public License, version 1",
        notices["AGPL-3.0"].replace("version 3", "version 1"),
        "SPDX-License-Identifier: Apache-2.0\nSPDX-License-Identifier: GPL-3.0-only",
    ]
    actual = licenses.scan(documents(spark, enumerate(texts))).select(
        "doc_id", "license"
    )
    spdx_matches = [(3, "Apache-2.0"), (3, "GPL-3.0")]
    assert_rows(
        actual,
        [(0, "LGPL-3.0"), (0, "AGPL-3.0"), (1, "GNU"), (2, "GNU"), *spdx_matches],
    )


def test_scan_handles_templates_exceeding_broadcast_limit(spark, like_a_cluster):
    templates = [Template(f"L{n}", f"L{n}", random_text(500, n)) for n in range(200)]
    text = f"{random_text(19_000, 999)} {templates[7].text} {templates[150].text}"
    actual = licenses.scan(documents(spark, [(1, text)]), templates)
    assert_rows(actual, [(1, "L7", 1.0, 19_000), (1, "L150", 1.0, 19_500)])


@pytest.mark.parametrize(("similarity", "rows"), [(0.5, 2), (0.25, 1), (0.9, 5)])
def test_band_count_is_minimal_for_target_false_negative_rate(similarity, rows):
    n_bands = licenses.bands_needed(similarity, rows, 1e-4)
    assert (
        (1 - similarity**rows) ** n_bands
        <= 1e-4
        < (1 - similarity**rows) ** (n_bands - 1)
    )
