"""Test PII seed rules (against reference regexes), bootstrapping and redaction.

All addresses, numbers and keys in this module are synthetic test data.
"""

import hashlib
import math
import random
import re

from spikeyard.llm import jobs, pii
from tests.building import make_df
from tests.comparing import assert_rows, rows_of
from tests.llm.corpus import write_corpus_dir, documents, edge_case_rows, read_documents

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def assert_valid_seeds(spark, data_dir: str) -> None:
    expected, seeds = [], {}
    for doc_id, text, *_ in read_documents(data_dir):
        spans_by_kind = [
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(regex, text or "")
                if is_valid(m[0])
            ]
            for kind, (regex, is_valid) in REFERENCE_RULES.items()
        ]
        seed_spans = [span for spans in spans_by_kind for span in spans]
        digest = hashlib.sha256(",".join(seed_spans).encode()).hexdigest()
        expected.append((doc_id, *map(len, spans_by_kind), digest))
        seeds[digest] = set(seed_spans)
    actual = rows_of(jobs.find_personal_data(spark, data_dir))
    assert_rows([row[:6] for row in actual], expected)
    assert all(seeds[digest] <= set(spans.split(",")) for *_, digest, spans in actual)


def test_seeds_match_reference_regexes(spark, any_corpus):
    assert_valid_seeds(spark, any_corpus)


def test_seeds_match_reference_regexes_on_adversarial_text(spark, tmp_path):
    parts = [
        CARD_NUMBER,
        "a@b.c",
        "_d@e.f",
        "1.2.3.4",
        "0255.0.0.256",
        "+1 (555) 010-2345",
    ]
    parts += "😀é.@+- 7x\n"
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(300)]
    texts += ["7" * 20_000, "a@" + "b." * 20_000 + "c", "x@y.zz 😀 " * 3000]
    assert_valid_seeds(spark, write_corpus_dir(tmp_path, enumerate(texts)))


def test_additional_hops_detect_unseen_identifiers_from_context(spark):
    texts = [f"Please call +44 20 7946 0{n:03} today" for n in range(40)]
    texts += [f"Please call 555-01{n:02} today. Fax: 555-01{n:02}" for n in range(10)]
    texts += ["Fax: 0800/12345", "Order 2024-0001 shipped", "It was 555-0103, I think"]
    docs = documents(spark, enumerate(texts))

    def find_target_spans(hops: int) -> list[tuple]:
        annotated = pii.annotate(docs, pii.find_spans(docs, hops=hops)).filter(
            "doc_id >= 50"
        )
        return rows_of(annotated.selectExpr("doc_id", "inline(spans)"))

    assert_rows(find_target_spans(1), [(52, "phone", 7, 15, False)])
    assert_rows(
        find_target_spans(3), [(50, "phone", 5, 15, False), (52, "phone", 7, 15, False)]
    )


def test_seed_values_bootstrap_a_pii_type_without_a_rule(spark):
    keys = [f"k{n:05}x" for n in range(20)]
    docs = documents(
        spark, enumerate([*(f'token = "{key}"' for key in keys), "build k99999x"])
    )
    seeds_df = make_df(spark, "value kind", [(key, "secret") for key in keys[:17]])
    redacted_counts = (
        pii.redact(docs, pii.find_spans(docs, seeds_df)).groupBy("text").count()
    )
    assert_rows(redacted_counts, [('token = "<SECRET>"', 20), ("build k99999x", 1)])


def test_rule_matched_credentials_bootstrap_detection_of_other_secrets(spark, tmp_path):
    password = "0123456789abcdef" * 2
    unprefixed_key = "fedcba9876543210" * 2
    texts = [f"signed with AKIAMADEUP{n:010}" for n in range(20)]
    texts += [
        f"signed with {unprefixed_key}",
        f'password = "{password}" for a@b.org',
        f"pasted {password} by mistake",
        f"commit {'ab12' * 10}, token: 12345",
    ]
    actual = jobs.find_personal_data(
        spark, write_corpus_dir(tmp_path, enumerate(texts))
    )
    assert_rows(
        actual.filter("doc_id >= 19").select("doc_id", "n_email", "spans"),
        [
            (19, 0, "secret:12:32"),
            (20, 0, "secret:12:44"),
            (21, 1, "email:50:57,secret:12:44"),
            (22, 0, "secret:7:39"),
            (23, 0, ""),
        ],
    )


def test_redaction_changes_only_detected_spans(spark):
    cases = {
        f"😀 a@b.org\ufeff é {CARD_NUMBER}.": "😀 <EMAIL>\ufeff é <CARD>.",
        "root@10.0.0.1 or 10.0.0.2": "<EMAIL> or <IP>",
        "+1 555 010 2345+1 555 010 2346": "<PHONE><PHONE>",
        "999.1.1.1 costs 12.50": "999.1.1.1 costs 12.50",
    }
    docs = documents(spark, [*edge_case_rows(), *((None, text) for text in cases)])
    expected = documents(
        spark, [*edge_case_rows(), *((None, text) for text in cases.values())]
    )
    redacted = pii.redact(docs, pii.find_spans(docs))
    assert redacted.columns == docs.columns
    assert_rows(redacted, expected)


def test_bootstrap_confidences_match_reference_implementation(spark):
    rng = random.Random(7)
    contexts = {
        word: {str(n) for n in rng.sample(range(3 * i, 3 * i + 12), 9)}
        for i, word in enumerate("abcdefghijkl")
    }
    seeds = {
        str(n): ("phone" if n < 9 else "ip", 1.0) for n in (*range(9), *range(37, 45))
    }
    labels = seeds
    for _ in range(4):
        context_confidences = {
            (word, kind): sum(
                c for v, (k, c) in labels.items() if v in values and k == kind
            )
            / 11
            for word, values in contexts.items()
            for kind in ("phone", "ip")
        }
        error_probs = {}
        for (word, kind), confidence in context_confidences.items():
            for value in contexts[word] if confidence >= 0.3 else ():
                error_probs.setdefault((value, kind), []).append(1 - confidence)
        ranked = sorted(
            (round(1 - math.prod(probs), 9), *key) for key, probs in error_probs.items()
        )
        labels = {
            value: (kind, confidence) for confidence, value, kind in ranked
        } | seeds

    mentions = [
        (value, f"{word} ", "") for word, values in contexts.items() for value in values
    ]
    seeds_df = make_df(
        spark, "value kind", [(value, kind) for value, (kind, _) in seeds.items()]
    )
    actual = pii.bootstrap(
        make_df(spark, "value before after", mentions), seeds_df, 0.3, hops=4
    )
    assert len(labels) > len(seeds) + 10
    assert_rows(
        actual, [(value, *label) for value, label in labels.items()], tolerance=1e-7
    )
