"""Tests for PII detection and redaction. All addresses, numbers and obfuscated variants are synthetic."""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from hashlib import sha256

import pytest

from clickwake.llm.personal_data import find_personal_data, find_spans, redact_spans
from clickwake.llm.queries import personal_data_report
from tests.llm.support import create_documents_df, read_sample_rows
from tests.support import to_multiset

OBFUSCATED_PII = {
    "jo.doe [at] example [dot] com": "email",
    "jo(AT)example(.)org": "email",
    "jo at mail dot example dot com": "email",
    "jo dot doe at example dot com": "email",
    "jo.doe at example.com": "email",
    "jo77 at example.com": "email",
    "jo_at_example_dot_com": "email",
    "jоhn＠exаmple．com": "email",
    "jo\u200b@exam\u00adple.com": "email",
    "ﬁona@example.com": "email",
    "ｊｏ at ｅｘａｍｐｌｅ ｄｏｔ org": "email",
    "192[.]0[.]2[.]17": "ip",
    "l92.O.2.I7": "ip",
    "one nine two dot zero dot two dot one seven": "ip",
    "４１１１ １１１１ １１１１ １１１１": "card",
    "Four one one one 1111 1111 one-one-one-one": "card",
    "4l11 1111 11I1 111l": "card",
    "four triple one 1111 1111 11 double one": "card",
    "+1 555 O1O O123": "phone",
    "plus one triple five oh one oh oh one two three": "phone",
    "plus one five five five zero one zero zero one two three": "phone",
    "+١ ٥٥٥ ٠١٠ ٠١٢٣": "phone",
}
PII_FREE_TEXTS = [
    "Meet me at noon. Come at one, two or three.",
    "Read it at example.com",
    "a polka dot dress, plus one hat",
]
PII_FREE_TEXTS += [
    "Привет, это обычный текст.",
    "version 1.2.3 of 2025-03-01",
    "300.1.2.3",
    "4111 1111 1111 1112",
    "ſix ſeven",
]
PII_FREE_TEXTS += ["Take 1.2.3.I did.", "Oh, a double 6 and 10l of oil"]


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    def reversed_digits(match):
        return [int(char) for char in re.findall("[0-9]", match)][::-1]

    def luhn_checksum(match):
        return sum(
            2 * digit - 9 * (digit > 4) if position % 2 else digit
            for position, digit in enumerate(reversed_digits(match))
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(reversed_digits(match)) <= 19
            and luhn_checksum(match) % 10 == 0,
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(reversed_digits(match)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def generate_random_texts(count: int) -> list[str]:
    fragments = [
        *"@@...-+ _(a1é",
        "ab",
        "0007",
        "255",
        "256",
        "4111111111111111",
        "+1 555 0100",
        "1.2.3",
    ]
    fragments += [" at ", " dot ", "[at]"]
    fragments += ["[.]", "two ", "\u200b", "\xa0", "_at_", "_dot_"]
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(count)]


@pytest.mark.parametrize("disguise", OBFUSCATED_PII)
def test_obfuscated_spans_map_to_original_offsets(disguise):
    text = f"😀 ﬂ\u200b two [dot] «{disguise}» \u200b nine"
    actual = [
        (span.kind, text[span.start : span.end])
        for span in find_spans(text)
        if span.disguised
    ]
    assert actual == [(OBFUSCATED_PII[disguise], disguise)]


@pytest.mark.parametrize("text", PII_FREE_TEXTS)
def test_pii_free_text_has_no_spans(text):
    assert find_spans(text) == []


def test_unobfuscated_spans_match_reference_patterns():
    for text in generate_random_texts(20_000):
        assert [
            span[:3] for span in find_spans(text) if not span.disguised
        ] == find_reference_spans(text)


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1 ",
        "1.",
        "+1 ",
        "a@",
        "a.",
        " at a",
        "one ",
        "\u200b",
        " ",
        "l",
        "1O",
        " oh",
    ],
)
def test_scans_long_repetitive_text_in_linear_time(unit):
    start_time = time.process_time()
    assert find_spans(f"{unit * 100_000} ! jo@example.com")[0].kind == "email"
    assert time.process_time() - start_time < 5


def test_spark_detection_has_no_false_negatives_against_find_spans(spark):
    texts = [
        *OBFUSCATED_PII,
        *PII_FREE_TEXTS,
        *generate_random_texts(5000),
        None,
        "",
        "word " * 200_000 + "jo@example.com",
    ]
    rows = [*enumerate(texts), (None, "10.0.0.1"), (None, "10.0.0.1")]
    actual = (
        find_personal_data(create_documents_df(spark, rows))
        .select("doc_id", "spans")
        .collect()
    )
    expected = Counter((doc_id, *find_spans(text or "")) for doc_id, text in rows)
    assert Counter((doc_id, *spans) for doc_id, spans in actual) == expected
    assert find_personal_data(create_documents_df(spark, [])).count() == 0


def test_invalid_utf8_byte_counts_as_one_character(spark):
    docs_df = spark.range(1).selectExpr(
        "concat(CAST(X'FF20' AS STRING), '10.0.0.1') AS text"
    )
    assert find_personal_data(docs_df).select("spans").first().spans == [
        ("ip", 2, 10, False)
    ]


def test_redacts_overlapping_spans_once(spark):
    expected = {
        None: None,
        "é nothing": "é nothing",
        "😀 jo@10.0.0.1, or jo [at] example.com!": "😀 [email], or [email]!",
    }
    assert (
        dict(
            find_personal_data(create_documents_df(spark, enumerate(expected)))
            .select("text", redact_spans())
            .collect()
        )
        == expected
    )


def test_redacts_every_email_in_long_document(spark):
    spans_df = find_personal_data(
        create_documents_df(spark, [(1, "é jo@example.com\n" * 100_000)])
    )
    assert spans_df.select(redact_spans()).first()[0] == "é [email]\n" * 100_000


def test_sample_report_matches_brute_force(spark, sample_dir):
    expected = Counter()
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in find_reference_spans(text)
        )
        counts = (
            serialized_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        )
        expected[
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        ] += 1
    assert to_multiset(personal_data_report(spark, sample_dir)) == expected
