"""Detect PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated forms.

Detection first runs on the raw text. A chain of transducers then normalises homoglyphs,
spelled-out digits and at/dot obfuscation. Each transducer records its edits, so that matches
in the normalised text can be mapped back to offsets in the source text.
"""

from __future__ import annotations

import bisect
import re
import unicodedata
from collections.abc import Callable, Iterator
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwake.llm.rows import column, sanitize_text
from clickwake.llm.workers import make_row_udf, prepare_workers

# Maps Cyrillic and Greek letters and some punctuation to the ASCII characters they resemble.
HOMOGLYPH_MAP = str.maketrans(
    "авекмнорстухіјѕһԁԛԝАВЕКМНОРСТУХІЈЅαεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–−。",
    "abekmhopctyxijshdqwABEKMHOPCTYXIJSaeikvoptuxABEZHIKMNOPTYX-----.",
)
# Letters that resemble digits. They are treated as digits in a numeric token, or between two parts of a number.
LETTER_TO_DIGIT_MAP = str.maketrans("OoIl", "0011")
OBFUSCATED_NUMBER_PATTERN = r"\b(?=[0-9]*+[OoIl])(?:[OoIl]*+[0-9][0-9OoIl]*+\b|(?<=[0-9][.-])[OoIl]++(?=[.-][0-9]))"
DIGIT_WORDS = [
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
]
DIGIT_WORD_PATTERN = f"(?a:{'|'.join(DIGIT_WORDS)})"
OPENING, CLOSING = r"[\[({<] ?", r" ?[\])}>]"
OBFUSCATED_DOT_PATTERN = rf"(?: ?{OPENING}(?:dot|\.){CLOSING} ?| dot |_dot_)"
# A bare "at" is usually a preposition, so it only matches before an obfuscated domain or after a likely local part.
LOCAL_PART_SUFFIX_PATTERN = "[a-z][._]?[0-9]{1,4}|[a-z]{2}[._][a-z]{2,30}"
OBFUSCATED_AT_PATTERN = (
    rf" ?{OPENING}(?:at|@){CLOSING} ?|_at_| @ "
    rf"| at (?:(?=[\w.-]++{OBFUSCATED_DOT_PATTERN}\w)|(?<=(?:{LOCAL_PART_SUFFIX_PATTERN}) at )(?=[\w-]++\.[a-z]))"
)
# Every identifier, plain or obfuscated, contains a match for this pattern. Texts without one are skipped.
PREFILTER_PATTERN = (
    rf"(?i)[0-9@]|[^\x00-\xa0\xc0-\xff]|\b(?:{'|'.join(DIGIT_WORDS)})\b"
    rf"|{OPENING}at|_at_|[^a-z]dot[^a-z]|{OPENING}\.|[._][a-z]+[ \xa0]at"
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


SPANS_TYPE = (
    "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, disguised: BOOLEAN>>"
)
ARROW_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)


def _is_valid_ipv4(match: str) -> bool:
    return all(
        len(octet) < 3 or len(octet) == 3 and octet <= "255"
        for octet in (p.lstrip("0") for p in match.split("."))
    )


def _is_valid_card(match: str) -> bool:
    digits = [int(char) for char in reversed(match) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_valid_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


# (*SKIP) stops a failed match from being retried inside its first run, which would take quadratic time.
DETECTORS = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_valid_ipv4),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_valid_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_valid_phone),
}
PII_KINDS = list(DETECTORS)


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, is_valid) in DETECTORS.items():
        if kind != "email" or "@" in text:
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def _normalize_character(match: re.Match) -> str:
    char = match[0]
    if unicodedata.category(char) == "Cf":
        return ""
    normalized = str(
        unicodedata.decimal(char, unicodedata.normalize("NFKC", char))
    ).translate(HOMOGLYPH_MAP)
    return normalized if normalized.isascii() else char


TRANSDUCERS = [
    (re.compile(r"[^\x00-\x7f\xc0-\xff]"), _normalize_character),
    (
        re.compile(
            rf"\b({DIGIT_WORD_PATTERN})\b(?:[ ,-]{{1,2}}(?={DIGIT_WORD_PATTERN}\b))?",
            re.IGNORECASE,
        ),
        lambda match: str(DIGIT_WORDS.index(match[1].lower())),
    ),
    (
        re.compile(OBFUSCATED_NUMBER_PATTERN),
        lambda match: match[0].translate(LETTER_TO_DIGIT_MAP),
    ),
    (
        re.compile(r"\b(?:double|(triple))[ -]([0-9])", re.IGNORECASE),
        lambda match: match[2] * (3 if match[1] else 2),
    ),
    (
        re.compile(r"(?<=[0-9])(?:[ -][Oo][Hh])++[ -](?=[0-9])"),
        lambda match: "0" * match[0].lower().count("oh"),
    ),
    (re.compile(r"\bplus ?(?=[0-9])", re.IGNORECASE), lambda match: "+"),
    (regex.compile(OBFUSCATED_AT_PATTERN, regex.IGNORECASE), lambda match: "@"),
    (regex.compile(OBFUSCATED_DOT_PATTERN, regex.IGNORECASE), lambda match: "."),
]


class RewrittenText:
    """The output of one transducer, with a mapping back to offsets in its input."""

    def __init__(
        self, source: str, pattern: re.Pattern, replace: Callable[[re.Match], str]
    ):
        # Each edit is (start, end) in the rewritten text, followed by (start, end) in the source.
        self._edits = [(0, 0, 0, 0)]

        def replace_and_record(match: re.Match) -> str:
            replacement = replace(match)
            if replacement != match[0]:
                _, last_end, _, last_source_end = self._edits[-1]
                start = last_end + match.start() - last_source_end
                self._edits.append((start, start + len(replacement), *match.span()))
            return replacement

        self.text = pattern.sub(replace_and_record, source)

    def _origin(self, position: int) -> tuple[int, int]:
        edit_index = (
            bisect.bisect_right(self._edits, position, key=lambda edit: edit[0]) - 1
        )
        _, end, source_start, source_end = self._edits[edit_index]
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return self._origin(start)[0], self._origin(end - 1)[1]


def find_spans(text: str) -> list[Span]:
    """Return the plain PII spans, plus any obfuscated spans not covered by a plain span of the same kind."""
    plain_spans = {kind: [] for kind in PII_KINDS}
    for kind, start, end in _detect(text):
        plain_spans[kind].append((start, end))
    spans = [
        Span(kind, start, end, False)
        for kind in PII_KINDS
        for start, end in plain_spans[kind]
    ]
    rewrites, normalized_text = [], text
    for transducer in TRANSDUCERS:
        rewrites.append(RewrittenText(normalized_text, *transducer))
        normalized_text = rewrites[-1].text
    for kind, start, end in _detect(normalized_text) if normalized_text != text else ():
        for rewrite in reversed(rewrites):
            start, end = rewrite.source_span(start, end)
        num_preceding = bisect.bisect_right(plain_spans[kind], (start, len(text)))
        if not num_preceding or plain_spans[kind][num_preceding - 1][1] < end:
            spans.append(Span(kind, start, end, True))
    return sorted(
        spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def _build_spans_column(spark: SparkSession, text: Column) -> Column:
    def find_batch_spans(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        spans_per_text = [
            find_spans(text.as_py()) if is_candidate else []
            for text, is_candidate in zip(texts, candidate_mask)
        ]
        return pa.array(spans_per_text, pa.list_(ARROW_SPAN_TYPE))

    prepare_workers(spark)
    return F.arrow_udf(find_batch_spans, SPANS_TYPE)(text)


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a `spans` array of `kind`, `start`, `end` and `disguised`, sorted by kind in `PII_KINDS` order, then by start.

    Offsets are in code points of the source text, and the end is exclusive. Texts of any length are
    scanned in full, in linear time; null and empty texts have no spans. Rows are processed independently,
    so duplicates are allowed, and empty input gives an empty result. An existing `spans` column is replaced.
    """
    return docs.withColumn(
        "spans", _build_spans_column(docs.sparkSession, sanitize_text(text_column))
    )


def _redact(text: str, spans: list[dict] | None) -> str:
    parts, cursor = [], 0
    for start, end, kind in sorted(
        map(itemgetter("start", "end", "kind"), spans or ())
    ):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_spans(text_column: str = "text", spans_column: str = "spans") -> Column:
    """Replace each span with a placeholder such as `[email]`. Overlapping spans share the first span's placeholder.

    The text is copied once, regardless of the number of spans. Null text stays null.
    """
    redact_udf = make_row_udf(SparkSession.active(), _redact, "STRING")
    return F.when(
        column(text_column).isNotNull(),
        redact_udf(sanitize_text(text_column), column(spans_column)),
    )
