"""Tests for base PII detection and pattern bootstrapping. All addresses, numbers and passwords are synthetic."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from hazelot.llm import queries
from hazelot.llm.mentions import BASE_KINDS, find_base_spans, find_mentions
from hazelot.llm.personal_data import (
    BootstrapParams,
    redact_personal_data,
    tag_personal_data,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    documents_from_texts,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df, rows, read_table_rows


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}


def expected_spans(text):
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    return sorted(spans, key=lambda span: span[0])


def collect_detected_pii(tagged_df):
    detections = (
        (row["text"], span)
        for row in rows(tagged_df)
        for span in row["spans"]
        if not span["base"]
    )
    return {
        (span["kind"], text[span["start"] : span["end"]]) for text, span in detections
    }


TEXT_FRAGMENTS = [
    *"a@.-+ (10😀٣",
    "x.org",
    "256",
    "1.2.3",
    "4111111111111111",
    "555 0100",
]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_base_spans_match_reference_rules(text):
    assert find_base_spans(text) == sorted(expected_spans(text))


def test_scans_long_repetitive_text_in_linear_time():
    text = f"{'a' * 300_000}@ {'0' * 300_000}1.2.3.4 {'1 ' * 100_000} {'@' * 100_000}"
    assert [mention["kind"] for mention in find_mentions(text) if mention["kind"]] == [
        "ip"
    ]


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    local_numbers = [f"555-01{n:02d}" for n in range(30)]
    texts = [f"Please ring +1 202 555 0{n:03d} soon." for n in range(100)]
    texts += [
        f"{prefix} {number}"
        for prefix in ("Or ring", "Fax:")
        for number in local_numbers
    ]
    texts += [
        "Fax: 555-0199",
        "Order 555-0198 was sent.",
        "We ring twice.",
        "Order +1 202 555 0001",
    ]
    docs = documents_from_texts(spark, texts)
    assert collect_detected_pii(tag_personal_data(docs)) == {
        ("phone", number) for number in [*local_numbers, "555-0199"]
    }
    assert collect_detected_pii(
        tag_personal_data(docs, bootstrap=BootstrapParams(max_iterations=1))
    ) == {("phone", n) for n in local_numbers}


def test_bootstrapping_learns_new_kind_from_seeds_and_ignores_duplicates(spark):
    badges = [f"QX-{n:04d}" for n in range(14)]
    texts = (
        [f"Staff badge {badge}." for badge in badges]
        + ["Room +1 202 555 0100"] * 50
        + ["Room 12-345"]
    )
    seeds_df = create_df(
        spark,
        "kind string, value string",
        [("staff", badge) for badge in [*badges[:12], None]],
    )
    assert collect_detected_pii(
        tag_personal_data(documents_from_texts(spark, texts), seeds_df)
    ) == {("staff", badge) for badge in badges}


def test_detects_weak_passwords_from_context_of_generated_passwords(spark):
    strong_passwords = [hashlib.sha1(bytes([n])).hexdigest() for n in range(20)]
    texts = [
        *(f"password={secret}" for secret in [*strong_passwords, "hunter22"]),
        "password=12345",
        "The hunter22 joke",
    ]
    assert collect_detected_pii(
        tag_personal_data(documents_from_texts(spark, texts))
    ) == {("secret", secret) for secret in [*strong_passwords, "hunter22"]}


def test_tags_and_redacts_edge_case_rows(spark):
    redactions = {
        "😀 a@example.org, 10.0.0.1!": "😀 [EMAIL], [IP]!",
        "Card 4111111111111111@example.org": "Card [EMAIL]",
        "10.0.0.1 4111111111111111": "[IP] [CARD]",
        "Not 10.0.0.256 or 4111111111111112": "Not 10.0.0.256 or 4111111111111112",
    }
    data = [
        *EDGE_CASE_ROWS,
        *((doc_id, text) for text in redactions for doc_id in (1, 20, 20, None)),
    ]
    docs = with_clashing_columns(documents(spark, data))
    tagged_rows = rows(tag_personal_data(docs))
    assert len(tagged_rows) == len(data) and list(tagged_rows[0]) == docs.columns
    for row in tagged_rows:
        assert [
            (span["start"], span["end"], span["kind"]) for span in row["spans"]
        ] == expected_spans(row["text"])
    expected = [
        row | {"text": redactions.get(row["text"], row["text"])} for row in rows(docs)
    ]
    assert_same_rows(redact_personal_data(docs), expected)


def test_tagging_empty_input_returns_no_rows(spark):
    assert tag_personal_data(documents(spark, [])).count() == 0


def test_query_returns_base_span_counts_and_hashes(spark, sample_dir):
    def format_spans(spans):
        return ",".join(
            f"{kind}:{start}:{end}"
            for start, end, kind in sorted(spans, key=lambda span: span[0])
        )

    expected = []
    for doc in read_table_rows(sample_dir, "documents"):
        spans = expected_spans(doc["text"])
        secret_spans = [
            (mention["start"], mention["end"], "secret")
            for mention in find_mentions(doc["text"])
            if mention["kind"] == "secret"
        ]
        counts = {
            f"n_{kind}": sum(span[2] == kind for span in spans) for kind in BASE_KINDS
        }
        digest = hashlib.sha256(format_spans(spans).encode()).hexdigest()
        expected.append(
            {
                "doc_id": doc["doc_id"],
                **counts,
                "base_sha256": digest,
                "spans": format_spans(spans + secret_spans),
            }
        )
    assert_same_rows(queries.personal_data_spans(spark, sample_dir), expected)
