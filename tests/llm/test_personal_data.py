"""Tests of PII spans against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from ledgerloom.llm import queries
from ledgerloom.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_df,
    build_edge_case_rows,
    read_rows,
    with_conflicting_columns,
)

TEST_CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def luhn(text: str) -> bool:
    terms = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_pii_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, *texts: str) -> list[list]:
    return [
        row.spans
        for row in find_personal_data(
            create_df(spark, list(enumerate(texts)))
        ).collect()
    ]


def test_fuzzed_and_edge_case_rows_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        *"a@.-_+ (é😀1\n",
        "b.c",
        "x@y.z",
        "1.2",
        "255",
        "0256",
        "0007",
        TEST_CARD_NUMBER,
        "+49 30 1234567",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 60)))) for n in range(1500)
    ]
    actual = find_personal_data(
        with_conflicting_columns(create_df(spark, rows + build_edge_case_rows()))
    ).collect()
    assert len(actual) == len(rows) + len(build_edge_case_rows())
    assert_conflicting_columns_preserved(actual)
    for row in actual:
        assert [
            span[:3] for span in row.spans if span.kind in REFERENCE_RULES
        ] == reference_pii_spans(row.text)
        assert all(row.text[span.start : span.end] == span.value for span in row.spans)


def test_handles_long_character_runs_and_many_spans(spark):
    long_runs = [
        "1" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "+1" + " " * 300_000,
    ]
    *run_spans, long_domain_spans, repeated_spans = collect_pii_spans(
        spark, *long_runs, "a@b" + ".c" * 100_000, "é a@b.c " * 20_000
    )
    assert run_spans == [[]] * 4
    assert [span[:3] for span in long_domain_spans] == [("email", 0, 200_003)]
    assert [span.start for span in repeated_spans] == list(range(2, 160_000, 8))


def test_checksums_and_context_words_validate_and_score_matches(spark):
    cases = {
        "DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432": ["iban", "iban"],
        "DE88 3704 0044 0532 0130 00": [],
        "SSN: 123-45-6789.": ["ssn"],
        "SSN: 666-45-6789": [],
        "part 123-45-6789": [],
        "ssn" + " " * 50 + "123-45-6789": [],
        "routing 123456780": ["routing_number"],
        "routing 123456781": [],
        "(202) 555-0143 (mobile)": ["local_phone"],
        "call about order 202-555-0143": [],
        "call +1 202 555 0143": ["phone"],
    }
    assert [
        [span.kind for span in spans] for spans in collect_pii_spans(spark, *cases)
    ] == [*cases.values()]
    card_spans = collect_pii_spans(
        spark, f"order {TEST_CARD_NUMBER}", TEST_CARD_NUMBER, f"Visa {TEST_CARD_NUMBER}"
    )
    assert [span.score for (span,) in card_spans] == [0.6, 0.8, 1.0]


def test_masking_merges_overlapping_spans(spark):
    cases = {
        f"😀 a@b.c, {TEST_CARD_NUMBER}!": "😀 <EMAIL>, <CARD>!",
        "me@10.0.0.1.x+49 30 1234567": "<EMAIL><PHONE>",
        "nothing": "nothing",
        None: None,
    }
    masked_df = mask_personal_data(
        find_personal_data(create_df(spark, list(enumerate(cases))))
    )
    assert [row.text for row in masked_df.collect()] == list(cases.values())


def test_empty_input(spark):
    assert find_personal_data(create_df(spark, [])).count() == 0


def test_sample_matches_reference(compiling_spark, sample_dir):
    expected = []
    for doc_id, text in read_rows(sample_dir):
        spans = reference_pii_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert (
        sorted(queries.personal_data_spans(compiling_spark, sample_dir).collect())
        == expected
    )
