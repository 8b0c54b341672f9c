"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published examples."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_runs_in_jvm,
    make_documents,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import apply_column_function, collect_sorted
from wardcast.llm import pii, queries


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_primary_spans_match_reference_rules_on_random_texts(spark):
    parts = [
        "a@b.c",
        "x_y",
        *"@. -+()",
        "1",
        "255",
        "256",
        "10.0.0.1",
        "0000000000012",
        "😀",
        "é",
    ]
    parts += [
        "4111 1111 1111 1111",
        "+44 20 7946 0958",
        "\n",
        "\ufeff",
        "99999999999.1.1.1",
        "٣",
    ]
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(1500)
    ]
    for text, spans in zip(
        texts,
        apply_column_function(spark, pii.find_spans, "string", texts),
        strict=True,
    ):
        assert [
            (s["kind"], s["start"], s["end"]) for s in spans if not s["secondary"]
        ] == plain_spans(text), text


def test_redaction_depends_on_checksums_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": "pay <IBAN> NOW",
        "pay GB83 WEST 1234 5698 7654 32": "pay GB83 WEST 1234 5698 7654 32",
        "DE89370400440532013000.": "<IBAN>.",
        "4111-1111-1111-1111 and 4111-1111-1111-1112": "<CARD> and 4111-1111-1111-1112",
        "4111 1111 1111 1111 12/30": "<CARD> 12/30",
        "SSN: 078-05-1120": "SSN: <SSN>",
        "page 078-05-1120": "page 078-05-1120",
        "SSN: 000-05-1120": "SSN: 000-05-1120",
        "202-555-0143 is my phone": "<PHONE> is my phone",
        "hotel 202-555-0143": "hotel 202-555-0143",
        "(202) 555-0143": "<PHONE>",
        "order (202) 555-0143": "order (202) 555-0143",
        "😀 a@example.org\ufeff b@example.org😀": "😀 <EMAIL>\ufeff <EMAIL>😀",
        "root@192.0.2.1, 192.0.2.1": "<EMAIL>, <IP>",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    assert (
        dict(zip(cases, apply_column_function(spark, pii.redact, "string", cases)))
        == cases
    )


def test_context_adjusts_score_without_suppressing_primary_spans(spark):
    texts = [
        "192.0.2.1",
        "Server 192.0.2.1",
        "version 192.0.2.1",
        "server" + " " * 50 + "192.0.2.1",
    ]
    assert [
        span["score"]
        for (span,) in apply_column_function(spark, pii.find_spans, "string", texts)
    ] == [0.7, 1.0, 0.5, 0.7]


@pytest.mark.parametrize(
    ("text", "count"),
    [
        ("a" * 10**6 + " @", 0),
        ("1" * 10**6, 0),
        ("a@b" + ".c" * 200_000, 1),
        ("é a@example.org " * 40_000, 40_000),
    ],
    ids=["letters", "digits", "domain", "addresses"],
)
def test_scans_long_texts_without_truncation(spark, text, count):
    row = (
        make_documents(spark, [text])
        .select(F.size(pii.find_spans("text")), pii.redact("text"))
        .first()
    )
    assert (row[0], row[1].count("<EMAIL>")) == (count, count)


def test_query_matches_reference_rules_and_runs_in_jvm_without_shuffle(
    spark, sample, sample_texts
):
    result_df = queries.personal_data(spark, sample)
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        spans = plain_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *[sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES],
                digest,
            )
        )
    assert (
        collect_sorted(
            result_df, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"
        )
        == expected
    )
    assert_runs_in_jvm(result_df)
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("ids", [[], [1, 1, None]])
def test_query_preserves_edge_case_rows(spark, tmp_path, ids):
    docs = with_conflicting_columns(
        make_documents(spark, ["a@b.c"] * len(ids), ids), "found", "spans"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted(queries.personal_data(spark, str(tmp_path)), "spans") == [
        ("email:0:5",)
    ] * len(ids)
