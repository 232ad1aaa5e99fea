"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from tests.compare import read_input_rows
from tests.llm.made_up import with_extra_columns, make_df, numbered, make_prose
from tunehouse.llm import queries
from tunehouse.llm.personal_data import (
    LEARNED_PII_TYPE,
    BootstrapConfig,
    redacted_text,
    with_pii_spans,
)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def get_rule_based_spans(row):
    return sorted(
        (span.kind, span.start, span.end)
        for span in row.spans
        if span.kind != LEARNED_PII_TYPE
    )


def get_model_detected_values(df):
    return {
        row.text[span.start : span.end]
        for row in df.collect()
        for span in row.spans
        if span.kind == LEARNED_PII_TYPE
    }


def test_rule_based_spans_match_reference_regexes(spark):
    fragments = ["a@b.c", "_x", "@", ".", "-", " ", "+1", "(20)", "😀", "é"]
    fragments += ["255", "256", "0007", "1.2.3", "4111111111111111"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(600)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "4111 1111-1111 1111",
        "4111111111111111 1",
    ]
    rows = with_pii_spans(numbered(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {span[0] for row in rows for span in get_rule_based_spans(row)} == set(
        REFERENCE_PATTERNS
    )
    for row in rows:
        assert get_rule_based_spans(row) == sorted(reference_spans(row.text)), row.text


def test_bootstrapping_learns_unseen_formats_over_multiple_rounds(spark):
    first_round_values = [f"KD-{number}" for number in range(70001, 70006)]
    lines = [f"reach me via user{number}@example.org" for number in range(20)]
    lines += [f"reach me via {value}" for value in first_round_values]
    lines += [
        f"customer number {value}" for value in [*first_round_values, "555 0199 22"]
    ]
    lines += [f"the user{number}@example.org" for number in range(8)] + [
        "the X-900100",
        "the cat " * 40,
    ]
    lines += [
        f"model no {value}"
        for value in ["10.0.0.1", "10.0.0.2", "10.0.0.3", *range(880000, 880020)]
    ]
    lines += ["ring on 10.9.9.9", "ring on Z-123456"] * 30
    docs = numbered(
        spark,
        [
            f"{make_prose(n, 4)} {line} {make_prose(-n, 4)}"
            for n, line in enumerate(lines, 1)
        ],
    )

    assert get_model_detected_values(
        with_pii_spans(docs, settings=BootstrapConfig(rounds=1))
    ) == set(first_round_values)
    assert get_model_detected_values(with_pii_spans(docs)) == {
        *first_round_values,
        "555 0199 22",
    }


def test_custom_seeds_bootstrap_new_patterns(spark, cluster_plans):
    badges = [f"B{number}" for number in range(500100, 500105)]
    docs = numbered(
        spark,
        [f"{make_prose(badge, 3)} staff badge {badge}" for badge in badges]
        + ["page B777777"],
    )
    seeds = make_df(
        spark, [(badge,) for badge in [*badges[:4], badges[0], None]], "value string"
    )
    assert get_model_detected_values(with_pii_spans(docs, seeds)) == set(badges)


def test_detects_and_redacts_pii_in_edge_case_rows(spark):
    text = "😀 to a@b.co, 1.2.3.4@c.org or +4222222222222!"
    long_texts = [
        "a" * 300_000 + " 7",
        "1" * 300_000,
        "1 " * 100_000,
        "x@y" + ".z" * 100_000,
        "a@b.cd " * 5000,
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (None, text),
        *enumerate(long_texts, 10),
    ]
    docs = with_extra_columns(make_df(spark, rows), "spans", "kind", "start")
    result = with_pii_spans(docs)
    assert set(result.columns) == set(docs.columns)

    result = result.withColumn("redacted", redacted_text()).collect()
    assert [row.redacted for row in result if row.text == text] == [
        "😀 to [EMAIL], [IP][EMAIL] or [PHONE]!"
    ] * 3
    assert {
        row.doc_id: (row.spans, row.redacted) for row in result if not row.text
    } == {1: ([], None), 2: ([], "")}
    span_counts = {
        row.doc_id: len(row.spans) for row in result if row.text in long_texts
    }
    assert span_counts == {10: 0, 11: 0, 12: 0, 13: 1, 14: 5000}


def test_report_hashes_and_counts_rule_based_spans(spark, sample_extract):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_input_rows(sample_extract, "documents")
    }
    rows = queries.personal_data_report(spark, sample_extract).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            sum(s[0] == kind for s in spans) for kind in REFERENCE_PATTERNS
        ]
