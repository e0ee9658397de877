"""All addresses and numbers here are made up for the tests."""

import hashlib
import re

from parcelworks.llm import jobs, pii
from tests.llm.support import EDGE_CASE_TEXTS, documents


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    digits = extract_digits(text)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * n, 10)) for n in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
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


def evaluate_column(spark, texts, column) -> list:
    docs = documents(spark, enumerate(texts), clashing=True)
    return [row[1] for row in sorted(docs.select("doc_id", column).collect())]


def test_base_spans_match_reference_regexes_on_fuzzed_text(spark, rng):
    fragments = [
        "a@b.co",
        "4111111111111111",
        "4111 1111-1111 1111",
        "10.0.0.255",
        "+1 (555) 010-2030",
        "256",
        "000",
        "7",
    ]
    fragments += [*"..  --+@_(é🙂\n", "x", "99999999999"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(4000)),
    ]
    actual = evaluate_column(spark, texts, pii.find_pii_spans())
    assert [
        [span[:3] for span in spans if span.kind in REFERENCE_RULES] for spans in actual
    ] == [*map(plain_spans, texts)]


def test_sample_corpus_matches_reference_without_python_udfs(spark, corpus_dir, corpus):
    report = jobs.personal_data(spark, corpus_dir)
    for row in report.collect():
        spans = plain_spans(corpus[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert not re.search(
        "Python|Arrow|Pandas", report._jdf.queryExecution().executedPlan().toString()
    )


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "4111111111111111": [("card", 0.7)],
        "4111111111111112": [],
        "Paid by CARD 4111111111111111": [("card", 1.0)],
        "4111111111111111 is the order": [("card", 0.5)],
        f"card {'.' * 40} 4111111111111111 discard": [("card", 0.7)],
        "IBAN GB82 WEST 1234 5698 7654 32.": [("iban", 0.95)],
        "GB82WEST12345698765432": [("iban", 0.65)],
        "IBAN GB83 WEST 1234 5698 7654 32.": [],
        "SSN: 123-45-6789": [("ssn", 0.6)],
        "SSN: 666-45-6789": [],
        "part 123-45-6789": [],
        "call (555) 010-2030": [("local_phone", 0.6)],
        "lot 555-010-2030": [],
    }
    actual = evaluate_column(spark, cases, pii.find_pii_spans())
    assert [[(span.kind, span.score) for span in spans] for spans in actual] == list(
        cases.values()
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        "﻿🙂 a@b.co﻿ é 10.0.0.1": "﻿🙂 [EMAIL]﻿ é [IP]",
        "to x4111111111111111y@10.0.0.1.net!": "to [EMAIL]!",
        "a@b.co+1 555 010 2030\0": "[EMAIL][PHONE]\0",
    }
    assert evaluate_column(
        spark, cases, pii.redact("text", pii.find_pii_spans())
    ) == list(cases.values())


def test_redaction_handles_long_repetitive_texts_and_many_matches(spark):
    runs = ["1" * 10**6, "a" * 10**6, "1 " * 10**5, "+1" + "(" * 10**6, "AB12" * 10**5]
    texts = [*runs, "a@b" + ".c" * 10**5, "é a@b.co " * 50_000]
    assert evaluate_column(spark, texts, pii.redact("text", pii.find_pii_spans())) == [
        *runs,
        "[EMAIL]",
        "é [EMAIL] " * 50_000,
    ]


def test_duplicate_rows_and_empty_table(spark):
    rows = (
        documents(spark, [(None, "a@b.co")] * 2).select(pii.find_pii_spans()).collect()
    )
    assert [[*map(tuple, spans)] for (spans,) in rows] == [[("email", 0, 6, 0.8)]] * 2
    assert evaluate_column(spark, [], pii.find_pii_spans()) == []
