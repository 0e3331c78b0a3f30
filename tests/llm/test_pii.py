"""Test PII detection: regex matching, validation and context-based scoring.

All addresses and numbers here are synthetic or are published test numbers.
"""

import hashlib
import random
import re

from tests.comparing import assert_same_rows, read_table_rows
from tests.llm.corpus import collect_by_doc_id, create_docs_df
from tillbook.llm import pii, queries

CARD = "4111 1111 1111 1111"
FUZZ_FRAGMENTS = [
    *"@@..._+-( )a7é😀\n",
    "b.org",
    "1.2.",
    "255",
    "256",
    "007",
    CARD,
    "+49 30 ",
    "5550100",
]


def reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits):
        values = [
            d if n % 2 == 0 else 2 * d - 9 * (d > 4)
            for n, d in enumerate(reversed(digits))
        ]
        return sum(values) % 10 == 0

    recognizers = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in recognizers.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_spans(spark, texts):
    results = collect_by_doc_id(pii.detect_pii(create_docs_df(spark, enumerate(texts))))
    return [
        [
            (span.kind, text[span.start : span.end], span.score)
            for span in results[n].spans
        ]
        for n, text in enumerate(texts)
    ]


def test_base_spans_match_reference_on_fuzzed_text(spark):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(FUZZ_FRAGMENTS, k=60))) for n in range(3000)]
    rows += [
        (-1, None),
        (-2, ""),
        (None, "a@b.c_d@e.f"),
        (-3, f"order {CARD}"),
        rows[0],
    ]
    actual = pii.detect_pii(create_docs_df(spark, rows), pii.BASE_RECOGNIZERS).collect()
    expected = [(doc_id, reference_spans(text)) for doc_id, text in rows]
    assert len({span[0] for _, spans in expected for span in spans}) == 4
    assert_same_rows(
        [(row.doc_id, [span[:3] for span in row.spans]) for row in actual], expected
    )


def test_checksums_accept_or_reject_candidates(spark):
    iban = "GB82 WEST 1234 5698 7654 32"
    texts = [CARD, CARD[:-1] + "2", f"{iban} FOR RENT", iban.replace("82", "83")]
    assert detect_spans(spark, texts) == [
        [("card", CARD, 0.8)],
        [],
        [("iban", iban, 0.9)],
        [],
    ]


def test_context_words_adjust_score(spark):
    distant_context = "host" + " " * 60
    texts = [
        "Host 1.2.3.4",
        f"{distant_context}1.2.3.4",
        "version 1.2.3.4",
        "SSN: 078-05-1120",
        "078-05-1120",
    ]
    scores = [[span[2] for span in spans] for spans in detect_spans(spark, texts)]
    assert scores == [[1.0], [0.7], [0.5], [0.6], []]


def test_long_runs_avoid_quadratic_backtracking(spark):
    runs = [
        "a" * 10**6,
        "7" * 10**6,
        "1 " * 10**5,
        "0" * 10**4 + "999.1.1.1",
        "x@" + "y" * 10**6,
    ]
    actual = detect_spans(spark, [f"{run}; me@example.org; 10.0.0.1" for run in runs])
    assert all(
        [span[1] for span in spans] == ["me@example.org", "10.0.0.1"]
        for spans in actual
    )


def test_redaction_changes_only_spans_and_length(spark):
    rows = [
        (1, f"é me@example.org, {CARD}.", 0),
        (2, "+1 10.20.30.40!", 0),
        (3, "clean", 99),
    ]
    rows += [(None, None, None), (5, "", 0), (5, "", 0)]
    docs_df = create_docs_df(spark, rows, "doc_id long, text string, n_chars long")
    redacted_df = pii.redact_pii(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [(1, "é [EMAIL], [CARD].", 18), (2, "[PHONE]!", 8), *rows[2:]]
    assert_same_rows(redacted_df.select("doc_id", "text", "n_chars"), expected)


def test_empty_input_returns_no_rows(spark):
    docs_df = create_docs_df(spark, [])
    assert pii.detect_pii(docs_df).collect() == pii.redact_pii(docs_df).collect() == []


def test_query_counts_and_hashes_base_spans(spark, medium_dir):
    expected = []
    for doc in read_table_rows(medium_dir, "documents"):
        spans = reference_spans(doc["text"])
        counts = [
            sum(span[0] == r.kind for span in spans) for r in pii.BASE_RECOGNIZERS
        ]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc["doc_id"], *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    assert_same_rows(queries.personal_data(spark, medium_dir).drop("spans"), expected)
