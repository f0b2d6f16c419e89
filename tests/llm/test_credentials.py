"""Tests for credential scanning. All keys, passwords and hosts here are fake."""

import random
import re

from demandloom.llm.credentials import STRONG_KINDS, find_credentials
from tests.llm.texts import documents, sort_rows, generate_text

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "mAdeUp/Zq7Xw9Lk3Vb5Nr1Ty8Hs2Gd4Jf6Pc0Wmz"


def find_high_confidence_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (m.start(), 0, m.end())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    matches += [
        (m.start(), 1, m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    matches += [
        (m.start(), 2, m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 32
    ]
    return [
        (STRONG_KINDS[kind_index], start, end)
        for start, kind_index, end in sorted(matches)
    ]


def test_low_confidence_spans_require_nearby_complementary_span(spark):
    cases = {
        "user: alice": [],
        "pwd=tiny and user-friendly": [],
        f"see https://example.com/{FAKE_SECRET_KEY}": [],
        "user: alice\npwd=tiny": [("login", "user: alice"), ("password", "pwd=tiny")],
        "user: alice\n\npwd=tiny": [],
        "user: alice\n[other]\npwd=tiny": [],
        f"user: alice{' ' * 200}pwd=tiny": [
            ("login", "user: alice"),
            ("password", "pwd=tiny"),
        ],
        f"user: alice{' ' * 201}pwd=tiny": [],
        f"😀 {FAKE_SECRET_KEY} {FAKE_ACCESS_KEY}": [
            ("opaque", FAKE_SECRET_KEY),
            ("access", FAKE_ACCESS_KEY),
        ],
        "db://bob:s3cr@example.com:54/x": [
            ("login", "bob"),
            ("password", "s3cr"),
            ("endpoint", "example.com:54"),
        ],
        "host=example.org token=abcdefgh": [
            ("endpoint", "example.org"),
            ("assign", "token=abcdefgh"),
        ],
        "write to a1@mail2.example.com token=abcdefgh": [("assign", "token=abcdefgh")],
    }
    texts = list(cases)
    spans_by_doc = dict(find_credentials(documents(spark, enumerate(texts))).collect())
    assert {
        text: [(s.kind, text[s.start : s.end]) for s in spans_by_doc[n]]
        for n, text in enumerate(texts)
    } == cases
    assert [span.linked_to for span in spans_by_doc[9]] == [
        ["password"],
        ["endpoint", "login"],
        ["password"],
    ]


def test_high_confidence_spans_match_reference_regexes_on_random_and_edge_case_rows(
    spark,
):
    rng = random.Random(1)
    fragments = [
        "PassWord",
        "api_key",
        "toKen",
        "to\u212aen",
        "=",
        ":",
        " ",
        '"',
        "é😀",
        "\n",
    ]
    fragments += ["AKIA", "0123456789ab", "ABCDEF12"]
    rows = [(n, "".join(rng.choices(fragments, k=60))) for n in range(200)]
    rows += [
        rows[0],
        (0, FAKE_ACCESS_KEY),
        (None, "f" * 32),
        (200, None),
        (201, ""),
        (202, "f" * 31 + " " + FAKE_ACCESS_KEY[:15]),
    ]
    rows += [
        (203, generate_text(1, 100_000) + " secret: " + "0" * 40),
        (204, f"user=al {FAKE_ACCESS_KEY} pwd=tiny " * 5000),
    ]
    result = find_credentials(documents(spark, rows)).collect()
    high_confidence_spans = [
        (row.doc_id, [(s.kind, s.start, s.end) for s in row.spans if not s.linked_to])
        for row in result
    ]
    assert sort_rows(high_confidence_spans) == sort_rows(
        (doc_id, find_high_confidence_spans(text or "")) for doc_id, text in rows
    )
    assert [len(row.spans) for row in result if row.doc_id == 204] == [15_000]


def test_empty_input_returns_no_rows(spark):
    assert find_credentials(documents(spark, [])).collect() == []
