"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import random
import re

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_df_with_extra_columns,
    make_documents_df,
    generate_prose,
)
from tests.support import assert_same_rows, values
from tickloom.llm import credentials, queries

KEY_ID = "AKIA" + "MADEUP0123456789"
FAKE_SECRET = "madeUp0/NotARealSecret+123456789abcXYZ"
HEX_TOKEN = "0123456789abcdef" * 2
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
STRONG_PATTERNS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]


def expected_strong_spans(text):
    return sorted(
        (match.start(), match.end(), kind)
        for kind, pattern, group, min_length in STRONG_PATTERNS
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )


def scan_finding_kinds(spark, texts, **options):
    scanned_df = credentials.scan_secrets(
        make_documents_df(spark, list(enumerate(texts))), **options
    )
    return [
        [f["kind"] for f in findings]
        for _, findings in values(scanned_df, "doc_id", "findings")
    ]


def test_strong_spans_on_edge_case_rows(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_key",
        "paſſword",
        "=",
        ": ",
        '"',
        "abc",
        "\U0001f600",
        "é",
        "\n\n",
        " ",
    ]
    fragments += [KEY_ID, KEY_ID[:-1], HEX_TOKEN, HEX_TOKEN[:23]]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(150)]
    texts += ["token:token:abcdefgh", f"{HEX_TOKEN} é " * 5000]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts, 200),
        (7, HEX_TOKEN),
        (7, HEX_TOKEN),
        (7, f" {HEX_TOKEN}"),
        (None, KEY_ID),
    ]
    scanned_rows = values(
        credentials.scan_secrets(make_df_with_extra_columns(spark, rows)),
        "doc_id",
        "findings",
    )
    assert_same_rows(
        [
            (
                doc_id,
                [(f["start"], f["end"], f["kind"]) for f in findings if not f["weak"]],
            )
            for doc_id, findings in scanned_rows
        ],
        [(doc_id, expected_strong_spans(text)) for doc_id, text in rows],
    )


def test_weak_matches_require_complementary_match_in_scope(spark):
    expected = {
        f"see {FAKE_SECRET} here": [],
        f"{FAKE_SECRET} {FAKE_SECRET}": [],
        "user=anna host=db.example": [],
        f"{KEY_ID} host=db.example": ["access"],
        f"{KEY_ID}\n{FAKE_SECRET}": ["access", "opaque"],
        f"{KEY_ID}\n \n{FAKE_SECRET}": ["access"],
        f"{KEY_ID}\n[other]\n{FAKE_SECRET}": ["access"],
        f"{KEY_ID} {generate_prose('far', 60)} {FAKE_SECRET}": ["access"],
        "host: db.example\nuser: anna\npwd: hunter!2": ["host", "user", "passcode"],
        "postgres://anna:hunter2@db.example/shop": ["service", "login"],
        f"https://news.example/{FAKE_SECRET} and {FAKE_SECRET}": [],
    }
    assert scan_finding_kinds(spark, expected) == list(expected.values())


def test_max_distance_is_exact_across_bucket_boundaries(spark):
    cases = [
        (offset, gap, direction)
        for offset in range(12)
        for gap in (9, 10, 11)
        for direction in (1, -1)
    ]
    texts = [
        " " * offset + (" " * gap).join([KEY_ID, FAKE_SECRET][::direction])
        for offset, gap, direction in cases
    ]
    kinds_per_text = scan_finding_kinds(spark, texts, reach=10)
    assert ["opaque" in kinds for kinds in kinds_per_text] == [
        gap <= 10 for _, gap, _ in cases
    ]


def test_redacts_only_secret_values(spark):
    expected = {
        f'é\U0001f600 token = "{HEX_TOKEN}" ü': 'é\U0001f600 token = "[REDACTED]" ü',
        f"{KEY_ID} {FAKE_SECRET}": "[REDACTED] [REDACTED]",
        f"{HEX_TOKEN}{KEY_ID}.": "[REDACTED].",
        f"secret=xx{HEX_TOKEN}yy{HEX_TOKEN}zz end": "secret=[REDACTED] end",
        "host=db.example pwd=hunter!2": "host=db.example pwd=[REDACTED]",
        f"token=abc {FAKE_SECRET}": f"token=abc {FAKE_SECRET}",
    }
    rows = [
        *EDGE_CASE_ROWS,
        *[(doc_id, text) for text in expected for doc_id in (1, 1, None)],
    ]
    documents_df = make_df_with_extra_columns(spark, rows)
    redacted_df = credentials.redact_secrets(documents_df)
    corpora.assert_no_python_udfs(redacted_df)
    corpora.assert_extra_columns_unchanged(redacted_df, documents_df)
    assert_same_rows(
        values(redacted_df, "doc_id", "text"),
        [(i, expected.get(t, t)) for i, t in rows],
    )


def test_redacts_all_secrets_in_long_text(spark):
    documents_df = make_documents_df(
        spark, [(1, f"é {HEX_TOKEN} and so on\n" * 50_000)]
    )
    redacted_df = credentials.redact_secrets(documents_df).selectExpr(
        "sha2(text, 256) AS digest"
    )
    assert values(redacted_df, "digest") == [
        corpora.sha256_hex("é [REDACTED] and so on\n" * 50_000)
    ]


def test_secret_scan_matches_reference_on_sample_corpus(spark, sample_dir):
    columns = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    expected = []
    for doc_id, text in corpora.read_sample_rows(sample_dir):
        spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in expected_strong_spans(text)
        )
        counts = [spans.count(kind) for kind, *_ in STRONG_PATTERNS]
        expected.append((doc_id, *counts, corpora.sha256_hex(spans), spans))
    assert values(queries.secret_scan(spark, sample_dir), *columns) == expected
