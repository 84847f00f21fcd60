from collections import Counter

import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_df_with_extra_columns,
    make_documents_df,
    generate_prose,
    words,
)
from tests.support import assert_same_rows, values
from tickloom.llm import quality, queries

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
CLEAN_TEXT = generate_prose("clean", 120)


def expected_counts(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, gram in enumerate(trigrams)
        if trigram_counts[gram] > 1
        for i in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_counts_on_edge_case_rows(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\nx\n x\n\n\n \n \nx",
        "<#>",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    report_df = quality.quality_report(make_df_with_extra_columns(spark, rows))
    assert_same_rows(
        values(report_df, *COUNT_COLUMNS), [expected_counts(*row) for row in rows]
    )


def test_each_rule_flags_violating_text(spark):
    # Each text is deliberately corrupted to violate the named rule.
    bad_text_by_rule = {
        "length": generate_prose("short", 49),
        "word_length": CLEAN_TEXT.replace("a", "a" * 30),
        "symbols": CLEAN_TEXT.replace(" ", " | "),
        "capitals": CLEAN_TEXT.upper(),
        "digits": CLEAN_TEXT.replace("a", "0123456789"),
        "stop_words": CLEAN_TEXT.replace(" ", "x "),
        "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
        "repeated_lines": CLEAN_TEXT + "\nmenu" * 12,
        "bullet_lines": "- " + CLEAN_TEXT.replace("\n", "\n  • "),
        "ellipsis_lines": CLEAN_TEXT.replace("\n", "... \n"),
    }
    rows = list(
        enumerate(
            [*bad_text_by_rule.values(), CLEAN_TEXT, generate_prose("just enough", 50)]
        )
    )
    *flagged_rows, clean_row, min_length_row = values(
        quality.quality_report(make_documents_df(spark, rows)),
        "doc_id",
        "broken_rules",
        "kept",
    )
    for rule, (_, broken_rules, kept) in zip(
        bad_text_by_rule, flagged_rows, strict=True
    ):
        assert rule in broken_rules and not kept
    assert clean_row[1:] == min_length_row[1:] == ([], True)


@pytest.mark.parametrize(
    ("rules", "kept"),
    [([], [1, 2, 3]), ([quality.QualityRule("brief", "n_words", maximum=1)], [1, 3])],
)
def test_rules_are_configurable(spark, rules, kept):
    documents_df = make_documents_df(spark, [(1, "one"), (2, "one two"), (3, None)])
    assert values(quality.drop_low_quality(documents_df, rules), "doc_id") == kept


def test_filter_leaves_passing_rows_unchanged(spark):
    documents_df = make_df_with_extra_columns(spark, EDGE_CASE_ROWS)
    filtered_df = quality.drop_low_quality(documents_df)
    assert values(filtered_df, "doc_id") == [None, None, -5, 106, 106, 107, 107, 108]
    corpora.assert_extra_columns_unchanged(filtered_df, documents_df)


def test_sample_corpus(spark, sample_dir):
    report_df = queries.quality_rules(spark, sample_dir)
    corpora.assert_no_python_udfs(report_df)
    results = values(report_df, *COUNT_COLUMNS, "base_failed", "kept")
    assert [row[:-2] for row in results] == [
        expected_counts(*r) for r in corpora.read_sample_rows(sample_dir)
    ]
    labels = dict(corpora.read_sample_rows(sample_dir, "labels", ["doc_id", "quality"]))
    for doc_id, n_words, *_, n_repeat_words, base_failed, kept in results:
        assert base_failed == (n_words < 50 or 2 * n_repeat_words > n_words)
        assert kept == (not base_failed and bool(labels.get(doc_id, kept)))
