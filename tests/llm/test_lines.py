import random

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_df_with_extra_columns,
    make_documents_df,
)
from tests.support import assert_same_rows, values
from tickloom.llm import lines, queries


def expected_line_report(rows):
    def split_keyed_lines(text):
        return [
            (line, line.encode().strip().lower().decode())
            for line in (text or "").split("\n")
        ]

    first_row_by_key = {}
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        for _, key in split_keyed_lines(row[1]):
            first_row_by_key.setdefault(key, row)
    for row in rows:
        keyed_lines = split_keyed_lines(row[1])
        kept_lines = [
            line
            for line, key in keyed_lines
            if len(key) < 10 or first_row_by_key[key] == row
        ]
        yield row[0], len(keyed_lines), len(keyed_lines) - len(kept_lines), "\n".join(
            kept_lines
        )


def make_rows_with_shared_lines():
    rng = random.Random(3)
    pool = [
        "",
        "nine char",
        "ten chars.",
        " \tTEN chars.\r",
        "ten  chars.",
        "ééééééééé",
    ]
    pool += ["École normale", "école normale", "éCOLE NORMALE", " ten chars."]
    pool += [f"shared line {n}" for n in range(300)]
    return [
        *EDGE_CASE_ROWS,
        *[(n, "\n".join(rng.choices(pool, k=5 * n))) for n in range(40)],
    ]


def test_matches_brute_force_on_edge_case_rows(spark):
    report_df = lines.line_report(
        make_df_with_extra_columns(spark, make_rows_with_shared_lines())
    )
    corpora.assert_no_python_udfs(report_df)
    assert "rangepartitioning" in corpora.get_executed_plan(report_df)
    actual = values(report_df, "doc_id", "n_lines", "n_dropped", "kept_text")
    assert_same_rows(actual, list(expected_line_report(make_rows_with_shared_lines())))


def test_drop_duplicate_lines_preserves_rows_and_columns(spark):
    rows = make_rows_with_shared_lines()
    documents_df = make_df_with_extra_columns(spark, rows)
    deduplicated_df = lines.drop_duplicate_lines(documents_df)
    expected = [
        (i, text and kept_text)
        for (i, text), (*_, kept_text) in zip(rows, expected_line_report(rows))
    ]
    assert_same_rows(values(deduplicated_df, "doc_id", "text"), expected)
    corpora.assert_extra_columns_unchanged(deduplicated_df, documents_df)


def test_bitmaps_store_only_64_bit_words_with_dropped_lines(spark):
    text = "\n".join(f"line number {n}" for n in range(1000))
    rows = [(1, "line number 63\nline number 640"), (2, text)]
    (bitmap,) = lines.build_keep_bitmaps(make_documents_df(spark, rows)).collect()
    assert (bitmap.n_dropped, bitmap.keep) == (2, {0: 2**63 - 1, 10: ~1})


def test_frequent_line_is_kept_only_in_first_document(spark):
    rows = [
        (n, f"all rights reserved\nown {n:09}\nAll rights reserved")
        for n in range(5, 4000)
    ]
    report_df = lines.line_report(make_documents_df(spark, rows))
    assert values(report_df, "doc_id", "n_dropped") == [
        (n, 2 * (n > 5)) for n, _ in rows
    ]


def test_sample_corpus(spark, sample_dir):
    expected = expected_line_report(corpora.read_sample_rows(sample_dir))
    report_df = queries.line_dedup(spark, sample_dir)
    assert values(report_df, *report_df.columns) == [
        (*row, corpora.sha256_hex(text)) for *row, text in expected
    ]
