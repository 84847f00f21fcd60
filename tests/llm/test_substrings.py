import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_df_with_extra_columns,
    make_documents_df,
    generate_prose,
    words,
)
from tests.support import assert_same_rows, values
from tickloom.llm import queries, recompression, substrings


def expected_substring_report(rows, window):
    def get_ngrams(tokens):
        return [
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        ]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(words(text))
    )
    for doc_id, text in rows:
        tokens = words(text)
        repeat_starts = [
            start
            for start, ngram in enumerate(get_ngrams(tokens))
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(window)
        }
        kept_text = " ".join(
            word
            for position, word in enumerate(tokens)
            if position not in removed_positions
        )
        yield doc_id, len(tokens), len(removed_positions), kept_text


def generate_overlapping_texts(seed, num_documents=80):
    """Generate (doc_id, text) rows mixing shared passages, runs, short cycles and random words."""
    rng = random.Random(seed)
    shared_words = words(generate_prose(seed, 900))

    def generate_segment():
        size = rng.randint(1, 80)
        start = rng.randrange(len(shared_words))
        cycle = rng.choices("abc", k=rng.randint(1, 7))
        random_words = words(generate_prose(rng.random(), size))
        return rng.choice(
            [shared_words[start : start + size], (cycle * size)[:size], random_words]
        )

    return [
        (n, " ".join(w for _ in range(n % 6) for w in generate_segment()))
        for n in range(num_documents)
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), min_size=1), st.integers(1, 6)),
        min_size=1,
    ),
    st.integers(1, 40),
    st.integers(0, 6),
    st.integers(0, 99),
)
def test_identical_windows_select_same_anchor(cycles, window, rounds, seed):
    passage = [token for cycle, repeats in cycles for token in cycle * repeats]
    tokens = [*passage, 0, *passage, 1, 2, *passage[1:], *passage[:-1]]
    hashes = np.random.default_rng(seed).integers(0, 2**64, 4, np.uint64)[tokens]
    symbols = recompression.recompress(hashes, rounds)
    starts = np.arange(len(tokens) - window + 1)
    anchor_indices = recompression.find_anchors(symbols, starts, window)
    anchor_by_window = {}
    for start, index, anchor_hash in zip(
        starts,
        anchor_indices,
        recompression.hash_anchors(hashes, symbols, anchor_indices),
    ):
        anchor = (
            (symbols.name[index], anchor_hash, symbols.first[index] - start)
            if index >= 0
            else None
        )
        assert (
            anchor_by_window.setdefault(tuple(tokens[start : start + window]), anchor)
            == anchor
        )


def test_anchors_are_sparse():
    hashes = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    symbols = recompression.recompress(hashes, substrings.RECOMPRESSION_ROUNDS)
    anchor_indices = recompression.find_anchors(
        symbols, np.arange(len(hashes) - 34), 35
    )
    assert anchor_indices.min() >= 0 and len(set(anchor_indices)) < len(hashes) / 12


@pytest.mark.parametrize(("window", "rounds"), [(35, 4), (12, 2), (1, 4)])
def test_matches_brute_force_on_edge_case_rows(spark, window, rounds):
    rows = [*EDGE_CASE_ROWS, *generate_overlapping_texts(window), (110, "la " * 20_000)]
    report_df = substrings.substring_report(
        make_df_with_extra_columns(spark, rows), window, rounds
    )
    assert_same_rows(
        values(report_df, *report_df.columns),
        list(expected_substring_report(rows, window)),
    )


def test_removes_repeated_passages_of_at_least_35_words(spark):
    rows = [
        (2 * size + copy, f"before{copy} {generate_prose(size, size)} after{copy}")
        for size in (34, 35)
        for copy in (0, 1)
    ]
    documents_df = make_df_with_extra_columns(spark, [*rows, (1, None)])
    deduplicated_df = substrings.drop_repeated_substrings(documents_df).cache()
    expected = [(1, None), *rows[:2], (70, "before0 after0"), (71, "before1 after1")]
    assert values(deduplicated_df, "doc_id", "text") == expected
    corpora.assert_extra_columns_unchanged(deduplicated_df, documents_df)


def test_removes_passage_shared_by_all_documents(spark):
    rows = [(n, f"own{n} {generate_prose('everywhere', 40)}") for n in range(2000)]
    report_df = substrings.substring_report(make_documents_df(spark, rows))
    assert values(report_df, "doc_id", "kept_text") == [
        (n, f"own{n}") for n in range(2000)
    ]


def test_sample_corpus(spark, sample_dir):
    expected = expected_substring_report(corpora.read_sample_rows(sample_dir), 35)
    report_df = queries.substring_dedup(spark, sample_dir)
    assert values(report_df, *report_df.columns) == [
        (*row, corpora.sha256_hex(text)) for *row, text in expected
    ]
