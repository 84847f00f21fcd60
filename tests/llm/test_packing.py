import math
from collections import defaultdict
from itertools import accumulate, pairwise
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, make_df_with_extra_columns
from tests.support import assert_same_rows, collect_rows, values
from tickloom.llm import packing, queries
from tickloom.llm.packing import BestFit

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def expected_pieces(tokenizer, rows):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = sorted({0, *range(len(ids), 0, -1024)})
        for piece_index, (start, end) in enumerate(pairwise(boundaries)):
            yield doc_id, piece_index, start, end - start, crc32(ids[start:end])


def validate_sequences(placements, limits):
    """Assert that each sequence is contiguous and within all limits, and return its piece lengths."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in sequences.values():
        assert sum(lengths) <= limits.tokens and len(lengths) <= limits.documents
        assert sum(length**2 for length in lengths) <= (limits.attention or math.inf)
    return list(sequences.values())


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.integers(1, 20)),
    st.builds(
        BestFit,
        tokens=st.integers(20, 60),
        documents=st.integers(1, 8),
        attention=st.integers(400, 1000),
        misfit=st.sampled_from([packing.residual_norm, packing.dot_product]),
    ),
)
def test_packing_respects_all_capacity_limits(lengths, limits):
    lengths = np.array(sorted(lengths, reverse=True), np.int64)
    validate_sequences(zip(*limits.place(lengths), lengths), limits)


def test_weights_determine_choice_among_feasible_sequences():
    lengths = np.array([9, 4, 4, 1])
    by_tokens = BestFit(tokens=10, documents=3)
    by_documents = BestFit(tokens=10, documents=3, weights=(0, 1, 0))
    assert by_tokens.place(lengths)[0].tolist() == [0, 1, 1, 0]
    assert by_documents.place(lengths)[0].tolist() == [0, 1, 1, 1]


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="capacity"):
        BestFit(attention=100).place(np.array([11]))


def test_packs_edge_case_rows_without_losing_tokens(spark, vocabulary, tokenizer):
    rows = [
        *EDGE_CASE_ROWS,
        *[(size, " a" * size) for size in (1022, 1023, 1024, 2047, 2048)],
    ]
    pieces_df = packing.split_into_pieces(
        make_df_with_extra_columns(spark, rows), vocabulary, 2, with_ids=True
    ).cache()
    packed_df = packing.pack_pieces(pieces_df, shard_pieces=50)
    assert_same_rows(
        values(packed_df, *PIECE_COLUMNS), list(expected_pieces(tokenizer, rows))
    )
    validate_sequences(values(packed_df, "sequence_id", "offset", "length"), BestFit())

    unpacked = [
        (doc_id, sequence["ids"][start:end])
        for sequence in collect_rows(packing.assemble_sequences(packed_df))
        for doc_id, (start, end) in zip(
            sequence["doc_ids"], pairwise(accumulate(sequence["lengths"], initial=0))
        )
    ]
    original_pieces = map(tuple, pieces_df.select("doc_id", "ids").collect())
    assert sorted(unpacked, key=str) == sorted(original_pieces, key=str)
    repacked_df = packing.pack_pieces(pieces_df.repartition(7), shard_pieces=50)
    assert values(repacked_df, *PIECE_COLUMNS, "sequence_id") == values(
        packed_df, *PIECE_COLUMNS, "sequence_id"
    )


def test_sample_corpus(spark, sample_dir, tokenizer):
    packed_df = queries.best_fit_packing(spark, sample_dir)
    expected = expected_pieces(tokenizer, corpora.read_sample_rows(sample_dir))
    assert values(packed_df, *PIECE_COLUMNS) == list(expected)
    sequences = validate_sequences(
        values(packed_df, "sequence_id", "offset", "length"), BestFit()
    )
    assert len(sequences) <= 1.01 * math.ceil(sum(map(sum, sequences)) / 1024)
