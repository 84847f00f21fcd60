import json
import random
import sys
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, make_df_with_extra_columns
from tests.support import assert_same_rows, values
from tickloom.llm import queries, tokens
from tickloom.llm.bpe import Vocabulary
from tickloom.llm.pretokenize import Pretokenizer

FRAGMENTS = [*"'''stmdlrevS  \n\t1.-=é²", " ", " ", "\x85", "\x1c", "\x00", "́"]
FRAGMENTS += ["\U0001f600", "漢", "<|endoftext|>", "<|endof", "text|>", "the", "ing"]
TEXT_STRATEGY = st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)


def expected_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=600, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, max_size=8))
def test_encoding_matches_reference_and_round_trips(vocabulary, tokenizer, texts):
    encoded = vocabulary.encode([text.encode() for text in texts])
    assert encoded.to_pylist() == [expected_ids(tokenizer, text) for text in texts]
    assert [data.decode() for data in vocabulary.decode(encoded).to_pylist()] == texts


@pytest.mark.parametrize("letters", ["a", "ab", "-=", "01", " ", "etaoinsh", "ÃÂ"])
def test_encodes_long_pretokens_that_require_backtracking(
    vocabulary, tokenizer, letters
):
    rng = random.Random(letters)
    texts = ["".join(rng.choices(letters, k=size)) for size in [*range(1, 140), 20_000]]
    encoded = vocabulary.encode([text.encode() for text in texts])
    assert encoded.to_pylist() == [expected_ids(tokenizer, text) for text in texts]


def test_pretokenizer_matches_reference_across_unicode(tokenizer):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), *range(0xE0000, 0xE0200)]
    text = "".join(map(chr, [*code_points, sys.maxunicode]))
    data = text.encode()
    boundaries = Pretokenizer().boundaries(data, np.array([0, len(data)]))
    expected = [
        text[start:end]
        for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert {data[start:end].decode() for start, end in pairwise(boundaries)} == set(
        expected
    )


def test_edge_case_rows_round_trip(spark, vocabulary, tokenizer):
    encoded_df = tokens.encode_documents(
        make_df_with_extra_columns(spark, EDGE_CASE_ROWS), vocabulary
    ).cache()
    expected = [
        (doc_id, expected_ids(tokenizer, text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(values(encoded_df, "doc_id", "ids"), expected)
    decoded = values(tokens.decode_documents(encoded_df, vocabulary), "doc_id", "text")
    assert_same_rows(decoded, [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS])


def test_decode_handles_null_invalid_and_truncated_ids(spark, vocabulary, tokenizer):
    truncated_ids = expected_ids(tokenizer, "a\U0001f600")[:-1]
    rows = [(1, None), (2, [64, None, -7, 99_999, 65]), (3, truncated_ids)]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded = values(tokens.decode_documents(encoded_df, vocabulary), "doc_id", "text")
    assert decoded == [(1, ""), (2, "ab"), (3, tokenizer.decode(truncated_ids))]


def test_rejects_unsupported_tokenizer(tokenizer, tmp_path):
    spec = json.loads(tokenizer.to_str()) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "lowered.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(tmp_path / "lowered.json")


def test_sample_corpus(spark, sample_dir, tokenizer):
    expected = []
    for doc_id, text in corpora.read_sample_rows(sample_dir):
        ids = np.array(expected_ids(tokenizer, text), "<u4")
        expected.append(
            (doc_id, len(ids), sha256(ids).hexdigest(), corpora.sha256_hex(text))
        )
    report_df = queries.bpe_round_trip(spark, sample_dir)
    assert values(report_df, *report_df.columns) == expected
