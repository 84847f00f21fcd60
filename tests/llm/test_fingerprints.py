from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_df_with_extra_columns,
    make_documents_df,
    generate_prose,
    words,
)
from tests.support import assert_same_rows, values
from tickloom.llm.fingerprints import BottomK, fingerprint_documents, merge_sketches


def get_shingles(text):
    tokens = words((text or "").lower())
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {()}


def compare_sketches(spark, pairs, method):
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    texts_df = spark.createDataFrame(indexed_pairs, "n int, a string, b string")
    sketches_df = texts_df.withColumns(
        {side: method.sketch(F.col(side)) for side in "ab"}
    )
    a, b = F.col("a"), F.col("b")
    similarity_df = sketches_df.select(
        "n", method.resemblance(a, b), method.containment(a, b)
    )
    return [tuple(row[1:]) for row in sorted(similarity_df.collect())]


def test_sketch_contains_smallest_shingle_hashes(spark):
    text = generate_prose("several parts", 5000)
    shingles_df = spark.createDataFrame(sorted(get_shingles(text)))
    hashes = values(
        shingles_df.select(F.xxhash64(*shingles_df.columns).alias("hash")), "hash"
    )
    assert values(
        fingerprint_documents(make_documents_df(spark, [(1, text)])), "sketch"
    ) == [hashes[:128]]


def test_fingerprints_edge_case_rows(spark):
    sketches_df = fingerprint_documents(
        make_df_with_extra_columns(spark, EDGE_CASE_ROWS)
    )
    corpora.assert_no_python_udfs(sketches_df)
    results = values(sketches_df, "doc_id", "distinct_shingles", "sketch")
    expected = [
        (doc_id, min(len(get_shingles(text)), 128)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows([(doc_id, len(sketch)) for doc_id, _, sketch in results], expected)
    for doc_id, estimate, sketch in results:
        assert estimate == (
            pytest.approx(60_000, rel=0.25) if doc_id == 108 else len(sketch)
        )


def test_similarity_is_exact_for_short_texts(spark):
    expected = {
        ("a b c d e f g", "A  b\nc d e f g"): (1, 1),
        ("a b c d e f", "a b c d e f g h"): (0.5, 1),
        ("a b c d e f g h", "a b c d e f"): (0.5, 0.5),
        ("a b", "a c"): (0, 0),
        (None, " "): (1, 1),
        ("a", ""): (0, 0),
    }
    assert compare_sketches(spark, expected, BottomK()) == list(expected.values())


def test_similarity_is_within_tolerance_for_long_texts(spark):
    tokens = words(generate_prose("source", 6000))
    pairs = [
        (" ".join(tokens[:2000]), " ".join(tokens[n : n + 3000]))
        for n in range(0, 2400, 400)
    ]
    for (a, b), estimates in zip(pairs, compare_sketches(spark, pairs, BottomK(k=256))):
        a, b = get_shingles(a), get_shingles(b)
        assert estimates == pytest.approx(
            (len(a & b) / len(a | b), len(a & b) / len(a)), abs=0.1
        )


def test_merged_chunk_sketches_match_full_document_sketch(spark):
    tokens = words(generate_prose("whole", 3000))
    chunks = [
        (1, " ".join(tokens[start : start + 504])) for start in range(0, 3000, 500)
    ]
    other_rows = [(2, None), (None, "few words")]
    merged_df = merge_sketches(
        fingerprint_documents(make_documents_df(spark, 2 * chunks + other_rows)),
        ["doc_id"],
    )
    expected_df = fingerprint_documents(
        make_documents_df(spark, [(1, " ".join(tokens)), *other_rows])
    )
    assert values(merged_df, "doc_id", "sketch") == values(
        expected_df, "doc_id", "sketch"
    )


def test_merge_is_exact_for_hot_key_with_duplicates(spark):
    duplicates = [(1, generate_prose("copied", 300))] * 400
    rows = [
        *duplicates,
        *[(n % 3, generate_prose(n, 20)) for n in range(200)],
        (1, None),
    ]
    sketches_df = fingerprint_documents(make_documents_df(spark, rows, partitions=7))
    hashes = defaultdict(set)
    for doc_id, sketch in values(sketches_df, "doc_id", "sketch"):
        hashes[doc_id].update(sketch)
    merged_df = merge_sketches(
        sketches_df.withColumnRenamed("doc_id", "lane"), ["lane"]
    )
    assert values(merged_df, "lane", "sketch") == [
        (n, sorted(hashes[n])[:128]) for n in range(3)
    ]
