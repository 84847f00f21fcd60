import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_ROWS, make_df_with_extra_columns, generate_prose
from tests.support import assert_same_rows, values
from tickloom.llm import queries, simhash, trie_join


def expected_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(s), 42) for s in shingles if s], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def expected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_edges(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    ]


def expected_groups(rows):
    doc_fingerprints = [(doc_id, expected_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = expected_components(fingerprints, brute_force_edges(fingerprints, 2))
    for doc_id, fp in doc_fingerprints:
        member_ids = [
            i
            for i, other_fp in doc_fingerprints
            if other_fp in components[fp] and i is not None
        ]
        yield doc_id, fp, min(member_ids, default=None)


@pytest.mark.parametrize(
    ("distance", "task_rows"), [(0, 9999), (2, 9999), (5, 9999), (2, 150)]
)
def test_trie_join_components_match_brute_force(spark, distance, task_rows):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(200))]
    # These share their high bits, so some trie node pairs exceed the per-task row limit.
    fingerprints += [rng.getrandbits(55) for _ in range(200)]
    for _ in range(700):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = set(fingerprints)
    signed_rows = [((fp + 2**63) % 2**64 - 2**63,) for fp in fingerprints]
    edges_df = trie_join.find_spanning_edges(
        spark.createDataFrame(signed_rows, "fingerprint long"), distance, task_rows
    )
    edges = [(a % 2**64, b % 2**64) for a, b in edges_df.collect()]
    assert expected_components(fingerprints, edges) == expected_components(
        fingerprints, brute_force_edges(fingerprints, distance)
    )


def test_dense_cluster_does_not_emit_all_pairs(spark):
    hypercube_df = spark.range(1024).toDF("fingerprint")
    edges = trie_join.find_spanning_edges(hypercube_df, 2).collect()
    assert (
        len(edges) <= 2 * 1024
        and len(expected_components(range(1024), edges)[0]) == 1024
    )


def test_groups_on_edge_case_rows(spark):
    text = generate_prose("edited", 3000)
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, f"{text} {generate_prose(n, 3 * n)}") for n in range(12)],
        (20, text.upper()),
    ]
    groups_df = simhash.near_duplicate_groups(make_df_with_extra_columns(spark, rows))
    unsigned_rows = [
        (i, fp % 2**64, group_id)
        for i, fp, group_id in values(groups_df, *groups_df.columns)
    ]
    assert_same_rows(unsigned_rows, list(expected_groups(rows)))
    assert len({fp for _, fp, group_id in unsigned_rows if group_id == 0}) > 1


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    documents_df = make_df_with_extra_columns(spark, EDGE_CASE_ROWS)
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert values(deduplicated_df, "doc_id") == [
        None,
        -5,
        101,
        104,
        105,
        106,
        107,
        107,
        108,
        109,
    ]
    corpora.assert_extra_columns_unchanged(deduplicated_df, documents_df)


def test_sample_corpus(spark, sample_dir):
    expected = expected_groups(corpora.read_sample_rows(sample_dir))
    groups_df = queries.simhash_groups(spark, sample_dir)
    assert values(groups_df, *groups_df.columns) == [
        (i, f"{fp:016x}", group_id) for i, fp, group_id in expected
    ]
