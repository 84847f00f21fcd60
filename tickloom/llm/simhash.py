"""Near-duplicate detection by SimHash (Charikar, 2002; Manku et al., 2007).

Documents are hashed to 64-bit fingerprints, which are deduplicated before a trie self-join
(`trie_join`) links those within a small Hamming distance. Groups are the connected components of
that graph, so no step processes a whole duplicate group in one task or enumerates its pairs.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickloom.llm import trie_join
from tickloom.llm.documents import (
    document_id,
    document_key,
    to_keyed_rows,
    text_or_empty,
)
from tickloom.operators.graphs import connected_components
from tickloom.operators.skew import broadcast_or_salted_join
from tickloom.session import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash as a long: the bits set in more than half of its shingle hashes.

    A shingle is `shingle_words` words joined by spaces, with A-Z lowercased, and is hashed with
    XXH64. A shorter text is a single shingle. A text without words has a fingerprint of zero.
    """

    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return F.arrow_udf(simhash_udf, "long")(text.cast("binary"))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_rows_per_task: int = trie_join.MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and the group's `component_id` for each row.

    `component_id` is the lowest `doc_id` reachable over edges of Hamming distance at most
    `max_distance`, or null if every id in the group is null. Null and empty texts have a
    fingerprint of zero and are grouped like any other. Duplicate rows each get an output row.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    grouped = _with_group_representative(
        documents, shingle_words, max_distance, max_rows_per_task
    )
    return grouped.select(
        "own.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    max_rows_per_task: int = trie_join.MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Keep the row with the lowest `doc_id` in each near-duplicate group, unchanged.

    Exact duplicate rows are reduced to one. Ties on equal or null ids are broken by text hash.
    """
    grouped = _with_group_representative(
        documents, shingle_words, max_distance, max_rows_per_task
    )
    representative_keys = grouped.filter(F.col("own") == F.col("first")).select(
        "own.doc_key"
    )
    retained = to_keyed_rows(documents).join(
        representative_keys, "doc_key", "left_semi"
    )
    return retained.dropDuplicates(["doc_key"]).select("row.*")


def _with_group_representative(
    documents: DataFrame, shingle_words: int, max_distance: int, max_rows_per_task: int
) -> DataFrame:
    """Return each row's `fingerprint`, its key and id (`own`) and its representative's (`first`)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    key_and_id = F.struct(document_key(), document_id()).alias("own")
    fingerprint = simhash_fingerprint(text_or_empty(), shingle_words).alias(
        "fingerprint"
    )
    rows = materialize(documents.select(key_and_id, fingerprint))
    by_fingerprint = rows.groupBy("fingerprint").agg(
        F.min("own").alias("first"), F.count("*").alias("size")
    )
    fingerprints = materialize(by_fingerprint, n_rows := rows.count())
    components = connected_components(
        trie_join.find_spanning_edges(fingerprints, max_distance, max_rows_per_task)
    )
    representatives = materialize(
        _get_duplicate_representatives(fingerprints, components, n_rows), n_rows
    )
    joined = broadcast_or_salted_join(
        rows, representatives, "fingerprint", "own", representatives.count(), "left"
    )
    return joined.withColumn("first", F.coalesce("first", "own"))


def _get_duplicate_representatives(
    fingerprints: DataFrame, components: DataFrame, n_rows: int
) -> DataFrame:
    """Map each fingerprint in a multi-row group to the group's representative (`first`)."""
    with_root = fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_root = with_root.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = with_root.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    duplicate_groups = materialize(
        groups.filter(F.col("size") > 1).drop("size"), n_rows
    )
    members = with_root.select("fingerprint", "root")
    return broadcast_or_salted_join(
        members, duplicate_groups, "root", "fingerprint", duplicate_groups.count()
    ).drop("root")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    hashes = map(
        xxh64_intdigest,
        _iter_shingles(text.lower().split(), shingle_words),
        repeat(_SEED),
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _iter_shingles(words: list[bytes], width: int) -> Iterator[bytes]:
    return map(
        b" ".join, zip(*[words[shift:] for shift in range(min(width, len(words)))])
    )
