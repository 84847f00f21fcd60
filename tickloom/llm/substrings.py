"""Substring deduplication: remove every word covered by a window that occurs more than once.

Documents are recompressed (`recompression`), which gives each window an anchor: a high-level symbol
that all equal windows share. Consecutive windows with the same anchor form a segment. Three Spark
aggregations then count hashes over the whole corpus:

1. Anchors. A unique anchor proves its whole segment unique, which rules out most of a corpus at
   about one row per fifteen words. Duplicate anchors mark the candidate repeats.
2. The segments around duplicate anchors. Equal segments are confirmed repeats and are deduplicated.
3. The windows of the distinct segments, which give the exact boundaries of each repeat.

Every step uses partial aggregation, and only unique hashes are joined back to their documents. A
passage shared by a third of the corpus is thus one row per task, and never a skewed join key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tickloom.llm import recompression
from tickloom.llm.batches import (
    expand_ranges,
    sizes_to_offsets,
    find_run_starts,
    slice_by_text_size,
)
from tickloom.llm.documents import (
    document_id,
    document_key,
    to_keyed_rows,
    text_or_empty,
    unpack_with_new_text,
)

WINDOW_WORDS = 35
RECOMPRESSION_ROUNDS = 4

_SLICE_BYTES = 1 << 19
_LOCATION_SCHEMA = "rank long, text_hash long, first int"


def substring_report(
    documents: DataFrame, window: int = WINDOW_WORDS, rounds: int = RECOMPRESSION_ROUNDS
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed` and `kept_text` for each row.

    A word is removed if it lies in a sequence of `window` words that also occurs elsewhere in the
    input, including the same document, so no copy of a repeat is kept. The remaining words are
    joined by single spaces. More `rounds` of recompression give longer anchors, which suits a
    corpus in which most short phrases are shared; the result is the same.

    A null or empty text has no words, and a text shorter than a window has none removed.
    Duplicate rows count as repeats regardless of their ids, and ids may be null.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    return _build_keyed_report(documents, window, rounds).drop("doc_key")


def drop_repeated_substrings(
    documents: DataFrame, window: int = WINDOW_WORDS, rounds: int = RECOMPRESSION_ROUNDS
) -> DataFrame:
    """Return all rows and columns, replacing each text that has repeats with its `kept_text`."""
    modified = _build_keyed_report(documents, window, rounds).filter(
        F.col("n_removed") > 0
    )
    new_texts = modified.select("doc_key", "kept_text").distinct()
    rows = to_keyed_rows(documents).join(new_texts, "doc_key", "left")
    return unpack_with_new_text(rows, F.col("kept_text"))


def _build_keyed_report(documents: DataFrame, window: int, rounds: int) -> DataFrame:
    """Build the report with `doc_key`. Both joins use all `texts` columns to reuse its shuffle."""
    if window < 1:
        raise ValueError("window must be at least 1")
    text = text_or_empty().cast("binary").alias("text")
    texts = documents.select(document_key(), document_id(), text)

    anchors = texts.select("doc_key.*", "text").mapInArrow(
        partial(_hash_anchor_batches, window=window, rounds=rounds),
        f"{_LOCATION_SCHEMA}, size int, anchor long",
    )
    unique_anchors = _filter_unique_hashes(
        anchors.withColumn("copies", F.lit(1)), "anchor"
    )
    with_anchor_ranges = texts.join(
        _collect_ranges_by_document(unique_anchors, "cleared"), "doc_key", "left"
    )

    segments = with_anchor_ranges.select(
        "doc_key.*", "doc_id", "text", "cleared"
    ).mapInArrow(
        partial(_hash_segment_batches, window=window, rounds=rounds),
        f"{_LOCATION_SCHEMA}, anchor int, windows array<long>",
    )
    windows = _explode_windows(
        _count_by_hash(segments.withColumn("copies", F.lit(1)), "anchor", "windows")
    )
    unique_windows = _filter_unique_hashes(windows, "anchor", "window").withColumn(
        "size", F.lit(1)
    )

    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def remove_repeats_udf(texts: pa.Array, unique_ranges: pa.Array) -> pa.Array:
        return _remove_repeats(texts, unique_ranges, window)

    unique_ranges = F.concat(
        _coalesce_to_empty_array("cleared"), _coalesce_to_empty_array("verified")
    )
    with_all_ranges = with_anchor_ranges.join(
        _collect_ranges_by_document(unique_windows, "verified"), "doc_key", "left"
    )
    deduplicated = with_all_ranges.withColumn(
        "outcome", remove_repeats_udf("text", unique_ranges)
    )
    return deduplicated.select("doc_key", "doc_id", "outcome.*")


def _explode_windows(segments: DataFrame) -> DataFrame:
    """Return one row per window. Those of duplicate segments only add to counts: no location."""
    is_unique = F.col("copies") == 1
    location_exprs = {"rank": "rank", "text_hash": "text_hash", "first": "first + step"}
    return segments.select("*", F.posexplode("windows").alias("step", "window")).select(
        "anchor",
        "window",
        F.when(is_unique, 1).otherwise(2).alias("copies"),
        *[
            F.when(is_unique, F.expr(expr)).alias(name)
            for name, expr in location_exprs.items()
        ],
    )


def _count_by_hash(df: DataFrame, *hash_cols: str) -> DataFrame:
    """Sum `copies` per hash. The location columns are meaningful only when `copies` is 1."""
    location_aggs = [
        F.min(column).alias(column) for column in df.drop("copies", *hash_cols).columns
    ]
    return df.groupBy(*hash_cols).agg(F.sum("copies").alias("copies"), *location_aggs)


def _filter_unique_hashes(df: DataFrame, *hash_cols: str) -> DataFrame:
    return _count_by_hash(df, *hash_cols).filter(F.col("copies") == 1)


def _collect_ranges_by_document(ranges: DataFrame, output_col: str) -> DataFrame:
    """Collect each document's window ranges into a flat array: [first, size, first, size, ...]."""
    flattened = F.flatten(F.collect_list(F.array("first", "size")))
    return ranges.groupBy(F.struct("rank", "text_hash").alias("doc_key")).agg(
        flattened.alias(output_col)
    )


def _coalesce_to_empty_array(col_name: str) -> Column:
    return F.coalesce(col_name, F.array())


@dataclass(frozen=True)
class _WindowSegments:
    """The candidate windows of a batch of documents, split into segments where the anchor changes.

    `starts` holds each window's offset in `words`. All other arrays have one entry per segment.
    """

    words: np.ndarray
    starts: np.ndarray
    row: np.ndarray
    first: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    anchored: np.ndarray

    def places(self, batch: pa.RecordBatch) -> dict[str, pa.Array]:
        keys = {name: batch[name].take(self.row) for name in ("rank", "text_hash")}
        return {**keys, "first": pa.array(self.first, pa.int32())}


def _hash_anchor_batches(
    batches: Iterator[pa.RecordBatch], window: int, rounds: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_size(batches, _SLICE_BYTES):
        if segments := _build_candidate_segments(
            batch["text"], [None] * len(batch), window, rounds
        ):
            columns = {
                "size": segments.size.astype(np.int32),
                "anchor": segments.anchor,
            }
            yield pa.record_batch(segments.places(batch) | columns).filter(
                segments.anchored
            )


def _hash_segment_batches(
    batches: Iterator[pa.RecordBatch], window: int, rounds: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_size(batches, _SLICE_BYTES):
        unique_ranges = [ranges.values for ranges in batch["cleared"]]
        if segments := _build_candidate_segments(
            batch["text"], unique_ranges, window, rounds
        ):
            hashes = recompression.hash_windows(
                segments.words, segments.starts, window
            ).view(np.int64)
            windows = pa.ListArray.from_arrays(
                sizes_to_offsets(segments.size).astype(np.int32), hashes
            )
            # The 64-bit window hash plus 32 bits of the anchor hash form a 96-bit key.
            columns = {"anchor": segments.anchor.astype(np.int32), "windows": windows}
            yield pa.record_batch(segments.places(batch) | columns)


def _build_candidate_segments(
    texts: pa.Array, unique_ranges: list[pa.Array | None], window: int, rounds: int
) -> _WindowSegments | None:
    """Recompress and segment the windows not yet known to be unique. Return None if none remain."""
    covered_words = []
    row_numbers = []
    positions = []
    starts = []
    total_words = 0
    for row, (text, ranges) in enumerate(zip(texts.to_pylist(), unique_ranges)):
        words = text.split()
        candidates = _find_candidate_windows(len(words), ranges, window)
        if len(candidates):
            is_covered = _covered_word_mask(len(words), candidates, window)
            word_offsets = sizes_to_offsets(is_covered)
            covered_words.append(compress(words, is_covered.tobytes()))
            row_numbers.append(np.full(len(candidates), row))
            positions.append(candidates)
            starts.append(total_words + word_offsets[candidates])
            total_words += int(word_offsets[-1])
    if not total_words:
        return None
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(covered_words)),
        np.uint64,
        total_words,
    )
    starts = np.concatenate(starts)
    symbols = recompression.recompress(word_hashes, rounds)
    anchor_indices = recompression.find_anchors(symbols, starts, window)
    has_anchor = anchor_indices != recompression.NO_ANCHOR
    # A window without an anchor forms its own segment, which bounds segment size by the window size.
    segment_starts = find_run_starts(
        np.where(has_anchor, anchor_indices, -1 - np.arange(len(anchor_indices)))
    )
    anchor_hashes = (
        recompression.hash_anchors(word_hashes, symbols, anchor_indices[segment_starts])
        * has_anchor[segment_starts]
    )
    return _WindowSegments(
        words=word_hashes,
        starts=starts,
        row=np.concatenate(row_numbers)[segment_starts],
        first=np.concatenate(positions)[segment_starts],
        size=np.diff(segment_starts, append=len(anchor_indices)),
        anchor=anchor_hashes.view(np.int64),
        anchored=has_anchor[segment_starts],
    )


def _remove_repeats(texts: pa.Array, unique_ranges: pa.Array, window: int) -> pa.Array:
    results = []
    for text, ranges in zip(texts, unique_ranges):
        words = text.as_py().split()
        repeat_starts = _find_candidate_windows(len(words), ranges.values, window)
        kept_words = list(
            compress(
                words,
                (~_covered_word_mask(len(words), repeat_starts, window)).tobytes(),
            )
        )
        results.append(
            (len(words), len(words) - len(kept_words), b" ".join(kept_words))
        )
    fields = {"n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()}
    return pa.array(results, pa.struct(fields))


def _find_candidate_windows(
    n_words: int, unique_ranges: pa.Array | None, window: int
) -> np.ndarray:
    """Return the start positions of a document's windows that are outside `unique_ranges`."""
    is_candidate = np.ones(max(n_words - window + 1, 0), bool)
    if unique_ranges is not None:
        ranges = unique_ranges.to_numpy()
        is_candidate[expand_ranges(ranges[::2], ranges[1::2])] = False
    return np.flatnonzero(is_candidate)


def _covered_word_mask(n_words: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Return a boolean mask of the words covered by a window at any of `starts`."""
    window_ends = np.zeros(n_words, np.int64)
    window_ends[starts] = starts + window
    return np.maximum.accumulate(window_ends) > np.arange(n_words)
