"""Line-level deduplication: a line shared by several documents is kept only in the first one.

Lines are shuffled as 128-bit hashes, range-partitioned and sorted by document and position, so a
single pass sees each line's first document before any other. The keep/drop decisions are
aggregated into one small bitmap per document. Only built-in functions are used.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.documents import (
    WHITESPACE,
    evaluate_once,
    document_key,
    to_keyed_rows,
    split_lines,
    text_or_empty,
    unpack_with_new_text,
)
from tickloom.session import materialize

MIN_CHARS = 10

_HASH_COLUMNS = ["hash_high", "hash_low"]
_BITMAP_WORD_BITS = 64
# Hot lines are detected by sampling. The sample affects only partitioning, never the result.
_SAMPLE_MODULUS = 64
_HOT_LINE_SAMPLE_THRESHOLD = 4
_MAX_HOT_LINES = 100_000


def build_keep_bitmaps(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return `doc_key`, `n_dropped` and the `keep` bitmap for each document with dropped lines.

    Lines are compared after trimming whitespace and lowercasing A-Z. A line of at least
    `min_chars` code points is dropped from every document except the one with the lowest `doc_id`
    that contains it, which keeps all its copies.

    Bit i of `keep[w]` is set if line 64 w + i is kept. The bitmap is sparse: 64-bit words in which
    every line is kept are omitted.
    """
    occurrences_df = materialize(_get_line_occurrences(documents, min_chars))
    dropped_df = _with_first_document(occurrences_df).filter(
        F.col("doc_key") != F.col("first_document")
    )
    word_idx = (F.col("position") / _BITMAP_WORD_BITS).cast("int").alias("word")
    dropped_bits = F.bit_or(
        F.expr(f"shiftleft(1L, position % {_BITMAP_WORD_BITS})")
    ).alias("dropped")
    bitmap_words_df = dropped_df.groupBy("doc_key", word_idx).agg(dropped_bits)
    entries = F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("dropped"))))
    return bitmap_words_df.groupBy("doc_key").agg(
        F.sum(F.bit_count("dropped")).alias("n_dropped"),
        F.map_from_entries(entries).alias("keep"),
    )


def kept_text(text: Column, keep_bitmap: Column) -> Column:
    """Filter `text` to the lines set in `keep_bitmap`. A null bitmap keeps every line."""

    def filter_lines(lines: Column) -> Column:
        word_indices = F.sequence(
            F.lit(0), (F.size(lines) / _BITMAP_WORD_BITS).cast("int")
        )
        bitmap_words = F.transform(
            word_indices, lambda word_idx: F.coalesce(keep_bitmap[word_idx], F.lit(-1))
        )
        return evaluate_once(
            bitmap_words,
            lambda bits: F.filter(
                lines, lambda _, position: _is_bit_set(bits, position)
            ),
        )

    return F.when(keep_bitmap.isNull(), text).otherwise(
        F.array_join(evaluate_once(split_lines(text), filter_lines), "\n")
    )


def line_report(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_dropped`, the `keep` bitmap and `kept_text` for each row.

    A null or empty text counts as one empty line. Duplicate rows count as the same document, so
    they are not deduplicated against each other. Rows with an id take precedence over null ids.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts_df = documents.select(document_key(), "doc_id", text_or_empty().alias("text"))
    return texts_df.join(
        build_keep_bitmaps(documents, min_chars), "doc_key", "left"
    ).select(
        "doc_id",
        F.size(split_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        "keep",
        kept_text(F.col("text"), F.col("keep")).alias("kept_text"),
    )


def drop_duplicate_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove duplicate lines from each text as in `line_report`, preserving all rows and columns.

    A null text stays null. A document whose lines are all dropped is kept with an empty text.
    """
    joined_df = to_keyed_rows(documents).join(
        build_keep_bitmaps(documents, min_chars), "doc_key", "left"
    )
    keep_bitmap = F.col("keep")
    return unpack_with_new_text(
        joined_df,
        F.when(keep_bitmap.isNotNull(), kept_text(F.col("row.text"), keep_bitmap)),
    )


def _get_line_occurrences(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return the hash, document key and position of each line of at least `min_chars`."""

    def hash_line(line: Column) -> Column:
        def hash_128(normalized_line: Column) -> Column:
            return F.struct(
                *[
                    F.xxhash64(F.lit(name), normalized_line).alias(name)
                    for name in _HASH_COLUMNS
                ]
            )

        return F.when(
            F.length(line) >= min_chars, evaluate_once(_ascii_lower(line), hash_128)
        )

    trimmed_lines = F.transform(
        split_lines(text_or_empty()), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    hashes_df = documents.select(
        document_key(), F.transform(trimmed_lines, hash_line).alias("hashes")
    )
    lines_df = hashes_df.select(
        "doc_key", F.posexplode_outer("hashes").alias("position", "hash")
    )
    return lines_df.filter(F.col("hash").isNotNull()).select(
        "hash.*", "doc_key", "position"
    )


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster than `translate` but only safe for ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def _with_first_document(occurrences_df: DataFrame) -> DataFrame:
    """Add `first_document`, the key of the first document containing each occurrence's line.

    Hot lines are salted by document so that range partitioning can split their occurrences across
    partitions. Their first document is precomputed and attached with a broadcast join.
    """
    with_hot_lines_df = occurrences_df.join(
        F.broadcast(_find_hot_lines(occurrences_df)), _HASH_COLUMNS, "left"
    )
    salt = F.when(F.col("hot_first").isNotNull(), F.hash("doc_key")).otherwise(0)
    partitioned_df = with_hot_lines_df.withColumn("lane", salt).repartitionByRange(
        *_HASH_COLUMNS, "lane"
    )
    window = Window.partitionBy(*_HASH_COLUMNS, "lane").orderBy("doc_key", "position")
    first_doc_key = F.first("doc_key").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.withColumn(
        "first_document", F.coalesce("hot_first", first_doc_key)
    )


def _find_hot_lines(occurrences_df: DataFrame) -> DataFrame:
    """Return up to `_MAX_HOT_LINES` of the most frequent lines with their exact first document."""
    sample_df = occurrences_df.filter(
        F.xxhash64("doc_key", "position") % _SAMPLE_MODULUS == 0
    )
    frequent_df = (
        sample_df.groupBy(*_HASH_COLUMNS)
        .count()
        .filter(F.col("count") >= _HOT_LINE_SAMPLE_THRESHOLD)
    )
    hot_lines_df = frequent_df.orderBy(F.desc("count"), *_HASH_COLUMNS).limit(
        _MAX_HOT_LINES
    )
    hot_occurrences_df = occurrences_df.join(
        F.broadcast(hot_lines_df), _HASH_COLUMNS, "left_semi"
    )
    return hot_occurrences_df.groupBy(*_HASH_COLUMNS).agg(
        F.min("doc_key").alias("hot_first")
    )


def _is_bit_set(bitmap_words: Column, position: Column) -> Column:
    return (
        F.getbit(
            bitmap_words[(position / _BITMAP_WORD_BITS).cast("int")],
            position % _BITMAP_WORD_BITS,
        )
        == 1
    )
