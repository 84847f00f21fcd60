"""Document fingerprints: bottom-k sketches of shingle hashes, using only built-in functions.

A sketch is the sorted array of the k smallest distinct hashes of a text's word shingles (Broder,
"On the Resemblance and Containment of Documents", 1997). Estimates are exact for texts with fewer
than k shingles, since all their hashes are stored; otherwise the error is about 1 / sqrt(k).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.documents import evaluate_once, document_id, split_words

# Long texts are sketched in chunks of this many shingles, which are merged incrementally.
_SHINGLES_PER_CHUNK = 1024
_MAX_HASH = 2**63 - 1
_MERGE_SALT_BUCKETS = 1024


@dataclass(frozen=True)
class BottomK:
    """Column functions to build, merge and compare sketches that share the same settings."""

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError("k must be at least 2, and shingle_words at least 1")

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a text, ignoring case and whitespace differences.

        A text shorter than a shingle counts as one shingle. A null text or one with no words
        yields an empty sketch.
        """
        empty_sketch = F.array().cast("array<long>")

        def sketch_words(words: Column) -> Column:
            last_start = F.greatest(F.size(words) - self.shingle_words, F.lit(0))

            def hash_shingle(start: Column) -> Column:
                return F.xxhash64(
                    *[F.get(words, start + i) for i in range(self.shingle_words)]
                )

            def merge_chunk(acc: Column, chunk_start: Column) -> Column:
                starts = F.sequence(
                    chunk_start,
                    F.least(chunk_start + (_SHINGLES_PER_CHUNK - 1), last_start),
                )
                hashes = F.transform(starts, hash_shingle)
                return self.merge(acc, _filter_hashes_up_to(hashes, self._horizon(acc)))

            chunk_starts = F.sequence(F.lit(0), last_start, F.lit(_SHINGLES_PER_CHUNK))
            return F.when(
                F.size(words) > 0, F.aggregate(chunk_starts, empty_sketch, merge_chunk)
            )

        return F.coalesce(
            evaluate_once(split_words(F.lower(text)), sketch_words), empty_sketch
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingles.

        Merging chunks that overlap by `shingle_words - 1` words gives exactly the sketch of the
        full text.
        """
        return F.slice(F.sort_array(F.array_union(left, right)), 1, self.k)

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets; 1 if both are empty."""
        sample = _filter_hashes_up_to(
            F.array_union(left, right), self._common_horizon(left, right)
        )
        return F.coalesce(_overlap_ratio(sample, left, right), F.lit(1.0))

    def containment(self, part: Column, whole: Column) -> Column:
        """Estimate the fraction of `part`'s shingles found in `whole`; 1 if `part` is empty.

        Returns null if `whole` is so much larger that its sketch covers none of `part`'s hashes.
        """
        sample = _filter_hashes_up_to(part, self._common_horizon(part, whole))
        return F.when(F.size(part) == 0, 1.0).otherwise(
            _overlap_ratio(sample, part, whole)
        )

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash."""
        hash_space_fraction = self._horizon(sketch) / float(2**64) + 0.5
        return F.when(F.size(sketch) < self.k, F.size(sketch)).otherwise(
            (self.k - 1) / hash_space_fraction
        )

    def _horizon(self, sketch: Column) -> Column:
        """Return the hash threshold up to which the sketch contains every shingle of its text."""
        return F.coalesce(F.get(sketch, self.k - 1), F.lit(_MAX_HASH))

    def _common_horizon(self, left: Column, right: Column) -> Column:
        return F.least(self._horizon(left), self._horizon(right))


def fingerprint_documents(
    documents: DataFrame, sketcher: BottomK = BottomK()
) -> DataFrame:
    """Return `doc_id`, `sketch` and the estimated `distinct_shingles` for each row.

    Rows are sketched independently, so duplicate rows and null ids need no special handling. A
    null or empty text yields an empty sketch.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    sketches_df = documents.select(
        document_id(), sketcher.sketch(F.col("text")).alias("sketch")
    )
    return sketches_df.withColumn(
        "distinct_shingles", sketcher.distinct_shingles(F.col("sketch"))
    )


def merge_sketches(
    sketches_df: DataFrame, keys: Sequence[str], sketcher: BottomK = BottomK()
) -> DataFrame:
    """Return one merged `sketch` per value of `keys`, e.g. per document or per source.

    Each key is salted and pre-aggregated, so its final task receives at most k hashes per salt
    bucket regardless of skew. Null keys form their own group, and a null sketch counts as empty.
    """
    group_key = F.struct(*keys).alias("group")
    hashes_df = sketches_df.select(group_key, F.explode_outer("sketch").alias("hash"))
    salted_df = hashes_df.withColumn(
        "lane", F.spark_partition_id() % _MERGE_SALT_BUCKETS
    )
    bottom_k_df = _bottom_k_per_key(
        _bottom_k_per_key(salted_df, sketcher.k, "group", "lane").distinct(),
        sketcher.k,
        "group",
    )
    merged_df = bottom_k_df.groupBy("group").agg(
        F.sort_array(F.collect_set("hash")).alias("sketch")
    )
    return merged_df.select("group.*", "sketch")


def _bottom_k_per_key(hashes_df: DataFrame, k: int, *key_cols: str) -> DataFrame:
    """Keep the rows with the k smallest hashes per key.

    For k up to 1,000, Spark applies the limit within each task before the shuffle.
    """
    rank = F.dense_rank().over(
        Window.partitionBy(*key_cols).orderBy(F.asc_nulls_last("hash"))
    )
    return hashes_df.withColumn("rank", rank).filter(F.col("rank") <= k).drop("rank")


def _filter_hashes_up_to(hashes: Column, threshold: Column) -> Column:
    return evaluate_once(
        threshold, lambda max_hash: F.filter(hashes, lambda value: value <= max_hash)
    )


def _overlap_ratio(sample: Column, left: Column, right: Column) -> Column:
    return F.try_divide(F.size(F.array_intersect(left, right)), F.size(sample))
