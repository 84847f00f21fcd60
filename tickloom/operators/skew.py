"""Deduplication and join helpers for skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT_BUCKETS = 1024
# This many narrow rows (a key and a few numbers) fit in a few tens of megabytes.
BROADCAST_ROWS = 500_000
# Hot keys are detected from a sample, which affects only the partitioning, never the result.
_SAMPLE_ONE_IN = 16
_HOT_KEY_SAMPLE_THRESHOLD = 8
_MOST_HOT_KEYS = 100_000


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts last by `order_by`.

    Partial aggregation reduces each key to one row per task before the shuffle.
    """
    return _keep_one_per_key(F.max_by, rows, keys, order_by)


def keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row that sorts first by `order_by`."""
    return _keep_one_per_key(F.min_by, rows, keys, order_by)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup`, which has few rows per `key`, salting hot keys across many tasks.

    Only rows with hot keys are salted, by hashing `salt_by`, and only their lookup rows are
    replicated. Spark's adaptive skew join optimization does not cover this case: it skips joins
    where one side is aggregated by the join key. `how` is "inner" or "left".

    `rows` is scanned a second time for sampling; materialize it first if it is expensive.
    """
    hot_keys = F.broadcast(_find_hot_keys(rows, key, salt_by))
    key_hash = F.xxhash64(F.col(key).try_cast(rows.schema[key].dataType.simpleString()))
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_key_hash", key_hash).join(
            hot_keys, "_key_hash", "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_key_hash", "_salts")

    salted_rows = with_salt(rows, F.pmod(F.xxhash64(salt_by), num_salts))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    lookup_count: int,
    how: str = "inner",
) -> DataFrame:
    """Join to a narrow `lookup` of known row count: broadcast if it is small, otherwise salted."""
    if lookup_count <= BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, key, salt_by, how)


def anti_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the `rows` whose short, unique `key` is missing from the large `table`.

    If `rows` is small, its keys are broadcast to prefilter the table, which avoids shuffling it.
    `rows` is scanned several times.
    """
    existing_keys = table.select(key)
    if is_broadcastable(rows):
        existing_keys = F.broadcast(
            existing_keys.join(F.broadcast(rows.select(key)), key, "left_semi")
        )
    return rows.join(existing_keys, key, "left_anti")


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether one short key per row is small enough to broadcast. Triggers a count."""
    return rows.count() <= BROADCAST_ROWS


def prefilter_by_key_hash(rows: DataFrame, small_df: DataFrame, *key: str) -> DataFrame:
    """Keep the `rows` whose `key` is in `small_df`, plus hash collisions, without a shuffle."""
    key_hashes = F.broadcast(small_df.select(F.xxhash64(*key).alias("_key_hash")))
    return rows.join(key_hashes, F.xxhash64(*key) == F.col("_key_hash"), "left_semi")


def split_by_frequency(
    rows: DataFrame, key: str, threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into those with non-hot keys and those with hot keys (None if there are none).

    A key is hot if it has more than `threshold` rows. Keys are counted eagerly; the rows are not
    shuffled. Only a bounded number of the most frequent keys are split off, since their hashes
    are broadcast.
    """
    key_counts = rows.groupBy(F.xxhash64(key).alias("_key_hash")).count()
    frequent_keys = key_counts.filter(F.col("count") > threshold)
    if frequent_keys.isEmpty():
        return rows, None
    hot_keys = F.broadcast(
        frequent_keys.orderBy(F.desc("count"), "_key_hash").limit(_MOST_HOT_KEYS)
    )
    join_condition = F.xxhash64(key) == F.col("_key_hash")
    return rows.join(hot_keys, join_condition, "left_anti"), rows.join(
        hot_keys, join_condition, "left_semi"
    )


def _find_hot_keys(rows: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Return a bounded set of hot key hashes, each with a salt count scaled to its frequency."""
    sample = rows.filter(F.hash(salt_by) % _SAMPLE_ONE_IN == 0)
    key_counts = sample.groupBy(F.xxhash64(key).alias("_key_hash")).count()
    frequent_keys = key_counts.filter(F.col("count") >= _HOT_KEY_SAMPLE_THRESHOLD)
    hot_keys = frequent_keys.orderBy(F.desc("count"), "_key_hash").limit(_MOST_HOT_KEYS)
    return hot_keys.select(
        "_key_hash", F.least("count", F.lit(SALT_BUCKETS)).alias("_salts")
    )


def _keep_one_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    values = F.struct(*[name for name in rows.columns if name not in keys])
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.select(
        *[name if name in keys else f"_row.{name}" for name in rows.columns]
    )
