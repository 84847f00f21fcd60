"""Order-dependent operators for time series with skewed keys.

A window partitioned by key would send a hot key to a single task. These operators split hot keys
into time buckets (`_lane`), shuffle once by key and bucket, and combine the buckets using a few
boundary rows from each. Every other key is a single bucket. Results match those of a plain window.
Timestamps must be unique within a key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import MICROS_PER_DAY
from tickloom.session import materialize

LANE_ROWS = 100_000
# Caps the broadcast size. Keys beyond this limit hold too small a share of the rows to cause skew.
_MOST_HOT_KEYS = 100_000


def compute_bucket_widths(rows: DataFrame, key: str, time_col: str) -> DataFrame:
    """Return each hot key's bucket width, sized for about `LANE_ROWS` rows and capped at one day.

    This reads two columns and shuffles only aggregates, so pass the rows before any parsing.
    """
    micros = F.unix_micros(time_col)
    span = F.max(micros) - F.min(micros) + 1
    width = F.least(F.ceil(span / F.count("*") * LANE_ROWS), F.lit(MICROS_PER_DAY))
    key_stats = rows.groupBy(key).agg(
        F.count("*").alias("_rows"), width.alias("_width")
    )
    hot_keys = (
        key_stats.filter(F.col("_rows") > LANE_ROWS)
        .orderBy(F.desc("_rows"))
        .limit(_MOST_HOT_KEYS)
    )
    return materialize(hot_keys.select(key, "_width"))


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    bucket_widths: DataFrame,
) -> DataFrame:
    """Add `previous`: a struct of `time_col` and `value_col` from the key's prior row, or null."""
    bucketed = _with_time_bucket(
        rows.withColumn("_seen", F.struct(time_col, value_col)), time_col, bucket_widths
    )
    previous = F.lag("_seen").over(Window.partitionBy(*keys, "_lane").orderBy(time_col))
    return (
        _add_boundary_rows(bucketed, keys, time_col)
        .withColumn("previous", previous)
        .filter(F.isnull("_guest"))
        .select(*rows.columns, "previous")
    )


def find_equal_value_runs(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    bucket_widths: DataFrame,
    run_filter: Column,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Find maximal runs of the same non-null value per key, keeping those matching `run_filter`.

    Returns the keys, `value_col`, `first_ts`, `last_ts`, `length`, the sum of each column in
    `sum_cols`, and `next_ts`, the timestamp of the row that ended the run (null if none did).
    """
    additive_cols = ["length", *sum_cols]
    single_row_runs = _with_time_bucket(rows, time_col, bucket_widths).select(
        *keys,
        "_lane",
        value_col,
        *sum_cols,
        F.lit(1).alias("length"),
        F.col(time_col).alias("first_ts"),
        F.col(time_col).alias("last_ts"),
        F.lit(None).cast("timestamp").alias("next_ts"),
    )
    # Interior runs are complete and stay in their bucket. The first and last runs may span
    # buckets, so they move to the null bucket to be merged.
    is_interior = (F.col("_run") > 1) & F.col("next_ts").isNotNull()
    bucket_runs = _merge_adjacent_runs(
        single_row_runs, keys, value_col, additive_cols
    ).filter(run_filter | ~is_interior)
    rebucketed = bucket_runs.withColumn("_lane", F.when(is_interior, F.col("_lane")))
    return (
        _merge_adjacent_runs(rebucketed, keys, value_col, additive_cols)
        .filter(run_filter)
        .drop("_lane", "_run")
    )


def asof_join(
    probes: DataFrame,
    series: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    bucket_widths: DataFrame,
) -> DataFrame:
    """As-of join `probes` to `series` on `key`, both backward and forward.

    Adds `before`, the last matching row of `series` at or before the probe's timestamp, and
    `after`, the first at or after it. Each is a struct of `time_col` and `value_col`, or null.
    """
    observations = series.select(
        key, time_col, F.struct(time_col, value_col).alias("_seen")
    )
    timeline = _with_time_bucket(
        observations.unionByName(probes, allowMissingColumns=True),
        time_col,
        bucket_widths,
    )
    bucket_window = Window.partitionBy(key, "_lane")
    before = F.max("_seen").over(bucket_window.orderBy(time_col))
    after = F.min("_seen").over(bucket_window.orderBy(F.desc(time_col)))
    return (
        _add_boundary_rows(timeline, [key], time_col)
        .withColumns({"before": before, "after": after})
        .filter(F.isnull("_seen"))
        .select(*probes.columns, "before", "after")
    )


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return `window` framed from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_time_bucket(
    rows: DataFrame, time_col: str, bucket_widths: DataFrame
) -> DataFrame:
    """Add `_lane`, a bucket index that increases with time for hot keys and is null otherwise."""
    with_widths = rows.join(
        F.broadcast(bucket_widths), bucket_widths.columns[0], "left"
    )
    return with_widths.withColumn(
        "_lane", F.floor(F.unix_micros(time_col) / F.col("_width"))
    ).drop("_width")


def _add_boundary_rows(
    bucketed: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Pad each bucket with the last `_seen` before it and the first after it, flagged `_guest`."""
    bucket_bounds = (
        bucketed.dropna(subset="_lane")
        .groupBy(*keys, "_lane")
        .agg(F.min("_seen").alias("_first"), F.max("_seen").alias("_last"))
    )
    preceding_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_before = F.max("_last").over(preceding_window.orderBy("_lane"))
    first_after = F.min("_first").over(preceding_window.orderBy(F.desc("_lane")))
    boundary_rows = (
        bucket_bounds.withColumn("_around", F.array(last_before, first_after))
        .select(*keys, "_lane", F.explode(F.array_compact("_around")).alias("_seen"))
        .withColumns({time_col: F.col("_seen")[time_col], "_guest": F.lit(True)})
    )
    return bucketed.unionByName(boundary_rows, allowMissingColumns=True)


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], value_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge adjacent equal-value runs per bucket. A run with `next_ts` set is already complete."""
    bucket_window = Window.partitionBy(*keys, "_lane").orderBy("first_ts")
    continues_run = (F.lag(value_col).over(bucket_window) == F.col(value_col)) & F.lag(
        "next_ts"
    ).over(bucket_window).isNull()
    next_ts = F.coalesce("next_ts", F.lead("first_ts").over(bucket_window))
    return (
        runs.withColumns(
            {"_starts": F.when(continues_run, 0).otherwise(1), "_successor": next_ts}
        )
        .withColumn("_run", F.sum("_starts").over(cumulative_window(bucket_window)))
        .groupBy(*keys, "_lane", "_run")
        .agg(
            F.first(value_col).alias(value_col),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max_by("_successor", "first_ts").alias("next_ts"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
    )
