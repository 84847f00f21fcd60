"""Cross-symbol metrics: coverage gaps, top movers, sector indices, betas and peer correlations.

Tables with one row per date are small enough to broadcast.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import linear_regression
from tickloom.operators.returns import symbol_date_window
from tickloom.operators.sequences import cumulative_window
from tickloom.operators.skew import salted_join
from tickloom.session import materialize

UNKNOWN_SECTOR = "unknown"
# Minimum number of returns for a meaningful beta or correlation.
MIN_RETURNS = 20

_PAIR_BATCH_SIZE = 500


def find_history_gaps(prices: DataFrame) -> DataFrame:
    """Find date ranges in which the market has prices but a symbol has none."""
    consecutive_prices = materialize(
        prices.select(
            "symbol",
            F.lag("date").over(symbol_date_window()).alias("date_before"),
            F.col("date").alias("date_after"),
            F.lag("price").over(symbol_date_window()).alias("price_before"),
            F.col("price").alias("price_after"),
        )
    )
    calendar = consecutive_prices.agg(
        F.sort_array(F.collect_set("date_after")).alias("days")
    ).select("days", F.posexplode("days").alias("day_number", "date"))
    gap_starts = calendar.select(
        F.col("date").alias("date_before"),
        F.col("day_number").alias("number_before"),
        F.get("days", F.col("day_number") + 1).alias("first_missing"),
    )
    gap_ends = calendar.select(
        F.col("date").alias("date_after"),
        F.col("day_number").alias("number_after"),
        F.get("days", F.col("day_number") - 1).alias("last_missing"),
    )
    return (
        consecutive_prices.join(F.broadcast(gap_starts), "date_before")
        .join(F.broadcast(gap_ends), "date_after")
        .select(
            "symbol",
            "first_missing",
            "last_missing",
            (F.col("number_after") - F.col("number_before") - 1).alias("missing_days"),
            "price_before",
            "price_after",
        )
        .where(F.col("missing_days") > 0)
    )


def top_movers(returns: DataFrame, listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers. Each task applies the limit before the shuffle."""
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs("daily_return").desc(), "symbol"
    )
    return (
        returns.where(F.col("daily_return") != 0)
        .withColumn(
            "side", F.when(F.col("daily_return") > 0, "gainer").otherwise("loser")
        )
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .join(listings, "symbol", "left")
        .select(
            "date", "side", "place", "symbol", "company_name", "sector", "daily_return"
        )
    )


def with_sector(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Add each symbol's `sector` from the listings, defaulting to 'unknown'."""
    sectors = listings.select("symbol", "sector")
    return df.join(sectors, "symbol", "left").fillna({"sector": UNKNOWN_SECTOR})


def compute_sector_index(returns: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute an equal-weighted index per sector (base 100), with daily market breadth."""
    daily_stats = (
        with_sector(returns, listings)
        .groupBy("sector", "date")
        .agg(
            F.count("*").alias("symbols"),
            F.count_if(F.col("daily_return") > 0).alias("advancers"),
            F.count_if(F.col("daily_return") < 0).alias("decliners"),
            F.avg("daily_return").alias("mean_return"),
        )
    )
    running_window = cumulative_window(Window.partitionBy("sector").orderBy("date"))
    return daily_stats.withColumn(
        "index_level", 100 * F.product(1 + F.col("mean_return")).over(running_window)
    )


def with_market_return(returns: DataFrame) -> DataFrame:
    """Add `market_return`, the unweighted mean of all returns on the row's date."""
    returns = materialize(returns)
    market_returns = returns.groupBy("date").agg(
        F.avg("daily_return").alias("market_return")
    )
    return returns.join(F.broadcast(market_returns), "date")


def compute_market_beta(returns: DataFrame) -> DataFrame:
    """Fit a linear regression of each symbol's returns on the market return."""
    return (
        with_market_return(returns)
        .groupBy("symbol")
        .agg(
            F.count("*").cast("int").alias("return_days"),
            linear_regression("daily_return", "market_return").alias("fit"),
        )
        .where(F.col("return_days") >= MIN_RETURNS)
        .selectExpr(
            "symbol",
            "return_days",
            "fit.slope AS beta",
            "fit.intercept AS alpha",
            "fit.r_squared",
        )
    )


def peer_correlation(
    returns: DataFrame, listings: DataFrame, block_size: int = 200
) -> DataFrame:
    """Compute pairwise return correlations within each peer group, over overlapping dates.

    Returns one row per pair without self-joining the daily rows. Each group is split into blocks
    of about `block_size` symbols, and each pair of blocks forms one tile of the correlation
    matrix, so a large group is spread over many tasks of bounded size.
    """
    series = (
        returns.groupBy("symbol")
        .agg(
            F.collect_list(
                F.struct(F.unix_date("date").alias("day"), "daily_return")
            ).alias("r")
        )
        .where(F.array_size("r") >= MIN_RETURNS)
        .selectExpr("symbol", "r.day AS days", "r.daily_return AS returns")
    )
    members = listings.select("symbol", "peer_group").dropna()
    block_counts = members.groupBy("peer_group").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    return (
        series.join(
            salted_join(members, block_counts, "peer_group", "symbol"), "symbol"
        )
        .withColumn("block", F.pmod(F.xxhash64("symbol"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy("peer_group", "low", "high")
        .applyInArrow(
            _correlate_tile,
            "symbol_a string, symbol_b string, peer_group string, shared_days int, "
            "correlation double",
        )
    )


def _correlate_tile(tile: pa.Table) -> pa.Table:
    """Compute pairwise symbol correlations within one block or between two blocks."""
    tile = tile.sort_by("symbol")
    days = tile["days"].combine_chunks()
    returns = tile["returns"].combine_chunks()
    calendar, day_index = np.unique(days.flatten().to_numpy(), return_inverse=True)
    matrix = np.full((len(tile), len(calendar)), np.nan)
    matrix[days.value_parent_indices().to_numpy(), day_index] = (
        returns.flatten().to_numpy()
    )

    has_return = (~np.isnan(matrix)).astype(np.int32)
    shared_days = has_return @ has_return.T
    block = tile["block"].to_numpy()
    partner = tile["partner"].to_numpy()
    pair_mask = np.triu((partner[:, None] == block) & (shared_days >= MIN_RETURNS), k=1)
    left_idx, right_idx = np.nonzero(pair_mask)
    batches = np.array_split(
        np.arange(len(left_idx)), len(left_idx) // _PAIR_BATCH_SIZE + 1
    )
    correlations = [
        _correlate_rows(matrix[left_idx[batch]], matrix[right_idx[batch]])
        for batch in batches
    ]
    return pa.table(
        {
            "symbol_a": tile["symbol"].take(left_idx),
            "symbol_b": tile["symbol"].take(right_idx),
            "peer_group": tile["peer_group"].take(left_idx),
            "shared_days": shared_days[left_idx, right_idx],
            "correlation": pa.array(np.concatenate(correlations), from_pandas=True),
        }
    )


def _correlate_rows(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise Pearson correlation of two matrices; NaN where either row is constant."""
    valid_mask = ~np.isnan(left) & ~np.isnan(right)
    first_valid_idx = valid_mask.argmax(axis=1)[:, None]

    def demean(values: np.ndarray) -> np.ndarray:
        # Subtract the row's first valid value so that a constant series becomes exactly zero.
        shifted = np.where(
            valid_mask, values - np.take_along_axis(values, first_valid_idx, axis=1), 0
        )
        return (
            shifted - shifted.mean(axis=1, where=valid_mask, keepdims=True)
        ) * valid_mask

    x, y = demean(left), demean(right)
    with np.errstate(invalid="ignore"):
        return np.clip((x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1)), -1, 1)
