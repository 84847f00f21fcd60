"""Per-symbol returns and technical indicators computed from daily prices.

The input has one row per symbol and date, so each window partition is bounded by the number of
dates, regardless of how often the symbol was fetched.
"""

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.operators.history import year_month_columns
from tickloom.operators.sequences import cumulative_window

TRADING_DAYS_PER_YEAR = 252
FAST_SPAN, SLOW_SPAN, SIGNAL_SPAN = 12, 26, 9


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by ascending date."""
    return Window.partitionBy("symbol").orderBy("date")


def with_daily_return(prices: DataFrame) -> DataFrame:
    """Return `symbol`, `date`, `price` and the `daily_return` since the symbol's previous price."""
    daily_return = F.col("price") / F.lag("price").over(symbol_date_window()) - 1
    return prices.select("symbol", "date", "price", daily_return.alias("daily_return"))


def compute_daily_returns(prices: DataFrame) -> DataFrame:
    """Return `symbol`, `date` and `daily_return`, excluding each symbol's first row."""
    return (
        with_daily_return(prices).where(F.col("daily_return").isNotNull()).drop("price")
    )


def compute_growth_and_drawdown(prices: DataFrame) -> DataFrame:
    """Compute daily return, growth since the first price, and drawdown from the running peak."""
    running_window = cumulative_window(symbol_date_window())
    earliest_peak = F.min_by("date", F.struct(-F.col("price"), "date"))
    return (
        with_daily_return(prices)
        .select(
            "*",
            (F.col("price") / F.first("price").over(running_window)).alias("growth"),
            F.max("price").over(running_window).alias("peak_price"),
            earliest_peak.over(running_window).alias("peak_date"),
        )
        .withColumn("drawdown", 1 - F.col("price") / F.col("peak_price"))
    )


def compute_indicators(prices: DataFrame) -> DataFrame:
    """Compute 20- and 50-row SMAs and 20-row annualized volatility, null until the window fills."""

    def rolling(window_size: int, aggregate: Column, min_rows: int) -> Column:
        window = symbol_date_window().rowsBetween(1 - window_size, 0)
        return F.when(
            F.row_number().over(symbol_date_window()) >= min_rows,
            aggregate.over(window),
        )

    return_stddev = rolling(20, F.stddev_samp("daily_return"), min_rows=21)
    return with_daily_return(prices).select(
        "symbol",
        "date",
        "price",
        rolling(20, F.avg("price"), min_rows=20).alias("sma_20"),
        rolling(50, F.avg("price"), min_rows=50).alias("sma_50"),
        (return_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)).alias("volatility_20"),
    )


def build_monthly_summary(prices: DataFrame) -> DataFrame:
    """Compute OHLC, mean price and month-over-month return per symbol and month."""
    # Repartition by symbol so that the aggregation and the window share one shuffle.
    monthly = (
        prices.repartition("symbol")
        .groupBy("symbol", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count("*").cast("int").alias("price_days"),
            F.min_by("price", "date").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", "date").alias("close_price"),
            F.avg("price").alias("mean_price"),
        )
    )
    month_window = Window.partitionBy("symbol").orderBy("month_start")
    is_consecutive = F.add_months(F.lag("month_start").over(month_window), 1) == F.col(
        "month_start"
    )
    month_return = F.col("close_price") / F.lag("close_price").over(month_window) - 1
    return monthly.select(
        "symbol",
        *year_month_columns("month_start"),
        *monthly.columns[2:],
        F.when(is_consecutive, month_return).alias("month_return"),
    )


def compute_trend_signals(prices: DataFrame) -> DataFrame:
    """Compute exponential moving averages (EMAs), the MACD, its signal line and their crossovers.

    An EMA is recursive, which window functions cannot express, so pandas computes them on batches
    of complete symbols.
    """
    emas = (
        prices.select("symbol", "date", "price")
        .repartition("symbol")
        .sortWithinPartitions("symbol", "date")
        .mapInPandas(
            _compute_ema_batches,
            "symbol string, date date, ema_12 double, ema_26 double, signal_line double, "
            "previous_lead double",
        )
    )
    macd = F.col("ema_12") - F.col("ema_26")
    histogram = macd - F.col("signal_line")
    previous_histogram = F.col("previous_lead")
    crosses_up = (histogram > 0) & (previous_histogram < 0)
    crosses_down = (histogram < 0) & (previous_histogram > 0)
    return emas.select(
        "symbol",
        "date",
        "ema_12",
        "ema_26",
        macd.alias("macd"),
        "signal_line",
        F.when(crosses_up, "up").when(crosses_down, "down").alias("crossing"),
    )


def _compute_ema_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compute EMAs per batch, buffering the last symbol as it may continue in the next batch."""
    buffered = None
    for batch in batches:
        pdf = pd.concat([buffered, batch], ignore_index=True)
        is_last_symbol = pdf["symbol"] == pdf["symbol"].iat[-1]
        buffered = pdf[is_last_symbol]
        if not is_last_symbol.all():
            yield _with_emas(pdf[~is_last_symbol])
    if buffered is not None:
        yield _with_emas(buffered)


def _with_emas(pdf: pd.DataFrame) -> pd.DataFrame:
    def compute_ema(values: pd.Series, span: int) -> pd.Series:
        by_symbol = values.groupby(pdf["symbol"], sort=False)
        return by_symbol.ewm(span=span, adjust=False).mean().droplevel(0)

    fast_ema = compute_ema(pdf["price"], FAST_SPAN)
    slow_ema = compute_ema(pdf["price"], SLOW_SPAN)
    signal = compute_ema(fast_ema - slow_ema, SIGNAL_SPAN)
    previous_histogram = (
        (fast_ema - slow_ema - signal).groupby(pdf["symbol"]).shift(fill_value=0.0)
    )
    return pdf[["symbol", "date"]].assign(
        ema_12=fast_ema,
        ema_26=slow_ema,
        signal_line=signal,
        previous_lead=previous_histogram,
    )
