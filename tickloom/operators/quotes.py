"""Metrics over stored quotes, whose prices are strings and often placeholders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import parse_price
from tickloom.functions.parsing import with_columns_evaluated_once
from tickloom.functions.times import micros_between, seconds_between, utc_date
from tickloom.operators.sequences import (
    find_equal_value_runs,
    compute_bucket_widths,
    with_previous,
)

# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def numeric_quotes(quotes: DataFrame) -> DataFrame:
    """Derive `quote_date` and parse prices into `bse` and `nse` doubles, null if invalid."""
    parsed = with_columns_evaluated_once(
        quotes, bse=parse_price(F.col("bse_price")), nse=parse_price(F.col("nse_price"))
    )
    quote_date = utc_date("quote_ts").alias("quote_date")
    return parsed.select("symbol", "quote_ts", quote_date, "bse", "nse")


def unpivot_exchange_prices(quotes: DataFrame) -> DataFrame:
    """Unpivot quotes to one row per valid `price`, with its `exchange`."""
    return (
        numeric_quotes(quotes)
        .selectExpr(
            "symbol",
            "quote_ts",
            "quote_date",
            "stack(2, 'BSE', bse, 'NSE', nse) AS (exchange, price)",
        )
        .filter(F.col("price").isNotNull())
    )


def get_nse_prices(quotes: DataFrame) -> DataFrame:
    """Return `symbol`, `quote_ts` and `price` for quotes with a valid NSE price."""
    parsed = with_columns_evaluated_once(quotes, price=parse_price(F.col("nse_price")))
    return parsed.filter(F.col("price").isNotNull()).select(
        "symbol", "quote_ts", "price"
    )


def ohlc_aggregates() -> list[Column]:
    """Return the quote count and OHLC aggregates of `price`, ordered by `quote_ts`."""
    return [
        F.count("*").alias("quotes"),
        F.min_by("price", "quote_ts").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", "quote_ts").alias("close_price"),
    ]


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Return each symbol's latest valid price per exchange and its lag behind the newest quote."""
    max_quote_ts = quotes.agg(F.max("quote_ts")).scalar()
    return (
        numeric_quotes(quotes)
        .groupBy("symbol")
        .agg(
            F.max_by("bse", _quote_ts_if_priced("bse")).alias("bse_price"),
            F.max(_quote_ts_if_priced("bse")).alias("bse_ts"),
            F.max_by("nse", _quote_ts_if_priced("nse")).alias("nse_price"),
            F.max(_quote_ts_if_priced("nse")).alias("nse_ts"),
            F.max("quote_ts").alias("last_quote_ts"),
        )
        .withColumn("age_seconds", seconds_between("last_quote_ts", max_quote_ts))
    )


def build_daily_bars(quotes: DataFrame) -> DataFrame:
    """Build daily OHLC bars per symbol and exchange, with the time-weighted average price."""
    bar_keys = ["symbol", "exchange", "quote_date"]
    duration = micros_between("previous.quote_ts", "quote_ts")
    twap = F.try_divide(F.sum(F.col("previous.price") * duration), F.sum(duration))
    return (
        with_previous(
            unpivot_exchange_prices(quotes),
            bar_keys,
            "quote_ts",
            "price",
            _compute_quote_bucket_widths(quotes),
        )
        .groupBy(*bar_keys)
        .agg(
            *ohlc_aggregates(),
            F.coalesce(twap, F.max("price")).alias("time_weighted_price")
        )
    )


def compute_exchange_spread(quotes: DataFrame) -> DataFrame:
    """Compute the NSE-BSE spread per symbol and day, and how often each exchange is higher."""
    return (
        _compute_spreads(quotes)
        .groupBy("symbol", "quote_date")
        .agg(
            F.count("*").alias("quotes"),
            F.count_if(F.col("nse") > F.col("bse")).alias("nse_higher"),
            F.count_if(F.col("bse") > F.col("nse")).alias("bse_higher"),
            F.avg("spread_bps").alias("mean_spread_bps"),
            F.max("spread_bps").alias("max_spread_bps"),
        )
    )


def compute_spread_quantiles(quotes: DataFrame) -> DataFrame:
    """Approximate each day's p50, p90 and p99 spread using mergeable sketches."""
    quantiles = F.percentile_approx("spread_bps", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        _compute_spreads(quotes)
        .groupBy("quote_date")
        .agg(F.count("*").alias("quotes"), quantiles.alias("q"))
        .selectExpr(
            "quote_date",
            "quotes",
            "q[0] AS p50_bps",
            "q[1] AS p90_bps",
            "q[2] AS p99_bps",
        )
    )


def find_stale_runs(quotes: DataFrame, min_quotes: int = 4) -> DataFrame:
    """Find runs of at least `min_quotes` consecutive equal prices per symbol and exchange."""
    series_keys = ["symbol", "exchange"]
    is_stale = F.col("length") >= min_quotes
    runs = find_equal_value_runs(
        unpivot_exchange_prices(quotes),
        series_keys,
        "quote_ts",
        "price",
        _compute_quote_bucket_widths(quotes),
        is_stale,
    )
    return runs.selectExpr(
        *series_keys, "first_ts", "last_ts", "length AS quotes", "price"
    )


def find_price_jumps(prices: DataFrame, threshold: float) -> DataFrame:
    """Find prices whose relative change from the symbol's previous price exceeds `threshold`.

    `prices` is the output of `get_nse_prices`.
    """
    return (
        with_previous(
            prices,
            ["symbol"],
            "quote_ts",
            "price",
            _compute_quote_bucket_widths(prices),
        )
        .selectExpr(
            "symbol",
            "quote_ts",
            "price",
            "previous.quote_ts AS previous_ts",
            "previous.price AS previous_price",
            "price / previous.price - 1 AS price_move",
        )
        .filter(F.abs("price_move") > threshold)
    )


def reconcile_with_history(
    quotes: DataFrame, prices: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Reconcile each day's last quote (NSE, falling back to BSE) with the historical price."""
    last_price = F.coalesce(
        F.max_by("nse", _quote_ts_if_priced("nse")),
        F.max_by("bse", _quote_ts_if_priced("bse")),
    )
    closes = (
        numeric_quotes(quotes)
        .groupBy("symbol", "quote_date")
        .agg(last_price.alias("quote_price"))
    )
    history = prices.selectExpr(
        "symbol", "date AS quote_date", "price AS history_price"
    )
    outcome = (
        F.when(F.col("quote_price").isNull(), "no_quote")
        .when(F.col("history_price").isNull(), "no_history")
        .when(F.abs("deviation") > tolerance, "mismatch")
        .otherwise("match")
    )
    return (
        closes.join(history, ["symbol", "quote_date"], "left")
        .withColumn("deviation", F.col("quote_price") / F.col("history_price") - 1)
        .withColumn("outcome", outcome)
    )


def _compute_quote_bucket_widths(quotes: DataFrame) -> DataFrame:
    return compute_bucket_widths(quotes, "symbol", "quote_ts")


def _quote_ts_if_priced(price_col: str) -> Column:
    """Return `quote_ts` where `price_col` is not null, otherwise null."""
    return F.when(F.col(price_col).isNotNull(), F.col("quote_ts"))


def _compute_spreads(quotes: DataFrame) -> DataFrame:
    """Return quotes priced on both exchanges, with the spread in basis points of the mid price."""
    dual_priced = numeric_quotes(quotes).dropna(subset=["bse", "nse"])
    return dual_priced.withColumn(
        "spread_bps", F.expr("20000 * abs(nse - bse) / (nse + bse)")
    )
