"""Measure the impact of news on prices."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import linear_regression
from tickloom.functions.text import normalize_ticker
from tickloom.functions.times import MICROS_PER_HOUR, micros_between, utc_date
from tickloom.operators.market import with_market_return, with_sector
from tickloom.operators.quotes import get_nse_prices
from tickloom.operators.returns import symbol_date_window
from tickloom.operators.sequences import (
    compute_bucket_widths,
    asof_join,
    cumulative_window,
)
from tickloom.operators.skew import salted_join, broadcast_or_salted_join
from tickloom.operators.tagging import mentions
from tickloom.session import materialize


def get_ticker_mentions(articles: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return the articles' mentions, with `symbol` normalized to match the price tables."""
    return mentions(articles, keywords.withColumn("symbol", normalize_ticker("symbol")))


def compute_quote_reaction(
    ticker_mentions: DataFrame,
    quotes: DataFrame,
    after_hours: int = 1,
    tolerance_hours: int = 96,
) -> DataFrame:
    """Look up the NSE price just before each ticker mention and `after_hours` later.

    Quotes more than `tolerance_hours` away from the article are ignored.
    """
    # Articles from the same run share a timestamp, so look up each (symbol, time) only once.
    ticker_mentions = materialize(ticker_mentions).withColumn(
        "event", F.struct("symbol", "retrieved_at")
    )
    retrieved_at = F.col("event.retrieved_at")
    horizon_ts = F.timestamp_micros(
        F.unix_micros(retrieved_at) + after_hours * MICROS_PER_HOUR
    )
    lookups = (
        ticker_mentions.select("event")
        .distinct()
        .select(
            "*",
            "event.symbol",
            F.explode(F.array(retrieved_at, horizon_ts)).alias("quote_ts"),
        )
    )

    def null_outside_tolerance(quote: Column) -> Column:
        gap_micros = F.abs(micros_between(retrieved_at, quote["quote_ts"]))
        return F.when(gap_micros <= tolerance_hours * MICROS_PER_HOUR, quote)

    prices = get_nse_prices(
        _filter_quotes_near_mentions(quotes, ticker_mentions, tolerance_hours)
    )
    bucket_widths = compute_bucket_widths(quotes, "symbol", "quote_ts")
    event_quotes = (
        asof_join(lookups, prices, "symbol", "quote_ts", "price", bucket_widths)
        .groupBy("event")
        .agg(
            F.min_by(null_outside_tolerance(F.col("before")), "quote_ts").alias(
                "before"
            ),
            F.max_by(null_outside_tolerance(F.col("after")), "quote_ts").alias("after"),
        )
    )
    return salted_join(
        ticker_mentions.select("news_id", "event"), event_quotes, "event", "news_id"
    ).selectExpr(
        "news_id",
        "event.symbol AS ticker",
        "event.retrieved_at",
        "before.quote_ts AS before_ts",
        "before.price AS before_price",
        "after.quote_ts AS after_ts",
        "after.price AS after_price",
        "after.price / before.price - 1 AS price_move",
    )


def build_daily_panel(
    returns: DataFrame,
    listings: DataFrame,
    ticker_mentions: DataFrame,
    sentiment: DataFrame,
) -> DataFrame:
    """Build a panel of price, return, news volume and sentiment per symbol and trading day.

    News from days without a price rolls forward to the symbol's next trading day.
    """
    mention_counts = ticker_mentions.groupBy(
        "symbol", utc_date("retrieved_at").alias("date")
    ).agg(F.count("*").alias("mentions"))
    sentiment_counts = _select_by_symbol_and_date(
        sentiment, "articles AS scored_articles", "positive", "negative"
    )
    news = mention_counts.unionByName(sentiment_counts, allowMissingColumns=True)
    count_cols = ["mentions", "scored_articles", "positive", "negative"]
    return (
        _align_to_trading_days(returns, news)
        .groupBy(
            "symbol",
            "trading_day.date",
            "trading_day.price",
            "trading_day.daily_return",
        )
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols])
        .join(listings.select("symbol", "sector"), "symbol", "left")
        .select("symbol", "date", "sector", "price", "daily_return", *count_cols)
        .withColumn(
            "net_sentiment", F.expr("try_divide(positive - negative, scored_articles)")
        )
    )


def run_event_study(
    returns: DataFrame, sentiment: DataFrame, days_before: int = 3, days_after: int = 5
) -> DataFrame:
    """Compute mean excess returns over the market by trading day around positive and negative news."""
    excess_return = F.col("daily_return") - F.col("market_return")
    offset_returns = [
        F.lead(excess_return, offset).over(symbol_date_window())
        for offset in range(-days_before, days_after + 1)
    ]
    trading_days = with_market_return(returns).select(
        "symbol", "date", F.array(*offset_returns).alias("around")
    )
    events = _select_by_symbol_and_date(
        sentiment.filter(F.col("net_sentiment") != 0),
        "if(net_sentiment > 0, 'positive', 'negative') AS direction",
    )
    running_window = cumulative_window(
        Window.partitionBy("direction").orderBy("day_offset")
    )
    return (
        _align_to_trading_days(trading_days, events)
        .dropna(subset="direction")
        .select(
            "direction", F.posexplode("trading_day.around").alias("place", "excess")
        )
        .dropna(subset="excess")
        .groupBy("direction", (F.col("place") - days_before).alias("day_offset"))
        .agg(F.count("*").alias("events"), F.avg("excess").alias("mean_excess"))
        .withColumn("cumulative_excess", F.sum("mean_excess").over(running_window))
    )


def fit_next_day_returns(
    returns: DataFrame,
    sentiment: DataFrame,
    listings: DataFrame,
    max_gap_days: int = 5,
    min_observations: int = 10,
) -> DataFrame:
    """Fit a linear regression of the next trading day's return on daily sentiment, per sector."""
    news = _select_by_symbol_and_date(sentiment, "news_date", "net_sentiment")
    observations = (
        _align_to_trading_days(returns, news.withColumn("date", F.date_add("date", 1)))
        .filter(F.date_diff("trading_day.date", "news_date") <= max_gap_days)
        .select("symbol", "net_sentiment", "trading_day.daily_return")
        .filter(F.col("daily_return").isNotNull())
    )
    return (
        with_sector(observations, listings)
        .groupBy("sector")
        .agg(
            F.count("*").alias("observations"),
            linear_regression("daily_return", "net_sentiment").alias("fit"),
        )
        .filter(F.col("observations") >= min_observations)
        .select("sector", "observations", "fit.*")
    )


def run_backtest(
    returns: DataFrame, sentiment: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Backtest a long-short sentiment strategy against the market, ignoring transaction costs.

    On each trading day, go long a symbol if its news over the previous `lookback_days` was net
    positive, and short if it was net negative. Positions close on the symbol's next trading day.
    """
    # Partition both sides by symbol so that the union is too, and returns are not reshuffled.
    signals = _select_by_symbol_and_date(
        sentiment, "positive - negative AS tone"
    ).repartition("symbol")
    symbol_window = Window.partitionBy("symbol").orderBy(F.unix_date("date"))
    position = F.col("held")
    portfolio_returns = (
        returns.unionByName(signals, allowMissingColumns=True)
        .withColumn(
            "side",
            F.signum(
                F.sum("tone").over(symbol_window.rangeBetween(-lookback_days, -1))
            ),
        )
        .filter(F.isnull("tone"))
        .withColumn("held", F.lag("side").over(symbol_window))
        .groupBy("date")
        .agg(
            F.count_if(position > 0).alias("longs"),
            F.count_if(position < 0).alias("shorts"),
            F.avg(F.when(position != 0, position * F.col("daily_return"))).alias(
                "strategy_return"
            ),
            F.avg("daily_return").alias("market_return"),
        )
        .filter("longs + shorts > 0")
    )
    # An unpartitioned window is safe here because there is only one row per date.
    running_window = cumulative_window(Window.orderBy("date"))
    return portfolio_returns.select(
        "*",
        F.product(1 + F.col("strategy_return"))
        .over(running_window)
        .alias("strategy_value"),
        F.product(1 + F.col("market_return"))
        .over(running_window)
        .alias("market_value"),
    )


def _filter_quotes_near_mentions(
    quotes: DataFrame, ticker_mentions: DataFrame, tolerance_hours: int
) -> DataFrame:
    """Keep quotes from dates within `tolerance_hours` (rounded up to days) of a symbol's mentions."""
    mention_date = utc_date("retrieved_at")
    tolerance_days = math.ceil(tolerance_hours / 24)
    nearby_dates = F.explode(
        F.sequence(
            F.date_sub(mention_date, tolerance_days),
            F.date_add(mention_date, tolerance_days),
        )
    ).alias("day")
    join_key = F.struct("symbol", "day").alias("symbol_day")
    required_keys = materialize(
        ticker_mentions.select("symbol", nearby_dates).select(join_key).distinct()
    )
    keyed_quotes = quotes.withColumn("day", utc_date("quote_ts")).select(
        *quotes.columns, join_key
    )
    return broadcast_or_salted_join(
        keyed_quotes, required_keys, "symbol_day", "quote_ts", required_keys.count()
    ).drop("symbol_day")


def _select_by_symbol_and_date(sentiment: DataFrame, *expressions: str) -> DataFrame:
    return sentiment.selectExpr("ticker AS symbol", "news_date AS date", *expressions)


def _align_to_trading_days(trading_days: DataFrame, news: DataFrame) -> DataFrame:
    """Add `trading_day` to `news`: the symbol's first `trading_days` row on or after the news date.

    Each `trading_days` row also appears once on its own, with null news columns. Both inputs have
    at most a few rows per symbol and date, so the number of dates bounds the window size.
    """
    trading_day = F.struct(*[name for name in trading_days.columns if name != "symbol"])
    backfill_window = Window.partitionBy("symbol").orderBy(F.desc("date"))
    return (
        trading_days.select("symbol", "date", trading_day.alias("trading_day"))
        .unionByName(news, allowMissingColumns=True)
        .withColumn(
            "trading_day", F.last("trading_day", ignorenulls=True).over(backfill_window)
        )
        .dropna(subset="trading_day")
    )
