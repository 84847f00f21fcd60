"""Cross-source queries that join news, sentiment and prices, or monitor source health."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import news, sentiment
from tickloom.operators import health, impact, returns
from tickloom.plans.data import DataFolder
from tickloom.session import new_work_folder
from tickloom.sources import inputs, stores


def source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, throttled, late and duplicate calls per external source and day."""
    data = DataFolder(spark, data_dir)
    return health.compute_source_health(
        [
            health.normalize_call_log(
                data.read(inputs.HISTORY_RESPONSES), "history", "run_ts"
            ),
            health.normalize_call_log(
                data.read(inputs.QUOTE_RESPONSES), "quote", "run_ts"
            ),
            health.normalize_call_log(
                data.read(inputs.FEED_RESPONSES), "feed", "run_ts"
            ),
            health.normalize_call_log(
                data.read(inputs.PAGE_RESPONSES), "page", "fetched_at"
            ),
        ]
    )


def sentiment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the missing sentiment requests for tagged companies."""
    input_paths = DataFolder(spark, data_dir).locate(
        inputs.NEWS_REGISTRY, inputs.COMPANY_KEYWORDS, inputs.ARTICLE_REQUESTS
    )
    new_requests = sentiment.request_missing_sentiment(
        spark, *input_paths, new_work_folder(spark, "requests")
    )
    return new_requests.select("news_id", "symbol", "url", "company")


def company_sentiment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net news sentiment per ticker and day."""
    return DataFolder(spark, data_dir).daily_sentiment()


def news_quote_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a company's price change from just before each article to one hour after it."""
    data = DataFolder(spark, data_dir)
    mentions = impact.get_ticker_mentions(data.articles(), data.keywords)
    return impact.compute_quote_reaction(mentions, data.read(inputs.QUOTE_STORE))


def sentiment_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute abnormal returns around days with positive or negative news sentiment."""
    data = DataFolder(spark, data_dir)
    return impact.run_event_study(
        returns.compute_daily_returns(data.daily_prices()), data.daily_sentiment()
    )


def sentiment_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the next trading day's return on daily news sentiment, per sector."""
    data = DataFolder(spark, data_dir)
    returns_df = returns.with_daily_return(data.daily_prices())
    return impact.fit_next_day_returns(
        returns_df, data.daily_sentiment(), data.read(inputs.LISTINGS)
    )


def sentiment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest going long after positive news and short after negative news against the market."""
    data = DataFolder(spark, data_dir)
    return impact.run_backtest(
        returns.with_daily_return(data.daily_prices()), data.daily_sentiment()
    )


def company_daily_panel(
    spark: SparkSession, data_dir: str, panel: str | None = None
) -> DataFrame:
    """Publish price, return, news volume and sentiment per symbol and trading day.

    Overwrites the table at the `panel` path.
    """
    data = DataFolder(spark, data_dir)
    table = stores.company_panel(spark, panel or new_work_folder(spark, "panel"))
    table.replace(
        impact.build_daily_panel(
            returns.with_daily_return(data.daily_prices()),
            data.read(inputs.LISTINGS),
            impact.get_ticker_mentions(data.articles(), data.keywords),
            data.daily_sentiment(),
        )
    )
    return table.read()
