"""Queries over the raw price history responses."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import prices as jobs
from tickloom.learning import prices as learning
from tickloom.operators import history, market, returns
from tickloom.plans.data import DataFolder
from tickloom.session import new_work_folder
from tickloom.sources.inputs import HISTORY_RESPONSES, LISTINGS


def history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid [date, price] pairs into a table partitioned by year and month."""
    responses_path = HISTORY_RESPONSES.path_in(data_dir)
    output_dir = new_work_folder(spark, "history")
    return jobs.load_history(
        spark, responses_path, f"{output_dir}/prices", f"{output_dir}/quarantine"
    ).drop("run_ts")


def history_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses and [date, price] pairs, recording the rejection reason."""
    quarantine_path = new_work_folder(spark, "history-quarantine")
    return jobs.quarantine_history(
        spark, HISTORY_RESPONSES.path_in(data_dir), quarantine_path
    )


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping history runs, keeping the latest price per symbol and day."""
    table_path = new_work_folder(spark, "daily-prices")
    return jobs.merge_daily_prices(
        spark, HISTORY_RESPONSES.path_in(data_dir), table_path
    )


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices revised by a later run, such as provisional closes and split adjustments."""
    return history.find_price_revisions(
        DataFolder(spark, data_dir).read_to_parse(HISTORY_RESPONSES)
    )


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days to backfill for each symbol."""
    return market.find_history_gaps(DataFolder(spark, data_dir).daily_prices())


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily return, cumulative growth and drawdown per symbol."""
    return returns.compute_growth_and_drawdown(
        DataFolder(spark, data_dir).daily_prices()
    )


def price_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and rolling volatility per symbol and trading day."""
    return returns.compute_indicators(DataFolder(spark, data_dir).daily_prices())


def monthly_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OHLC prices, mean price and return per symbol and calendar month."""
    return returns.build_monthly_summary(DataFolder(spark, data_dir).daily_prices())


def price_trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and flag trend reversals."""
    return returns.compute_trend_signals(DataFolder(spark, data_dir).daily_prices())


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each trading day."""
    data = DataFolder(spark, data_dir)
    return market.top_movers(
        returns.compute_daily_returns(data.daily_prices()), data.read(LISTINGS)
    )


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted daily index per sector, with advancers and decliners."""
    data = DataFolder(spark, data_dir)
    return market.compute_sector_index(
        returns.compute_daily_returns(data.daily_prices()), data.read(LISTINGS)
    )


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta relative to the market."""
    return market.compute_market_beta(
        returns.compute_daily_returns(DataFolder(spark, data_dir).daily_prices())
    )


def peer_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise correlation of daily returns within each peer group."""
    data = DataFolder(spark, data_dir)
    return market.peer_correlation(
        returns.compute_daily_returns(data.daily_prices()), data.read(LISTINGS)
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to forecast each symbol's volatility over the next five trading days."""
    returns_df = returns.with_daily_return(DataFolder(spark, data_dir).daily_prices())
    return learning.forecast_volatility(
        returns_df, new_work_folder(spark, "volatility-model")
    )


def price_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the symbols into five clusters of similar return and risk."""
    returns_df = returns.compute_daily_returns(
        DataFolder(spark, data_dir).daily_prices()
    )
    return learning.cluster_symbols(
        returns_df, new_work_folder(spark, "behaviour-model")
    )
