"""Queries over the raw quote responses and the quote store."""

from pyspark.sql import DataFrame, SparkSession
from tickloom.jobs import prices as jobs
from tickloom.operators import polls, quotes
from tickloom.plans.data import DataFolder
from tickloom.session import new_work_folder
from tickloom.sources.inputs import QUOTE_RESPONSES, QUOTE_STORE


def quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both exchanges' prices from the raw responses and return each poll's outcome."""
    table_path = new_work_folder(spark, "quotes")
    return jobs.ingest_quotes(spark, QUOTE_RESPONSES.path_in(data_dir), table_path)


def quote_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly polled quotes into a copy of the quote store."""
    table_path = new_work_folder(spark, "quotes")
    jobs.import_quotes(spark, QUOTE_STORE.path_in(data_dir), table_path)
    jobs.ingest_quotes(spark, QUOTE_RESPONSES.path_in(data_dir), table_path)
    return jobs.read_quotes(spark, table_path)


def quote_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive failed polls per symbol, with their recovery times."""
    return polls.find_outages(
        DataFolder(spark, data_dir).read_to_parse(QUOTE_RESPONSES)
    )


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest valid price on both exchanges and the age of its last quote."""
    return quotes.latest_quotes(DataFolder(spark, data_dir).read(QUOTE_STORE))


def quote_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily OHLC bars with time-weighted average prices per symbol and exchange."""
    return quotes.build_daily_bars(DataFolder(spark, data_dir).read(QUOTE_STORE))


def exchange_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and direction of the cross-exchange spread per symbol and day."""
    return quotes.compute_exchange_spread(DataFolder(spark, data_dir).read(QUOTE_STORE))


def spread_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily quantiles of the cross-exchange spread over all symbols."""
    return quotes.compute_spread_quantiles(
        DataFolder(spark, data_dir).read(QUOTE_STORE)
    )


def quote_stale_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive quotes with an unchanged price per symbol and exchange."""
    return quotes.find_stale_runs(DataFolder(spark, data_dir).read(QUOTE_STORE))


def quote_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's last quote with the daily price from the history service."""
    data = DataFolder(spark, data_dir)
    return quotes.reconcile_with_history(data.read(QUOTE_STORE), data.daily_prices())
