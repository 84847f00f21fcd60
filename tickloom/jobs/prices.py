"""Jobs that load landed price history and quote responses into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import history, polls
from tickloom.session import materialize
from tickloom.sources import inputs, stores


def load_history(
    spark: SparkSession,
    responses: str,
    dataset: str,
    quarantine: str,
    allow_empty: bool = False,
) -> DataFrame:
    """Overwrite the price history with the prices from all landed responses and return it.

    Invalid records are written to `quarantine` with a reject reason. If there are no valid
    prices, the existing dataset is kept unless `allow_empty` is set.
    """
    responses_df = inputs.ensure_parallelism(
        inputs.HISTORY_RESPONSES.read(spark, responses)
    )
    store_history(responses_df, dataset, quarantine, allow_empty)
    return stores.price_history(spark, dataset).read()


def store_history(
    responses_df: DataFrame, dataset: str, quarantine: str, allow_empty: bool = False
) -> DataFrame:
    """Load `responses_df` as in `load_history` and return all pairs with validation results."""
    spark = responses_df.sparkSession
    pairs_df = history.validate_pairs(
        materialize(history.deduplicate_series(responses_df))
    )
    stores.history_quarantine(spark, quarantine).upsert(
        history.get_rejected_pairs(pairs_df)
    )
    stores.price_history(spark, dataset).replace(
        history.build_price_rows(pairs_df), allow_empty
    )
    return pairs_df


def quarantine_history(
    spark: SparkSession, responses: str, quarantine: str
) -> DataFrame:
    """Validate landed histories without loading, then update and return the quarantine table."""
    responses_df = inputs.ensure_parallelism(
        inputs.HISTORY_RESPONSES.read(spark, responses)
    )
    table = stores.history_quarantine(spark, quarantine)
    table.upsert(
        history.get_rejected_pairs(
            history.validate_pairs(history.validate_series(responses_df))
        )
    )
    return table.read()


def refresh_history(spark: SparkSession, responses: str, dataset: str) -> DataFrame:
    """Overwrite the price history with the latest run that has valid prices and return it.

    Each run is a full snapshot, so runs are tried newest first and older ones are never parsed
    once one succeeds. Runs older than the stored snapshot are ignored.
    """
    table = stores.price_history(spark, dataset)
    run_micros = F.unix_micros("run_ts")
    candidates_df = inputs.HISTORY_RESPONSES.read(spark, responses).filter(
        F.col("status_code") == 200
    )
    stored_run = table.read().select(run_micros).first()
    if stored_run:
        candidates_df = candidates_df.filter(
            F.col("run_ts") >= F.timestamp_micros(F.lit(stored_run[0]))
        )
    while (
        latest_micros := candidates_df.agg(F.max(run_micros)).first()[0]
    ) is not None:
        run_ts = F.timestamp_micros(F.lit(latest_micros))
        run_df = history.deduplicate_series(
            inputs.ensure_parallelism(candidates_df.filter(F.col("run_ts") == run_ts))
        )
        if table.replace(
            history.build_price_rows(history.validate_pairs(run_df)), allow_empty=False
        ):
            break
        candidates_df = candidates_df.filter(F.col("run_ts") < run_ts)
    return table.read()


def merge_daily_prices(spark: SparkSession, responses: str, prices: str) -> DataFrame:
    """Upsert landed histories into the daily prices table and return the table.

    The latest run takes precedence, regardless of the order in which runs are merged.
    """
    responses_df = inputs.ensure_parallelism(
        inputs.HISTORY_RESPONSES.read(spark, responses)
    )
    prices_df = history.daily_prices(responses_df).select(
        "*", *history.year_month_columns("date")
    )
    table = stores.daily_prices(spark, prices)
    table.upsert(prices_df, history.PRICE_PRECEDENCE)
    return table.read().select("symbol", "date", "price", "run_ts")


def import_quotes(spark: SparkSession, source: str, quotes: str) -> None:
    """Upsert quotes from plain Parquet into the quote table."""
    table = stores.quotes(spark, quotes)
    table.upsert(polls.with_quote_date(spark.read.schema(table.schema).parquet(source)))


def ingest_quotes(
    spark: SparkSession,
    responses: str,
    quotes: str,
    max_attempts: int = polls.MAX_ATTEMPTS,
) -> DataFrame:
    """Upsert prices from successful polls into the quote table and return every poll's outcome."""
    attempts_df = inputs.ensure_parallelism(
        inputs.QUOTE_RESPONSES.read(spark, responses)
    )
    return store_quotes(attempts_df, quotes, max_attempts)


def store_quotes(attempts_df: DataFrame, quotes: str, max_attempts: int) -> DataFrame:
    """Ingest `attempts_df` as in `ingest_quotes` and return every poll's outcome."""
    outcomes_df = materialize(polls.resolve_poll_outcomes(attempts_df, max_attempts))
    successful_df = polls.with_quote_date(outcomes_df.filter(F.isnull("error")))
    stores.quotes(attempts_df.sparkSession, quotes).upsert(successful_df)
    return outcomes_df.select(*polls.QUOTE_COLUMNS, "error")


def read_quotes(spark: SparkSession, quotes: str) -> DataFrame:
    """Read the current quotes from the quote table."""
    quotes_df = stores.quotes(spark, quotes).read()
    return quotes_df.filter(F.col("last_updated").isNotNull()).select(
        *polls.QUOTE_COLUMNS
    )
