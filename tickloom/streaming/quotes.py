"""Streaming jobs for the quote table, hourly bars and price alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import utc_date, utc_hour, utc_month
from tickloom.operators import polls
from tickloom.operators.quotes import ohlc_aggregates, get_nse_prices, find_price_jumps
from tickloom.operators.skew import keep_last
from tickloom.sources import inputs, stores
from tickloom.streaming.batches import start, make_stateful_handler

_BAR_MERGE_EXPRESSIONS = {
    "quotes": "stored.quotes + if(stored.batch_id = batch_id, 0, quotes)",
    "open_price": "if(open_ts < stored.open_ts, open_price, stored.open_price)",
    "high_price": "greatest(high_price, stored.high_price)",
    "low_price": "least(low_price, stored.low_price)",
    "close_price": "if(close_ts > stored.close_ts, close_price, stored.close_price)",
    "open_ts": "least(open_ts, stored.open_ts)",
    "close_ts": "greatest(close_ts, stored.close_ts)",
}


def stream_quotes(
    spark: SparkSession,
    responses: str,
    quotes: str,
    checkpoint: str,
    max_attempts: int = polls.MAX_ATTEMPTS,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert poll responses into the quote table. Attempts may arrive in any order.

    The table records which response each row came from, so the query has no state that could
    grow, and a higher-precedence response replaces a row no matter how late it arrives.
    """
    table = stores.quotes(spark, quotes)

    def upsert_quotes(attempts_df: DataFrame, batch_id: int) -> None:
        outcomes_df = polls.resolve_poll_outcomes(
            inputs.ensure_parallelism(attempts_df), max_attempts
        )
        answered_df = outcomes_df.dropna(subset="attempt")
        table.upsert(polls.with_quote_date(answered_df), polls.response_precedence())

    stream_df = inputs.QUOTE_RESPONSES.stream(spark, responses, files_per_batch)
    return start(
        stream_df.filter(F.col("status_code") == 200),
        upsert_quotes,
        checkpoint,
        interval,
    )


def stream_hourly_bars(
    spark: SparkSession,
    quotes: str,
    bars: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain hourly NSE OHLC bars from incoming quotes, updating past bars with late data.

    Each batch's partial bars are merged into the stored bars. A bar records the last batch ID
    merged into it, so replays do not double-count. This ties the table to this checkpoint.
    """
    table = stores.hourly_bars(spark, bars)
    merge_exprs = {name: F.expr(sql) for name, sql in _BAR_MERGE_EXPRESSIONS.items()}

    def upsert_bars(prices_df: DataFrame, batch_id: int) -> None:
        ts_aggs = [
            F.min("quote_ts").alias("open_ts"),
            F.max("quote_ts").alias("close_ts"),
        ]
        by_hour = prices_df.groupBy("symbol", utc_hour("quote_ts").alias("hour_start"))
        metadata_cols = {"batch_id": F.lit(batch_id), "day": utc_date("hour_start")}
        table.upsert(
            by_hour.agg(*ohlc_aggregates(), *ts_aggs).withColumns(metadata_cols),
            combine=merge_exprs,
        )

    stream_df = get_nse_prices(
        inputs.QUOTE_STORE.stream(spark, quotes, files_per_batch)
    )
    return start(stream_df, upsert_bars, checkpoint, interval)


def stream_price_alerts(
    spark: SparkSession,
    quotes: str,
    alerts: str,
    checkpoint: str,
    threshold: float = 0.02,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Emit one alert for each NSE price that moves by more than `threshold` from the previous one.

    Quotes must arrive in timestamp order across batches, but may be unordered within a batch.
    """
    table = stores.price_alerts(spark, alerts)

    def upsert_alerts(prices_df: DataFrame, last_prices_df: DataFrame) -> DataFrame:
        combined_df = prices_df.unionByName(last_prices_df)
        table.upsert(
            find_price_jumps(combined_df, threshold).withColumn(
                "month", utc_month("quote_ts")
            )
        )
        return keep_last(combined_df, ["symbol"], ["quote_ts"])

    stream_df = get_nse_prices(
        inputs.QUOTE_STORE.stream(spark, quotes, files_per_batch)
    )
    batch_handler = make_stateful_handler(
        upsert_alerts, checkpoint, "symbol string, quote_ts timestamp, price double"
    )
    return start(stream_df, batch_handler, checkpoint, interval)
