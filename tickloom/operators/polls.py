"""Resolve raw quote attempts into one outcome per poll, keyed by (symbol, run_ts)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.parsing import variant_to_text, with_parsed_json
from tickloom.functions.times import utc_date
from tickloom.operators.sequences import find_equal_value_runs, compute_bucket_widths
from tickloom.operators.skew import keep_last

QUOTE_BODY_SCHEMA = "struct<currentPrice: variant>"
EXCHANGE_PRICES_SCHEMA = "struct<BSE: variant, NSE: variant>"
MAX_ATTEMPTS = 3

# Default price for an exchange missing from the response, and error messages for failed polls.
DEFAULT_PRICE = "0.0"
RETRIES_EXCEEDED = "Max retries exceeded"
BAD_RESPONSE = "Bad response"

QUOTE_COLUMNS = ("symbol", "quote_ts", "bse_price", "nse_price", "last_updated")


def response_precedence() -> list[Column]:
    """Return sort keys that put a poll's preferred response last: earliest attempt, then latest call."""
    return [-F.col("attempt"), F.col("response_id")]


def resolve_poll_outcomes(
    attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return one row per poll with both prices as raw strings, or an `error`.

    `attempt` and `response_id` identify the selected response; `attempt` is null if no attempt
    succeeded. Bodies are parsed before the shuffle so that it carries only the prices.
    """
    is_success = (F.col("status_code") == 200) & F.col("attempt").between(
        1, max_attempts
    )
    parsed = with_parsed_json(
        attempts, "answer", F.when(is_success, F.col("body")), QUOTE_BODY_SCHEMA
    )
    current_price = F.col("answer.currentPrice")
    prices = F.col("prices")
    is_valid = F.col("answer").isNotNull() & (
        current_price.isNull() | prices.isNotNull()
    )
    candidates = parsed.withColumn(
        "prices", current_price.try_cast(EXCHANGE_PRICES_SCHEMA)
    ).select(
        "symbol",
        F.col("run_ts").alias("quote_ts"),
        F.when(is_valid, variant_to_text(prices["BSE"], DEFAULT_PRICE)).alias(
            "bse_price"
        ),
        F.when(is_valid, variant_to_text(prices["NSE"], DEFAULT_PRICE)).alias(
            "nse_price"
        ),
        is_valid.alias("usable"),
        F.when(is_success, F.col("attempt")).alias("attempt"),
        "response_id",
    )
    error = F.when(F.col("attempt").isNull(), RETRIES_EXCEEDED).when(
        ~F.col("usable"), BAD_RESPONSE
    )
    return (
        keep_last(candidates, ["symbol", "quote_ts"], response_precedence())
        .withColumn("last_updated", F.when(F.col("usable"), F.col("quote_ts")))
        .select(*QUOTE_COLUMNS, error.alias("error"), "attempt", "response_id")
    )


def with_quote_date(quotes: DataFrame) -> DataFrame:
    """Add the `quote_date` partition column, the UTC date of `quote_ts`."""
    return quotes.withColumn("quote_date", utc_date("quote_ts"))


def find_outages(attempts: DataFrame, min_polls: int = 2) -> DataFrame:
    """Find runs of at least `min_polls` consecutive failed polls per symbol, with recovery times."""
    flagged_polls = resolve_poll_outcomes(attempts).select(
        "symbol",
        "quote_ts",
        F.col("error").isNotNull().alias("failed"),
        F.col("error")
        .eqNullSafe(RETRIES_EXCEEDED)
        .cast("long")
        .alias("exhausted_polls"),
    )
    bucket_widths = compute_bucket_widths(attempts, "symbol", "run_ts")
    is_outage = F.col("failed") & (F.col("length") >= min_polls)
    outages = find_equal_value_runs(
        flagged_polls,
        ["symbol"],
        "quote_ts",
        "failed",
        bucket_widths,
        is_outage,
        ["exhausted_polls"],
    )
    return outages.select(
        "symbol",
        "first_ts",
        "last_ts",
        F.col("length").alias("failed_polls"),
        "exhausted_polls",
        F.col("next_ts").alias("recovered_ts"),
    )
