"""Parse raw price-history responses into daily prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import parse_finite_number
from tickloom.functions.parsing import with_columns_evaluated_once, with_parsed_json
from tickloom.functions.times import parse_iso_date
from tickloom.operators.skew import keep_last, split_by_frequency

HISTORY_BODY_SCHEMA = "struct<datasets: variant>"
DATASETS_SCHEMA = "array<struct<metric: variant, values: variant>>"
PAIRS_SCHEMA = "array<array<string>>"
PRICE_METRIC = "Price"

# Sort order for deduplicating prices per symbol and date; the last row is kept.
PRICE_PRECEDENCE = ("run_ts", "response_id", "pair_pos")
# Skew threshold: the maximum number of responses per symbol to shuffle to a single task.
MAX_SERIES_PER_SYMBOL = 32

_RESPONSE_COLUMNS = ("response_id", "stock_name", "run_ts", "refusal")


def parse_price_series(responses: DataFrame) -> DataFrame:
    """Parse each response's first price dataset into `pairs`, or set a `refusal` reason."""
    is_success = F.col("status_code").eqNullSafe(200)
    parsed = with_parsed_json(
        responses, "answer", F.when(is_success, F.col("body")), HISTORY_BODY_SCHEMA
    )

    def is_price_or_malformed(dataset: Column) -> Column:
        return dataset["metric"].isNull() | (
            dataset["metric"].try_cast("string") == PRICE_METRIC
        )

    with_matches = with_columns_evaluated_once(
        parsed,
        found=F.filter(
            F.col("answer.datasets").try_cast(DATASETS_SCHEMA), is_price_or_malformed
        ),
    )
    dataset = F.get("found", 0)
    rejection_reason = (
        F.when(~is_success, "fetch_failed")
        .when(F.col("answer").isNull(), "bad_json")
        .when(F.coalesce(F.array_size("found"), F.lit(0)) == 0, "no_prices")
        .when(dataset["metric"].isNull() | F.col("pairs").isNull(), "bad_dataset")
        .when(F.array_size("pairs") == 0, "no_prices")
    )
    pairs = F.when(
        dataset["metric"].isNotNull(), dataset["values"].try_cast(PAIRS_SCHEMA)
    )
    return with_columns_evaluated_once(with_matches, pairs=pairs).select(
        "response_id",
        "stock_name",
        "run_ts",
        "pairs",
        rejection_reason.alias("refusal"),
    )


def validate_series(responses: DataFrame) -> DataFrame:
    """Return each response's `refusal` reason, or its `dates` and `prices` (null where invalid).

    This takes twelve bytes per pair, so prefer it when shuffling or checkpointing price history.
    """
    return parse_price_series(responses).select(
        *_RESPONSE_COLUMNS,
        F.transform("pairs", lambda pair: parse_iso_date(F.get(pair, 0))).alias(
            "dates"
        ),
        F.transform("pairs", lambda pair: parse_finite_number(F.get(pair, 1))).alias(
            "prices"
        ),
    )


def deduplicate_series(responses: DataFrame) -> DataFrame:
    """Return the output of `validate_series`, deduplicated by `response_id`."""
    return validate_series(responses).dropDuplicates(["response_id"])


def validate_pairs(series: DataFrame) -> DataFrame:
    """Explode `validate_series` output into date-price rows with a nullable rejection `reason`.

    A fully rejected response yields one row with `pair_pos` -1. No shuffle is required.
    """
    pair = F.posexplode_outer(F.arrays_zip("dates", "prices")).alias("pair_pos", "pair")
    date = F.col("pair.dates")
    price = F.col("pair.prices")
    pair_error = F.when(date.isNull(), "bad_date").when(price.isNull(), "bad_price")
    return series.select(*_RESPONSE_COLUMNS, pair).select(
        "response_id",
        F.coalesce("pair_pos", F.lit(-1)).alias("pair_pos"),
        "stock_name",
        "run_ts",
        date.alias("date"),
        price.alias("price"),
        F.coalesce("refusal", pair_error).alias("reason"),
    )


def build_price_rows(pairs: DataFrame) -> DataFrame:
    """Return the valid rows from `validate_pairs`, with year and month partition columns."""
    return pairs.filter(F.col("reason").isNull()).select(
        "date", "price", "stock_name", "run_ts", *year_month_columns("date")
    )


def count_prices_per_symbol(pairs: DataFrame) -> DataFrame:
    """Count valid `prices` per symbol in `validate_pairs` output, with a `reason` if none."""
    price_count = F.count_if(F.isnull("reason"))
    reason = F.when(price_count == 0, F.min("reason"))
    return pairs.groupBy("stock_name").agg(
        price_count.alias("prices"), reason.alias("reason")
    )


def get_rejected_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct rejected rows from `validate_pairs`."""
    rejected = pairs.filter(F.col("reason").isNotNull())
    return rejected.select("response_id", "pair_pos", "stock_name", "reason").distinct()


def year_month_columns(date_col: str) -> list[Column]:
    """Return a date column's `year` (four digits) and `month` (two digits) as strings."""
    date_str = F.col(date_col).cast("string")
    return [
        F.substring(date_str, 1, 4).alias("year"),
        F.substring(date_str, 6, 2).alias("month"),
    ]


def daily_prices(responses: DataFrame) -> DataFrame:
    """Return the latest positive price per symbol and date, with its lineage columns.

    The result is partitioned by symbol, so per-symbol windows need no shuffle. Series are shuffled
    as arrays, which is far smaller than one row per price. A hot symbol's series could overload
    a task and mostly overlap, so they are first reduced map-side to one price per day.
    """

    def get_latest_prices(prices: DataFrame) -> DataFrame:
        return keep_last(prices, ["symbol", "date"], PRICE_PRECEDENCE)

    cold_responses, hot_responses = split_by_frequency(
        responses, "stock_name", MAX_SERIES_PER_SYMBOL
    )
    candidates = _extract_positive_prices(
        _validate_fetched_series(cold_responses).repartition("stock_name")
    )
    if hot_responses is not None:
        hot_prices = get_latest_prices(
            _extract_positive_prices(_validate_fetched_series(hot_responses))
        )
        candidates = candidates.unionByName(hot_prices.repartition("symbol"))
    return get_latest_prices(candidates)


def find_price_revisions(responses: DataFrame) -> DataFrame:
    """Find prices that changed since the previous run covering the same symbol and date."""
    prices = _extract_positive_prices(_validate_fetched_series(responses))
    prices_per_run = keep_last(
        prices, ["symbol", "date", "run_ts"], ["response_id", "pair_pos"]
    )
    run_window = Window.partitionBy("symbol", "date").orderBy("run_ts")
    return (
        prices_per_run.select(
            "symbol",
            "date",
            "run_ts",
            F.lag("run_ts").over(run_window).alias("previous_run_ts"),
            F.lag("price").over(run_window).alias("old_price"),
            F.col("price").alias("new_price"),
        )
        .filter(F.col("new_price") != F.col("old_price"))
        .withColumn("price_ratio", F.col("new_price") / F.col("old_price"))
    )


def _validate_fetched_series(responses: DataFrame) -> DataFrame:
    return validate_series(responses.filter(F.col("status_code") == 200))


def _extract_positive_prices(series: DataFrame) -> DataFrame:
    pairs = validate_pairs(series)
    return pairs.filter(F.col("date").isNotNull() & (F.col("price") > 0)).select(
        F.col("stock_name").alias("symbol"), "date", "price", *PRICE_PRECEDENCE
    )
