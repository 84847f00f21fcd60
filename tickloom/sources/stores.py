"""Output table definitions: schemas, primary keys and partition columns."""

from pyspark.sql import SparkSession

from tickloom.sources.inputs import NEWS_REGISTRY, QUOTE_STORE
from tickloom.sources.tables import KeyedTable, Table

_TAGGED_ARTICLE_SCHEMA = f"{NEWS_REGISTRY.schema}, related_companies array<string>, matched_keywords array<string>"


def price_history(spark: SparkSession, path: str) -> Table:
    """Return the table of prices from the latest history load, as reported by the service."""
    schema = "date date, price double, stock_name string, run_ts timestamp, year string, month string"
    return Table(spark, path, schema, partition_by=["year", "month"])


def history_quarantine(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of rejected history responses (`pair_pos` = -1) and [date, price] pairs."""
    schema = "response_id bigint, pair_pos int, stock_name string, reason string"
    return KeyedTable(spark, path, schema, key=["response_id", "pair_pos"])


def daily_prices(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of prices per symbol and day, merged from all history runs, with lineage."""
    schema = (
        "symbol string, date date, price double, run_ts timestamp, response_id bigint, "
        "pair_pos int, year string, month string"
    )
    return KeyedTable(
        spark, path, schema, key=["symbol", "date"], partition_by=["year", "month"]
    )


def quotes(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of both exchanges' raw price strings per symbol and poll, with lineage.

    A row with a null `last_updated` is a tombstone for a quote invalidated by a late response.
    """
    schema = f"{QUOTE_STORE.schema}, attempt int, response_id bigint, quote_date date"
    return KeyedTable(
        spark, path, schema, key=["symbol", "quote_ts"], partition_by=["quote_date"]
    )


def news_registry(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of all ingested articles. Tags are null for articles imported untagged."""
    return KeyedTable(spark, path, _TAGGED_ARTICLE_SCHEMA, key=["news_id"])


def news_archive(spark: SparkSession, path: str) -> Table:
    """Return the table of archived articles, partitioned by ingestion date."""
    schema = f"{_TAGGED_ARTICLE_SCHEMA}, ingestion_ts timestamp, year int, month int, day int"
    return Table(spark, path, schema, partition_by=["year", "month", "day"])


def news_quarantine(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of rejected feed items and responses with no items (`item_pos` = -1)."""
    schema = (
        "response_id bigint, item_pos int, feed_url string, run_ts timestamp, status_code int, "
        "reason string, title string, link string, pub_date string, description string, "
        "item_state string, run_date date"
    )
    key = ["response_id", "item_pos"]
    return KeyedTable(spark, path, schema, key, partition_by=["run_date"])


def link_sketches(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of daily HyperLogLog link sketches, mergeable over any date range."""
    return KeyedTable(
        spark, path, "run_date date, items bigint, links binary", key=["run_date"]
    )


def checked_requests(spark: SparkSession, path: str) -> Table:
    """Return the table of requests from the latest page download, partitioned by `outcome`."""
    schema = (
        "request_id bigint, url string, company string, outcome string, page_status int, "
        "html_length int"
    )
    return Table(spark, path, schema, partition_by=["outcome"])


def sentiment(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of ensemble predictions by URL and time, with results by classifier name."""
    schema = """
        url string, analysed_at timestamp, request_id bigint, company string, final_label string,
        final_score decimal(5,4), final_confidence string, text_snippet string,
        model_results map<string, struct<
            model_id: string, status: string, label: string, score: decimal(5,4),
            confidence: string, error: string, raw_response: string
        >>,
        month date
    """
    return KeyedTable(
        spark, path, schema, key=["url", "analysed_at"], partition_by=["month"]
    )


def company_panel(spark: SparkSession, path: str) -> Table:
    """Return the table of price, return, news volume and sentiment per symbol and trading day."""
    schema = (
        "symbol string, date date, sector string, price double, daily_return double, "
        "mentions bigint, scored_articles bigint, positive bigint, negative bigint, "
        "net_sentiment double"
    )
    return Table(spark, path, schema)


def hourly_bars(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of hourly OHLC bars per symbol, with state for incremental merges."""
    schema = (
        "symbol string, hour_start timestamp, quotes bigint, open_price double, high_price double, "
        "low_price double, close_price double, open_ts timestamp, close_ts timestamp, "
        "batch_id bigint, day date"
    )
    return KeyedTable(
        spark, path, schema, key=["symbol", "hour_start"], partition_by=["day"]
    )


def price_alerts(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of price jump alerts, each with the current and previous quote."""
    schema = (
        "symbol string, quote_ts timestamp, price double, previous_ts timestamp, "
        "previous_price double, price_move double, month date"
    )
    return KeyedTable(
        spark, path, schema, key=["symbol", "quote_ts"], partition_by=["month"]
    )


def news_bursts(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of news bursts per company, including ongoing bursts."""
    schema = "symbol string, first_at timestamp, last_at timestamp, articles bigint, month date"
    return KeyedTable(
        spark, path, schema, key=["symbol", "first_at"], partition_by=["month"]
    )


def live_verdicts(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of ensemble predictions per request, based on the votes received so far."""
    schema = (
        "request_id bigint, url string, votes int, final_label string, final_score double, "
        "final_confidence string, day date"
    )
    return KeyedTable(spark, path, schema, key=["request_id"], partition_by=["day"])


def ballots(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each classifier's latest response per request.

    `url` is null until the request itself arrives.
    """
    schema = """
        request_id bigint, url string, day date,
        answers array<struct<
            response_id: bigint, raw_label: string, raw_score: double, error: string,
            raw_response: string
        >>,
        block int
    """
    return KeyedTable(spark, path, schema, key=["request_id"], partition_by=["block"])
