"""Match sentiment requests, which name a company in free text, to tagged articles and tickers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import normalize_ticker
from tickloom.functions.times import utc_date
from tickloom.operators.pages import has_url
from tickloom.operators.predictions import LABELS
from tickloom.operators.skew import keep_first, keep_last
from tickloom.operators.tagging import find_keyword_matches, with_company_symbol

# Sort order for deduplicating requests for the same article and company; the last one is kept.
REQUEST_ORDER = ("requested_at", "request_id")


def daily_sentiment(verdicts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Compute daily label counts and net sentiment per ticker, counting each article once a day."""
    labelled = verdicts.filter(has_url() & F.col("final_label").isin(*LABELS)).select(
        "url", "company", "final_label", *REQUEST_ORDER
    )
    ticker_labels = with_company_symbol(labelled, keywords).select(
        normalize_ticker("symbol").alias("ticker"),
        utc_date("requested_at").alias("news_date"),
        "url",
        "final_label",
        *REQUEST_ORDER,
    )
    return (
        keep_last(ticker_labels, ["ticker", "news_date", "url"], REQUEST_ORDER)
        .groupBy("ticker", "news_date")
        .agg(
            F.count("*").alias("articles"),
            *[
                F.count_if(F.col("final_label") == label).alias(label)
                for label in LABELS
            ],
        )
        .withColumn("net_sentiment", F.expr("(positive - negative) / articles"))
    )


def build_request_backlog(
    articles: DataFrame, keywords: DataFrame, requests: DataFrame
) -> DataFrame:
    """Build a request (`url`, `company`) for each article and tagged company that has none yet.

    `company` is the company's longest matching keyword in the article.
    """
    matches = find_keyword_matches(articles, keywords.dropna(subset="symbol"), ["link"])
    tags = keep_first(matches, ["news_id", "symbol"], [-F.length("keyword"), "keyword"])
    requested = (
        _match_requests_to_symbols(requests, keywords)
        .select("url", "symbol")
        .distinct()
    )
    return (
        tags.withColumnsRenamed({"link": "url", "keyword": "company"})
        .join(requested, ["url", "symbol"], "left_anti")
        .select("news_id", "symbol", "url", "company")
    )


def get_tag_sentiment_status(
    articles: DataFrame, keywords: DataFrame, requests: DataFrame, replies: DataFrame
) -> DataFrame:
    """Return the status of the latest sentiment request for each article and tagged company."""
    tags = articles.select(
        "news_id",
        "link",
        "retrieved_at",
        F.explode("related_companies").alias("symbol"),
    ).dropna(subset="symbol")
    requested = _match_requests_to_symbols(requests, keywords).selectExpr(
        "url AS link", "symbol", *REQUEST_ORDER
    )
    latest_replies = keep_last(requested, ["link", "symbol"], REQUEST_ORDER).join(
        replies, "request_id"
    )
    stage = (
        F.when(F.col("request_id").isNull(), "not_requested")
        .when(F.col("status_code") == 200, "scored")
        .otherwise("failed")
    )
    return tags.join(latest_replies, ["link", "symbol"], "left").select(
        "news_id",
        "symbol",
        "link",
        "retrieved_at",
        stage.alias("stage"),
        "request_id",
        "final_label",
        "final_score",
    )


def _match_requests_to_symbols(requests: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return the requests for listed companies with their `symbol`, without deduplicating."""
    return with_company_symbol(
        requests.select("url", "company", *REQUEST_ORDER), keywords
    )
