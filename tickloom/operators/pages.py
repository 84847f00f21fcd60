"""Build model input text from sentiment requests and downloaded pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.markup import (
    CONTAINER_SELECTORS,
    extract_main_text,
    extract_text_preview,
)
from tickloom.functions.text import host
from tickloom.operators.skew import (
    is_broadcastable,
    keep_last,
    salted_join,
    prefilter_by_key_hash,
)

# Fallback for a missing company, and the error for a request whose page could not be fetched.
DEFAULT_COMPANY = "a company"
FETCH_FAILED = "Failed to fetch article"
# Maximum classifier input length, in characters.
MODEL_INPUT_LENGTH = 512

_DOWNLOAD_ORDER = ("fetched_at", "response_id")
_DOWNLOAD_KEY = ("url", *_DOWNLOAD_ORDER)


def has_url() -> Column:
    """Return whether `url` is non-null and non-empty."""
    return F.col("url").isNotNull() & (F.col("url") != "")


def company_or_default() -> Column:
    """Return the request's company, falling back to the default only when it is null."""
    return F.coalesce("company", F.lit(DEFAULT_COMPANY))


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by `request_id`."""
    return requests.dropDuplicates(["request_id"])


def get_latest_per_url(downloads: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `url` and `columns` from each URL's latest download, even if that download failed."""
    return keep_last(
        downloads.select(*_DOWNLOAD_KEY, *columns), ["url"], _DOWNLOAD_ORDER
    ).drop(*_DOWNLOAD_ORDER)


def prune_downloads(downloads: DataFrame, requests: DataFrame) -> DataFrame:
    """Prune downloads before parsing, keeping at least the latest one for each requested URL.

    If `requests` is small enough to broadcast, superseded and unrequested pages are filtered out
    map-side. Otherwise all downloads are kept, since filtering would shuffle their HTML.
    """
    if not is_broadcastable(requests):
        return downloads
    requested_keys = prefilter_by_key_hash(
        downloads.select(*_DOWNLOAD_KEY), requests, "url"
    )
    return prefilter_by_key_hash(
        downloads, keep_last(requested_keys, ["url"], _DOWNLOAD_ORDER), *_DOWNLOAD_KEY
    )


def get_fetched_urls(downloads: DataFrame) -> DataFrame:
    """Return each `url` whose latest download succeeded."""
    return (
        get_latest_per_url(downloads, _html_body().isNotNull().alias("ok"))
        .filter("ok")
        .select("url")
    )


def join_pages(requests: DataFrame, pages: DataFrame, how: str = "left") -> DataFrame:
    """Join requests to `pages`, which must have one row per `url`."""
    return salted_join(requests, pages, "url", "request_id", how)


def classify_fetch_outcomes(requests: DataFrame, downloads: DataFrame) -> DataFrame:
    """Classify each request as 'ok' (can be scored), 'missing_url' or 'fetch_failed'."""
    pages = get_latest_per_url(
        downloads.filter(has_url()),
        F.col("status_code").alias("page_status"),
        F.length(_html_body()).alias("html_length"),
    )
    outcome = (
        F.when(~has_url(), "missing_url")
        .when(F.col("html_length").isNull(), "fetch_failed")
        .otherwise("ok")
    )
    return join_pages(requests, pages).select(
        "request_id",
        "url",
        company_or_default().alias("company"),
        outcome.alias("outcome"),
        "page_status",
        "html_length",
    )


def extract_texts(
    downloads: DataFrame,
    containers: Sequence[str] = CONTAINER_SELECTORS,
    close_paragraphs: bool = False,
) -> DataFrame:
    """Extract `text_source` and `text` from each download; `text` is null if the download failed.

    Extraction runs map-side, so the HTML is never shuffled.
    """
    return _select_page_fields(
        downloads, extract_main_text(_html_body(), containers, close_paragraphs)
    )


def extract_previews(
    downloads: DataFrame,
    snippet_length: int,
    containers: Sequence[str] = CONTAINER_SELECTORS,
    close_paragraphs: bool = False,
) -> DataFrame:
    """Like `extract_texts`, but return `text_length` and `opening` instead of the full text."""
    preview = extract_text_preview(
        _html_body(), snippet_length, containers, close_paragraphs
    )
    return _select_page_fields(downloads, preview)


def text_metrics(previews: DataFrame, truncation_suffix: str = "") -> DataFrame:
    """Return each URL's `text_length` and `text_snippet`, both null if its download failed.

    The snippet is the `opening` from `extract_previews`, plus `truncation_suffix` if truncated.
    """
    suffix = F.when(
        F.col("text_length") > F.length("opening"), truncation_suffix
    ).otherwise("")
    snippet = F.concat("opening", suffix).alias("text_snippet")
    return get_latest_per_url(previews, "text_length", snippet)


def get_readable_requests(requests: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the requests whose page was fetched, with its full (possibly empty) `text`."""
    pages = get_latest_per_url(texts, "text").filter(F.col("text").isNotNull())
    return join_pages(requests.filter(has_url()), pages, "inner")


def build_model_inputs(readable_requests: DataFrame) -> DataFrame:
    """Build the classifier input for each row from `get_readable_requests`."""
    prefixed_text = F.concat(
        F.lit("News about "), company_or_default(), F.lit(": "), "text"
    )
    return readable_requests.select(
        "request_id", prefixed_text.substr(1, MODEL_INPUT_LENGTH).alias("model_input")
    )


def audit_extraction(texts: DataFrame) -> DataFrame:
    """Summarize page counts and extracted text lengths per host and container."""
    return (
        get_latest_per_url(texts, "text_source", F.length("text").alias("length"))
        .groupBy(host("url").alias("host"), "text_source")
        .agg(
            F.count("*").alias("pages"),
            F.count_if(F.col("length") == 0).alias("empty_pages"),
            F.count_if(F.col("length") > MODEL_INPUT_LENGTH).alias("long_pages"),
            F.avg("length").alias("mean_length"),
        )
        .select(
            "host",
            "text_source",
            "pages",
            (F.col("pages") / F.sum("pages").over(Window.partitionBy("host"))).alias(
                "host_share"
            ),
            "empty_pages",
            "long_pages",
            "mean_length",
        )
    )


def _select_page_fields(downloads: DataFrame, page: Column) -> DataFrame:
    return downloads.select(*_DOWNLOAD_KEY, page.alias("page")).select(
        *_DOWNLOAD_KEY, "page.*"
    )


def _html_body() -> Column:
    """Return the response body, or null if the download failed."""
    return F.when(F.col("status_code") < 400, F.col("body"))
