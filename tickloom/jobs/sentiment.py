"""Jobs that process sentiment requests using ingested pages and model responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.markup import CONTAINER_SELECTORS
from tickloom.functions.times import utc_month
from tickloom.operators import companies, generation, pages, replies
from tickloom.operators.predictions import collect_ensemble
from tickloom.session import materialize
from tickloom.sources import inputs, stores
from tickloom.sources.calls import land

_JSON_EXPORT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def read_texts(
    spark: SparkSession,
    downloads: str,
    containers: Sequence[str] = CONTAINER_SELECTORS,
    close_paragraphs: bool = False,
) -> DataFrame:
    """Extract the main text of every downloaded page."""
    return pages.extract_texts(
        _read_pages(spark, downloads), containers, close_paragraphs
    )


def read_articles(
    spark: SparkSession,
    requests: str,
    downloads: str,
    containers: Sequence[str] = CONTAINER_SELECTORS,
    close_paragraphs: bool = False,
    processed_df: DataFrame | None = None,
) -> DataFrame:
    """Return the deduplicated requests whose page was fetched, joined with the page's `text`.

    Requests whose `request_id` is in `processed_df` are excluded before any page is parsed.
    """
    requests_df = inputs.ARTICLE_REQUESTS.read(spark, requests)
    if processed_df is not None:
        requests_df = materialize(
            requests_df.join(processed_df, "request_id", "left_anti")
        )
    pages_df = pages.prune_downloads(_read_pages(spark, downloads), requests_df)
    texts_df = pages.extract_texts(pages_df, containers, close_paragraphs)
    return pages.get_readable_requests(
        pages.deduplicate_requests(requests_df), texts_df
    )


def read_replies(
    spark: SparkSession,
    requests: str,
    downloads: str,
    answers: str,
    classifiers: str,
    containers: Sequence[str] = CONTAINER_SELECTORS,
    close_paragraphs: bool = False,
) -> DataFrame:
    """Build the full reply to every request without persisting anything."""
    requests_df = inputs.ARTICLE_REQUESTS.read(spark, requests)
    pages_df = pages.prune_downloads(_read_pages(spark, downloads), requests_df)
    return replies.ensemble_replies(
        requests_df,
        pages.extract_previews(
            pages_df, replies.SNIPPET_LENGTH, containers, close_paragraphs
        ),
        inputs.ensure_parallelism(inputs.MODEL_RESPONSES.read(spark, answers)),
        collect_ensemble(inputs.CLASSIFIERS.read(spark, classifiers)),
    )


def score_requests(
    spark: SparkSession,
    requests: str,
    downloads: str,
    answers: str,
    classifiers: str,
    verdicts: str,
    containers: Sequence[str] = CONTAINER_SELECTORS,
    close_paragraphs: bool = False,
) -> DataFrame:
    """Score valid requests by ensemble vote, upsert the results, and summarise all requests."""
    input_paths = [requests, downloads, answers, classifiers]
    scored_df = materialize(
        read_replies(spark, *input_paths, containers, close_paragraphs)
    )
    items_df = replies.stored_items(scored_df).withColumn(
        "month", utc_month("analysed_at")
    )
    stores.sentiment(spark, verdicts).upsert(items_df, precedence=["request_id"])
    return replies.summaries(scored_df)


def export_replies(
    spark: SparkSession,
    requests: str,
    downloads: str,
    answers: str,
    classifiers: str,
    export: str,
    containers: Sequence[str] = CONTAINER_SELECTORS,
    close_paragraphs: bool = False,
) -> DataFrame:
    """Write one JSON document per request to the new directory `export` and read them back."""
    input_paths = [requests, downloads, answers, classifiers]
    scored_df = read_replies(spark, *input_paths, containers, close_paragraphs)
    return _export_json(replies.documents(scored_df), export, replies.DOCUMENT_SCHEMA)


def answer_with_language_model(
    spark: SparkSession,
    requests: str,
    downloads: str,
    answers: str,
    containers: Sequence[str] = CONTAINER_SELECTORS,
    close_paragraphs: bool = False,
) -> DataFrame:
    """Build a reply to every request, containing either the ingested LLM response or an error."""
    requests_df = inputs.ARTICLE_REQUESTS.read(spark, requests)
    pages_df = pages.prune_downloads(_read_pages(spark, downloads), requests_df)
    return generation.build_replies(
        requests_df,
        pages.extract_previews(
            pages_df, generation.SNIPPET_LENGTH, containers, close_paragraphs
        ),
        inputs.LLM_RESPONSES.read(spark, answers),
    )


def export_generated_replies(
    spark: SparkSession,
    requests: str,
    downloads: str,
    answers: str,
    export: str,
    containers: Sequence[str] = CONTAINER_SELECTORS,
    close_paragraphs: bool = False,
) -> DataFrame:
    """Write the LLM replies as JSON to the new directory `export` and read them back."""
    input_paths = [requests, downloads, answers]
    replies_df = answer_with_language_model(
        spark, *input_paths, containers, close_paragraphs
    )
    return _export_json(
        generation.documents(replies_df), export, generation.DOCUMENT_SCHEMA
    )


def request_missing_sentiment(
    spark: SparkSession, articles: str, keywords: str, requests: str, log: str
) -> DataFrame:
    """Append a request to `log` for each tagged company without one, and return the new requests.

    The log can be used as the requests input of the other sentiment jobs, and may be the same
    path as `requests`. Requests already in the log are not appended again.
    """
    missing_df = companies.build_request_backlog(
        inputs.ensure_parallelism(inputs.NEWS_REGISTRY.read(spark, articles)),
        inputs.COMPANY_KEYWORDS.read(spark, keywords),
        inputs.ARTICLE_REQUESTS.read(spark, requests),
    )
    logged_df = (
        inputs.ARTICLE_REQUESTS.read_if_present(spark, log)
        .select("url", "company")
        .distinct()
    )
    missing_df = missing_df.join(logged_df, ["url", "company"], "left_anti")
    return land(
        missing_df.withColumn("requested_at", F.current_timestamp()), log, "request_id"
    )


def _read_pages(spark: SparkSession, downloads: str) -> DataFrame:
    return inputs.ensure_parallelism(inputs.PAGE_RESPONSES.read(spark, downloads))


def _export_json(df: DataFrame, output_dir: str, schema: str) -> DataFrame:
    df.write.options(**_JSON_EXPORT_OPTIONS).json(output_dir)
    return (
        df.sparkSession.read.schema(schema)
        .options(**_JSON_EXPORT_OPTIONS)
        .json(output_dir)
    )
