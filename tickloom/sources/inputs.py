"""Parquet job inputs and their schemas.

The `*_RESPONSES` inputs log calls to external services. These and `ARTICLE_REQUESTS` have
at-least-once delivery: rows with the same id are exact duplicates.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.folders import Folder
from tickloom.sources.tables import get_staging_folder


@dataclass(frozen=True)
class InputSpec:
    """An input dataset's default name, schema and optional row filter."""

    name: str
    schema: str
    condition: str = "true"

    def path_in(self, data_dir: str) -> str:
        """Return this input's default path under `data_dir`."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file or directory tree without partition discovery and apply the row filter."""
        df = spark.read.schema(self.schema).parquet(path, recursiveFileLookup=True)
        return df.filter(self.condition)

    def read_if_present(self, spark: SparkSession, path: str) -> DataFrame:
        """Like `read`, but return an empty DataFrame if `path` does not exist."""
        if Folder(spark, path).has():
            return self.read(spark, str(path))
        return spark.createDataFrame([], self.schema).limit(0)

    def stream(
        self, spark: SparkSession, path: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream files from `path` and its subdirectories, oldest first."""
        if get_staging_folder(spark, path).has():
            raise ValueError(
                f"{path} is a table; its rewritten files would arrive a second time"
            )
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it would use at most half the cores.

    A few megabytes of compressed response bodies fit in one split but take seconds to parse.
    Inputs with enough partitions, including all large ones, are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


_RESPONSE_FIELDS = (
    "status_code int, body string, fetch_error string, landed_at timestamp"
)

LISTINGS = InputSpec(
    "listings", "symbol string, company_name string, sector string, peer_group string"
)
COMPANY_KEYWORDS = InputSpec("company_keywords", "keyword string, symbol string")
CLASSIFIERS = InputSpec(
    "classifiers",
    "model_name string, model_ord bigint, model_id string, label_case string, "
    "label_map array<struct<raw_label: string, std_label: string>>",
)
HISTORY_RESPONSES = InputSpec(
    "history_responses",
    "response_id bigint, stock_name string, period_code string, filter_type string, "
    f"run_ts timestamp, {_RESPONSE_FIELDS}",
)
QUOTE_RESPONSES = InputSpec(
    "quote_responses",
    f"response_id bigint, symbol string, run_ts timestamp, attempt int, {_RESPONSE_FIELDS}",
)
QUOTE_STORE = InputSpec(
    "quote_store",
    "symbol string, quote_ts timestamp, bse_price string, nse_price string, last_updated timestamp",
    # Exclude tombstones: the quote table marks deleted quotes with a null `last_updated`.
    condition="last_updated IS NOT NULL",
)
FEED_RESPONSES = InputSpec(
    "feed_responses",
    f"response_id bigint, feed_ord bigint, feed_url string, run_ts timestamp, {_RESPONSE_FIELDS}",
)
NEWS_REGISTRY = InputSpec(
    "news_registry",
    "news_id string, title string, link string, published_date string, description string, "
    "retrieved_at timestamp",
)
ARTICLE_REQUESTS = InputSpec(
    "article_requests",
    "request_id bigint, url string, company string, requested_at timestamp, "
    "analyst_label string, landed_at timestamp",
)
PAGE_RESPONSES = InputSpec(
    "page_responses",
    f"response_id bigint, url string, fetched_at timestamp, {_RESPONSE_FIELDS}",
)
MODEL_RESPONSES = InputSpec(
    "model_responses",
    f"response_id bigint, request_id bigint, model_name string, {_RESPONSE_FIELDS}",
)
LLM_RESPONSES = InputSpec(
    "llm_responses",
    "response_id bigint, request_id bigint, body string, fetch_error string, landed_at timestamp",
)

ALL_INPUTS = (
    LISTINGS,
    COMPANY_KEYWORDS,
    CLASSIFIERS,
    HISTORY_RESPONSES,
    QUOTE_RESPONSES,
    QUOTE_STORE,
    FEED_RESPONSES,
    NEWS_REGISTRY,
    ARTICLE_REQUESTS,
    PAGE_RESPONSES,
    MODEL_RESPONSES,
    LLM_RESPONSES,
)
