"""Streaming jobs for news feed ingestion and article burst detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import utc_month
from tickloom.jobs.news import NewsStore
from tickloom.operators.coverage import merge_bursts
from tickloom.operators.feeds import ARRIVAL_ORDER
from tickloom.operators.skew import keep_last
from tickloom.operators.tagging import mentions
from tickloom.session import materialize
from tickloom.sources import inputs, stores
from tickloom.streaming.batches import start, make_stateful_handler


def stream_news(
    spark: SparkSession,
    responses: str,
    keywords: str,
    registry: str,
    archive: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest feeds incrementally, storing the first copy of each article under its arrival date.

    Links are deduplicated against the registry, so each is emitted only once across all batches.
    """
    news_store = NewsStore(spark, registry, archive, quarantine, ARRIVAL_ORDER)

    def ingest_batch(feeds_df: DataFrame, batch_id: int) -> None:
        news_store.ingest(feeds_df, inputs.COMPANY_KEYWORDS.read(spark, keywords))

    stream_df = inputs.FEED_RESPONSES.stream(spark, responses, files_per_batch)
    return start(stream_df, ingest_batch, checkpoint, interval)


def stream_news_bursts(
    spark: SparkSession,
    articles: str,
    keywords: str,
    bursts: str,
    checkpoint: str,
    min_articles: int = 3,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each company's articles into bursts with gaps of at most two hours.

    A burst is written once it reaches `min_articles` and updated as it grows. Articles must arrive
    in retrieval order, so only each company's latest burst is kept as state.
    """
    table = stores.news_bursts(spark, bursts)

    def update_bursts(batch_df: DataFrame, open_bursts_df: DataFrame) -> DataFrame:
        mentions_df = mentions(
            inputs.ensure_parallelism(batch_df),
            inputs.COMPANY_KEYWORDS.read(spark, keywords),
        )
        spans_df = mentions_df.selectExpr(
            "symbol",
            "retrieved_at AS first_at",
            "retrieved_at AS last_at",
            "1L AS articles",
        )
        merged_df = materialize(merge_bursts(spans_df.unionByName(open_bursts_df)))
        qualifying_df = merged_df.filter(F.col("articles") >= min_articles)
        table.upsert(qualifying_df.withColumn("month", utc_month("first_at")))
        return keep_last(merged_df, ["symbol"], ["first_at"])

    state_schema = (
        "symbol string, first_at timestamp, last_at timestamp, articles bigint"
    )
    stream_df = inputs.NEWS_REGISTRY.stream(spark, articles, files_per_batch)
    return start(
        stream_df,
        make_stateful_handler(update_bursts, checkpoint, state_schema),
        checkpoint,
        interval,
    )
