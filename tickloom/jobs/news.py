"""Jobs that ingest landed feeds into the article archive and registry and maintain both tables."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import feeds
from tickloom.operators.skew import anti_join
from tickloom.operators.tagging import with_tags
from tickloom.session import ROWS_PER_FILE, held_on_disk, materialize
from tickloom.sources import inputs, stores
from tickloom.sources.folders import RecoveryMarker

logger = logging.getLogger(__name__)


class NewsStore:
    """Coordinates the order of writes to the registry, archive and quarantine tables.

    The registry determines which articles are new, so it is written last. Until then, a recovery
    marker records the archive partitions being written. After a failure, the next run registers
    the articles in those partitions; ingestion never reads the archive otherwise.

    `dedup_order` determines which record is kept for a duplicate link. `cut_off` controls whether
    a malformed item truncates the rest of its feed.
    """

    def __init__(
        self,
        spark: SparkSession,
        registry: str,
        archive: str,
        quarantine: str,
        dedup_order: Sequence[str] = feeds.POLLING_ORDER,
        cut_off: bool = True,
    ):
        self.registry = stores.news_registry(spark, registry)
        self.archive = stores.news_archive(spark, archive)
        self.quarantine = stores.news_quarantine(spark, quarantine)
        self._unregistered = RecoveryMarker(self.archive.writes, "_unregistered")
        self._order = dedup_order
        self._cut_off = cut_off

    def ingest(self, responses: DataFrame, keywords: DataFrame) -> int:
        """Archive and register the new articles in `responses` and return their count."""
        recovered_count = self._catch_up()
        articles_df = self.find_new(responses, keywords)
        if new_count := articles_df.count():
            self.add_to_archive(articles_df)
            self._register(articles_df.coalesce(math.ceil(new_count / ROWS_PER_FILE)))
        logger.info("Fetched %d new articles", recovered_count + new_count)
        return recovered_count + new_count

    def find_new(self, responses: DataFrame, keywords: DataFrame) -> DataFrame:
        """Tag and return the articles not yet in the registry, quarantining rejected items."""
        items_df = materialize(
            feeds.validate_items(inputs.ensure_parallelism(responses), self._cut_off)
        )
        self.quarantine.upsert(feeds.get_rejected_items(items_df))
        # Deduplication, the registry anti-join and tagging share a single shuffle on `news_id`.
        with (
            held_on_disk(feeds.build_articles(items_df, self._order)) as articles_df,
            held_on_disk(
                anti_join(articles_df, self.registry.read(), "news_id")
            ) as new_articles_df,
        ):
            return materialize(
                feeds.with_archive_partitions(with_tags(new_articles_df, keywords))
            )

    def add_to_archive(self, articles_df: DataFrame) -> None:
        """Write a recovery marker for the pending registration, then append to the archive."""
        self._unregistered.post(self.archive.partitions_of(articles_df))
        self.archive.append(articles_df)

    def audit(self) -> DataFrame:
        """Return the registry with an `archive_copies` count per article: 1, or 0 if imported."""
        copy_counts_df = (
            self.archive.read()
            .groupBy("news_id")
            .count()
            .toDF("news_id", "archive_copies")
        )
        return self.registry.read().join(copy_counts_df, "news_id", "left").fillna(0)

    def _register(self, articles_df: DataFrame) -> None:
        self.registry.append(articles_df)
        self._unregistered.withdraw()

    def _catch_up(self) -> int:
        """Register the articles archived by an interrupted run and return their count."""
        if (pending_partitions := self._unregistered.read()) is None:
            return 0
        archived_df = self.archive.read(pending_partitions)
        unregistered_df = materialize(
            anti_join(archived_df, self.registry.read(), "news_id")
        )
        self._register(unregistered_df)
        return unregistered_df.count()


def ingest_news(
    spark: SparkSession,
    responses: str,
    keywords: str,
    registry: str,
    archive: str,
    quarantine: str,
    cut_off: bool = True,
) -> int:
    """Tag, archive and register new articles and return their count."""
    return NewsStore(spark, registry, archive, quarantine, cut_off=cut_off).ingest(
        inputs.FEED_RESPONSES.read(spark, responses),
        inputs.COMPANY_KEYWORDS.read(spark, keywords),
    )


def quarantine_feeds(spark: SparkSession, responses: str, quarantine: str) -> DataFrame:
    """Validate landed feeds without ingesting them, then update and return the quarantine table."""
    responses_df = inputs.ensure_parallelism(
        inputs.FEED_RESPONSES.read(spark, responses)
    )
    table = stores.news_quarantine(spark, quarantine)
    table.upsert(feeds.get_rejected_items(feeds.validate_items(responses_df)))
    return table.read()


def import_registry(spark: SparkSession, source: str, registry: str) -> None:
    """Import articles and any tags from plain Parquet, skipping those already registered."""
    table = stores.news_registry(spark, registry)
    articles_df = spark.read.schema(table.schema).parquet(source)
    table.append(articles_df.join(table.read(), "news_id", "left_anti"))


def retag_news(
    spark: SparkSession, keywords: str, registry: str, source: str | None = None
) -> DataFrame:
    """Retag all articles after a keyword dictionary change and return the updated registry.

    Articles are read from plain Parquet at `source` if given, otherwise from the registry.
    """
    table = stores.news_registry(spark, registry)
    articles_df = (
        inputs.ensure_parallelism(inputs.NEWS_REGISTRY.read(spark, source))
        if source
        else table.read()
    )
    table.replace(with_tags(articles_df, inputs.COMPANY_KEYWORDS.read(spark, keywords)))
    return table.read()


def count_links(spark: SparkSession, responses: str, sketches: str) -> DataFrame:
    """Upsert daily link sketches and return approximate distinct link counts per day and week.

    `responses` must contain complete days. Sketches for other days are left unchanged.
    """
    items_df = feeds.feed_items(
        inputs.ensure_parallelism(inputs.FEED_RESPONSES.read(spark, responses))
    )
    table = stores.link_sketches(spark, sketches)
    table.upsert(feeds.build_link_sketches(items_df))
    return feeds.estimate_distinct_links(table.read())
