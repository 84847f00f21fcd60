"""Queries over the raw feed responses and the news registry."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import news as jobs
from tickloom.learning.topics import assign_topics
from tickloom.operators import coverage, feeds, stories, tagging
from tickloom.plans.data import DataFolder
from tickloom.session import new_work_folder
from tickloom.sources import stores
from tickloom.sources.inputs import COMPANY_KEYWORDS, FEED_RESPONSES, NEWS_REGISTRY


def rss_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per feed item, flagging where a malformed item truncates its feed."""
    responses = (
        DataFolder(spark, data_dir).read(FEED_RESPONSES).dropDuplicates(["response_id"])
    )
    lineage_cols = ["response_id", "item_pos", "feed_ord", "run_ts"]
    item_cols = ["title", "link", "pub_date", "description"]
    return feeds.feed_items(responses).select(*lineage_cols, *item_cols, "item_state")


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid items and responses with no items, recording the rejection reason."""
    quarantine_path = new_work_folder(spark, "feed-quarantine")
    rejected_df = jobs.quarantine_feeds(
        spark, FEED_RESPONSES.path_in(data_dir), quarantine_path
    )
    return rejected_df.select(
        "response_id", "item_pos", "feed_url", "run_ts", "status_code", "reason"
    )


def news_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an ingest, returning the first occurrence of each link it would add."""
    data = DataFolder(spark, data_dir)
    links = data.feed_items().select(
        "link", "feed_url", *feeds.POLLING_ORDER, "item_state"
    )
    new_items = feeds.find_new_items(links, data.read(NEWS_REGISTRY))
    return new_items.select(
        "news_id", "link", "feed_url", "run_ts", "response_id", "item_pos"
    )


def news_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag, archive and register new articles, working on a copy of the registry."""
    output_dir = new_work_folder(spark, "news")
    registry_path = f"{output_dir}/registry"
    archive_path = f"{output_dir}/archive"
    input_paths = DataFolder(spark, data_dir).locate(FEED_RESPONSES, COMPANY_KEYWORDS)
    jobs.import_registry(spark, NEWS_REGISTRY.path_in(data_dir), registry_path)
    jobs.ingest_news(
        spark, *input_paths, registry_path, archive_path, f"{output_dir}/quarantine"
    )
    return stores.news_archive(spark, archive_path).read()


def news_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total items, rejected items and new articles per news run."""
    data = DataFolder(spark, data_dir)
    return feeds.build_run_report(
        data.read(FEED_RESPONSES), data.feed_items(), data.read(NEWS_REGISTRY)
    )


def feed_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's links, including those exclusive to it and those it delivered first."""
    data = DataFolder(spark, data_dir)
    return feeds.compute_feed_yield(
        data.read(FEED_RESPONSES), data.feed_items(), data.read(NEWS_REGISTRY)
    )


def news_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links whose title or description changed. The ingest ignores these updates."""
    return feeds.find_edited_links(DataFolder(spark, data_dir).feed_items())


def distinct_links_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct link counts per day and trailing week from daily HyperLogLog sketches."""
    sketches_path = new_work_folder(spark, "link-sketches")
    return jobs.count_links(spark, FEED_RESPONSES.path_in(data_dir), sketches_path)


def news_publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's publication time and the lag until it was retrieved."""
    return feeds.compute_publish_lag(DataFolder(spark, data_dir).read(NEWS_REGISTRY))


def keyword_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dictionary keywords in each registered article, matching whole words or phrases."""
    data = DataFolder(spark, data_dir)
    return tagging.find_keyword_matches(data.articles(), data.keywords).distinct()


def news_retag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the registry with all articles retagged using the current keyword dictionary."""
    keywords_path, source_path = DataFolder(spark, data_dir).locate(
        COMPANY_KEYWORDS, NEWS_REGISTRY
    )
    registry = jobs.retag_news(
        spark, keywords_path, new_work_folder(spark, "registry"), source_path
    )
    return registry.select("news_id", "related_companies", "matched_keywords")


def keyword_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the dictionary for unmatched keywords and tags that depend on a single keyword."""
    data = DataFolder(spark, data_dir)
    return tagging.compute_keyword_usage(data.articles(), data.keywords)


def keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest new keywords from frequent capitalised words in the titles of untagged articles."""
    data = DataFolder(spark, data_dir)
    return tagging.find_keyword_candidates(data.articles(), data.keywords)


def company_mentions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per company and day, flagging spikes relative to the previous week."""
    data = DataFolder(spark, data_dir)
    return coverage.count_daily_mentions(data.articles(), data.keywords)


def company_co_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies mentioned together and compute their co-occurrence lift."""
    data = DataFolder(spark, data_dir)
    return coverage.compute_co_mentions(data.articles(), data.keywords)


def company_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by centrality in the co-mention graph."""
    data = DataFolder(spark, data_dir)
    return coverage.compute_centrality(data.articles(), data.keywords)


def story_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate articles across links so reprints are not counted as new stories."""
    return stories.group_stories(DataFolder(spark, data_dir).read(NEWS_REGISTRY))


def news_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model and assign a topic to each article."""
    return assign_topics(
        DataFolder(spark, data_dir).articles(), new_work_folder(spark, "topic-model")
    )
