"""Parse raw feed responses into items and new articles, and compute feed ingestion metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import rss
from tickloom.functions.parsing import with_columns_evaluated_once
from tickloom.functions.text import hash_text, news_id
from tickloom.functions.times import (
    parse_feed_date,
    seconds_between,
    utc_date,
    format_utc_timestamp,
)
from tickloom.operators.skew import keep_first
from tickloom.session import materialize

ACCEPTED = "accepted"
MALFORMED = "malformed"
CUT_OFF = "cut_off"

# Sort orders for deduplicating links: keep the earliest polled or the earliest landed record.
POLLING_ORDER = ("run_ts", "feed_ord", "response_id", "item_pos")
ARRIVAL_ORDER = ("landed_at", "feed_ord", "response_id", "item_pos")
# Response IDs are arbitrary within a single run, so break ties on `feed_ord` by feed URL.
LISTING_ORDER = ("run_ts", "feed_ord", "feed_url", "item_pos")

# 2^14 registers give an HLL sketch of at most 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14


def validate_items(responses: DataFrame, cut_off: bool = True) -> DataFrame:
    """Return one row per item, with its response's columns and its rejection `reason`, if any.

    Items after a response's first `MALFORMED` item are rejected as `CUT_OFF`. If `cut_off` is
    false, only the malformed items are rejected. A response without items produces one row with
    `item_pos` -1. Duplicate responses are preserved.
    """
    passthrough_cols = [name for name in responses.columns if name != "body"]
    malformed_flags = F.transform(
        "items", lambda item: rss.get_reject_reason(item).isNotNull()
    )
    empty_reason = (
        F.when(F.isnull("body"), "fetch_failed")
        .when(F.isnull("items"), "ill_formed")
        .when(F.array_size("items") == 0, "no_items")
    )
    reject_reason = rss.get_reject_reason(F.col("item"))
    cut_off_reason = F.when(
        F.col("first_fault").between(1, F.col("item_pos")) & F.lit(cut_off), CUT_OFF
    )
    item_state = F.coalesce(
        F.when(reject_reason.isNotNull(), MALFORMED), cut_off_reason, F.lit(ACCEPTED)
    )
    feed_cols = {
        "first_fault": F.array_position(malformed_flags, True),
        "silence": empty_reason,
    }
    return (
        rss.with_items(responses)
        .withColumns(feed_cols)
        .select(
            *passthrough_cols,
            *feed_cols,
            F.posexplode_outer("items").alias("item_pos", "item"),
        )
        .select(
            *passthrough_cols,
            F.coalesce("item_pos", F.lit(-1)).alias("item_pos"),
            "item.title",
            "item.link",
            F.col("item.pubDate").alias("pub_date"),
            "item.description",
            F.when(F.isnull("silence"), item_state).alias("item_state"),
            F.coalesce("silence", reject_reason, cut_off_reason).alias("reason"),
        )
    )


def feed_items(responses: DataFrame, cut_off: bool = True) -> DataFrame:
    """Return each item with its `item_state`, excluding placeholder rows for empty responses."""
    return (
        validate_items(responses, cut_off).filter(F.col("item_pos") >= 0).drop("reason")
    )


def filter_valid_items(items: DataFrame) -> DataFrame:
    """Return the accepted items, which are eligible to become articles."""
    return items.filter(F.col("item_state") == ACCEPTED)


def get_rejected_items(items: DataFrame) -> DataFrame:
    """Return the rejected rows from `validate_items`, deduplicated and with a `run_date`."""
    return _deduplicate_items(items.dropna(subset="reason")).withColumn(
        "run_date", utc_date("run_ts")
    )


def deduplicate_by_link(
    items: DataFrame, order_by: Sequence[str] = POLLING_ORDER
) -> DataFrame:
    """Return the first accepted item for each link, with its `news_id`."""
    return keep_first(
        filter_valid_items(items).withColumn("news_id", news_id("link")),
        ["news_id"],
        order_by,
    )


def find_new_items(items: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the first accepted item for each link that is not in the registry."""
    return deduplicate_by_link(items).join(
        registry.select("news_id"), "news_id", "left_anti"
    )


def build_articles(
    items: DataFrame, order_by: Sequence[str] = POLLING_ORDER
) -> DataFrame:
    """Build one article per accepted link, using the first `order_by` column as `ingestion_ts`."""
    columns = dict.fromkeys(
        ["title", "link", "pub_date", "description", "run_ts", *order_by]
    )
    is_undated = F.col("pub_date") == ""
    return deduplicate_by_link(items.select(*columns, "item_state"), order_by).select(
        "news_id",
        "title",
        "link",
        F.when(is_undated, format_utc_timestamp("run_ts"))
        .otherwise(F.col("pub_date"))
        .alias("published_date"),
        "description",
        F.col("run_ts").alias("retrieved_at"),
        F.col(order_by[0]).alias("ingestion_ts"),
    )


def with_archive_partitions(articles: DataFrame) -> DataFrame:
    """Add the archive partition columns `year`, `month` and `day`, derived from `ingestion_ts`."""
    day = utc_date("ingestion_ts")
    return articles.withColumns(
        {"year": F.year(day), "month": F.month(day), "day": F.day(day)}
    )


def build_run_report(
    responses: DataFrame, items: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count the responses and the rejected, known and new items for each run."""
    unique_items = materialize(
        _deduplicate_items(items.select(*POLLING_ORDER, "link", "item_state"))
    )
    response_counts = responses.groupBy("run_ts").agg(
        F.count_distinct("response_id").alias("responses")
    )
    item_counts = unique_items.groupBy("run_ts").agg(
        F.count_if(F.col("item_pos") == 0).alias("responses_with_items"),
        F.count("*").alias("items"),
        F.count_if(F.col("item_state") != ACCEPTED).alias("rejected_items"),
    )
    new_counts = (
        find_new_items(unique_items, registry)
        .groupBy("run_ts")
        .agg(F.count("*").alias("new_articles"))
    )
    return (
        response_counts.join(item_counts, "run_ts", "left")
        .join(new_counts, "run_ts", "left")
        .fillna(0)
        .selectExpr(
            "run_ts",
            "responses",
            "responses - responses_with_items AS silent_responses",
            "items",
            "rejected_items",
            "items - rejected_items - new_articles AS known_items",
            "new_articles",
            "concat('Fetched ', new_articles, ' new articles') AS message",
        )
    )


def compute_feed_yield(
    responses: DataFrame, items: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count each feed's links, its exclusive links, and the new articles it delivered first."""
    valid_items = filter_valid_items(items).select(*POLLING_ORDER, "feed_url", "link")
    feed_links = materialize(
        _deduplicate_items(valid_items)
        .groupBy("link", "feed_url")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct(*POLLING_ORDER)).alias("first_copy"),
        )
    )
    link_counts = feed_links.groupBy("feed_url").agg(
        F.sum("copies").alias("items"), F.count("*").alias("links")
    )
    first_seen_counts = (
        feed_links.groupBy(news_id("link").alias("news_id"))
        .agg(
            F.min_by("feed_url", "first_copy").alias("feed_url"),
            F.count("*").alias("feeds"),
        )
        .join(registry.select("news_id", F.lit(True).alias("known")), "news_id", "left")
        .groupBy("feed_url")
        .agg(
            F.count_if(F.col("feeds") == 1).alias("exclusive_links"),
            F.count_if(F.col("known").isNull()).alias("new_articles"),
        )
    )
    return (
        responses.groupBy("feed_url")
        .agg(F.count_distinct("response_id").alias("responses"))
        .join(link_counts, "feed_url", "left")
        .join(first_seen_counts, "feed_url", "left")
        .fillna(0)
    )


def find_edited_links(items: DataFrame) -> DataFrame:
    """Return the links that have more than one distinct (title, description) version."""
    version = F.struct("title", hash_text("description").alias("description"))
    unique_items = _deduplicate_items(
        filter_valid_items(items).select(
            *POLLING_ORDER, "link", version.alias("version")
        )
    )
    sort_key = F.struct(*POLLING_ORDER)
    versions = materialize(
        unique_items.groupBy("link", "version").agg(
            F.count("*").alias("copies"),
            F.min(sort_key).alias("first_copy"),
            F.max(sort_key).alias("last_copy"),
        )
    )
    # Filtering on the row number lets each task keep only two versions per link before the shuffle.
    link_window = Window.partitionBy("link").orderBy("first_copy")
    first_changes = (
        versions.withColumn("place", F.row_number().over(link_window))
        .filter(F.col("place") == 2)
        .select("link", F.col("first_copy.run_ts").alias("first_changed"))
    )
    return (
        versions.groupBy("link")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min_by("version.title", "first_copy").alias("first_title"),
            F.max_by("version.title", "last_copy").alias("last_title"),
            F.min("first_copy.run_ts").alias("first_seen"),
        )
        .join(first_changes, "link")
    )


def build_link_sketches(items: DataFrame) -> DataFrame:
    """Return each day's accepted item count and a mergeable HyperLogLog sketch of its links."""
    link_hashes = filter_valid_items(items).select(
        "response_id",
        "item_pos",
        utc_date("run_ts").alias("run_date"),
        F.xxhash64("link").alias("link_hash"),
    )
    return (
        link_hashes.distinct()
        .groupBy("run_date")
        .agg(
            F.count("*").alias("items"),
            F.hll_sketch_agg("link_hash", SKETCH_BITS).alias("links"),
        )
    )


def estimate_distinct_links(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct links per day and over a trailing window of `days` days.

    `sketches` is the output of `build_link_sketches`.
    """
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add("run_date", F.col("age")).alias("run_date"))
        .agg(
            F.max(F.when(is_current_day, F.col("items"))).alias("items"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("links"))).alias(
                "links_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("links")).alias("links_week"),
        )
        .filter(F.col("items").isNotNull())
    )


def compute_publish_lag(articles: DataFrame) -> DataFrame:
    """Parse each article's publication time and compute the lag to retrieval in seconds."""
    parsed = with_columns_evaluated_once(
        articles, published=parse_feed_date(F.trim("published_date"))
    )
    published_at = F.col("published.instant")
    date_format = F.when(published_at.isNull(), "unreadable").otherwise(
        F.col("published.form")
    )
    return parsed.select(
        "news_id",
        date_format.alias("date_form"),
        published_at.alias("published_at"),
        seconds_between(published_at, "retrieved_at").alias("lag_seconds"),
    )


def _deduplicate_items(items: DataFrame) -> DataFrame:
    """Drop duplicate items from redelivered responses. This shuffles, so prune columns first."""
    return items.dropDuplicates(["response_id", "item_pos"])
