"""Company news coverage metrics: mention volume, bursts, co-mentions and centrality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    time_bucket,
    utc_date,
)
from tickloom.operators.graphs import pagerank
from tickloom.operators.sequences import cumulative_window
from tickloom.operators.skew import broadcast_or_salted_join
from tickloom.operators.tagging import find_keyword_matches, mentions
from tickloom.session import materialize

BURST_GAP_MICROS = 2 * MICROS_PER_HOUR


def count_daily_mentions(articles: DataFrame, keywords: DataFrame) -> DataFrame:
    """Count articles per company and day, with the prior week's count and the share of the day.

    A spike has at least three articles and more than three times the prior week's daily mean.
    """
    news_date = utc_date("retrieved_at").alias("news_date")
    # Safe to broadcast: there is only one row per date.
    daily_totals = F.broadcast(
        articles.groupBy(news_date).agg(F.count("*").alias("day_articles"))
    )
    symbol_window = Window.partitionBy("symbol").orderBy(F.unix_date("news_date"))
    prior_week_total = F.sum("articles").over(symbol_window.rangeBetween(-7, -1))
    return (
        mentions(articles, keywords)
        .groupBy("symbol", news_date)
        .agg(F.count("*").alias("articles"))
        .withColumn("prior_week_articles", F.coalesce(prior_week_total, F.lit(0)))
        .join(daily_totals, "news_date")
        .selectExpr(
            "symbol",
            "news_date",
            "articles",
            "prior_week_articles",
            "articles / day_articles AS share_of_day",
            "articles >= 3 AND 7 * articles > 3 * prior_week_articles AS is_spike",
        )
    )


def collect_article_symbols(articles: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return a sorted `symbols` array for each article that mentions a listed company."""
    return (
        find_keyword_matches(articles, keywords.dropna(subset="symbol"))
        .groupBy("news_id")
        .agg(F.sort_array(F.collect_set("symbol")).alias("symbols"))
        .drop("news_id")
    )


def count_cooccurrences(symbol_sets: DataFrame, block_size: int = 128) -> DataFrame:
    """Count the articles shared by each symbol pair in the output of `collect_article_symbols`.

    Symbol arrays are split into blocks, and identical block pairs are aggregated before they are
    exploded. A republished digest is therefore exploded only once, and an article that mentions
    thousands of companies is distributed across many tasks.
    """

    def slice_block(start_col: str) -> Column:
        return F.slice("symbols", F.col(start_col), block_size)

    def explode_block_starts(start: Column) -> Column:
        return F.explode(F.sequence(start, F.array_size("symbols"), F.lit(block_size)))

    return (
        symbol_sets.filter(F.array_size("symbols") > 1)
        .withColumn("start_a", explode_block_starts(F.lit(1)))
        .withColumn("start_b", explode_block_starts(F.col("start_a")))
        .groupBy(
            slice_block("start_a").alias("block_a"),
            slice_block("start_b").alias("block_b"),
        )
        .agg(F.count("*").alias("articles"))
        .withColumn("symbol_a", F.explode("block_a"))
        .withColumn("symbol_b", F.explode("block_b"))
        .filter(F.col("symbol_a") < F.col("symbol_b"))
        .groupBy("symbol_a", "symbol_b")
        .agg(F.sum("articles").alias("together"))
    )


def compute_co_mentions(articles: DataFrame, keywords: DataFrame) -> DataFrame:
    """Count co-mentions per company pair and compute `lift`, the observed-to-expected ratio."""
    symbol_sets = materialize(collect_article_symbols(articles, keywords))
    symbols = symbol_sets.select(F.explode("symbols").alias("symbol"))
    totals = materialize(symbols.groupBy("symbol").count())
    n_symbols = totals.count()
    pairs = count_cooccurrences(symbol_sets)
    pairs = broadcast_or_salted_join(
        pairs, totals.toDF("symbol_a", "articles_a"), "symbol_a", "symbol_b", n_symbols
    )
    pairs = broadcast_or_salted_join(
        pairs, totals.toDF("symbol_b", "articles_b"), "symbol_b", "symbol_a", n_symbols
    )
    n_articles = articles.agg(F.count("*").cast("double")).scalar()
    lift = F.col("together") * n_articles / F.expr("double(articles_a) * articles_b")
    return pairs.select(
        "symbol_a",
        "symbol_b",
        "together",
        "articles_a",
        "articles_b",
        lift.alias("lift"),
    )


def compute_centrality(
    articles: DataFrame, keywords: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute each company's weighted PageRank in the co-mention graph."""
    edges = count_cooccurrences(collect_article_symbols(articles, keywords)).toDF(
        "a", "b", "weight"
    )
    return pagerank(edges, iterations).toDF(
        "symbol", "neighbours", "strength", "centrality"
    )


def merge_bursts(spans: DataFrame, gap_micros: int = BURST_GAP_MICROS) -> DataFrame:
    """Merge each symbol's spans (`first_at`, `last_at`, `articles`) at most `gap_micros` apart.

    Spans that start in the same `gap_micros` time bucket always merge, so they are pre-aggregated
    before the shuffle. The window then processes one row per bucket, regardless of article volume.
    """
    span_aggs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("articles").alias("articles"),
    ]
    symbol_window = Window.partitionBy("symbol").orderBy("first_at")
    previous_end = F.max("last_at").over(
        symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("symbol", time_bucket("first_at", gap_micros).alias("slot"))
        .agg(*span_aggs)
        .withColumn("opens", micros_between(previous_end, "first_at") > gap_micros)
        .withColumn("burst", F.count_if("opens").over(cumulative_window(symbol_window)))
        .groupBy("symbol", "burst")
        .agg(*span_aggs)
        .drop("burst")
    )
