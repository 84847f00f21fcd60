"""Clustering of articles that are the same story published under different links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import hash_text
from tickloom.operators.graphs import connected_components
from tickloom.operators.skew import salted_join
from tickloom.session import materialize

_WHITE_SPACE = " \t\r\n"


def group_stories(articles: DataFrame) -> DataFrame:
    """Return each article's `story_id` (the ID of its story's earliest article) and `story_size`.

    A story is a connected component of articles that share a URL or a headline. The graph has
    one node per headline rather than per article, and edges only where a URL has several
    headlines. A headline reprinted a million times is therefore a single node.
    """
    # An article without a headline gets its own node. Normalized headlines contain no newlines,
    # so the prefix prevents collisions.
    fallback_node = F.concat(F.lit("\n"), "news_id")
    headline = F.nullif("headline", F.lit(""))
    url = F.nullif("address", F.lit(""))
    article_nodes = materialize(
        articles.withColumns(
            {"headline": _normalized_headline(), "address": _address()}
        ).select(
            "news_id",
            "retrieved_at",
            hash_text(F.coalesce(headline, fallback_node)).alias("node"),
            hash_text(url).alias("address"),
        )
    )
    components = connected_components(
        _build_headline_edges(article_nodes.select("address", "node").dropna())
    )
    members = materialize(
        salted_join(
            article_nodes.drop("address"), components, "node", "news_id", "left"
        ).select("news_id", "retrieved_at", F.coalesce("root", "node").alias("story"))
    )
    stories = members.groupBy("story").agg(
        F.min(F.struct("retrieved_at", "news_id"))["news_id"].alias("story_id"),
        F.count("*").alias("story_size"),
    )
    labelled = salted_join(members, stories, "story", "news_id")
    return labelled.select("news_id", "story_id", "story_size")


def _address() -> Column:
    """Return the link without surrounding whitespace, query string or fragment."""
    return F.regexp_extract(F.btrim("link", F.lit(_WHITE_SPACE)), r"\A[^?#]*", 0)


def _normalized_headline() -> Column:
    """Return the lowercased title with whitespace collapsed and trimmed."""
    return F.trim(F.regexp_replace(F.lower("title"), f"[{_WHITE_SPACE}]+", " "))


def _build_headline_edges(url_nodes: DataFrame) -> DataFrame:
    """Link each headline node of a URL to that URL's minimum node, avoiding all-pairs edges."""
    shared_urls = (
        url_nodes.groupBy("address")
        .agg(F.min("node").alias("lowest"), F.max("node").alias("highest"))
        .filter("lowest != highest")
    )
    return salted_join(url_nodes, shared_urls, "address", "node").selectExpr(
        "node AS a", "lowest AS b"
    )
