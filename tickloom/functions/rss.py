"""Parsing and validation of RSS items.

Simple documents are read by Spark's XML parser with an explicit schema. That parser supports
neither namespaces nor entity declarations and ignores content after the root element, so all
other documents, including any that declare a prefix, fall back to a strict Python parser. The
fallback never loads external entities.
"""

from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.parsing import with_columns_evaluated_once

# Maps each required item field to the reject reason used when it is missing.
REQUIRED_FIELDS = {
    "title": "missing_title",
    "link": "missing_link",
    "pubDate": "missing_pub_date",
    "description": "missing_description",
}
ITEMS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: string' for name in REQUIRED_FIELDS)}>>"
)
FEED_SCHEMA = f"channel array<struct<item: {ITEMS_SCHEMA}>>, _corrupt_record string"
# Trimming would change a whitespace-padded link, and therefore the article ID.
_PRESERVE_WHITESPACE_OPTIONS = {"ignoreSurroundingSpaces": "false"}

_SIMPLE_RSS_START_PATTERN = (
    r'\A(?:<\?xml[^<>]*>)?\s*<rss(?:\s+(?:version|xmlns:[\w.-]+)="[^"<>&\s]+")*+\s*>'
)
# Matches a namespace-prefixed attribute or any content after the root element.
_UNSUPPORTED_XML_PATTERN = r""":[^\s<>=/"':]*+\s*=\s*["']|</rss\s*>\s*\S"""


def with_items(responses_df: DataFrame) -> DataFrame:
    """Add an `items` column of the channel's non-namespaced items; null if `body` is malformed."""
    body = F.col("body")
    feed = F.from_xml(
        F.when(_is_simple_rss(body), body), FEED_SCHEMA, _PRESERVE_WHITESPACE_OPTIONS
    )
    native_items = F.flatten(F.array_compact("_feed.channel.item"))
    valid_items = F.when(
        F.isnull("_feed._corrupt_record") & (F.array_size(native_items) > 0),
        native_items,
    )
    # Parsed feeds take many times their raw size in memory. Disabling Arrow reduces the UDF batch
    # size from 10,000 rows to 100.
    fallback_items = F.udf(_parse_items, ITEMS_SCHEMA, useArrow=False)(
        F.when(F.isnull("_trusted"), body)
    )
    parsed_df = with_columns_evaluated_once(responses_df, _feed=feed).withColumn(
        "_trusted", valid_items
    )
    with_fallback_df = parsed_df.withColumn("_strict", fallback_items)
    items_df = with_columns_evaluated_once(
        with_fallback_df, items=F.coalesce("_trusted", "_strict")
    )
    return items_df.select(*responses_df.columns, "items")


def get_reject_reason(item: Column) -> Column:
    """Return the reject reason for a malformed item, or null if the item is valid."""
    missing_reasons = [
        F.when(item[name].isNull(), reason) for name, reason in REQUIRED_FIELDS.items()
    ]
    return F.coalesce(*missing_reasons, F.when(item["link"] == "", "empty_link"))


def _is_simple_rss(body: Column) -> Column:
    """Check that `body` is a single `rss` element whose start tag declares every prefix used."""
    start_tag = F.regexp_extract(body, _SIMPLE_RSS_START_PATTERN, 0)
    declared_prefixes = F.regexp_extract_all(start_tag, F.lit(r"\sxmlns:([\w.-]+)="), 1)
    used_prefixes = F.regexp_extract_all(body, F.lit(r"<([^\s<>/!?]*):"), 1)
    return (
        (start_tag != "")
        & ~F.substring(body, F.length(start_tag), F.length(body)).contains("xmlns")
        & ~body.rlike(_UNSUPPORTED_XML_PATTERN)
        & (F.array_size(F.array_except(used_prefixes, declared_prefixes)) == 0)
    )


def _parse_items(body: str | None) -> list[dict[str, str | None]] | None:
    if not body:
        return None
    try:
        items = ElementTree.fromstring(body).iterfind("channel/item")
    except ElementTree.ParseError:
        return None
    return [{name: item.findtext(name) for name in REQUIRED_FIELDS} for item in items]
