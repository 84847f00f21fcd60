"""String expressions for tokenization, ticker normalization, hashing and URL parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body of a regex character class matching Unicode letters, numbers and the underscore.
WORD_CHARACTERS = r"\p{L}\p{N}_"


def words(text: Column | str) -> Column:
    """Tokenize `text` into maximal runs of word characters, preserving order."""
    return F.regexp_extract_all(text, F.lit(f"[{WORD_CHARACTERS}]+"), 0)


def normalize_ticker(symbol: Column | str) -> Column:
    """Strip the '.NS' exchange suffix so a keyword dictionary symbol matches the price tables."""
    return F.regexp_replace(symbol, r"\.NS\z", "")


def news_id(link: Column | str) -> Column:
    """Return the article ID: the hex MD5 of the link, without trimming or normalization."""
    return F.md5(link)


def hash_text(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of `text`, for use as a fixed-size shuffle key."""
    return F.unhex(F.sha2(text, 256))


def host(url: Column | str) -> Column:
    """Return the lowercased host of `url`, or '' if it has no scheme."""
    return F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1))
