"""Keyword matching in articles, for a dictionary of any size.

Articles and keywords are tokenized the same way: whole words, and single characters between
them. At each token that may start a keyword, candidate phrases are generated with the lengths of
those keywords, and an equi-join with the dictionary keeps the true matches. The cost scales with
the amount of text rather than articles x keywords, and no article text is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import WORD_CHARACTERS, words
from tickloom.operators.skew import salted_join
from tickloom.session import materialize

# The first-token index is broadcast. Hashing caps it at this many rows; a collision only adds
# a candidate phrase that the join then drops.
OPENER_SLOTS = 1 << 19
# The dictionary itself is broadcast if its estimated size is within this limit.
DICTIONARY_BROADCAST_BYTES = 64 << 20

_BYTES_PER_ENTRY = 64
_TOKEN_PATTERN = f"[{WORD_CHARACTERS}]+|[^{WORD_CHARACTERS}]"


def find_keyword_matches(
    articles: DataFrame, keywords: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return `news_id`, the `carry` columns, `keyword` and `symbol` for every keyword match.

    Matching is case-insensitive against title + ' ' + description, and requires no letter, number
    or underscore directly before or after the keyword. Overlapping matches are all returned.
    """
    dictionary = keywords.filter(F.col("keyword") != "").withColumn(
        "phrase", F.lower("keyword")
    )
    candidates = _generate_candidate_phrases(
        articles, _build_first_token_index(dictionary), ["news_id", *carry]
    )
    matches = _join_dictionary(candidates, dictionary, "phrase", "news_id")
    return matches.select("news_id", *carry, "keyword", "symbol")


def mentions(articles: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return `news_id`, `retrieved_at` and `symbol` once per listed company an article mentions."""
    listed_keywords = keywords.filter(F.col("symbol").isNotNull())
    return (
        find_keyword_matches(articles, listed_keywords, ["retrieved_at"])
        .drop("keyword")
        .distinct()
    )


def with_tags(articles: DataFrame, keywords: DataFrame) -> DataFrame:
    """Set `related_companies` and `matched_keywords` to sorted, distinct arrays of the matches.

    Both are empty if nothing matches. Keywords without a symbol add a single null to
    `related_companies`.
    """
    # collect_set drops nulls, so wrap the symbol in a struct to preserve them.
    symbols = F.collect_set(F.struct("symbol"))["symbol"]
    tags = (
        find_keyword_matches(articles, keywords)
        .groupBy("news_id")
        .agg(
            F.sort_array(symbols).alias("related_companies"),
            F.sort_array(F.collect_set("keyword")).alias("matched_keywords"),
        )
    )
    tag_columns = tags.columns[1:]
    return (
        articles.drop(*tag_columns)
        .join(tags, "news_id", "left")
        .withColumns({name: F.coalesce(name, F.array()) for name in tag_columns})
    )


def compute_keyword_usage(articles: DataFrame, keywords: DataFrame) -> DataFrame:
    """Count each keyword's matching articles, and those where it is its company's only match."""
    is_sole_match = F.col("symbol").isNotNull() & (F.array_size("keywords") == 1)
    usage = (
        find_keyword_matches(articles, keywords, ["retrieved_at"])
        .groupBy("news_id", "retrieved_at", "symbol")
        .agg(F.collect_set("keyword").alias("keywords"))
        .select(
            "retrieved_at",
            is_sole_match.alias("alone"),
            F.explode("keywords").alias("keyword"),
        )
        .groupBy("keyword")
        .agg(
            F.count("*").alias("articles"),
            F.count_if("alone").alias("sole_articles"),
            F.max("retrieved_at").alias("last_matched_at"),
        )
    )
    return keywords.join(usage, "keyword", "left").fillna(0)


def find_keyword_candidates(
    articles: DataFrame, keywords: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find capitalized words in the titles of at least `min_share` of the untagged articles."""
    tagged = find_keyword_matches(articles, keywords).select("news_id").distinct()
    untagged = articles.select("news_id", "title").join(tagged, "news_id", "left_anti")
    capitalized_words = F.filter(words("title"), lambda word: word.rlike(r"\A\p{Lu}.."))
    # Append a null sentinel to each article's words; its count is the total number of articles.
    candidates = F.array_append(
        F.array_distinct(F.transform(capitalized_words, F.lower)), F.lit(None)
    )
    word_counts = materialize(
        untagged.select(F.explode(candidates).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("articles"))
    )
    untagged_count = (
        word_counts.filter(F.col("word").isNull()).select("articles").scalar()
    )
    return (
        word_counts.filter(F.col("word").isNotNull())
        .withColumn("untagged_articles", untagged_count)
        .filter(F.col("articles") / F.col("untagged_articles") >= min_share)
    )


def with_company_symbol(requests: DataFrame, keywords: DataFrame) -> DataFrame:
    """Keep requests whose free-text `company` is a listed company's keyword, adding its `symbol`.

    A request is duplicated if it matches several keywords that differ only in case.
    """
    symbol_lookup = keywords.dropna(subset="symbol").select(
        F.lower("keyword").alias("_name"), "symbol"
    )
    keyed_requests = requests.withColumn("_name", F.lower(F.trim("company")))
    return _join_dictionary(keyed_requests, symbol_lookup, "_name", "request_id").drop(
        "_name"
    )


def _join_dictionary(
    rows: DataFrame, dictionary: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Broadcast join to the dictionary, falling back to a salted join if it is too large."""
    entry_bytes = (
        F.octet_length(F.concat_ws("", *dictionary.columns)) + _BYTES_PER_ENTRY
    )
    if (
        dictionary.agg(F.sum(entry_bytes)).first()[0] or 0
    ) <= DICTIONARY_BROADCAST_BYTES:
        return rows.join(F.broadcast(dictionary), key)
    return salted_join(materialize(rows), dictionary, key, salt_by)


def _tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def _token_slot(piece: Column) -> Column:
    return F.pmod(F.hash(piece), F.lit(OPENER_SLOTS))


def _token_bitmask(piece: Column) -> Column:
    """Return a 64-bit mask with one bit set, which distinguishes most tokens that share a slot."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.shiftright(F.hash(piece), 26)
    )


def _build_first_token_index(dictionary: DataFrame) -> DataFrame:
    """Index keywords by first-token hash slot, with a token bitmask (`marks`) and `lengths`."""
    first_token = F.col("pieces")[0]
    return (
        dictionary.select(_tokenize("phrase").alias("pieces"))
        .groupBy(_token_slot(first_token).alias("slot"))
        .agg(
            F.bit_or(_token_bitmask(first_token)).alias("marks"),
            F.collect_set(F.array_size("pieces")).alias("lengths"),
        )
    )


def _generate_candidate_phrases(
    articles: DataFrame, first_token_index: DataFrame, carry: Sequence[str]
) -> DataFrame:
    """Generate each article `phrase` that lies between word boundaries and may be a keyword."""
    start = F.col("start")
    length = F.col("length")
    token = F.col("piece")

    def is_boundary(position: Column) -> Column:
        return ~F.coalesce(F.get("pieces", position), F.lit("")).rlike(
            f"[{WORD_CHARACTERS}]"
        )

    content = F.lower(F.concat_ws(" ", "title", "description"))
    return (
        articles.select(*carry, _tokenize(content).alias("pieces"))
        # With a non-outer explode, Spark would tokenize the text again to filter out empty arrays.
        .select("*", F.posexplode_outer("pieces").alias("start", "piece"))
        .withColumn("slot", _token_slot(token))
        .join(F.broadcast(first_token_index), "slot")
        .filter(F.col("marks").bitwiseAND(_token_bitmask(token)) != 0)
        .withColumn("length", F.explode("lengths"))
        .filter(is_boundary(start + length))
        .select(
            *carry,
            F.when(
                is_boundary(start - 1),
                F.concat_ws("", F.slice("pieces", start + 1, length)),
            ).alias("phrase"),
        )
    )
