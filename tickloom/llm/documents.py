"""Column expressions and row helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are separated by ASCII whitespace only, matching `bytes.split`.
WHITESPACE = " \t\n\x0b\x0c\r"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NULL_ID_RANK = 2**63 - 1


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def document_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def split_words(text: Column) -> Column:
    """Split a text into an array of words, preserving order."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def split_lines(text: Column) -> Column:
    """Split a text into an array of lines. An empty string yields one empty line."""
    return F.split(text, "\n")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Otherwise Spark re-evaluates the expression for every reference inside a higher-order array
    function (once per element) and for every reference in a pushed-down filter.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def document_key() -> Column:
    """Build `doc_key`, a non-null document identifier that sorts by id with null ids last."""
    rank = F.coalesce(document_id(), F.lit(_NULL_ID_RANK))
    key = F.struct(rank.alias("rank"), F.xxhash64(text_or_empty()).alias("text_hash"))
    return key.alias("doc_key")


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Nest each row in a `row` struct next to its `doc_key` to avoid name collisions in joins."""
    return documents.select(document_key(), F.struct("*").alias("row"))


def unpack_with_new_text(keyed_df: DataFrame, new_text: Column) -> DataFrame:
    """Flatten the output of `to_keyed_rows`, replacing the text where `new_text` is not null."""
    row_schema = keyed_df.schema["row"].dataType
    updated_row = F.col("row").withField("text", F.col("new_text"))
    if "n_chars" in row_schema.names:
        n_chars = F.length("new_text").cast(row_schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    row = F.when(F.col("new_text").isNull(), F.col("row")).otherwise(updated_row)
    return (
        keyed_df.select("row", new_text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )
