"""Strict JSON parsing, and a helper to evaluate expensive expressions only once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Predicate pushdown copies a derived column's expression into each filter, so a parser would
    run again for every condition on its result. Filters on a generator's output are not pushed
    below it, so the columns are wrapped in a generator that emits one row per input row.
    """
    columns_struct = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(columns_struct)))


def with_parsed_json(
    df: DataFrame, col_name: str, text: Column, schema: str
) -> DataFrame:
    """Parse `text` as JSON into `col_name`; null unless all of it is valid and matches `schema`.

    Declare a field as `variant` to distinguish a missing key (SQL null) from a JSON null, or a
    number from a numeric string. Duplicate keys resolve to the last value; to allow them, this
    enables `spark.sql.variant.allowDuplicateKeys` on the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark ignores anything after the first JSON value, so wrap the text in an array that ends with
    # a sentinel holding its hash. The input can't add elements undetected or forge the sentinel.
    checksum = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit('{"list":['), text, F.lit(',{"_seal":"'), checksum, F.lit('"}]}')
    )
    is_variant = schema == "variant"
    element_schema = (
        schema if is_variant else schema.replace("struct<", "struct<_seal: string, ", 1)
    )
    envelope = F.from_json(
        wrapped_json,
        f"list array<{element_schema}>, _corrupt_record string",
        _STRICT_JSON_OPTIONS,
    )
    value = F.get("_frame.list", 0)
    sentinel = F.get("_frame.list", 1)
    parsed_checksum = (
        F.try_variant_get(sentinel, "$._seal", "string")
        if is_variant
        else sentinel["_seal"]
    )
    is_valid = (
        F.isnull("_frame._corrupt_record")
        & (F.size("_frame.list") == 2)
        & (parsed_checksum == checksum)
    )
    parsed_df = with_columns_evaluated_once(df, _frame=envelope)
    return parsed_df.withColumn(col_name, F.when(is_valid, value)).drop("_frame")


def variant_string_or_null(value: Column) -> Column:
    """Return a variant as a string if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Return a variant as a double if it is a finite JSON number, otherwise null."""
    return F.to_json(value).try_cast("double")


def variant_to_text(value: Column, default: str) -> Column:
    """Cast a variant field to a string, using `default` if the field is missing.

    Strings are unchanged, JSON null becomes SQL null, and other values are serialized as JSON.
    """
    return F.when(value.isNull(), default).otherwise(value.try_cast("string"))
