"""Build LLM prompts for article sentiment analysis and parse the responses."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.parsing import (
    json_number,
    variant_string_or_null,
    variant_to_text,
    with_parsed_json,
)
from tickloom.operators import pages
from tickloom.operators.predictions import LABELS
from tickloom.operators.skew import keep_last

# Default prompt template and sampling parameters.
PROMPT_TEMPLATE = (
    "Perform a sentiment analysis for the following news article about {company}.\n\n"
    "Text:\n{text}\n\n"
    "Return the sentiment as one of: positive, negative, or neutral. "
    "Also provide a confidence score between 0 and 1 in JSON format."
)
SAMPLING_PARAMS = {"max_gen_len": 512, "temperature": 0.5, "top_p": 0.9}

# Fixed messages and snippet length used in replies.
MISSING_URL = "Missing URL"
INVOCATION_FAILED = "Model invocation failed"
NO_GENERATION = "No generation returned"
SNIPPET_LENGTH = 120

RESPONSE_BODY_SCHEMA = "struct<generation: variant>"
SENTIMENT_SCHEMA = (
    "struct<sentiment: variant, confidence: variant, confidence_score: variant>"
)
DOCUMENT_SCHEMA = """
    request_id bigint, status_code int, status string, analysed_at timestamp,
    data struct<
        company: string, text_metrics: struct<length: int, snippet: string>, llm_output: string
    >,
    errors array<string>
"""


def build_prompts(
    requests: DataFrame,
    template: str = PROMPT_TEMPLATE,
    sampling_params: Mapping[str, float] = SAMPLING_PARAMS,
) -> DataFrame:
    """Build the `prompt` and JSON `request_body` for requests with extracted article text.

    `{company}` and `{text}` in the template are substituted; all other braces are literal. The
    text is not truncated.
    """
    placeholders = {"{company}": pages.company_or_default(), "{text}": F.col("text")}
    parts = re.split(f"({'|'.join(map(re.escape, placeholders))})", template)
    prompt = F.concat(
        *[placeholders[part] if part in placeholders else F.lit(part) for part in parts]
    )
    sampling_cols = [
        F.lit(value).alias(name) for name, value in sampling_params.items()
    ]
    return requests.select("request_id", prompt.alias("prompt")).withColumn(
        "request_body", F.to_json(F.struct("prompt", *sampling_cols))
    )


def build_replies(
    requests: DataFrame, previews: DataFrame, responses: DataFrame
) -> DataFrame:
    """Build one reply per distinct request, with the raw model output or a 400 or 500 error.

    `previews` is the output of `pages.extract_previews` for the downloaded pages.
    """
    llm_outputs = _get_latest_answers(
        with_parsed_answer(responses).select(
            "request_id",
            "response_id",
            F.col("answer").isNotNull().alias("generated"),
            variant_to_text(F.col("answer.generation"), NO_GENERATION).alias(
                "llm_output"
            ),
        )
    )
    error = (
        F.when(~pages.has_url(), MISSING_URL)
        .when(F.col("text_length").isNull(), pages.FETCH_FAILED)
        .when(~F.col("generated").eqNullSafe(True), INVOCATION_FAILED)
    )
    succeeded = F.col("error").isNull()
    status_code = F.when(succeeded, 200).when(F.col("error") == INVOCATION_FAILED, 500)
    result_cols = ["text_length", "text_snippet", "llm_output"]
    return (
        pages.join_pages(
            pages.deduplicate_requests(requests), pages.text_metrics(previews)
        )
        .join(llm_outputs, "request_id", "left")
        .withColumn("error", error)
        .select(
            "request_id",
            pages.company_or_default().alias("company"),
            F.col("requested_at").alias("analysed_at"),
            status_code.otherwise(400).alias("status_code"),
            F.when(succeeded, "success").otherwise("error").alias("status"),
            "error",
            *[F.when(succeeded, F.col(name)).alias(name) for name in result_cols],
        )
    )


def documents(replies: DataFrame) -> DataFrame:
    """Convert the output of `build_replies` to nested documents with either `data` or `errors`."""
    metrics = F.struct(
        F.col("text_length").alias("length"), F.col("text_snippet").alias("snippet")
    )
    data = F.struct("company", metrics.alias("text_metrics"), "llm_output")
    succeeded = F.col("error").isNull()
    return replies.select(
        "request_id",
        "status_code",
        "status",
        "analysed_at",
        F.when(succeeded, data).alias("data"),
        F.when(~succeeded, F.array("error")).alias("errors"),
    )


def extract_answer_labels(responses: DataFrame) -> DataFrame:
    """Parse `label` and `confidence` from the first JSON object in each request's latest answer."""
    generations = with_parsed_answer(responses).withColumn(
        "text", variant_string_or_null(F.col("answer.generation"))
    )
    first_json_object = F.regexp_extract("text", r"\A[^{]*+(\{[^}]*+\})", 1)
    parsed = with_parsed_json(
        generations, "opinion", first_json_object, SENTIMENT_SCHEMA
    ).withColumns(
        {
            "label": F.lower(
                F.trim(variant_string_or_null(F.col("opinion.sentiment")))
            ),
            "stated": json_number(
                F.coalesce("opinion.confidence", "opinion.confidence_score")
            ),
        }
    )
    is_valid_label = F.col("label").isin(*LABELS)
    parse_state = (
        F.when(F.col("text").isNull(), "no_text")
        .when(F.col("opinion").isNull(), "no_json")
        .when(is_valid_label, "ok")
        .otherwise("bad_label")
    )
    return _get_latest_answers(
        parsed.select(
            "request_id",
            "response_id",
            parse_state.alias("parse_state"),
            F.when(is_valid_label, F.col("label")).alias("label"),
            F.when(
                is_valid_label & F.col("stated").between(0, 1), F.col("stated")
            ).alias("confidence"),
        )
    )


def count_calls_per_request(responses: DataFrame) -> DataFrame:
    """Count model calls per request and find the latest `landing` with a successful one, if any."""
    answered_run = F.max(F.when(F.isnotnull("answer"), F.col("landing"))).alias(
        "answered_run"
    )
    call_count = F.count_distinct("response_id").cast("int").alias("model_calls")
    return (
        with_parsed_answer(responses)
        .groupBy("request_id")
        .agg(call_count, answered_run)
    )


def with_parsed_answer(responses: DataFrame) -> DataFrame:
    """Add the parsed body as `answer`, which is null if the call failed."""
    body = F.when(F.col("fetch_error").isNull(), F.col("body"))
    return with_parsed_json(responses, "answer", body, RESPONSE_BODY_SCHEMA)


def _get_latest_answers(answers: DataFrame) -> DataFrame:
    return keep_last(answers, ["request_id"], ["response_id"]).drop("response_id")
