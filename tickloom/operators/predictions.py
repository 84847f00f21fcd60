"""Parse raw classifier responses into one standardized result per request and classifier."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tickloom.functions.numbers import round_to_four_places
from tickloom.functions.parsing import (
    json_number,
    variant_string_or_null,
    with_columns_evaluated_once,
    with_parsed_json,
)

PREDICTION_SCHEMA = "struct<label: variant, score: variant>"
LABELS = ("positive", "neutral", "negative")

# Error messages for a classifier that produced no result.
NO_RESPONSE = "No response"
CALL_FAILED = "Call failed"
INVALID_JSON = "Invalid JSON"
UNEXPECTED_STRUCTURE = "Unexpected response structure"
BAD_PREDICTION = "Bad prediction"

# Confidence bands as (name, exclusive lower bound on the score, legend text).
CONFIDENCE_BANDS = (
    ("very high confidence", 0.9, ">90% certainty"),
    ("high confidence", 0.7, "70-90% certainty"),
    ("moderate confidence", 0.5, "50-70% certainty"),
    ("low confidence", None, "<50% certainty"),
)


@dataclass(frozen=True)
class Classifier:
    """A model in the voting ensemble, with its mapping from raw to standard labels."""

    name: str
    order: int
    model_id: str
    upper_case: bool
    meanings: Mapping[str, str]

    @classmethod
    def from_row(cls, row: Row) -> "Classifier":
        """Build from a row of the classifiers input, keeping the first entry for each raw label."""
        entries = {
            e.raw_label: e.std_label for e in reversed(row.label_map) if e is not None
        }
        label_map = {
            raw: standard
            for raw, standard in entries.items()
            if raw is not None and standard
        }
        return cls(
            row.model_name,
            row.model_ord,
            row.model_id,
            row.label_case == "upper",
            label_map,
        )

    def standard_label(self, raw_label: Column) -> Column:
        """Normalize case and map to a standard label; unmapped labels have 'label_' removed."""
        label = F.upper(raw_label) if self.upper_case else F.lower(raw_label)
        label_cases = [
            F.when(label == raw, standard) for raw, standard in self.meanings.items()
        ]
        return F.coalesce(*label_cases, F.replace(label, F.lit("label_")))


Ensemble = Sequence[Classifier]


def collect_ensemble(classifiers: DataFrame) -> Ensemble:
    """Collect the classifier configuration in voting order, to be inlined into the query plan."""
    rows = classifiers.collect()
    if not rows:
        raise ValueError("A panel needs at least one classifier")
    return sorted(
        map(Classifier.from_row, rows), key=lambda model: (model.order, model.name)
    )


def confidence_band(score: Column) -> Column:
    """Return the name of the confidence band for `score`, or null if the score is null."""
    band_cases = [
        F.when(score.isNotNull() if threshold is None else score > threshold, band)
        for band, threshold, _ in CONFIDENCE_BANDS
    ]
    return F.coalesce(*band_cases)


def decode(responses: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse each response's top prediction into `raw_label` and `raw_score`, or set `error`.

    The body may be a list of predictions, a nested list, or a single prediction. Ties go to the
    first prediction. No shuffle is required, and duplicate responses are kept.
    """
    is_http_success = F.coalesce(F.col("status_code") < 400, F.lit(False))
    parsed = with_parsed_json(
        responses, "answer", F.when(is_http_success, F.col("body")), "variant"
    )
    single_prediction = F.col("answer").try_cast(PREDICTION_SCHEMA)
    predictions = F.coalesce(
        F.try_variant_get("answer", "$[0]", f"array<{PREDICTION_SCHEMA}>"),
        F.col("answer").try_cast(f"array<{PREDICTION_SCHEMA}>"),
        F.when(single_prediction["label"].isNotNull(), F.array(single_prediction)),
        F.array(),
    )
    with_predictions = with_columns_evaluated_once(parsed, predictions=predictions)
    with_scores = with_columns_evaluated_once(
        with_predictions, scores=F.transform("predictions.score", json_number)
    )
    max_score = F.array_max("scores")
    top_prediction = F.get(
        "predictions", F.array_position("scores", max_score).cast("int") - 1
    )
    error = (
        F.when(~is_http_success, CALL_FAILED)
        .when(F.col("answer").isNull(), INVALID_JSON)
        .when(F.array_size("scores") == 0, UNEXPECTED_STRUCTURE)
        .when(F.exists("scores", F.isnull) | F.isnull("top_label"), BAD_PREDICTION)
    )
    validated = with_scores.withColumn(
        "top_label", variant_string_or_null(top_prediction["label"])
    ).withColumn("error", error)
    is_valid = F.col("error").isNull()
    return validated.select(
        "response_id",
        "request_id",
        "model_name",
        *carry,
        F.when(is_valid, F.col("top_label")).alias("raw_label"),
        F.when(is_valid, max_score).alias("raw_score"),
        "error",
        F.when(F.col("error") == UNEXPECTED_STRUCTURE, F.col("body")).alias(
            "raw_response"
        ),
    )


def parse_scored_inputs(responses: DataFrame) -> DataFrame:
    """Parse newly ingested classifier responses into their model input, status, label and score."""
    return decode(responses, carry=["model_input"]).selectExpr(
        "request_id",
        "model_name",
        "model_input",
        "if(error IS NULL, 'success', 'failed') AS status",
        "raw_label AS label",
        "raw_score AS score",
    )


def audit_labels(responses: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Count responses per classifier and top raw label, with the label that each maps to."""
    raw_label = F.col("raw_label")
    label_cases = [
        F.when(F.col("model_name") == m.name, m.standard_label(raw_label))
        for m in ensemble
    ]
    return (
        decode(responses)
        .groupBy("model_name", "raw_label")
        .agg(F.count_distinct("response_id").alias("answers"))
        .withColumn("label", F.coalesce(*label_cases))
        .dropna(subset="label")
        .withColumn("is_standard", F.col("label").isin(*LABELS))
    )


def with_results(
    requests: DataFrame, responses: DataFrame, ensemble: Ensemble
) -> DataFrame:
    """Return each distinct request with its `results`, one per classifier in voting order.

    A single aggregation combines requests with their responses and deduplicates both.
    """
    flagged_requests = requests.withColumn("_asked", F.lit(True))
    combined = flagged_requests.unionByName(decode(responses), allowMissingColumns=True)
    aggregated = collect_latest_answers(
        combined, ensemble, flagged_requests.drop("request_id").columns
    ).filter("_asked")
    return aggregated.select(
        *requests.columns, standardize_results(ensemble).alias("results")
    )


def collect_latest_answers(
    combined: DataFrame, ensemble: Ensemble, request_cols: Sequence[str]
) -> DataFrame:
    """Aggregate a union of requests and decoded responses into one row per request.

    Each row has `request_cols` and an `answers` array with each classifier's latest response.
    """
    response = F.struct(
        "response_id", "raw_label", "raw_score", "error", "raw_response"
    )
    latest_responses = [
        F.max_by(
            response, F.when(F.col("model_name") == model.name, F.col("response_id"))
        )
        for model in ensemble
    ]
    request_aggs = [F.max(name).alias(name) for name in request_cols]
    return combined.groupBy("request_id").agg(
        *request_aggs, F.array(*latest_responses).alias("answers")
    )


def count_calls_per_request(responses: DataFrame) -> DataFrame:
    """Count successful classifiers (`votes`) and distinct calls (`model_calls`) per request."""
    successful_models = F.collect_set(F.when(F.isnull("error"), F.col("model_name")))
    call_count = F.count_distinct("response_id").cast("int").alias("model_calls")
    return (
        decode(responses)
        .groupBy("request_id")
        .agg(F.size(successful_models).alias("votes"), call_count)
    )


def explode_results(request_results: DataFrame, *carry: Column | str) -> DataFrame:
    """Explode the output of `with_results` into one row per request and classifier."""
    return request_results.select(*carry, F.inline("results"))


def standardize_results(ensemble: Ensemble) -> Column:
    """Standardize `collect_latest_answers` output, marking classifiers with no response as failed."""
    model_structs = [
        F.struct(
            F.lit(model.name),
            F.lit(model.order),
            F.lit(model.model_id),
            model.standard_label(F.col("answers")[index]["raw_label"]),
        )
        for index, model in enumerate(ensemble)
    ]
    model_schema = (
        "struct<model_name: string, model_ord: bigint, model_id: string, label: string>"
    )

    def build_result(model_struct: Column, response: Column) -> Column:
        score = response["raw_score"]
        return F.struct(
            *[
                model_struct[name].alias(name)
                for name in ("model_name", "model_ord", "model_id")
            ],
            F.when(score.isNull(), "failed").otherwise("success").alias("status"),
            model_struct["label"].alias("label"),
            round_to_four_places(score).alias("score"),
            confidence_band(score).alias("confidence"),
            F.when(response.isNull(), NO_RESPONSE)
            .otherwise(response["error"])
            .alias("error"),
            response["raw_response"].alias("raw_response"),
        )

    return F.zip_with(
        F.array(*model_structs).cast(f"array<{model_schema}>"), "answers", build_result
    )
