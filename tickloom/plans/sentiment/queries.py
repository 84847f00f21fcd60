"""Queries over sentiment requests, fetched pages and model responses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.markup import CONTAINER_SELECTORS
from tickloom.jobs import sentiment as jobs
from tickloom.learning import sentiment as learning
from tickloom.operators import evaluation, generation, pages, predictions, voting
from tickloom.plans.data import DataFolder
from tickloom.session import new_work_folder
from tickloom.sources import stores
from tickloom.sources.inputs import (
    ARTICLE_REQUESTS,
    CLASSIFIERS,
    LLM_RESPONSES,
    MODEL_RESPONSES,
    PAGE_RESPONSES,
)

ENSEMBLE_INPUTS = (ARTICLE_REQUESTS, PAGE_RESPONSES, MODEL_RESPONSES, CLASSIFIERS)


def article_text(
    spark: SparkSession,
    data_dir: str,
    containers: Sequence[str] = CONTAINER_SELECTORS,
    close_paragraphs: bool = False,
) -> DataFrame:
    """Extract each page's text from the first match in `containers`, falling back to its title."""
    page_texts = DataFolder(spark, data_dir).page_texts(containers, close_paragraphs)
    return pages.get_latest_per_url(page_texts, "text_source", "text")


def extraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the containers matched and how often text is empty or too long, per publisher."""
    return pages.audit_extraction(DataFolder(spark, data_dir).page_texts())


def prediction_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw classifier response into its top prediction or an error."""
    responses = DataFolder(spark, data_dir).read_to_parse(MODEL_RESPONSES)
    return predictions.decode(responses).distinct()


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the label maps by listing each classifier's raw labels and their standard labels."""
    data = DataFolder(spark, data_dir)
    return predictions.audit_labels(data.read_to_parse(MODEL_RESPONSES), data.panel)


def model_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard label, four-decimal score and confidence band per request and classifier."""
    ballots = DataFolder(spark, data_dir).ballots()
    return predictions.explode_results(ballots, "request_id").drop("raw_response")


def vote_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count votes per request and label, including labels that did not win."""
    return voting.tally_votes(DataFolder(spark, data_dir).verdicts())


def sentiment_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request, extract its text, run the ensemble vote and store the prediction."""
    input_paths = DataFolder(spark, data_dir).locate(*ENSEMBLE_INPUTS)
    return jobs.score_requests(spark, *input_paths, new_work_folder(spark, "sentiment"))


def sentiment_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a nested JSON response per request with model results, final prediction and legend."""
    input_paths = DataFolder(spark, data_dir).locate(*ENSEMBLE_INPUTS)
    return jobs.export_replies(spark, *input_paths, new_work_folder(spark, "replies"))


def llm_prompts(
    spark: SparkSession,
    data_dir: str,
    template: str = generation.PROMPT_TEMPLATE,
    sampling: Mapping[str, float] = generation.SAMPLING_PARAMS,
) -> DataFrame:
    """Build the LLM prompt and request body for each successfully fetched article."""
    input_paths = DataFolder(spark, data_dir).locate(ARTICLE_REQUESTS, PAGE_RESPONSES)
    return generation.build_prompts(
        jobs.read_articles(spark, *input_paths), template, sampling
    )


def llm_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw LLM output and text metrics, or an error, for each request."""
    input_paths = DataFolder(spark, data_dir).locate(
        ARTICLE_REQUESTS, PAGE_RESPONSES, LLM_RESPONSES
    )
    return jobs.answer_with_language_model(spark, *input_paths)


def llm_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a nested JSON response per request with the LLM output or the error."""
    input_paths = DataFolder(spark, data_dir).locate(
        ARTICLE_REQUESTS, PAGE_RESPONSES, LLM_RESPONSES
    )
    return jobs.export_generated_replies(
        spark, *input_paths, new_work_folder(spark, "generated-replies")
    )


def llm_answer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the label and confidence from each free-text LLM response."""
    return generation.extract_answer_labels(
        DataFolder(spark, data_dir).read_to_parse(LLM_RESPONSES)
    )


def llm_vs_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare LLM and ensemble labels with each other and with the analyst labels."""
    ensemble_df = DataFolder(spark, data_dir).verdicts()
    return evaluation.compare_llm_to_ensemble(
        ensemble_df, llm_answer_labels(spark, data_dir)
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed and chance-corrected agreement for each pair of classifiers."""
    data = DataFolder(spark, data_dir)
    return evaluation.compute_agreement(data.ballots(), data.panel)


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly failures, unmapped labels and label distribution drift per classifier."""
    return evaluation.compute_drift(DataFolder(spark, data_dir).ballots())


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per confidence band, using the analyst labels as ground truth."""
    return evaluation.compute_calibration(DataFolder(spark, data_dir).verdicts())


def model_weighted_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the vote, weighting each result by score and estimated classifier reliability."""
    data = DataFolder(spark, data_dir)
    return voting.compute_weighted_vote(data.verdicts(), data.panel)


def sentiment_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an in-house text classifier on the analyst labels and score every fetched article."""
    data = DataFolder(spark, data_dir)
    model_path = new_work_folder(spark, "text-model")
    return learning.train_text_model(
        data.read(ARTICLE_REQUESTS), data.page_texts(), model_path
    )


def ensemble_stacker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a stacking model on the analyst labels to improve on the unweighted ensemble vote."""
    data = DataFolder(spark, data_dir)
    return learning.train_stacking_model(
        data.verdicts(), data.panel, new_work_folder(spark, "stacker-model")
    )
