"""Models that predict analyst labels from article text or from classifier outputs."""

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.parsing import with_columns_evaluated_once
from tickloom.learning.models import (
    accuracy,
    assign_split,
    train_and_predict,
    report_test_metrics,
)
from tickloom.operators import pages
from tickloom.operators.predictions import LABELS, Ensemble
from tickloom.session import materialize

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_TEXT_FEATURES = 1 << 16


def train_text_model(
    requests_df: DataFrame, texts_df: DataFrame, output_dir: str
) -> DataFrame:
    """Train naive Bayes on the unigrams and bigrams of labelled articles, and score all articles.

    Each page is scored once and contributes one training example per distinct label, regardless
    of how often it was requested.
    """
    articles_df = materialize(
        pages.get_latest_per_url(texts_df, "text").dropna(subset="text")
    )
    split_df = pages.deduplicate_requests(requests_df.filter(pages.has_url())).select(
        "request_id", "url", "analyst_label", assign_split().alias("split")
    )
    is_training = F.col("split") == "train"
    labels_df = split_df.filter(is_training).select("url", "analyst_label").distinct()
    train_df = labels_df.join(articles_df, "url")
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_TEXT_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.2),
    ]
    predictions_df = train_and_predict(
        stages, _with_terms(train_df), _with_terms(articles_df), output_dir
    )
    scored_df = materialize(
        pages.join_pages(
            split_df,
            predictions_df.select("url", "predicted_label", "probability"),
            "inner",
        )
    )
    majority_label = (
        scored_df.filter(is_training).agg(F.mode("analyst_label", True)).first()[0]
    )
    report_test_metrics(
        scored_df,
        output_dir,
        accuracy=accuracy(F.col("predicted_label")),
        commonest_label_accuracy=accuracy(F.lit(majority_label)),
    )
    return scored_df.select("request_id", "split", "predicted_label", "probability")


def train_stacking_model(
    verdicts_df: DataFrame, ensemble: Ensemble, output_dir: str
) -> DataFrame:
    """Train a logistic regression that combines the classifiers' labels and scores."""
    features_df = materialize(
        verdicts_df.filter(pages.has_url() & (F.col("votes") > 0)).select(
            "request_id",
            "analyst_label",
            assign_split().alias("split"),
            F.col("final_label").alias("vote_label"),
            array_to_vector(_vote_features(ensemble)).alias("features"),
        )
    )
    stages = [
        LogisticRegression(family="multinomial", regParam=0.01, maxIter=30, tol=1e-4)
    ]
    scored_df = train_and_predict(
        stages, features_df.filter(F.col("split") == "train"), features_df, output_dir
    )
    report_test_metrics(
        scored_df,
        output_dir,
        accuracy=accuracy(F.col("predicted_label")),
        vote_accuracy=accuracy(F.col("vote_label")),
    )
    return scored_df.select(
        "request_id", "split", "vote_label", "predicted_label", "probability"
    )


def _with_terms(articles_df: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    next_words = F.slice("words", 2, F.array_size("words"))
    bigrams = F.zip_with("words", next_words, lambda a, b: F.concat_ws(" ", a, b))
    tokenized_df = with_columns_evaluated_once(articles_df, words=words)
    return tokenized_df.withColumn("terms", F.concat("words", bigrams))


def _vote_features(ensemble: Ensemble) -> Column:
    """Build a one-hot vote indicator and a score feature for each classifier and label.

    All features of a failed classifier are zero.
    """
    features = []
    for index in range(len(ensemble)):
        result = F.col("results")[index]
        score = F.least(F.greatest(result["score"], F.lit(0)), F.lit(1))
        for label in LABELS:
            indicator = result["label"].eqNullSafe(label).cast("double")
            features += [indicator, indicator * score]
    return F.array(*features)
