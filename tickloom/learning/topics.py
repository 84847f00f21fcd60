"""Topic modelling to find recurring news topics, such as earnings, orders or fines."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    ElementwiseProduct,
    HashingTF,
    Normalizer,
    StopWordsRemover,
)
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.learning.models import SEED, fit_and_reload
from tickloom.session import materialize

# Number of hash buckets. Feature hashing keeps every term, so no vocabulary limit is needed.
NUM_TERM_FEATURES = 1 << 14
# Headlines are upweighted because they state the topic, while descriptions add background.
HEADLINE_WEIGHT = 5
# Weight multiplier for words that are always capitalised, such as company and place names.
NAME_WEIGHT = 0.1
TERMS_PER_TOPIC = 6

_MARKUP_PATTERN = r"</?[a-zA-Z][^<>]*>|&#?\w+;"
_MIN_LIFT = 1.5


def assign_topics(
    articles_df: DataFrame, output_dir: str, count: int = 40
) -> DataFrame:
    """Assign each article a `topic` by k-means on TF-IDF vectors, along with the topic's top terms.

    Both are null only for articles that contain no words. A subject with varied wording, such as
    orders won and orders lost, is split across several topics.
    """
    text = F.concat_ws(" ", *["title"] * HEADLINE_WEIGHT, "description")
    words = F.regexp_extract_all(
        F.regexp_replace(text, _MARKUP_PATTERN, " "), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    tokenized_df = materialize(articles_df.select("news_id", words.alias("words")))
    blank_articles_df = tokenized_df.filter(F.size("words") == 0).selectExpr(
        "news_id", "int(NULL) AS topic", "cast(NULL AS array<string>) AS topic_terms"
    )
    train_df = tokenized_df.filter(F.size("words") > 0).withColumns(
        {
            "terms": _remove_stop_words(F.transform("words", F.lower)),
            "lower_case": F.filter("words", lambda word: word == F.lower(word)),
        }
    )
    if train_df.isEmpty():
        return blank_articles_df
    stages = [
        _build_hashing_tf("terms"),
        ElementwiseProduct(
            scalingVec=_compute_idf_weights(train_df),
            inputCol="terms_counts",
            outputCol="weights",
        ),
        Normalizer(inputCol="weights", outputCol="features"),
        KMeans(k=count, predictionCol="topic", maxIter=10, tol=0.01, seed=SEED),
    ]
    model = fit_and_reload(stages, train_df, output_dir)
    assignments_df = materialize(
        model.transform(train_df).select("news_id", "topic", "terms")
    )
    joined_df = assignments_df.join(
        F.broadcast(_get_top_terms(assignments_df)), "topic", "left"
    )
    topic_terms = F.coalesce("topic_terms", F.array()).alias("topic_terms")
    return joined_df.select("news_id", "topic", topic_terms).union(blank_articles_df)


def _remove_stop_words(terms: Column) -> Column:
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return F.filter(terms, lambda term: ~term.isin(stop_words))


def _build_hashing_tf(input_col: str) -> HashingTF:
    return HashingTF(
        numFeatures=NUM_TERM_FEATURES,
        inputCol=input_col,
        outputCol=f"{input_col}_counts",
    )


def _compute_idf_weights(train_df: DataFrame) -> np.ndarray:
    """Compute IDF weights, downweighting proper nouns and terms too rare to define a topic."""
    tf_df = PipelineModel(
        [_build_hashing_tf("terms"), _build_hashing_tf("lower_case")]
    ).transform(train_df)
    doc_freq_exprs = [
        Summarizer.numNonZeros(F.col(f"{c}_counts")) for c in ("terms", "lower_case")
    ]
    num_docs, *vectors = tf_df.agg(F.count("*"), *doc_freq_exprs).first()
    doc_freq, lowercase_doc_freq = (vector.toArray() for vector in vectors)
    case_weight = np.clip(lowercase_doc_freq / np.maximum(doc_freq, 1), NAME_WEIGHT, 1)
    return (
        np.log((num_docs + 1) / (doc_freq + 1))
        * case_weight
        * doc_freq
        / (doc_freq + 2)
    )


def _get_top_terms(assignments_df: DataFrame) -> DataFrame:
    """Return each topic's top terms: those frequent within the topic and rare outside it."""
    num_docs = assignments_df.count()
    topic_sizes_df = assignments_df.groupBy("topic").agg(F.count("*").alias("size"))
    term_stats_df = (
        assignments_df.select(
            "topic", F.explode(F.array_distinct("terms")).alias("term")
        )
        .groupBy("topic", "term")
        .count()
        .withColumn(
            "share", F.col("count") / F.sum("count").over(Window.partitionBy("term"))
        )
        .join(F.broadcast(topic_sizes_df), "topic")
        .filter(F.col("share") > _MIN_LIFT * F.col("size") / num_docs)
    )
    rank_window = Window.partitionBy("topic").orderBy(
        F.desc(F.col("count") * F.col("share")), "term"
    )
    ranked_df = term_stats_df.withColumn("place", F.row_number().over(rank_window))
    sorted_terms = F.sort_array(F.collect_list(F.struct("place", "term")))["term"]
    top_terms_df = ranked_df.filter(F.col("place") <= TERMS_PER_TOPIC)
    return top_terms_df.groupBy("topic").agg(sorted_terms.alias("topic_terms"))
