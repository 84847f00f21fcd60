"""A toxicity classifier on character n-grams, scaled by their naive Bayes log-count ratios.

This follows Wang and Manning, "Baselines and Bigrams" (2012): each feature is an n-gram presence
indicator times its toxic to non-toxic log-count ratio, and a linear support vector machine learns
the feature weights. Only n-grams strongly associated with toxicity are selected, so that the score
of a long non-toxic text does not drift and a few insults in it still count.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import svm
from tickloom.llm.batches import broadcast_model
from tickloom.llm.documents import document_id, text_or_empty
from tickloom.llm.ngrams import CharNgrams
from tickloom.session import materialize

NGRAMS = CharNgrams(shortest=4, longest=7, bits=22)
EXAMPLES_PER_CLASS = 10_000
THRESHOLD = 0.7

_EXAMPLES_PER_TASK = 2_000
_COUNT_BLOCKS = 16
_MIN_LOG_RATIO = 1.0
# Critical value of the G-test at p = 0.001.
_MIN_SIGNIFICANCE = 10.83
_SVM_COST = 0.01
_EPOCHS = 20
# The bias is learned as the weight of an extra feature with this constant value.
_BIAS_FEATURE = 4.0
# Non-toxic texts cluster at a margin of -1. Unseen toxic texts fall short of 1, as features were
# selected on the training set, so the boundary is shifted this far towards the non-toxic class.
_DECISION_BOUNDARY_SHIFT = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose margin is `bias` plus the `weights` of the `features` in a text."""

    ngrams: CharNgrams
    features: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    def score(self, text: str) -> float:
        """Return a score from 0 (clearly non-toxic) to 1 (clearly toxic)."""
        return svm.margin_to_confidence(
            self.bias + self.weights[self.features_in(text)].sum()
        )

    def features_in(self, text: str) -> np.ndarray:
        """Return the indices into `features` of the n-grams present in the text."""
        hashes = self.ngrams.hashes(text)
        return np.searchsorted(
            self.features, np.unique(hashes[self._is_feature.take(hashes)])
        )

    @cached_property
    def _is_feature(self) -> np.ndarray:
        mask = np.zeros(self.ngrams.size, bool)
        mask[self.features] = True
        return mask


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    ngrams: CharNgrams = NGRAMS,
) -> ToxicityModel:
    """Train a model on the documents labelled 1 or 0 in `labels` (`doc_id`, `toxic`).

    At most `examples_per_class` documents per class are sampled, by id hash. Duplicate texts count
    once. Null labels and null ids are ignored, and conflicting labels resolve to 1.
    If no n-gram is selected, for example when a class has no examples, every text scores 0.5.
    """
    examples = materialize(_sample_examples(documents, labels, examples_per_class))
    class_sizes = dict(examples.groupBy("toxic").count().collect())
    empty_model = ToxicityModel(ngrams, np.empty(0, np.int64), np.empty(0))
    if len(class_sizes) < 2:
        return empty_model
    examples = examples.repartition(1 + sum(class_sizes.values()) // _EXAMPLES_PER_TASK)
    features, log_ratios = _select_toxic_ngrams(
        _compute_document_frequencies(examples, ngrams)
    )
    naive_bayes = ToxicityModel(ngrams, features, log_ratios)
    return _fit_svm(naive_bayes, examples) if len(features) else empty_model


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, a `score` in [0, 1] and `predicted` (1 if score >= `threshold`) per row.

    The score depends only on the full text; a null or empty text is scored on the bias alone.
    Rows are scored independently, so duplicates and null ids are supported.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    model_bc = broadcast_model(documents.sparkSession, model)

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model_bc.value.score(text.as_py()) for text in texts], pa.float64()
        )

    scored = documents.select(document_id(), score_udf(text_or_empty()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, examples_per_class: int
) -> DataFrame:
    """Sample ids per class, then fetch their texts. The sample is bounded, so it is broadcast."""
    max_label = F.max(F.col("toxic").cast("int")).alias("toxic")
    doc_labels = (
        labels.groupBy("doc_id").agg(max_label).join(documents, "doc_id", "left_semi")
    )
    negatives, positives = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(examples_per_class)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    return (
        texts.join(F.broadcast(negatives.union(positives)), "doc_id")
        .groupBy("text")
        .agg(max_label)
    )


def _compute_document_frequencies(
    examples: DataFrame, ngrams: CharNgrams
) -> np.ndarray:
    """Count the non-toxic and toxic examples containing each feature, in a fixed-size array."""
    schema = "block long, counts binary"
    partial_counts = examples.mapInArrow(
        partial(_count_features_in_partition, ngrams=ngrams), schema
    )
    blocks = (
        partial_counts.groupBy("block")
        .applyInArrow(_sum_count_blocks, schema)
        .collect()
    )
    return np.frombuffer(
        b"".join(counts for _, counts in sorted(blocks)), np.int32
    ).reshape(2, -1)


def _count_features_in_partition(
    batches: Iterator[pa.RecordBatch], ngrams: CharNgrams
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, ngrams.size), np.int32)
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
            counts[label][ngrams.hashes(text.as_py())] += 1
    for block_id, block_counts in enumerate(
        np.array_split(counts.ravel(), _COUNT_BLOCKS)
    ):
        yield pa.record_batch({"block": [block_id], "counts": [block_counts.tobytes()]})


def _sum_count_blocks(parts: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(part.as_buffer(), np.int32) for part in parts["counts"])
    return pa.table({"block": parts["block"][:1], "counts": [total.tobytes()]})


def _select_toxic_ngrams(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly more frequent in toxic text and their log-count ratios."""
    totals = counts.sum(axis=1, keepdims=True) + 1
    features = np.flatnonzero(counts[1] > 1)
    observed = counts[:, features]
    non_toxic_freq, toxic_freq = (observed + 1) / totals
    log_ratios = np.log(toxic_freq / non_toxic_freq)
    expected = observed.sum(axis=0) * totals / totals.sum()
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    is_selected = (log_ratios >= _MIN_LOG_RATIO) & (g_statistic >= _MIN_SIGNIFICANCE)
    return features[is_selected], log_ratios[is_selected]


def _fit_svm(naive_bayes: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the SVM on the driver, collecting only the few selected features of each example."""

    @F.arrow_udf("array<int>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [naive_bayes.features_in(t.as_py()) for t in texts], pa.list_(pa.int32())
        )

    features_col = F.array_append(
        extract_features_udf("text"), len(naive_bayes.features)
    ).alias("present")
    rows = examples.select(
        F.xxhash64("text").alias("order"), "toxic", features_col
    ).toArrow()
    rows, scale = rows.sort_by("order"), np.append(naive_bayes.weights, _BIAS_FEATURE)
    training_examples = [
        svm.TrainingExample(
            2 * label - 1, indices := row_features.values.to_numpy(), scale[indices]
        )
        for label, row_features in zip(rows["toxic"].to_pylist(), rows["present"])
    ]
    weights = svm.fit(training_examples, len(scale), _SVM_COST, _EPOCHS) * scale
    return replace(
        naive_bayes, weights=weights[:-1], bias=weights[-1] + _DECISION_BOUNDARY_SHIFT
    )
