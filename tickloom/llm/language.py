"""Two-stage language identification: predict the family, then the language within it.

Both stages use linear support vector machines (SVMs) on character n-grams. Families are classified
one-vs-rest. Languages within a family are classified by one-vs-one voting: each SVM is trained on
just two languages, so it can focus on the features that separate closely related ones.

Each SVM is trained in a single task on a bounded sample, and all are trained in parallel.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm import svm
from tickloom.llm.batches import broadcast_model
from tickloom.llm.documents import document_id, text_or_empty
from tickloom.llm.ngrams import CharNgrams
from tickloom.operators.skew import broadcast_or_salted_join
from tickloom.session import materialize

UNDETERMINED = "und"
NGRAMS = CharNgrams(shortest=1, longest=4, bits=16)
MAX_EXAMPLES_PER_LANGUAGE = 500

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
LANGUAGE_FAMILIES = {
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Dravidian": "kn ml ta te",
    "Germanic": "af da de en fo is lb nb nl nn no sv",
    "Indo-Aryan": "as bn gu hi mr ne or pa si ur",
    "Iranian": "fa ku ps tg",
    "Malayo-Polynesian": "id jv ms su tl",
    "Romance": "ca es fr gl it oc pt ro",
    "Semitic": "am ar he mt",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tk tr tt uz",
    "Uralic": "et fi hu",
}

_MAX_MODEL_BYTES = 256 << 20
_EXCERPT_WORD_COUNTS = (1, 2, 3, 5, 8, 20)
_SVM_COST = 1.0
_EPOCHS = 6


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: languages grouped by family, and one weight row per SVM."""

    ngrams: CharNgrams
    families: list[list[str]]
    family_weights: np.ndarray
    pair_weights: list[np.ndarray]

    def predict(self, text: str) -> tuple[str, float]:
        """Return the language and a confidence based on the smallest margin of either stage."""
        features, values = _to_unit_vector(self.ngrams, text)
        family_margins = self.family_weights.take(features, axis=1) @ values
        family_idx = int(family_margins.argmax())
        languages = self.families[family_idx]
        pair_margins = np.zeros((len(languages), len(languages)))
        pairs = combinations(range(len(languages)), 2)
        for pair, margin in zip(
            pairs, self.pair_weights[family_idx].take(features, axis=1) @ values
        ):
            pair_margins[pair], pair_margins[pair[::-1]] = margin, -margin
        best_idx = max(
            range(len(languages)),
            key=lambda i: ((pair_margins[i] > 0).sum(), pair_margins[i].sum()),
        )
        min_margin = np.delete(pair_margins[best_idx], best_idx).min(
            initial=family_margins[family_idx]
        )
        return languages[best_idx], svm.margin_to_confidence(min_margin)


def train_language_model(
    labelled_df: DataFrame,
    examples_per_language: int = MAX_EXAMPLES_PER_LANGUAGE,
    families: Mapping[str, str] = LANGUAGE_FAMILIES,
    ngrams: CharNgrams = NGRAMS,
) -> LanguageModel:
    """Train a language model on the `text` and `lang` columns of `labelled_df`.

    At most `examples_per_language` distinct texts per language are sampled by hash, and each is
    augmented with a few short excerpts. Rows with a null language or no letters are ignored.
    The model is broadcast, so a label set that would push it past 256 MB raises `ValueError`.
    """
    examples_df = materialize(_sample_examples(labelled_df, examples_per_language))
    max_svms = _MAX_MODEL_BYTES // (4 * ngrams.size)
    language_rows = examples_df.select("lang").distinct().take(max_svms + 1)
    groups = _group_by_family([row.lang for row in language_rows], families)
    all_languages = [language for group in groups for language in group]
    svm_specs = [(group, all_languages) for group in groups]
    svm_specs += [
        ([lang_a], [lang_a, lang_b])
        for group in groups
        for lang_a, lang_b in combinations(group, 2)
    ]
    if len(svm_specs) > max_svms:
        raise ValueError("Too many languages for a model of this many features")
    weights = _train_svms(examples_df, svm_specs, ngrams)
    end_offsets = np.cumsum(
        [len(groups), *[len(group) * (len(group) - 1) // 2 for group in groups]]
    )
    family_weights, *pair_weights = np.split(weights, end_offsets[:-1])
    return LanguageModel(ngrams, groups, family_weights, pair_weights)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` from 0 to 1 for each row, based only on its text.

    Null texts and texts with no letters get `und` with a score of 0, as do all texts if the model
    has no languages. Tied votes are broken by the larger sum of margins, then alphabetically.
    Rows are classified independently, so duplicate rows and null ids need no special handling.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            (
                model_broadcast.value.predict(text.as_py())
                if text.is_valid
                else (UNDETERMINED, 0.0)
            )
            for text in texts
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    classifiable_text = F.when(
        _has_letter() & F.lit(bool(model.families)), F.col("text")
    )
    predictions_df = documents.select(
        document_id(), predict(classifiable_text).alias("verdict")
    )
    return predictions_df.select("doc_id", "verdict.*")


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _sample_examples(labelled_df: DataFrame, examples_per_language: int) -> DataFrame:
    """Sample the texts with the smallest hashes for each language.

    Hashes are uniformly distributed, so a cutoff can be estimated from each language's row count.
    Only about twice the required rows reach the ranking window, regardless of language skew.
    """
    valid_df = labelled_df.filter(F.col("lang").isNotNull() & _has_letter())
    hashed_df = valid_df.select(
        "lang", "text", F.xxhash64("lang", "text").alias("ticket")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("ticket"))
    distinct_hashes_df = materialize(hashed_df.select("lang", "ticket").distinct())
    lang_counts_df = distinct_hashes_df.groupBy("lang").count()
    with_counts_df = broadcast_or_salted_join(
        distinct_hashes_df, lang_counts_df, "lang", "ticket", lang_counts_df.count()
    )
    expected_rank = (F.col("ticket") / float(2**64) + 0.5) * F.col("count")
    ranked_df = with_counts_df.filter(
        expected_rank <= 2 * examples_per_language + 50
    ).withColumn("rank", rank)
    sampled_hashes_df = materialize(
        ranked_df.filter(F.col("rank") <= examples_per_language).select("ticket")
    )
    return broadcast_or_salted_join(
        hashed_df, sampled_hashes_df, "ticket", "text", sampled_hashes_df.count()
    ).distinct()


def _group_by_family(
    languages: Iterable[str], families: Mapping[str, str]
) -> list[list[str]]:
    family_by_language = {
        code: name for name, codes in families.items() for code in codes.split()
    }
    groups = defaultdict(list)
    for language in sorted(languages):
        groups[family_by_language.get(language, (language,))].append(language)
    return list(groups.values())


def _train_svms(
    examples_df: DataFrame,
    svm_specs: list[tuple[list[str], list[str]]],
    ngrams: CharNgrams,
) -> np.ndarray:
    """Train one SVM per (positive languages, training languages) spec and return the weights."""
    svm_labels_df = examples_df.sparkSession.createDataFrame(
        [
            (svm_id, language, 1 if language in positive_languages else -1)
            for svm_id, (positive_languages, training_languages) in enumerate(svm_specs)
            for language in training_languages
        ],
        "machine long, lang string, side int",
    )

    def train_svm(table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by("ticket")
        training_examples = [
            svm.TrainingExample(label, *_to_unit_vector(ngrams, passage))
            for text, label in zip(
                sorted_table["text"].to_pylist(), sorted_table["side"].to_pylist()
            )
            for passage in _augment_with_excerpts(text)
        ]
        weights = svm.fit(training_examples, ngrams.size, _SVM_COST, _EPOCHS).tobytes()
        return pa.table({"machine": table["machine"][:1], "weights": [weights]})

    training_df = examples_df.join(F.broadcast(svm_labels_df), "lang")
    grouped_by_svm = training_df.repartitionByRange(
        max(len(svm_specs), 1), "machine"
    ).groupBy("machine")
    weight_rows = sorted(
        grouped_by_svm.applyInArrow(train_svm, "machine long, weights binary").collect()
    )
    weights = b"".join(row.weights for row in weight_rows)
    return np.frombuffer(weights, np.float32).reshape(-1, ngrams.size)


def _augment_with_excerpts(text: str) -> Iterator[str]:
    """Yield the full text, then excerpts that train the SVMs on harder, short inputs."""
    yield text
    words = text.split()
    for i, word_count in enumerate(_EXCERPT_WORD_COUNTS):
        start = (2 * i + 1) * len(words) // (2 * len(_EXCERPT_WORD_COUNTS))
        yield " ".join(words[start : start + word_count])


def _to_unit_vector(ngrams: CharNgrams, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature indices and the square roots of their relative frequencies."""
    features, counts = ngrams.counts(text)
    return features, np.sqrt(counts / counts.sum(), dtype=np.float32)
