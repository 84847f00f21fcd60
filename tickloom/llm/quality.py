"""Rule-based quality filtering: thresholds compiled into one projection of built-in functions.

Requires no shuffle and runs no Python on the executors. The default thresholds largely follow Rae
et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.documents import (
    WHITESPACE,
    evaluate_once,
    document_id,
    split_lines,
    text_or_empty,
    split_words,
)


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a metric from `compute_quality_metrics`, or on its ratio to `per`.

    A ratio with a zero denominator evaluates to zero.
    """

    name: str
    count: str
    per: str | None = None
    minimum: float | None = None
    maximum: float | None = None

    def broken_by(self, metrics: Column) -> Column:
        """Return whether a document with these metrics violates the rule."""
        value = metrics[self.count]
        if self.per is not None:
            value = F.coalesce(F.try_divide(value, metrics[self.per]), F.lit(0.0))
        too_low = F.lit(False) if self.minimum is None else value < self.minimum
        too_high = F.lit(False) if self.maximum is None else value > self.maximum
        return too_low | too_high


RULES = (
    QualityRule("length", "n_words", minimum=50),
    QualityRule("word_length", "word_chars", per="n_words", minimum=3, maximum=10),
    QualityRule("symbols", "n_symbols", per="n_words", maximum=0.1),
    QualityRule("capitals", "n_capitals", per="word_chars", maximum=0.3),
    QualityRule("digits", "n_digits", per="word_chars", maximum=0.3),
    QualityRule("stop_words", "n_stop_words", per="n_words", minimum=0.02),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", maximum=0.5),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", maximum=0.4),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", maximum=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", maximum=0.3),
)

# The most common function words per language. Corpora in other languages need their own lists.
STOP_WORDS = {
    "en": "a an and are as at be by for from have in is it not of on or that the this to was with",
    "de": "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "al como con de del el en es la las los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}

_SYMBOL_PATTERN = "[#*$%&|<>]"
_BULLETS = ("-", "*", "•", "‣", "◦")


def quality_report(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Return `doc_id`, the quality metrics, `broken_rules` and `kept` for each row.

    Rows are evaluated independently, so duplicate rows and null ids need no special handling. A
    null or empty text has all-zero metrics, which the default rules reject. Bounds are inclusive.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    metrics = F.col("counts")
    violated_rules = _find_violated_rules(metrics, rules)
    metrics_df = documents.select(
        document_id(),
        compute_quality_metrics(text_or_empty(), stop_words).alias("counts"),
    )
    return metrics_df.select(
        "doc_id",
        "counts.*",
        violated_rules.alias("broken_rules"),
        (F.size(violated_rules) == 0).alias("kept"),
    )


def drop_low_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that `quality_report` marks as `kept`, with all columns unchanged."""
    violated_rules = evaluate_once(
        compute_quality_metrics(text_or_empty(), stop_words),
        lambda metrics: _find_violated_rules(metrics, rules),
    )
    return documents.filter(F.size(violated_rules) == 0)


def compute_quality_metrics(
    text: Column, stop_words: Mapping[str, str] = STOP_WORDS
) -> Column:
    """Return a struct of the count metrics that rules can reference.

    Blank lines are not counted. `n_dup_lines` counts lines identical to an earlier line, and
    `n_repeat_words` counts words that belong to a word trigram occurring more than once.
    """
    stop_word_set = {word for words in stop_words.values() for word in words.split()}
    stop_word_variants = sorted(
        stop_word_set | {word.capitalize() for word in stop_word_set}
    )

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(F.filter(lines, _is_bullet)),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *[metric.cast("long").alias(name) for name, metric in metrics.items()]
        )

    non_blank_lines = F.filter(
        split_lines(text), lambda line: _strip_whitespace(line) != ""
    )
    words_and_lines = F.struct(
        split_words(text).alias("words"), non_blank_lines.alias("lines")
    )
    return evaluate_once(
        words_and_lines, lambda parsed: build_metrics(parsed["words"], parsed["lines"])
    )


def _find_violated_rules(metrics: Column, rules: Sequence[QualityRule]) -> Column:
    rule_names = [F.when(rule.broken_by(metrics), rule.name) for rule in rules]
    return F.array_compact(F.array(*rule_names).cast("array<string>"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams in O(n log n) by sorting to make duplicates adjacent."""

    def hash_trigram(start: Column) -> Column:
        trigram_hash = F.xxhash64(words[start], words[start + 1], words[start + 2])
        return F.struct(trigram_hash.alias("phrase"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            prev_trigram = F.get(trigrams, i - 1)
            next_trigram = F.get(trigrams, i + 1)
            return (trigram["phrase"] == prev_trigram["phrase"]) | (
                trigram["phrase"] == next_trigram["phrase"]
            )

        starts = F.filter(trigrams, is_duplicate)["start"]
        positions = F.transform(
            starts, lambda start: F.array(start, start + 1, start + 2)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    sorted_trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), hash_trigram)
    )
    return F.when(
        F.size(words) > 3, evaluate_once(sorted_trigrams, count_covered_words)
    ).otherwise(0)


def _strip_whitespace(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE))


def _is_bullet(line: Column) -> Column:
    return F.substring(F.ltrim(line), 1, 1).isin(*_BULLETS)


def _ends_with_ellipsis(line: Column) -> Column:
    return evaluate_once(
        _strip_whitespace(line),
        lambda stripped: stripped.endswith("...") | stripped.endswith("…"),
    )
