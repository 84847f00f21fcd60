"""Tests for the toxicity and language classifiers. All insults and languages are synthetic."""

import random
from statistics import mean
from zlib import crc32

import pytest

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_df_with_extra_columns,
    make_documents_df,
    generate_prose,
)
from tests.support import values
from tickloom.llm import language, queries, toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
SYLLABLES = {
    "es": "ra mi lo na te ción",
    "pt": "ra mi lo na te ção",
    "it": "ra mi lo na te zione",
    "de": "sch ung ber kt ein",
    "nl": "sch ung ber kt ijn",
    "unlisted": "ко ва ти ры",
}


def is_held_out(doc_id):
    return crc32(str(doc_id).encode()) % 3 == 1


def generate_text(lang, seed, num_words=30):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (n, generate_prose(n, 60) + " you zorgblat" * (n % 4 == 0))
        for n in range(200, 320)
    ]
    labels = [(n, int(n % 4 == 0)) for n, _ in rows] + [
        (200, 0),
        (104, None),
        (None, 1),
        (101, 0),
    ]
    return toxicity.train_toxicity(
        make_df_with_extra_columns(spark, rows + EDGE_CASE_ROWS),
        spark.createDataFrame(2 * labels, LABELS_SCHEMA),
        80,
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [(generate_text(lang, n), lang) for lang in SYLLABLES for n in range(40)]
    rows += [
        (None, "es"),
        ("123", "only digits"),
        (generate_text("de", 0), None),
        *[rows[0]] * 100,
    ]
    train_df = spark.createDataFrame(rows, "text string, lang string")
    return language.train_language_model(
        train_df.selectExpr("*", "1 AS ticket", "1 AS rank"), 30
    )


def test_detects_toxicity_anywhere_in_long_text(spark, toxicity_model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_prose("calm", 30_000) + " You ZORGBLAT"),
        (2, "zorgblat"),
    ]
    scored_rows = toxicity.score_toxicity(
        make_df_with_extra_columns(spark, rows), toxicity_model
    ).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert sorted(row.doc_id for row in scored_rows if row.predicted) == [1, 2]
    assert len({row.score for row in scored_rows if row.doc_id in (101, 102)}) == 1


@pytest.mark.parametrize("labels", [[], [(104, 1)], [(104, 1), (105, 0)]])
def test_toxicity_score_is_neutral_with_insufficient_training_data(spark, labels):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    model = toxicity.train_toxicity(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scored_df = toxicity.score_toxicity(documents_df, model)
    assert set(values(scored_df, "score", "predicted")) == {(0.5, 0)}


def test_toxicity_on_held_out_documents(spark, sample_dir):
    labels = dict(corpora.read_sample_rows(sample_dir, "labels", ["doc_id", "toxic"]))
    scored_rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert len(scored_rows) == len(corpora.read_sample_rows(sample_dir))
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored_rows)
    assert all(row.predicted == (row.score >= 0.7) for row in scored_rows)
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    assert mean(row.predicted for row in held_out_rows if labels[row.doc_id]) >= 0.7
    assert (
        mean(row.predicted for row in held_out_rows if not labels[row.doc_id]) <= 0.03
    )


def test_languages_are_grouped_by_family(language_model):
    assert language_model.families == [["de", "nl"], ["es", "it", "pt"], ["unlisted"]]
    assert [len(family_weights) for family_weights in language_model.pair_weights] == [
        1,
        3,
        0,
    ]


def test_distinguishes_closely_related_languages(spark, language_model):
    expected_langs = [lang for lang in SYLLABLES for _ in range(10)]
    rows = [
        (n, generate_text(lang, f"new{n}")) for n, lang in enumerate(expected_langs)
    ]
    rows.append(
        (
            len(rows),
            f"{generate_text('de', 'start', 500)} {generate_text('pt', 'rest', 20_000)}",
        )
    )
    predictions_df = language.identify_language(
        make_documents_df(spark, rows), language_model
    )
    assert values(predictions_df, "doc_id", "lang_pred") == list(
        enumerate([*expected_langs, "pt"])
    )


def test_language_id_on_edge_case_rows(spark, language_model):
    rows = [*EDGE_CASE_ROWS, (110, "12 + 3 = 15 \U0001f600")]
    predictions_df = language.identify_language(
        make_df_with_extra_columns(spark, rows), language_model
    )
    assert all(0 <= score <= 1 for score in values(predictions_df, "score"))
    undetermined = values(predictions_df.filter("lang_pred = 'und'"), "doc_id", "score")
    assert undetermined == [(doc_id, 0) for doc_id in (None, 101, 102, 103, 110)]
    assert predictions_df.count() == len(rows)


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], "und"), ([("hello", "en")], "en")]
)
def test_language_id_with_fewer_than_two_classes(spark, labelled, expected):
    train_df = spark.createDataFrame(labelled, "text string, lang string")
    model = language.train_language_model(train_df)
    predictions_df = language.identify_language(
        make_documents_df(spark, [(1, "bonjour")]), model
    )
    assert values(predictions_df, "lang_pred") == [expected]


def test_language_id_on_held_out_documents(spark, sample_dir):
    labels = dict(corpora.read_sample_rows(sample_dir, columns=["doc_id", "lang"]))
    predictions = queries.language_id(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        i: is_held_out(i) for i in labels
    }
    assert (
        mean(row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out)
        >= 0.98
    )
