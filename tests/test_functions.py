import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.awkward_data import PAGE_CASES
from tests.page_tree import extract_page_text
from tests.support import make_timestamp, values
from tickloom.functions.markup import (
    locate_text,
    extract_main_text,
    parse_page,
    extract_text_preview,
)
from tickloom.functions.numbers import round_to_four_places
from tickloom.functions.parsing import with_parsed_json
from tickloom.functions.times import format_utc_timestamp
from tickloom.operators.generation import build_prompts
from tickloom.operators.voting import with_verdict


@pytest.mark.parametrize(
    ("html", "source", "text"), PAGE_CASES, ids=range(len(PAGE_CASES))
)
def test_parse_page_returns_source_and_text(html, source, text):
    assert parse_page(html) == (source, text)


def test_container_selectors_are_configurable():
    html = '<article><p>A</p></article><section class="body"><p>B</p></section>'
    assert parse_page(html, ["section.body", "article"]) == ("section.body", "B")


def test_close_paragraphs_emits_each_paragraph_once():
    html = "<article><p><b>A<p>B</p><p>C<iframe><p>x</iframe>D</article>"
    assert parse_page(html, close_paragraphs=True) == ("article", "A B CD")


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <article> <![ <!-- <script> &# < > ] x \x00 '".split()
        )
    )
)
def test_parse_page_tolerates_malformed_html(fragments):
    assert parse_page("".join(fragments))[1] is not None


@given(
    st.lists(
        st.sampled_from(
            ["<p>", "</p>", "<b>", "<iframe>", "</iframe>", " ", "\xa0", "a😀"]
        )
    ),
    st.integers(0, 12),
)
def test_length_and_prefix_match_full_text(fragments, length):
    html = "<article>" + "".join(fragments)
    (_, text), (_, full_text) = locate_text(html), extract_page_text(html)
    assert (str(text), len(text), text.opening(length)) == (
        full_text,
        len(full_text),
        full_text[:length],
    )


def test_preview_handles_texts_with_billions_of_characters(spark):
    nested_html = [
        "<article>" + f"<p>{'x' * 10}" * n_paragraphs
        for n_paragraphs in (20_000, 100_000)
    ]
    pages_df = spark.createDataFrame(
        enumerate([None, "", *nested_html]), "id int, html string"
    )
    previews_df = pages_df.select(
        "id", extract_text_preview(F.col("html"), 3).alias("p")
    ).select("id", "p.*")
    length = 10 * sum(range(20_001)) + 19_999
    expected = [(0, None, None), (1, 0, ""), (2, length, "xxx"), (3, 2**31 - 1, "xxx")]
    assert values(previews_df, *previews_df.columns) == expected


def test_round_to_four_places_matches_python_on_ties(spark):
    ties_df = spark.range(-20_001, 20_001).select((F.col("id") / 20_000).alias("x"))
    edge_cases_df = spark.createDataFrame(
        [(0.03125,), (1234.56785,), (1e22,), (1e300,)], "x double"
    )
    rounded_df = ties_df.union(edge_cases_df).withColumn(
        "y", round_to_four_places(F.col("x"))
    )
    assert all(y == round(x, 4) for x, y in values(rounded_df, "x", "y"))


@pytest.mark.parametrize("schema", ["struct<a: variant>", "variant"])
def test_only_standard_json_is_accepted_in_any_session(spark, schema):
    texts = [
        '{"a": 1} x',
        '{"a": 1}}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 01}',
        "[{}]",
    ]
    texts += [
        '{"a": 1},"x":1',
        '{"a": 1},{"a": 2}',
        '{"a": 1}],"x":[1',
        '{"a": 1},{}]}',
        "",
        "{",
    ]
    valid_texts = [' {"a": 1}\n', '{"a": {"b": 1, "b": 2}}']
    df = spark.newSession().createDataFrame(
        [(text,) for text in texts + valid_texts], "text string"
    )
    parsed_df = with_parsed_json(df, "parsed", F.col("text"), schema)
    expected = sorted(valid_texts + ["[{}]"] * (schema == "variant"))
    assert values(parsed_df.filter("parsed IS NOT NULL"), "text") == expected


def test_extract_main_text_preserves_rows_with_large_texts(spark):
    html = F.concat(
        F.lit("<article>"), F.repeat(F.concat(F.lit("<p>"), F.repeat("id", 2000)), 100)
    )
    texts_df = spark.range(3, numPartitions=1).select(
        "id", extract_main_text(html)["text"].alias("text")
    )
    summary_df = texts_df.selectExpr(
        "id", "left(text, 1) AS first", "length(text) AS length"
    )
    assert values(summary_df, *summary_df.columns) == [
        (n, str(n), 5050 * 2000 + 99) for n in range(3)
    ]


def test_format_utc_timestamp_always_has_microsecond_precision(spark):
    df = spark.createDataFrame(
        [(make_timestamp(),), (make_timestamp(hours=3, microseconds=900),)],
        "t timestamp",
    )
    texts = values(df.select(format_utc_timestamp("t").alias("text")), "text")
    assert texts == ["2024-12-02T00:00:00.000000", "2024-12-02T03:00:00.000900"]


def test_with_verdict_computes_label_score_and_confidence(spark):
    cases = [
        (
            [("up", 0.6), ("up", 0.7), ("down", 0.99)],
            ("up", 0.65, "moderate confidence"),
        ),
        (
            [("flat", 0.4), ("up", 0.99), ("down", 0.98)],
            ("flat", 0.4, "low confidence"),
        ),
        (
            [(None, None), ("up", 0.55), ("down", 0.95)],
            ("up", 0.55, "moderate confidence"),
        ),
        ([("up", 0.3), ("up", 0.3001), (None, None)], ("up", 0.3, "low confidence")),
        ([("up", 0.4), ("up", 0.72), ("up", 0.98)], ("up", 0.7, "high confidence")),
        ([(None, None)] * 3, ("unknown", 0.0, "low confidence")),
    ]
    votes_df = spark.createDataFrame(
        [
            (
                n,
                [
                    ("success" if label else "failed", label, score)
                    for label, score in results
                ],
            )
            for n, (results, _) in enumerate(cases)
        ],
        "n int, results array<struct<status: string, label: string, score: double>>",
    )
    verdicts = values(
        with_verdict(votes_df), "n", "final_label", "final_score", "final_confidence"
    )
    assert [verdict[1:] for verdict in verdicts] == [expected for _, expected in cases]


def test_prompt_template_and_sampling_params_are_configurable(spark):
    df = spark.createDataFrame(
        [(1, None, "T")], "request_id int, company string, text string"
    )
    prompts_df = build_prompts(df, "{text} on {company}: {answer}", {"temperature": 0})
    expected = '{"prompt":"T on a company: {answer}","temperature":0}'
    assert values(prompts_df, "request_body") == [expected]
