"""Evaluate the trained models on held-out data."""

import json
import random
import re
from collections import Counter
from datetime import timedelta
from pathlib import Path
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, read_input, collect_rows, values
from tickloom.cli import QUERIES
from tickloom.learning import prices, sentiment
from tickloom.learning.models import assign_split
from tickloom.learning.topics import assign_topics
from tickloom.operators.returns import with_daily_return
from tickloom.plans.data import DataFolder
from tickloom.sources.inputs import ARTICLE_REQUESTS, NEWS_REGISTRY


def read_test_report(model_dir):
    return json.loads((model_dir / "test_report.json").read_text())


def held_out_accuracy(rows, prediction_col, data_dir):
    requests = brute_force.requests(data_dir)
    test_rows = [row for row in rows if row["split"] == "test"]
    return fmean(
        row[prediction_col] == requests[row["request_id"]]["analyst_label"]
        for row in test_rows
    )


def test_text_model_beats_majority_class_baseline(spark, sample_dir, tmp_path):
    data = DataFolder(spark, sample_dir)
    rows = collect_rows(
        sentiment.train_text_model(
            data.read(ARTICLE_REQUESTS), data.page_texts(), tmp_path
        )
    )
    assert len(rows) == len(brute_force.get_readable_requests(sample_dir))
    assert all(0 <= row["probability"] <= 1 for row in rows)
    report = read_test_report(tmp_path)
    accuracy = held_out_accuracy(rows, "predicted_label", sample_dir)
    assert report["accuracy"] == pytest.approx(accuracy)
    assert accuracy >= report["commonest_label_accuracy"] + 0.3


def test_held_out_labels_do_not_leak_into_text_model(spark, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)

    def train_and_predict(name, label_col):
        requests_df = data.read(ARTICLE_REQUESTS).withColumn("analyst_label", label_col)
        return collect_rows(
            sentiment.train_text_model(requests_df, data.page_texts(), tmp_path / name)
        )

    original_label = F.col("analyst_label")
    baseline_rows = train_and_predict("honest", original_label)
    assert any(row["split"] == "test" for row in baseline_rows)
    altered_label = F.when(assign_split() == "test", "negative").otherwise(
        original_label
    )
    assert_same_rows(train_and_predict("altered", altered_label), baseline_rows)
    untrained_rows = train_and_predict(
        "untrained", F.when(assign_split() == "test", original_label)
    )
    assert {(row["predicted_label"], row["probability"]) for row in untrained_rows} == {
        (None, None)
    }


def test_stacking_accuracy_is_comparable_to_voting(spark, sample_dir):
    rows = collect_rows(QUERIES["ensemble_stacker"](spark, sample_dir))
    vote_accuracy = held_out_accuracy(rows, "vote_label", sample_dir)
    assert (
        held_out_accuracy(rows, "predicted_label", sample_dir) >= vote_accuracy - 0.08
    )


def test_stacking_beats_voting_with_enough_labels(spark, sample_dir):
    larger_dir = str(Path(sample_dir).with_name("sf0.1"))
    rows = collect_rows(QUERIES["ensemble_stacker"](spark, larger_dir))
    assert sum(row["split"] == "test" for row in rows) >= 1000
    vote_accuracy = held_out_accuracy(rows, "vote_label", larger_dir)
    assert held_out_accuracy(rows, "predicted_label", larger_dir) > vote_accuracy


def test_stacking_handles_single_class(spark, awkward_dir, tmp_path):
    data = DataFolder(spark, awkward_dir)
    verdicts_df = data.verdicts().withColumn("analyst_label", F.lit("neutral"))
    predictions_df = sentiment.train_stacking_model(verdicts_df, data.panel, tmp_path)
    assert set(values(predictions_df, "predicted_label", "probability")) == {
        ("neutral", 1)
    }


def test_volatility_forecast_targets_splits_and_error(
    spark, data_dir, sample_dir, tmp_path
):
    returns = sorted(
        brute_force.run_reference_sql("daily_returns", data_dir),
        key=lambda row: row["date"],
    )
    cutoff = returns[-1]["date"] - timedelta(45)
    expected = []
    for symbol, days in brute_force.group_by(returns, "symbol").items():
        for i in range(20, len(days) - 5):
            date, horizon = days[i]["date"], days[i + 1 : i + 6]
            split = (
                "test"
                if date > cutoff
                else "train" if horizon[-1]["date"] <= cutoff else "gap"
            )
            actual = fmean(abs(day["daily_return"]) for day in horizon)
            expected.append(
                {"symbol": symbol, "date": date, "split": split, "actual": actual}
            )
    daily_df = with_daily_return(DataFolder(spark, data_dir).daily_prices())
    forecasts_df = prices.forecast_volatility(daily_df, tmp_path)
    assert_same_rows(collect_rows(forecasts_df.drop("forecast")), expected)
    if data_dir == sample_dir:
        report = read_test_report(tmp_path)
        assert min(values(forecasts_df, "forecast")) >= 0
        assert report["mean_absolute_error"] < report["training_mean_error"]
    else:
        assert set(values(forecasts_df, "forecast")) == {None}


def test_forecasts_have_no_lookahead_bias(spark, sample_dir, tmp_path):
    daily_df = with_daily_return(DataFolder(spark, sample_dir).daily_prices()).cache()
    cutoff = daily_df.agg(F.max("date")).first()[0] - timedelta(20)
    perturbed_df = daily_df.withColumn(
        "daily_return", F.expr(f"if(date > '{cutoff}', 0.3, daily_return)")
    )
    baseline_df, altered_df = (
        prices.forecast_volatility(df, tmp_path / name)
        .filter(F.col("date") <= cutoff)
        .drop("actual")
        for name, df in [("honest", daily_df), ("altered", perturbed_df)]
    )
    assert "test" in values(baseline_df, "split")
    assert_same_rows(collect_rows(altered_df), collect_rows(baseline_df))


def test_clusters_are_compact_and_non_empty(spark, sample_dir):
    rows = collect_rows(QUERIES["price_behaviour_clusters"](spark, sample_dir))
    points = np.array([[row["mean_return"], row["volatility"]] for row in rows])
    points = (points - points.mean(0)) / points.std(0)
    clusters = np.array([row["cluster"] for row in rows])
    assert set(clusters) == set(range(5))
    centroids = np.array([points[clusters == cluster].mean(0) for cluster in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == clusters).mean() >= 0.95
    assert ((points - centroids[clusters]) ** 2).sum() <= (points**2).sum() / 2


def test_clustering_handles_fewer_symbols_than_clusters(spark, awkward_dir):
    clusters = values(
        QUERIES["price_behaviour_clusters"](spark, awkward_dir), "cluster"
    )
    assert clusters and set(clusters) <= set(range(5))


def test_topics_recover_synthetic_themes_and_ignore_names(spark, tmp_path):
    rng = random.Random(4)
    themes = [
        "profit revenue margin quarter",
        "order tender supply wins",
        "fine probe court ban",
    ]
    articles = [("blank", "", "<p>404</p>")]
    for n in range(150):
        words = " ".join(rng.sample(themes[n % 3].split(), 3))
        articles.append(
            (f"{n % 3}-{n}", f"{rng.choice(['Alfa', 'Beta'])} {words}", "said today")
        )
    articles_df = spark.createDataFrame(
        articles, "news_id string, title string, description string"
    )
    *assignments, blank_row = values(
        assign_topics(articles_df, tmp_path, count=3), "news_id", "topic", "topic_terms"
    )
    assert blank_row == ("blank", None, None)
    assert sorted(Counter(topic for _, topic, _ in assignments).values()) == [
        50,
        50,
        50,
    ]
    assert all(
        set(terms) == set(themes[int(news_id[0])].split())
        for news_id, _, terms in assignments
    )


def test_assigns_topic_to_every_article_containing_a_word(spark, tmp_path):
    headlines = ["Profit Rises Sharply", "मुनाफ़ा तेज़ी से बढ़ा"] * 5 + [
        "The",
        "Unheard",
    ]
    articles = [(str(n), title, "") for n, title in enumerate(headlines)]
    articles_df = spark.createDataFrame(
        articles, "news_id string, title string, description string"
    )
    rows_by_id = {
        row["news_id"]: row
        for row in collect_rows(assign_topics(articles_df, tmp_path, count=4))
    }
    assert (
        all(row["topic"] is not None for row in rows_by_id.values())
        and len(rows_by_id) == 12
    )
    assert set(rows_by_id["0"]["topic_terms"]) == {"profit", "rises", "sharply"}
    assert set(rows_by_id["1"]["topic_terms"]) == set(headlines[1].split())


def test_topics_agree_with_editor_labels(spark, sample_dir):
    topic_by_id = dict(
        values(QUERIES["news_topics"](spark, sample_dir), "news_id", "topic")
    )
    editor_labels = pq.read_table(f"{sample_dir}/editor_themes.parquet").to_pylist()
    topic_theme_pairs = [
        (topic_by_id[row["news_id"]], row["theme"])
        for row in editor_labels
        if row["news_id"] in topic_by_id
    ]
    dominant_theme = dict(
        pair for pair, _ in reversed(Counter(topic_theme_pairs).most_common())
    )
    assert (
        fmean(
            dominant_theme[topic] == theme
            for topic, theme in topic_theme_pairs
            if theme
        )
        >= 0.8
    )
    # Editors mislabel some articles, so individual themes are checked by title pattern instead.
    articles = read_input(NEWS_REGISTRY, sample_dir)
    earnings_topics, order_topics, fine_topics = (
        {
            topic_by_id[a["news_id"]]
            for a in articles
            if re.search(pattern, a["title"].lower())
        }
        for pattern in ("net profit", "wins .* order", "fines .* lapses")
    )
    assert earnings_topics and order_topics and fine_topics
    assert not (
        earnings_topics & order_topics
        or earnings_topics & fine_topics
        or order_topics & fine_topics
    )
