"""Test batch job idempotency, crash recovery and handling of input with no new records."""

import logging
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.awkward_data import (
    make_article,
    feed,
    make_history_body,
    item,
    make_price_dataset,
)
from tests.support import make_timestamp, list_files, values, write_input
from tickloom import cli
from tickloom.jobs import compaction, news, sentiment
from tickloom.jobs import prices as price_jobs
from tickloom.plans.data import DataFolder
from tickloom.sources import inputs, stores


def write_history_run(directory, day, *pairs):
    response = {
        "response_id": day,
        "stock_name": "A",
        "run_ts": make_timestamp(days=day),
        "status_code": 200,
    }
    rows = [response | {"body": make_history_body(make_price_dataset(*pairs))}]
    return write_input(inputs.HISTORY_RESPONSES, directory / f"{day}.parquet", rows)


def write_feed_run(directory, day, *items):
    rows = [
        {
            "response_id": day,
            "feed_ord": 0,
            "run_ts": make_timestamp(days=day),
            "body": feed(*items),
        }
    ]
    return write_input(inputs.FEED_RESPONSES, directory / f"{day}.parquet", rows)


@pytest.fixture
def keywords(awkward_dir):
    return inputs.COMPANY_KEYWORDS.path_in(awkward_dir)


@pytest.fixture
def news_tables(tmp_path):
    return [f"{tmp_path}/out/{name}" for name in ("registry", "archive", "quarantine")]


def test_load_without_valid_prices_preserves_dataset(spark, tmp_path):
    table_paths = [f"{tmp_path}/prices", f"{tmp_path}/quarantine"]
    price_jobs.load_history(
        spark, write_history_run(tmp_path, 1, ["2024-03-04", 5]), *table_paths
    )
    prices_df = price_jobs.load_history(
        spark, write_history_run(tmp_path, 2, ["2024-03-05", "N/A"]), *table_paths
    )
    assert values(prices_df, "price", "year", "month") == [(5.0, "2024", "03")]
    assert values(
        stores.history_quarantine(spark, table_paths[1]).read(), "reason"
    ) == ["bad_price"]


def test_only_newer_run_with_prices_replaces_snapshot(spark, tmp_path):
    def refresh_and_get_months(responses_path):
        return values(
            price_jobs.refresh_history(spark, responses_path, f"{tmp_path}/prices"),
            "month",
        )

    log_dir = tmp_path / "log"
    assert refresh_and_get_months(
        write_history_run(log_dir, 2, ["2024-01-04", 5], ["2024-02-05", 6])
    ) == ["01", "02"]
    assert refresh_and_get_months(write_history_run(log_dir, 1, ["2024-07-04", 5])) == [
        "01",
        "02",
    ]
    assert refresh_and_get_months(write_history_run(log_dir, 4)) == ["01", "02"]
    write_history_run(log_dir, 3, ["2024-03-04", 5])
    assert refresh_and_get_months(str(log_dir)) == ["03"]


def test_late_arriving_run_does_not_overwrite_newer_prices(spark, tmp_path):
    run_paths = [
        write_history_run(tmp_path, 2, ["2024-03-04", 2], ["2024-03-05", 2]),
        write_history_run(tmp_path, 1, ["2024-03-01", 1], ["2024-03-04", 1]),
        write_history_run(tmp_path, 3, ["2024-03-04", 0], ["2024-03-05", 3]),
    ]
    for run_path in run_paths:
        merged_df = price_jobs.merge_daily_prices(spark, run_path, f"{tmp_path}/prices")
    assert [price for _, price in values(merged_df, "date", "price")] == [1, 2, 3]


def test_ingest_quotes_is_idempotent(spark, awkward_dir, tmp_path):
    responses_path = inputs.QUOTE_RESPONSES.path_in(awkward_dir)
    price_jobs.ingest_quotes(spark, responses_path, tmp_path)
    files_before = list_files(tmp_path)
    report_df = price_jobs.ingest_quotes(spark, responses_path, tmp_path)
    assert list_files(tmp_path) == files_before
    assert (
        stores.quotes(spark, tmp_path).scan().count()
        == report_df.filter("error IS NULL").count()
    )


def test_registry_recovers_from_archive_after_crash(
    spark, keywords, news_tables, tmp_path
):
    log_dir = tmp_path / "log"
    store = news.NewsStore(spark, *news_tables)
    responses_df = inputs.FEED_RESPONSES.read(
        spark, write_feed_run(log_dir, 2, item("a", "archived"))
    )
    store.add_to_archive(
        store.find_new(responses_df, inputs.COMPANY_KEYWORDS.read(spark, keywords))
    )
    write_feed_run(
        log_dir, 1, item("a", "came late"), item("b", "new"), item(""), item("c")
    )
    assert news.ingest_news(spark, str(log_dir), keywords, *news_tables) == 2
    assert values(store.audit(), "title", "archive_copies") == [
        ("archived", 1),
        ("new", 1),
    ]
    assert values(store.quarantine.read(), "item_state") == ["cut_off", "malformed"]
    assert values(
        spark.read.parquet(f"{news_tables[1]}/year=2024/month=12/day=4"), "link"
    ) == ["a"]


def test_normal_ingest_does_not_read_archive_files(
    spark, keywords, news_tables, tmp_path
):
    news.ingest_news(
        spark, write_feed_run(tmp_path, 1, item("a")), keywords, *news_tables
    )
    for file in Path(news_tables[1]).rglob("*.parquet"):
        # Deliberately corrupted for this test.
        file.write_bytes(b"not parquet")
    second_run_path = write_feed_run(tmp_path, 2, item("a"), item("b"))
    assert news.ingest_news(spark, second_run_path, keywords, *news_tables) == 1


def test_disabling_cut_off_ingests_items_after_malformed_item(
    spark, keywords, news_tables, tmp_path
):
    responses_path = write_feed_run(tmp_path, 1, item("a"), item(""), item("b"))
    assert news.ingest_news(spark, responses_path, keywords, *news_tables) == 1
    assert (
        news.ingest_news(spark, responses_path, keywords, *news_tables, cut_off=False)
        == 1
    )
    report_df = compaction.compact_archive(spark, news_tables[1])
    assert values(report_df, "articles", "files_before", "files_after") == [(2, 2, 1)]


def test_compacting_empty_archive_returns_empty_report(spark, tmp_path):
    assert compaction.compact_archive(spark, tmp_path).isEmpty()


def test_ingest_fails_on_corrupt_registry(spark, keywords, news_tables, tmp_path):
    source_path = write_input(
        inputs.NEWS_REGISTRY, tmp_path / "old.parquet", [make_article("a")]
    )
    news.import_registry(spark, source_path, news_tables[0])
    for file in Path(news_tables[0]).rglob("*.parquet"):
        # Deliberately corrupted for this test.
        file.write_bytes(b"not parquet")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        news.ingest_news(
            spark, write_feed_run(tmp_path, 1, item("a")), keywords, *news_tables
        )
    assert not Path(news_tables[1]).exists()


def test_retagging_updates_only_tags_and_survives_reimport(spark, keywords, tmp_path):
    source_path = write_input(
        inputs.NEWS_REGISTRY, tmp_path / "old.parquet", [make_article("a", "C++")]
    )
    news.import_registry(spark, source_path, f"{tmp_path}/registry")
    for _ in range(2):
        registry_df = news.retag_news(spark, keywords, f"{tmp_path}/registry")
        assert values(registry_df, "link", "title", "matched_keywords") == [
            ("a", "C++", ["c++"])
        ]
    assert inputs.NEWS_REGISTRY.read(spark, f"{tmp_path}/registry").count() == 1
    with pytest.raises(ValueError, match="is a table"):
        inputs.NEWS_REGISTRY.stream(spark, f"{tmp_path}/registry")
    files_before = list_files(tmp_path)
    news.import_registry(spark, source_path, f"{tmp_path}/registry")
    assert list_files(tmp_path) == files_before


def test_sentiment_backlog_is_requested_only_once(spark, awkward_dir, tmp_path):
    input_paths = DataFolder(spark, awkward_dir).locate(
        inputs.NEWS_REGISTRY, inputs.COMPANY_KEYWORDS
    )
    log_dir = str(tmp_path)
    assert (
        sentiment.request_missing_sentiment(
            spark, *input_paths, log_dir, log_dir
        ).count()
        > 0
    )
    assert (
        sentiment.request_missing_sentiment(
            spark, *input_paths, log_dir, log_dir
        ).count()
        == 0
    )


def test_cli_runs_jobs_and_queries(spark, awkward_dir, tmp_path):
    run_path = write_history_run(tmp_path, 1, ["2024-03-04", 5])
    table_path = f"{tmp_path}/prices"
    cli.main(["refresh-history", "--responses", run_path, "--dataset", table_path])
    assert values(stores.price_history(spark, table_path).read(), "price") == [5]
    cli.main(
        [
            "query",
            "latest_quotes",
            "--data-dir",
            awkward_dir,
            "--save",
            f"{tmp_path}/latest",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/latest").count() == 4
