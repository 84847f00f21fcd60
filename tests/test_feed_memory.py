"""Test that Python worker memory stays bounded however many feeds a task reads. All feeds are synthetic."""

import resource
import sys

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.awkward_data import feed, item, write_all_inputs
from tests.support import make_timestamp, values, write_input
from tickloom.plans.news import queries as news
from tickloom.sources import inputs, stores
from tickloom.streaming.news import stream_news

NUM_FEEDS = 4000
LINKS = [f"long-{n}" for n in range(5)]
LONG_DESCRIPTION = "₹" + "x" * 20_000
# A worker that loads all of its feeds into memory at once grows by more than twice this limit.
MAX_GROWTH_MB = 60


def write_long_feeds(path):
    base_row = {
        "feed_ord": 0,
        "feed_url": "f",
        "run_ts": make_timestamp(),
        "landed_at": make_timestamp(),
    }
    bodies = [feed(item(link, "Alfa", description=LONG_DESCRIPTION)) for link in LINKS]
    rows = [
        base_row | {"response_id": n, "body": bodies[n % len(bodies)]}
        for n in range(NUM_FEEDS)
    ]
    write_input(inputs.FEED_RESPONSES, path, rows)


@pytest.fixture
def long_feeds_dir(spark, tmp_path):
    data_dir = write_all_inputs(tmp_path)
    write_long_feeds(inputs.FEED_RESPONSES.path_in(data_dir))
    return data_dir


@pytest.fixture
def worker_growth_mb(spark, monkeypatch, request):
    """Return a function that measures growth in peak Python worker RSS (MB) since the test began."""
    # Spark reuses workers per environment, so setting a new variable forces fresh workers.
    monkeypatch.setitem(
        spark.sparkContext.environment, "WORKERS_FOR", request.node.name
    )
    units_per_mb = 2**20 if sys.platform == "darwin" else 2**10

    @F.pandas_udf("long")
    def peak_rss_udf(ids: pd.Series) -> pd.Series:
        return pd.Series(resource.getrusage(resource.RUSAGE_SELF).ru_maxrss, ids.index)

    def measure_peak_rss():
        return (
            spark.range(16, numPartitions=16).agg(F.max(peak_rss_udf("id"))).first()[0]
        )

    baseline_rss = measure_peak_rss()
    return lambda: (measure_peak_rss() - baseline_rss) / units_per_mb


def test_run_report_worker_memory_is_bounded(spark, long_feeds_dir, worker_growth_mb):
    report_df = news.news_run_report(spark, long_feeds_dir)
    assert values(report_df, "responses", "items", "new_articles") == [
        (NUM_FEEDS, NUM_FEEDS, len(LINKS))
    ]
    assert worker_growth_mb() < MAX_GROWTH_MB


def test_ingest_worker_memory_is_bounded(spark, long_feeds_dir, worker_growth_mb):
    archive_df = news.news_ingest(spark, long_feeds_dir)
    assert values(archive_df, "link", "description") == [
        (link, LONG_DESCRIPTION) for link in LINKS
    ]
    assert worker_growth_mb() < MAX_GROWTH_MB


def test_stream_worker_memory_is_bounded(
    spark, awkward_dir, tmp_path, worker_growth_mb
):
    write_long_feeds(tmp_path / "in" / "feeds.parquet")
    keywords_path = inputs.COMPANY_KEYWORDS.path_in(awkward_dir)
    output_dirs = [
        f"{tmp_path}/{name}"
        for name in ("registry", "archive", "quarantine", "checkpoint")
    ]
    stream_news(spark, f"{tmp_path}/in", keywords_path, *output_dirs).awaitTermination()
    archive_df = stores.news_archive(spark, f"{tmp_path}/archive").read()
    assert values(archive_df, "link", "description") == [
        (link, LONG_DESCRIPTION) for link in LINKS
    ]
    assert worker_growth_mb() < MAX_GROWTH_MB
