"""Test which downloaded pages a job parses. All pages and model responses are synthetic."""

import pytest

from tests.support import make_timestamp, values, write_input
from tickloom.jobs import sentiment
from tickloom.operators import pages, skew
from tickloom.sources import inputs

# (URL, hour, status code) per download. The list index is used as its response ID and title.
DOWNLOADS = [
    ("edited", 2, 200),
    ("edited", 1, 200),
    ("tied", 1, 200),
    ("tied", 1, 200),
    ("withdrawn", 1, 200),
    ("withdrawn", 2, 404),
    ("unrequested", 1, 200),
]


@pytest.fixture
def landed(spark, tmp_path):
    urls = ["edited", "tied", "withdrawn", "never fetched", None]
    requests = [
        {"request_id": n, "url": url, "requested_at": make_timestamp()}
        for n, url in enumerate(urls)
    ]
    downloads = [
        {"response_id": n, "url": url, "fetched_at": make_timestamp(hours=hour)}
        | {"status_code": status, "body": f"<title>{n}</title>"}
        for n, (url, hour, status) in enumerate(DOWNLOADS)
    ]
    return [
        write_input(
            inputs.ARTICLE_REQUESTS, tmp_path / "requests.parquet", 2 * requests
        ),
        write_input(inputs.PAGE_RESPONSES, tmp_path / "pages.parquet", 2 * downloads),
    ]


@pytest.fixture
def parsed(monkeypatch):
    """Record the response IDs passed to each `extract_texts` call."""
    ids_per_call = []
    original_extract_texts = pages.extract_texts

    def spy_extract_texts(downloads_df, *args):
        ids_per_call.append(set(values(downloads_df, "response_id")))
        return original_extract_texts(downloads_df, *args)

    monkeypatch.setattr(pages, "extract_texts", spy_extract_texts)
    return ids_per_call


@pytest.mark.parametrize(("few", "expected"), [(100, {0, 3, 5}), (0, set(range(7)))])
def test_prefiltering_pages_does_not_change_extracted_text(
    spark, landed, parsed, monkeypatch, few, expected
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", few)
    articles_df = sentiment.read_articles(spark, *landed)
    assert values(articles_df, "url", "text") == [("edited", "0"), ("tied", "3")]
    assert parsed == [expected]
