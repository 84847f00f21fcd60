"""Test that wide rows are not shuffled unnecessarily and that edge cases still give correct results."""

import pytest
from tests.awkward_data import make_history_body, make_price_dataset
from tests.support import make_timestamp, read_input, values, write_input
from tickloom.cli import QUERIES
from tickloom.jobs import sentiment
from tickloom.operators import companies, history
from tickloom.sources import inputs, stores


def count_shuffled_rows(df, column):
    """Execute `df` and count the records written by all shuffles whose schema includes `column`."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
        elif name == "Exchange" and column in list(node.schema().fieldNames()):
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


@pytest.fixture
def scoring_inputs(awkward_dir, tmp_path):
    """Return a function that writes the scoring job's inputs and returns their paths.

    It takes (id, url, minute) requests. Page responses exist only for URLs 'a' and 'b'.
    """

    def write_inputs(requests):
        request_rows = [
            {
                "request_id": n,
                "url": url,
                "requested_at": minute and make_timestamp(minutes=minute),
            }
            for n, url, minute in requests
        ]
        base_page = {
            "fetched_at": make_timestamp(),
            "status_code": 200,
            "body": "<title>Title</title>",
        }
        page_rows = [
            base_page | {"response_id": n, "url": url} for n, url in enumerate("ab")
        ]
        return [
            write_input(
                inputs.ARTICLE_REQUESTS, tmp_path / "requests.parquet", request_rows
            ),
            write_input(inputs.PAGE_RESPONSES, tmp_path / "pages.parquet", page_rows),
            inputs.MODEL_RESPONSES.path_in(awkward_dir),
            inputs.CLASSIFIERS.path_in(awkward_dir),
        ]

    return write_inputs


def test_edge_case_requests_are_deduplicated_by_url_and_timestamp(
    spark, scoring_inputs, tmp_path
):
    duplicates = [(1, "a", 1), (1, "a", 1)]
    null_timestamps = [(2, "a", None), (3, "a", None)]
    null_id = [(None, "a", 2), (4, "a", 2)]
    rejected = [(5, None, 3), (6, "", 3), (7, "c", 3)]
    reused_ids = [(8, "a", 4), (8, "b", 4), (9, "a", 4), (10, "a", 5), (10, "a", 6)]
    input_paths = scoring_inputs(
        duplicates + null_timestamps + null_id + rejected + reused_ids
    )
    report_df = sentiment.score_requests(spark, *input_paths, f"{tmp_path}/verdicts")
    assert values(report_df, "request_id") == [None, *range(1, 11)]
    stored_df = stores.sentiment(spark, f"{tmp_path}/verdicts").read()
    assert values(stored_df, "request_id", "url") == [
        (n, "a") for n in (1, 3, 4, 9, 10)
    ]


def test_empty_requests_write_no_verdicts(spark, scoring_inputs, tmp_path):
    assert sentiment.score_requests(
        spark, *scoring_inputs([]), f"{tmp_path}/verdicts"
    ).isEmpty()
    assert stores.sentiment(spark, f"{tmp_path}/verdicts").read().isEmpty()


@pytest.fixture
def verdicts_of_tags(spark, tmp_path):
    """Return a function that joins (id, url, company, minute) requests to articles tagged ACME.

    Automatic broadcast joins are disabled to simulate large tables. Each response uses its
    request ID as its score.
    """

    def get_tag_status(links, requests, scored_ids):
        request_rows = [
            {"request_id": n, "url": url, "company": company}
            | {"requested_at": minute and make_timestamp(minutes=minute)}
            for n, url, company, minute in requests
        ]
        keyword_rows = [
            {"keyword": name, "symbol": "ACME"} for name in ("Acme", "ACME")
        ]
        input_dfs = [
            source.read(spark, write_input(source, source.path_in(str(tmp_path)), rows))
            for source, rows in [
                (inputs.COMPANY_KEYWORDS, keyword_rows),
                (inputs.ARTICLE_REQUESTS, request_rows),
            ]
        ]
        articles_df = spark.createDataFrame(
            [(link, link, make_timestamp(), ["ACME", None]) for link in links],
            "news_id string, link string, retrieved_at timestamp, related_companies array<string>",
        )
        scored_df = spark.createDataFrame(
            [(n, 200, "neutral", float(n or 0)) for n in scored_ids],
            "request_id bigint, status_code int, final_label string, final_score double",
        )
        return companies.get_tag_sentiment_status(articles_df, *input_dfs, scored_df)

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield get_tag_status
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_requests_are_aggregated_per_tag_before_shuffle(verdicts_of_tags):
    ids = range(1, 101)
    status_df = verdicts_of_tags("a", [(n, "a", "Acme", n) for n in ids] * 2, ids)
    assert count_shuffled_rows(status_df, "url") == 0
    assert 0 < count_shuffled_rows(status_df, "link") <= 4
    assert values(status_df, "request_id") == [100]


def test_edge_case_requests_yield_one_verdict_per_tag(verdicts_of_tags):
    duplicates = [(1, "a", " acme ", 1)] * 3
    null_timestamp = [(2, "b", "Acme", 1), (3, "b", "Acme", None)]
    null_id = [(4, "c", "Acme", 1), (None, "c", "Acme", 2)]
    reused_id = [(5, "d", "Acme", 1), (5, "e", "Acme", 1)]
    unscored = [(6, "f", "Acme", 1), (9, "f", "Acme", 1)]
    null_join_keys = [(7, "g", None, 1), (8, None, "Acme", 1)]
    requests = (
        duplicates + null_timestamp + null_id + reused_id + unscored + null_join_keys
    )
    status_df = verdicts_of_tags([*"abcdefg", None], requests, [*range(1, 9), None])
    expected = {
        None: None,
        "a": 1,
        "b": 2,
        "c": None,
        "d": 5,
        "e": 5,
        "f": None,
        "g": None,
    }
    assert values(status_df, "link", "stage", "request_id", "final_score") == [
        (link, "scored" if n else "not_requested", n, n) for link, n in expected.items()
    ]


def test_tag_without_requests_is_marked_not_requested(verdicts_of_tags):
    assert values(verdicts_of_tags("a", [], [1]), "stage") == ["not_requested"]


def make_history_responses_df(spark, directory, responses):
    """Write (id, symbol, run day, pairs) responses to one file and read it back as a DataFrame."""
    rows = [
        {
            "response_id": n,
            "stock_name": symbol,
            "run_ts": day and make_timestamp(days=day),
            "status_code": 200,
        }
        | {"body": pairs and make_history_body(make_price_dataset(*pairs))}
        for n, symbol, day, pairs in responses
    ]
    path = write_input(inputs.HISTORY_RESPONSES, directory / "histories.parquet", rows)
    return inputs.HISTORY_RESPONSES.read(spark, path)


def test_backtest_shuffles_price_arrays_instead_of_exploded_rows(spark, awkward_dir):
    backtest_df = QUERIES["sentiment_backtest"](spark, awkward_dir)
    assert (
        count_shuffled_rows(backtest_df, "price")
        == count_shuffled_rows(backtest_df, "daily_return")
        == 0
    )
    responses = read_input(inputs.HISTORY_RESPONSES, awkward_dir)
    assert 0 < count_shuffled_rows(backtest_df, "prices") <= len(responses)


def test_hot_symbol_is_aggregated_before_shuffle(spark, tmp_path):
    responses = [
        (n, "B" if n == 1 else "A", n, [["2024-03-04", n]]) for n in range(1, 501)
    ]
    daily_df = history.daily_prices(
        make_history_responses_df(spark, tmp_path, responses)
    )
    assert values(daily_df, "symbol", "price") == [("A", 500), ("B", 1)]
    assert count_shuffled_rows(daily_df, "prices") == 1
    assert count_shuffled_rows(daily_df, "date") <= 2


@pytest.mark.parametrize("copies", [1, 12, 40])
def test_duplicate_edge_case_responses_do_not_change_daily_prices(
    spark, tmp_path, copies
):
    responses = [
        (1, "A", 1, [["2024-03-04", 1], ["2024-03-05", 2], ["2024-03-05", 3]]),
        (2, "A", 2, [["2024-03-04", 4], ["2024-03-05", 0], ["never", 5]]),
        (3, "A", None, [["2024-03-04", 6]]),
        (4, None, 1, [["2024-03-04", 7]]),
        (None, None, 1, [["2024-03-04", 8]]),
        (4, "B", 1, [["2024-03-04", 9]]),
        (5, "C", 1, None),
    ]
    daily_df = history.daily_prices(
        make_history_responses_df(spark, tmp_path, responses * copies)
    )
    expected = [(None, 7, 4, 0), ("A", 3, 1, 2), ("A", 4, 2, 0), ("B", 9, 4, 0)]
    assert values(daily_df, "symbol", "price", "response_id", "pair_pos") == expected


def test_empty_history_yields_no_prices(spark, tmp_path):
    assert history.daily_prices(
        make_history_responses_df(spark, tmp_path, [])
    ).isEmpty()
