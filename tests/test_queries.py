"""Compare each exact query with its reference SQL or row-by-row implementation."""

import json
import math
from datetime import timedelta
from pathlib import Path

import pytest

from tests import brute_force
from tests.support import assert_same_rows, collect_rows
from tickloom import plans
from tickloom.cli import QUERIES

QUERIES_WITH_SQL = sorted(
    QUERIES.keys() & {f.stem for f in Path(plans.__file__).parent.rglob("*.sql")}
)
QUERIES_WITH_BRUTE_FORCE = sorted(QUERIES.keys() & vars(brute_force).keys())


@pytest.mark.parametrize("name", QUERIES_WITH_BRUTE_FORCE)
def test_query_matches_brute_force(spark, data_dir, name):
    expected = list(getattr(brute_force, name)(data_dir))
    assert expected
    assert_same_rows(collect_rows(QUERIES[name](spark, data_dir)), expected)


def test_prompts_contain_full_text_verbatim(spark, data_dir):
    expected = {
        request[
            "request_id"
        ]: "Perform a sentiment analysis for the following news article about "
        f"{request['company']}.\n\nText:\n{request['text']}\n\nReturn the sentiment as one of: "
        "positive, negative, or neutral. Also provide a confidence score between 0 and 1 in JSON "
        "format."
        for request in brute_force.get_readable_requests(data_dir)
    }
    rows = collect_rows(QUERIES["llm_prompts"](spark, data_dir))
    assert sorted((row["request_id"], row["prompt"]) for row in rows) == sorted(
        expected.items()
    )
    sampling_params = {"max_gen_len": 512, "temperature": 0.5, "top_p": 0.9}
    for row in rows:
        assert json.loads(row["request_body"]) == {
            "prompt": row["prompt"],
            **sampling_params,
        }


def test_approx_distinct_link_counts_are_within_five_percent(spark, data_dir):
    dated_links = [
        (item["run_ts"].date(), item["link"]) for item in brute_force.accepted(data_dir)
    ]
    rows = collect_rows(QUERIES["distinct_links_approx"](spark, data_dir))
    assert sorted(row["run_date"] for row in rows) == sorted(
        {day for day, _ in dated_links}
    )
    for row in rows:
        run_date = row["run_date"]
        assert row["items"] == sum(day == run_date for day, _ in dated_links)
        for column, window_days in [("links_day", 1), ("links_week", 7)]:
            links = {
                link
                for day, link in dated_links
                if run_date - timedelta(window_days) < day <= run_date
            }
            assert row[column] == pytest.approx(len(links), rel=0.05)


def test_spread_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    dual_exchange_quotes = [
        q
        for q in brute_force.run_reference_sql("numeric_quotes", data_dir)
        if q["bse"] and q["nse"]
    ]
    quotes_by_date = brute_force.group_by(dual_exchange_quotes, "quote_date")
    rows = collect_rows(QUERIES["spread_quantiles_approx"](spark, data_dir))
    assert sorted(row["quote_date"] for row in rows) == sorted(quotes_by_date)
    for row in rows:
        quotes = quotes_by_date[row["quote_date"]]
        spreads = sorted(
            20000 * abs(q["nse"] - q["bse"]) / (q["nse"] + q["bse"]) for q in quotes
        )
        n = len(spreads)
        assert row["quotes"] == n
        for column, q in [("p50_bps", 0.5), ("p90_bps", 0.9), ("p99_bps", 0.99)]:
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n) + 1, n)
            assert spreads[min_rank - 1] <= row[column] <= spreads[max_rank - 1]
