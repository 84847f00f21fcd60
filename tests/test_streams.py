"""Test streaming jobs by restarting them after each input batch and replaying the last micro-batch."""

import json
from itertools import count
from pathlib import Path

import pytest

from tests.awkward_data import make_article, feed, item, make_quote_body
from tests.support import make_timestamp, values, write_input
from tickloom.jobs.prices import read_quotes
from tickloom.sources import inputs, stores
from tickloom.streaming.news import stream_news, stream_news_bursts
from tickloom.streaming.quotes import (
    stream_hourly_bars,
    stream_price_alerts,
    stream_quotes,
)
from tickloom.streaming.sentiment import stream_verdicts


class StreamDirs:
    """Input, output and checkpoint directories for one streaming query."""

    def __init__(self, root):
        self.root = root
        self.table = f"{root}/table"
        self.checkpoint = f"{root}/checkpoint"
        self._numbers = count()

    def inbox(self, source):
        return f"{self.root}/{source.name}"

    def deliver(self, source, *rows):
        write_input(source, f"{self.inbox(source)}/{next(self._numbers)}.parquet", rows)

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash right after the batch's writes."""
        commits_dir = Path(self.checkpoint, "commits")
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for file in commits_dir.iterdir():
            if file.name.lstrip(".").split(".")[0] == str(last_batch_id):
                file.unlink()


@pytest.fixture
def scene(spark, tmp_path):
    return StreamDirs(tmp_path)


def run_micro_batches(stream_dirs, source, batches, start_query):
    for rows in batches:
        stream_dirs.deliver(source, *rows)
        start_query(stream_dirs.inbox(source)).awaitTermination()
    stream_dirs.forget_last_commit()
    replay_query = start_query(stream_dirs.inbox(source))
    replay_query.awaitTermination()
    assert replay_query.lastProgress["numInputRows"] > 0
    assert not replay_query.lastProgress["stateOperators"]


def make_quote(minute, price, symbol="A"):
    return {
        "symbol": symbol,
        "quote_ts": make_timestamp(minutes=minute),
        "nse_price": price,
    }


def test_late_arriving_earlier_attempt_updates_or_retracts_quote(spark, scene):
    def make_response(symbol, attempt, price):
        poll = {
            "symbol": symbol,
            "run_ts": make_timestamp(),
            "attempt": attempt,
            "response_id": attempt,
        }
        return poll | {
            "status_code": 200,
            "body": price and make_quote_body(price, price),
        }

    run_micro_batches(
        scene,
        inputs.QUOTE_RESPONSES,
        [
            [
                make_response("A", 2, "2"),
                make_response("B", 2, "2"),
                make_response("C", 1, "1"),
                make_response("D", 1, ""),
            ],
            [
                make_response("A", 1, "1"),
                make_response("B", 1, ""),
                make_response("C", 2, "2"),
                make_response("D", 2, "2"),
            ],
        ],
        lambda input_dir: stream_quotes(
            spark, input_dir, scene.table, scene.checkpoint
        ),
    )
    quotes_df = read_quotes(spark, scene.table)
    assert values(quotes_df, "symbol", "nse_price") == [("A", "1"), ("C", "1")]
    assert values(inputs.QUOTE_STORE.read(spark, scene.table), "symbol") == ["A", "C"]
    assert len(stores.quotes(spark, scene.table).superseded()) == 1


def test_quote_stream_respects_custom_max_attempts(spark, scene):
    poll = {
        "symbol": "A",
        "run_ts": make_timestamp(),
        "attempt": 4,
        "response_id": 1,
        "status_code": 200,
    }
    scene.deliver(inputs.QUOTE_RESPONSES, poll | {"body": make_quote_body("1", "2")})
    input_dir = scene.inbox(inputs.QUOTE_RESPONSES)
    stream_quotes(
        spark, input_dir, scene.table, scene.checkpoint, max_attempts=5
    ).awaitTermination()
    assert values(read_quotes(spark, scene.table), "nse_price") == ["2"]


def test_late_quote_updates_hourly_bar(spark, scene):
    run_micro_batches(
        scene,
        inputs.QUOTE_STORE,
        [
            [make_quote(30, "5"), make_quote(60, "9"), make_quote(90_000, "1")],
            [make_quote(0, "7"), make_quote(1, "-")],
        ],
        lambda input_dir: stream_hourly_bars(
            spark, input_dir, scene.table, scene.checkpoint
        ),
    )
    bars_df = stores.hourly_bars(spark, scene.table).read()
    assert values(bars_df, "quotes", "open_price", "close_price") == [
        (1, 1, 1),
        (1, 9, 9),
        (2, 7, 5),
    ]


def test_alerts_keep_state_across_restarts_and_fire_exactly_once(spark, scene):
    run_micro_batches(
        scene,
        inputs.QUOTE_STORE,
        [
            [make_quote(2, "101"), make_quote(1, "100")],
            [make_quote(3, "0.0")],
            [make_quote(5, "50"), make_quote(4, "110")],
        ],
        lambda input_dir: stream_price_alerts(
            spark, input_dir, scene.table, scene.checkpoint
        ),
    )
    alerts_df = stores.price_alerts(spark, scene.table).scan()
    assert values(alerts_df, "previous_price", "price") == [(101, 110), (110, 50)]


def test_burst_extends_across_batches_within_two_hour_session_gap(
    spark, awkward_dir, scene
):
    keywords_path = inputs.COMPANY_KEYWORDS.path_in(awkward_dir)
    run_micro_batches(
        scene,
        inputs.NEWS_REGISTRY,
        [
            [
                make_article(f"u{n}", "c++", retrieved_at=make_timestamp(minutes=n))
                for n in minutes
            ]
            for minutes in ([0, 1, 2], [122, 243, 244, 245, 999])
        ],
        lambda input_dir: stream_news_bursts(
            spark, input_dir, keywords_path, scene.table, scene.checkpoint
        ),
    )
    bursts_df = stores.news_bursts(spark, scene.table).read()
    bursts = values(bursts_df, "first_at", "last_at", "articles")
    assert bursts == [
        (make_timestamp(), make_timestamp(minutes=122), 4),
        (make_timestamp(minutes=243), make_timestamp(minutes=245), 3),
    ]


def test_news_stream_deduplicates_and_keeps_first_arrival(spark, awkward_dir, scene):
    def make_response(run_day, landing_day, *items):
        timestamps = {
            "run_ts": make_timestamp(days=run_day),
            "landed_at": make_timestamp(days=landing_day),
        }
        return {
            "response_id": run_day,
            "feed_ord": 0,
            "body": feed(*items),
            **timestamps,
        }

    keywords_path = inputs.COMPANY_KEYWORDS.path_in(awkward_dir)
    table_paths = [f"{scene.root}/registry", scene.table, f"{scene.root}/quarantine"]
    run_micro_batches(
        scene,
        inputs.FEED_RESPONSES,
        [
            [make_response(1, 1, item("a", "first"))],
            [make_response(0, 3, item("a"), item("b", "late"))],
        ],
        lambda input_dir: stream_news(
            spark, input_dir, keywords_path, *table_paths, scene.checkpoint
        ),
    )
    archive_df = stores.news_archive(spark, scene.table).read()
    assert values(archive_df, "title", "day") == [("first", 3), ("late", 5)]


def test_early_responses_are_buffered_and_newer_responses_replace_votes(
    spark, awkward_dir, scene
):
    def make_response(response_id, request_id, model, label):
        metadata = {
            "response_id": response_id,
            "request_id": request_id,
            "model_name": model,
        }
        return metadata | {
            "status_code": 200,
            "body": json.dumps({"label": label, "score": 0.8}),
        }

    requests_dir = scene.inbox(inputs.ARTICLE_REQUESTS)
    classifiers_path = inputs.CLASSIFIERS.path_in(awkward_dir)
    request_id_batches = iter([[1, 3], [2]])

    def start_query(responses_dir):
        for request_id in next(request_id_batches, []):
            request = {
                "request_id": request_id,
                "url": "u",
                "requested_at": make_timestamp(),
            }
            scene.deliver(inputs.ARTICLE_REQUESTS, request)
        return stream_verdicts(
            spark,
            requests_dir,
            responses_dir,
            classifiers_path,
            scene.table,
            scene.checkpoint,
        )

    first_batch = [
        make_response(5, 1, "zeta", "Neutral"),
        make_response(6, 1, "mu", "LABEL_2"),
    ]
    first_batch += [
        make_response(7, 2, "zeta", "Negative"),
        make_response(8, 9, "zeta", "Negative"),
    ]
    second_batch = [
        make_response(9, 1, "zeta", None),
        make_response(1, 1, "mu", "LABEL_0"),
    ]
    run_micro_batches(
        scene, inputs.MODEL_RESPONSES, [first_batch, second_batch], start_query
    )
    verdicts_df = stores.live_verdicts(spark, scene.table).read()
    expected = [(1, 1, "positive"), (2, 1, "negative"), (3, 0, "unknown")]
    assert values(verdicts_df, "request_id", "votes", "final_label") == expected
