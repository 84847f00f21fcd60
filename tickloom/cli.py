"""Command-line interface: `python -m tickloom <job> ...`, or `__main__.py` under `spark-submit`.

Each job's options are generated from its function signature.
"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.jobs import chains, compaction, fetching, news, prices, sentiment
from tickloom.plans.news import queries as news_queries
from tickloom.plans.prices import queries as price_queries
from tickloom.plans.quotes import queries as quote_queries
from tickloom.plans.research import queries as research_queries
from tickloom.plans.sentiment import queries as sentiment_queries
from tickloom.session import build_session
from tickloom.sources.calls import Concurrency
from tickloom.streaming.news import stream_news, stream_news_bursts
from tickloom.streaming.quotes import (
    stream_hourly_bars,
    stream_price_alerts,
    stream_quotes,
)
from tickloom.streaming.sentiment import stream_verdicts

QUERIES = {
    name: function
    for module in (
        price_queries,
        quote_queries,
        news_queries,
        sentiment_queries,
        research_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

JOBS = (
    chains.symbols_to_history,
    chains.symbols_to_quotes,
    chains.feeds_to_archive,
    chains.urls_to_sentiment,
    chains.urls_to_llm_replies,
    fetching.fetch_history,
    fetching.fetch_quotes,
    fetching.fetch_feeds,
    fetching.fetch_pages,
    fetching.run_classifiers,
    fetching.run_language_model,
    prices.load_history,
    prices.refresh_history,
    prices.merge_daily_prices,
    prices.import_quotes,
    prices.ingest_quotes,
    news.import_registry,
    news.ingest_news,
    news.retag_news,
    news.count_links,
    sentiment.score_requests,
    sentiment.export_replies,
    sentiment.answer_with_language_model,
    sentiment.export_generated_replies,
    sentiment.request_missing_sentiment,
    chains.ingest_and_score,
    research_queries.company_daily_panel,
    compaction.compact_archive,
    compaction.compact_table,
    stream_quotes,
    stream_hourly_bars,
    stream_price_alerts,
    stream_news,
    stream_news_bursts,
    stream_verdicts,
)

# Parameters that accept a user-supplied plugin, specified as `module:object`.
_PLUGIN_PARAMS = ("transport", "scorer", "generator")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, plus `query` for the predefined queries."""
    parser = argparse.ArgumentParser(prog="tickloom")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--save", help="a new folder for the returned rows, as Parquet"
        )
        subparser.set_defaults(job=job)
        return subparser

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=sorted(QUERIES))
    query_parser.add_argument("--data-dir", required=True)
    for job in JOBS:
        subparser = add_command(job.__name__.replace("_", "-"), job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and save or preview its result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig()
    logging.getLogger("tickloom").setLevel(logging.INFO)
    result = job(SparkSession.getActiveSession() or build_session(), **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show()
    elif result is not None:
        print(result)


def _run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query against an input directory."""
    return QUERIES[name](spark, data_dir)


def _concurrency(text: str) -> Concurrency:
    return Concurrency(*map(int, text.split("x")))


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    scalar_types = {str: str, str | None: str, int: int, int | None: int, float: float}
    if parameter.name in _PLUGIN_PARAMS:
        option_kwargs = {"type": pkgutil.resolve_name, "metavar": "MODULE:OBJECT"}
    elif parameter.annotation is Concurrency:
        option_kwargs = {"type": _concurrency, "metavar": "TASKSxTHREADS"}
    elif parameter.annotation == datetime | None:
        option_kwargs = {"type": datetime.fromisoformat, "metavar": "ISO_TIME"}
    elif parameter.annotation is bool:
        option_kwargs = {"action": argparse.BooleanOptionalAction}
    elif parameter.annotation == Sequence[str]:
        option_kwargs = {"nargs": "+"}
    elif parameter.annotation in scalar_types:
        option_kwargs = {"type": scalar_types[parameter.annotation]}
    else:
        return
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=parameter.default is parameter.empty,
        default=argparse.SUPPRESS,
        **option_kwargs,
    )
