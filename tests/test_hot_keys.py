"""Test that skew-aware operators match reference results and balance rows across partitions."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, make_timestamp, collect_rows, values
from tickloom.cli import QUERIES
from tickloom.operators import sequences, skew, tagging
from tickloom.operators.coverage import count_cooccurrences
from tickloom.operators.graphs import connected_components, pagerank
from tickloom.operators.market import peer_correlation
from tickloom.operators.returns import compute_daily_returns, compute_trend_signals
from tickloom.operators.sequences import compute_bucket_widths, asof_join, with_previous
from tickloom.plans.data import DataFolder


@pytest.fixture
def setting(spark):
    changed_keys = []

    def set_conf(name, value):
        changed_keys.append(name)
        spark.conf.set(name, value)

    yield set_conf
    for name in changed_keys:
        spark.conf.unset(name)


@pytest.fixture
def no_broadcasts(setting, monkeypatch):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", False)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(tagging, "DICTIONARY_BROADCAST_BYTES", 0)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def assert_no_skew(df, rows):
    partition_sizes = Counter(
        values(df.withColumn("task", F.spark_partition_id()), "task")
    )
    mean_partition_size = rows / int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    assert partition_sizes.total() == rows
    assert max(partition_sizes.values()) < 1.2 * mean_partition_size


def test_salted_join_balances_skewed_key(spark, no_broadcasts):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS k", "id + 1 AS found")
    joined_df = skew.salted_join(skewed_df, lookup_df, "k", "id", "left")
    assert values(joined_df, "id", "found") == values(
        skewed_df.join(lookup_df, "k", "left"), "id", "found"
    )
    assert_no_skew(joined_df, rows=30_000)


def test_salted_join_balances_composite_key(spark, no_broadcasts):
    skewed_df = spark.range(9_000).selectExpr(
        "struct(id) AS id", "struct(id % 2 AS a, 'b' AS b) AS k"
    )
    lookup_df = spark.range(3).selectExpr(
        "struct(id AS a, 'b' AS b) AS k", "id AS found"
    )
    joined_df = skew.salted_join(skewed_df, lookup_df, "k", "id")
    assert_no_skew(joined_df.filter("found = id.id % 2"), rows=9_000)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_above_hot_key_limit(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "_MOST_HOT_KEYS", 2)
    skewed_df = spark.range(5_000).selectExpr("id", "int(nullif(id % 6, 5)) AS k")
    lookup_df = spark.createDataFrame(
        enumerate([0, 0, 1, 2, 3, None, 2**40]), "found int, k long"
    )
    joined_df = skew.salted_join(skewed_df, lookup_df, "k", "id", how)
    assert values(joined_df, "id", "found") == values(
        skewed_df.join(lookup_df, "k", how), "id", "found"
    )


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, 0])
def test_connected_components_on_path_and_star_graphs(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    path_nodes = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *[(999, n) for n in range(100, 400)],
        (7, 7),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    expected = {n: 0 for n in range(1, 60)} | {n: 100 for n in [*range(101, 400), 999]}
    assert values(components_df, "node", "root") == sorted(expected.items())


def test_pagerank_is_unchanged_above_broadcast_threshold(spark, monkeypatch):
    edges_df = spark.createDataFrame(
        [(0, n, n) for n in range(1, 9)], "a int, b int, weight long"
    )
    expected = collect_rows(pagerank(edges_df, iterations=3))
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    assert_same_rows(collect_rows(pagerank(edges_df, iterations=3)), expected)


def test_blockwise_peer_correlation_matches_reference(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    listings_df = spark.read.parquet(f"{sample_dir}/listings.parquet")
    correlations_df = peer_correlation(
        compute_daily_returns(data.daily_prices()), listings_df, block_size=3
    )
    assert_same_rows(
        collect_rows(correlations_df),
        brute_force.run_reference_sql("peer_correlation", sample_dir),
    )


def test_blockwise_cooccurrence_counts_each_pair_once(spark):
    symbol_sets = [list("abcdefg"), list("abcdefg"), list("cdx"), list("ag"), list("a")]
    df = spark.createDataFrame(
        [(symbols,) for symbols in symbol_sets], "symbols array<string>"
    )
    pair_counts = values(
        count_cooccurrences(df, block_size=3), "symbol_a", "symbol_b", "together"
    )
    expected = Counter(
        pair for symbols in symbol_sets for pair in combinations(symbols, 2)
    )
    assert pair_counts == sorted((a, b, n) for (a, b), n in expected.items())


def test_with_previous_balances_skewed_key(spark, no_broadcasts, monkeypatch):
    monkeypatch.setattr(sequences, "LANE_ROWS", 100)
    series_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id % 499) AS k", "timestamp_seconds(id * 10) AS t", "id"
    )
    lagged_df = with_previous(
        series_df, ["k"], "t", "id", compute_bucket_widths(series_df, "k", "t")
    ).cache()
    assert_no_skew(lagged_df, rows=30_000)
    assert values(lagged_df.filter("k = -1"), "previous.id") == [
        None,
        *range(0, 29_997, 3),
    ]


@pytest.mark.parametrize(
    "name", ["quote_daily_bars", "quote_stale_runs", "quote_outages"]
)
def test_query_matches_reference_with_small_time_buckets(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(sequences, "LANE_ROWS", 12)
    rows = collect_rows(QUERIES[name](spark, awkward_dir))
    assert_same_rows(rows, brute_force.run_reference_sql(name, awkward_dir))


@pytest.mark.parametrize("lane_rows", [sequences.LANE_ROWS, 2])
def test_asof_join_within_and_across_time_buckets(spark, monkeypatch, lane_rows):
    monkeypatch.setattr(sequences, "LANE_ROWS", lane_rows)
    rng = random.Random(2)
    series_seconds = rng.sample(range(100, 900), 30)
    probe_seconds = rng.sample(range(1000), 300)
    schema = "k int, t timestamp, second int"
    series_df = spark.createDataFrame(
        [(1, make_timestamp(seconds=s), s) for s in series_seconds], schema
    )
    probes_df = spark.createDataFrame(
        [(1, make_timestamp(seconds=s), s) for s in probe_seconds], schema
    )
    joined_df = asof_join(
        probes_df,
        series_df,
        "k",
        "t",
        "second",
        compute_bucket_widths(series_df, "k", "t"),
    )
    flat_df = joined_df.selectExpr(
        "second", "before.second AS before", "after.second AS after"
    )
    for second, before, after in values(flat_df, "second", "before", "after"):
        assert before == max((s for s in series_seconds if s <= second), default=None)
        assert after == min((s for s in series_seconds if s >= second), default=None)
    assert flat_df.count() == len(probe_seconds)


@pytest.mark.parametrize("slots", [tagging.OPENER_SLOTS, 1])
def test_tagging_matches_regex_reference_despite_hash_collisions(
    spark, monkeypatch, slots
):
    monkeypatch.setattr(tagging, "OPENER_SLOTS", slots)
    rng = random.Random(3)

    def make_random_text(max_length):
        return "".join(rng.choices("aAbÉ_1  .&😀", k=rng.randint(0, max_length)))

    keywords = [
        {"keyword": k, "symbol": k.upper()}
        for k in sorted({make_random_text(4) for _ in range(150)})
    ]
    articles = [(str(n), make_random_text(8), make_random_text(30)) for n in range(200)]
    tagged_df = tagging.with_tags(
        spark.createDataFrame(
            articles, "news_id string, title string, description string"
        ),
        spark.createDataFrame(keywords),
    )
    expected = [
        {"news_id": n, **brute_force.tag_companies(f"{a} {b}", keywords)}
        for n, a, b in articles
    ]
    assert_same_rows(collect_rows(tagged_df.drop("title", "description")), expected)


def test_moving_averages_keep_state_across_arrow_batches(spark, awkward_dir, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    signals_df = compute_trend_signals(DataFolder(spark, awkward_dir).daily_prices())
    assert_same_rows(
        collect_rows(signals_df),
        brute_force.run_reference_sql("price_trend_signals", awkward_dir),
    )


def test_keyword_matching_balances_hot_phrase_without_broadcast(spark, no_broadcasts):
    articles_df = spark.range(20_000).selectExpr(
        "id AS news_id", "'k0' AS title", "'' AS description"
    )
    keywords_df = spark.range(100).selectExpr(
        "concat('k', id) AS keyword", "string(id) AS symbol"
    )
    assert_no_skew(tagging.find_keyword_matches(articles_df, keywords_df), rows=20_000)


@pytest.mark.parametrize("name", ["sentiment_backlog", "company_co_mentions"])
def test_query_matches_reference_without_broadcasts(
    spark, awkward_dir, no_broadcasts, name
):
    rows = collect_rows(QUERIES[name](spark, awkward_dir))
    assert_same_rows(rows, brute_force.run_reference_sql(name, awkward_dir))


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("daily_returns", "from_json("),
        ("quote_outages", "from_json("),
        ("rss_items", "from_xml("),
        ("llm_sentiment", "ArrowEvalPython"),
        ("top_movers", "Partial"),
    ],
)
def test_query_plan_contains_step_exactly_once(spark, awkward_dir, capsys, name, step):
    plan = get_query_plan(QUERIES[name](spark, awkward_dir), capsys)
    assert plan.count(step) == 1
    assert not any(
        forbidden in plan
        for forbidden in ("Cartesian", "NestedLoop", "SinglePartition")
    )
