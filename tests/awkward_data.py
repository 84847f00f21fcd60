"""Small edge-case datasets for every input. All names, texts and responses are synthetic."""

import json
import random
from hashlib import md5
from itertools import cycle, product

from tests.support import make_timestamp, write_input
from tickloom.sources import inputs

TRADING_DAYS = [
    make_timestamp(days=n).date().isoformat() for n in range(-40, 12) if n % 7 < 5
]

LISTINGS = [
    ("ALFA", "Alfa Ltd", "Software", "core"),
    ("B&B", "Bee and Bee", "Software", "core"),
    ("FLAT", None, None, "core"),
    ("GAPPY", "Gappy", "Energy", "core"),
    ("LONE", "Lone", "Energy", None),
    ("QUIET", "Quiet", "Energy", "other"),
]
KEYWORDS = {
    "alfa": "ALFA.NS",
    "Alfa": "ALFA",
    "alfa tech": "ALFA.NS",
    "tech bee": "B&B.NS",
    "b&b": "B&B.NS",
    ".flat": "FLAT.NS",
    "c++": "GAPPY.NS",
    "Café": "LONE.NS",
    "4g.net": "UNLISTED.NS",
    "two  spaces ": "QUIET.NS",
    "privco": None,
    "privco labs": None,
    "never seen": "QUIET.NS",
    "": "EMPTY.NS",
}
ARTICLE_TEXTS = [
    ("ALFA TECH wins", "Alfa's rival B&B loses"),
    ("Big tech", "bee gains"),
    ("xalfa alfa_x éalfa alfa2 alfa²", "cafés"),
    ("a.flat c++x", "alfa  tech"),
    ("(.flat) and c++", "CAFÉ <b>privco</b> labs"),
    ("", ""),
    ("Privco Labs", "4G.net two  spaces . alfa"),
    ("Zorblat Zorblat Éclat Ab aBcd", "nothing known"),
    ("Long read", "word " * 4000 + "b&b c++ café alfa"),
]
PUBLICATION_DATES = [
    "Tue, 19 Nov 2024 13:25:59 +0530",
    " Sun, 3 Dec 2024 01:00:00 GMT ",
    "Mon, 02 Dec 2024 01:00:00 -0330",
    "Tue, 31 Nov 2024 13:25:59 +0530",
    "Tue, 19 Nov 2024 13:25:59 +0575",
    "tue, 19 nov 2024 13:25:59 GMT",
    "2024-11-18T16:58:31+05:30",
    "2030-11-18T16:58:31.25Z",
    "2024-11-18T16:58:31.123456",
    "2024-11-18T16:58:31.1234567",
    "2024-11-18T25:00:00",
    "2024-11-18",
    "3 hours ago",
    "",
]
# Each case is (HTML, expected text source, expected text).
PAGE_CASES = [
    (
        '<article><p>A</p></article><DIV class="x article-body"><P>B</P></DIV>',
        "div.article-body",
        "B",
    ),
    (
        "<article><p> A<script>'</p>'</script>B&nbsp;</p><p></p><p>C</p>",
        "article",
        "AB  C",
    ),
    ("<article><p>A<p>B</p></article><p>C</p>", "article", "AB B"),
    (
        "<article><iframe><p>x</p></iframe><p>R&amp;D<!-- <p> --><br></b></p>",
        "article",
        "R&D",
    ),
    (
        "<title>T</title><article>bare</article><article><p>x</p></article>",
        "article",
        "",
    ),
    ('<title> T </title><div class="article_content_x"><p>A</p></div>', "title", "T"),
    ("<script>'<article><p>x</p></article>'</script>", "none", ""),
    ("", "none", ""),
    (
        '<![odd]><article><p>Failed "{text}"\n₹ %s</p>',
        "article",
        'Failed "{text}"\n₹ %s',
    ),
    (f"<article><p>{'😀' * 200}</p></article>", "article", "😀" * 200),
    (f"<article><p>{'é' * 600}</p></article>", "article", "é" * 600),
    (
        f"<article><p>A&#{'9' * 5000};B&#{'0' * 5000}67;</p></article>",
        "article",
        "A\ufffdBC",
    ),
]


def make_history_body(*datasets):
    return json.dumps({"datasets": list(datasets)})


def make_price_dataset(*pairs):
    return {"metric": "Price", "values": list(pairs)}


def make_quote_body(bse, nse):
    return json.dumps({"currentPrice": {"BSE": bse, "NSE": nse}})


def item(link, title="T", date="D", description="text"):
    """Build an RSS item, omitting any field that is None."""
    fields = {"title": title, "link": link, "pubDate": date, "description": description}
    children = [
        f"<{tag}>{text}</{tag}>" for tag, text in fields.items() if text is not None
    ]
    return f"<item>{''.join(children)}</item>"


def feed(*items):
    return f'<rss xmlns:m="urn:m"><channel><title>c</title>{"".join(items)}</channel></rss>'


def make_article(link, title="T", description="", retrieved_at=None, published_date=""):
    return {
        "news_id": md5(link.encode()).hexdigest(),
        "title": title,
        "link": link,
        "published_date": published_date,
        "description": description,
        "retrieved_at": retrieved_at or make_timestamp(),
    }


def write_all_inputs(output_dir):
    """Write every input table to `output_dir` and return the directory path."""
    rng = random.Random(7)
    listing_columns = ["symbol", "company_name", "sector", "peer_group"]
    request_params = {"period_code": "6m", "filter_type": "price"}
    tables = {
        inputs.LISTINGS: [
            dict(zip(listing_columns, row, strict=True)) for row in LISTINGS
        ],
        inputs.COMPANY_KEYWORDS: [
            {"keyword": k, "symbol": s} for k, s in KEYWORDS.items()
        ],
        inputs.CLASSIFIERS: _generate_classifiers(),
        inputs.HISTORY_RESPONSES: _simulate_deliveries(
            row | request_params for row in _generate_history_responses(rng)
        ),
        inputs.QUOTE_RESPONSES: _simulate_deliveries(_generate_quote_attempts(rng)),
        inputs.QUOTE_STORE: _generate_stored_quotes(rng),
        inputs.FEED_RESPONSES: _simulate_deliveries(_generate_feed_responses()),
        inputs.NEWS_REGISTRY: _generate_articles(rng),
        inputs.ARTICLE_REQUESTS: _simulate_deliveries(
            _generate_requests(rng), "request_id"
        ),
        inputs.PAGE_RESPONSES: _simulate_deliveries(_generate_page_responses()),
        inputs.MODEL_RESPONSES: _simulate_deliveries(
            _generate_classifier_responses(rng)
        ),
        inputs.LLM_RESPONSES: _simulate_deliveries(_generate_llm_responses(rng)),
    }
    for source, rows in tables.items():
        write_input(source, source.path_in(str(output_dir)), rows)
    return str(output_dir)


def _simulate_deliveries(rows, id_column="response_id"):
    """Assign sequential ids and out-of-order arrival times, and duplicate every third row."""
    records = [
        {
            id_column: n,
            "status_code": 200,
            "landed_at": make_timestamp(minutes=n * 677 % 4320),
            **row,
        }
        for n, row in enumerate(rows)
    ]
    return records[::-1] + records[::3]


def _generate_classifiers():
    identity_labels = [(label, label) for label in ("positive", "neutral", "negative")]
    encoded_labels = [
        ("LABEL_0", "negative"),
        ("LABEL_2", "positive"),
        ("LABEL_2", "x"),
        ("MIXED", ""),
    ]
    models = [
        ("zeta", 1, "lower", identity_labels),
        ("mu", 9, "upper", encoded_labels),
        ("beta", 5, "lower", []),
    ]
    for name, order, case, labels in models:
        yield {
            "model_name": name,
            "model_ord": order,
            "model_id": f"lab/{name}",
            "label_case": case,
            "label_map": [
                {"raw_label": raw, "std_label": standard} for raw, standard in labels
            ],
        }


def _generate_history_responses(rng):
    def make_random_history(days):
        return make_history_body(
            make_price_dataset(*[[day, f"{rng.randint(95, 105)}.50"] for day in days])
        )

    valid_bodies = {
        "ALFA": make_random_history(TRADING_DAYS),
        "B&B": make_random_history(TRADING_DAYS[::-1] + TRADING_DAYS[:2]),
        "FLAT": make_history_body(
            make_price_dataset(*[[day, 100] for day in TRADING_DAYS])
        ),
        "GAPPY": make_random_history(
            TRADING_DAYS[:10] + TRADING_DAYS[13:29] + TRADING_DAYS[34:]
        ),
        "LONE": make_random_history([TRADING_DAYS[0], TRADING_DAYS[-3]]),
        "UNLISTED": make_random_history(TRADING_DAYS[5:]),
    }
    for symbol, body in valid_bodies.items():
        yield {"stock_name": symbol, "run_ts": make_timestamp(), "body": body}
    edge_case_prices = [
        " 7.5 ",
        1e2,
        "1e2",
        0,
        -3,
        None,
        "N/A",
        "1,204.50",
        "NaN",
        "inf",
        True,
        "5d",
        [],
    ]
    edge_case_pairs = [
        ["2024-02-30", 1],
        ["2024-2-3", 1],
        [TRADING_DAYS[1]],
        [],
        5,
        None,
        [TRADING_DAYS[2], 9, {"x": 1}],
    ]
    valid_dataset = make_price_dataset([TRADING_DAYS[3], "88"])
    bodies = [
        make_history_body(
            make_price_dataset(
                *map(list, zip(TRADING_DAYS, edge_case_prices, strict=False)),
                *edge_case_pairs,
            )
        ),
        make_history_body(
            {"metric": "Volume", "values": [[TRADING_DAYS[0], 5]]},
            {"metric": None},
            valid_dataset,
        ),
        make_history_body(valid_dataset, make_price_dataset([TRADING_DAYS[4], 1]), {}),
        make_history_body(make_price_dataset(), valid_dataset),
        make_history_body({"values": [[TRADING_DAYS[0], 5]]}, valid_dataset),
        make_history_body(None, valid_dataset),
        make_history_body({"metric": "Price", "values": None}),
        make_history_body({"metric": "price", "values": [[TRADING_DAYS[0], 5]]}),
        make_history_body(valid_dataset) + " trailing",
        make_history_body(valid_dataset)[:-2],
        *['{"datasets": {}}', "{}", "[]", "null", "{'datasets': []}", "", None],
    ]
    for n, body in enumerate(bodies):
        yield {
            "stock_name": "ALFA",
            "run_ts": make_timestamp(days=1 + n // 3),
            "body": body,
        }
    for status in (404, None):
        yield {
            "stock_name": "ALFA",
            "run_ts": make_timestamp(),
            "body": make_random_history(TRADING_DAYS),
            "status_code": status,
        }


def _generate_quote_attempts(rng):
    edge_case_bodies = [
        make_quote_body(None, " 1 "),
        make_quote_body(12, True),
        make_quote_body({"a": [1]}, "-"),
        "{}",
        "[]",
    ]
    edge_case_bodies += [
        '{"currentPrice": null}',
        '{"currentPrice": "{}"}',
        '{"currentPrice": {"bse": "1"}}',
    ]
    edge_case_bodies += ['{"currentPrice": {"BSE": "1"', "{} {}", '{},"x":1', "", None]
    for symbol, poll in product(["ALFA", "alfa"], range(120)):
        for _ in range(rng.randint(1, 4)):
            valid_body = make_quote_body(f"{rng.randint(1, 999)}.50", "10.00")
            yield {
                "symbol": symbol,
                "run_ts": make_timestamp(
                    seconds=poll * (11 if symbol == "ALFA" else 700)
                ),
                "attempt": rng.choice([0, 1, 1, 2, 3, 4]),
                "status_code": rng.choice([200, 200, 200, 429, 500, 204, None]),
                "body": rng.choice(
                    [valid_body, valid_body, rng.choice(edge_case_bodies)]
                ),
            }


def _generate_stored_quotes(rng):
    raw_prices = ["100.5"] * 8 + [
        "100.50",
        "103",
        "0.0",
        "-",
        "",
        None,
        "1,204.50",
        "7\n",
        ".5",
        "1e2",
    ]
    for (symbol, interval_seconds), n in product(
        [("ALFA", 7.3), ("B&B", 1800), ("FLAT", 60)], range(250)
    ):
        yield {
            "symbol": symbol,
            "quote_ts": make_timestamp(seconds=(n - 50) * interval_seconds),
            "bse_price": rng.choice(raw_prices),
            "nse_price": "0.0" if symbol == "FLAT" else rng.choice(raw_prices),
            "last_updated": make_timestamp(days=99),
        }
    yield {
        "symbol": "MUTE",
        "quote_ts": make_timestamp(),
        "last_updated": make_timestamp(),
    }


def _generate_feed_responses():
    namespaced_suffix = '<m:title>no</m:title><link xmlns="urn:atom" href="no"/></item>'
    bodies = [
        feed(
            item("u0", "Alfa tech"),
            item("u1", "", "", ""),
            item("u0", "edit"),
            item("known"),
        ),
        feed(item(" u0 ", "B&amp;B", description=" <![CDATA[<b>privco</b>]]> &#8377;")),
        feed(
            item("u2", "café b&amp;b"), item("x", description=None), item("y"), item("")
        ),
        feed(
            item("u3", "alfa").replace("</item>", namespaced_suffix),
            "<m:item/>",
            '<item xmlns="urn:o"/>',
        ),
        feed(
            item("u0", "Alfa tech"),
            item("u1", description="later"),
            item("down", "alfa"),
        ),
        feed(item("u0", "third"), "<item/>", item("z")),
        feed(item("bare", "a & b")),
        feed(item("cut"))[:-3],
        feed(item("tail")) + "junk",
        feed(item("prefix"), "<z:undeclared/>"),
        feed(item("spaced")).replace("<rss", '<rss xmlns="urn:o"'),
        '<?xml version="1.0"?>' + feed(item("u4", "c++")) + "\n<!-- end -->",
        *['<feed xmlns="urn:atom"><entry/></feed>', feed(), "", None],
        '<!DOCTYPE rss [<!ENTITY co "Alfa">]>' + feed(item("entity", "&co; wins")),
        '<!DOCTYPE rss [<!ENTITY co SYSTEM "file:///no/such/file">]>'
        + feed(item("x", "&co;")),
        feed(item("attribute"), '<note z:undeclared="1"/>'),
        feed('<a xmlns:z="urn:z"/>', item("out of scope"), "<z:b/>"),
        feed(item("late cdata")) + "<![CDATA[x]]>",
        feed(
            item("u5").replace("</item>", "<m:title>no</m:title></item>"),
            item(" ", None),
        ),
        *["<html><body>Busy</body></html>", "<html/><html/>", "Busy", feed(item(None))],
    ]
    for n, body in enumerate(bodies):
        yield {
            "feed_ord": 2 - n % 3,
            "feed_url": f"https://feeds.example/{n % 3 if body else 'dead'}",
            "run_ts": make_timestamp(hours=n // 3 * 15, microseconds=678900),
            "status_code": 500 if n == 1 else 200,
            "body": body,
        }


def _generate_articles(rng):
    for n, date in zip(range(90), cycle(PUBLICATION_DATES)):
        title, description = ARTICLE_TEXTS[n % len(ARTICLE_TEXTS)]
        minutes = rng.choice([-60, -45, 0, 3, 120, 240, 361, rng.randrange(20000)])
        yield make_article(
            f"u{n}", title, description, make_timestamp(minutes=minutes), date
        )
    yield make_article("known")
    yield make_article("?only-a-query", " ")
    for n in range(40):
        link, title = f" chain/{n // 2}{'?#'[n % 2]}{n}", f"Part \t{(n + 1) // 2}\n"
        yield make_article(
            link,
            title.upper() if n % 2 else title,
            "",
            make_timestamp(hours=n * 7 % 11),
        )


def _generate_requests(rng):
    urls = [f"u{n}" for n in range(len(PAGE_CASES))] * 3 + [
        None,
        "",
        " u0",
        "down",
        "bodiless",
    ]
    companies = [
        " ALFA ",
        "alfa tech",
        "B&B",
        "c++",
        ".flat",
        "café",
        "privco",
        "{text}",
        "",
        None,
    ]
    for _ in range(400):
        yield {
            "url": rng.choice(urls),
            "company": rng.choice(companies),
            "requested_at": make_timestamp(
                days=rng.choice([-40, -39, *range(-12, 14)]), microseconds=5
            ),
            "analyst_label": rng.choice(
                ["positive", "neutral", "negative", "Positive", None]
            ),
        }


def _generate_page_responses():
    for n, (html, _, _) in enumerate(PAGE_CASES):
        yield {"url": f"u{n}", "fetched_at": make_timestamp(hours=1), "body": html}
        yield {
            "url": f"u{n}",
            "fetched_at": make_timestamp(),
            "body": "<title>older</title>",
        }
        yield {
            "url": f"https://Host{n % 2}.example?{n}",
            "fetched_at": make_timestamp(),
            "body": html,
        }
    for url, status in [("down", 200), ("down", 404), ("", 200), ("lost", None)]:
        yield {
            "url": url,
            "fetched_at": make_timestamp(),
            "body": "<title>T</title>",
            "status_code": status,
        }
    yield {"url": "bodiless", "fetched_at": make_timestamp()}


def _generate_classifier_responses(rng):
    def make_prediction():
        labels = [
            "Positive",
            "negative",
            "neutral",
            "label_2",
            "LABEL_0",
            "LABEL_2",
            "Mixed",
        ]
        scores = [
            0.3,
            0.3001,
            0.5,
            0.7,
            0.9,
            0.90004,
            0.00005,
            1,
            0,
            12.5,
            rng.random(),
        ]
        return {"label": rng.choice(labels), "score": rng.choice(scores)}

    edge_case_bodies = [
        "[]",
        "[[]]",
        "null",
        '"busy"',
        '{"error": "loading"}',
        '{"label": "positive"}',
        "[1]",
    ]
    edge_case_bodies += [
        '[{"label": "a", "score": "0.9"}]',
        '[{"label": 5, "score": 1}]',
        '{"label": null}',
    ]
    edge_case_bodies += [
        '[{"label": "a", "score": 0.6}, {"score": 0.1}]',
        '{"label": "a", "score": true}',
    ]
    edge_case_bodies += [
        '[{"label": "a", "score": 0.6}, [1]]',
        '{"label": "a", "score": 1} x',
        "[{",
        "",
        None,
    ]
    for request_id, model_name in product(
        range(5, 405), ["zeta", "mu", "beta", "ZETA"]
    ):
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
            predictions = [make_prediction(), make_prediction()]
            valid_body = json.dumps(
                rng.choice(
                    [predictions, [predictions, [make_prediction()]], make_prediction()]
                )
            )
            yield {
                "request_id": request_id,
                "model_name": model_name,
                "status_code": rng.choice([200] * 15 + [302, 400, None]),
                "body": (
                    valid_body if rng.random() < 0.85 else rng.choice(edge_case_bodies)
                ),
            }


def _generate_llm_responses(rng):
    generations = [
        'Sure: {"sentiment": " Positive ",\n"confidence": 1} or {"sentiment": "negative"}',
        '{"sentiment": "neutral", "confidence_score": 0.25}',
        '{"sentiment": "neutral", "confidence": null, "confidence_score": 0.25}',
        '{"sentiment": "negative", "confidence": 85}',
        '{"sentiment": "negative", "confidence": "0.5"}',
        '{"result": {"sentiment": "neutral"}}',
        *[
            '{"Sentiment": "neutral"}',
            "} prose {",
            "",
            None,
            7,
            {"sentiment": "neutral"},
        ],
    ]
    bodies = [json.dumps({"generation": generation}) for generation in generations] + [
        "{}",
        "[]",
        "{",
        None,
    ]
    for _ in range(600):
        yield {
            "request_id": rng.randrange(410),
            "body": rng.choice(bodies),
            "fetch_error": rng.choice([None] * 9 + ["timeout"]),
        }
