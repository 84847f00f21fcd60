"""Pure-Python reference implementations of the XML and HTML queries, which SQL cannot express."""

import json
import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import md5
from statistics import fmean
from xml.etree import ElementTree

from tests.page_tree import extract_page_text
from tests.support import read_input, run_sql
from tickloom.plans.cross_checks import build_sql_statement
from tickloom.sources import inputs

VERDICT_COLUMNS = "final_label final_score final_confidence"
CONFIDENCE_LEGEND = {
    "very high confidence": ">90% certainty",
    "high confidence": "70-90% certainty",
    "moderate confidence": "50-70% certainty",
    "low confidence": "<50% certainty",
}


def select_fields(row, columns):
    return {name: row.get(name) for name in columns.split()}


def group_by(rows, name):
    groups = defaultdict(list)
    for row in rows:
        groups[row[name]].append(row)
    return groups


def get_latest_by_key(rows, key, order_by):
    return {
        row[key]: row
        for row in sorted(
            rows, key=lambda row: [*select_fields(row, order_by).values()]
        )
    }


def run_reference_sql(name, data_dir):
    return run_sql(build_sql_statement(name), data_dir).to_pylist()


def requests(data_dir):
    return get_latest_by_key(
        read_input(inputs.ARTICLE_REQUESTS, data_dir), "request_id", "request_id"
    )


def feed_responses(data_dir):
    return get_latest_by_key(
        read_input(inputs.FEED_RESPONSES, data_dir), "response_id", ""
    ).values()


def items(data_dir, order_by="run_ts"):
    parsed_items = []
    for response in feed_responses(data_dir):
        try:
            elements = ElementTree.fromstring(response["body"] or "").findall(
                "channel/item"
            )
        except ElementTree.ParseError:
            continue
        state = "accepted"
        for position, element in enumerate(elements):
            row = {
                name: element.findtext(name)
                for name in ("title", "link", "description")
            }
            row["pub_date"] = element.findtext("pubDate")
            is_malformed = None in row.values() or row["link"] == ""
            row |= {
                "item_pos": position,
                "item_state": "malformed" if is_malformed else state,
            }
            parsed_items.append(response | row)
            state = "cut_off" if is_malformed else state
    return sorted(
        parsed_items,
        key=lambda item: (item[order_by], item["feed_ord"], item["response_id"]),
    )


def accepted(data_dir, order_by="run_ts"):
    return [
        item for item in items(data_dir, order_by) if item["item_state"] == "accepted"
    ]


def deduplicate_items(data_dir, order_by="run_ts"):
    seen_ids = {
        article["news_id"] for article in read_input(inputs.NEWS_REGISTRY, data_dir)
    }
    for item in accepted(data_dir, order_by):
        news_id = md5(item["link"].encode()).hexdigest()
        if news_id not in seen_ids:
            seen_ids.add(news_id)
            yield item | {"news_id": news_id}


def tag_companies(text, keywords):
    matches = [
        entry
        for entry in keywords
        if entry["keyword"]
        and entry["keyword"].lower() in text.lower()
        and re.search(
            rf"(?<!\w){re.escape(entry['keyword'].lower())}(?!\w)", text.lower()
        )
    ]
    return {
        "related_companies": sorted(
            {m["symbol"] for m in matches}, key=lambda s: s or ""
        ),
        "matched_keywords": sorted(m["keyword"] for m in matches),
    }


def rss_items(data_dir):
    columns = "response_id item_pos feed_ord run_ts title link pub_date description item_state"
    return [select_fields(item, columns) for item in items(data_dir)]


def feed_rejects(data_dir):
    columns = "response_id item_pos feed_url run_ts status_code"
    items_by_response = group_by(items(data_dir), "response_id")
    for response in feed_responses(data_dir):
        for item in items_by_response[response["response_id"]]:
            fields = select_fields(item, "title link pub_date description")
            missing = [
                f"missing_{name}" for name, text in fields.items() if text is None
            ]
            reasons = {"cut_off": "cut_off", "malformed": [*missing, "empty_link"][0]}
            if item["item_state"] in reasons:
                yield select_fields(item, columns) | {
                    "reason": reasons[item["item_state"]]
                }
        if not items_by_response[response["response_id"]]:
            try:
                ElementTree.fromstring(response["body"] or "")
                reason = "no_items"
            except ElementTree.ParseError:
                reason = "fetch_failed" if response["body"] is None else "ill_formed"
            yield select_fields(response, columns) | {"item_pos": -1, "reason": reason}


def news_unseen(data_dir):
    columns = "news_id link feed_url run_ts response_id item_pos"
    return [select_fields(item, columns) for item in deduplicate_items(data_dir)]


def news_ingest(data_dir, order_by="run_ts"):
    keywords = read_input(inputs.COMPANY_KEYWORDS, data_dir)
    for item in deduplicate_items(data_dir, order_by):
        yield {
            **select_fields(item, "news_id title link description"),
            **tag_companies(f"{item['title']} {item['description']}", keywords),
            "published_date": item["pub_date"]
            or f"{item['run_ts']:%Y-%m-%dT%H:%M:%S.%f}",
            "retrieved_at": item["run_ts"],
            "ingestion_ts": item[order_by],
            **{
                part: getattr(item[order_by], part) for part in ("year", "month", "day")
            },
        }


def news_run_report(data_dir):
    items_by_run = group_by(items(data_dir), "run_ts")
    new_by_run = group_by(deduplicate_items(data_dir), "run_ts")
    for run_ts, responses in group_by(feed_responses(data_dir), "run_ts").items():
        num_accepted = sum(
            item["item_state"] == "accepted" for item in items_by_run[run_ts]
        )
        yield {
            "run_ts": run_ts,
            "responses": len(responses),
            "silent_responses": len(responses)
            - len(group_by(items_by_run[run_ts], "response_id")),
            "items": len(items_by_run[run_ts]),
            "rejected_items": len(items_by_run[run_ts]) - num_accepted,
            "known_items": num_accepted - len(new_by_run[run_ts]),
            "new_articles": len(new_by_run[run_ts]),
            "message": f"Fetched {len(new_by_run[run_ts])} new articles",
        }


def feed_yield(data_dir):
    items_by_feed = group_by(accepted(data_dir), "feed_url")
    new_by_feed = group_by(deduplicate_items(data_dir), "feed_url")
    feeds_per_link = Counter(
        link
        for feed_items in items_by_feed.values()
        for link in group_by(feed_items, "link")
    )
    for url, responses in group_by(feed_responses(data_dir), "feed_url").items():
        links = group_by(items_by_feed[url], "link")
        yield {
            "feed_url": url,
            "responses": len(responses),
            "items": len(items_by_feed[url]),
            "links": len(links),
            "exclusive_links": sum(feeds_per_link[link] == 1 for link in links),
            "new_articles": len(new_by_feed[url]),
        }


def news_edits(data_dir):
    for link, copies in group_by(accepted(data_dir), "link").items():
        versions = [(copy["title"], copy["description"]) for copy in copies]
        changed = [
            copy for copy, v in zip(copies, versions, strict=True) if v != versions[0]
        ]
        if changed:
            yield {
                "link": link,
                "copies": len(copies),
                "versions": len(set(versions)),
                "first_title": copies[0]["title"],
                "last_title": copies[-1]["title"],
                "first_seen": copies[0]["run_ts"],
                "first_changed": changed[0]["run_ts"],
            }


@cache
def article_text(data_dir):
    responses = read_input(inputs.PAGE_RESPONSES, data_dir)
    pages = []
    for url, page in get_latest_by_key(
        responses, "url", "fetched_at response_id"
    ).items():
        source, text = extract_page_text(
            page["body"] if (page["status_code"] or 999) < 400 else None
        )
        pages.append({"url": url, "text_source": source, "text": text})
    return pages


def extraction_audit(data_dir):
    pages = [
        page | {"host": re.split("[/?#]", page["url"].partition("://")[2])[0].lower()}
        for page in article_text(data_dir)
    ]
    for host, host_pages in group_by(pages, "host").items():
        for source, group in group_by(host_pages, "text_source").items():
            lengths = [len(page["text"]) for page in group if page["text"] is not None]
            yield {
                "host": host,
                "text_source": source,
                "pages": len(group),
                "host_share": len(group) / len(host_pages),
                "empty_pages": lengths.count(0),
                "long_pages": sum(length > 512 for length in lengths),
                "mean_length": fmean(lengths) if lengths else None,
            }


def requests_with_text(data_dir):
    text_by_url = {
        page["url"]: page["text"] for page in article_text(data_dir) if page["url"]
    }
    for request in requests(data_dir).values():
        yield request | {
            "text": text_by_url.get(request["url"]),
            "company": (
                "a company" if request["company"] is None else request["company"]
            ),
            "analysed_at": request["requested_at"],
        }


def get_readable_requests(data_dir):
    return [
        request
        for request in requests_with_text(data_dir)
        if request["text"] is not None
    ]


def results(data_dir):
    sorted_results = sorted(
        run_reference_sql("model_results", data_dir),
        key=lambda result: result["model_ord"],
    )
    return group_by(sorted_results, "request_id")


def llm_sentiment(data_dir):
    latest_responses = get_latest_by_key(
        read_input(inputs.LLM_RESPONSES, data_dir), "request_id", "response_id"
    )

    def resolve_outcome(request):
        if request["text"] is None:
            return (
                400,
                "Failed to fetch article" if request["url"] else "Missing URL",
                None,
            )
        try:
            response = latest_responses[request["request_id"]]
            body = json.loads(
                response["body"] if response["fetch_error"] is None else ""
            )
            output = body.get("generation", "No generation returned")
        except (KeyError, TypeError, ValueError, AttributeError):
            return 500, "Model invocation failed", None
        is_text = isinstance(output, str | None)
        return (
            200,
            None,
            output if is_text else json.dumps(output, separators=(",", ":")),
        )

    for request in requests_with_text(data_dir):
        status_code, error, output = resolve_outcome(request)
        yield select_fields(request, "request_id company analysed_at") | {
            "status_code": status_code,
            "status": "error" if error else "success",
            "error": error,
            "text_length": None if error else len(request["text"]),
            "text_snippet": None if error else request["text"][:120],
            "llm_output": output,
        }


def llm_report_export(data_dir):
    for result in llm_sentiment(data_dir):
        metrics = {"length": result["text_length"], "snippet": result["text_snippet"]}
        data = select_fields(result, "company llm_output") | {"text_metrics": metrics}
        yield select_fields(result, "request_id status_code status analysed_at") | {
            "data": None if result["error"] else data,
            "errors": [result["error"]] if result["error"] else None,
        }
