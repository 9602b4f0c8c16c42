"""The cursor-chain fetcher against a made-up service (no network)."""

import json
import os

import lakesync
from lakesync.session import ship_package
from lakesync.sources.fetch import RetryPolicy, fetch_pages, follow_chain

THROTTLED = (429, {}, json.dumps({"error": {"code": "TooManyRequests"}}))


def page(items, link=None):
    body = {"value": items}
    if link:
        body["@odata.nextLink"] = link
    return 200, {}, json.dumps(body)


def scripted(answers):
    """A transport answering each URL from its own queue of responses."""
    queues = {url: list(responses) for url, responses in answers.items()}

    def get(url):
        return queues[url].pop(0)

    return get


def test_eight_throttles_then_ok_and_the_chain_goes_on():
    waits = []
    get = scripted({"s": [THROTTLED] * 8 + [page([1], "n")], "n": [page([2])]})
    rows = list(follow_chain("s", get, sleep=waits.append, jitter=lambda a, b: 1.0))
    assert [(r["page_no"], r["attempt"], r["http_status"]) for r in rows][-2:] == [(1, 9, 200), (2, 1, 200)]
    assert waits == [1, 2, 4, 8, 16, 32, 60, 60]


def test_nine_throttles_stop_the_chain():
    get = scripted({"s": [THROTTLED] * 9 + [page([1])]})
    rows = list(follow_chain("s", get, sleep=lambda s: None))
    assert len(rows) == 9 and rows[-1]["http_status"] == 429


def test_retry_after_header_and_server_errors():
    waits = []
    get = scripted({"s": [(429, {"Retry-After": "7"}, "{}"), page([1], "n")],
                    "n": [(502, {}, "<html>bad gateway</html>")]})
    rows = list(follow_chain("s", get, sleep=waits.append))
    assert waits == [7.0]
    assert [(r["page_no"], r["http_status"]) for r in rows] == [(1, 429), (1, 200), (2, 502)]


def test_server_errors_retried_only_when_asked():
    get = scripted({"s": [(500, {}, "{}"), page([1])]})
    policy = RetryPolicy(retry_statuses=frozenset({429, 500}))
    rows = list(follow_chain("s", get, policy, sleep=lambda s: None))
    assert [r["http_status"] for r in rows] == [500, 200]


def made_up_service(seed):
    """Made-up service: chain ``seed_url`` has ``n`` pages of one item each."""
    n = int(seed["seed_url"].split("=")[1])
    answers = {f"{seed['seed_url']}&p={i}" if i else seed["seed_url"]: [
        THROTTLED, page([i], f"{seed['seed_url']}&p={i + 1}" if i + 1 < n else None)] for i in range(n)}
    return scripted(answers)


def test_fetch_pages_on_executors(spark):
    ship_package(spark, os.path.dirname(lakesync.__file__))
    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))
    seeds = spark.createDataFrame([("f", f"https://example.invalid/feed?n={n}", None) for n in (1, 3, 5)],
                                  "feed string, seed_url string, parent_id string")
    landed = fetch_pages(seeds, made_up_service, tasks=3, sleep=lambda s: None)
    rows = landed.collect()
    assert len(rows) == 2 * (1 + 3 + 5)
    assert len({r.page_id for r in rows}) == len(rows)
    ok = sorted((r.seed_url[-1], r.page_no) for r in rows if r.http_status == 200)
    assert ok == sorted([("1", 1)] + [("3", p) for p in (1, 2, 3)] + [("5", p) for p in range(1, 6)])
