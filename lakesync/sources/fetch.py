"""Fetching paged JSON feeds on the executors and landing every response.

A feed is read as cursor chains: start at a seed URL, follow
``@odata.nextLink`` until a page has none.  One chain is sequential by
nature, so parallelism comes from many seeds (segments, one per campaign):
seeds are spread over tasks and each task walks its chains, yielding one
landed row per HTTP response (every attempt, not just the good ones), so the
landing table records exactly what the service answered.

Throttled answers (429 by default) are retried up to ``max_retries`` times
per page; the wait is the ``Retry-After`` header in seconds when given, else
``min(max_backoff, base_backoff * 2**n)`` scaled by a random factor in
[0.7, 1.3].  A page that still fails ends its chain; the landed rows then
fail the load downstream (``lakesync.sources.feeds.final_pages``).

The transport is injected: ``make_transport(seed_row)`` runs on the executor
and returns ``get(url) -> (status, headers, body)``.  Credentials live in the
transport, never in a column.  The task count caps the number of concurrent
chains, which is how a job respects a service's rate limits.
"""

from __future__ import annotations

import datetime as dt
import json
import random
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Transport = Callable[[str], tuple[int, dict, str]]

LANDED_SCHEMA = (
    "feed STRING, seed_url STRING, parent_id STRING, page_no INT, attempt INT, "
    "http_status INT, fetched_at TIMESTAMP, body STRING"
)


@dataclass(frozen=True)
class RetryPolicy:
    max_retries: int = 8
    base_backoff: float = 1.0
    max_backoff: float = 60.0
    retry_statuses: frozenset[int] = field(default_factory=lambda: frozenset({429}))
    next_link: str = "@odata.nextLink"

    def wait(self, retry: int, headers: dict, jitter: Callable[[float, float], float]) -> float:
        after = {k.lower(): v for k, v in (headers or {}).items()}.get("retry-after")
        if after is not None:
            try:
                return float(after)
            except ValueError:
                pass
        return min(self.max_backoff, self.base_backoff * (2**retry)) * jitter(0.7, 1.3)


def http_transport(
    headers: Callable[[], dict[str, str]], timeout: float = 60.0
) -> Callable[[dict], Transport]:
    """A ``make_transport`` for plain HTTPS GETs.

    ``headers()`` runs on the executor when a task starts (for example to
    fetch a bearer token from a secret store), so no credential is ever
    serialised into the plan or stored in a column.  HTTP error answers are
    returned like any other response (and landed); network errors and
    timeouts raise, failing the task, which Spark retries.
    """

    def make(seed: dict) -> Transport:
        fixed = headers()

        def get(url: str) -> tuple[int, dict, str]:
            request = urllib.request.Request(url, headers=fixed)
            try:
                with urllib.request.urlopen(request, timeout=timeout) as answer:
                    return answer.status, dict(answer.headers), answer.read().decode("utf-8", "replace")
            except urllib.error.HTTPError as err:
                return err.code, dict(err.headers or {}), err.read().decode("utf-8", "replace")

        return get

    return make


def _next_link(body: str, key: str) -> str | None:
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc.get(key) if isinstance(doc, dict) else None


def follow_chain(
    seed_url: str,
    get: Transport,
    policy: RetryPolicy = RetryPolicy(),
    sleep: Callable[[float], None] = time.sleep,
    jitter: Callable[[float, float], float] = random.uniform,
    clock: Callable[[], dt.datetime] = lambda: dt.datetime.now(dt.timezone.utc),
) -> Iterator[dict]:
    """Walk one cursor chain, yielding a row per response (retries included)."""
    url, page_no = seed_url, 1
    while url:
        retry = 0
        while True:
            status, headers, body = get(url)
            yield {
                "page_no": page_no,
                "attempt": retry + 1,
                "http_status": int(status),
                "fetched_at": clock(),
                "body": body,
            }
            if status in policy.retry_statuses and retry < policy.max_retries:
                sleep(policy.wait(retry, headers, jitter))
                retry += 1
                continue
            break
        if status >= 400:
            return
        url = _next_link(body, policy.next_link)
        page_no += 1


def fetch_pages(
    seeds: DataFrame,
    make_transport: Callable[[dict], Transport],
    policy: RetryPolicy = RetryPolicy(),
    tasks: int | None = None,
    sleep: Callable[[float], None] = time.sleep,
    run_id: str | None = None,
) -> DataFrame:
    """Land every response of every chain; ``seeds`` has feed, seed_url, parent_id.

    Returns the landing rows plus a ``page_id``, a hash of run, seed, page and
    attempt: a task that runs again gives the same ids, the next day's fetch
    gives others.  ``run_id`` names the run; by default each call is one.
    """
    run_id = run_id or uuid.uuid4().hex
    if tasks:
        seeds = seeds.repartition(tasks, "seed_url")

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for seed in batch.to_dict("records"):
                get = make_transport(seed)
                of_seed = {"feed": seed["feed"], "seed_url": seed["seed_url"], "parent_id": seed.get("parent_id")}
                # Handed on one by one, so a long chain never adds up in memory.
                for landed in follow_chain(seed["seed_url"], get, policy, sleep=sleep):
                    yield pd.DataFrame([of_seed | landed])

    landed = seeds.mapInPandas(walk, LANDED_SCHEMA)
    page_id = F.xxhash64(F.lit(run_id), "seed_url", "page_no", "attempt")
    return landed.select(page_id.alias("page_id"), *[c.split()[0] for c in LANDED_SCHEMA.split(", ")])
