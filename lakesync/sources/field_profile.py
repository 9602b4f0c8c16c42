"""Which fields and JSON types landed feed pages hold, to notice drift before a typed load fails."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesync.sources.feeds import status_class

JSON_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def fields_of(body: str) -> Counter:
    """``(path, JSON type)`` of every value in the items of one response."""
    page = json.loads(body)
    items = page.get("value") if isinstance(page, dict) else None
    found: Counter = Counter()
    left = [("$", item) for item in items] if isinstance(items, list) else []
    while left:
        path, value = left.pop()
        found[path, JSON_TYPES[type(value)]] += 1
        if isinstance(value, dict):
            left += [(f"{path}.{name}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            left += [(f"{path}[]", inner) for inner in value]
    return found


def field_profile(pages: DataFrame) -> DataFrame:
    """``feed, path, json_type, found, first_fetched, last_fetched`` over all accepted responses.

    Each page is counted where it lies; only counts are shuffled.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (feed, path, kind, found, fetched)
                for feed, fetched, body in zip(batch["feed"], batch["fetched_at"], batch["body"])
                for (path, kind), found in fields_of(body).items()
            ]
            yield pd.DataFrame(rows, columns=["feed", "path", "json_type", "found", "fetched_at"])

    ok = pages.where(status_class(F.col("http_status"), F.col("body")) == "ok").select(
        "feed", F.col("fetched_at").cast("timestamp").alias("fetched_at"), "body"
    )
    counted = ok.mapInPandas(count, "feed string, path string, json_type string, found long, fetched_at timestamp")
    return counted.groupBy("feed", "path", "json_type").agg(
        F.sum("found").alias("found"), F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched")
    )
