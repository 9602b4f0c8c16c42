"""Properties on random small inputs, checked against plain-Python versions."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakesync.operators.intervals import flag_covered
from lakesync.sources.feeds import distinct_items, unwrap_items

SETTINGS = settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.date(2025, 1, 1)
days = st.integers(min_value=0, max_value=40)
maybe_day = st.one_of(st.none(), days)
keys = st.sampled_from(["a", "b", "c", None])


def _d(n):
    return None if n is None else BASE + dt.timedelta(days=n)


@SETTINGS
@given(
    facts=st.lists(st.tuples(keys, maybe_day), max_size=25),
    spans=st.lists(st.tuples(keys, maybe_day, maybe_day), max_size=8),
)
def test_flag_equals_brute_force_and_keeps_rows(spark, facts, spans):
    f = spark.createDataFrame([(i, k, _d(d)) for i, (k, d) in enumerate(facts)], "i int, k string, d date")
    s = spark.createDataFrame([(k, _d(a), _d(b)) for k, a, b in spans], "k string, start_date date, end_date date")
    got = sorted((r.i, r.v) for r in flag_covered(f, s, "k", "d", out="v").collect())

    def covered(k, d):
        return any(
            k is not None and d is not None and sk == k and a is not None and a <= d and (b is None or b >= d)
            for sk, a, b in spans
        )

    assert got == [(i, int(covered(k, d))) for i, (k, d) in enumerate(facts)]


PAGE = "page_id bigint, feed string, seed_url string, parent_id string, page_no int, attempt int, http_status int, body string"


@SETTINGS
@given(
    items=st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.booleans()), max_size=12),
    cuts=st.lists(st.integers(min_value=0, max_value=12), max_size=4),
)
def test_items_do_not_depend_on_page_split(spark, items, cuts):
    docs = [{"id": f"{i}{v}", "on": b} for i, (v, b) in enumerate(items)]
    bounds = sorted({0, len(docs), *[c for c in cuts if c <= len(docs)]})
    pages = [
        (n, "f", "s", None, n + 1, 1, 200, json.dumps({"value": docs[lo:hi]}))
        for n, (lo, hi) in enumerate(zip(bounds, bounds[1:]))
    ]
    one = [(0, "f", "s", None, 1, 1, 200, json.dumps({"value": docs}))]
    schema = "id STRING, on BOOLEAN"

    def read(rows):
        return sorted(tuple(r) for r in distinct_items(unwrap_items(spark.createDataFrame(rows, PAGE), schema)).collect())

    assert read(pages or one) == read(one) == sorted((d["id"], d["on"]) for d in docs)


times = st.sampled_from([None, "junk", "2025-01-01 10:00:00.000", "2025-01-01T10:00:00Z", "2025-01-02 09:00:00.000"])


def _parse(t):
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%dT%H:%M:%SZ"):
        try:
            return dt.datetime.strptime(t, fmt)
        except (TypeError, ValueError):
            pass
    return None
