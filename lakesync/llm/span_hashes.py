"""Document fingerprints from prefix polynomial hashes.

Two modular prefix arrays give the hash of any span of a text at once, so two
spans compare in constant time and the longest common extension of two places
is found by binary search.  A fingerprint is the 64 smallest distinct hashes
of a text's 24-character spans; the likeness of two fingerprints estimates the
share of spans their texts have in common.

``compare_in_order`` brings each document together with the next one by id in
a single shuffle: ids are cut into ranges, and the first document of a range
also goes to the end of the range before it.

Edge cases: NULL counts as empty text, whose fingerprint is empty and like
other empty ones only; a text shorter than a span is one span.  NULL ids come
last, and rows sharing an id follow each other; an empty table gives an empty
result.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesync.llm.rows import map_rows

PRIME = (1 << 31) - 1
BASES = (911_382_323, 972_663_749)
SPAN = 24
KEPT = 64
DIGITS = 16


class Powers:
    """``base**i`` modulo the prime, kept for as many ``i`` as were asked for."""

    def __init__(self, base: int):
        self.base, self.known = base, np.ones(1, dtype=np.uint64)

    def first(self, count: int) -> np.ndarray:
        while len(self.known) < count:
            factor = np.uint64(pow(self.base, len(self.known), PRIME))
            self.known = np.concatenate([self.known, self.known * factor % np.uint64(PRIME)])
        return self.known[:count]


POWERS = [(Powers(base), Powers(pow(base, -1, PRIME))) for base in BASES]


class PrefixHashes:
    """Span hashes of one text."""

    def __init__(self, text: str | None):
        codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
        self.size = len(codes)
        self.sums, self.shifts = [], []
        for rising, falling in POWERS:
            terms = codes * rising.first(self.size) % np.uint64(PRIME)
            self.sums.append(np.concatenate([[np.uint64(0)], np.cumsum(terms) % np.uint64(PRIME)]))
            self.shifts.append(falling.first(self.size + 1))

    def spans(self, starts, length: int):
        """Hashes of the spans of ``length`` at ``starts`` (one number or a slice)."""
        ends = slice(starts.start + length, starts.stop + length) if isinstance(starts, slice) else starts + length
        parts = [
            (s[ends] + np.uint64(PRIME) - s[starts]) % np.uint64(PRIME) * shift[starts] % np.uint64(PRIME)
            for s, shift in zip(self.sums, self.shifts)
        ]
        return parts[0] << np.uint64(31) | parts[1]

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters agree from the two places on."""
        low, high = 0, min(self.size - start, other.size - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.spans(start, middle) == other.spans(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


    def fingerprint(self) -> str:
        if not self.size:
            return ""
        length = min(SPAN, self.size)
        # Spread the values evenly before the smallest are taken.
        spans = self.spans(slice(0, self.size - length + 1), length) * np.uint64(0x9E3779B97F4A7C15)
        return "".join(f"{h:0{DIGITS}x}" for h in smallest_distinct(spans, KEPT).tolist())


def smallest_distinct(values: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` smallest values, each once, without sorting all of them."""
    taken = 4 * count
    while taken < len(values):
        found = np.unique(np.partition(values, taken)[:taken])
        if len(found) >= count:
            return found[:count]
        taken *= 4
    return np.unique(values)[:count]


def fingerprint(text: str | None) -> str:
    return PrefixHashes(text).fingerprint()


def likeness(a: str, b: str) -> float:
    """Estimated share of common spans, from 0 to 1."""
    if not a or not b:
        return float(a == b)
    one, two = ({x[i:i + DIGITS] for i in range(0, len(x), DIGITS)} for x in (a, b))
    smallest = sorted(one | two)[:KEPT]
    return sum(h in one and h in two for h in smallest) / len(smallest)


def fingerprint_of(text: Column) -> Column:
    """The fingerprint of a text column."""
    @F.pandas_udf("string")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in texts], dtype=object)

    return prints(text)


def likeness_of(a: Column, b: Column) -> Column:
    """The likeness of two fingerprint columns."""
    @F.pandas_udf("double")
    def alike(one: pd.Series, two: pd.Series) -> pd.Series:
        return pd.Series([likeness(x or "", y or "") for x, y in zip(one, two)], dtype="float64")

    return alike(a, b)


def compare_in_order(docs: DataFrame, compare: Callable[..., tuple], schema: str) -> DataFrame:
    """``compare(doc_id, text, next_text)`` for every row, by falling id; the first row follows the last.

    ``doc_id`` is passed as text, and a NULL text as an empty one.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The text's hash orders rows that share an id, the same way each time the rows are read.
    rows = docs.select(
        F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.shiftright(F.xxhash64(F.coalesce("text", F.lit(""))), 1).alias("row"), F.coalesce("text", F.lit("")).alias("text"),
    )
    order = ["no_id", F.desc("id"), F.desc("row")]
    ranges = rows.select("no_id", "id", "row").repartitionByRange(parts, *order).groupBy(F.spark_partition_id()).agg(
        F.min(F.struct("no_id", (-F.col("id")).alias("id"), (-F.col("row")).alias("row"))).alias("first")
    )
    # One row per range, all of them sorted the way the rows will be.
    firsts = sorted(tuple(r["first"]) for r in ranges.collect())

    @F.pandas_udf("array<int>")
    def ranges_of(no_id: pd.Series, ids: pd.Series, numbers: pd.Series) -> pd.Series:
        out = []
        for key in zip(no_id, -ids, -numbers):
            at = bisect_right(firsts, key) - 1
            out.append([at, (at - 1) % len(firsts)] if firsts[at] == key else [at])
        return pd.Series(out)

    placed = rows.select("*", F.posexplode(ranges_of("no_id", "id", "row")).alias("borrowed", "part"))
    placed = placed.repartitionByRange(parts, "part").sortWithinPartitions("part", "borrowed", *order)

    held: list[tuple] = []

    def pair(part, borrowed, no_id, doc_id, text):
        if held and held[0][0] == part:
            yield compare(*held[0][1:], text)
        held[:] = [] if borrowed else [(part, None if no_id else str(doc_id), text)]

    return map_rows(placed.select("part", "borrowed", "no_id", "id", "text"), pair, schema)
