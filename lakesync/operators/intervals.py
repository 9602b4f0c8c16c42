"""Dated facts against validity intervals (enrolment spans).

A span covers a date when ``start <= date`` and ``end >= date`` or ``end`` is
NULL (still open); both bounds are inclusive and a NULL date, key or start
never matches.

The 0/1 coverage flag joins facts to each key's *coalesced periods* (maximal
runs of covered days, which never overlap), so a fact matches at most one
period and the join never multiplies facts.  Choosing *which* span covers a
fact needs the spans themselves; that uses a *span index*, one row per key
holding its spans as an array, tested with higher-order functions.

At scale: both sides are as large as the number of keys and spans, not facts.
Catalyst broadcasts them only while their estimated size is under
``spark.sql.autoBroadcastJoinThreshold``; beyond that the join shuffles on the
key and adaptive execution splits the partition of a hot key (one placeholder
student may hold a large share of all facts) across several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INDEX_KEY = "__span_key"
INDEX_SPANS = "__spans"


def covers(point: Column, start: Column, end: Column) -> Column:
    """Inclusive range test with an open (NULL) end; NULL point or start fails."""
    return (start <= point) & (end.isNull() | (end >= point))


def span_index(
    spans: DataFrame,
    key: str,
    start: str = "start_date",
    end: str = "end_date",
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per key with its usable spans as ``array<struct<start,end,...>>``.

    Spans that can never cover a date (NULL start, end before start) are left
    out.  ``carry`` names extra span columns kept in each struct.
    """
    usable = spans.where(
        F.col(key).isNotNull()
        & F.col(start).isNotNull()
        & (F.col(end).isNull() | (F.col(end) >= F.col(start)))
    )
    fields = [F.col(start).alias("start"), F.col(end).alias("end")]
    fields += [F.col(c).alias(c) for c in carry]
    return usable.groupBy(F.col(key).alias(INDEX_KEY)).agg(
        F.collect_list(F.struct(*fields)).alias(INDEX_SPANS)
    )


def _attach_index(facts: DataFrame, index: DataFrame, fact_key: str) -> DataFrame:
    return facts.join(index, facts[fact_key] == index[INDEX_KEY], "left").drop(INDEX_KEY)


def _covering(point: Column) -> Column:
    return F.filter(F.col(INDEX_SPANS), lambda s: covers(point, s["start"], s["end"]))


def flag_covered(
    facts: DataFrame,
    spans: DataFrame,
    fact_key: str,
    point: str,
    span_key: str | None = None,
    start: str = "start_date",
    end: str = "end_date",
    out: str = "valid_mark",
) -> DataFrame:
    """Every fact, unchanged and in full, plus a 0/1 ``out`` column.

    ``out`` is 1 when at least one span of the same key covers ``point``.
    The spans are first coalesced into each key's maximal periods
    (``coalesce_spans``), which cover exactly the same days and never
    overlap, so a fact matches at most one period: a left join on the key
    with the range test keeps every fact once, repeats included, and needs
    no per-key lists.
    """
    key = span_key or fact_key
    periods = coalesce_spans(spans.where(F.col(key).isNotNull()), key, start, end).select(
        F.col(key).alias("__p_key"), F.col(start).alias("__p_start"), F.col(end).alias("__p_end")
    )
    on = (facts[fact_key] == F.col("__p_key")) & covers(F.col(point), F.col("__p_start"), F.col("__p_end"))
    joined = facts.join(periods, on, "left")
    return joined.withColumn(out, F.when(F.col("__p_key").isNotNull(), 1).otherwise(0)).drop(
        "__p_key", "__p_start", "__p_end"
    )


def covered_facts(
    facts: DataFrame,
    spans: DataFrame,
    fact_key: str,
    point: str,
    span_key: str | None = None,
    start: str = "start_date",
    end: str = "end_date",
) -> DataFrame:
    """Facts covered by at least one span of their key, each kept once."""
    flagged = flag_covered(facts, spans, fact_key, point, span_key, start, end, "__covered")
    return flagged.where(F.col("__covered") == 1).drop("__covered")


def attach_covering_span(
    facts: DataFrame,
    spans: DataFrame,
    fact_key: str,
    point: str,
    span_id: str,
    span_key: str | None = None,
    start: str = "start_date",
    end: str = "end_date",
    out_id: str = "span_id",
    out_start: str = "span_start",
    extra: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Every fact plus the id and start of the span that covers it.

    When several spans cover, the latest start wins, then the smallest id.
    Both columns are NULL when none covers.  ``extra`` lists further span
    columns to attach, as (span column, output name) pairs.
    """
    index = span_index(spans, span_key or fact_key, start, end, carry=(span_id, *[c for c, _ in extra]))

    def order(a: Column, b: Column) -> Column:
        return (
            F.when(a["start"] > b["start"], -1)
            .when(a["start"] < b["start"], 1)
            .when(a[span_id] < b[span_id], -1)
            .when(a[span_id] > b[span_id], 1)
            .otherwise(0)
        )

    best = F.element_at(F.array_sort(_covering(F.col(point)), order), 1)
    return (
        _attach_index(facts, index, fact_key)
        .withColumn("__best", F.when(F.size(_covering(F.col(point))) > 0, best))
        .withColumn(out_id, F.col("__best")[span_id])
        .withColumn(out_start, F.col("__best")["start"])
        .withColumns({name: F.col("__best")[c] for c, name in extra})
        .drop("__best", INDEX_SPANS)
    )


def coalesce_spans(
    spans: DataFrame,
    key: str,
    start: str = "start_date",
    end: str = "end_date",
) -> DataFrame:
    """Merge each key's overlapping or adjoining spans into maximal periods.

    Returns ``key, start, end, spans`` where ``end`` is NULL for an open
    period and ``spans`` counts the input rows merged into it.  Unusable rows
    (NULL start, end before start) are ignored.  Islands are found with a
    running maximum of the end date over the key's spans in start order; the
    window holds one key's spans, a handful per student.
    """
    usable = spans.where(
        F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) >= F.col(start)))
    ).select(F.col(key), F.col(start).alias("__s"), F.col(end).alias("__e"))
    open_end = F.lit("9999-12-31").cast("date")
    ordered = Window.partitionBy(key).orderBy("__s", "__e_ord")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    upto = ordered.rowsBetween(Window.unboundedPreceding, 0)
    with_islands = (
        usable.withColumn("__e_ord", F.coalesce(F.col("__e"), open_end))
        .withColumn("__reach", F.max("__e_ord").over(before))
        .withColumn(
            "__new",
            (F.col("__reach").isNull() | (F.date_sub(F.col("__s"), 1) > F.col("__reach"))).cast(
                "int"
            ),
        )
        .withColumn("__island", F.sum("__new").over(upto))
    )
    return with_islands.groupBy(key, "__island").agg(
        F.min("__s").alias(start),
        F.when(F.max(F.col("__e").isNull().cast("int")) == 1, F.lit(None).cast("date"))
        .otherwise(F.max("__e"))
        .alias(end),
        F.count(F.lit(1)).alias("spans"),
    ).drop("__island")


def overlapping_pairs(
    spans: DataFrame,
    key: str,
    span_id: str,
    start: str = "start_date",
    end: str = "end_date",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Pairs of usable spans of one key that share at least one day.

    A binned range join: each span is listed once per calendar year it
    touches, and spans meet on (key, year) instead of on the key alone, so
    a key with many spans over many years is spread across join partitions
    and spans far apart in time are never compared.  A pair is emitted only
    in the year its overlap starts, so it appears exactly once.  Open spans
    run to the latest start date in the table (no overlap can begin later).

    Returns ``key, a_<col>, b_<col>`` for ``span_id``, ``start``, ``end`` and
    ``carry``, with ``a_<span_id> < b_<span_id>``.
    """
    usable = spans.where(
        F.col(key).isNotNull()
        & F.col(span_id).isNotNull()
        & F.col(start).isNotNull()
        & (F.col(end).isNull() | (F.col(end) >= F.col(start)))
    )
    horizon = usable.agg(F.max(start)).first()[0]
    if horizon is None:
        horizon_col = F.col(start)
    else:
        horizon_col = F.greatest(F.col(start), F.lit(horizon))
    last = F.coalesce(F.col(end), horizon_col)
    cols = [span_id, start, end, *carry]
    binned = usable.select(
        key, *cols, F.explode(F.sequence(F.year(start), F.year(F.least(last, horizon_col)))).alias("__year")
    )
    a = binned.select(key, "__year", *[F.col(c).alias(f"a_{c}") for c in cols])
    b = binned.select(F.col(key).alias("__bkey"), F.col("__year").alias("__byear"), *[F.col(c).alias(f"b_{c}") for c in cols])
    far = F.lit("9999-12-31").cast("date")
    cond = (
        (F.col(key) == F.col("__bkey"))
        & (F.col("__year") == F.col("__byear"))
        & (F.col(f"a_{span_id}") < F.col(f"b_{span_id}"))
        & (F.col(f"a_{start}") <= F.coalesce(F.col(f"b_{end}"), far))
        & (F.col(f"b_{start}") <= F.coalesce(F.col(f"a_{end}"), far))
        & (F.year(F.greatest(F.col(f"a_{start}"), F.col(f"b_{start}"))) == F.col("__year"))
    )
    return a.join(b, cond, "inner").drop("__year", "__bkey", "__byear")
