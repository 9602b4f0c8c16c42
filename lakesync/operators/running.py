"""Sums over date windows, many windows per fact, without pairing facts with windows.

A window's sum is the difference between two running totals, each looked up at
one date.  Looked-up dates are merged among the daily totals of the same key,
so a key costs as many rows as it has days and lookup dates, however many
windows ask for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def totals_before(daily: DataFrame, lookups: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """``keys, at, values``: for each distinct lookup, the sums of the key's rows dated before ``at``.

    ``daily`` has ``keys, date, values``; ``lookups`` has ``keys, at``.
    """
    asked = lookups.select(*keys, F.col("at").alias("date")).distinct()
    both = daily.select(*keys, "date", *values, F.lit(1).alias("__fact")).unionByName(
        asked.withColumn("__fact", F.lit(0)), allowMissingColumns=True
    )
    # Lookups stand before the facts of their own day.
    upto = Window.partitionBy(*keys).orderBy("date", "__fact").rowsBetween(Window.unboundedPreceding, 0)
    summed = both.withColumns({v: F.coalesce(F.sum(v).over(upto), F.lit(0)) for v in values})
    return summed.where(F.col("__fact") == 0).select(*keys, F.col("date").alias("at"), *values)
