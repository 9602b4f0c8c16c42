"""Running a plain Python function over the rows of a table, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RELEASE_BYTES = 4_000_000
ROW_BYTES = 200


def map_rows(df: DataFrame, function: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Call ``function(*row)`` for every row; each tuple it yields becomes an output row.

    Output leaves the worker every few MB, so neither long values nor many
    rows from one text add up in memory.
    """
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch[c] for c in batch.columns)):
                for out in function(*row):
                    held.append(out)
                    size += ROW_BYTES + sum(len(v) for v in out if isinstance(v, (str, bytes)))
                    if size >= RELEASE_BYTES:
                        yield pd.DataFrame(held, columns=names, dtype=object)
                        held, size = [], 0
        if held:
            yield pd.DataFrame(held, columns=names, dtype=object)

    return df.mapInPandas(run, schema)


def ascii_words(text: str | None) -> list[bytes]:
    """White-space separated words with A-Z in lower case (NULL: none)."""
    return (text or "").encode("utf-8", "replace").lower().split()


def lower_ascii(text: Column) -> Column:
    """A column with A-Z in lower case and all else as it is."""
    # Plain lower-casing is faster, but also changes other letters.
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
