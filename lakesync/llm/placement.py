"""Placing documents on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table.  The shards take turns, each claiming its next free slot, until the
table is full, so all hold nearly the same number of slots and most slots
keep their shard when another shard comes or goes.  A document's key hashes to
a slot; the table has a fixed number of rows and is broadcast.

Edge cases: a NULL ``doc_id`` has a slot like any other value; rows with the
same id share a shard; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.sources.tables import read_table

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot (``slots`` is a prime)."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct, at least one and at most one per slot")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    wanted = [int.from_bytes(d[:8], "big") % slots for d in digests]
    steps = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[wanted[shard]] >= 0:
            wanted[shard] = (wanted[shard] + steps[shard]) % slots
        owner[wanted[shard]] = shard
    return owner


def place(docs: DataFrame, shards: Sequence[str] = SHARDS) -> DataFrame:
    """``doc_id, slot, shard`` for every row."""
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards)))), ",")
    names = F.array(*map(F.lit, shards))
    table = docs.sparkSession.range(1).select(F.posexplode(owners).alias("slot", "owner")).select(
        "slot", F.get(names, F.col("owner").cast("int")).alias("shard")
    )
    keyed = docs.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("slot"))
    return keyed.join(F.broadcast(table), "slot").select("doc_id", "slot", "shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every row of the ``documents`` table."""
    return place(read_table(spark, folder, "documents"))
