"""Near-duplicate texts by SimHash fingerprints and pigeonring filtering.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in at
most ``distance`` bits are linked, and links join texts into components.

Copies collapse first: all later steps work on distinct fingerprints.  The
fingerprint is cut into segments laid out on a ring.  If two fingerprints
differ in at most t bits over m segments, some segment starts a chain whose
first l segments together differ in at most l*t/m bits, for every l.  The
leading segments with a budget below one bit must be equal, so they are the
join key; the longer chains prune candidates before the full bit count.

A key shared by very many fingerprints is not paired up.  Its members are
linked through the fingerprints one bit away from them instead: two values
differ in at most two bits exactly when they have such a neighbour (or
themselves) in common, which costs 65 rows per member and loses no link.

Edge cases: a NULL or blank text has fingerprint zero and links like any
other; texts shorter than a shingle hash as one; repeated rows are all
returned; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.rows import ascii_words
from lakesync.operators.components import star_components
from lakesync.session import work_dir
from lakesync.sources.tables import read_table

BITS = 64
SEED = 42
DISTANCE = 2
CHUNK = 100_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer."""
    words = ascii_words(text)
    if not words:
        return 0
    total = max(len(words) - shingle + 1, 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, CHUNK):
        part = words[start:min(start + CHUNK, total) + shingle - 1]
        grams = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text column."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return prints(text)


def segment_mask(start: int, length: int, segments: int) -> int:
    """Signed mask of ``length`` ring segments from ``start`` on."""
    edges = [round(i * BITS / segments) for i in range(segments + 1)]
    mask = 0
    for i in range(start, start + length):
        low, high = edges[i % segments], edges[i % segments + 1]
        mask |= ((1 << (high - low)) - 1) << low
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_pairs(prints: DataFrame, segments: int = 5, crowded: int = 64) -> DataFrame:
    """Links (a, b) joining distinct fingerprints ``fp`` at up to two bits.

    Keys shared by more than ``crowded`` fingerprints are linked through
    common neighbours.
    """
    exact = (segments - 1) // DISTANCE
    keyed = prints.select(
        "fp",
        F.explode(F.array(*(
            F.struct(F.lit(s).alias("start"), F.col("fp").bitwiseAND(F.lit(segment_mask(s, exact, segments))).alias("key"))
            for s in range(segments)
        ))).alias("k"),
    ).select("fp", "k.start", "k.key")
    sizes = keyed.groupBy("start", "key").count().where("count > 1")
    shared = keyed.join(sizes, ["start", "key"])

    quiet = shared.where(F.col("count") <= crowded)
    a, b = quiet.select("start", "key", F.col("fp").alias("a")), quiet.select("start", "key", F.col("fp").alias("b"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    chain = F.lit(False)
    for s in range(segments):
        within = F.col("start") == s
        for length in range(exact + 1, segments + 1):
            bits = F.bit_count(differ.bitwiseAND(F.lit(segment_mask(s, length, segments))))
            within = within & (bits * segments <= length * DISTANCE)
        chain = chain | within
    pairs = a.join(b, ["start", "key"]).where("a < b").where(chain).where(F.bit_count(differ) <= DISTANCE)

    flips = [0] + [1 << i for i in range(BITS - 1)] + [-(1 << (BITS - 1))]
    members = shared.where(F.col("count") > crowded).select("fp").distinct()
    around = members.select("fp", F.explode(F.array(*(F.lit(f).cast("long") for f in flips))).alias("flip"))
    around = around.select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("near"))
    hubs = around.groupBy("near").agg(F.min("fp").alias("a"), F.max("fp").alias("top")).where("a < top")
    through = around.join(hubs, "near").where("fp > a").select("a", F.col("fp").alias("b"))
    return pairs.select("a", "b").unionByName(through).distinct()


def row_key() -> Column:
    """Tells rows apart, but for exact repeats."""
    return F.xxhash64("doc_id", "text")


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``, ``group`` and ``row`` of every row.

    The component's id is the smallest ``doc_id`` that links reach; ``group``
    tells components apart and ``row`` their rows, also where ids are missing
    or repeated.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "fingerprints")
    docs.select("doc_id", row_key().alias("row"), fingerprint_of(F.col("text"), shingle).alias("fp")).write.parquet(path)
    marked = spark.read.parquet(path)
    prints = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    groups = star_components(near_pairs(prints.select("fp")))
    placed = prints.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = placed.join(smallest, "component").select("fp", "component_id", F.col("component").alias("group"))
    return marked.join(labels, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", "group", "row"
    )


def one_per_component(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The documents with only the smallest ``doc_id`` of each component left, all columns kept."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = near_duplicates(docs, shingle).groupBy("group").agg(F.min(order).alias("kept")).select("kept.row")
    # Held in one column, so that no name of the documents' own can clash.
    whole = docs.select(row_key().alias("row"), F.struct("*").alias("document"))
    return whole.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("document.*")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components over the ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("row")
