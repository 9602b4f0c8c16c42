"""A manifest that proves each document of a dataset from one root digest.

Documents are the leaves of a tree.  Those of one language, in order of their
ids, form a tree of runs of eight; the roots of the languages form another
tree above.  A proof holds the digests beside the path from a leaf to the
root, so anyone with the root can check a single document.

A leaf's rank within its language gives its place: each octal digit is one
level.  Leaves are brought together in blocks of 4,096 and the digits grouped
away one after the other, each run becoming a struct that holds its children.
One nested transform then writes the proofs of a whole block, without joining
levels.  The blocks' own digests are the leaves of the next tier, so no row
grows with the dataset; a join by block adds the part of the path above.

Edge cases: NULL fields count as ``-``; documents without a language form one
of their own, which comes first, as do NULL ids; rows repeating an id are
leaves of their own, ordered by digest; a tree of one leaf is that leaf.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakesync.session import work_dir

LEVELS = 4
BLOCK = 8**LEVELS


def digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row's fields, each with its length in bytes."""
    texts = [f.cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def stored(df: DataFrame) -> DataFrame:
    path = work_dir(df.sparkSession, "manifest")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with their ``rank`` in their ``tree`` and its ``size``, without bringing a tree into one task."""
    order = ("tree", *order)
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33)
    ranges = rows.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("at").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    ranges = ranges.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    placed = rows.withColumn("part", part).join(ranges, ["tree", "part"])
    return placed.withColumn("rank", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def nested_blocks(nodes: DataFrame) -> DataFrame:
    """``tree, size, block, digest, run`` from ``tree, size, rank, digest, item``: one row per block of nodes."""
    digits = {f"d{k}": F.shiftright("rank", 3 * k).bitwiseAND(7) for k in range(LEVELS)}
    rows = nodes.select(
        "tree", "size", F.shiftright("rank", 3 * LEVELS).alias("block"), *(d.alias(n) for n, d in digits.items()),
        F.struct("digest", "item").alias("node"),
    ).repartition("tree", "block")
    keys = ["tree", "size", "block", *digits]
    for k in range(LEVELS):
        keys.remove(f"d{k}")
        rows = rows.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(F.col(f"d{k}").alias("digit"), "node"))).alias("run"))
        joined = F.array_join("run.node.digest", "")
        # A level above the root of a small tree adds nothing.
        own = F.when(F.col("size") > 8**k, digest(joined)).otherwise(joined)
        rows = rows.select(*keys, F.struct(own.alias("digest"), F.col("run").alias("item")).alias("node"))
    return rows.select("tree", "size", "block", "node.digest", F.col("node.item").alias("run"))


def blocks_of_tree(nodes: DataFrame) -> list[DataFrame]:
    """The tiers of blocks above the nodes; the last has one block per tree."""
    tiers = []
    while True:
        blocks = stored(nested_blocks(nodes))
        tiers.append(blocks)
        if (blocks.agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return tiers
        nodes = blocks.select(
            "tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("rank"), "digest", F.col("block").alias("item")
        )


def paths_in_block(run: Column, level: int = LEVELS - 1, above: tuple[Column, ...] = ()) -> Column:
    """An array of ``item, digest, path`` for all nodes below a run; a path's steps hold the digests on both sides."""
    def below(child: Column, i: Column) -> Column:
        digests = F.transform(run, lambda c: c["node"]["digest"])
        step = F.when(F.col("size") > 8**level, F.struct(
            F.array_join(F.slice(digests, 1, i), "").alias("left"), F.array_join(F.slice(digests, i + 2, 8), "").alias("right")
        ))
        node = child["node"]
        if level:
            return paths_in_block(node["item"], level - 1, (step, *above))
        path = F.array_compact(F.array(step, *above))
        return F.array(F.struct(node["item"].alias("item"), node["digest"].alias("digest"), path.alias("path")))

    return F.flatten(F.transform(run, below))


def paths(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, item, digest, path`` for every node of the lowest tier, and the columns of ``above``.

    ``above`` has one row per tree with the ``path`` from its root on.
    """
    above = above.withColumn("block", F.lit(0).cast("long"))
    carried = [c for c in above.columns if c not in ("tree", "block", "path")]
    for blocks in reversed(tiers):
        rows = blocks.select("tree", "size", "block", "run").join(above, ["tree", "block"])
        rows = rows.select("tree", *carried, F.col("path").alias("upper"), F.explode(paths_in_block(F.col("run"))).alias("node"))
        above = rows.select(
            "tree", *carried, F.col("node.item").alias("block"), F.col("node.digest").alias("digest"),
            F.concat("node.path", "upper").alias("path"),
        )
    return above.withColumnRenamed("block", "item")


def proofs(leaves: DataFrame) -> DataFrame:
    """Proof and check of every row of ``doc_id, lang, leaf, claimed``.

    ``claimed`` is the digest of the document as it is now, which ``verified``
    compares with the manifest.  Returns ``doc_id, leaf, subroot, root, path,
    folded_root, verified``; ``path`` lists the digests left and right of the
    way from leaf to root.
    """
    # Marked, so that a missing language differs from an empty one and comes first.
    rows = leaves.select(F.coalesce(F.concat(F.lit("+"), "lang"), F.lit("")).alias("tree"), "doc_id", "leaf", "claimed")
    rows = ranked(rows, "doc_id", "leaf").select(
        "tree", "size", "rank", F.col("leaf").alias("digest"), F.struct("doc_id", "claimed").alias("item")
    )
    tiers = blocks_of_tree(rows)
    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("item"), "digest")
    top = blocks_of_tree(ranked(subroots, "item"))
    none = F.array().cast("array<struct<left: string, right: string>>")
    root = top[-1].select("tree", F.col("digest").alias("root"), none.alias("path"))
    languages = paths(top, root).select(F.col("item").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    whole = paths(tiers, languages)
    folded = F.aggregate("path", F.col("item.claimed"), lambda so_far, step: digest(step["left"], so_far, step["right"]))
    return whole.select("item.doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", folded.alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )


def check_documents(docs: DataFrame, now: Column) -> DataFrame:
    """Proofs of documents, checked against their texts as they are ``now``."""
    def leaf(text: Column) -> Column:
        return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    return proofs(docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), leaf(now).alias("claimed")))


def proof_digest(path: Column) -> Column:
    """One digest of all digests of a path, from the leaf up."""
    return digest(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""))
