"""Landed responses of paged JSON feeds, turned into typed rows.

A landing table holds one row per HTTP response: ``page_id, feed, seed_url,
parent_id, page_no, attempt, http_status, fetched_at, body``.  Pages are
rows, so the plan stays the same size however many pages there are.

Reading a feed takes three steps, all built-in expressions:

1. ``classify_pages`` labels each response throttled / non_json / failed / ok.
2. ``final_pages`` keeps the highest attempt of each page and fails the job
   unless that attempt is single and ok.  The guard sits inside the body
   column that later steps parse, so the optimizer cannot prune it.
3. ``unwrap_items`` parses each body with ``from_json`` in FAILFAST mode (a
   value of the wrong JSON type fails the job instead of becoming NULL) and
   emits one row per element of the item array.  A missing array gives no
   rows; missing fields are NULL and extra fields are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesync.sources.schemas import envelope

PAGE_KEY = ("seed_url", "page_no")
# Declared as text, but delivered as a boolean.
CONVERTED_FIELDS = {"onPremisesSyncEnabled"}


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Each landed response once (rows sharing ``page_id`` are copies)."""
    return pages.dropDuplicates(["page_id"])


def is_json(body: Column) -> Column:
    """Whether a body is exactly one JSON value, of any size, repeated keys allowed."""
    # In an array with a text after it, only a single whole value leaves that text in second place.
    mark = F.sha1(body.cast("binary"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    both = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')), "array<string>", strict)
    return F.coalesce((F.size(both) == 2) & (F.get(both, F.lit(1)) == mark), F.lit(False))


def is_json_object(body: Column) -> Column:
    return is_json(body) & body.rlike(r"^\s*\{")


def status_class(http_status: Column, body: Column) -> Column:
    """'throttled' (429), 'non_json', 'failed' (>= 400) or 'ok', tested in that order."""
    return (
        F.when(http_status == 429, F.lit("throttled"))
        .when(~is_json(body), F.lit("non_json"))
        .when(http_status >= 400, F.lit("failed"))
        .otherwise(F.lit("ok"))
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    """Every response with its class, error code and message, and ``is_last``.

    ``is_last`` marks the highest attempt of its (seed_url, page_no).  The
    window holds one page's attempts only.
    """
    body = F.col("body")
    cls = status_class(F.col("http_status"), body)
    erroneous = cls.isin("throttled", "failed") & is_json_object(body)
    per_page = Window.partitionBy(*PAGE_KEY)
    return pages.select(
        "page_id",
        "feed",
        "seed_url",
        "page_no",
        "attempt",
        "http_status",
        cls.alias("status_class"),
        F.when(
            erroneous, F.coalesce(F.get_json_object(body, "$.error.code"), F.lit("UNKNOWN"))
        ).alias("error_code"),
        F.when(erroneous, F.coalesce(F.get_json_object(body, "$.error.message"), body)).alias(
            "error_message"
        ),
        (F.col("attempt") == F.max("attempt").over(per_page)).alias("is_last"),
    )


def final_pages(
    pages: DataFrame, feed: str | Sequence[str] | None = None, strict: bool = True
) -> DataFrame:
    """The highest attempt of each page of ``feed`` (one name or several).

    With ``strict`` the job fails when that attempt is not single (two
    different responses with the same attempt number) or not ok (status of
    400 or more, or a body that is not JSON).  Without it, pages whose final
    attempt is not ok are left out, which suits a landing still in progress.

    Landed copies are removed first, with map-side partial aggregation, so a
    page landed many times is collapsed inside each task before the shuffle;
    attempts are then ranked in a window holding one page's attempts.
    """
    if isinstance(feed, str):
        pages = pages.where(F.col("feed") == feed)
    elif feed is not None:
        pages = pages.where(F.col("feed").isin(*feed))
    per_page = Window.partitionBy(*PAGE_KEY)
    ranked = (
        distinct_pages(pages)
        .withColumn("__top", F.max("attempt").over(per_page))
        .where(F.col("attempt") == F.col("__top"))
        .withColumn("__n", F.count(F.lit(1)).over(per_page))
    )
    bad = (F.col("__n") > 1) | (F.col("http_status") >= 400) | ~is_json(F.col("body"))
    if strict:
        body = F.when(
            bad,
            F.raise_error(
                F.concat(
                    F.lit("feed page not loaded: "),
                    F.col("seed_url"),
                    F.lit(" page "),
                    F.col("page_no").cast("string"),
                    F.lit(" status "),
                    F.col("http_status").cast("string"),
                )
            ),
        ).otherwise(F.col("body"))
        return ranked.withColumn("body", body).drop("__top", "__n")
    return ranked.where(~bad).drop("__top", "__n")


def untyped_texts(dtype: T.DataType) -> T.DataType:
    """The type with VARIANT for every text, which keeps what kind of value was delivered."""
    if isinstance(dtype, T.StringType):
        return T.VariantType()
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(untyped_texts(dtype.elementType))
    if isinstance(dtype, T.StructType):
        return T.StructType([
            f if f.name in CONVERTED_FIELDS else T.StructField(f.name, untyped_texts(f.dataType)) for f in dtype.fields
        ])
    return dtype


def checked_texts(value: Column, dtype: T.DataType, name: str = "") -> Column:
    """A value parsed as ``untyped_texts(dtype)`` in its declared type; other values in place of a text fail the job."""
    if isinstance(dtype, T.StringType):
        kind = F.schema_of_variant(value)
        wrong = F.raise_error(F.concat(F.lit(f"{name}: text expected, found "), kind))
        return F.when(kind == "STRING", value.cast("string")).when(value.isNotNull() & (kind != "VOID"), wrong)
    if isinstance(dtype, T.ArrayType):
        return F.transform(value, lambda element: checked_texts(element, dtype.elementType, name))
    if isinstance(dtype, T.StructType):
        return F.when(value.isNotNull(), F.struct(*(checked_field(value, f).alias(f.name) for f in dtype.fields)))
    return value


def checked_field(item: Column, field: T.StructField) -> Column:
    return item[field.name] if field.name in CONVERTED_FIELDS else checked_texts(item[field.name], field.dataType, field.name)


def unwrap_items(
    pages: DataFrame,
    item_ddl: str,
    keep: Sequence[str] = (),
    items: str = "value",
    strict: bool = True,
    position: str | None = None,
) -> DataFrame:
    """One typed row per element of each page's item array.

    ``keep`` carries page columns (e.g. ``parent_id``) onto every item.
    ``position`` names a 1-based item number column, when wanted.  With
    ``strict``, a value of another JSON type than declared fails the job.
    """
    page = T.StructType.fromDDL(envelope(item_ddl, items))
    item = page[items].dataType.elementType
    parsed = F.from_json(F.col("body"), untyped_texts(page) if strict else page, {"mode": "FAILFAST"} if strict else {})[items]
    generated = F.posexplode(parsed).alias("__pos", "__item") if position else F.explode(parsed).alias("__item")
    number = [(F.col("__pos") + 1).cast("int").alias(position)] if position else []
    fields = [(checked_field(F.col("__item"), f) if strict else F.col("__item")[f.name]).alias(f.name) for f in item.fields]
    return pages.select(*keep, generated).select(*keep, *number, *fields)


def distinct_items(items: DataFrame, id_col: str | None = "id", scope: Sequence[str] = ()) -> DataFrame:
    """Identical items once; with ``id_col``, one id with differing items fails.

    ``scope`` names columns within which identity is judged (e.g. one
    campaign's results).  Identical items are removed first, with map-side
    partial aggregation, so an item repeated many times is collapsed before
    the shuffle; the per-id check then runs in a window holding one id's
    distinct items.  NULL ids are not checked against each other; they are
    keyed by a hash of the whole item instead, so they spread over tasks
    rather than gathering in one.
    """
    if id_col is None:
        return items.dropDuplicates()
    cols = items.columns
    whole = F.xxhash64(*[F.col(c) for c in cols]).cast("string")
    keyed = items.withColumn("__id_key", F.coalesce(F.col(id_col), F.concat(F.lit("\u0000"), whole)))
    once = keyed.dropDuplicates()
    per_id = Window.partitionBy(*scope, "__id_key")
    clash = F.col(id_col).isNotNull() & (F.col("__versions") > 1)
    # A filter, so that readers which do not use the id are guarded too.
    single = F.when(
        clash, F.raise_error(F.concat(F.lit("conflicting items for id "), F.col(id_col)))
    ).otherwise(F.lit(True))
    return once.withColumn("__versions", F.count(F.lit(1)).over(per_id)).where(single).select(*cols)


def feed_items(
    pages: DataFrame,
    feed: str,
    item_ddl: str,
    id_col: str | None = "id",
    keep: Sequence[str] = (),
    scope: Sequence[str] = (),
    final: DataFrame | None = None,
) -> DataFrame:
    """Page rules, item parsing and item de-duplication for one feed.

    ``final`` passes final pages already selected for several feeds at once
    (see ``final_pages``), so that jobs reading several feeds shuffle the
    landed pages only once.
    """
    chosen = final_pages(pages, feed) if final is None else final.where(F.col("feed") == feed)
    items = unwrap_items(chosen, item_ddl, keep=keep)
    return distinct_items(items, id_col=id_col, scope=scope)
