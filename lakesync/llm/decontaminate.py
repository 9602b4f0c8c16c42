"""Benchmark questions in training text, also with other numbers, names or units.

Texts become templates: numbers, names (runs of capitalised words, at the start
of a sentence unless the first is a common word) and units of measure turn into
typed placeholders, all else into lower-case words.  Windows of eight template
words are hashed and joined with those of the benchmark.

Hits of one question at one distance between document and question form a
piece.  Words added or left out split a copy into several pieces, so those that
lie within about a question's length are added up, longest first, as long as
their slots agree: each value of the question always maps to one value of the
document, and no two values to the same one.  A document holds a question when the pieces of one place cover most
of its windows.

Everything runs in DataFrame functions.  Only windows with five or more plain
words count, so that lists of numbers or names do not match each other.
Questions without such a window are found by their whole exact word sequence,
standing as sentences of its own.

Edge cases: a NULL text or one without words matches nothing; a question without
such a window is found only where its words begin and end with a sentence or a
line; rows with a NULL or repeated id are
searched like all others, and the result has one row per pair of ids; without
documents or questions the result is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesync.llm.page_text import STOP_WORDS
from lakesync.session import work_dir
from lakesync.sources.tables import read_table

WINDOW = 8
PLAIN_WORDS = 5
COVERAGE = 0.5
UNITS = (
    "mm cm m km mg g kg ml l inch inches foot feet yard yards mile miles ounce ounces pound pounds metre metres "
    "meter meters litre litres liter liters gram grams second seconds minute minutes hour hours day days week weeks "
    "month months year years dollar dollars euro euros cent cents percent degrees"
).split()

# Words that often begin a sentence and are then no names.
OPENING_WORDS = STOP_WORDS | set(
    "about after all also although another any because before both but calculate can compute consider could determine did "
    "do does during each either every explain few find first given had has have he her here his how however i if its let "
    "many may might more most my no not now one only other our out over she should show since so solve some suppose than "
    "their them then there these they those though three two under until up us we were what when where whether which while "
    "who whom whose why will would write yes you your "
    "aber als alle bei bis da dann dass du er es hat ihr ihre kann sein seine sind sie so um unter war warum was welche "
    "wenn wer wie wir wo "
    "cada comment combien comme cette ces elles ils je leur mais nous où ou pourquoi quand quel quelle quels quelles qui "
    "sa ses si son sont tous tout très vous "
    "cómo cuando cuándo cuántas cuánto cuántos cuál dónde ella ellas ellos entre esta este hay más mi muy pero porque qué "
    "quién sobre son sus también todo todos".split()
)
OPENING = "|".join(sorted(w.capitalize() for w in OPENING_WORDS))
NAME = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*"
# A run of names; the first stands inside a sentence or is no common word.
NAMES = (
    r"(?=\p{Lu}\p{Ll})(?<![\p{L}\p{M}])"
    rf"(?:(?<=[\p{{Ll}}\p{{N}}],?\s)|(?!(?:{OPENING})(?![\p{{L}}\p{{M}}]))){NAME}(?:\s+{NAME})*+"
)
NUMBER = r"\p{N}+(?:[.,]\p{N}+)*+"


def marked_text(text: Column) -> Column:
    """The text with ``=`` around each run of names and ``+`` before each unit that follows a number."""
    text = F.regexp_replace(F.translate(text, "=+#", "   "), NAMES, "=$0=")
    return F.regexp_replace(text, rf"(?<=\p{{N}} ?)(?=(?:{'|'.join(UNITS)})(?!\p{{L}}))", "+")


def slot_words(text: Column) -> Column:
    """The words, runs of names and numbers of a text, one for each template word."""
    return F.regexp_extract_all(marked_text(text), F.lit(rf"=[^=]+=|\+?[\p{{L}}\p{{M}}]+|{NUMBER}"), F.lit(0))


def template_words(text: Column) -> Column:
    """The same words with placeholders ``#p``, ``#u`` and ``#n`` for names, units and numbers."""
    text = F.regexp_replace(F.translate(text, "=+#", "   "), NAMES, " #p ")
    text = F.regexp_replace(text, rf"(\p{{N}} ?)(?:{'|'.join(UNITS)})(?!\p{{L}})", "$1 #u ")
    text = F.regexp_replace(text, NUMBER, " #n ")
    return F.regexp_extract_all(F.lower(text), F.lit(r"#?[\p{L}\p{M}]+"), F.lit(0))


def exact_words(text: Column) -> Column:
    """The lower-case words and the numbers of a text."""
    return F.regexp_extract_all(F.lower(text), F.lit(rf"[\p{{L}}\p{{M}}]+|{NUMBER}"), F.lit(0))


def sentence_words(text: Column) -> Column:
    """The same words, those that begin a sentence or line marked ``^`` in front and those that end one ``=`` behind."""
    other, end = r"[^\p{L}\p{M}\p{N}]", r"[!?:;\n]|\.(?!\p{N})"
    text = F.regexp_replace(F.translate(F.lower(text), "^=", "  "), rf"(?:\A|{end}){other}*(?:\p{{N}}+[.)]\s+)?(?=[\p{{L}}\p{{N}}])", "$0^")
    text = F.regexp_replace(text, rf"(?<=[\p{{L}}\p{{M}}\p{{N}}])(?=[^\p{{L}}\p{{M}}\p{{N}}^.!?:;\n]*(?:{end}|\z))", "=")
    return F.regexp_extract_all(text, F.lit(rf"\^?(?:[\p{{L}}\p{{M}}]+|{NUMBER})=?"), F.lit(0))


def row_key(id_column: str) -> Column:
    """A key of the row's own, also where ids are NULL or repeated."""
    return F.xxhash64(id_column, "text")


def windows(table: DataFrame, key: str) -> DataFrame:
    """``key, at, hash`` of every template window."""
    words = table.select(key, F.transform(template_words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    hashes = F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))),
    )
    return words.where(F.size("words") >= WINDOW).select(key, F.posexplode(hashes).alias("at", "hash"))


def question_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of each question with enough plain words, and how many it has."""
    words = benchmark.select("item_key", template_words(F.col("text")).alias("words"))
    rows = windows(benchmark, "item_key").join(words, "item_key").withColumn("window", F.slice("words", F.col("at") + 1, WINDOW))
    plain = F.size(F.filter("window", lambda w: ~w.startswith("#"))) >= PLAIN_WORDS
    rows = rows.where(plain).groupBy("item_key", "hash").agg(F.min("at").alias("item_at"))
    totals = rows.groupBy("item_key").agg(F.count("hash").alias("item_windows"))
    return rows.join(totals, "item_key")


def question_places(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """``doc_key, item_key, item_windows, pieces`` for each place that may hold a question."""
    hits = windows(docs, "doc_key").join(asked, "hash")
    pieces = hits.groupBy("doc_key", "item_key", "item_windows", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("starts")
    )
    # Stretches overlap by half, so pieces up to half a stretch apart share one.
    stretch = F.floor(F.col("shift") / (F.col("item_windows") + WINDOW))
    places = pieces.withColumn("stretch", F.explode(F.array(stretch - 1, stretch))).groupBy(
        "doc_key", "item_key", "item_windows", "stretch"
    ).agg(F.collect_list(F.struct(F.size("starts").alias("length"), "shift", "starts")).alias("pieces"))
    found = F.size(F.array_distinct(F.flatten("pieces.starts")))
    return places.where(found >= COVERAGE * F.col("item_windows")).drop("stretch")


def agreeing_pieces() -> Column:
    """``starts, slots`` of the pieces of a place whose slots agree, longest piece first."""

    def slots_of(piece: Column) -> Column:
        held_at = F.array_distinct(F.flatten(F.transform(piece["starts"], lambda i: F.sequence(i, i + WINDOW - 1))))
        slots = F.transform(held_at, lambda i: F.struct(
            F.get("kinds", i).alias("kind"), F.get("asked", i).alias("asked"), F.get("held", i + piece["shift"]).alias("held")
        ))
        return F.array_distinct(F.filter(slots, lambda s: s["kind"].startswith("#")))

    def add(so_far: Column, piece: Column) -> Column:
        slots = F.array_union(so_far["slots"], piece["slots"])
        asked, held = (F.array_distinct(F.transform(slots, lambda s: F.struct(s["kind"], s[side]))) for side in ("asked", "held"))
        both = F.struct(F.array_union(so_far["starts"], piece["starts"]).alias("starts"), slots.alias("slots"))
        agree = (F.size(slots) == F.size(asked)) & (F.size(slots) == F.size(held))
        return F.when(agree, both).otherwise(so_far)

    pieces = F.transform(
        F.sort_array("pieces", asc=False), lambda p: F.struct(p["starts"].alias("starts"), slots_of(p).alias("slots"))
    )
    none = F.from_json(
        F.lit('{"starts": [], "slots": []}'), "starts array<int>, slots array<struct<kind: string, asked: string, held: string>>"
    )
    return F.aggregate(pieces, none, add)


def whole_questions(docs: DataFrame, questions: DataFrame) -> DataFrame:
    """``doc_key, item_key, coverage, slots`` where all words of a question stand in a document as they are."""
    kinds = F.filter(F.arrays_zip(template_words(F.col("text")).alias("kind"), slot_words(F.col("text")).alias("asked")),
                     lambda t: t["kind"].startswith("#"))
    asked = questions.select(
        "item_key", F.size(F.array_distinct(kinds)).alias("slots"), exact_words(F.col("text")).alias("words")
    ).where(F.size("words") > 0).select("item_key", "slots", F.size("words").alias("length"), F.xxhash64("words").alias("hash"))
    lengths = [r.length for r in asked.select("length").distinct().collect()]
    words = docs.where(F.lit(bool(lengths))).select("doc_key", sentence_words(F.col("text")).alias("marked"))
    words = words.withColumn("words", F.transform("marked", lambda w: F.translate(w, "^=", "")))
    starts = F.filter(F.sequence(F.lit(1), F.size("marked")), lambda i: F.get("marked", i - 1).startswith("^"))
    hashes = F.flatten(F.transform(F.lit(lengths).cast("array<int>"), lambda n: F.transform(
        F.filter(starts, lambda i: F.coalesce(F.get("marked", i + n - 2).endswith("="), F.lit(False))),
        lambda i: F.xxhash64(F.slice("words", i, n)),
    )))
    found = words.where(F.size("marked") > 0).select("doc_key", F.explode(hashes).alias("hash")).join(asked, "hash")
    return found.select("doc_key", "item_key", F.lit(1.0).alias("coverage"), "slots")


def leaks_by_row(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_key, item_key, coverage, slots`` for tables with these keys and a ``text``."""
    spark = docs.sparkSession
    asked = question_windows(benchmark)
    # Stored, as both the texts to look at again and the result need them.
    path = work_dir(spark, "question-places")
    question_places(docs, asked).write.parquet(path)
    places = spark.read.parquet(path)

    questions = benchmark.select(
        "item_key", slot_words(F.col("text")).alias("asked"), template_words(F.col("text")).alias("kinds")
    )
    held = docs.join(places.select("doc_key").distinct(), "doc_key", "left_semi").select(
        "doc_key", slot_words(F.col("text")).alias("held")
    )
    close = (
        places.join(questions, "item_key").join(held, "doc_key").withColumn("kept", agreeing_pieces())
        .select(
            "doc_key", "item_key", (F.size("kept.starts") / F.col("item_windows")).alias("coverage"),
            F.size("kept.slots").alias("slots"),
        ).where(F.col("coverage") >= COVERAGE)
    )
    short = benchmark.join(asked.select("item_key").distinct(), "item_key", "left_anti")
    return close.union(whole_questions(docs, short))


def keyed_questions(benchmark: DataFrame) -> DataFrame:
    """The distinct questions with their keys."""
    return benchmark.select("item_id", "text", row_key("item_id").alias("item_key")).dropDuplicates(["item_key"])


def leaked_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, coverage, slots`` for each question a document holds.

    ``slots`` counts the question's distinct slot values found in it.
    """
    benchmark = keyed_questions(benchmark)
    docs = docs.select("doc_id", "text", row_key("doc_id").alias("doc_key"))
    leaks = leaks_by_row(docs, benchmark).groupBy("doc_key", "item_key").agg(
        F.max("coverage").alias("coverage"), F.max("slots").alias("slots")
    )
    return (
        leaks.join(benchmark.select("item_key", "item_id"), "item_key").join(docs.select("doc_key", "doc_id"), "doc_key")
        .groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"), F.max("slots").alias("slots"))
    )


def without_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no question."""
    # Held in one column, so that no name of the documents' own can clash.
    whole = docs.select(row_key("doc_id").alias("doc_key"), F.struct("*").alias("document"))
    leaks = leaks_by_row(docs.select(row_key("doc_id").alias("doc_key"), "text"), keyed_questions(benchmark))
    return whole.join(leaks.select("doc_key").distinct(), "doc_key", "left_anti").select("document.*")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions found in the ``documents`` table."""
    return leaked_questions(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
