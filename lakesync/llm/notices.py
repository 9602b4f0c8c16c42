"""Licence and rights notices in texts, also with small spelling differences.

Texts become lower-case words joined by single spaces.  Base phrases must stand
there word for word.  Longer notices may differ by up to two edits, those that
only name a licence by one or none, as other short words come close to them.
Cut into one piece more than the edits allowed, a notice must have at least one
piece unchanged, so exact searches for the pieces find all candidates, and a
bounded-error match of the whole notice verifies each and gives its span and
edits.

Edge cases: a NULL or empty text has no words, no notices and a score of zero;
repeated rows are all returned.
"""

from __future__ import annotations

import re

import regex
from pyspark.sql import DataFrame, SparkSession

from lakesync.llm.rows import map_rows
from lakesync.sources.tables import read_table

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# The label of each notice and the edits allowed.
NOTICES = {
    "general public license": ("gpl", 2),
    "gnu gpl": ("gpl", 0),
    "all rights reserved": ("reserved", 2),
    "creative commons attribution": ("cc-by", 2),
    "licensed under the apache license": ("apache", 2),
    "apache license": ("apache", 1),
    "permission is hereby granted free of charge": ("mit", 2),
    "under the mit license": ("mit", 1),
    "mit license": ("mit", 0),
    "mit licence": ("mit", 0),
    "redistribution and use in source and binary forms": ("bsd", 2),
    "under the bsd license": ("bsd", 1),
    "bsd license": ("bsd", 0),
    "bsd licence": ("bsd", 0),
    "mozilla public license": ("mpl", 2),
    "released into the public domain": ("public-domain", 2),
}
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def pieces(notice: str, edits: int) -> list[tuple[int, str]]:
    """The notice cut into one piece more than the edits allowed, with offsets."""
    cuts = [round(i * len(notice) / (edits + 1)) for i in range(edits + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


SEEDS = [(notice, offset, piece) for notice, (_, edits) in NOTICES.items() for offset, piece in pieces(notice, edits)]
MATCHERS = {
    notice: regex.compile(rf"(?b)(?<![^ ])(?:{regex.escape(notice, literal_spaces=True)}){{e<={edits}}}(?![^ ])")
    for notice, (_, edits) in NOTICES.items()
}


def places(text: str, part: str):
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def plain_words(text: str | None) -> tuple[str, int]:
    """The words joined by spaces, with one at each end, and their number."""
    words = WORD.findall((text or "").encode("utf-8", "replace").lower())
    return " " + b" ".join(words).decode("utf-8", "replace") + " ", len(words)


def exact_places(text: str) -> list[tuple[int, str]]:
    """``(first word, label)`` of every base phrase."""
    found = []
    for phrase, label in PHRASES.items():
        word = since = 0
        for at in places(text, f" {phrase} "):
            word += text.count(" ", since, at)
            since = at
            found.append((word, label))
    return found


def close_notices(text: str) -> list[tuple[int, int, str, int]]:
    """``(start, end, label, edits)`` of every notice within its allowed edits."""
    spans = {}
    for notice, offset, piece in SEEDS:
        label, edits = NOTICES[notice]
        done = -1
        for at in places(text, piece):
            low = max(at - offset - edits, 0)
            if at < done:
                continue
            match = MATCHERS[notice].search(text, low, min(at - offset + len(notice) + edits + 1, len(text)))
            if match:
                spans[match.start(), match.end(), label] = sum(match.fuzzy_counts)
                done = match.end()
    return [(*span, edits) for span, edits in sorted(spans.items())]


def scan(doc_id, text):
    joined, n_words = plain_words(text)
    exact, close = exact_places(joined), close_notices(joined)
    firsts = [word for word, _ in exact]
    base = {label for _, label in exact}
    labels = base | {label for _, _, label, _ in close}
    score = max([1.0] * bool(exact) + [1 - edits / (end - start) for start, end, _, edits in close], default=0.0)
    yield (
        doc_id, n_words, len(exact), min(firsts, default=None), max(firsts, default=None),
        ",".join(sorted(base)), ",".join(sorted(labels)), score,
        [{"start": s, "end": e, "label": n, "edits": k} for s, e, n, k in close],
    )


def scan_documents(docs: DataFrame) -> DataFrame:
    """Counts, labels, score and the spans of close notices for every row."""
    return map_rows(
        docs.select("doc_id", "text"), scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double, spans array<struct<start:int,end:int,label:string,edits:int>>",
    )


def document_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Notices in the ``documents`` table."""
    return scan_documents(read_table(spark, folder, "documents"))
