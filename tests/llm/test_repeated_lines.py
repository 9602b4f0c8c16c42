"""Repeated lines against a plain-Python version."""

import random

from lakesync.llm.repeated_lines import first_lines
from lakesync.sources.tables import read_table

SPACE = " \t\n\v\f\r"
ASCII = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    """``(doc_id, text, lines, dropped)`` of each row, with the smallest id keeping a line."""
    def key(line):
        return line.strip(SPACE).translate(ASCII)

    def place(i):
        return (i is None, i or 0)

    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), place(i)), place(i))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == place(i)]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def result(docs, **options):
    return sorted((tuple(r) for r in first_lines(docs, **options).select("doc_id", "text", "n_lines", "n_dropped").collect()), key=repr)


def test_documents_table(spark, data_root):
    for scale in ("sf0.001", "odd"):
        docs = read_table(spark, f"{data_root}/{scale}", "documents")
        assert result(docs) == expected([(r.doc_id, r.text) for r in docs.collect()])


def test_odd_rows_in_any_number_of_batches(spark):
    pick = random.Random(5)
    lines = ["", "short", "Once upon a time", " once upon a TIME\r", "Été à la plage", "été à la plage", "\t ten chars", "a much longer line " * 9]
    rows = [(i, "\n".join(pick.choices(lines, k=pick.randint(0, 6)))) for i in range(60)]
    rows += [(None, None), (None, "Once upon a time\nmine alone, no id"), (None, "mine alone, no id"), (3, None), (3, rows[3][1]), (7, rows[7][1])]
    rows += [(99, "Once upon a time\n" * 5000 + "last line of all")]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, row int, line int")
    for batches in (1, 2, 5):
        assert result(docs, batches=batches) == expected(rows)


def test_empty_table(spark):
    assert result(spark.createDataFrame([], "doc_id long, text string")) == []
