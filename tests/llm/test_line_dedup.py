"""Shared-line removal against a plain form."""

from __future__ import annotations

import random
from collections import defaultdict

from basketry.llm.line_dedup import drop_repeated_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows: list[tuple[int, str]]) -> dict[int, tuple[int, int, str]]:
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    gone = {k: max(d) for k, d in holders.items() if len(k) >= 20 and len(d) >= 3}
    result = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if gone.get(key(x), doc) == doc]
        result[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return result


def test_equals_the_plain_form(spark):
    rng = random.Random(3)
    pool = [f"A shared line with the number {i} É" for i in range(12)] + ["short", "", " ", "x" * 20, "y" * 19, "é" * 20]
    rows = []
    for doc in range(80):
        lines = [rng.choice(["", "\t", " "]) + rng.choice([str.upper, str])(rng.choice(pool)) for _ in range(rng.randrange(0, 15))]
        rows.append((doc * 3 - 9, "\n".join(lines)))
    rows += [(1000, None), (1001, ""), (1002, "\n\n"), (1003, "\n".join(pool[:3] * 500))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in drop_repeated_lines(docs).collect()}
    assert got == plain(rows)


def test_a_common_line_lies_in_many_ranges(spark):
    line = "a line that every document holds twice"
    rows = [(doc, f"{line}\nown line of document number {doc % 200}\n{line}", "kept", "kept", 1) for doc in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _doc string, row string, range int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = drop_repeated_lines(docs).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in found} == plain([r[:2] for r in rows])
    assert {(r._doc, r.row, r.range) for r in found} == {("kept", "kept", 1)}


def test_odd_rows(spark):
    line = "this line is in all of the documents"
    rows = [(1, line, 7), (1, line, 7), (2, line, None), (None, f"{line}\nown", 1), (None, line, 2), (4, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int")
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(((r.doc_id or 0), r.text, r.n_dropped) for r in got.where("doc_id is null or doc_id < 4").collect()) == [
        (0, "", 1), (0, "own", 1), (1, "", 1), (1, "", 1), (2, line, 0),
    ]
    assert got.where("doc_id = 4").first().text is None
    assert drop_repeated_lines(docs.limit(0)).count() == 0
