"""The pipeline's stages on small documents, and its stages in order on the smallest tables."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(rng, n):
    return " ".join("".join(rng.choices(["ba", "ne", "tor", "li", "sum", "ka"], k=rng.randint(1, 4))) for _ in range(n))


def test_stages_take_effect(spark):
    rng = random.Random(17)
    shared = "This notice stands at the end of many pages."
    rows = [(i, f"{prose(rng, 80)}\n{shared}", "xx", f"s{i % 3}", 1) for i in range(120)]
    rows += [(500, rows[7][1].split("\n")[0], "xx", "s1", 1), (501, "too short", "xx", "s1", 1), (502, None, None, None, None), (503, "", "xx", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before, docs = docs, stage(spark, docs, "").checkpoint()
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        if number < 4:
            assert docs.schema == before.schema, name
        if number == 0:
            assert not ids & {501, 502, 503} and len(ids) >= 119
        if number == 1:
            assert docs.where(f"text like '%{shared}%'").count() == 1
            assert docs.where("n_chars != length(text)").isEmpty()
        if number == 2:
            assert 7 in ids and 500 not in ids
        if number == 3:
            assert docs.count() > len(ids)
    assert docs.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").isEmpty()


def test_run_on_the_smallest_tables(spark, data_dir):
    packed = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert packed.count() > 50
