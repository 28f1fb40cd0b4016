"""Source targets, subset sums and selections against plain forms."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketry.llm.mixing import fit_budget, mix_sources, mixed_documents, source_targets, word_count


def plain_targets(sizes: dict, weights, share, most) -> dict:
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_ -= full
    return target


def test_budgets_are_met_wherever_some_choice_meets_them():
    rng = random.Random(1)
    for _ in range(200):
        lengths = np.array(rng.sample(range(1, 30), 4))
        counts = np.array([rng.randrange(0, 4) for _ in lengths])
        budget = rng.randrange(0, int((lengths * counts).sum()) + 1)
        taken = fit_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and (lengths * taken).sum() <= budget
    many = np.arange(1, 3000)
    taken = fit_budget(many, np.full(2999, 50), 111_222_333)
    assert (many * taken).sum() == 111_222_333
    assert fit_budget(np.array([0, 5]), np.array([3, 2]), 5).tolist()[1] == 1


@pytest.mark.parametrize("weights", [(5, 2, 1), (1, 100)])
def test_targets_equal_repeated_sharing(spark, weights):
    rng = random.Random(2)
    sizes = {f"s{i}": rng.choice([0, 10, 500, 90_000]) for i in range(9)} | {None: 300, "É": 77}
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(rows, weights, 1.5, 2.0).collect()}
    assert got == pytest.approx(plain_targets(sizes, weights, 1.5, 2.0))


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([0, 7, 50, 51, 333])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    first = mix_sources(docs).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, mix_sources(docs.repartition(7)).collect()), key=str)
    assert len(first) == len(rows) and {r.copies for r in first} <= {0, 1, 2}
    for source, own in itertools.groupby(sorted(first, key=lambda r: str(r.source)), key=lambda r: r.source):
        own = list(own)
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 1


def test_documents_are_repeated_as_planned(spark):
    rows = [(1, "a b c", "s", 1), (1, "a b c", "s", 1), (2, None, None, 2), (None, "x y", None, 3), (3, "", "t", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mixed_documents(docs, weights=(1,), share=2.0)
    assert mixed.columns == docs.columns
    assert sorted((r.doc_id or 0, r.size) for r in mixed.where("text != ''").collect()) == [(0, 3)] * 2 + [(1, 1)] * 4
    assert mixed_documents(docs.limit(0)).count() == 0
    assert spark.range(1).select(word_count(F.lit(" a\tb c ")).alias("n")).first().n == 2
